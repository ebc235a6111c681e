"""A versioned table store that publishes a set of tables together.

Parquet has no multi-table transaction.  Each run writes its tables into a
new version folder; only after every write has succeeded does it append one
row per table to the store's manifest (itself a Parquet dataset written by
Spark's commit protocol, so a half-written manifest file never becomes
visible).  Readers take the newest version listed in the manifest, so they
see either the complete previous set or the complete new one, never a mix,
and a stopped or failed run leaves the previous version readable.  Versions
are never rewritten in place; nothing is deleted.  A version keeps the tables
of the one before that it does not replace: the manifest records where each
table's files are.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)


def read_if_present(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """A Parquet table, or None if its folder does not exist yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class NoPublishedVersion(LookupError):
    """The store has no complete version yet."""


class VersionedStore:
    """Tables under ``root``: ``root/versions/<version>/<table>`` plus ``root/_manifest``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[tuple[str, str], T.StructType] = {}
        self._counts: dict[tuple[str, str], int] = {}

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def new_version(self) -> str:
        """A new, sortable version id (creation time, then a random suffix)."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def write(self, version: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write one table of an unpublished version and return it read back from storage.

        Reading back cuts the lineage: later tables of the same run are
        computed from the stored rows, not by re-running the upstream plan.
        """
        schema = df.schema
        # Count the rows while writing them, instead of scanning the table again.
        observed = Observation(f"rows_{table}")
        rows = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        if partition_by:
            # AQE sizes the files of each partition value: few files per value, hot values split.
            rows = rows.hint("rebalance", *partition_by)
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(version, table))
        self._schemas[(version, table)] = schema
        try:
            self._counts[(version, table)] = observed.get["rows"]
        except Py4JJavaError:
            # Spark replaced an empty result, observation included; ``publish`` then counts the stored rows.
            self._counts.pop((version, table), None)
        return self._read(version, table, schema)

    def _read(self, version: str, table: str, schema: T.StructType) -> DataFrame:
        # Partition columns come back last from a partitioned folder; the declared
        # schema restores the table's own column order and types.
        return self.spark.read.schema(schema).parquet(self.path(version, table)).select(*schema.fieldNames())

    def publish(self, version: str, tables: Iterable[str]) -> DataFrame:
        """Make ``version`` current; returns (table_name, row_count) of the given tables in order.

        Tables of the version before that are not given stay published: the
        new version refers to their stored files.
        """
        tables = list(tables)
        manifest = self._manifest()
        kept = []
        if manifest is not None:
            before = self.current_version()
            kept = manifest.where((F.col("version") == before) & ~F.col("table_name").isin(tables)).orderBy("position").collect()
        rows = []
        for position, table in enumerate(tables):
            schema = self._schemas.get((version, table)) or self.spark.read.parquet(self.path(version, table)).schema
            count = self._counts.get((version, table))
            if count is None:
                count = self.spark.read.schema(schema).parquet(self.path(version, table)).count()
            rows.append((version, table, count, position, schema.json(), self.path(version, table)))
        for position, old in enumerate(kept, len(tables)):
            rows.append((version, old["table_name"], old["row_count"], position, old["schema_json"], old["location"]))
        added = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        added.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return added.where(F.col("position") < len(tables)).orderBy("position").select("table_name", "row_count")

    def _manifest(self) -> DataFrame | None:
        return read_if_present(self.spark, MANIFEST_SCHEMA, self.manifest_path)

    def current_version(self) -> str:
        """The newest published version."""
        manifest = self._manifest()
        latest = None if manifest is None else manifest.agg(F.max("version")).first()[0]
        if latest is None:
            raise NoPublishedVersion(self.root)
        return latest

    def tables(self, version: str | None = None) -> DataFrame:
        """(table_name, row_count) of a published version (default: current)."""
        version = version or self.current_version()
        manifest = self._manifest()
        return manifest.where(F.col("version") == version).orderBy("position").select("table_name", "row_count")

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """A table of a published version (default: the current one)."""
        version = version or self.current_version()
        found = self.read_all(version).get(table)
        if found is None:
            raise NoPublishedVersion(f"{self.root}: table {table} in version {version}")
        return found

    def location(self, table: str, version: str | None = None) -> str:
        """The folder with the files of a published table."""
        version = version or self.current_version()
        found = self._manifest().where((F.col("version") == version) & (F.col("table_name") == table)).first()
        if found is None:
            raise NoPublishedVersion(f"{self.root}: table {table} in version {version}")
        return found["location"]

    def read_all(self, version: str | None = None) -> dict[str, DataFrame]:
        """All tables of a published version (default: the current one) by name."""
        version = version or self.current_version()
        tables = {}
        for row in self._manifest().where(F.col("version") == version).collect():
            schema = T.StructType.fromJson(json.loads(row["schema_json"]))
            tables[row["table_name"]] = self.spark.read.schema(schema).parquet(row["location"]).select(*schema.fieldNames())
        return tables
