"""Raw feeds: declared-schema scans, the raw contract check, landing and lookups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchfloor.functions import is_well_formed_json
from watchfloor.schemas import DELIVERY_SCHEMA, FEED_TABLES, RAW_SCHEMAS


class RawSchemaError(ValueError):
    """A stored raw table does not match its declared schema."""


class RawContractError(ValueError):
    """A feed breaks the raw contract (duplicate id, NULL envelope column, bad JSON)."""


# What a reader puts in place of a column that a file lacks.  NULLs that a file stores stay NULL.
MISSING_TEXT = "(column missing from file 5b1f7c1e)"
MISSING_TIME = "0001-01-01 00:00:01"
MISSING_NUMBER = -(1 << 62)

FILE_SUFFIXES = {"parquet": "parquet", "json": "jsonl"}


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of a raw table stored as ``<root>/<table>.parquet`` (``.jsonl`` for JSON Lines)."""
    return f"{root.rstrip('/')}/{table}.{FILE_SUFFIXES[fmt]}"


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan a raw table by its declared schema.

    Every file must hold every declared column with the declared type
    (timestamps as UTC instants); otherwise the read fails instead of turning
    a changed source shape into NULLs.  Undeclared extra columns are not
    returned and the payload stays unparsed text.  ``fmt="json"`` reads JSON
    Lines with the declared schema in FAILFAST mode.
    """
    declared = RAW_SCHEMAS[table] if table in RAW_SCHEMAS else _other_schema(table)
    reader = spark.read.schema(with_markers(declared))
    if fmt == "json":
        return without_gaps(reader.option("mode", "FAILFAST").json(path), declared)
    _check_schema(spark.read.format(fmt).load(path).schema, declared, table)
    return without_gaps(reader.format(fmt).load(path), declared)


def with_markers(declared: T.StructType) -> T.StructType:
    """The schema with a marker as the value of each column that a file lacks."""
    fields = []
    for field in declared.fields:
        literal = {
            T.StringType(): f"'{MISSING_TEXT}'",
            T.TimestampType(): f"TIMESTAMP '{MISSING_TIME}Z'",
            T.LongType(): f"{MISSING_NUMBER}L",
        }[field.dataType]
        fields.append(T.StructField(field.name, field.dataType, metadata={"CURRENT_DEFAULT": literal, "EXISTS_DEFAULT": literal}))
    return T.StructType(fields)


def without_gaps(rows: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns of rows read ``with_markers``; a marker fails the job.

    The envelope is checked by a filter, so that other filters still reach
    the files.  The payload is checked where it is read, so that it is not
    read for the check alone.
    """
    markers = {T.StringType(): F.lit(MISSING_TEXT), T.TimestampType(): F.lit(f"{MISSING_TIME}Z").cast("timestamp"),
               T.LongType(): F.lit(MISSING_NUMBER)}
    columns = []
    for field in declared.fields:
        column = F.col(field.name)
        gap = F.coalesce(column == markers[field.dataType], F.lit(False))
        error = F.raise_error(F.lit(f"a file lacks the declared column {field.name}"))
        if field.name == "payload":
            columns.append(F.when(gap, error).otherwise(column).alias(field.name))
        else:
            rows = rows.where(F.when(gap, error.cast("boolean")).otherwise(True))
            columns.append(column.alias(field.name, metadata={}))
    return rows.select(*columns)


def _other_schema(table: str) -> T.StructType:
    if table == "alert_deliveries":
        return DELIVERY_SCHEMA
    raise KeyError(f"unknown raw table {table!r}")


def _check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name] != field.dataType:
            problems.append(f"{field.name} is {types[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise RawSchemaError(f"{table}: " + "; ".join(problems))


def read_feeds(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four landed raw tables under ``root`` (Parquet, or JSON Lines with ``fmt="json"``)."""
    return {table: read_raw(spark, table_path(root, table, fmt), table, fmt) for table in RAW_SCHEMAS}


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The collector's delivery table under ``root`` as a batch DataFrame."""
    return read_raw(spark, table_path(root, "alert_deliveries"), "alert_deliveries")


# ------------------------------------------------------------------ raw contract


def feed_violations(feed: str, rows: DataFrame, envelope: Iterable[str]) -> DataFrame:
    """Rows breaking the raw contract in one feed: ``(feed, source_id, rule)``.

    ``duplicate_id``: one output row per input row whose id (first envelope
    column) occurs more than once; NULL ids are excluded.  The repeated ids
    are found by an aggregation (partial counts before the shuffle) and the
    offending rows by a semi join, so a heavily repeated id never gathers in
    one group.  ``null_column``: a row with any envelope column NULL.
    ``bad_json``: a non-NULL payload that is not one well-formed JSON value.
    """
    envelope = list(envelope)
    id_column = envelope[0]
    source_id = F.col(id_column).alias("source_id")
    repeated = rows.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where(F.col("count") > 1)
    duplicates = rows.select(id_column).join(repeated.select(id_column), id_column, "left_semi")
    any_null: Column = F.lit(False)
    for name in envelope:
        any_null = any_null | F.col(name).isNull()
    flagged = rows.select(
        source_id,
        any_null.alias("_null"),
        (F.col("payload").isNotNull() & ~is_well_formed_json(F.col("payload"))).alias("_bad"),
    )
    return (
        duplicates.select(F.lit(feed).alias("feed"), source_id, F.lit("duplicate_id").alias("rule"))
        .unionByName(flagged.where("_null").select(F.lit(feed).alias("feed"), "source_id", F.lit("null_column").alias("rule")))
        .unionByName(flagged.where("_bad").select(F.lit(feed).alias("feed"), "source_id", F.lit("bad_json").alias("rule")))
    )


def raw_violations(feeds: Mapping[str, DataFrame], deliveries: DataFrame | None = None) -> DataFrame:
    """Every record breaking the raw contract, over the given feeds.

    ``feeds`` maps raw table names (or feed names) to DataFrames in their
    envelope.  ``deliveries``, when given, is checked as an alerts feed whose
    envelope has ``received_at`` in place of ``extracted_at``.
    """
    parts = []
    for name, rows in feeds.items():
        table = FEED_TABLES.get(name, name)
        parts.append(feed_violations(table, rows, RAW_SCHEMAS[table].fieldNames()))
    if deliveries is not None:
        envelope = [n for n in DELIVERY_SCHEMA.fieldNames() if n != "delivery_seq"]
        parts.append(feed_violations("alert_deliveries", deliveries, envelope))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------------- landing

LANDED_COLUMNS = ["feed", "source_id", "tenant_id", "source_product", "source_event_time", "extracted_at", "payload"]


def landed_rows(feeds: Mapping[str, DataFrame], extracted_at: Column) -> DataFrame:
    """The four feeds in one envelope, each row stamped with the batch's ``extracted_at``.

    ``feed`` is ``cases``, ``alerts``, ``runs`` or ``systems``; ``source_id``
    is the feed's id column; ``source_product`` is NULL for cases and runs.
    Payload text is copied byte for byte.
    """
    parts = []
    for feed, table in FEED_TABLES.items():
        rows = feeds[table] if table in feeds else feeds[feed]
        names = RAW_SCHEMAS[table].fieldNames()
        product = F.col("source_product") if "source_product" in names else F.lit(None).cast("string")
        parts.append(
            rows.select(
                F.lit(feed).alias("feed"),
                F.col(names[0]).alias("source_id"),
                "tenant_id",
                product.alias("source_product"),
                "source_event_time",
                extracted_at.cast("timestamp").alias("extracted_at"),
                "payload",
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def stamped_feed(rows: DataFrame, table: str, extracted_at: Column) -> DataFrame:
    """One feed in its raw table schema with ``extracted_at`` replaced by the batch stamp."""
    names = RAW_SCHEMAS[table].fieldNames()
    return rows.select(*[extracted_at.cast("timestamp").alias(n) if n == "extracted_at" else F.col(n) for n in names])


def lookup_raw(raw: DataFrame, ids: Iterable[str] | DataFrame, id_column: str | None = None) -> DataFrame:
    """Raw records whose id equals one of ``ids`` exactly, payload included.

    ``ids`` is either a short list of ids, pushed into the scan as an IN
    filter, or a DataFrame whose first column holds the ids, matched with a
    semi join so that any number of ids works.  Repeating an id does not
    repeat the row; ids compare exactly (case and white space matter).
    """
    column = id_column or raw.columns[0]
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias(column))
        return raw.join(wanted, column, "left_semi")
    return raw.where(F.col(column).isin(sorted(set(ids))))
