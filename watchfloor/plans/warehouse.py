"""The warehouse as one lasting store: load, refresh, and tables for SQL and BI users.

``load`` lands the four feeds and rebuilds everything from them.  ``refresh``
merges later alert deliveries into the landed alerts and brings the derived
tables up to date.  Each publishes all its tables at once, so readers see the
state before or after a step, and a failed step leaves no trace for them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor import schemas
from watchfloor.operators.quality import table_counts
from watchfloor.plans import rebuild
from watchfloor.plans.model import DERIVED_TABLES
from watchfloor.session import stored
from watchfloor.sources.store import VersionedStore
from watchfloor.streaming.snapshot import changed_alerts, upsert_alert_snapshot

WAREHOUSE_TABLES = rebuild.RAW_TABLES + DERIVED_TABLES


class Warehouse:
    """A store of the raw and derived tables that outlives the jobs working on it.

    With a ``database``, the seven published tables are views of the catalog
    that every step points at its own tables, so other sessions and BI tools
    always see the latest ones under the same names.
    """

    def __init__(self, spark: SparkSession, store: str, database: str | None = None):
        self.spark = spark
        self.store = VersionedStore(spark, store)
        self.database = database

    def load(self, feeds: Mapping[str, DataFrame], extracted_at: Column) -> None:
        """Replace all tables by a new load of the four feeds."""
        rebuild.ingest_and_rebuild(self.spark, feeds, extracted_at, self.store.root)
        self._serve()

    def refresh(self, deliveries: DataFrame) -> bool:
        """Merge valid deliveries into the alerts and refresh what depends on them.

        Returns whether any alert changed.  If none did, the tables stay as
        they are, so a refresh can be repeated at will.
        """
        alerts = self.store.read(schemas.ALERTS_TABLE)
        changed = stored(changed_alerts(alerts, deliveries), "changed_alerts")
        if changed.isEmpty():
            return False
        rebuild.refresh_after_alert_merge(self.spark, self.store.root, upsert_alert_snapshot(alerts, deliveries), changed)
        self._serve()
        return True

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of the sixteen tables as readers find them now."""
        tables = self.store.read_all()
        return table_counts({name: tables[name] for name in WAREHOUSE_TABLES})

    def _serve(self) -> None:
        if self.database is not None:
            rebuild.register_views(self.spark, self.store, database=self.database)


def run_warehouse(warehouse: Warehouse, feeds: Mapping[str, DataFrame], extracted_at: Column,
                  deliveries: DataFrame) -> DataFrame:
    """Load, then refresh; the row count of every table after each step."""
    warehouse.load(feeds, extracted_at)
    loaded = stored(warehouse.row_counts().select(F.lit("load").alias("step"), "*"), "run_warehouse")
    warehouse.refresh(deliveries)
    return loaded.unionByName(warehouse.row_counts().select(F.lit("refresh").alias("step"), "*"))
