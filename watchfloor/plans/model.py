"""The table model: every staging, fact and rollup table as one lazy plan.

``SocModel`` holds the four raw feeds and exposes each derived table as a
property.  Nothing runs until a result is written or collected; each table
is built once per model, so a query that needs several tables shares their
plans and Catalyst prunes whatever the query does not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from watchfloor import schemas
from watchfloor.operators import correlate, facts, kpis, normalize
from watchfloor.session import stored
from watchfloor.sources.raw import read_raw, table_path
from watchfloor.sources.store import VersionedStore

# The derived tables a rebuild materialises, in build order.
STAGING_TABLES = ["stg_cases", "stg_alerts", "stg_runs", "stg_systems", "stg_case_alert_links"]
FACT_TABLES = ["fact_incidents", "fact_alerts", "fact_automation_runs", "fact_customer_systems"]
ROLLUP_TABLES = ["kpi_monthly", "alert_volume_by_source_monthly", "alert_reviews_by_shift"]
# The monthly halves of kpi_monthly: small tables that its spine and its rows both read.
MONTHLY_PARTS = ["incident_monthly", "alert_monthly"]
DERIVED_TABLES = STAGING_TABLES + FACT_TABLES + ROLLUP_TABLES
# The published contract tables exposed to SQL and BI users.
PUBLISHED_TABLES = FACT_TABLES + ROLLUP_TABLES


RawSource = DataFrame | Callable[[], DataFrame]


class SocModel:
    """Derived tables over four raw feeds (DataFrames in their raw envelopes).

    A feed may also be given as a function returning the DataFrame; it is
    then scanned only if a requested table needs it.  The tables named in
    ``written`` are written once as Parquet and read back, so a query that
    reads them several times computes them once and still gets column
    pruning and filter pushdown.
    """

    def __init__(
        self,
        raw_cases: RawSource,
        raw_alerts: RawSource,
        raw_runs: RawSource,
        raw_systems: RawSource,
        tenant_scoped: bool = False,
        automation_user: str = facts.AUTOMATION_USER,
        auto_close_workflow: str = correlate.AUTO_CLOSE_WORKFLOW,
        written: Iterable[str] = (),
    ):
        self._sources = {"cases": raw_cases, "alerts": raw_alerts, "runs": raw_runs, "systems": raw_systems}
        self.tenant_scoped = tenant_scoped
        self.automation_user = automation_user
        self.auto_close_workflow = auto_close_workflow
        self.written = frozenset(written)

    def _source(self, feed: str) -> DataFrame:
        source = self._sources[feed]
        return source if isinstance(source, DataFrame) else source()

    @cached_property
    def raw_cases(self) -> DataFrame:
        return self._source("cases")

    @cached_property
    def raw_alerts(self) -> DataFrame:
        return self._source("alerts")

    @cached_property
    def raw_runs(self) -> DataFrame:
        return self._source("runs")

    @cached_property
    def raw_systems(self) -> DataFrame:
        return self._source("systems")

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return stored(df, f"staging/{name}") if name in self.written else df

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **options) -> "SocModel":
        """Model over the raw tables stored as ``<root>/<table>.parquet``, each scanned only when needed."""

        def loader(table: str) -> Callable[[], DataFrame]:
            return lambda: read_raw(spark, table_path(root, table), table)

        return cls(
            loader(schemas.CASES_TABLE),
            loader(schemas.ALERTS_TABLE),
            loader(schemas.RUNS_TABLE),
            loader(schemas.SYSTEMS_TABLE),
            **options,
        )

    @classmethod
    def from_store(cls, store: VersionedStore) -> "SocModel":
        """Model over the published tables of a store; only what it lacks is derived from its raw tables."""
        published = store.read_all()
        model = cls(*[lambda table=table: published[table] for table in schemas.RAW_SCHEMAS])
        vars(model).update({name: published[name] for name in DERIVED_TABLES if name in published})
        return model

    @classmethod
    def from_feeds(cls, raw: dict[str, DataFrame], **options) -> "SocModel":
        return cls(
            raw[schemas.CASES_TABLE],
            raw[schemas.ALERTS_TABLE],
            raw[schemas.RUNS_TABLE],
            raw[schemas.SYSTEMS_TABLE],
            **options,
        )

    def with_alerts(self, raw_alerts: DataFrame) -> "SocModel":
        """The same model over another raw alert snapshot."""
        return SocModel(
            self._sources["cases"],
            raw_alerts,
            self._sources["runs"],
            self._sources["systems"],
            tenant_scoped=self.tenant_scoped,
            automation_user=self.automation_user,
            auto_close_workflow=self.auto_close_workflow,
            written=self.written,
        )

    # staging -------------------------------------------------------------
    @cached_property
    def stg_cases(self) -> DataFrame:
        return self._keep("stg_cases", normalize.normalize_cases(self.raw_cases))

    @cached_property
    def stg_alerts(self) -> DataFrame:
        return self._keep("stg_alerts", normalize.normalize_alerts(self.raw_alerts))

    @cached_property
    def stg_runs(self) -> DataFrame:
        return self._keep("stg_runs", normalize.normalize_runs(self.raw_runs))

    @cached_property
    def stg_systems(self) -> DataFrame:
        return self._keep("stg_systems", normalize.normalize_systems(self.raw_systems))

    @cached_property
    def stg_case_alert_links(self) -> DataFrame:
        return correlate.case_alert_links(self.stg_cases)

    # facts ---------------------------------------------------------------
    @cached_property
    def fact_incidents(self) -> DataFrame:
        return self._keep("fact_incidents", facts.fact_incidents(
            self.stg_cases, self.stg_alerts, self.stg_runs, self.automation_user, self.auto_close_workflow
        ))

    @cached_property
    def fact_alerts(self) -> DataFrame:
        return self._keep("fact_alerts", facts.fact_alerts(self.stg_alerts, self.stg_systems, self.stg_cases, self.tenant_scoped))

    @cached_property
    def fact_automation_runs(self) -> DataFrame:
        return facts.fact_automation_runs(self.stg_runs, self.fact_incidents)

    @cached_property
    def fact_customer_systems(self) -> DataFrame:
        return facts.fact_customer_systems(self.stg_systems)

    # rollups -------------------------------------------------------------
    @cached_property
    def incident_monthly(self) -> DataFrame:
        return self._keep("incident_monthly", kpis.incident_monthly(self.fact_incidents))

    @cached_property
    def alert_monthly(self) -> DataFrame:
        return self._keep("alert_monthly", kpis.alert_monthly(self.fact_alerts))

    @cached_property
    def month_spine(self) -> DataFrame:
        return kpis.month_spine(self.incident_monthly, self.alert_monthly, self.fact_customer_systems)

    @cached_property
    def systems_under_monitoring(self) -> DataFrame:
        return kpis.systems_under_monitoring(self.month_spine, self.fact_customer_systems)

    @cached_property
    def kpi_monthly(self) -> DataFrame:
        return kpis.kpi_monthly_from_parts(
            self.month_spine, self.incident_monthly, self.alert_monthly, self.systems_under_monitoring
        )

    @cached_property
    def alert_volume_by_source_monthly(self) -> DataFrame:
        return kpis.alert_volume_by_source(self.fact_alerts)

    @cached_property
    def alert_reviews_by_shift(self) -> DataFrame:
        return kpis.alert_reviews_by_shift(self.fact_alerts)

    def write(self) -> "SocModel":
        """Write the tables named in ``written`` now, those of one layer at the same time."""
        for layer in (STAGING_TABLES, FACT_TABLES, MONTHLY_PARTS):
            if names := [name for name in layer if name in self.written]:
                with ThreadPoolExecutor(max_workers=len(names)) as pool:
                    list(pool.map(lambda name: getattr(self, name), names))
        return self

    def table(self, name: str) -> DataFrame:
        """A derived table by name."""
        if name not in DERIVED_TABLES:
            raise KeyError(name)
        return getattr(self, name)
