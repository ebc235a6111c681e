"""Rebuild and publish: landing, the twelve derived tables and the SQL views.

A rebuild materialises the tables layer by layer.  Staging tables are
written first and read back, so each payload is parsed exactly once; facts
are computed from the stored staging rows and the rollups from the stored
facts.  Everything goes into one new version of a ``VersionedStore`` that
becomes visible only when every write has succeeded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor import schemas
from watchfloor.operators import correlate, facts, kpis, normalize
from watchfloor.plans.model import DERIVED_TABLES, PUBLISHED_TABLES
from watchfloor.sources.raw import RawContractError, landed_rows, raw_violations, stamped_feed
from watchfloor.sources.store import VersionedStore

RAW_TABLES = list(schemas.RAW_SCHEMAS)


def write_concurrently(store: VersionedStore, version: str,
                       tables: Mapping[str, Callable[[], DataFrame]],
                       partitioned: Mapping[str, tuple] | None = None) -> dict:
    """Write independent tables of one version as concurrent Spark jobs; returns them read back.

    Each table is built and written by its own job, submitted from its own
    thread, so small jobs share the cluster instead of queueing behind each
    other.  Any failure is raised after the others finish.
    """
    partitioned = partitioned or {}

    def write(name: str) -> DataFrame:
        return store.write(version, name, tables[name](), partitioned.get(name, ()))

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(write, name) for name in tables}
        return {name: future.result() for name, future in futures.items()}


def _build_staging(store: VersionedStore, version: str, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return write_concurrently(store, version, {
        "stg_cases": lambda: normalize.normalize_cases(raw[schemas.CASES_TABLE]),
        "stg_alerts": lambda: normalize.normalize_alerts(raw[schemas.ALERTS_TABLE]),
        "stg_runs": lambda: normalize.normalize_runs(raw[schemas.RUNS_TABLE]),
        "stg_systems": lambda: normalize.normalize_systems(raw[schemas.SYSTEMS_TABLE]),
    })


def _build_from_staging(store: VersionedStore, version: str, staged: Mapping[str, DataFrame],
                        tenant_scoped: bool = False, links_written: bool = False) -> None:
    cases, alerts, runs, systems = (staged[n] for n in ("stg_cases", "stg_alerts", "stg_runs", "stg_systems"))
    layer = {
        "fact_incidents": lambda: facts.fact_incidents(cases, alerts, runs),
        "fact_alerts": lambda: facts.fact_alerts(alerts, systems, cases, tenant_scoped),
        "fact_customer_systems": lambda: facts.fact_customer_systems(systems),
    }
    if not links_written:
        layer["stg_case_alert_links"] = lambda: correlate.case_alert_links(cases)
    built = write_concurrently(store, version, layer, partitioned={"fact_alerts": ("metric_month",)})
    incidents, alert_facts, system_facts = (built[n] for n in ("fact_incidents", "fact_alerts", "fact_customer_systems"))
    write_concurrently(store, version, {
        "fact_automation_runs": lambda: facts.fact_automation_runs(runs, incidents),
        "kpi_monthly": lambda: kpis.kpi_monthly(incidents, alert_facts, system_facts),
        "alert_volume_by_source_monthly": lambda: kpis.alert_volume_by_source(alert_facts),
        "alert_reviews_by_shift": lambda: kpis.alert_reviews_by_shift(alert_facts),
    })


def _build_derived(store: VersionedStore, version: str, raw: Mapping[str, DataFrame],
                   tenant_scoped: bool = False) -> None:
    _build_from_staging(store, version, _build_staging(store, version, raw), tenant_scoped)


def rebuild_analytics(spark: SparkSession, raw: Mapping[str, DataFrame], out: str,
                      tenant_scoped: bool = False) -> DataFrame:
    """Materialise the twelve derived tables into a new version under ``out`` and publish it.

    Returns (table_name, row_count) per derived table.  A failure part way -
    including a payload leaf that fails its cast - publishes nothing and
    leaves the previous version current.
    """
    store = VersionedStore(spark, out)
    version = store.new_version()
    _build_derived(store, version, raw, tenant_scoped)
    return store.publish(version, DERIVED_TABLES)


def _stamped(feeds: Mapping[str, DataFrame], table: str, extracted_at: Column) -> Callable[[], DataFrame]:
    return lambda: stamped_feed(feeds[table], table, extracted_at)


def validate_feeds(feeds: Mapping[str, DataFrame]) -> None:
    """Raise ``RawContractError`` if any feed breaks the raw contract."""
    violations = raw_violations(feeds)
    if not violations.isEmpty():
        sample = [tuple(r) for r in violations.limit(5).collect()]
        raise RawContractError(f"raw feeds break the raw contract, e.g. {sample}")


def land_raw_feeds(spark: SparkSession, feeds: Mapping[str, DataFrame], extracted_at: Column, out: str) -> DataFrame:
    """Validate the four feeds, then land them as a new raw version stamped with ``extracted_at``.

    Any violation fails the job before anything is written.  The new load
    replaces the previous one in full: readers of the store see only the
    newest version.  Returns the landed rows in one envelope.
    """
    validate_feeds(feeds)
    store = VersionedStore(spark, out)
    version = store.new_version()
    write_concurrently(store, version, {t: _stamped(feeds, t, extracted_at) for t in RAW_TABLES})
    store.publish(version, RAW_TABLES)
    return landed_rows({t: store.read(t, version) for t in RAW_TABLES}, F.col("extracted_at"))


def ingest_and_rebuild(spark: SparkSession, feeds: Mapping[str, DataFrame], extracted_at: Column,
                       out: str) -> DataFrame:
    """Land, validate and rebuild in one version, then return the published ``kpi_monthly``.

    Raw and derived tables are written into the same new version and
    published together, so a contract violation, a failing cast or a stop
    at any point leaves the previous complete set current.  A rerun after a
    stop builds a fresh version from scratch and ends with the same tables.
    """
    validate_feeds(feeds)
    store = VersionedStore(spark, out)
    version = store.new_version()
    landed = write_concurrently(store, version, {t: _stamped(feeds, t, extracted_at) for t in RAW_TABLES})
    _build_derived(store, version, landed)
    store.publish(version, RAW_TABLES + DERIVED_TABLES)
    return store.read("kpi_monthly", version)


def refresh_after_alert_merge(spark: SparkSession, out: str, merged_alerts: DataFrame,
                              changed_alert_ids: DataFrame) -> DataFrame:
    """Publish derived tables for a merged alert snapshot, re-parsing only the changed alerts.

    The current version's staging rows are reused: alerts whose id is not in
    ``changed_alert_ids`` keep their stored typed row, the changed ones are
    normalised again from ``merged_alerts``, and the case, run and system
    staging tables (and the case links) are shared with the previous version
    without being rewritten.  The merged snapshot is published, too, so the
    next refresh can merge into it.  Facts and rollups are then rebuilt from staging
    and everything is published together, so the result equals a full
    rebuild over the merged snapshot.  Returns the new ``kpi_monthly``.
    """
    store = VersionedStore(spark, out)
    previous = store.current_version()
    version = store.new_version()
    changed = changed_alert_ids.select(changed_alert_ids.columns[0]).toDF("source_alert_id").distinct()
    merged_alerts = store.write(version, schemas.ALERTS_TABLE, merged_alerts)
    kept = store.read("stg_alerts", previous).join(changed, "source_alert_id", "left_anti")
    renewed = normalize.normalize_alerts(merged_alerts.join(changed, "source_alert_id", "left_semi"))
    stg_alerts = store.write(version, "stg_alerts", kept.unionByName(renewed))
    unchanged = ["stg_cases", "stg_runs", "stg_systems", "stg_case_alert_links"]
    staged = {t: store.read(t, previous) for t in unchanged}
    staged["stg_alerts"] = stg_alerts
    _build_from_staging(store, version, staged, links_written=True)
    store.publish(version, [schemas.ALERTS_TABLE, *[t for t in DERIVED_TABLES if t not in unchanged]])
    return store.read("kpi_monthly", version)


def register_views(spark: SparkSession, store: VersionedStore, version: str | None = None,
                   database: str | None = None) -> DataFrame:
    """Register the seven published tables as temporary views; returns their names.

    With ``database`` they become views of the catalog over the stored
    files, so other sessions and BI tools see them, too.

    Raw and staging tables stay unregistered.  Each view reads the stored
    table of one version, so a later rebuild does not change what an open
    session's views return until they are registered again.
    """
    tables = store.read_all(version)
    for table in PUBLISHED_TABLES:
        if database is None:
            tables[table].createOrReplaceTempView(table)
        else:
            files = store.location(table, version)
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in tables[table].schema)
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT {columns} FROM parquet.`{files}`")
    return spark.createDataFrame([(t,) for t in PUBLISHED_TABLES], "view_name string")
