"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw tables stored as ``<root>/<table>.parquet``, builds
its result with the library's operators and returns a DataFrame; it does
not collect.  Jobs over derived tables also take a ``VersionedStore`` in place
of the folder and then read what is published there.  Jobs that write (landing, rebuild, streaming) put their
output in a fresh folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and return the stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor import schemas
from watchfloor.operators import (
    analysts,
    analytics,
    correlate,
    forecast,
    fp_model,
    history,
    normalize,
    payloads,
    quality,
    sequences,
    serving,
    similar,
    suppression,
)
from watchfloor.plans import packages, rebuild, sharing, warehouse
from watchfloor.plans.model import PUBLISHED_TABLES, STAGING_TABLES, SocModel
from watchfloor.session import configure, ensure_checkpoint_dir, job_folder
from watchfloor.sources import raw as raw_sources
from watchfloor.sources.store import VersionedStore
from watchfloor.streaming import deliveries, snapshot, triage


# Tables to write once for queries over the monthly KPIs, which read them several times.
KPI_INPUTS = ("stg_cases", "stg_alerts", "stg_systems", "incident_monthly", "alert_monthly")


def _model(spark: SparkSession, root: str | VersionedStore, *written: str, **options) -> SocModel:
    """The table model over ``root``, with the tables in ``written`` stored because the query reads them repeatedly.

    They lie below the shared checkpoint folder and go when the cluster
    clears that.  Over a store, its published tables are read as they are.
    """
    configure(spark)
    if isinstance(root, VersionedStore):
        return SocModel.from_store(root)
    return SocModel.from_folder(spark, root, written=written, **options).write()


def _raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    configure(spark)
    return raw_sources.read_raw(spark, raw_sources.table_path(root, table), table)


# ------------------------------------------------------------------ staging


def stg_cases(spark: SparkSession, root: str) -> DataFrame:
    """Typed incident cases."""
    return _model(spark, root).stg_cases


def case_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Latest opening, latest closing and closing principal per case."""
    return normalize.case_lifecycle(_raw(spark, root, schemas.CASES_TABLE))


def normalize_fortisiem(spark: SparkSession, root: str) -> DataFrame:
    """FortiSIEM alerts in the common alert shape."""
    return normalize.normalize_fortisiem(_raw(spark, root, schemas.ALERTS_TABLE))


def normalize_fortiedr(spark: SparkSession, root: str) -> DataFrame:
    """FortiEDR alerts in the common alert shape."""
    return normalize.normalize_fortiedr(_raw(spark, root, schemas.ALERTS_TABLE))


def normalize_sentinelone(spark: SparkSession, root: str) -> DataFrame:
    """SentinelOne (and unrecognised-product) alerts in the common alert shape."""
    return normalize.normalize_sentinelone(_raw(spark, root, schemas.ALERTS_TABLE))


def stg_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The mixed vendor alert feed in one typed shape."""
    return _model(spark, root).stg_alerts


def stg_runs(spark: SparkSession, root: str) -> DataFrame:
    """Typed automation runs."""
    return _model(spark, root).stg_runs


def stg_systems(spark: SparkSession, root: str) -> DataFrame:
    """Monitored-system records with hostname and monitoring interval."""
    return _model(spark, root).stg_systems


def stg_case_alert_links(spark: SparkSession, root: str) -> DataFrame:
    """(case, alert) pairs for every case naming an alert."""
    return _model(spark, root).stg_case_alert_links


# -------------------------------------------------------------- correlation


def first_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Detection moment per linked case (earliest qualifying linked alert)."""
    m = _model(spark, root, "stg_cases")
    return correlate.first_alerts(m.stg_cases, m.stg_alerts)


def auto_close_runs(spark: SparkSession, root: str) -> DataFrame:
    """Credited auto-close run per case."""
    return correlate.auto_close_runs(_model(spark, root).stg_runs)


def resolve_systems(spark: SparkSession, root: str) -> DataFrame:
    """Alerts resolved to monitored systems by exact hostname."""
    m = _model(spark, root)
    return correlate.resolve_systems(m.stg_alerts, m.stg_systems)


def mark_escalations(spark: SparkSession, root: str) -> DataFrame:
    """Escalation flag and triage override per (alert, linking case)."""
    m = _model(spark, root)
    return correlate.mark_escalations(m.stg_alerts, m.stg_cases)


def attribute_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer and review time per (alert, linking case)."""
    m = _model(spark, root)
    return correlate.attribute_reviews(m.stg_alerts, m.stg_cases)


def bucket_alert_times(spark: SparkSession, root: str) -> DataFrame:
    """UTC shift, review date, event date and month per (alert, linking case)."""
    m = _model(spark, root)
    return correlate.bucket_alert_times(m.stg_alerts, m.stg_cases)


# -------------------------------------------------------------------- facts


def fact_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incident fact table."""
    return _model(spark, root, "stg_cases").fact_incidents


def fact_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert fact table (correlation ignores tenant)."""
    return _model(spark, root).fact_alerts


def fact_alerts_tenant_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Alert fact table whose correlations stay within the alert's tenant."""
    return _model(spark, root, tenant_scoped=True).fact_alerts


def fact_automation_runs(spark: SparkSession, root: str) -> DataFrame:
    """Automation run fact table."""
    return _model(spark, root, "stg_cases", "stg_runs").fact_automation_runs


def fact_customer_systems(spark: SparkSession, root: str) -> DataFrame:
    """Monitored-system fact table."""
    return _model(spark, root).fact_customer_systems


# ------------------------------------------------------------------ rollups


def incident_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly incident KPIs per tenant."""
    return _model(spark, root, "stg_cases").incident_monthly


def alert_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly alert KPIs per tenant."""
    return _model(spark, root).alert_monthly


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-by-month reporting grid."""
    return _model(spark, root, *KPI_INPUTS).month_spine


def systems_under_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Monitored systems per tenant at each spine month's end."""
    return _model(spark, root, *KPI_INPUTS).systems_under_monitoring


def kpi_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The flagship monthly KPI table."""
    return _model(spark, root, *KPI_INPUTS).kpi_monthly


def alert_volume_by_source_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Alert volume per month, tenant and product."""
    return _model(spark, root).alert_volume_by_source_monthly


def alert_reviews_by_shift(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed alerts per analyst and shift."""
    return _model(spark, root).alert_reviews_by_shift


# ---------------------------------------------------- sources and publishing


def read_raw_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw alert table scanned by its declared schema."""
    return _raw(spark, root, schemas.ALERTS_TABLE)


def raw_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw-contract breaches of the four feeds and of the delivery feed (checked as alerts)."""
    configure(spark)
    return raw_sources.raw_violations(raw_sources.read_feeds(spark, root), raw_sources.read_deliveries(spark, root))


def _batch_stamp(feeds: dict[str, DataFrame]) -> DataFrame:
    """The latest extraction time of the given feeds, as a one-value column source."""
    stamps = None
    for rows in feeds.values():
        part = rows.select("extracted_at")
        stamps = part if stamps is None else stamps.unionByName(part)
    return stamps.agg(F.max("extracted_at"))


def land_raw_feeds(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Re-land the four feeds with one extraction stamp (their latest) into a new raw version.

    ``store`` is the folder of the table store to land in; without it this
    and the jobs below use a fresh one.
    """
    configure(spark)
    feeds = raw_sources.read_feeds(spark, root)
    return rebuild.land_raw_feeds(spark, feeds, _batch_stamp(feeds).scalar(), store or job_folder(spark, "land_raw_feeds"))


def rebuild_analytics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Materialise and publish the twelve derived tables; (table_name, row_count)."""
    configure(spark)
    return rebuild.rebuild_analytics(spark, raw_sources.read_feeds(spark, root),
                                     store or job_folder(spark, "rebuild_analytics"))


def ingest_and_rebuild(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land, validate, rebuild and publish; returns the published monthly KPIs."""
    configure(spark)
    feeds = raw_sources.read_feeds(spark, root)
    return rebuild.ingest_and_rebuild(spark, feeds, _batch_stamp(feeds).scalar(),
                                      store or job_folder(spark, "ingest_and_rebuild"))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild, then register the seven published tables as SQL views; their names."""
    configure(spark)
    out = job_folder(spark, "register_views")
    rebuild.rebuild_analytics(spark, raw_sources.read_feeds(spark, root), out)
    return rebuild.register_views(spark, VersionedStore(spark, out))


def lookup_raw_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Raw alert records, payload included, of every alert that a case escalates.

    The ids come from the case feed (a semi join), so tracing covers every
    escalation however many there are.
    """
    m = _model(spark, root)
    return raw_sources.lookup_raw(m.raw_alerts, m.stg_case_alert_links.select("source_alert_id"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four raw, five staging and seven published tables."""
    m = _model(spark, root, *KPI_INPUTS, "stg_runs", "fact_incidents", "fact_alerts")
    tables = {
        schemas.CASES_TABLE: m.raw_cases,
        schemas.ALERTS_TABLE: m.raw_alerts,
        schemas.RUNS_TABLE: m.raw_runs,
        schemas.SYSTEMS_TABLE: m.raw_systems,
    }
    for name in STAGING_TABLES + PUBLISHED_TABLES:
        tables[name] = m.table(name)
    return quality.table_counts(tables)


# ---------------------------------------------------------------- serving


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Executive scorecard over all months and tenants."""
    return serving.scorecard(_model(spark, root, *KPI_INPUTS).kpi_monthly)


def scorecard_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard per tenant over all months."""
    return serving.scorecard_by_tenant(_model(spark, root, *KPI_INPUTS).kpi_monthly)


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trend lines across tenants."""
    return serving.monthly_trends(_model(spark, root, *KPI_INPUTS).kpi_monthly)


def monthly_rate_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly verdict and escalation rates across tenants."""
    return serving.monthly_rate_trends(_model(spark, root, *KPI_INPUTS).kpi_monthly)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Alert volume by month and product across tenants."""
    return serving.source_mix(_model(spark, root).alert_volume_by_source_monthly)


def analyst_workload(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed alerts per analyst in March 2026."""
    return serving.analyst_workload(_model(spark, root).alert_reviews_by_shift)


def analyst_shift_workload(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed alerts per analyst and shift in March 2026."""
    return serving.analyst_workload(_model(spark, root).alert_reviews_by_shift, by_shift=True)


def drill_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incident detail rows (no filter)."""
    return serving.drill_incidents(_model(spark, root, "stg_cases").fact_incidents)


def drill_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert detail rows (no filter)."""
    return serving.drill_alerts(_model(spark, root).fact_alerts)


def drill_automation_runs(spark: SparkSession, root: str) -> DataFrame:
    """Automation run detail rows (no filter)."""
    return serving.drill_automation_runs(_model(spark, root, "stg_cases", "stg_runs").fact_automation_runs)


def drill_customer_systems(spark: SparkSession, root: str) -> DataFrame:
    """Monitored-system detail rows (no filter)."""
    return serving.drill_customer_systems(_model(spark, root).fact_customer_systems)


def kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPI listing ordered by tenant and month."""
    return serving.kpi_report(_model(spark, root, *KPI_INPUTS).kpi_monthly)


def shift_report(spark: SparkSession, root: str) -> DataFrame:
    """The first twelve analyst-shift rows in calendar order."""
    return serving.shift_report(_model(spark, root).alert_reviews_by_shift)


# ---------------------------------------------------------------- quality


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """System-resolution and detection-time coverage."""
    m = _model(spark, root, "stg_cases", "stg_alerts")
    return quality.coverage(m.fact_alerts, m.fact_incidents)


def reconcile_alert_volume(spark: SparkSession, root: str) -> DataFrame:
    """KPI tenant-months whose volume differs from the per-product sum."""
    m = _model(spark, root, *KPI_INPUTS, "fact_alerts")
    return quality.reconcile_alert_volume(m.kpi_monthly, m.alert_volume_by_source_monthly)


def reconcile_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Shift rows that differ from a recount of the alert facts."""
    m = _model(spark, root, "fact_alerts")
    return quality.reconcile_shifts(m.alert_reviews_by_shift, m.fact_alerts)


def reconcile_systems(spark: SparkSession, root: str) -> DataFrame:
    """KPI tenant-months whose monitored-system count differs from a direct recount."""
    m = _model(spark, root, *KPI_INPUTS)
    return quality.reconcile_systems(m.kpi_monthly, m.fact_customer_systems)


def invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    """Breach counts of the seven data-quality invariants."""
    m = _model(spark, root, *KPI_INPUTS, "fact_incidents", "fact_alerts")
    return quality.invariant_violations(m.fact_incidents, m.fact_alerts, m.fact_customer_systems, m.kpi_monthly)



# --------------------------------------------------------------- streaming


def _landing_run(spark: SparkSession, root: str, job: str) -> deliveries.DeliveryTables:
    """Run the delivery landing stream over ``<root>/alert_deliveries.parquet`` to completion."""
    configure(spark)
    tables = deliveries.DeliveryTables(job_folder(spark, job))
    stream = deliveries.delivery_stream(spark, f"{raw_sources.table_path(root, schemas.DELIVERIES_TABLE)}*")
    deliveries.run_delivery_landing(spark, stream, tables)
    return tables


def land_alert_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stream the deliveries into the landed table; every valid delivery once."""
    return deliveries.landed_deliveries(spark, _landing_run(spark, root, "land_alert_deliveries"))


def quarantine_alert_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stream the deliveries; every invalid delivery once, with its first failing check."""
    return deliveries.quarantined_deliveries(spark, _landing_run(spark, root, "quarantine_alert_deliveries"))


def stream_alert_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Stream the deliveries; distinct alerts per tenant, product and event hour."""
    configure(spark)
    tables = deliveries.DeliveryTables(job_folder(spark, "stream_alert_volume_hourly"))
    stream = deliveries.delivery_stream(spark, f"{raw_sources.table_path(root, schemas.DELIVERIES_TABLE)}*")
    deliveries.run_hourly_volume(spark, stream, tables)
    return deliveries.stream_hourly_volume(spark, tables)


def delivery_lag_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Collector latency per tenant over the valid deliveries."""
    configure(spark)
    valid = deliveries.valid_deliveries(raw_sources.read_deliveries(spark, root))
    return deliveries.delivery_lag_by_tenant(valid)


def upsert_alert_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Merge the valid deliveries into the raw alert snapshot and publish it as the new raw alert table."""
    configure(spark)
    merged = snapshot.upsert_alert_snapshot(
        _raw(spark, root, schemas.ALERTS_TABLE),
        deliveries.valid_deliveries(raw_sources.read_deliveries(spark, root)),
    )
    store = VersionedStore(spark, job_folder(spark, "upsert_alert_snapshot"))
    version = store.new_version()
    store.write(version, schemas.ALERTS_TABLE, merged)
    store.publish(version, [schemas.ALERTS_TABLE])
    return store.read(schemas.ALERTS_TABLE, version)


def _refreshed(spark: SparkSession, root: str, job: str) -> tuple[VersionedStore, str]:
    """A store with the KPIs before and after the deliveries are merged, and the version before."""
    configure(spark)
    feeds = raw_sources.read_feeds(spark, root)
    store = VersionedStore(spark, job_folder(spark, job))
    rebuild.rebuild_analytics(spark, feeds, store.root)
    before = store.current_version()
    polls = deliveries.valid_deliveries(raw_sources.read_deliveries(spark, root))
    merged = snapshot.upsert_alert_snapshot(feeds[schemas.ALERTS_TABLE], polls)
    rebuild.refresh_after_alert_merge(spark, store.root, merged, polls.select("source_alert_id"))
    return store, before


def incremental_kpi_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables, merge the deliveries, refresh re-parsing only merged alerts; the new KPIs."""
    store, _ = _refreshed(spark, root, "incremental_kpi_refresh")
    return store.read("kpi_monthly")


def kpi_restatements(spark: SparkSession, root: str) -> DataFrame:
    """The published monthly figures that the deliveries change, with the old and the new value."""
    store, before = _refreshed(spark, root, "kpi_restatements")
    keys = ["metric_month", "tenant_id"]
    return quality.restatements(store.read("kpi_monthly", before), store.read("kpi_monthly"), keys)


def run_warehouse(spark: SparkSession, root: str, store: str | None = None, database: str | None = None) -> DataFrame:
    """Load the feeds into a lasting store, then merge the deliveries; row counts after each step.

    ``database`` names the catalog database whose views show the published tables.
    """
    configure(spark)
    feeds = raw_sources.read_feeds(spark, root)
    polls = deliveries.valid_deliveries(raw_sources.read_deliveries(spark, root))
    lasting = warehouse.Warehouse(spark, store or job_folder(spark, "run_warehouse"), database)
    return warehouse.run_warehouse(lasting, feeds, _batch_stamp(feeds).scalar(), polls)


def customer_packages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write every customer's own facts and KPIs, as if there were no others; the KPIs of all packages."""
    configure(spark)
    built = packages.build_packages(spark, raw_sources.read_feeds(spark, root), store or job_folder(spark, "customer_packages"))
    return built.read("kpi_monthly").drop("package")


def shareable_feeds(spark: SparkSession, root: str, store: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Write copies of the raw feeds that name no customer, host or person; the monthly KPIs built from them."""
    configure(spark)
    copies = sharing.write_copies(spark, raw_sources.read_feeds(spark, root), store or job_folder(spark, "shareable_feeds"), secret)
    return SocModel.from_feeds(copies.read_all(), written=KPI_INPUTS).write().kpi_monthly


def stream_triage_queue(spark: SparkSession, root: str) -> DataFrame:
    """Stream alerts and deliveries into the queue of open alerts per tenant and severity."""
    configure(spark)
    folder = job_folder(spark, "stream_triage_queue")
    triage.run_triage_queue(spark, triage.record_stream(spark, root), folder)
    return triage.triage_queue(spark, folder)


# ----------------------------------------------------------------- history


def alert_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every triage status and verdict of an alert, and from when to when it held."""
    polls = deliveries.valid_deliveries(raw_sources.read_deliveries(spark, root))
    return history.alert_state_history(_raw(spark, root, schemas.ALERTS_TABLE), polls)


def incident_timelines(spark: SparkSession, root: str) -> DataFrame:
    """The events of each incident from all feeds, in order."""
    m = _model(spark, root, "stg_cases", "stg_alerts", "stg_runs")
    return history.incident_timelines(m.stg_cases, normalize.case_history(m.raw_cases), m.stg_alerts, m.stg_runs)


def resolve_analysts(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers resolved to the analysts who own cases."""
    m = _model(spark, root)
    return analysts.resolve_analysts(m.stg_alerts, normalize.case_owners(m.raw_cases))


# --------------------------------------------------------------- analytics


def noisy_hosts_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten noisiest hosts per tenant and month."""
    return analytics.noisy_hosts(_model(spark, root).stg_alerts, k=10)


def top_detections_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent detections per tenant and month."""
    return analytics.top_detections(_model(spark, root).stg_alerts, k=5)


def host_alert_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Alert storms of at least ten alerts with gaps of at most 30 minutes."""
    return analytics.host_alert_bursts(_model(spark, root).stg_alerts)


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-days far above their trailing four-week baseline."""
    return analytics.daily_volume_anomalies(_model(spark, root).stg_alerts)


def incident_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of cases related through shared alerts or monitored systems."""
    m = _model(spark, root, "stg_cases")
    ensure_checkpoint_dir(spark)
    return analytics.incident_clusters(m.stg_cases, m.stg_alerts, m.stg_systems)


def systems_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Systems under monitoring per tenant at the end of each day of the first half of 2026."""
    return analytics.systems_daily_coverage(_model(spark, root).fact_customer_systems)


def fp_likelihood_model(spark: SparkSession, root: str) -> DataFrame:
    """Undetermined alerts scored by their likelihood of being false positives."""
    m = _model(spark, root, "stg_cases", "stg_alerts", "stg_systems")
    return fp_model.fp_likelihood(m.stg_alerts, m.stg_cases, m.stg_systems)


def mttd_mttr_percentiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and p90 of MTTD and MTTR per tenant and month."""
    m = _model(spark, root, "stg_cases")
    ensure_checkpoint_dir(spark)
    incidents = m.fact_incidents.select("tenant_id", "opened_at", "mttd_minutes", "mttr_minutes").checkpoint()
    return analytics.mttd_mttr_percentiles_monthly(incidents)


def approx_mttr_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate MTTR quantiles per tenant."""
    return analytics.approx_mttr_quantiles(_model(spark, root).fact_incidents)


def approx_alerting_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct alerting hosts per tenant and month."""
    return analytics.approx_alerting_hosts(_model(spark, root).stg_alerts)


def analyst_review_latency(spark: SparkSession, root: str) -> DataFrame:
    """Review count and exact p50 / p90 minutes to review per analyst and month."""
    m = _model(spark, root)
    ensure_checkpoint_dir(spark)
    reviewed = m.stg_alerts.select("event_at", "reviewed_at", "reviewed_by").checkpoint()
    return analytics.analyst_review_latency(reviewed)


def automation_success_by_workflow(spark: SparkSession, root: str) -> DataFrame:
    """Automation health per workflow and month."""
    return analytics.automation_success_by_workflow(_model(spark, root, "stg_cases", "stg_runs").fact_automation_runs)


def automation_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Automation runs still open at the end of each day per workflow, to spot stuck playbooks."""
    return analytics.automation_backlog_daily(normalize.run_states(_raw(spark, root, schemas.RUNS_TABLE)))


def case_reopen_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Reopened cases per tenant and month of the latest opening."""
    return analytics.case_reopen_monthly(normalize.case_history_bounds(_raw(spark, root, schemas.CASES_TABLE)))


def cross_tenant_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts resolving to another tenant's monitored system, per month and tenant pair."""
    m = _model(spark, root)
    return analytics.cross_tenant_alerts(m.stg_alerts, m.stg_systems)


def sla_breaches_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Resolved incidents missing their per-severity resolution target, per tenant, month and severity."""
    return analytics.sla_breaches_monthly(_model(spark, root).fact_incidents)


# ---------------------------------------------------------------- planning


def suppression_rules(spark: SparkSession, root: str,
                      cut_off: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Rules for suppressing alerts, learned from verdicts before ``cut_off``, and what they would have silenced since."""
    return suppression.suppression_rules(_model(spark, root).stg_alerts, cut_off)


def shift_forecast(spark: SparkSession, root: str, first_day: dt.date = dt.date(2026, 6, 3)) -> DataFrame:
    """Expected alerts per tenant and shift in the four weeks from ``first_day`` on."""
    return forecast.shift_forecast(_model(spark, root).stg_alerts, first_day)


def payload_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fields that every product sends in its payloads; repeated deliveries count once."""
    configure(spark)
    deliveries_once = raw_sources.read_deliveries(spark, root).dropDuplicates(["delivery_seq"])
    return payloads.payload_profile(raw_sources.read_feeds(spark, root) | {schemas.DELIVERIES_TABLE: deliveries_once})


def attack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of detections that recur on hosts before true-positive incidents."""
    m = _model(spark, root, "stg_cases", "stg_alerts")
    return sequences.attack_sequences(m.stg_cases, m.stg_alerts)


def similar_incidents(spark: SparkSession, root: str) -> DataFrame:
    """For each incident, the earlier incidents most like it and how they ended."""
    m = _model(spark, root, "stg_cases", "stg_alerts", "stg_systems")
    return similar.similar_incidents(similar.incident_profiles(m.stg_cases, m.stg_alerts, m.stg_systems))
