"""Every query against an independent DuckDB statement of it, on two scales of the test tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from watchfloor.operators import analytics_sql, correlate_sql, facts_sql, kpis_sql, normalize_sql, serving_sql
from watchfloor.plans import jobs
from watchfloor.streaming import deliveries_sql

CASES = [
    ("stg_cases", jobs.stg_cases, normalize_sql.STG_CASES_SQL),
    ("case_lifecycle", jobs.case_lifecycle, normalize_sql.CASE_LIFECYCLE_SQL),
    ("normalize_fortisiem", jobs.normalize_fortisiem, normalize_sql.NORMALIZE_FORTISIEM_SQL),
    ("normalize_fortiedr", jobs.normalize_fortiedr, normalize_sql.NORMALIZE_FORTIEDR_SQL),
    ("normalize_sentinelone", jobs.normalize_sentinelone, normalize_sql.NORMALIZE_SENTINELONE_SQL),
    ("stg_alerts", jobs.stg_alerts, normalize_sql.STG_ALERTS_SQL),
    ("stg_runs", jobs.stg_runs, normalize_sql.STG_RUNS_SQL),
    ("stg_systems", jobs.stg_systems, normalize_sql.STG_SYSTEMS_SQL),
    ("stg_case_alert_links", jobs.stg_case_alert_links, normalize_sql.STG_CASE_ALERT_LINKS_SQL),
    ("first_alerts", jobs.first_alerts, correlate_sql.FIRST_ALERTS_SQL),
    ("auto_close_runs", jobs.auto_close_runs, correlate_sql.AUTO_CLOSE_RUNS_SQL),
    ("resolve_systems", jobs.resolve_systems, correlate_sql.RESOLVE_SYSTEMS_SQL),
    ("mark_escalations", jobs.mark_escalations, correlate_sql.MARK_ESCALATIONS_SQL),
    ("attribute_reviews", jobs.attribute_reviews, correlate_sql.ATTRIBUTE_REVIEWS_SQL),
    ("bucket_alert_times", jobs.bucket_alert_times, correlate_sql.BUCKET_ALERT_TIMES_SQL),
    ("fact_incidents", jobs.fact_incidents, facts_sql.FACT_INCIDENTS_SQL),
    ("fact_alerts", jobs.fact_alerts, facts_sql.FACT_ALERTS_SQL),
    ("fact_alerts_tenant_scoped", jobs.fact_alerts_tenant_scoped, facts_sql.FACT_ALERTS_TENANT_SCOPED_SQL),
    ("fact_customer_systems", jobs.fact_customer_systems, facts_sql.FACT_CUSTOMER_SYSTEMS_SQL),
    ("incident_monthly", jobs.incident_monthly, kpis_sql.INCIDENT_MONTHLY_SQL),
    ("alert_monthly", jobs.alert_monthly, kpis_sql.ALERT_MONTHLY_SQL),
    ("month_spine", jobs.month_spine, kpis_sql.MONTH_SPINE_SQL),
    ("systems_under_monitoring", jobs.systems_under_monitoring, kpis_sql.SYSTEMS_UNDER_MONITORING_SQL),
    ("kpi_monthly", jobs.kpi_monthly, kpis_sql.KPI_MONTHLY_SQL),
    ("alert_volume_by_source_monthly", jobs.alert_volume_by_source_monthly, kpis_sql.ALERT_VOLUME_BY_SOURCE_MONTHLY_SQL),
    ("alert_reviews_by_shift", jobs.alert_reviews_by_shift, kpis_sql.ALERT_REVIEWS_BY_SHIFT_SQL),
    ("read_raw_feed", jobs.read_raw_feed, normalize_sql.READ_RAW_FEED_SQL),
    ("rebuild_analytics", jobs.rebuild_analytics, serving_sql.REBUILD_ANALYTICS_SQL),
    ("ingest_and_rebuild", jobs.ingest_and_rebuild, kpis_sql.KPI_MONTHLY_SQL),
    ("register_views", jobs.register_views, serving_sql.REGISTER_VIEWS_SQL),
    ("lookup_raw_alerts", jobs.lookup_raw_alerts, serving_sql.LOOKUP_RAW_ALERTS_SQL),
    ("table_counts", jobs.table_counts, serving_sql.TABLE_COUNTS_SQL),
    ("scorecard", jobs.scorecard, serving_sql.SCORECARD_SQL),
    ("scorecard_by_tenant", jobs.scorecard_by_tenant, serving_sql.SCORECARD_BY_TENANT_SQL),
    ("monthly_trends", jobs.monthly_trends, serving_sql.MONTHLY_TRENDS_SQL),
    ("monthly_rate_trends", jobs.monthly_rate_trends, serving_sql.MONTHLY_RATE_TRENDS_SQL),
    ("source_mix", jobs.source_mix, serving_sql.SOURCE_MIX_SQL),
    ("analyst_workload", jobs.analyst_workload, serving_sql.ANALYST_WORKLOAD_SQL),
    ("analyst_shift_workload", jobs.analyst_shift_workload, serving_sql.ANALYST_SHIFT_WORKLOAD_SQL),
    ("drill_incidents", jobs.drill_incidents, serving_sql.DRILL_INCIDENTS_SQL),
    ("drill_alerts", jobs.drill_alerts, serving_sql.DRILL_ALERTS_SQL),
    ("drill_automation_runs", jobs.drill_automation_runs, analytics_sql.DRILL_AUTOMATION_RUNS_SQL),
    ("drill_customer_systems", jobs.drill_customer_systems, serving_sql.DRILL_CUSTOMER_SYSTEMS_SQL),
    ("kpi_report", jobs.kpi_report, serving_sql.KPI_REPORT_SQL),
    ("shift_report", jobs.shift_report, serving_sql.SHIFT_REPORT_SQL),
    ("coverage", jobs.coverage, serving_sql.COVERAGE_SQL),
    ("reconcile_shifts", jobs.reconcile_shifts, serving_sql.RECONCILE_SHIFTS_SQL),
    ("invariant_violations", jobs.invariant_violations, serving_sql.INVARIANT_VIOLATIONS_SQL),
    ("land_alert_deliveries", jobs.land_alert_deliveries, deliveries_sql.LAND_ALERT_DELIVERIES_SQL),
    ("quarantine_alert_deliveries", jobs.quarantine_alert_deliveries, deliveries_sql.QUARANTINE_ALERT_DELIVERIES_SQL),
    ("stream_alert_volume_hourly", jobs.stream_alert_volume_hourly, deliveries_sql.STREAM_ALERT_VOLUME_HOURLY_SQL),
    ("upsert_alert_snapshot", jobs.upsert_alert_snapshot, deliveries_sql.UPSERT_ALERT_SNAPSHOT_SQL),
    ("incremental_kpi_refresh", jobs.incremental_kpi_refresh, deliveries_sql.INCREMENTAL_KPI_REFRESH_SQL),
    ("noisy_hosts_top10", jobs.noisy_hosts_top10, analytics_sql.NOISY_HOSTS_TOP10_SQL),
    ("top_detections_monthly", jobs.top_detections_monthly, analytics_sql.TOP_DETECTIONS_MONTHLY_SQL),
    ("host_alert_bursts", jobs.host_alert_bursts, analytics_sql.HOST_ALERT_BURSTS_SQL),
    ("daily_volume_anomalies", jobs.daily_volume_anomalies, analytics_sql.DAILY_VOLUME_ANOMALIES_SQL),
    ("systems_daily_coverage", jobs.systems_daily_coverage, analytics_sql.SYSTEMS_DAILY_COVERAGE_SQL),
    ("mttd_mttr_percentiles_monthly", jobs.mttd_mttr_percentiles_monthly, analytics_sql.MTTD_MTTR_PERCENTILES_MONTHLY_SQL),
    ("analyst_review_latency", jobs.analyst_review_latency, analytics_sql.ANALYST_REVIEW_LATENCY_SQL),
    ("automation_success_by_workflow", jobs.automation_success_by_workflow, analytics_sql.AUTOMATION_SUCCESS_BY_WORKFLOW_SQL),
    ("automation_backlog_daily", jobs.automation_backlog_daily, analytics_sql.AUTOMATION_BACKLOG_DAILY_SQL),
    ("case_reopen_monthly", jobs.case_reopen_monthly, analytics_sql.CASE_REOPEN_MONTHLY_SQL),
    ("cross_tenant_alerts", jobs.cross_tenant_alerts, analytics_sql.CROSS_TENANT_ALERTS_SQL),
    ("sla_breaches_monthly", jobs.sla_breaches_monthly, analytics_sql.SLA_BREACHES_MONTHLY_SQL),
]

# Results whose row order is part of the answer.
ORDERED = {"kpi_report", "shift_report"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root, ordered=name in ORDERED)
