"""DuckDB statements of the serving and data-quality queries, over the raw tables."""

from __future__ import annotations

from watchfloor.operators.kpis_sql import PUBLISHED_VIEWS
from watchfloor.operators.normalize_sql import STAGING_VIEWS, with_views


def _published(body: str) -> str:
    return with_views(body, PUBLISHED_VIEWS)


def _ratio(numerator: str, denominator: str) -> str:
    return f"CASE WHEN coalesce({denominator}, 0) = 0 THEN NULL ELSE CAST({numerator} AS DOUBLE) / {denominator} END"


_SCORECARD_COLUMNS = f"""
       coalesce(sum(incidents_per_month), 0) AS incidents,
       coalesce(sum(true_positive_incidents), 0) AS true_positive_incidents,
       coalesce(sum(false_positives), 0) AS false_positives,
       coalesce(sum(automatically_closed_incidents), 0) AS automatically_closed_incidents,
       coalesce(sum(total_alert_volume), 0) AS total_alert_volume,
       coalesce(sum(systems_under_monitoring), 0) AS systems_under_monitoring,
       {_ratio('sum(false_positives)', 'sum(resolved_tp_fp_alerts)')} AS false_positive_rate,
       {_ratio('sum(true_positive_alerts)', 'sum(resolved_tp_fp_alerts)')} AS true_positive_rate,
       {_ratio('sum(escalated_alerts)', 'sum(total_alert_volume)')} AS incident_escalation_rate,
       {_ratio('sum(total_mttd_minutes)', 'sum(mttd_incident_count)')} AS mean_mttd_minutes,
       {_ratio('sum(total_mttr_minutes)', 'sum(mttr_incident_count)')} AS mean_mttr_minutes
"""

SCORECARD_SQL = _published(f"SELECT {_SCORECARD_COLUMNS} FROM kpi_monthly")
SCORECARD_BY_TENANT_SQL = _published(f"SELECT tenant_id, {_SCORECARD_COLUMNS} FROM kpi_monthly GROUP BY tenant_id")

MONTHLY_TRENDS_SQL = _published("""
SELECT metric_month, sum(total_alert_volume) AS total_alert_volume, sum(incidents_per_month) AS incidents_per_month,
       sum(systems_under_monitoring) AS systems_under_monitoring,
       sum(automatically_closed_incidents) AS automatically_closed_incidents
FROM kpi_monthly GROUP BY metric_month
""")

MONTHLY_RATE_TRENDS_SQL = _published(f"""
SELECT metric_month,
       {_ratio('sum(false_positives)', 'sum(resolved_tp_fp_alerts)')} AS false_positive_rate,
       {_ratio('sum(true_positive_alerts)', 'sum(resolved_tp_fp_alerts)')} AS true_positive_rate,
       {_ratio('sum(escalated_alerts)', 'sum(total_alert_volume)')} AS incident_escalation_rate
FROM kpi_monthly GROUP BY metric_month
""")

SOURCE_MIX_SQL = _published("""
SELECT metric_month, source_product, sum(alert_count) AS alert_count
FROM alert_volume_by_source_monthly GROUP BY metric_month, source_product
""")

ANALYST_WORKLOAD_SQL = _published("""
SELECT analyst, sum(reviewed_alert_count) AS reviewed_alert_count
FROM alert_reviews_by_shift WHERE shift_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
GROUP BY analyst
""")

ANALYST_SHIFT_WORKLOAD_SQL = _published("""
SELECT analyst, shift_name, sum(reviewed_alert_count) AS reviewed_alert_count
FROM alert_reviews_by_shift WHERE shift_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
GROUP BY analyst, shift_name
""")

DRILL_INCIDENTS_SQL = _published("""
SELECT source_case_id, tenant_id, severity, status, case_outcome, closure_mode, opened_at, closed_at,
       assigned_analyst, closed_by, first_alert_at, mttd_minutes, mttr_minutes
FROM fact_incidents
""")

DRILL_ALERTS_SQL = _published("""
SELECT source_alert_id, tenant_id, source_product, detection_name, severity, triage_status, resolution, event_at,
       system_id, linked_case_id, reviewed_at, reviewed_by_analyst, review_shift_name
FROM fact_alerts
""")

DRILL_CUSTOMER_SYSTEMS_SQL = _published("""
SELECT system_id, tenant_id, source_product, hostname, monitored_from, monitored_to, still_monitored
FROM fact_customer_systems
""")

KPI_REPORT_SQL = _published("""
SELECT tenant_id, metric_month, incidents_per_month, true_positive_incidents, false_positive_rate,
       incident_escalation_rate, systems_under_monitoring
FROM kpi_monthly ORDER BY tenant_id, metric_month
""")

SHIFT_REPORT_SQL = _published("""
SELECT * FROM alert_reviews_by_shift
ORDER BY shift_date ASC NULLS LAST, shift_name ASC NULLS LAST, tenant_id ASC NULLS LAST, analyst ASC NULLS LAST
LIMIT 12
""")

COVERAGE_SQL = _published("""
SELECT (SELECT count(*) FROM fact_alerts) AS alerts,
       (SELECT count(*) FROM fact_alerts WHERE system_id IS NULL) AS unresolved_system_id,
       (SELECT count(mttd_minutes) FROM fact_incidents) AS mttd_defined,
       (SELECT round(min(mttd_minutes), 1) FROM fact_incidents) AS mttd_min,
       (SELECT round(max(mttd_minutes), 1) FROM fact_incidents) AS mttd_max
""")

RECONCILE_SHIFTS_SQL = _published("""
SELECT count(*) FILTER (WHERE coalesce(p.reviewed_alert_count, 0) <> coalesce(r.n, 0)) AS mismatched_shift_rows
FROM alert_reviews_by_shift p
FULL OUTER JOIN (
    SELECT review_shift_date AS shift_date, review_shift_name AS shift_name, tenant_id,
           reviewed_by_analyst AS analyst, count(*) AS n
    FROM fact_alerts WHERE reviewed_at IS NOT NULL GROUP BY 1, 2, 3, 4) r
  ON p.shift_date IS NOT DISTINCT FROM r.shift_date AND p.shift_name IS NOT DISTINCT FROM r.shift_name
 AND p.tenant_id IS NOT DISTINCT FROM r.tenant_id AND p.analyst IS NOT DISTINCT FROM r.analyst
""")

INVARIANT_VIOLATIONS_SQL = _published("""
SELECT 'incident_time_order' AS check_name,
       (SELECT count(*) FROM fact_incidents WHERE occurred_at > opened_at OR opened_at > closed_at) AS violations
UNION ALL SELECT 'review_pairing',
       (SELECT count(*) FROM fact_alerts WHERE (reviewed_at IS NULL) <> (reviewed_by_analyst IS NULL))
UNION ALL SELECT 'auto_close_without_run',
       (SELECT count(*) FROM fact_incidents WHERE closure_mode = 'automation' AND auto_closed_by_run_id IS NULL)
UNION ALL SELECT 'invalid_system_interval',
       (SELECT count(*) FROM fact_customer_systems WHERE monitored_to < monitored_from)
UNION ALL SELECT 'kpi_alert_total',
       abs((SELECT coalesce(sum(total_alert_volume), 0) FROM kpi_monthly)
           - (SELECT count(*) FROM fact_alerts WHERE metric_month IS NOT NULL))
UNION ALL SELECT 'kpi_incident_total',
       abs((SELECT coalesce(sum(incidents_per_month), 0) FROM kpi_monthly)
           - (SELECT count(*) FROM fact_incidents WHERE opened_at IS NOT NULL))
UNION ALL SELECT 'duplicate_alert_rows',
       (SELECT count(*) - count(DISTINCT source_alert_id) FROM fact_alerts)
""")

TABLE_COUNTS_SQL = with_views(
    """
SELECT 'dfir_iris_cases' AS table_name, (SELECT count(*) FROM dfir_iris_cases) AS row_count
UNION ALL SELECT 'siem_alerts', (SELECT count(*) FROM siem_alerts)
UNION ALL SELECT 'shuffle_runs', (SELECT count(*) FROM shuffle_runs)
UNION ALL SELECT 'customer_systems', (SELECT count(*) FROM customer_systems)
UNION ALL SELECT 'stg_cases', (SELECT count(*) FROM stg_cases)
UNION ALL SELECT 'stg_alerts', (SELECT count(*) FROM stg_alerts)
UNION ALL SELECT 'stg_runs', (SELECT count(*) FROM stg_runs)
UNION ALL SELECT 'stg_systems', (SELECT count(*) FROM stg_systems)
UNION ALL SELECT 'stg_case_alert_links', (SELECT count(*) FROM stg_cases WHERE source_alert_ref IS NOT NULL)
UNION ALL SELECT 'fact_incidents', (SELECT count(*) FROM fact_incidents)
UNION ALL SELECT 'fact_alerts', (SELECT count(*) FROM fact_alerts)
UNION ALL SELECT 'fact_automation_runs', (SELECT count(*) FROM stg_runs)
UNION ALL SELECT 'fact_customer_systems', (SELECT count(*) FROM fact_customer_systems)
UNION ALL SELECT 'kpi_monthly', (SELECT count(*) FROM kpi_monthly)
UNION ALL SELECT 'alert_volume_by_source_monthly', (SELECT count(*) FROM alert_volume_by_source_monthly)
UNION ALL SELECT 'alert_reviews_by_shift', (SELECT count(*) FROM alert_reviews_by_shift)
""",
    dict(STAGING_VIEWS, **PUBLISHED_VIEWS),
)

REBUILD_ANALYTICS_SQL = with_views(
    """
SELECT table_name, row_count FROM t
WHERE table_name NOT IN ('dfir_iris_cases', 'siem_alerts', 'shuffle_runs', 'customer_systems')
""",
    {"t": TABLE_COUNTS_SQL},
)

REGISTER_VIEWS_SQL = """
SELECT * FROM (VALUES ('fact_incidents'), ('fact_alerts'), ('fact_automation_runs'), ('fact_customer_systems'),
                      ('kpi_monthly'), ('alert_volume_by_source_monthly'), ('alert_reviews_by_shift')) v(view_name)
"""

LOOKUP_RAW_ALERTS_SQL = with_views(
    """
SELECT a.source_alert_id, a.tenant_id, a.source_product, a.source_event_time AT TIME ZONE 'UTC' AS source_event_time,
       a.extracted_at AT TIME ZONE 'UTC' AS extracted_at, a.payload
FROM siem_alerts a WHERE a.source_alert_id IN (SELECT source_alert_ref FROM stg_cases)
""",
    STAGING_VIEWS,
)
