"""DuckDB statements of the KPI rollups, over the raw tables.

The systems count uses the direct interval test for every tenant-month; the
Spark operator uses a running sum of interval starts and ends, so the two
formulations check each other.
"""

from __future__ import annotations

from watchfloor.operators.facts_sql import FACT_ALERTS_SQL, FACT_CUSTOMER_SYSTEMS_SQL, FACT_INCIDENTS_SQL
from watchfloor.operators.normalize_sql import with_views

_INCIDENT_MONTHLY_BODY = """
SELECT CAST(date_trunc('month', opened_at) AS DATE) AS metric_month, tenant_id,
       count(*) AS incidents_per_month,
       count(*) FILTER (WHERE case_outcome = 'true_positive') AS true_positive_incidents,
       count(mttd_us) AS mttd_incident_count,
       CAST(sum(mttd_us) AS DOUBLE) / 60000000.0::DOUBLE AS total_mttd_minutes,
       CAST(sum(mttd_us) AS DOUBLE) / (count(mttd_us) * 60000000.0::DOUBLE) AS mean_mttd_minutes,
       count(mttr_us) AS mttr_incident_count,
       CAST(sum(mttr_us) AS DOUBLE) / 60000000.0::DOUBLE AS total_mttr_minutes,
       CAST(sum(mttr_us) AS DOUBLE) / (count(mttr_us) * 60000000.0::DOUBLE) AS mean_mttr_minutes,
       count(*) FILTER (WHERE closure_mode = 'automation') AS automatically_closed_incidents
FROM (SELECT *, epoch_us(first_alert_at) - epoch_us(occurred_at) AS mttd_us,
                epoch_us(closed_at) - epoch_us(opened_at) AS mttr_us
      FROM fact_incidents) i
GROUP BY 1, 2
"""

_ALERT_MONTHLY_BODY = """
SELECT metric_month, tenant_id,
       count(*) AS total_alert_volume,
       count(*) FILTER (WHERE resolution = 'false_positive') AS false_positives,
       count(*) FILTER (WHERE resolution = 'true_positive') AS true_positive_alerts,
       count(*) FILTER (WHERE resolution IN ('true_positive', 'false_positive')) AS resolved_tp_fp_alerts,
       count(*) FILTER (WHERE escalated_to_incident) AS escalated_alerts
FROM fact_alerts GROUP BY 1, 2
"""

_SPINE_BODY = """
SELECT t.tenant_id, CAST(unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)
       AS metric_month
FROM (SELECT DISTINCT tenant_id FROM activity) t
CROSS JOIN (SELECT min(metric_month) AS lo, max(metric_month) AS hi FROM activity) b
"""

_ACTIVITY_BODY = """
SELECT tenant_id, metric_month FROM incident_monthly
UNION ALL SELECT tenant_id, metric_month FROM alert_monthly
UNION ALL SELECT tenant_id, CAST(date_trunc('month', monitored_from) AS DATE) FROM fact_customer_systems
UNION ALL SELECT tenant_id, CAST(date_trunc('month', monitored_to) AS DATE) FROM fact_customer_systems
          WHERE monitored_to IS NOT NULL
"""

_SYSTEMS_BODY = """
SELECT s.metric_month, s.tenant_id, count(f.system_id) AS systems_under_monitoring
FROM month_spine s
LEFT JOIN fact_customer_systems f
  ON f.tenant_id = s.tenant_id
 AND f.monitored_from <= CAST(s.metric_month AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 1 SECOND
 AND (f.monitored_to IS NULL
      OR f.monitored_to >= CAST(s.metric_month AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 1 SECOND)
GROUP BY 1, 2
"""

_KPI_BODY = """
SELECT s.metric_month, s.tenant_id,
       coalesce(i.incidents_per_month, 0) AS incidents_per_month,
       coalesce(i.true_positive_incidents, 0) AS true_positive_incidents,
       coalesce(a.false_positives, 0) AS false_positives,
       coalesce(a.true_positive_alerts, 0) AS true_positive_alerts,
       coalesce(a.resolved_tp_fp_alerts, 0) AS resolved_tp_fp_alerts,
       coalesce(a.escalated_alerts, 0) AS escalated_alerts,
       CASE WHEN coalesce(a.resolved_tp_fp_alerts, 0) = 0 THEN NULL
            ELSE a.false_positives::DOUBLE / a.resolved_tp_fp_alerts END AS false_positive_rate,
       CASE WHEN coalesce(a.resolved_tp_fp_alerts, 0) = 0 THEN NULL
            ELSE a.true_positive_alerts::DOUBLE / a.resolved_tp_fp_alerts END AS true_positive_rate,
       CASE WHEN coalesce(a.total_alert_volume, 0) = 0 THEN NULL
            ELSE a.escalated_alerts::DOUBLE / a.total_alert_volume END AS incident_escalation_rate,
       coalesce(i.mttd_incident_count, 0) AS mttd_incident_count,
       coalesce(i.total_mttd_minutes, 0) AS total_mttd_minutes,
       i.mean_mttd_minutes,
       coalesce(i.mttr_incident_count, 0) AS mttr_incident_count,
       coalesce(i.total_mttr_minutes, 0) AS total_mttr_minutes,
       i.mean_mttr_minutes,
       coalesce(m.systems_under_monitoring, 0) AS systems_under_monitoring,
       coalesce(i.automatically_closed_incidents, 0) AS automatically_closed_incidents,
       coalesce(a.total_alert_volume, 0) AS total_alert_volume
FROM month_spine s
LEFT JOIN incident_monthly i ON i.metric_month = s.metric_month AND i.tenant_id = s.tenant_id
LEFT JOIN alert_monthly a ON a.metric_month = s.metric_month AND a.tenant_id = s.tenant_id
LEFT JOIN systems_under_monitoring m ON m.metric_month = s.metric_month AND m.tenant_id = s.tenant_id
"""

# Named statements in dependency order; every later statement may read the earlier ones.
FACT_VIEWS = {
    "fact_incidents": FACT_INCIDENTS_SQL,
    "fact_alerts": FACT_ALERTS_SQL,
    "fact_customer_systems": FACT_CUSTOMER_SYSTEMS_SQL,
}
ROLLUP_VIEWS = dict(
    FACT_VIEWS,
    incident_monthly=_INCIDENT_MONTHLY_BODY,
    alert_monthly=_ALERT_MONTHLY_BODY,
    activity=_ACTIVITY_BODY,
    month_spine=_SPINE_BODY,
    systems_under_monitoring=_SYSTEMS_BODY,
    kpi_monthly=_KPI_BODY,
)

INCIDENT_MONTHLY_SQL = with_views(_INCIDENT_MONTHLY_BODY, {"fact_incidents": FACT_INCIDENTS_SQL})
ALERT_MONTHLY_SQL = with_views(_ALERT_MONTHLY_BODY, {"fact_alerts": FACT_ALERTS_SQL})
MONTH_SPINE_SQL = with_views("SELECT * FROM month_spine", ROLLUP_VIEWS)
SYSTEMS_UNDER_MONITORING_SQL = with_views("SELECT * FROM systems_under_monitoring", ROLLUP_VIEWS)
KPI_MONTHLY_SQL = with_views("SELECT * FROM kpi_monthly", ROLLUP_VIEWS)

ALERT_VOLUME_BY_SOURCE_MONTHLY_SQL = with_views(
    """SELECT metric_month, tenant_id, source_product, count(*) AS alert_count
FROM fact_alerts GROUP BY 1, 2, 3""",
    {"fact_alerts": FACT_ALERTS_SQL},
)

ALERT_REVIEWS_BY_SHIFT_SQL = with_views(
    """SELECT review_shift_date AS shift_date, review_shift_name AS shift_name, tenant_id,
       reviewed_by_analyst AS analyst, count(*) AS reviewed_alert_count
FROM fact_alerts WHERE reviewed_at IS NOT NULL GROUP BY 1, 2, 3, 4""",
    {"fact_alerts": FACT_ALERTS_SQL},
)

PUBLISHED_VIEWS = dict(
    ROLLUP_VIEWS,
    alert_volume_by_source_monthly="""SELECT metric_month, tenant_id, source_product, count(*) AS alert_count
FROM fact_alerts GROUP BY 1, 2, 3""",
    alert_reviews_by_shift="""SELECT review_shift_date AS shift_date, review_shift_name AS shift_name, tenant_id,
       reviewed_by_analyst AS analyst, count(*) AS reviewed_alert_count
FROM fact_alerts WHERE reviewed_at IS NOT NULL GROUP BY 1, 2, 3, 4""",
)
