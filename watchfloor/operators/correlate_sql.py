"""DuckDB statements of the correlation outputs, over the raw tables."""

from __future__ import annotations

from watchfloor.operators.normalize_sql import STAGING_VIEWS, with_views

FIRST_ALERTS_SQL = with_views(
    """
SELECT c.source_case_id,
       min(a.event_at) FILTER (WHERE a.event_at >= c.occurred_at) AS first_alert_at
FROM stg_cases c JOIN stg_alerts a ON a.source_alert_id = c.source_alert_ref
GROUP BY c.source_case_id
""",
    STAGING_VIEWS,
)

AUTO_CLOSE_RUNS_SQL = with_views(
    """
SELECT case_id AS source_case_id, min(source_run_id) AS auto_closed_by_run_id
FROM stg_runs
WHERE workflow_name = 'auto-close-incident' AND result_status = 'success' AND case_id IS NOT NULL
GROUP BY case_id
""",
    STAGING_VIEWS,
)

RESOLVE_SYSTEMS_SQL = with_views(
    """
SELECT a.source_alert_id, s.system_id
FROM stg_alerts a LEFT JOIN stg_systems s ON s.hostname = a.hostname
""",
    STAGING_VIEWS,
)


def alert_case_rows_sql(tenant_scoped: bool = False) -> str:
    """(alert, linking case) rows with escalation, attributed review and UTC buckets."""
    scope = "AND c.tenant_id = a.tenant_id" if tenant_scoped else ""
    return f"""
SELECT a.source_alert_id, a.tenant_id, a.source_product, a.detection_name, a.severity, a.event_at,
       CASE WHEN c.source_case_id IS NOT NULL THEN 'escalated' ELSE a.triage_status END AS triage_status,
       a.resolution, a.hostname,
       c.source_case_id AS linked_case_id,
       coalesce(a.reviewed_at, CASE WHEN c.source_case_id IS NOT NULL AND a.source_product = 'FortiEDR'
                                    THEN c.opened_at END) AS reviewed_at,
       coalesce(a.reviewed_by, CASE WHEN c.source_case_id IS NOT NULL AND a.source_product = 'FortiEDR'
                                    THEN c.assigned_analyst END) AS reviewed_by_analyst,
       c.source_case_id IS NOT NULL AS escalated_to_incident
FROM stg_alerts a
LEFT JOIN stg_cases c ON c.source_alert_ref = a.source_alert_id {scope}
"""


def bucketed_rows_sql(tenant_scoped: bool = False) -> str:
    return f"""
SELECT r.*,
       CASE WHEN r.reviewed_at IS NULL THEN NULL
            WHEN hour(r.reviewed_at) BETWEEN 6 AND 13 THEN 'day'
            WHEN hour(r.reviewed_at) BETWEEN 14 AND 21 THEN 'evening'
            ELSE 'night' END AS review_shift_name,
       CAST(r.reviewed_at AS DATE) AS review_shift_date,
       CAST(r.event_at AS DATE) AS event_date_utc,
       CAST(date_trunc('month', r.event_at) AS DATE) AS metric_month
FROM ({alert_case_rows_sql(tenant_scoped)}) r
"""


ALERT_CASE_VIEWS = dict(STAGING_VIEWS, alert_case_rows=bucketed_rows_sql(False))

MARK_ESCALATIONS_SQL = with_views(
    "SELECT source_alert_id, linked_case_id, triage_status, escalated_to_incident FROM alert_case_rows",
    ALERT_CASE_VIEWS,
)

ATTRIBUTE_REVIEWS_SQL = with_views(
    "SELECT source_alert_id, linked_case_id, reviewed_at, reviewed_by_analyst FROM alert_case_rows",
    ALERT_CASE_VIEWS,
)

BUCKET_ALERT_TIMES_SQL = with_views(
    """SELECT source_alert_id, linked_case_id, review_shift_name, review_shift_date, event_date_utc, metric_month
FROM alert_case_rows""",
    ALERT_CASE_VIEWS,
)
