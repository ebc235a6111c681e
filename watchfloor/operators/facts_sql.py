"""DuckDB statements of the fact tables, over the raw tables."""

from __future__ import annotations

from watchfloor.operators.correlate_sql import AUTO_CLOSE_RUNS_SQL, FIRST_ALERTS_SQL, bucketed_rows_sql
from watchfloor.operators.normalize_sql import STAGING_VIEWS, with_views

_FACT_INCIDENTS_BODY = """
SELECT c.source_case_id, c.tenant_id, c.severity, c.status, c.occurred_at, c.opened_at, c.closed_at,
       c.case_outcome, c.assigned_team, c.assigned_analyst,
       c.close_principal AS closed_by,
       CASE WHEN c.close_principal = 'shuffle-bot' THEN r.auto_closed_by_run_id END AS auto_closed_by_run_id,
       CASE WHEN c.close_principal = 'shuffle-bot' THEN 'automation'
            WHEN c.closed_at IS NOT NULL THEN 'analyst' ELSE 'open' END AS closure_mode,
       f.first_alert_at,
       (epoch_us(f.first_alert_at) - epoch_us(c.occurred_at)) / 60000000.0::DOUBLE AS mttd_minutes,
       (epoch_us(c.closed_at) - epoch_us(c.opened_at)) / 60000000.0::DOUBLE AS mttr_minutes
FROM stg_cases c
LEFT JOIN first_alerts f USING (source_case_id)
LEFT JOIN auto_close_runs r USING (source_case_id)
"""

FACT_INCIDENTS_SQL = with_views(
    _FACT_INCIDENTS_BODY,
    dict(STAGING_VIEWS, first_alerts=FIRST_ALERTS_SQL, auto_close_runs=AUTO_CLOSE_RUNS_SQL),
)


def fact_alerts_sql(tenant_scoped: bool = False) -> str:
    scope = "AND s.tenant_id = r.tenant_id" if tenant_scoped else ""
    body = f"""
SELECT r.source_alert_id, r.tenant_id, r.source_product, s.system_id, r.detection_name, r.severity,
       r.event_at, r.triage_status, r.resolution, r.linked_case_id, r.reviewed_at, r.reviewed_by_analyst,
       r.review_shift_name, r.review_shift_date, r.event_date_utc, r.metric_month, r.escalated_to_incident
FROM ({bucketed_rows_sql(tenant_scoped)}) r
LEFT JOIN stg_systems s ON s.hostname = r.hostname {scope}
"""
    return with_views(body, STAGING_VIEWS)


FACT_ALERTS_SQL = fact_alerts_sql(False)
FACT_ALERTS_TENANT_SCOPED_SQL = fact_alerts_sql(True)

FACT_CUSTOMER_SYSTEMS_SQL = with_views(
    "SELECT *, monitored_to IS NULL AS still_monitored FROM stg_systems", STAGING_VIEWS
)
