"""DuckDB statements of the staging tables over the raw tables.

They restate what the normalisation operators compute, in plain SQL over the
raw tables registered under their own names, so the tests can compare the
Spark results with an independent formulation.  Timestamps are returned as
zoneless UTC values.
"""

from __future__ import annotations


def with_views(body: str, views: dict[str, str]) -> str:
    """``WITH name AS (sql), ... body`` for the given named statements, in order."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    if body.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS q"
    return f"WITH {ctes}\n{body}"


def _leaf(path: str) -> str:
    return f"json_extract_string(payload, '$.{path}')"


# Instants from the payload's text leaves, as zoneless UTC timestamps.
def _epoch_millis(expr: str) -> str:
    return f"make_timestamp(CAST({expr} AS BIGINT) * 1000)"


def _epoch_seconds(expr: str) -> str:
    return f"make_timestamp(CAST(CAST({expr} AS DECIMAL(20,6)) * 1000000 AS BIGINT))"


def _iso(expr: str) -> str:
    return f"(CAST({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


def _utc(expr: str) -> str:
    return f"({expr} AT TIME ZONE 'UTC')"


CASE_LIFECYCLE_SQL = f"""
WITH entries AS (
    SELECT source_case_id,
           CAST(k AS DECIMAL(20,6)) AS at_seconds,
           json_extract_string(payload, '$.modification_history."' || k || '".action') AS action,
           json_extract_string(payload, '$.modification_history."' || k || '".user') AS actor
    FROM dfir_iris_cases, unnest(json_keys(payload, '$.modification_history')) AS t(k)
),
reduced AS (
    SELECT source_case_id,
           max(at_seconds) FILTER (WHERE action = 'case opened') AS opened_s,
           max(at_seconds) FILTER (WHERE action = 'case closed') AS closed_s,
           max(actor) FILTER (WHERE action = 'case closed') AS close_principal
    FROM entries GROUP BY source_case_id
)
SELECT c.source_case_id,
       {_epoch_seconds('r.opened_s')} AS opened_at,
       {_epoch_seconds('r.closed_s')} AS closed_at,
       r.close_principal
FROM dfir_iris_cases c LEFT JOIN reduced r USING (source_case_id)
"""

STG_CASES_SQL = f"""
WITH leaves AS (
    SELECT source_case_id, tenant_id,
           CAST({_leaf('severity_id')} AS INTEGER) AS severity_id,
           CAST({_leaf('state_id')} AS INTEGER) AS state_id,
           CAST({_leaf('status_id')} AS INTEGER) AS status_id,
           {_leaf('custom_attributes.soc.occurred_at')} AS occurred_text,
           {_leaf('custom_attributes.soc.assigned_team')} AS assigned_team,
           {_leaf('owner.user_name')} AS assigned_analyst,
           {_leaf('case_soc_id')} AS source_alert_ref
    FROM dfir_iris_cases
),
lifecycle AS ({CASE_LIFECYCLE_SQL})
SELECT l.source_case_id, l.tenant_id,
       CASE l.severity_id WHEN 4 THEN 'low' WHEN 1 THEN 'medium' WHEN 5 THEN 'high'
            WHEN 6 THEN 'critical' ELSE 'medium' END AS severity,
       CASE WHEN l.state_id = 9 THEN 'closed' ELSE 'open' END AS status,
       CASE WHEN l.state_id IS NOT NULL AND l.state_id <> 9 THEN NULL
            WHEN l.status_id IN (2, 4) THEN 'true_positive'
            WHEN l.status_id = 1 THEN 'false_positive'
            ELSE 'undetermined' END AS case_outcome,
       {_iso('l.occurred_text')} AS occurred_at,
       f.opened_at, f.closed_at,
       l.assigned_team, l.assigned_analyst, f.close_principal, l.source_alert_ref
FROM leaves l JOIN lifecycle f USING (source_case_id)
"""

STG_ALERTS_SQL = f"""
WITH leaves AS (
    SELECT source_alert_id, tenant_id, source_product,
           CASE WHEN source_product = 'FortiSIEM' THEN 'fsm'
                WHEN source_product = 'FortiEDR' THEN 'edr' ELSE 's1' END AS kind,
           payload
    FROM siem_alerts
),
fsm AS (
    SELECT source_alert_id, tenant_id, source_product,
           {_leaf('incidentTitle')} AS detection_name,
           CASE WHEN CAST({_leaf('eventSeverity')} AS INTEGER) >= 10 THEN 'critical'
                WHEN CAST({_leaf('eventSeverity')} AS INTEGER) >= 7 THEN 'high'
                WHEN CAST({_leaf('eventSeverity')} AS INTEGER) >= 4 THEN 'medium'
                ELSE 'low' END AS severity,
           {_epoch_millis(_leaf('incidentFirstSeen'))} AS event_at,
           CASE WHEN CAST({_leaf('incidentStatus')} AS INTEGER) <> 0 THEN 'closed' ELSE 'new' END AS triage_status,
           CASE CAST({_leaf('incidentReso')} AS INTEGER) WHEN 2 THEN 'true_positive'
                WHEN 3 THEN 'false_positive' ELSE 'undetermined' END AS resolution,
           NULLIF(regexp_extract({_leaf('incidentTarget')}, 'hostName:([^,]+)', 1), '') AS hostname,
           {_epoch_millis(_leaf('incidentClearedTime'))} AS reviewed_at,
           {_leaf('incidentClearedUser')} AS reviewed_by
    FROM leaves WHERE kind = 'fsm'
),
edr AS (
    SELECT source_alert_id, tenant_id, source_product,
           {_leaf('process')} AS detection_name,
           lower({_leaf('severity')}) AS severity,
           strptime({_leaf('firstSeen')}, '%Y-%m-%d %H:%M:%S') AS event_at,
           CASE WHEN lower({_leaf('handled')}) = 'true' THEN 'closed' ELSE 'new' END AS triage_status,
           CASE WHEN {_leaf('classification')} = 'Malicious' THEN 'true_positive'
                WHEN {_leaf('classification')} IN ('Safe', 'Likely Safe') THEN 'false_positive'
                ELSE 'undetermined' END AS resolution,
           {_leaf('deviceName')} AS hostname,
           CAST(NULL AS TIMESTAMP) AS reviewed_at,
           CAST(NULL AS VARCHAR) AS reviewed_by
    FROM leaves WHERE kind = 'edr'
),
s1 AS (
    SELECT source_alert_id, tenant_id, source_product,
           {_leaf('threatInfo.threatName')} AS detection_name,
           CASE WHEN {_leaf('threatInfo.confidenceLevel')} = 'malicious' THEN 'high' ELSE 'medium' END AS severity,
           {_iso(_leaf('createdAt'))} AS event_at,
           CASE WHEN {_leaf('threatInfo.incidentStatus')} = 'resolved' THEN 'closed'
                WHEN {_leaf('threatInfo.incidentStatus')} = 'in_progress' THEN 'in_progress'
                ELSE 'new' END AS triage_status,
           CASE WHEN {_leaf('threatInfo.analystVerdict')} IN ('true_positive', 'false_positive')
                THEN {_leaf('threatInfo.analystVerdict')} ELSE 'undetermined' END AS resolution,
           {_leaf('agentRealtimeInfo.agentComputerName')} AS hostname,
           {_iso(_leaf('threatTimeline.updatedAt'))} AS reviewed_at,
           {_leaf('threatTimeline.username')} AS reviewed_by
    FROM leaves WHERE kind = 's1'
)
SELECT * FROM fsm UNION ALL SELECT * FROM edr UNION ALL SELECT * FROM s1
"""

NORMALIZE_FORTISIEM_SQL = with_views("SELECT * FROM a WHERE source_product = 'FortiSIEM'", {"a": STG_ALERTS_SQL})
NORMALIZE_FORTIEDR_SQL = with_views("SELECT * FROM a WHERE source_product = 'FortiEDR'", {"a": STG_ALERTS_SQL})
NORMALIZE_SENTINELONE_SQL = with_views(
    "SELECT * FROM a WHERE source_product IS DISTINCT FROM 'FortiSIEM' AND source_product IS DISTINCT FROM 'FortiEDR'",
    {"a": STG_ALERTS_SQL},
)

STG_RUNS_SQL = f"""
SELECT source_run_id, tenant_id,
       {_leaf('workflow.name')} AS workflow_name,
       {_epoch_seconds(_leaf('started_at'))} AS started_at,
       {_epoch_seconds(_leaf('completed_at'))} AS ended_at,
       CASE WHEN {_leaf('status')} = 'FINISHED' THEN 'success' ELSE 'failure' END AS result_status,
       json_extract_string(CAST({_leaf('execution_argument')} AS JSON), '$.alert_id') AS alert_id,
       json_extract_string(CAST({_leaf('execution_argument')} AS JSON), '$.case_id') AS case_id
FROM shuffle_runs
"""

STG_SYSTEMS_SQL = f"""
SELECT system_id, tenant_id,
       {_leaf('sensor')} AS source_product,
       {_leaf('hostname')} AS hostname,
       {_iso(_leaf('enrolled_at'))} AS monitored_from,
       {_iso(_leaf('retired_at'))} AS monitored_to
FROM customer_systems
"""

STG_CASE_ALERT_LINKS_SQL = with_views(
    "SELECT source_case_id, source_alert_ref AS source_alert_id FROM c WHERE source_alert_ref IS NOT NULL",
    {"c": STG_CASES_SQL},
)

READ_RAW_FEED_SQL = f"""
SELECT source_alert_id, tenant_id, source_product,
       {_utc('source_event_time')} AS source_event_time, {_utc('extracted_at')} AS extracted_at, payload
FROM siem_alerts
"""

STAGING_VIEWS = {
    "stg_cases": STG_CASES_SQL,
    "stg_alerts": STG_ALERTS_SQL,
    "stg_runs": STG_RUNS_SQL,
    "stg_systems": STG_SYSTEMS_SQL,
}
