"""DuckDB statements of the delivery landing outputs and the snapshot merge."""

from __future__ import annotations

from watchfloor.operators.kpis_sql import KPI_MONTHLY_SQL

_REASON = r"""
CASE WHEN source_alert_id IS NULL THEN 'missing_alert_id'
     WHEN tenant_id IS NULL THEN 'missing_tenant'
     WHEN source_product IS NULL THEN 'missing_product'
     WHEN source_event_time IS NULL THEN 'missing_event_time'
     WHEN payload IS NULL THEN 'missing_payload'
     WHEN NOT json_valid(payload) THEN 'malformed_payload'
     WHEN NOT regexp_matches(payload, '^\s*\{') THEN 'malformed_payload'
END
"""

_CHECKED = f"""
SELECT DISTINCT delivery_seq, source_alert_id, tenant_id, source_product,
       source_event_time AT TIME ZONE 'UTC' AS source_event_time, received_at AT TIME ZONE 'UTC' AS received_at,
       payload, {_REASON} AS reason
FROM alert_deliveries
"""

LAND_ALERT_DELIVERIES_SQL = f"""
SELECT delivery_seq, source_alert_id, tenant_id, source_product, source_event_time, received_at, payload
FROM ({_CHECKED}) c WHERE reason IS NULL
"""

QUARANTINE_ALERT_DELIVERIES_SQL = f"""
SELECT delivery_seq, source_alert_id, reason, received_at, payload
FROM ({_CHECKED}) c WHERE reason IS NOT NULL
"""

STREAM_ALERT_VOLUME_HOURLY_SQL = f"""
SELECT tenant_id, source_product, date_trunc('hour', source_event_time) AS window_start,
       date_trunc('hour', source_event_time) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT source_alert_id) AS alert_count
FROM ({LAND_ALERT_DELIVERIES_SQL}) v GROUP BY 1, 2, 3, 4
"""

UPSERT_ALERT_SNAPSHOT_SQL = f"""
WITH polls AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_alert_id ORDER BY received_at DESC, delivery_seq DESC) AS rn
        FROM ({LAND_ALERT_DELIVERIES_SQL}) v
    ) r WHERE rn = 1
),
snapshot AS (
    SELECT source_alert_id, tenant_id, source_product, source_event_time AT TIME ZONE 'UTC' AS source_event_time,
           extracted_at AT TIME ZONE 'UTC' AS extracted_at, payload
    FROM siem_alerts
),
merged AS (
    SELECT coalesce(s.source_alert_id, p.source_alert_id) AS source_alert_id, s.tenant_id AS s_tenant,
           s.source_product AS s_product, s.source_event_time AS s_event, s.extracted_at AS s_extracted,
           s.payload AS s_payload, p.*,
           p.source_alert_id IS NOT NULL AND (s.extracted_at IS NULL OR NOT (s.extracted_at > p.received_at))
               AS take_poll
    FROM snapshot s FULL OUTER JOIN polls p ON p.source_alert_id = s.source_alert_id
)
SELECT source_alert_id,
       CASE WHEN take_poll THEN tenant_id ELSE s_tenant END AS tenant_id,
       CASE WHEN take_poll THEN source_product ELSE s_product END AS source_product,
       CASE WHEN take_poll THEN source_event_time ELSE s_event END AS source_event_time,
       CASE WHEN take_poll THEN received_at ELSE s_extracted END AS extracted_at,
       CASE WHEN take_poll THEN payload ELSE s_payload END AS payload
FROM merged
"""

# The refreshed KPIs: the KPI statement over the merged snapshot in place of the raw alerts.
INCREMENTAL_KPI_REFRESH_SQL = f"""
WITH siem_alerts AS ({UPSERT_ALERT_SNAPSHOT_SQL})
SELECT * FROM ({KPI_MONTHLY_SQL}) k
"""
