"""DuckDB statements of the exact analytics queries, over the raw tables.

These use the direct formulations - whole-host windows, per-day interval
tests, full sorts for percentiles - that the Spark operators avoid at scale,
so each statement checks its operator by a different route.
"""

from __future__ import annotations

from watchfloor.operators.kpis_sql import PUBLISHED_VIEWS
from watchfloor.operators.normalize_sql import STAGING_VIEWS, with_views

NOISY_HOSTS_TOP10_SQL = with_views(
    """
SELECT tenant_id, metric_month, CAST(rank AS INTEGER) AS rank, hostname, alert_count FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, metric_month ORDER BY alert_count DESC, hostname) AS rank
    FROM (SELECT tenant_id, CAST(date_trunc('month', event_at) AS DATE) AS metric_month, hostname,
                 count(*) AS alert_count
          FROM stg_alerts WHERE hostname IS NOT NULL AND event_at IS NOT NULL GROUP BY 1, 2, 3) c
) r WHERE rank <= 10
""",
    STAGING_VIEWS,
)

TOP_DETECTIONS_MONTHLY_SQL = with_views(
    """
SELECT tenant_id, metric_month, CAST(rank AS INTEGER) AS rank, detection_name, alert_count, false_positive_alerts FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, metric_month ORDER BY alert_count DESC, detection_name) AS rank
    FROM (SELECT tenant_id, CAST(date_trunc('month', event_at) AS DATE) AS metric_month, detection_name,
                 count(*) AS alert_count, count(*) FILTER (WHERE resolution = 'false_positive') AS false_positive_alerts
          FROM stg_alerts WHERE detection_name IS NOT NULL AND event_at IS NOT NULL GROUP BY 1, 2, 3) c
) r WHERE rank <= 5
""",
    STAGING_VIEWS,
)

HOST_ALERT_BURSTS_SQL = with_views(
    """
SELECT tenant_id, hostname, min(event_at) AS burst_start, max(event_at) AS burst_end, count(*) AS alert_count,
       count(DISTINCT detection_name) AS distinct_detections
FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_at) - epoch_us(prev) > 30 * 60000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY tenant_id, hostname ORDER BY event_at ROWS UNBOUNDED PRECEDING) AS burst_no
    FROM (SELECT tenant_id, hostname, event_at, detection_name,
                 lag(event_at) OVER (PARTITION BY tenant_id, hostname ORDER BY event_at) AS prev
          FROM stg_alerts WHERE hostname IS NOT NULL AND event_at IS NOT NULL) a
) b
GROUP BY tenant_id, hostname, burst_no
HAVING count(*) >= 10
""",
    STAGING_VIEWS,
)

DAILY_VOLUME_ANOMALIES_SQL = with_views(
    """
WITH counts AS (
    SELECT tenant_id, CAST(event_at AS DATE) AS day, count(*) AS n FROM stg_alerts
    WHERE event_at IS NOT NULL GROUP BY 1, 2
),
spans AS (SELECT tenant_id, min(day) AS lo, max(day) AS hi FROM counts GROUP BY 1),
days AS (
    SELECT tenant_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
           AS day FROM spans
),
series AS (
    SELECT d.tenant_id, d.day, coalesce(c.n, 0) AS alert_count FROM days d
    LEFT JOIN counts c ON c.tenant_id = d.tenant_id AND c.day = d.day
),
scored AS (
    SELECT *, row_number() OVER w AS position,
           avg(alert_count) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
           stddev_pop(alert_count) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_stddev
    FROM series WINDOW w AS (PARTITION BY tenant_id ORDER BY day)
)
SELECT tenant_id, day, alert_count, baseline_mean, baseline_stddev,
       alert_count > baseline_mean + 3 * baseline_stddev AND alert_count >= 10 AS is_anomaly
FROM scored WHERE position > 28
""",
    STAGING_VIEWS,
)

SYSTEMS_DAILY_COVERAGE_SQL = with_views(
    """
WITH days AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day
),
tenants AS (SELECT DISTINCT tenant_id FROM fact_customer_systems)
SELECT t.tenant_id, d.day,
       (SELECT count(*) FROM fact_customer_systems f
        WHERE f.tenant_id = t.tenant_id
          AND f.monitored_from <= CAST(d.day AS TIMESTAMP) + INTERVAL 86399 SECOND
          AND (f.monitored_to IS NULL OR f.monitored_to >= CAST(d.day AS TIMESTAMP) + INTERVAL 86399 SECOND))
       AS systems_under_monitoring
FROM tenants t CROSS JOIN days d
""",
    PUBLISHED_VIEWS,
)


def _nearest_rank_pick(value: str, numerator: int, denominator: int) -> str:
    """Value at position ceil(numerator/denominator * n) in ascending order, exact integer rank."""
    return (
        f"max({value}) FILTER (WHERE rn = (n * {numerator} + {denominator - 1}) // {denominator})"
    )


MTTD_MTTR_PERCENTILES_MONTHLY_SQL = with_views(
    f"""
WITH keyed AS (
    SELECT CAST(date_trunc('month', opened_at) AS DATE) AS metric_month, tenant_id, mttd_minutes, mttr_minutes
    FROM fact_incidents
),
d AS (
    SELECT metric_month, tenant_id, mttd_minutes AS v,
           row_number() OVER (PARTITION BY metric_month, tenant_id ORDER BY mttd_minutes) AS rn,
           count(*) OVER (PARTITION BY metric_month, tenant_id) AS n
    FROM keyed WHERE mttd_minutes IS NOT NULL
),
r AS (
    SELECT metric_month, tenant_id, mttr_minutes AS v,
           row_number() OVER (PARTITION BY metric_month, tenant_id ORDER BY mttr_minutes) AS rn,
           count(*) OVER (PARTITION BY metric_month, tenant_id) AS n
    FROM keyed WHERE mttr_minutes IS NOT NULL
),
dp AS (SELECT metric_month, tenant_id, {_nearest_rank_pick('v', 1, 2)} AS median_mttd_minutes,
              {_nearest_rank_pick('v', 9, 10)} AS p90_mttd_minutes FROM d GROUP BY 1, 2),
rp AS (SELECT metric_month, tenant_id, {_nearest_rank_pick('v', 1, 2)} AS median_mttr_minutes,
              {_nearest_rank_pick('v', 9, 10)} AS p90_mttr_minutes FROM r GROUP BY 1, 2),
g AS (SELECT metric_month, tenant_id, count(mttd_minutes) AS mttd_n, count(mttr_minutes) AS mttr_n
      FROM keyed GROUP BY 1, 2)
SELECT g.metric_month, g.tenant_id, g.mttd_n, dp.median_mttd_minutes, dp.p90_mttd_minutes,
       g.mttr_n, rp.median_mttr_minutes, rp.p90_mttr_minutes
FROM g
LEFT JOIN dp ON dp.metric_month IS NOT DISTINCT FROM g.metric_month AND dp.tenant_id = g.tenant_id
LEFT JOIN rp ON rp.metric_month IS NOT DISTINCT FROM g.metric_month AND rp.tenant_id = g.tenant_id
""",
    PUBLISHED_VIEWS,
)

ANALYST_REVIEW_LATENCY_SQL = with_views(
    f"""
WITH l AS (
    SELECT reviewed_by AS analyst, CAST(date_trunc('month', reviewed_at) AS DATE) AS metric_month,
           (epoch_us(reviewed_at) - epoch_us(event_at)) / 60000000.0::DOUBLE AS v
    FROM stg_alerts WHERE event_at IS NOT NULL AND reviewed_at IS NOT NULL AND reviewed_by IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY analyst, metric_month ORDER BY v) AS rn,
           count(*) OVER (PARTITION BY analyst, metric_month) AS n
    FROM l
)
SELECT analyst, metric_month, count(*) AS reviews,
       {_nearest_rank_pick('v', 1, 2)} AS median_review_minutes,
       {_nearest_rank_pick('v', 9, 10)} AS p90_review_minutes
FROM ranked GROUP BY 1, 2
""",
    STAGING_VIEWS,
)

_FACT_RUNS = """
SELECT r.*, (epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1000000.0::DOUBLE AS runtime_seconds,
       r.source_run_id IN (SELECT auto_closed_by_run_id FROM fact_incidents WHERE auto_closed_by_run_id IS NOT NULL)
           AS auto_closed_incident
FROM stg_runs r
"""

AUTOMATION_SUCCESS_BY_WORKFLOW_SQL = with_views(
    """
SELECT workflow_name, CAST(date_trunc('month', started_at) AS DATE) AS metric_month,
       count(*) AS runs, count(*) FILTER (WHERE result_status = 'success') AS successes,
       CAST(count(*) FILTER (WHERE result_status = 'success') AS DOUBLE) / count(*) AS success_rate,
       avg(runtime_seconds) AS mean_runtime_seconds,
       count(*) FILTER (WHERE auto_closed_incident) AS auto_closed_incidents
FROM fact_runs GROUP BY 1, 2
""",
    dict(PUBLISHED_VIEWS, stg_runs=STAGING_VIEWS["stg_runs"], fact_runs=_FACT_RUNS),
)

DRILL_AUTOMATION_RUNS_SQL = with_views(
    """
SELECT source_run_id, tenant_id, workflow_name, result_status, started_at, ended_at, runtime_seconds,
       auto_closed_incident, alert_id AS related_alert_id, case_id AS related_case_id
FROM fact_runs
""",
    dict(PUBLISHED_VIEWS, stg_runs=STAGING_VIEWS["stg_runs"], fact_runs=_FACT_RUNS),
)

CASE_REOPEN_MONTHLY_SQL = """
WITH entries AS (
    SELECT source_case_id, CAST(k AS DECIMAL(20,6)) AS at_seconds,
           json_extract_string(payload, '$.modification_history."' || k || '".action') AS action
    FROM dfir_iris_cases, unnest(json_keys(payload, '$.modification_history')) AS t(k)
),
bounds AS (
    SELECT c.source_case_id, c.tenant_id,
           min(e.at_seconds) FILTER (WHERE e.action = 'case closed') AS first_closed,
           max(e.at_seconds) FILTER (WHERE e.action = 'case opened') AS opened,
           max(e.at_seconds) FILTER (WHERE e.action = 'case closed') AS closed
    FROM dfir_iris_cases c LEFT JOIN entries e USING (source_case_id)
    GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', make_timestamp(CAST(opened * 1000000 AS BIGINT))) AS DATE) AS metric_month, tenant_id,
       count(*) AS cases,
       count(closed) AS closed_cases,
       count(*) FILTER (WHERE opened > first_closed) AS reopened_cases,
       CASE WHEN count(closed) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE opened > first_closed) AS DOUBLE) / count(closed) END AS reopen_rate,
       count(*) FILTER (WHERE opened > closed) AS still_reopened_cases
FROM bounds GROUP BY 1, 2
"""

CROSS_TENANT_ALERTS_SQL = with_views(
    """
SELECT CAST(date_trunc('month', a.event_at) AS DATE) AS metric_month, a.tenant_id, s.tenant_id AS system_tenant_id,
       count(DISTINCT a.source_alert_id) AS alert_count, count(DISTINCT s.system_id) AS system_count
FROM stg_alerts a JOIN stg_systems s ON s.hostname = a.hostname
WHERE a.tenant_id <> s.tenant_id
GROUP BY 1, 2, 3
""",
    STAGING_VIEWS,
)

SLA_BREACHES_MONTHLY_SQL = with_views(
    """
SELECT CAST(date_trunc('month', opened_at) AS DATE) AS metric_month, tenant_id, severity,
       CASE severity WHEN 'critical' THEN 240.0 WHEN 'high' THEN 480.0 WHEN 'medium' THEN 1440.0
                     WHEN 'low' THEN 4320.0 END::DOUBLE AS target_minutes,
       count(*) AS resolved_incidents,
       count(*) FILTER (WHERE mttr_minutes > CASE severity WHEN 'critical' THEN 240.0 WHEN 'high' THEN 480.0
                                               WHEN 'medium' THEN 1440.0 WHEN 'low' THEN 4320.0 END) AS breached_incidents,
       CAST(count(*) FILTER (WHERE mttr_minutes > CASE severity WHEN 'critical' THEN 240.0 WHEN 'high' THEN 480.0
                                                    WHEN 'medium' THEN 1440.0 WHEN 'low' THEN 4320.0 END) AS DOUBLE)
           / count(*) AS breach_rate
FROM fact_incidents WHERE mttr_minutes IS NOT NULL
GROUP BY 1, 2, 3, 4
""",
    PUBLISHED_VIEWS,
)

AUTOMATION_BACKLOG_DAILY_SQL = """
WITH runs AS (
    SELECT payload->>'$.workflow.name' AS workflow_name,
           payload->>'$.status' AS status,
           to_timestamp(CAST(payload->>'$.started_at' AS BIGINT)) AS started_at,
           to_timestamp(CAST(payload->>'$.completed_at' AS BIGINT)) AS ended_at
    FROM shuffle_runs
),
span AS (
    SELECT CAST(least(min(started_at), min(ended_at)) AS DATE) AS first_day,
           CAST(greatest(max(started_at), max(ended_at)) AS DATE) AS last_day
    FROM runs
),
grid AS (
    SELECT workflow_name, CAST(day AS DATE) AS day
    FROM (SELECT DISTINCT workflow_name FROM runs), span, generate_series(first_day, last_day, INTERVAL 1 DAY) AS days(day)
)
SELECT g.workflow_name, g.day, count(r.started_at) AS open_runs, min(r.started_at) AS oldest_started_at
FROM grid AS g
LEFT JOIN runs AS r
  ON r.workflow_name IS NOT DISTINCT FROM g.workflow_name
 AND r.started_at < g.day + INTERVAL 1 DAY
 AND (r.ended_at >= g.day + INTERVAL 1 DAY AND r.ended_at > r.started_at
      OR r.ended_at IS NULL AND r.status IN ('EXECUTING', 'WAITING'))
GROUP BY g.workflow_name, g.day
"""
