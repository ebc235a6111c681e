"""Correlation across feeds: case links, detection times, automation credit,
system resolution, escalation, review attribution and time buckets.

Joins are declared as equi-joins and left to Catalyst and AQE: a side that
turns out small at run time is broadcast after being measured, otherwise
both sides shuffle on the key and AQE splits skewed partitions (one noisy
firewall host can raise a large share of all alerts, and unmatched NULL keys
share one partition).  None of the joins looks at tenant unless
``tenant_scoped=True`` is asked for, so repeated hostnames or two cases
naming one alert multiply alert rows, as in the published facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import shift_name, utc_date, utc_month

AUTO_CLOSE_WORKFLOW = "auto-close-incident"


def case_alert_links(stg_cases: DataFrame) -> DataFrame:
    """``stg_case_alert_links``: (case, alert) for every case naming an alert.

    The named alert need not exist; several cases may name the same alert.
    """
    return stg_cases.where(F.col("source_alert_ref").isNotNull()).select(
        "source_case_id", F.col("source_alert_ref").alias("source_alert_id")
    )


def _case_refs(stg_cases: DataFrame) -> DataFrame:
    """Case links carrying the case attributes the alert correlation needs."""
    return stg_cases.where(F.col("source_alert_ref").isNotNull()).select(
        F.col("source_alert_ref").alias("_ref_alert_id"),
        F.col("source_case_id").alias("linked_case_id"),
        F.col("tenant_id").alias("_case_tenant_id"),
        F.col("occurred_at").alias("_case_occurred_at"),
        F.col("opened_at").alias("_case_opened_at"),
        F.col("assigned_analyst").alias("_case_analyst"),
    )


def first_alerts(stg_cases: DataFrame, stg_alerts: DataFrame) -> DataFrame:
    """Per linked case, the earliest linked alert time at or after ``occurred_at``.

    Only cases whose named alert exists get a row.  An alert earlier than the
    occurrence never yields a negative detection time: it is ignored, and the
    value is NULL when no alert qualifies.  Aggregated per case after one
    join on the alert id (partial aggregation runs before the shuffle).
    """
    refs = _case_refs(stg_cases).select("_ref_alert_id", "linked_case_id", "_case_occurred_at")
    alerts = stg_alerts.select(F.col("source_alert_id").alias("_ref_alert_id"), "event_at")
    linked = refs.join(alerts, "_ref_alert_id", "inner")
    qualifying = F.when(F.col("event_at") >= F.col("_case_occurred_at"), F.col("event_at"))
    return linked.groupBy(F.col("linked_case_id").alias("source_case_id")).agg(
        F.min(qualifying).alias("first_alert_at")
    )


def auto_close_runs(stg_runs: DataFrame, workflow: str = AUTO_CLOSE_WORKFLOW) -> DataFrame:
    """Per case, the successful auto-close run credited with closing it.

    Runs of exactly ``workflow`` with result ``success`` and a case id count;
    the credited run is the smallest run id in binary text order (run times
    play no part).
    """
    runs = stg_runs.where(
        (F.col("workflow_name") == workflow)
        & (F.col("result_status") == "success")
        & F.col("case_id").isNotNull()
    )
    return runs.groupBy(F.col("case_id").alias("source_case_id")).agg(
        F.min("source_run_id").alias("auto_closed_by_run_id")
    )


def with_systems(alerts: DataFrame, stg_systems: DataFrame, tenant_scoped: bool = False) -> DataFrame:
    """Add ``system_id`` by exact hostname: k matching systems give k rows, none gives NULL."""
    systems = stg_systems.select(
        F.col("hostname").alias("_sys_hostname"),
        "system_id",
        F.col("tenant_id").alias("_sys_tenant_id"),
    )
    condition = alerts["hostname"] == systems["_sys_hostname"]
    if tenant_scoped:
        condition = condition & (alerts["tenant_id"] == systems["_sys_tenant_id"])
    return alerts.join(systems, condition, "left").drop("_sys_hostname", "_sys_tenant_id")


def resolve_systems(stg_alerts: DataFrame, stg_systems: DataFrame, tenant_scoped: bool = False) -> DataFrame:
    """Entity resolution of alerts to monitored systems by exact hostname.

    One row per (alert, matching system); an alert without a match keeps one
    row with a NULL ``system_id``.  Tenant and monitoring interval are ignored
    unless ``tenant_scoped``.
    """
    alerts = stg_alerts.select("source_alert_id", "hostname", "tenant_id")
    return with_systems(alerts, stg_systems, tenant_scoped).select("source_alert_id", "system_id")


def alert_case_rows(
    stg_alerts: DataFrame,
    stg_cases: DataFrame,
    tenant_scoped: bool = False,
    fallback_product: str = "FortiEDR",
) -> DataFrame:
    """Alerts joined to the cases naming them, with escalation, review and buckets.

    One row per (alert, linking case), or one row with NULL ``linked_case_id``.
    A link forces triage ``escalated``.  The reviewer and the review time come
    from the vendor; for ``fallback_product`` alerts each falls back
    independently to the linked case's analyst and opening time.  Shifts,
    dates and months are UTC.
    """
    refs = _case_refs(stg_cases)
    condition = stg_alerts["source_alert_id"] == refs["_ref_alert_id"]
    if tenant_scoped:
        condition = condition & (stg_alerts["tenant_id"] == refs["_case_tenant_id"])
    joined = stg_alerts.join(refs, condition, "left")
    linked = F.col("linked_case_id").isNotNull()
    falls_back = linked & (F.col("source_product") == fallback_product)
    reviewed_at = F.coalesce(F.col("reviewed_at"), F.when(falls_back, F.col("_case_opened_at")))
    reviewer = F.coalesce(F.col("reviewed_by"), F.when(falls_back, F.col("_case_analyst")))
    rows = joined.select(
        "source_alert_id",
        "tenant_id",
        "source_product",
        "detection_name",
        "severity",
        "event_at",
        F.when(linked, F.lit("escalated")).otherwise(F.col("triage_status")).alias("triage_status"),
        "resolution",
        "hostname",
        "linked_case_id",
        reviewed_at.alias("reviewed_at"),
        reviewer.alias("reviewed_by_analyst"),
        linked.alias("escalated_to_incident"),
    )
    return rows.select(
        "*",
        shift_name(F.col("reviewed_at")).alias("review_shift_name"),
        utc_date(F.col("reviewed_at")).alias("review_shift_date"),
        utc_date(F.col("event_at")).alias("event_date_utc"),
        utc_month(F.col("event_at")).alias("metric_month"),
    )


def mark_escalations(stg_alerts: DataFrame, stg_cases: DataFrame, tenant_scoped: bool = False) -> DataFrame:
    """Alerts marked as escalated when a case names them (one row per linking case)."""
    return alert_case_rows(stg_alerts, stg_cases, tenant_scoped).select(
        "source_alert_id", "linked_case_id", "triage_status", "escalated_to_incident"
    )


def attribute_reviews(stg_alerts: DataFrame, stg_cases: DataFrame, tenant_scoped: bool = False) -> DataFrame:
    """Reviewer and review time per (alert, linking case), with the FortiEDR fallback."""
    return alert_case_rows(stg_alerts, stg_cases, tenant_scoped).select(
        "source_alert_id", "linked_case_id", "reviewed_at", "reviewed_by_analyst"
    )


def bucket_alert_times(stg_alerts: DataFrame, stg_cases: DataFrame, tenant_scoped: bool = False) -> DataFrame:
    """UTC review shift and date, event date and event month per (alert, linking case)."""
    return alert_case_rows(stg_alerts, stg_cases, tenant_scoped).select(
        "source_alert_id",
        "linked_case_id",
        "review_shift_name",
        "review_shift_date",
        "event_date_utc",
        "metric_month",
    )
