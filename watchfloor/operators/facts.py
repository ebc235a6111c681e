"""Fact tables: incidents, alerts, automation runs and monitored systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import minutes_between, seconds_between
from watchfloor.operators.correlate import (
    AUTO_CLOSE_WORKFLOW,
    alert_case_rows,
    auto_close_runs,
    first_alerts,
    with_systems,
)

AUTOMATION_USER = "shuffle-bot"

FACT_INCIDENT_COLUMNS = [
    "source_case_id",
    "tenant_id",
    "severity",
    "status",
    "occurred_at",
    "opened_at",
    "closed_at",
    "case_outcome",
    "assigned_team",
    "assigned_analyst",
    "closed_by",
    "auto_closed_by_run_id",
    "closure_mode",
    "first_alert_at",
    "mttd_minutes",
    "mttr_minutes",
]

FACT_ALERT_COLUMNS = [
    "source_alert_id",
    "tenant_id",
    "source_product",
    "system_id",
    "detection_name",
    "severity",
    "event_at",
    "triage_status",
    "resolution",
    "linked_case_id",
    "reviewed_at",
    "reviewed_by_analyst",
    "review_shift_name",
    "review_shift_date",
    "event_date_utc",
    "metric_month",
    "escalated_to_incident",
]


def fact_incidents(
    stg_cases: DataFrame,
    stg_alerts: DataFrame,
    stg_runs: DataFrame,
    automation_user: str = AUTOMATION_USER,
    workflow: str = AUTO_CLOSE_WORKFLOW,
) -> DataFrame:
    """One row per case with closure mode, credited run, detection time, MTTD and MTTR.

    closure_mode is ``automation`` when the closing principal is
    ``automation_user``, else ``analyst`` when the history has a closing, else
    ``open`` - it can disagree with ``status``.  The credited run is kept only
    for automation closures.  MTTD and MTTR are fractional minutes computed
    from exact microsecond differences; negative values are kept.
    """
    detected = first_alerts(stg_cases, stg_alerts)
    credited = auto_close_runs(stg_runs, workflow)
    cases = stg_cases.join(detected, "source_case_id", "left").join(credited, "source_case_id", "left")
    closure_mode = (
        F.when(F.col("close_principal") == automation_user, "automation")
        .when(F.col("closed_at").isNotNull(), "analyst")
        .otherwise("open")
    )
    return cases.select(
        "source_case_id",
        "tenant_id",
        "severity",
        "status",
        "occurred_at",
        "opened_at",
        "closed_at",
        "case_outcome",
        "assigned_team",
        "assigned_analyst",
        F.col("close_principal").alias("closed_by"),
        F.when(closure_mode == "automation", F.col("auto_closed_by_run_id")).alias("auto_closed_by_run_id"),
        closure_mode.alias("closure_mode"),
        "first_alert_at",
        minutes_between(F.col("first_alert_at"), F.col("occurred_at")).alias("mttd_minutes"),
        minutes_between(F.col("closed_at"), F.col("opened_at")).alias("mttr_minutes"),
    )


def fact_alerts(
    stg_alerts: DataFrame,
    stg_systems: DataFrame,
    stg_cases: DataFrame,
    tenant_scoped: bool = False,
) -> DataFrame:
    """Alerts with resolved system, escalation, attributed review and UTC buckets.

    An alert matching k systems and l cases appears max(k,1)*max(l,1) times;
    repeated rows are kept because the KPIs count them.  With
    ``tenant_scoped`` both correlations stay inside the alert's tenant.
    """
    rows = alert_case_rows(stg_alerts, stg_cases, tenant_scoped)
    return with_systems(rows, stg_systems, tenant_scoped).select(*FACT_ALERT_COLUMNS)


def fact_automation_runs(stg_runs: DataFrame, fact_incidents_df: DataFrame) -> DataFrame:
    """Runs with runtime and whether any incident credits the run with its closure.

    The credit flag is an existence test: a left join to the distinct credited
    run ids, so several incidents naming one run never repeat it.
    """
    credited = (
        fact_incidents_df.where(F.col("auto_closed_by_run_id").isNotNull())
        .select(F.col("auto_closed_by_run_id").alias("source_run_id"))
        .distinct()
        .withColumn("_credited", F.lit(True))
    )
    runs = stg_runs.join(credited, "source_run_id", "left")
    return runs.select(
        "source_run_id",
        "tenant_id",
        "workflow_name",
        "started_at",
        "ended_at",
        "result_status",
        F.col("alert_id").alias("related_alert_id"),
        F.col("case_id").alias("related_case_id"),
        (F.col("ended_at") - F.col("started_at")).alias("runtime_interval"),
        seconds_between(F.col("ended_at"), F.col("started_at")).alias("runtime_seconds"),
        F.coalesce(F.col("_credited"), F.lit(False)).alias("auto_closed_incident"),
    )


def fact_customer_systems(stg_systems: DataFrame) -> DataFrame:
    """System records plus ``still_monitored`` (no retirement recorded, even a future one)."""
    return stg_systems.select("*", F.col("monitored_to").isNull().alias("still_monitored"))
