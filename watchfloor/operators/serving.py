"""Serving queries for dashboards and operators, over the published tables.

Scorecards and trend lines recompute every rate and mean time as a ratio of
sums of the stored helper columns - never a mean of stored rates, which
would weight a small tenant like a large one.  Filters are plain predicates
on the published columns, so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.kpis import ratio

Day = dt.date | str


def _keep(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly (never NULL); all rows for None."""
    if values is None:
        return df
    return df.where(F.col(column).isin(list(values)))


def _in_range(df: DataFrame, column: str, start=None, end=None, end_inclusive: bool = True) -> DataFrame:
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end) if end_inclusive else F.col(column) < F.lit(end))
    return df


def _sum0(name: str, alias: str | None = None) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(alias or name)


def _scorecard_columns() -> list[Column]:
    return [
        _sum0("incidents_per_month", "incidents"),
        _sum0("true_positive_incidents"),
        _sum0("false_positives"),
        _sum0("automatically_closed_incidents"),
        _sum0("total_alert_volume"),
        _sum0("systems_under_monitoring"),
        ratio(F.sum("false_positives"), F.sum("resolved_tp_fp_alerts")).alias("false_positive_rate"),
        ratio(F.sum("true_positive_alerts"), F.sum("resolved_tp_fp_alerts")).alias("true_positive_rate"),
        ratio(F.sum("escalated_alerts"), F.sum("total_alert_volume")).alias("incident_escalation_rate"),
        ratio(F.sum("total_mttd_minutes"), F.sum("mttd_incident_count")).alias("mean_mttd_minutes"),
        ratio(F.sum("total_mttr_minutes"), F.sum("mttr_incident_count")).alias("mean_mttr_minutes"),
    ]


def scorecard(kpi: DataFrame, start_month: Day | None = None, end_month: Day | None = None,
              tenants: Sequence[str] | None = None) -> DataFrame:
    """One-row KPI scorecard over a month range (inclusive) and tenant set.

    Additive KPIs are summed; ``systems_under_monitoring`` summed across
    months is a count of system-months, not of systems.  With no matching
    rows the sums are 0 and the ratios NULL.
    """
    rows = _keep(_in_range(kpi, "metric_month", start_month, end_month), "tenant_id", tenants)
    return rows.agg(*_scorecard_columns())


def scorecard_by_tenant(kpi: DataFrame, start_month: Day | None = None, end_month: Day | None = None) -> DataFrame:
    """The scorecard per tenant over a month range (system-months as in ``scorecard``)."""
    rows = _in_range(kpi, "metric_month", start_month, end_month)
    return rows.groupBy("tenant_id").agg(*_scorecard_columns())


def monthly_trends(kpi: DataFrame, tenants: Sequence[str] | None = None) -> DataFrame:
    """Per month across tenants: alerts, incidents, monitored systems, automatic closures."""
    rows = _keep(kpi, "tenant_id", tenants)
    return rows.groupBy("metric_month").agg(
        _sum0("total_alert_volume"),
        _sum0("incidents_per_month"),
        _sum0("systems_under_monitoring"),
        _sum0("automatically_closed_incidents"),
    )


def monthly_rate_trends(kpi: DataFrame, tenants: Sequence[str] | None = None) -> DataFrame:
    """Per month across tenants: FP, TP and escalation rates from summed helper columns."""
    rows = _keep(kpi, "tenant_id", tenants)
    return rows.groupBy("metric_month").agg(
        ratio(F.sum("false_positives"), F.sum("resolved_tp_fp_alerts")).alias("false_positive_rate"),
        ratio(F.sum("true_positive_alerts"), F.sum("resolved_tp_fp_alerts")).alias("true_positive_rate"),
        ratio(F.sum("escalated_alerts"), F.sum("total_alert_volume")).alias("incident_escalation_rate"),
    )


def source_mix(volume: DataFrame, start_month: Day | None = None, end_month: Day | None = None,
               tenants: Sequence[str] | None = None, products: Sequence[str] | None = None) -> DataFrame:
    """Alert volume per month and product across tenants (the NULL month is its own group)."""
    rows = _keep(_keep(_in_range(volume, "metric_month", start_month, end_month), "tenant_id", tenants),
                 "source_product", products)
    return rows.groupBy("metric_month", "source_product").agg(_sum0("alert_count"))


def analyst_workload(reviews: DataFrame, start: Day = "2026-03-01", end: Day = "2026-03-31",
                     tenants: Sequence[str] | None = None, by_shift: bool = False) -> DataFrame:
    """Reviewed alerts per analyst (and shift) with shift_date in [start, end]."""
    rows = _keep(_in_range(reviews, "shift_date", F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))),
                 "tenant_id", tenants)
    keys = ["analyst", "shift_name"] if by_shift else ["analyst"]
    return rows.groupBy(*keys).agg(_sum0("reviewed_alert_count"))


def kpi_report(kpi: DataFrame) -> DataFrame:
    """Seven headline KPI columns for every tenant and month, ordered by tenant then month."""
    return kpi.select(
        "tenant_id",
        "metric_month",
        "incidents_per_month",
        "true_positive_incidents",
        "false_positive_rate",
        "incident_escalation_rate",
        "systems_under_monitoring",
    ).orderBy(F.col("tenant_id").asc_nulls_last(), F.col("metric_month").asc_nulls_last())


def shift_report(reviews: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` analyst-shift rows by date, shift, tenant and analyst, NULLs last.

    Spark plans ``orderBy`` + ``limit`` as a distributed top-n: each task keeps
    its n smallest rows and only those are merged.
    """
    order = [F.col(c).asc_nulls_last() for c in ("shift_date", "shift_name", "tenant_id", "analyst")]
    return reviews.orderBy(*order).limit(n)


def drill_incidents(fact: DataFrame, tenants=None, severities=None, statuses=None, outcomes=None,
                    closure_modes=None, opened_from=None, opened_to=None) -> DataFrame:
    """Filtered incident detail rows; the opened_at range is [from, to)."""
    rows = fact
    for column, values in (("tenant_id", tenants), ("severity", severities), ("status", statuses),
                           ("case_outcome", outcomes), ("closure_mode", closure_modes)):
        rows = _keep(rows, column, values)
    rows = _in_range(rows, "opened_at", opened_from, opened_to, end_inclusive=False)
    return rows.select(
        "source_case_id", "tenant_id", "severity", "status", "case_outcome", "closure_mode", "opened_at",
        "closed_at", "assigned_analyst", "closed_by", "first_alert_at", "mttd_minutes", "mttr_minutes",
    )


def drill_alerts(fact: DataFrame, tenants=None, products=None, severities=None, triage_statuses=None,
                 resolutions=None, event_from=None, event_to=None) -> DataFrame:
    """Filtered alert detail rows, fan-out rows included; the event_at range is [from, to)."""
    rows = fact
    for column, values in (("tenant_id", tenants), ("source_product", products), ("severity", severities),
                           ("triage_status", triage_statuses), ("resolution", resolutions)):
        rows = _keep(rows, column, values)
    rows = _in_range(rows, "event_at", event_from, event_to, end_inclusive=False)
    return rows.select(
        "source_alert_id", "tenant_id", "source_product", "detection_name", "severity", "triage_status",
        "resolution", "event_at", "system_id", "linked_case_id", "reviewed_at", "reviewed_by_analyst",
        "review_shift_name",
    )


def drill_automation_runs(fact: DataFrame, tenants=None, workflows=None, result_statuses=None,
                          started_from=None, started_to=None) -> DataFrame:
    """Filtered run detail rows with runtime and auto-close credit; started_at range is [from, to)."""
    rows = fact
    for column, values in (("tenant_id", tenants), ("workflow_name", workflows), ("result_status", result_statuses)):
        rows = _keep(rows, column, values)
    rows = _in_range(rows, "started_at", started_from, started_to, end_inclusive=False)
    return rows.select(
        "source_run_id", "tenant_id", "workflow_name", "result_status", "started_at", "ended_at",
        "runtime_seconds", "auto_closed_incident", "related_alert_id", "related_case_id",
    )


def drill_customer_systems(fact: DataFrame, tenants=None, products=None, still_monitored: bool | None = None,
                           monitored_from_start=None, monitored_from_end=None) -> DataFrame:
    """Filtered inventory rows; records sharing a hostname stay separate."""
    rows = _keep(_keep(fact, "tenant_id", tenants), "source_product", products)
    if still_monitored is not None:
        rows = rows.where(F.col("still_monitored") == F.lit(bool(still_monitored)))
    rows = _in_range(rows, "monitored_from", monitored_from_start, monitored_from_end, end_inclusive=False)
    return rows.select(
        "system_id", "tenant_id", "source_product", "hostname", "monitored_from", "monitored_to", "still_monitored"
    )
