"""Monthly KPI rollups per tenant, alert volume by source and analyst workload per shift.

Aggregations run as partial (map-side) plus final aggregates, so a hot tenant
or month never gathers its rows in one task.  Minute totals are exact: the
microsecond differences are summed as ``decimal(38,0)`` and divided once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions import micros_between, month_cutoff, utc_month
from watchfloor.functions.time import MICROS_PER_MINUTE

INCIDENT_MONTHLY_COLUMNS = [
    "metric_month",
    "tenant_id",
    "incidents_per_month",
    "true_positive_incidents",
    "mttd_incident_count",
    "total_mttd_minutes",
    "mean_mttd_minutes",
    "mttr_incident_count",
    "total_mttr_minutes",
    "mean_mttr_minutes",
    "automatically_closed_incidents",
]

KPI_MONTHLY_COLUMNS = [
    "metric_month",
    "tenant_id",
    "incidents_per_month",
    "true_positive_incidents",
    "false_positives",
    "true_positive_alerts",
    "resolved_tp_fp_alerts",
    "escalated_alerts",
    "false_positive_rate",
    "true_positive_rate",
    "incident_escalation_rate",
    "mttd_incident_count",
    "total_mttd_minutes",
    "mean_mttd_minutes",
    "mttr_incident_count",
    "total_mttr_minutes",
    "mean_mttr_minutes",
    "systems_under_monitoring",
    "automatically_closed_incidents",
    "total_alert_volume",
]


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def _exact_minutes(micros_sum: Column, count: Column | None = None) -> Column:
    """Minutes from an exact microsecond sum, divided once (by the count too for a mean)."""
    denominator = F.lit(float(MICROS_PER_MINUTE)) if count is None else count * F.lit(float(MICROS_PER_MINUTE))
    return F.when(micros_sum.isNotNull(), micros_sum.cast("double") / denominator)


def incident_monthly(fact_incidents_df: DataFrame) -> DataFrame:
    """Incident KPIs per tenant and UTC month of ``opened_at`` (NULL month kept as a group).

    MTTD and MTTR are counted, summed and averaged over their non-NULL values;
    sum and mean are NULL when the count is 0.
    """
    mttd = micros_between(F.col("first_alert_at"), F.col("occurred_at"))
    mttr = micros_between(F.col("closed_at"), F.col("opened_at"))
    grouped = fact_incidents_df.groupBy(utc_month(F.col("opened_at")).alias("metric_month"), "tenant_id").agg(
        F.count(F.lit(1)).alias("incidents_per_month"),
        F.count_if(F.col("case_outcome") == "true_positive").alias("true_positive_incidents"),
        F.count(mttd).alias("mttd_incident_count"),
        F.sum(mttd.cast("decimal(38,0)")).alias("_mttd_micros"),
        F.count(mttr).alias("mttr_incident_count"),
        F.sum(mttr.cast("decimal(38,0)")).alias("_mttr_micros"),
        F.count_if(F.col("closure_mode") == "automation").alias("automatically_closed_incidents"),
    )
    return grouped.select(
        "metric_month",
        "tenant_id",
        "incidents_per_month",
        "true_positive_incidents",
        "mttd_incident_count",
        _exact_minutes(F.col("_mttd_micros")).alias("total_mttd_minutes"),
        _exact_minutes(F.col("_mttd_micros"), F.col("mttd_incident_count")).alias("mean_mttd_minutes"),
        "mttr_incident_count",
        _exact_minutes(F.col("_mttr_micros")).alias("total_mttr_minutes"),
        _exact_minutes(F.col("_mttr_micros"), F.col("mttr_incident_count")).alias("mean_mttr_minutes"),
        "automatically_closed_incidents",
    )


def alert_monthly(fact_alerts_df: DataFrame) -> DataFrame:
    """Alert KPIs per tenant and UTC event month; every fact row counts, fan-out included."""
    resolution = F.col("resolution")
    return fact_alerts_df.groupBy("metric_month", "tenant_id").agg(
        F.count(F.lit(1)).alias("total_alert_volume"),
        F.count_if(resolution == "false_positive").alias("false_positives"),
        F.count_if(resolution == "true_positive").alias("true_positive_alerts"),
        F.count_if(resolution.isin("true_positive", "false_positive")).alias("resolved_tp_fp_alerts"),
        F.count_if(F.col("escalated_to_incident")).alias("escalated_alerts"),
    )


def activity_months(
    incident_monthly_df: DataFrame, alert_monthly_df: DataFrame, fact_systems_df: DataFrame
) -> DataFrame:
    """(tenant, month) pairs with any activity: incident and alert groups, enrolments, retirements."""
    systems = fact_systems_df.select("tenant_id", "monitored_from", "monitored_to")
    return (
        incident_monthly_df.select("tenant_id", "metric_month")
        .unionByName(alert_monthly_df.select("tenant_id", "metric_month"))
        .unionByName(systems.select("tenant_id", utc_month(F.col("monitored_from")).alias("metric_month")))
        .unionByName(
            systems.where(F.col("monitored_to").isNotNull()).select(
                "tenant_id", utc_month(F.col("monitored_to")).alias("metric_month")
            )
        )
    )


def month_spine(incident_monthly_df: DataFrame, alert_monthly_df: DataFrame, fact_systems_df: DataFrame,
                own_months: bool = False) -> DataFrame:
    """Every active tenant times every month from the global first to last activity month.

    With ``own_months`` a tenant's months run from its own first to its own last activity month.

    Bounds are global, so a tenant that starts late gets leading rows; runs
    and closing dates do not extend them.  The activity is first reduced to
    one row per tenant (its own first and last month); the global bounds are
    then taken over that per-tenant table, which holds one row per tenant.
    """
    per_tenant = activity_months(incident_monthly_df, alert_monthly_df, fact_systems_df).groupBy("tenant_id").agg(
        F.min("metric_month").alias("_lo"), F.max("metric_month").alias("_hi")
    )
    everyone = Window.partitionBy(*(["tenant_id"] if own_months else []))
    bounded = per_tenant.select(
        "tenant_id",
        F.min("_lo").over(everyone).alias("_lo"),
        F.max("_hi").over(everyone).alias("_hi"),
    )
    months = F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))
    return bounded.select("tenant_id", F.explode(months).alias("metric_month"))


def covered_month_range(fact_systems_df: DataFrame) -> DataFrame:
    """First and last month whose end-of-month cut-off lies inside each system's interval.

    A record counts in month m when monitored_from <= t(m) and (monitored_to
    is NULL or >= t(m)), with t(m) = 23:59:59.000000 UTC on m's last day.
    ``first_month`` is the month of monitored_from, or the next one when the
    enrolment falls after that month's cut-off; ``last_month`` is NULL for an
    open interval, else the month of monitored_to, or the previous one when
    the retirement falls before that month's cut-off.  Records covering no
    cut-off (including intervals ending before they start) are dropped.
    """
    start = F.col("monitored_from")
    end = F.col("monitored_to")
    start_month = utc_month(start)
    end_month = utc_month(end)
    first_month = F.when(start <= month_cutoff(start_month), start_month).otherwise(F.add_months(start_month, 1))
    last_month = F.when(end >= month_cutoff(end_month), end_month).otherwise(F.add_months(end_month, -1))
    ranged = fact_systems_df.where(start.isNotNull()).select(
        "tenant_id", "system_id", first_month.alias("first_month"), last_month.alias("last_month")
    )
    return ranged.where(F.col("last_month").isNull() | (F.col("first_month") <= F.col("last_month")))


def systems_under_monitoring(spine: DataFrame, fact_systems_df: DataFrame) -> DataFrame:
    """Systems monitored at each spine month's end cut-off, per tenant (0 when none).

    Scalable form: each record adds +1 at its first covered month and -1 after
    its last, the changes are summed per tenant and month, and a running sum
    over the tenant's spine months gives the count.  The work is linear in
    the inventory; nothing compares every system with every month.
    """
    covered = covered_month_range(fact_systems_df)
    changes = covered.select("tenant_id", F.col("first_month").alias("metric_month"), F.lit(1).alias("change")).unionByName(
        covered.where(F.col("last_month").isNotNull()).select(
            "tenant_id", F.add_months(F.col("last_month"), 1).alias("metric_month"), F.lit(-1).alias("change")
        )
    )
    per_month = changes.groupBy("tenant_id", "metric_month").agg(F.sum("change").alias("change"))
    running = (
        Window.partitionBy("tenant_id").orderBy("metric_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spine.join(per_month, ["tenant_id", "metric_month"], "left")
        .select(
            "metric_month",
            "tenant_id",
            F.sum(F.coalesce(F.col("change"), F.lit(0))).over(running).cast("long").alias("systems_under_monitoring"),
        )
    )


def kpi_monthly_from_parts(
    spine: DataFrame,
    incident_monthly_df: DataFrame,
    alert_monthly_df: DataFrame,
    systems_df: DataFrame,
) -> DataFrame:
    """The flagship KPI table: the spine joined to the incident, alert and system rollups."""
    keys = ["metric_month", "tenant_id"]
    joined = (
        spine.select(*keys)
        .join(incident_monthly_df, keys, "left")
        .join(alert_monthly_df, keys, "left")
        .join(systems_df, keys, "left")
    )

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    def zero_minutes(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0)).cast("double").alias(name)

    resolved = F.coalesce(F.col("resolved_tp_fp_alerts"), F.lit(0))
    total = F.coalesce(F.col("total_alert_volume"), F.lit(0))
    return joined.select(
        "metric_month",
        "tenant_id",
        zero("incidents_per_month"),
        zero("true_positive_incidents"),
        zero("false_positives"),
        zero("true_positive_alerts"),
        zero("resolved_tp_fp_alerts"),
        zero("escalated_alerts"),
        ratio(F.col("false_positives"), resolved).alias("false_positive_rate"),
        ratio(F.col("true_positive_alerts"), resolved).alias("true_positive_rate"),
        ratio(F.col("escalated_alerts"), total).alias("incident_escalation_rate"),
        zero("mttd_incident_count"),
        zero_minutes("total_mttd_minutes"),
        "mean_mttd_minutes",
        zero("mttr_incident_count"),
        zero_minutes("total_mttr_minutes"),
        "mean_mttr_minutes",
        zero("systems_under_monitoring"),
        zero("automatically_closed_incidents"),
        zero("total_alert_volume"),
    )


def kpi_monthly(fact_incidents_df: DataFrame, fact_alerts_df: DataFrame, fact_systems_df: DataFrame,
                own_months: bool = False) -> DataFrame:
    """Monthly KPIs per tenant on the month spine; NULL-month groups appear in no row.

    Rates divide exact counts once and are NULL on a zero denominator; counts
    and totals fill with 0 where a rollup has no group, means stay NULL.
    ``own_months`` is passed on to the spine.
    """
    incidents = incident_monthly(fact_incidents_df)
    alerts = alert_monthly(fact_alerts_df)
    spine = month_spine(incidents, alerts, fact_systems_df, own_months)
    systems = systems_under_monitoring(spine, fact_systems_df)
    return kpi_monthly_from_parts(spine, incidents, alerts, systems)


def alert_volume_by_source(fact_alerts_df: DataFrame) -> DataFrame:
    """Alert count per month, tenant and product (NULL months kept, no zero rows)."""
    return fact_alerts_df.groupBy("metric_month", "tenant_id", "source_product").agg(
        F.count(F.lit(1)).alias("alert_count")
    )


def alert_reviews_by_shift(fact_alerts_df: DataFrame) -> DataFrame:
    """Reviewed alerts per UTC shift date, shift, tenant and analyst (NULL analyst is a group)."""
    reviewed = fact_alerts_df.where(F.col("reviewed_at").isNotNull())
    return reviewed.groupBy(
        F.col("review_shift_date").alias("shift_date"),
        F.col("review_shift_name").alias("shift_name"),
        "tenant_id",
        F.col("reviewed_by_analyst").alias("analyst"),
    ).agg(F.count(F.lit(1)).alias("reviewed_alert_count"))
