"""Data-quality jobs: smoke counts, coverage, reconciliations and invariants.

Each check is a distributed aggregate.  Checks spanning two tables combine
them by unioning signed contributions and aggregating once, never by
joining single-row results to each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import month_cutoff, utc_month


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every given table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def coverage(fact_alerts: DataFrame, fact_incidents: DataFrame) -> DataFrame:
    """One row: alerts, alerts without a system, incidents with an MTTD and its rounded range."""
    alerts = fact_alerts.select(
        F.lit(True).alias("_alert"), F.col("system_id").isNull().alias("_unresolved"),
        F.lit(None).cast("double").alias("_mttd"),
    )
    incidents = fact_incidents.select(
        F.lit(False).alias("_alert"), F.lit(False).alias("_unresolved"), F.col("mttd_minutes").alias("_mttd"),
    )
    both = alerts.unionByName(incidents)
    return both.agg(
        F.count_if(F.col("_alert")).alias("alerts"),
        F.count_if(F.col("_unresolved")).alias("unresolved_system_id"),
        F.count("_mttd").alias("mttd_defined"),
        F.round(F.min("_mttd"), 1).alias("mttd_min"),
        F.round(F.max("_mttd"), 1).alias("mttd_max"),
    )


def reconcile_alert_volume(kpi: DataFrame, volume: DataFrame) -> DataFrame:
    """One row: KPI tenant-months whose total differs from the per-product sum (missing sum is 0)."""
    keys = ["metric_month", "tenant_id"]
    sums = volume.groupBy(*keys).agg(F.sum("alert_count").alias("_by_source"))
    joined = kpi.select(*keys, "total_alert_volume").join(sums, keys, "left")
    return joined.agg(
        F.count_if(F.col("total_alert_volume") != F.coalesce(F.col("_by_source"), F.lit(0)))
        .alias("mismatched_alert_volume_months")
    )


def reconcile_shifts(reviews: DataFrame, fact_alerts: DataFrame) -> DataFrame:
    """One row: analyst-shift groups whose published count differs from a recount.

    Groups are matched on all four keys with NULL matching NULL, so a NULL
    analyst is not reported as a mismatch; a missing side counts as 0.
    """
    keys = ["shift_date", "shift_name", "tenant_id", "analyst"]
    recount = (
        fact_alerts.where(F.col("reviewed_at").isNotNull())
        .select(
            F.col("review_shift_date").alias("shift_date"),
            F.col("review_shift_name").alias("shift_name"),
            "tenant_id",
            F.col("reviewed_by_analyst").alias("analyst"),
        )
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_recount"))
    )
    published = reviews.select(*[F.col(k).alias(f"_p_{k}") for k in keys], "reviewed_alert_count")
    condition = None
    for k in keys:
        term = published[f"_p_{k}"].eqNullSafe(recount[k])
        condition = term if condition is None else condition & term
    joined = published.join(recount, condition, "full_outer")
    differs = F.coalesce(F.col("reviewed_alert_count"), F.lit(0)) != F.coalesce(F.col("_recount"), F.lit(0))
    return joined.agg(F.count_if(differs).alias("mismatched_shift_rows"))


def reconcile_systems(kpi: DataFrame, fact_systems: DataFrame) -> DataFrame:
    """One row: tenant-months whose systems-under-monitoring differs from a direct recount.

    The recount tests the interval predicate for each system and each
    candidate month from its enrolment month up to its retirement month (or
    the tenant's last KPI month), then counts per tenant and month.  Only
    tenants with inventory rows are checked.
    """
    keys = ["metric_month", "tenant_id"]
    last_month = kpi.groupBy("tenant_id").agg(F.max("metric_month").alias("_last"))
    systems = fact_systems.where(F.col("monitored_from").isNotNull()).join(last_month, "tenant_id", "inner")
    stop = F.least(F.coalesce(utc_month(F.col("monitored_to")), F.col("_last")), F.col("_last"))
    candidates = systems.where(utc_month(F.col("monitored_from")) <= stop).select(
        "tenant_id", "monitored_from", "monitored_to",
        F.explode(F.sequence(utc_month(F.col("monitored_from")), stop, F.expr("INTERVAL 1 MONTH"))).alias("metric_month"),
    )
    cutoff = month_cutoff(F.col("metric_month"))
    counted = candidates.where(
        (F.col("monitored_from") <= cutoff) & (F.col("monitored_to").isNull() | (F.col("monitored_to") >= cutoff))
    )
    recount = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_recount"))
    inventory_tenants = fact_systems.select("tenant_id").distinct()
    checked = kpi.select(*keys, "systems_under_monitoring").join(inventory_tenants, "tenant_id", "left_semi")
    joined = checked.join(recount, keys, "left")
    return joined.agg(
        F.count_if(F.col("systems_under_monitoring") != F.coalesce(F.col("_recount"), F.lit(0)))
        .alias("mismatched_system_months")
    )


INVARIANT_CHECKS = [
    "incident_time_order",
    "review_pairing",
    "auto_close_without_run",
    "invalid_system_interval",
    "kpi_alert_total",
    "kpi_incident_total",
    "duplicate_alert_rows",
]


def _contributions(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Unpivot one aggregated row into (check_name, value) rows."""
    stack = ", ".join(f"'{name}', cast({column} as bigint)" for name, column in pairs)
    return df.selectExpr(f"stack({len(pairs)}, {stack}) as (check_name, value)")


def invariant_violations(fact_incidents: DataFrame, fact_alerts: DataFrame, fact_systems: DataFrame,
                         kpi: DataFrame) -> DataFrame:
    """Seven data-quality invariants, each as a count of breaches.

    One aggregate per table; the two KPI-total checks are the absolute
    difference of signed contributions from the facts and from the KPI table.
    """
    incidents = fact_incidents.agg(
        F.count_if((F.col("occurred_at") > F.col("opened_at")) | (F.col("opened_at") > F.col("closed_at"))).alias("a"),
        F.count_if((F.col("closure_mode") == "automation") & F.col("auto_closed_by_run_id").isNull()).alias("b"),
        F.count_if(F.col("opened_at").isNotNull()).alias("c"),
    )
    alerts = fact_alerts.agg(
        F.count_if(F.col("reviewed_at").isNull() != F.col("reviewed_by_analyst").isNull()).alias("a"),
        F.count_if(F.col("metric_month").isNotNull()).alias("b"),
        (F.count(F.lit(1)) - F.countDistinct("source_alert_id")).alias("c"),
    )
    systems = fact_systems.agg(F.count_if(F.col("monitored_to") < F.col("monitored_from")).alias("a"))
    totals = kpi.agg(
        (-F.coalesce(F.sum("total_alert_volume"), F.lit(0))).alias("a"),
        (-F.coalesce(F.sum("incidents_per_month"), F.lit(0))).alias("b"),
    )
    parts = (
        _contributions(incidents, [("incident_time_order", "a"), ("auto_close_without_run", "b"), ("kpi_incident_total", "c")])
        .unionByName(_contributions(alerts, [("review_pairing", "a"), ("kpi_alert_total", "b"), ("duplicate_alert_rows", "c")]))
        .unionByName(_contributions(systems, [("invalid_system_interval", "a")]))
        .unionByName(_contributions(totals, [("kpi_alert_total", "a"), ("kpi_incident_total", "b")]))
    )
    return parts.groupBy("check_name").agg(F.abs(F.sum("value")).cast("long").alias("violations"))


def restatements(published: DataFrame, restated: DataFrame, keys: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """The figures of a published table that differ in a newer version of it.

    One row per published row and figure that differs: the ``keys``, ``kpi``
    (the column) and both values as doubles.  Rows that the newer version lacks
    have NULL there; rows that only it has were never published and are left
    out.  NULL differs from every number but not from NULL, and numbers differ
    if they lie more than ``tolerance`` apart, relative to the larger one.
    """
    keys = list(keys)

    def figures(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.map_from_arrays(
            F.array(*[F.lit(c) for c in published.columns if c not in keys]),
            F.array(*[F.col(c).cast("double") for c in published.columns if c not in keys]),
        ).alias(name))

    both = figures(published, "_old").join(figures(restated, "_new"), keys, "left")
    old, new = F.col("published_value"), F.col("restated_value")
    apart = F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new))
    return both.select(*keys, F.explode("_old").alias("kpi", "published_value"), "_new").select(
        *keys, "kpi", "published_value", F.element_at("_new", F.col("kpi")).alias("restated_value")
    ).where(F.coalesce(apart, old.isNotNull() | new.isNotNull()))
