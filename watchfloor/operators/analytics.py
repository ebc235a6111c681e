"""SOC analytics beyond the monthly KPIs: noisy hosts, top detections, alert
storms, volume anomalies, incident clusters, daily coverage, robust time
percentiles, approximate counts, review latency and automation health.

Every operator is a distributed plan over the staging or fact tables.
Rankings use ``row_number`` with a rank filter, which Spark executes as a
per-partition group limit before the shuffle; per-host sequences are split
into day buckets so even the noisiest host is processed in many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions import day_cutoff, micros_between, minutes_between, utc_date, utc_month
from watchfloor.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE
from watchfloor.operators.components import connected_components
from watchfloor.operators.correlate import with_systems
from watchfloor.operators.percentiles import exact_percentiles
from watchfloor.operators.kpis import ratio


def _top_k(counts: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    ranking = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)


def noisy_hosts(stg_alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k hostnames with the most alerts per tenant and UTC month (ties: hostname ascending)."""
    rows = stg_alerts.where(F.col("hostname").isNotNull() & F.col("event_at").isNotNull())
    counts = rows.groupBy("tenant_id", utc_month(F.col("event_at")).alias("metric_month"), "hostname").agg(
        F.count(F.lit(1)).alias("alert_count")
    )
    top = _top_k(counts, ["tenant_id", "metric_month"], [F.col("alert_count").desc(), F.col("hostname").asc()], k)
    return top.select("tenant_id", "metric_month", "rank", "hostname", "alert_count")


def top_detections(stg_alerts: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent detections per tenant and UTC month with their false-positive count."""
    rows = stg_alerts.where(F.col("detection_name").isNotNull() & F.col("event_at").isNotNull())
    counts = rows.groupBy("tenant_id", utc_month(F.col("event_at")).alias("metric_month"), "detection_name").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_if(F.col("resolution") == "false_positive").alias("false_positive_alerts"),
    )
    order = [F.col("alert_count").desc(), F.col("detection_name").asc()]
    top = _top_k(counts, ["tenant_id", "metric_month"], order, k)
    return top.select("tenant_id", "metric_month", "rank", "detection_name", "alert_count", "false_positive_alerts")


def host_alert_bursts(
    stg_alerts: DataFrame,
    gap_minutes: int = 30,
    min_alerts: int = 10,
    bucket_days: int = 1,
) -> DataFrame:
    """Alert storms: maximal runs of a host's alerts with gaps of at most ``gap_minutes``.

    Per tenant and hostname, ordered by event time, a new burst starts at an
    alert more than the gap after the previous one (equal times stay
    together).  Bursts with at least ``min_alerts`` alerts are reported.

    The sequence of one host is cut into day buckets.  Gaps are computed
    inside each bucket; the first alert of a bucket takes its predecessor
    from a small per-bucket summary (one row per host and bucket), and a
    burst running across buckets inherits its start the same way.  No task
    ever orders more than one host-bucket of alerts.
    """
    gap_us = gap_minutes * MICROS_PER_MINUTE
    host = ["tenant_id", "hostname"]
    rows = stg_alerts.where(F.col("hostname").isNotNull() & F.col("event_at").isNotNull()).select(
        *host,
        "event_at",
        "detection_name",
        F.floor(F.unix_micros(F.col("event_at")) / F.lit(bucket_days * MICROS_PER_DAY)).alias("_bucket"),
    )
    in_bucket = Window.partitionBy(*host, "_bucket").orderBy("event_at")
    with_prev = rows.withColumn("_prev", F.lag("event_at").over(in_bucket))

    per_bucket = Window.partitionBy(*host).orderBy("_bucket")
    edges = with_prev.groupBy(*host, "_bucket").agg(F.max("event_at").alias("_last_at"))
    edges = edges.select(*host, "_bucket", F.lag("_last_at").over(per_bucket).alias("_prev_bucket_last"))
    linked = with_prev.join(edges, [*host, "_bucket"], "inner").select(
        *host, "event_at", "detection_name", "_bucket",
        F.coalesce(F.col("_prev"), F.col("_prev_bucket_last")).alias("_prev"),
    )
    starts = linked.withColumn(
        "_start",
        F.when(F.col("_prev").isNull() | (micros_between(F.col("event_at"), F.col("_prev")) > gap_us), F.col("event_at")),
    )
    # A range frame gives alerts with equal times the same start, whichever of them carries it.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = starts.withColumn("_local_start", F.max("_start").over(running))

    carried = starts.groupBy(*host, "_bucket").agg(F.max("_start").alias("_bucket_start"))
    earlier = per_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select(*host, "_bucket", F.max("_bucket_start").over(earlier).alias("_carried_start"))
    assigned = local.join(carried, [*host, "_bucket"], "inner").select(
        *host, "event_at", "detection_name",
        F.coalesce(F.col("_local_start"), F.col("_carried_start")).alias("burst_start"),
    )
    bursts = assigned.groupBy(*host, "burst_start").agg(
        F.max("event_at").alias("burst_end"),
        F.count(F.lit(1)).alias("alert_count"),
        F.countDistinct("detection_name").alias("distinct_detections"),
    )
    return bursts.where(F.col("alert_count") >= min_alerts).select(
        *host, "burst_start", "burst_end", "alert_count", "distinct_detections"
    )


def daily_volume_anomalies(
    stg_alerts: DataFrame, baseline_days: int = 28, sigmas: float = 3.0, min_alerts: int = 10
) -> DataFrame:
    """Tenant-days whose alert count is far above the trailing baseline.

    Counts per tenant and UTC day are zero-filled between the tenant's first
    and last alert day.  For each day with ``baseline_days`` earlier days in
    that range, the baseline is the mean and population standard deviation
    of those days' counts; the day is an anomaly when its count exceeds
    mean + ``sigmas`` * stddev and is at least ``min_alerts``.  The windows
    run over the per-tenant daily series (one row per day), never over alerts.
    """
    rows = stg_alerts.where(F.col("event_at").isNotNull()).select("tenant_id", utc_date(F.col("event_at")).alias("day"))
    counts = rows.groupBy("tenant_id", "day").agg(F.count(F.lit(1)).alias("_count"))
    spans = counts.groupBy("tenant_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = spans.select("tenant_id", F.explode(F.sequence("_first", "_last")).alias("day"))
    series = days.join(counts, ["tenant_id", "day"], "left").select(
        "tenant_id", "day", F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("alert_count")
    )
    ordered = Window.partitionBy("tenant_id").orderBy("day")
    trailing = ordered.rowsBetween(-baseline_days, -1)
    scored = series.select(
        "tenant_id",
        "day",
        "alert_count",
        F.row_number().over(ordered).alias("_position"),
        F.avg("alert_count").over(trailing).alias("baseline_mean"),
        F.stddev_pop("alert_count").over(trailing).alias("baseline_stddev"),
    ).where(F.col("_position") > baseline_days)
    anomaly = (F.col("alert_count") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev")) & (
        F.col("alert_count") >= min_alerts
    )
    return scored.select("tenant_id", "day", "alert_count", "baseline_mean", "baseline_stddev", anomaly.alias("is_anomaly"))


def systems_daily_coverage(fact_systems: DataFrame, first_day: dt.date | str = "2026-01-01",
                           last_day: dt.date | str = "2026-06-30") -> DataFrame:
    """Systems under monitoring per tenant at 23:59:59 UTC of every day in a range.

    Each record adds +1 on the first day whose cut-off lies in its interval
    and -1 after the last; changes before the range fold into its first day
    and a running sum over the tenant's days gives the count.
    """
    first = F.to_date(F.lit(str(first_day)))
    last = F.to_date(F.lit(str(last_day)))
    start, end = F.col("monitored_from"), F.col("monitored_to")
    start_day, end_day = utc_date(start), utc_date(end)
    first_covered = F.when(start <= day_cutoff(start_day), start_day).otherwise(F.date_add(start_day, 1))
    last_covered = F.when(end >= day_cutoff(end_day), end_day).otherwise(F.date_sub(end_day, 1))
    ranged = fact_systems.where(start.isNotNull()).select(
        "tenant_id", first_covered.alias("_from"), last_covered.alias("_to")
    ).where(F.col("_to").isNull() | (F.col("_from") <= F.col("_to")))
    changes = ranged.select("tenant_id", F.col("_from").alias("day"), F.lit(1).alias("change")).unionByName(
        ranged.where(F.col("_to").isNotNull()).select(
            "tenant_id", F.date_add(F.col("_to"), 1).alias("day"), F.lit(-1).alias("change")
        )
    )
    folded = changes.where(F.col("day") <= last).select(
        "tenant_id", F.greatest(F.col("day"), first).alias("day"), "change"
    ).groupBy("tenant_id", "day").agg(F.sum("change").alias("change"))
    tenants = fact_systems.select("tenant_id").distinct()
    grid = tenants.select("tenant_id", F.explode(F.sequence(first, last)).alias("day"))
    running = Window.partitionBy("tenant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(folded, ["tenant_id", "day"], "left").select(
        "tenant_id", "day",
        F.sum(F.coalesce(F.col("change"), F.lit(0))).over(running).cast("long").alias("systems_under_monitoring"),
    )


def automation_backlog_daily(run_states: DataFrame) -> DataFrame:
    """Runs still open at 23:59:59 UTC of each day per workflow, and the start of the oldest one.

    A run without an end is open from its start on while it reports
    ``EXECUTING`` or ``WAITING``.  Days run from the first to the last date
    on which any run started or ended.  Runs are first counted by their first
    and last open day, so the work grows with the days and not with the runs.
    """
    start, end = F.col("started_at"), F.col("ended_at")
    dates = F.explode(F.array(utc_date(start), utc_date(end)))
    span = run_states.select("workflow_name", dates.alias("day")).groupBy("workflow_name").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    everywhere = Window.partitionBy()  # one row per workflow
    span = span.select(
        "workflow_name", F.min("first").over(everywhere).alias("first"), F.max("last").over(everywhere).alias("last")
    )
    grid = span.where("first IS NOT NULL").select("workflow_name", F.explode(F.sequence("first", "last")).alias("day"))

    last_day = span.agg(F.max("last")).scalar()
    open_days = run_states.select(
        "workflow_name", "started_at", utc_date(start).alias("first"),
        F.when(end.isNotNull(), F.date_sub(utc_date(end), 1)).when(
            F.col("status").isin("EXECUTING", "WAITING"), last_day).alias("last"),
    ).where(F.col("first") <= F.col("last"))
    counts = open_days.groupBy("workflow_name", "first", "last").agg(
        F.count(F.lit(1)).alias("runs"), F.min("started_at").alias("oldest")
    ).select("workflow_name", F.explode(F.sequence("first", "last")).alias("day"), "runs", "oldest")
    backlog = counts.groupBy(F.col("workflow_name").alias("of"), F.col("day").alias("on")).agg(
        F.sum("runs").alias("open_runs"), F.min("oldest").alias("oldest_started_at")
    )
    same = F.col("workflow_name").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on"))
    return grid.join(backlog, same, "left").select(
        "workflow_name", "day", F.coalesce("open_runs", F.lit(0)).cast("long").alias("open_runs"), "oldest_started_at"
    )


def mttd_mttr_percentiles_monthly(fact_incidents: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of MTTD and MTTR per tenant and month of opening."""
    keyed = fact_incidents.select(
        utc_month(F.col("opened_at")).alias("metric_month"), "tenant_id", "mttd_minutes", "mttr_minutes"
    )
    keys = ["metric_month", "tenant_id"]
    mttd = exact_percentiles(keyed, keys, "mttd_minutes",
                             {"median_mttd_minutes": 0.5, "p90_mttd_minutes": 0.9}, count_name="mttd_n")
    mttr = exact_percentiles(keyed, keys, "mttr_minutes",
                             {"median_mttr_minutes": 0.5, "p90_mttr_minutes": 0.9}, count_name="mttr_n")
    joined = mttd.join(mttr, [mttd[k].eqNullSafe(mttr[k]) for k in keys], "inner").select(
        *[mttd[k] for k in keys], "mttd_n", "median_mttd_minutes", "p90_mttd_minutes",
        "mttr_n", "median_mttr_minutes", "p90_mttr_minutes",
    )
    return joined


def approx_mttr_quantiles(fact_incidents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate MTTR p50 / p90 / p99 per tenant from a mergeable quantile sketch.

    The rank error is at most mttr_n / ``accuracy``; the count is exact.
    """
    grouped = fact_incidents.groupBy("tenant_id").agg(
        F.count("mttr_minutes").alias("mttr_n"),
        F.percentile_approx("mttr_minutes", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return grouped.select(
        "tenant_id", "mttr_n",
        F.col("_q")[0].alias("p50_mttr_minutes"),
        F.col("_q")[1].alias("p90_mttr_minutes"),
        F.col("_q")[2].alias("p99_mttr_minutes"),
    )


def approx_alerting_hosts(stg_alerts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact alert count and HyperLogLog++ distinct-hostname estimate per tenant and month."""
    rows = stg_alerts.where(F.col("event_at").isNotNull())
    return rows.groupBy("tenant_id", utc_month(F.col("event_at")).alias("metric_month")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.approx_count_distinct("hostname", relative_sd).alias("distinct_hosts"),
    )


def analyst_review_latency(stg_alerts: DataFrame) -> DataFrame:
    """Per analyst (as written) and UTC month of review: reviews and exact p50 / p90 minutes to review."""
    rows = stg_alerts.where(
        F.col("event_at").isNotNull() & F.col("reviewed_at").isNotNull() & F.col("reviewed_by").isNotNull()
    ).select(
        F.col("reviewed_by").alias("analyst"),
        utc_month(F.col("reviewed_at")).alias("metric_month"),
        minutes_between(F.col("reviewed_at"), F.col("event_at")).alias("latency"),
    )
    return exact_percentiles(
        rows, ["analyst", "metric_month"], "latency",
        {"median_review_minutes": 0.5, "p90_review_minutes": 0.9}, count_name="reviews",
    )


def automation_success_by_workflow(fact_runs: DataFrame) -> DataFrame:
    """Runs, successes, success rate, mean runtime and credited closures per workflow and month."""
    grouped = fact_runs.groupBy("workflow_name", utc_month(F.col("started_at")).alias("metric_month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("result_status") == "success").alias("successes"),
        F.avg("runtime_seconds").alias("mean_runtime_seconds"),
        F.count_if(F.col("auto_closed_incident")).alias("auto_closed_incidents"),
    )
    return grouped.select(
        "workflow_name", "metric_month", "runs", "successes",
        ratio(F.col("successes"), F.col("runs")).alias("success_rate"),
        "mean_runtime_seconds", "auto_closed_incidents",
    )


def incident_clusters(stg_cases: DataFrame, stg_alerts: DataFrame, stg_systems: DataFrame) -> DataFrame:
    """Connected components of cases related by a shared alert or a shared monitored system.

    The relation is a bipartite graph between cases and entities (the alert a
    case names, and every system that alert resolves to by hostname).  A
    cluster is named after its smallest case id; the prefixes of the nodes
    order cases before entities.
    """
    refs = stg_cases.where(F.col("source_alert_ref").isNotNull()).select("source_case_id", "source_alert_ref")
    by_alert = refs.select("source_case_id", F.concat(F.lit("alert:"), F.col("source_alert_ref")).alias("entity"))
    alert_hosts = refs.join(
        stg_alerts.select(F.col("source_alert_id").alias("source_alert_ref"), "hostname", "tenant_id"),
        "source_alert_ref", "inner",
    )
    by_system = with_systems(alert_hosts, stg_systems).where(F.col("system_id").isNotNull()).select(
        "source_case_id", F.concat(F.lit("system:"), F.col("system_id")).alias("entity")
    )
    edges = by_alert.unionByName(by_system).select(
        F.concat(F.lit("0:"), "source_case_id").alias("a"), F.concat(F.lit("1:"), "entity").alias("b")
    )
    found = connected_components(edges).where(F.col("node").startswith("0:")).select(
        F.substr("node", F.lit(3)).alias("source_case_id"), F.substr("component", F.lit(3)).alias("label")
    )
    labels = stg_cases.select("source_case_id").join(found, "source_case_id", "left").select(
        "source_case_id", F.coalesce("label", "source_case_id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "source_case_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def case_reopen_monthly(history_bounds: DataFrame) -> DataFrame:
    """Reopened cases per tenant and UTC month of the latest opening.

    ``history_bounds`` holds each case's first closing and latest opening
    and closing.  A case was reopened when its latest opening follows its
    first closing; it is still reopened when that opening also follows its
    latest closing (its MTTR is negative).  reopen_rate divides reopened
    cases by cases with any closing, NULL when there are none.
    """
    opened, first_closed, closed = F.col("opened_at"), F.col("first_closed_at"), F.col("closed_at")
    grouped = history_bounds.groupBy(utc_month(opened).alias("metric_month"), "tenant_id").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(closed.isNotNull()).alias("closed_cases"),
        F.count_if(opened > first_closed).alias("reopened_cases"),
        F.count_if(opened > closed).alias("still_reopened_cases"),
    )
    return grouped.select(
        "metric_month", "tenant_id", "cases", "closed_cases", "reopened_cases",
        ratio(F.col("reopened_cases"), F.col("closed_cases")).alias("reopen_rate"),
        "still_reopened_cases",
    )


def cross_tenant_alerts(stg_alerts: DataFrame, stg_systems: DataFrame) -> DataFrame:
    """Alerts whose hostname resolves to a monitored system of another tenant.

    Per UTC event month, alert tenant and system tenant: the distinct alerts
    and systems involved.  These are the rows the tenant-blind correlation
    attributes across customers, and that ``tenant_scoped`` correlation
    leaves unresolved.
    """
    alerts = stg_alerts.where(F.col("hostname").isNotNull()).select(
        "source_alert_id", "tenant_id", "hostname", utc_month(F.col("event_at")).alias("metric_month")
    )
    systems = stg_systems.where(F.col("hostname").isNotNull()).select(
        "hostname", "system_id", F.col("tenant_id").alias("system_tenant_id")
    )
    crossed = alerts.join(systems, "hostname").where(F.col("tenant_id") != F.col("system_tenant_id"))
    return crossed.groupBy("metric_month", "tenant_id", "system_tenant_id").agg(
        F.countDistinct("source_alert_id").alias("alert_count"),
        F.countDistinct("system_id").alias("system_count"),
    )


# Default resolution targets in minutes per incident severity.
SLA_TARGET_MINUTES = {"critical": 240.0, "high": 480.0, "medium": 1440.0, "low": 4320.0}


def sla_breaches_monthly(fact_incidents: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Resolved incidents per tenant, month of opening and severity that missed their resolution target.

    An incident is resolved when it has an MTTR; it breaches when its MTTR
    exceeds the target of its severity (severities without a target never
    breach).  breach_rate divides breaches by resolved incidents.
    """
    targets = targets or SLA_TARGET_MINUTES
    target_map = F.create_map(*[item for key, value in sorted(targets.items())
                                for item in (F.lit(key), F.lit(float(value)))])
    resolved = fact_incidents.where(F.col("mttr_minutes").isNotNull()).select(
        utc_month(F.col("opened_at")).alias("metric_month"),
        "tenant_id",
        "severity",
        "mttr_minutes",
        target_map[F.col("severity")].alias("target_minutes"),
    )
    grouped = resolved.groupBy("metric_month", "tenant_id", "severity").agg(
        F.count(F.lit(1)).alias("resolved_incidents"),
        F.count_if(F.col("mttr_minutes") > F.col("target_minutes")).alias("breached_incidents"),
        F.first("target_minutes").alias("target_minutes"),
    )
    return grouped.select(
        "metric_month", "tenant_id", "severity", "target_minutes", "resolved_incidents", "breached_incidents",
        ratio(F.col("breached_incidents"), F.col("resolved_incidents")).alias("breach_rate"),
    )
