"""What happened over time: the states of an alert, and the events of an incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions import utc_date
from watchfloor.operators.normalize import normalize_alerts

STATE = ["triage_status", "resolution"]


def alert_state_history(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every triage status and verdict that an alert has had, and from when to when it held.

    The landed record of an alert is an observation at ``extracted_at``, each
    valid delivery one at ``received_at``.  Of several at one time the last
    counts, the landed record being first and deliveries following by
    ``delivery_seq``.  Neighbouring observations of one state are one version;
    a state that returns starts a new one.  The latest version has no end.

    Neither replays nor the order of arrival matter.  Observations are reduced
    to changes of state per alert and day before those of all days meet, so an
    alert polled very often never gathers its polls in one task.
    """
    landed = snapshot.withColumns({"_at": F.col("extracted_at"), "_seq": F.struct(F.lit(0).alias("late"), F.lit(0).cast("long").alias("seq"))})
    polled = deliveries.withColumns({"_at": F.col("received_at"), "_seq": F.struct(F.lit(1).alias("late"), F.col("delivery_seq").alias("seq"))})
    raw = ["source_alert_id", "tenant_id", "source_product", "payload", "_at", "_seq"]
    observed = normalize_alerts(landed.select(*raw).unionByName(polled.select(*raw)), keep=["_at", "_seq"])
    state = F.max_by(F.struct(*STATE), "_seq").alias("state")
    observed = observed.groupBy("source_alert_id", "_at").agg(state).withColumn("_day", utc_date(F.col("_at")))
    within_days = _changes(observed, ["source_alert_id", "_day"])
    versions = _changes(within_days, ["source_alert_id"])
    after = F.lead("_at").over(Window.partitionBy("source_alert_id").orderBy("_at"))
    return versions.select("source_alert_id", F.col("_at").alias("valid_from"), after.alias("valid_to"), "state.*")


def _changes(observed: DataFrame, group: list[str]) -> DataFrame:
    """The observations of each group whose state differs from the one before."""
    before = F.lag("state").over(Window.partitionBy(*group).orderBy("_at"))
    return observed.withColumn("_before", before).where(~F.col("state").eqNullSafe(F.col("_before"))).drop("_before")


def _events(rows: DataFrame, source: str, event: str | Column, at: str, record_id: str, actor: str | None = None) -> DataFrame:
    return rows.select(
        "source_case_id", F.col(at).alias("event_at"), F.lit(source).alias("source"),
        (F.lit(event) if isinstance(event, str) else event).alias("event"),
        (F.lit(None).cast("string") if actor is None else F.col(actor)).alias("actor"), F.col(record_id).alias("record_id"),
    )


def incident_timelines(stg_cases: DataFrame, case_history: DataFrame, stg_alerts: DataFrame, stg_runs: DataFrame) -> DataFrame:
    """Each incident from all feeds as one dated sequence of events.

    A case has events of its own (``occurred`` and its modification history),
    those of the alert that it names (``raised``, ``reviewed``) and of the
    automation runs for it (``started``, ``ended``).  Events without a time are
    left out.  ``position`` is 1 plus the number of earlier events of the case,
    so simultaneous events share it.  An alert that two cases name is in both.
    """
    alerts = stg_cases.select("source_case_id", F.col("source_alert_ref").alias("source_alert_id")).join(
        stg_alerts.select("source_alert_id", "event_at", "reviewed_at", "reviewed_by"), "source_alert_id"
    )
    runs = stg_runs.withColumnRenamed("case_id", "source_case_id").join(
        stg_cases.select("source_case_id"), "source_case_id", "left_semi"
    )
    parts = [
        _events(stg_cases, "case", "occurred", "occurred_at", "source_case_id"),
        _events(case_history, "history", F.col("action"), "event_at", "source_case_id", "user"),
        _events(alerts, "alert", "raised", "event_at", "source_alert_id"),
        _events(alerts, "alert", "reviewed", "reviewed_at", "source_alert_id", "reviewed_by"),
        _events(runs, "run", "started", "started_at", "source_run_id", "workflow_name"),
        _events(runs, "run", "ended", "ended_at", "source_run_id", "workflow_name"),
    ]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    events = events.where("event_at IS NOT NULL").withColumn("_day", utc_date(F.col("event_at")))

    # Ranks within a day plus the events of earlier days: no task sorts all events of a busy case.
    earlier = Window.partitionBy("source_case_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("source_case_id", "_day").agg(F.count(F.lit(1)).alias("_events")).select(
        "source_case_id", "_day", F.coalesce(F.sum("_events").over(earlier), F.lit(0)).alias("_before")
    )
    rank = F.rank().over(Window.partitionBy("source_case_id", "_day").orderBy("event_at"))
    return events.withColumn("_rank", rank).join(days, ["source_case_id", "_day"]).select(
        "source_case_id", (F.col("_before") + F.col("_rank")).cast("long").alias("position"),
        "event_at", "source", "event", "actor", "record_id",
    )
