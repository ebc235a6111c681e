"""Quality checks and reports on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import frame, golden_feeds
from watchfloor.operators import analytics, normalize, quality
from watchfloor.plans.model import SocModel

JANUARY = dt.date(2026, 1, 1)


def at(day: int, hour: int = 12) -> int:
    """Epoch seconds of an hour of a day in January 2026."""
    return int(dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc).timestamp())


def run(name: str, workflow: str | None, status: str, started: int | None, ended: int | None) -> tuple:
    return name, "t1", None, {"workflow": {"name": workflow}, "status": status, "started_at": started, "completed_at": ended}


def test_backlog_counts_open_runs_at_the_end_of_each_day(spark):
    rows = [
        run("a", "w", "EXECUTING", at(2), None), run("b", "w", "FINISHED", at(1), at(3)), run("c", "w", "FAILED", at(1), None),
        run("d", "w", "FINISHED", at(3), at(2)), run("e", None, "WAITING", at(4), None), run("f", "w", "FINISHED", at(2, 1), at(2, 2)),
    ]
    found = analytics.automation_backlog_daily(normalize.run_states(frame(spark, "shuffle_runs", rows)))
    assert {(r.workflow_name, r.day.day): (r.open_runs, r.oldest_started_at and r.oldest_started_at.day) for r in found.collect()} == {
        ("w", 1): (1, 1), ("w", 2): (2, 1), ("w", 3): (1, 2), ("w", 4): (1, 2),
        (None, 1): (0, None), (None, 2): (0, None), (None, 3): (0, None), (None, 4): (1, 4),
    }


def test_reconciliations_count_changed_rows(spark):
    model = SocModel.from_feeds(golden_feeds(spark))
    kpi, alerts = model.kpi_monthly.cache(), model.fact_alerts.cache()
    volume, reviews = model.alert_volume_by_source_monthly, model.alert_reviews_by_shift
    off = kpi.selectExpr("* EXCEPT (total_alert_volume, systems_under_monitoring)",
                         "total_alert_volume + 1 AS total_alert_volume", "systems_under_monitoring + 1 AS systems_under_monitoring")
    assert quality.reconcile_alert_volume(kpi, volume).first()[0] == 0
    assert quality.reconcile_alert_volume(off, volume).first()[0] == kpi.count() > 0
    assert quality.reconcile_systems(kpi, model.fact_customer_systems).first()[0] == 0
    assert quality.reconcile_systems(off, model.fact_customer_systems).first()[0] == kpi.count()
    assert quality.reconcile_shifts(reviews, alerts).first()[0] == 0
    assert quality.reconcile_shifts(reviews.limit(0), alerts).first()[0] == reviews.count() > 0


def test_each_invariant_can_break(spark):
    incidents = spark.createDataFrame(
        [(dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3), "automation", None)],
        "occurred_at timestamp, opened_at timestamp, closed_at timestamp, closure_mode string, auto_closed_by_run_id string")
    alerts = spark.createDataFrame([("A", None, "ana", JANUARY)] * 2,
                                   "source_alert_id string, reviewed_at timestamp, reviewed_by_analyst string, metric_month date")
    systems = spark.createDataFrame([(dt.datetime(2026, 2, 1), dt.datetime(2026, 1, 1))], "monitored_from timestamp, monitored_to timestamp")
    kpi = spark.createDataFrame([(5, 4)], "total_alert_volume long, incidents_per_month long")
    found = quality.invariant_violations(incidents, alerts, systems, kpi).collect()
    assert {r.check_name: r.violations for r in found} == {
        "incident_time_order": 1, "review_pairing": 2, "auto_close_without_run": 1, "invalid_system_interval": 1,
        "kpi_alert_total": 3, "kpi_incident_total": 3, "duplicate_alert_rows": 1}
