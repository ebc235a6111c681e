"""Reports, landing and alert analytics on small tables with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import cases_rows, frame, golden_feeds
from watchfloor.operators import analytics, normalize, quality, serving
from watchfloor.plans import rebuild
from watchfloor.plans.model import SocModel

DECEMBER, JANUARY, FEBRUARY = dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)


@pytest.fixture(scope="module")
def model(spark):
    written = ("stg_cases", "stg_alerts", "stg_runs", "stg_systems", "fact_alerts", "fact_incidents")
    return SocModel.from_feeds(golden_feeds(spark), written=written).write()


def rows(frame_) -> list[tuple]:
    return [tuple(r) for r in frame_.collect()]


def test_landed_rows_have_one_envelope(spark, tmp_path):
    landed = rebuild.land_raw_feeds(spark, golden_feeds(spark), F.lit("2026-07-02 03:00:00").cast("timestamp"), str(tmp_path))
    start, stamp = dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 2, 3)
    assert set(rows(landed.drop("payload"))) == {
        ("cases", "C-1", "t1", None, start, stamp), ("cases", "C-2", "t2", None, start, stamp),
        ("alerts", "A-1", "t1", "FortiSIEM", start, stamp), ("alerts", "A-2", "t1", "FortiEDR", start, stamp),
        ("alerts", "A-3", "t2", "SentinelOne", start, stamp),
        ("runs", "R-1", "t1", None, start, stamp), ("runs", "R-2", "t2", None, start, stamp),
        ("systems", "SYS-1", "t1", "FortiSIEM", start, stamp), ("systems", "SYS-2", "t1", "FortiEDR", start, stamp),
        ("systems", "SYS-3", "t2", "SentinelOne", start, stamp),
    }
    payloads = {r.source_alert_id: r.payload for r in golden_feeds(spark)["siem_alerts"].collect()}
    assert {r.source_id: r.payload for r in landed.where("feed = 'alerts'").collect()} == payloads


def test_operator_reports(model):
    assert rows(serving.kpi_report(model.kpi_monthly)) == [
        ("t1", DECEMBER, 0, 0, None, None, 1), ("t1", JANUARY, 1, 1, 0.5, 0.5, 2), ("t1", FEBRUARY, 0, 0, None, None, 1),
        ("t2", DECEMBER, 0, 0, None, None, 0), ("t2", JANUARY, 0, 0, None, None, 0), ("t2", FEBRUARY, 1, 0, 0.0, 1.0, 1),
    ]
    assert rows(serving.shift_report(model.alert_reviews_by_shift)) == [
        (dt.date(2026, 1, 10), "evening", "t1", "ana", 1), (dt.date(2026, 1, 20), "day", "t1", "bo", 1),
        (dt.date(2026, 2, 4), "night", "t2", "cy", 1),
    ]
    assert sorted(rows(serving.monthly_rate_trends(model.kpi_monthly))) == [
        (DECEMBER, None, None, None), (JANUARY, 0.5, 0.5, 0.5), (FEBRUARY, 0.0, 1.0, 1.0),
    ]
    assert sorted(rows(serving.drill_automation_runs(model.fact_automation_runs))) == [
        ("R-1", "t1", "auto-close-incident", "success", dt.datetime(2026, 1, 20, 10, 58, 30), dt.datetime(2026, 1, 20, 11), 90.0, True, "A-2", "C-1"),
        ("R-2", "t2", "enrich-ip", "failure", dt.datetime(2026, 2, 4, 2), dt.datetime(2026, 2, 4, 2, 0, 30), 30.0, False, "A-3", None),
    ]


def test_counts_and_coverage(model):
    alerts = model.fact_alerts
    tables = {"once": alerts, "none": alerts.where("false"), "twice": alerts.unionByName(alerts)}
    assert rows(quality.table_counts(tables)) == [("once", 3), ("none", 0), ("twice", 6)]
    unmatched = alerts.withColumn("system_id", F.when(F.col("source_alert_id") != "A-1", F.col("system_id")))
    assert rows(quality.coverage(unmatched, model.fact_incidents)) == [(3, 1, 2, 15.0, 30.0)]


def test_review_latency_and_automation_health(model):
    # ana clears her alert after four hours, cy after two and a half.
    assert set(rows(analytics.analyst_review_latency(model.stg_alerts))) == {("ana", JANUARY, 1, 240.0, 240.0), ("cy", FEBRUARY, 1, 150.0, 150.0)}
    assert set(rows(analytics.automation_success_by_workflow(model.fact_automation_runs))) == {
        ("auto-close-incident", JANUARY, 1, 1, 1.0, 90.0, 1), ("enrich-ip", FEBRUARY, 1, 0, 0.0, 30.0, 0),
    }


def test_daily_coverage_follows_enrolment_and_retirement(model):
    found = {(t, day): n for t, day, n in rows(analytics.systems_daily_coverage(model.fact_customer_systems, "2026-01-01", "2026-02-28"))}
    days = [dt.date(2026, 1, 4), dt.date(2026, 1, 5), dt.date(2026, 2, 9), dt.date(2026, 2, 10)]
    assert [found["t1", day] for day in days] == [1, 2, 2, 1]
    assert [found["t2", day] for day in (dt.date(2026, 1, 31), dt.date(2026, 2, 1))] == [0, 1]


def made_up_alerts(spark, *alerts):
    schema = "tenant_id string, hostname string, detection_name string, resolution string, event_at timestamp, source_alert_id string"
    return spark.createDataFrame([(*a, f"A-{i}") for i, a in enumerate(alerts)], schema)


def test_noisy_hosts_detections_and_foreign_systems(spark):
    at = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    alerts = made_up_alerts(
        spark, ("t", "h1", "scan", "false_positive", at), ("t", "h1", "scan", "true_positive", at), ("t", "h1", "login", "undetermined", at),
        ("t", "h2", "scan", "false_positive", at), ("t", "h2", "login", "true_positive", at), ("t", None, "login", "true_positive", at),
        ("t", None, None, "true_positive", at), ("t", "h3", "rare", "true_positive", at),
    )
    assert sorted(rows(analytics.noisy_hosts(alerts, k=2)), key=lambda r: r[2]) == [("t", JANUARY, 1, "h1", 3), ("t", JANUARY, 2, "h2", 2)]
    found = {(r.detection_name, r.alert_count, r.false_positive_alerts) for r in analytics.top_detections(alerts, k=2).collect()}
    assert found == {("scan", 3, 2), ("login", 3, 0)}
    systems = spark.createDataFrame([("S1", "t", "h1"), ("S2", "other", "h1"), ("S3", "other", "h2"), ("S4", "other", "h2")],
                                    "system_id string, tenant_id string, hostname string")
    [(month, tenant, owner, count, distinct)] = rows(analytics.cross_tenant_alerts(alerts, systems))
    assert (month, tenant, owner, distinct) == (JANUARY, "t", "other", 3) and count == 5


def test_volume_anomaly_after_four_quiet_weeks(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    quiet = [("t", "h", "scan", "x", start + dt.timedelta(days=i % 28)) for i in range(56)]
    storm = [("t", "h", "scan", "x", start + dt.timedelta(days=28))] * 10
    after = [("t", "h", "scan", "x", start + dt.timedelta(days=29))] * 9
    found = sorted(rows(analytics.daily_volume_anomalies(made_up_alerts(spark, *quiet, *storm, *after))))
    assert found[0] == ("t", dt.date(2026, 1, 29), 10, 2.0, 0.0, True)
    assert found[1][:3] == ("t", dt.date(2026, 1, 30), 9) and not found[1][5]


def test_reopened_cases(spark):
    """Made-up histories: closed once, reopened and closed again, and reopened for good."""
    opened, closed = "case opened", "case closed"
    histories = [[opened, closed], [opened, closed, opened, closed], [opened, closed, opened], [opened]]
    case = cases_rows()[0]
    cases = [(f"C-{i}", *case[1:3], {"modification_history": {f"{1768899600 + 60 * j}.000000": {"user": "bo", "action": a} for j, a in enumerate(h)}})
             for i, h in enumerate(histories)]
    found = analytics.case_reopen_monthly(normalize.case_history_bounds(frame(spark, "dfir_iris_cases", cases)))
    assert [r[1:] for r in rows(found.select("metric_month", "cases", "closed_cases", "reopened_cases", "still_reopened_cases"))] == [(4, 3, 2, 1)]
