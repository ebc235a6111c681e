"""The ten-record golden fixture, asserted column by column against hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import golden_feeds
from watchfloor.operators import quality, serving
from watchfloor.plans.model import SocModel


def utc(*parts) -> dt.datetime:
    return dt.datetime(*parts)


@pytest.fixture(scope="module")
def model(spark):
    return SocModel.from_feeds(golden_feeds(spark))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_fact_incidents(model):
    rows = by_key(model.fact_incidents, "source_case_id")
    c1, c2 = rows["C-1"], rows["C-2"]
    assert (c1["severity"], c1["status"], c1["case_outcome"]) == ("critical", "closed", "true_positive")
    assert c1["opened_at"] == utc(2026, 1, 20, 9, 0)
    assert (c1["closure_mode"], c1["auto_closed_by_run_id"], c1["closed_by"]) == ("automation", "R-1", "shuffle-bot")
    assert c1["mttd_minutes"] == pytest.approx(30.0) and c1["mttr_minutes"] == pytest.approx(120.0)
    assert (c2["severity"], c2["status"], c2["case_outcome"]) == ("low", "open", None)
    assert c2["opened_at"] == utc(2026, 2, 4, 2, 0)
    assert (c2["closure_mode"], c2["auto_closed_by_run_id"]) == ("open", None)
    assert c2["mttd_minutes"] == pytest.approx(15.0) and c2["mttr_minutes"] is None


def test_fact_alerts(model):
    rows = by_key(model.fact_alerts, "source_alert_id")
    expected = {
        "A-1": ("SYS-1", "high", utc(2026, 1, 10, 10), "closed", "false_positive", None, "ana",
                utc(2026, 1, 10, 14), "evening"),
        "A-2": ("SYS-2", "critical", utc(2026, 1, 20, 8), "escalated", "true_positive", "C-1", "bo",
                utc(2026, 1, 20, 9), "day"),
        "A-3": ("SYS-3", "high", utc(2026, 2, 3, 22, 30), "escalated", "true_positive", "C-2", "cy",
                utc(2026, 2, 4, 1), "night"),
    }
    columns = ["system_id", "severity", "event_at", "triage_status", "resolution", "linked_case_id",
               "reviewed_by_analyst", "reviewed_at", "review_shift_name"]
    assert set(rows) == set(expected)
    for alert, values in expected.items():
        assert tuple(rows[alert][c] for c in columns) == values, alert


def test_kpi_monthly(model):
    rows = {(r["tenant_id"], r["metric_month"]): r.asDict() for r in model.kpi_monthly.collect()}
    months = [dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)]
    assert set(rows) == {(t, m) for t in ("t1", "t2") for m in months}
    expect = {
        ("t1", months[0]): (0, 0, None, None, None, None, None, 1, 0),
        ("t1", months[1]): (1, 2, 0.5, 0.5, 0.5, 30.0, 120.0, 2, 1),
        ("t1", months[2]): (0, 0, None, None, None, None, None, 1, 0),
        ("t2", months[0]): (0, 0, None, None, None, None, None, 0, 0),
        ("t2", months[1]): (0, 0, None, None, None, None, None, 0, 0),
        ("t2", months[2]): (1, 1, 0.0, 1.0, 1.0, 15.0, None, 1, 0),
    }
    columns = ["incidents_per_month", "total_alert_volume", "false_positive_rate", "true_positive_rate",
               "incident_escalation_rate", "mean_mttd_minutes", "mean_mttr_minutes", "systems_under_monitoring",
               "automatically_closed_incidents"]
    for key, values in expect.items():
        assert tuple(rows[key][c] for c in columns) == pytest.approx(values), key


def test_runs_and_systems(model):
    runs = by_key(model.fact_automation_runs, "source_run_id")
    assert (runs["R-1"]["result_status"], runs["R-1"]["runtime_seconds"], runs["R-1"]["auto_closed_incident"]) == (
        "success", 90.0, True)
    assert runs["R-1"]["runtime_interval"] == dt.timedelta(seconds=90)
    assert (runs["R-2"]["result_status"], runs["R-2"]["runtime_seconds"], runs["R-2"]["auto_closed_incident"]) == (
        "failure", 30.0, False)
    assert runs["R-2"]["related_case_id"] is None
    systems = by_key(model.fact_customer_systems, "system_id")
    assert [systems[s]["still_monitored"] for s in ("SYS-1", "SYS-2", "SYS-3")] == [True, False, True]


def test_rollups_and_scorecard(model):
    assert sorted(r["alert_count"] for r in model.alert_volume_by_source_monthly.collect()) == [1, 1, 1]
    assert sorted(r["reviewed_alert_count"] for r in model.alert_reviews_by_shift.collect()) == [1, 1, 1]
    card = serving.scorecard(model.kpi_monthly).first().asDict()
    # A mean of the two tenants' rates would give 0.25; the ratio of sums is 1/3.
    assert card["false_positive_rate"] == pytest.approx(1 / 3)
    assert card["incident_escalation_rate"] == pytest.approx(2 / 3)
    assert card["mean_mttd_minutes"] == pytest.approx(22.5)
    assert card["mean_mttr_minutes"] == pytest.approx(120.0)
    assert card["systems_under_monitoring"] == 5


def test_checks_find_nothing(model):
    assert quality.reconcile_alert_volume(model.kpi_monthly, model.alert_volume_by_source_monthly).first()[0] == 0
    assert quality.reconcile_shifts(model.alert_reviews_by_shift, model.fact_alerts).first()[0] == 0
    assert quality.reconcile_systems(model.kpi_monthly, model.fact_customer_systems).first()[0] == 0
    checks = {r["check_name"]: r["violations"] for r in quality.invariant_violations(
        model.fact_incidents, model.fact_alerts, model.fact_customer_systems, model.kpi_monthly).collect()}
    assert len(checks) == 7 and all(v == 0 for v in checks.values()), checks


def test_sla_breaches_with_default_and_custom_targets(model):
    from watchfloor.operators import analytics

    default = analytics.sla_breaches_monthly(model.fact_incidents).collect()
    assert [(r["severity"], r["resolved_incidents"], r["breached_incidents"]) for r in default] == [("critical", 1, 0)]
    strict = analytics.sla_breaches_monthly(model.fact_incidents, {"critical": 100.0}).first()
    assert (strict["breached_incidents"], strict["breach_rate"], strict["target_minutes"]) == (1, 1.0, 100.0)


def test_serving_filters(model):
    import datetime as dt

    jan = serving.scorecard_by_tenant(model.kpi_monthly, dt.date(2026, 1, 1), dt.date(2026, 1, 31)).collect()
    assert sorted((r["tenant_id"], r["incidents"], r["total_alert_volume"]) for r in jan) == [("t1", 1, 2), ("t2", 0, 0)]
    mix = serving.source_mix(model.alert_volume_by_source_monthly, products=["FortiEDR", "Other"]).collect()
    assert [(r["source_product"], r["alert_count"]) for r in mix] == [("FortiEDR", 1)]
    feb_reviews = serving.analyst_workload(model.alert_reviews_by_shift, "2026-02-01", "2026-02-28", by_shift=True)
    assert [tuple(r) for r in feb_reviews.collect()] == [("cy", "night", 1)]
    escalated = serving.drill_alerts(model.fact_alerts, triage_statuses=["escalated"],
                                     event_from=dt.datetime(2026, 1, 1), event_to=dt.datetime(2026, 2, 1))
    assert [r["source_alert_id"] for r in escalated.collect()] == ["A-2"]
    monitored = serving.drill_customer_systems(model.fact_customer_systems, still_monitored=False)
    assert [r["system_id"] for r in monitored.collect()] == ["SYS-2"]
    automated = serving.drill_incidents(model.fact_incidents, closure_modes=["automation"], outcomes=["true_positive"])
    assert [r["source_case_id"] for r in automated.collect()] == ["C-1"]
    trends = serving.monthly_trends(model.kpi_monthly, tenants=["t2"]).collect()
    assert sum(r["total_alert_volume"] for r in trends) == 1
