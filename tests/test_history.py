"""Histories with values worked out by hand: alert states, incident timelines, analysts and restated figures."""

from __future__ import annotations

import datetime as dt
import json

from tests.fixtures import EVENT, EXTRACTED, alerts_rows, cases_rows, golden_feeds
from watchfloor import schemas
from watchfloor.operators.analysts import resolve_analysts
from watchfloor.operators.history import alert_state_history, incident_timelines
from watchfloor.operators.normalize import case_history, case_owners
from watchfloor.operators.quality import restatements
from watchfloor.plans.model import SocModel

HOUR = dt.timedelta(hours=1)


def test_alert_states(spark):
    """Made-up polls of one alert: open, open, closed twice at one time, then open again a day later."""
    alert = alerts_rows()[1]

    def poll(seq: int, after: dt.timedelta, alert_id: str = "A-2", **changed) -> tuple:
        return (seq, alert_id, *alert[1:3], EVENT, EXTRACTED + after, json.dumps(alert[3] | changed))

    polls = [poll(1, HOUR), poll(3, 2 * HOUR, handled=True, classification="Safe"), poll(2, 2 * HOUR),
             poll(5, 26 * HOUR), poll(4, 0 * HOUR, handled=True), poll(6, 3 * HOUR, alert_id="A-new"),
             poll(7, 5 * HOUR, handled=True, classification="Safe")]
    start = EXTRACTED.replace(tzinfo=None)
    expected = {
        ("A-2", start, start + HOUR, "closed", "true_positive"),
        ("A-2", start + HOUR, start + 2 * HOUR, "new", "true_positive"),
        ("A-2", start + 2 * HOUR, start + 26 * HOUR, "closed", "false_positive"),
        ("A-2", start + 26 * HOUR, None, "new", "true_positive"),
        ("A-new", start + 3 * HOUR, None, "new", "true_positive"),
    }
    landed = golden_feeds(spark, alerts=[alert])["siem_alerts"]
    for order in (polls, polls[::-1]):
        deliveries = spark.createDataFrame(order, schemas.DELIVERY_SCHEMA)
        assert {tuple(r) for r in alert_state_history(landed, deliveries).collect()} == expected


def test_incident_timeline(spark):
    m = SocModel.from_feeds(golden_feeds(spark))
    found = incident_timelines(m.stg_cases, case_history(m.raw_cases), m.stg_alerts, m.stg_runs)
    events = [(r.position, r.source, r.event, r.actor, r.record_id) for r in found.where("source_case_id = 'C-1'").collect()]
    assert sorted(events, key=str) == [
        (1, "case", "occurred", None, "C-1"),
        (2, "alert", "raised", None, "A-2"),
        (3, "history", "case opened", "bo", "C-1"),
        (4, "run", "started", "auto-close-incident", "R-1"),
        (5, "history", "case closed", "shuffle-bot", "C-1"),
        (5, "run", "ended", "auto-close-incident", "R-1"),
    ]
    events = {(r.position, r.source, r.event) for r in found.where("source_case_id = 'C-2'").collect()}
    assert events == {(1, "case", "occurred"), (2, "alert", "raised"), (3, "alert", "reviewed"), (4, "history", "case opened")}


def test_analysts_by_name_login_and_address(spark):
    """Made-up people, two of whom share a display name."""
    people = [(1, "Ödön Nagy", "onagy"), (2, "Σοφος", "sofos"), (3, "Kim", "kim1"), (4, "Kim", "kim2"), (1, "Dr. Nagy", "onagy"), (None, "Ghost", "ghost")]
    case = cases_rows()[1]
    cases = [(f"C-{i}", *case[1:3], case[3] | {"owner": {"id": a, "user_name": n, "user_login": log}}) for i, (a, n, log) in enumerate(people)]
    reviewers = ["ödön NAGY ", "ONagy@example.com", "σοφοσ", "kim", "KIM2", "Kim@example.com", "odon nagy", "ghost", "", " ", "kim2", None]
    s1 = alerts_rows()[2]
    alerts = [(f"A-{i}", *s1[1:3], s1[3] | {"threatTimeline": {"username": r}}) for i, r in enumerate([*reviewers, "kim"])]
    m = SocModel.from_feeds(golden_feeds(spark, cases=cases, alerts=alerts))
    found = {r.reviewer: tuple(r)[1:] for r in resolve_analysts(m.stg_alerts, case_owners(m.raw_cases)).collect()}
    assert found == {
        "ödön NAGY ": (1, 1, "Dr. Nagy", 1), "ONagy@example.com": (1, 1, "Dr. Nagy", 1), "σοφοσ": (1, 2, "Σοφος", 1),
        "kim": (2, None, None, 2), "KIM2": (1, 4, "Kim", 1), "kim2": (1, 4, "Kim", 1), "Kim@example.com": (0, None, None, 1),
        "odon nagy": (0, None, None, 1), "ghost": (0, None, None, 1), "": (0, None, None, 1), " ": (0, None, None, 1),
    }


def test_restated_figures(spark):
    schema = "tenant string, alerts long, rate double, mean double"
    old = spark.createDataFrame([("a", 3, 0.5, None), ("b", 1, None, 2.0), ("gone", 0, None, None)], schema)
    new = spark.createDataFrame([("a", 4, 0.5 + 1e-12, None), ("b", 1, 0.0, 2.1), ("fresh", 9, 1.0, 1.0)], schema)
    assert {tuple(r) for r in restatements(old, new, ["tenant"]).collect()} == {
        ("a", "alerts", 3.0, 4.0), ("b", "rate", None, 0.0), ("b", "mean", 2.0, 2.1), ("gone", "alerts", 0.0, None),
    }
    assert restatements(old, old, ["tenant"]).collect() == []
