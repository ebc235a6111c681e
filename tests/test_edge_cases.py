"""Edge cases: each test makes one change to the golden fixture and checks the effect."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests.fixtures import alerts_rows, cases_rows, golden_feeds, runs_rows, systems_rows
from watchfloor.plans.model import SocModel
from watchfloor.sources.raw import raw_violations

FAILURES = (PySparkException, Py4JJavaError)


def changed(rows, ident, change):
    rows = copy.deepcopy(rows)
    for i, (key, tenant, product, payload) in enumerate(rows):
        if key == ident:
            rows[i] = (key, tenant, product, change(payload))
    return rows


def model_with(spark, **feeds):
    return SocModel.from_feeds(golden_feeds(spark, **feeds))


def incident(model, case):
    return {r["source_case_id"]: r for r in model.fact_incidents.collect()}[case]


def alert(model, ident):
    rows = [r for r in model.stg_alerts.collect() if r["source_alert_id"] == ident]
    assert len(rows) == 1
    return rows[0]


def set_key(key, value):
    def apply(payload):
        payload = copy.deepcopy(payload)
        if value is None:
            payload.pop(key, None)
        else:
            payload[key] = value
        return payload
    return apply


def test_missing_state_id_is_open_with_outcome(spark):
    m = model_with(spark, cases=changed(cases_rows(), "C-1", set_key("state_id", None)))
    row = incident(m, "C-1")
    assert (row["status"], row["case_outcome"]) == ("open", "true_positive")


def add_history(entries):
    def apply(payload):
        payload = copy.deepcopy(payload)
        payload["modification_history"].update(entries)
        return payload
    return apply


def test_earlier_closing_by_other_user_wins_principal(spark):
    m = model_with(spark, cases=changed(cases_rows(), "C-1", add_history(
        {"1768903200.000000": {"user": "zed", "action": "case closed"}})))
    row = incident(m, "C-1")
    assert row["closed_at"] == dt.datetime(2026, 1, 20, 11, 0)
    assert (row["closed_by"], row["closure_mode"], row["auto_closed_by_run_id"]) == ("zed", "analyst", None)


def test_reopening_gives_negative_mttr(spark):
    m = model_with(spark, cases=changed(cases_rows(), "C-1", add_history(
        {"1768910400.000000": {"user": "bo", "action": "case opened"}})))
    assert incident(m, "C-1")["mttr_minutes"] == pytest.approx(-60.0)


def test_empty_history_leaves_incident_kpis(spark):
    def no_history(payload):
        payload = copy.deepcopy(payload)
        payload["modification_history"] = {}
        return payload
    m = model_with(spark, cases=changed(cases_rows(), "C-2", no_history))
    assert incident(m, "C-2")["opened_at"] is None
    feb = [r for r in m.kpi_monthly.collect() if r["tenant_id"] == "t2" and r["metric_month"] == dt.date(2026, 2, 1)]
    assert feb[0]["incidents_per_month"] == 0


def test_unknown_product_uses_sentinelone_shape(spark):
    rows = [(k, t, "Other" if k == "A-3" else p, v) for k, t, p, v in alerts_rows()]
    other = alert(model_with(spark, alerts=rows), "A-3")
    base = alert(model_with(spark), "A-3")
    assert [other[c] for c in base.asDict() if c != "source_product"] == [
        base[c] for c in base.asDict() if c != "source_product"]


@pytest.mark.parametrize("value, expected", [(None, "low"), (3, "low"), (4, "medium"), (6, "medium"), (7, "high"),
                                             (9, "high"), (10, "critical"), ("9", "high")])
def test_fortisiem_severity(spark, value, expected):
    m = model_with(spark, alerts=changed(alerts_rows(), "A-1", set_key("eventSeverity", value)))
    assert alert(m, "A-1")["severity"] == expected


def test_fortisiem_junk_severity_fails(spark):
    m = model_with(spark, alerts=changed(alerts_rows(), "A-1", set_key("eventSeverity", "x")))
    with pytest.raises(FAILURES):
        m.stg_alerts.collect()


def test_target_without_hostname(spark):
    m = model_with(spark, alerts=changed(alerts_rows(), "A-1", set_key("incidentTarget", "hostIpAddr:10.0.0.1")))
    assert alert(m, "A-1")["hostname"] is None
    systems = {r["source_alert_id"]: r["system_id"] for r in m.fact_alerts.collect()}
    assert systems["A-1"] is None


def test_fortiedr_severity_not_validated(spark):
    m = model_with(spark, alerts=changed(alerts_rows(), "A-2", set_key("severity", "Info")))
    assert alert(m, "A-2")["severity"] == "info"


@pytest.mark.parametrize("handled, expected", [(True, "closed"), ("TRUE", "closed"), ("false", "new"), (None, "new")])
def test_fortiedr_handled(spark, handled, expected):
    m = model_with(spark, alerts=changed(alerts_rows(), "A-2", set_key("handled", handled)))
    assert alert(m, "A-2")["triage_status"] == expected


def test_running_auto_close_is_failure_and_keeps_automation(spark):
    m = model_with(spark, runs=changed(runs_rows(), "R-1", set_key("status", "EXECUTING")))
    row = incident(m, "C-1")
    assert (row["closure_mode"], row["auto_closed_by_run_id"]) == ("automation", None)


@pytest.mark.parametrize("occurred, expected", [("2026-01-20T08:00:00.000000Z", 0.0), ("2026-01-20T08:01:00.000000Z", None)])
def test_detection_time_never_negative(spark, occurred, expected):
    def apply(payload):
        payload = copy.deepcopy(payload)
        payload["custom_attributes"]["soc"]["occurred_at"] = occurred
        return payload
    m = model_with(spark, cases=changed(cases_rows(), "C-1", apply))
    assert incident(m, "C-1")["mttd_minutes"] == expected
    assert {r["source_alert_id"]: r["escalated_to_incident"] for r in m.fact_alerts.collect()}["A-2"] is True


def test_credited_run_is_smallest_id_not_earliest(spark):
    rows = runs_rows()
    later = copy.deepcopy(rows[0][3])
    later["started_at"] += 1000
    rows.append(("R-0", "t1", None, later))
    assert incident(model_with(spark, runs=rows), "C-1")["auto_closed_by_run_id"] == "R-0"


def test_repeated_hostname_duplicates_alert_unless_tenant_scoped(spark):
    systems = systems_rows() + [("SYS-9", "t2", "FortiSIEM", {"hostname": "h1", "sensor": "FortiSIEM",
                                                              "enrolled_at": "2025-12-01T00:00:00.000000Z",
                                                              "retired_at": None})]
    loose = model_with(spark, systems=systems)
    assert [r["source_alert_id"] for r in loose.fact_alerts.collect()].count("A-1") == 2
    feeds = golden_feeds(spark, systems=systems)
    scoped = SocModel.from_feeds(feeds, tenant_scoped=True)
    assert [r["source_alert_id"] for r in scoped.fact_alerts.collect()].count("A-1") == 1


@pytest.mark.parametrize("review, shift", [("05:59", "night"), ("06:00", "day"), ("13:59", "day"),
                                           ("14:00", "evening"), ("21:59", "evening"), ("22:00", "night")])
def test_shift_boundaries(spark, review, shift):
    hour, minute = map(int, review.split(":"))
    at = int(dt.datetime(2026, 1, 10, hour, minute, tzinfo=dt.timezone.utc).timestamp() * 1000)
    m = model_with(spark, alerts=changed(alerts_rows(), "A-1", set_key("incidentClearedTime", at)))
    shifts = {r["source_alert_id"]: r["review_shift_name"] for r in m.fact_alerts.collect()}
    assert shifts["A-1"] == shift


@pytest.mark.parametrize("retired, expected", [("2026-01-31T23:59:59.000000Z", 2), ("2026-01-31T23:59:58.000000Z", 1)])
def test_month_end_cutoff_is_inclusive(spark, retired, expected):
    m = model_with(spark, systems=changed(systems_rows(), "SYS-2", set_key("retired_at", retired)))
    jan = {(r["tenant_id"], r["metric_month"]): r["systems_under_monitoring"] for r in m.kpi_monthly.collect()}
    assert jan[("t1", dt.date(2026, 1, 1))] == expected


def test_enrolment_half_second_after_cutoff_misses_month(spark):
    m = model_with(spark, systems=changed(systems_rows(), "SYS-3", set_key("enrolled_at", "2026-01-31T23:59:59.500000Z")))
    counts = {(r["tenant_id"], r["metric_month"]): r["systems_under_monitoring"] for r in m.kpi_monthly.collect()}
    assert counts[("t2", dt.date(2026, 1, 1))] == 0
    assert counts[("t2", dt.date(2026, 2, 1))] == 1


def test_missing_reviewer_forms_null_group(spark):
    from watchfloor.operators import quality

    m = model_with(spark, alerts=changed(alerts_rows(), "A-1", set_key("incidentClearedUser", None)))
    analysts = [r["analyst"] for r in m.alert_reviews_by_shift.collect()]
    assert None in analysts
    assert quality.reconcile_shifts(m.alert_reviews_by_shift, m.fact_alerts).first()[0] == 0
    checks = {r["check_name"]: r["violations"] for r in quality.invariant_violations(
        m.fact_incidents, m.fact_alerts, m.fact_customer_systems, m.kpi_monthly).collect()}
    assert checks["review_pairing"] == 1


@pytest.mark.parametrize("argument", ["{oops", ""])
def test_malformed_execution_argument_fails(spark, argument):
    m = model_with(spark, runs=changed(runs_rows(), "R-2", set_key("execution_argument", argument)))
    with pytest.raises(FAILURES):
        m.stg_runs.collect()


def test_raw_violations(spark):
    feeds = golden_feeds(spark)
    assert raw_violations(feeds).count() == 0
    alerts = alerts_rows() + [alerts_rows()[0]]
    cases = [(k, None if k == "C-2" else t, p, v) for k, t, p, v in cases_rows()]
    bad = golden_feeds(spark, alerts=alerts, cases=cases)
    found = sorted(tuple(r) for r in raw_violations(bad).collect())
    assert found == [("dfir_iris_cases", "C-2", "null_column"),
                     ("siem_alerts", "A-1", "duplicate_id"), ("siem_alerts", "A-1", "duplicate_id")]
    junk = golden_feeds(spark, runs=[("R-1", "t1", None, "{truncated"), ("R-2", "t1", None, "  ")])
    assert sorted(tuple(r) for r in raw_violations(junk).collect()) == [
        ("shuffle_runs", "R-1", "bad_json"), ("shuffle_runs", "R-2", "bad_json")]


def test_empty_feeds_give_empty_tables(spark):
    m = model_with(spark, cases=[], alerts=[], runs=[], systems=[])
    assert m.kpi_monthly.count() == 0
    assert m.fact_alerts.count() == 0
    assert len(m.kpi_monthly.columns) == 20


def test_duplicate_json_keys_keep_last(spark):
    text = json.dumps(alerts_rows()[1][3])[:-1] + ', "severity": "Low"}'
    rows = [(k, t, p, text if k == "A-2" else v) for k, t, p, v in alerts_rows()]
    assert alert(model_with(spark, alerts=rows), "A-2")["severity"] == "low"


def test_junk_status_id_fails_even_without_outcome(spark):
    def apply(payload):
        payload = copy.deepcopy(payload)
        payload["status_id"] = "seven"
        return payload
    m = model_with(spark, cases=changed(cases_rows(), "C-2", apply))
    with pytest.raises(FAILURES):
        m.stg_cases.collect()
