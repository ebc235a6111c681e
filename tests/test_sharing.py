"""Copies of the raw feeds without names: same KPIs, no name left, replacements that need the secret."""

from __future__ import annotations

import hashlib
import hmac
import json

from tests.compare import normalized
from tests.fixtures import alerts_rows, cases_rows, golden_feeds
from watchfloor.plans import jobs
from watchfloor.plans.sharing import write_copies
from watchfloor.sources.raw import raw_violations

SECRET = b"made up for this test only"


def replacement(name: str, prefix: str = "name-") -> str:
    return prefix + hmac.new(SECRET, name.encode(), hashlib.sha256).hexdigest()[:32]


def payloads(rows) -> dict[str, dict]:
    return {r[0]: json.loads(r.payload) for r in rows.collect()}


def test_copies_by_hand(spark, tmp_path):
    """Made-up cases closed by the automation account and a person who sorts before or after it."""
    bot_last, person_last = json.loads(json.dumps(cases_rows()[0][3])), json.loads(json.dumps(cases_rows()[0][3]))
    bot_last["modification_history"]["1768906801.000000"] = {"user": "ana", "action": "case closed"}
    person_last["modification_history"]["1768906801.000000"] = {"user": "zoe", "action": "case closed"}
    other = ("A-9", "t1", "NetWarden", {"title": "Port scan", "asset": {"name": "h1"}})
    no_host = ("A-8", "t1", "FortiSIEM", alerts_rows()[0][3] | {"incidentTarget": "hostIpAddr:10.0.0.1", "eventSeverity": "7"})
    feeds = golden_feeds(spark, cases=[("C-1", "t1", None, bot_last), ("C-2", "t1", None, person_last)],
                         alerts=[*alerts_rows(), other, no_host])
    copies = write_copies(spark, feeds, str(tmp_path / "copies"), SECRET).read_all()
    assert raw_violations(copies).isEmpty()
    assert {r.tenant_id for r in copies["siem_alerts"].collect()} == {replacement(t, "xname-") for t in ("t1", "t2")}

    alerts = payloads(copies["siem_alerts"])
    assert alerts["A-1"] == alerts_rows()[0][3] | {
        "incidentTarget": f"hostName:{replacement('h1')}", "incidentClearedUser": replacement("ana")}
    assert alerts["A-3"]["agentRealtimeInfo"] == {"agentComputerName": replacement("h3")}
    assert alerts["A-9"] == {}
    assert (alerts["A-8"]["incidentTarget"], alerts["A-8"]["eventSeverity"]) == ("", "7")
    assert {p["hostname"] for p in payloads(copies["customer_systems"]).values()} == {replacement(h) for h in ("h1", "h2", "h3")}
    assert json.loads(payloads(copies["shuffle_runs"])["R-1"]["execution_argument"]) == {"alert_id": "A-2", "case_id": "C-1"}
    users = {i: {e["user"] for e in p["modification_history"].values()} for i, p in payloads(copies["dfir_iris_cases"]).items()}
    assert users == {"C-1": {replacement("bo"), "shuffle-bot", replacement("ana")},
                     "C-2": {replacement("bo"), "shuffle-bot", replacement("zoe", "xname-")}}


def test_copies_give_the_same_kpis(spark, small_dir, tmp_path):
    shared = jobs.shareable_feeds(spark, small_dir, str(tmp_path / "copies"))
    original = jobs.kpi_monthly(spark, small_dir)
    assert shared.columns == original.columns
    found, expected = (normalized(map(tuple, t.drop("tenant_id").collect())) for t in (shared, original))
    assert found == expected
    names = {r[0] for r in original.select("tenant_id").distinct().collect()}
    assert not names & {r[0] for r in shared.select("tenant_id").distinct().collect()}
