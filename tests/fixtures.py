"""Small hand-made raw feeds for unit tests (invented records, not real SOC data)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from watchfloor.schemas import RAW_SCHEMAS

EXTRACTED = dt.datetime(2026, 7, 1, 2, 15, tzinfo=dt.timezone.utc)
EVENT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def systems_rows() -> list[tuple]:
    return [
        ("SYS-1", "t1", "FortiSIEM", {"hostname": "h1", "sensor": "FortiSIEM",
                                      "enrolled_at": "2025-12-15T00:00:00.000000Z", "retired_at": None}),
        ("SYS-2", "t1", "FortiEDR", {"hostname": "h2", "sensor": "FortiEDR",
                                     "enrolled_at": "2026-01-05T00:00:00.000000Z",
                                     "retired_at": "2026-02-10T00:00:00.000000Z"}),
        ("SYS-3", "t2", "SentinelOne", {"hostname": "h3", "sensor": "SentinelOne",
                                        "enrolled_at": "2026-02-01T00:00:00.000000Z", "retired_at": None}),
    ]


def alerts_rows() -> list[tuple]:
    return [
        ("A-1", "t1", "FortiSIEM", {
            "incidentTitle": "Login storm", "eventSeverity": 9, "incidentStatus": 2, "incidentReso": 3,
            "incidentFirstSeen": 1768039200000, "incidentTarget": "hostIpAddr:10.0.0.1, hostName:h1",
            "incidentClearedUser": "ana", "incidentClearedTime": 1768053600000}),
        ("A-2", "t1", "FortiEDR", {
            "process": "tool.exe", "severity": "Critical", "firstSeen": "2026-01-20 08:00:00", "handled": False,
            "classification": "Malicious", "deviceName": "h2"}),
        ("A-3", "t2", "SentinelOne", {
            "createdAt": "2026-02-03T22:30:00.000000Z",
            "threatInfo": {"threatName": "Dropper", "confidenceLevel": "malicious", "incidentStatus": "resolved",
                           "analystVerdict": "true_positive"},
            "agentRealtimeInfo": {"agentComputerName": "h3"},
            "threatTimeline": {"username": "cy", "updatedAt": "2026-02-04T01:00:00.000000Z"}}),
    ]


def cases_rows() -> list[tuple]:
    return [
        ("C-1", "t1", None, {
            "severity_id": 6, "state_id": 9, "status_id": 2, "case_soc_id": "A-2", "owner": {"user_name": "bo"},
            "custom_attributes": {"soc": {"occurred_at": "2026-01-20T07:30:00.000000Z", "assigned_team": "triage"}},
            "modification_history": {
                "1768899600.000000": {"user": "bo", "action": "case opened"},
                "1768906800.000000": {"user": "shuffle-bot", "action": "case closed"}}}),
        ("C-2", "t2", None, {
            "severity_id": 4, "state_id": 2, "status_id": 0, "case_soc_id": "A-3", "owner": {"user_name": "cy"},
            "custom_attributes": {"soc": {"occurred_at": "2026-02-03T22:15:00.000000Z", "assigned_team": "triage"}},
            "modification_history": {"1770170400.000000": {"user": "cy", "action": "case opened"}}}),
    ]


def runs_rows() -> list[tuple]:
    return [
        ("R-1", "t1", None, {"workflow": {"name": "auto-close-incident"}, "status": "FINISHED",
                             "started_at": 1768906710, "completed_at": 1768906800,
                             "execution_argument": json.dumps({"alert_id": "A-2", "case_id": "C-1"})}),
        ("R-2", "t2", None, {"workflow": {"name": "enrich-ip"}, "status": "ABORTED",
                             "started_at": 1770170400, "completed_at": 1770170430,
                             "execution_argument": json.dumps({"alert_id": "A-3", "case_id": None})}),
    ]


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """A raw table from (id, tenant, product, payload) rows; payload dicts become JSON text."""
    schema = RAW_SCHEMAS[table]
    has_product = "source_product" in schema.fieldNames()
    data = []
    for ident, tenant, product, payload in rows:
        text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
        if has_product:
            data.append((ident, tenant, product, EVENT, EXTRACTED, text))
        else:
            data.append((ident, tenant, EVENT, EXTRACTED, text))
    return spark.createDataFrame(data, schema)


def golden_feeds(spark: SparkSession, cases=None, alerts=None, runs=None, systems=None) -> dict[str, DataFrame]:
    """The four raw feeds of the golden fixture, with any feed's rows replaced."""
    return {
        "dfir_iris_cases": frame(spark, "dfir_iris_cases", cases if cases is not None else cases_rows()),
        "siem_alerts": frame(spark, "siem_alerts", alerts if alerts is not None else alerts_rows()),
        "shuffle_runs": frame(spark, "shuffle_runs", runs if runs is not None else runs_rows()),
        "customer_systems": frame(spark, "customer_systems", systems if systems is not None else systems_rows()),
    }
