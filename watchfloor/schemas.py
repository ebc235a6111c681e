"""Declared schemas: raw feed envelopes and the payload fields the pipeline reads.

Payload leaves are declared as strings on purpose.  Vendors send the same
field as a JSON number or a JSON string (``7`` and ``"7"``); reading the leaf
as text and then casting it in the vendor's own branch accepts both, while a
leaf that does not cast fails the job (ANSI mode) instead of silently turning
into NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
TIMESTAMP = T.TimestampType()


def _fields(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, STRING) for n in names])


def _envelope(id_column: str, with_product: bool) -> T.StructType:
    fields = [T.StructField(id_column, STRING), T.StructField("tenant_id", STRING)]
    if with_product:
        fields.append(T.StructField("source_product", STRING))
    fields += [
        T.StructField("source_event_time", TIMESTAMP),
        T.StructField("extracted_at", TIMESTAMP),
        T.StructField("payload", STRING),
    ]
    return T.StructType(fields)


# Raw tables by name: the envelope around each product's JSON record.
CASES_TABLE = "dfir_iris_cases"
ALERTS_TABLE = "siem_alerts"
RUNS_TABLE = "shuffle_runs"
SYSTEMS_TABLE = "customer_systems"
DELIVERIES_TABLE = "alert_deliveries"

RAW_SCHEMAS: dict[str, T.StructType] = {
    CASES_TABLE: _envelope("source_case_id", with_product=False),
    ALERTS_TABLE: _envelope("source_alert_id", with_product=True),
    RUNS_TABLE: _envelope("source_run_id", with_product=False),
    SYSTEMS_TABLE: _envelope("system_id", with_product=True),
}

# Feed names used by the landing job, mapped to their raw tables.
FEED_TABLES: dict[str, str] = {
    "cases": CASES_TABLE,
    "alerts": ALERTS_TABLE,
    "runs": RUNS_TABLE,
    "systems": SYSTEMS_TABLE,
}

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_seq", T.LongType()),
        T.StructField("source_alert_id", STRING),
        T.StructField("tenant_id", STRING),
        T.StructField("source_product", STRING),
        T.StructField("source_event_time", TIMESTAMP),
        T.StructField("received_at", TIMESTAMP),
        T.StructField("payload", STRING),
    ]
)

# Incident case payload.  modification_history is an object keyed by
# "<epoch seconds>.<6 digits>" whose values hold the acting user and action.
CASE_PAYLOAD = T.StructType(
    [
        T.StructField("severity_id", STRING),
        T.StructField("state_id", STRING),
        T.StructField("status_id", STRING),
        T.StructField("case_soc_id", STRING),
        T.StructField("owner", _fields("user_name")),
        T.StructField(
            "custom_attributes",
            T.StructType([T.StructField("soc", _fields("occurred_at", "assigned_team"))]),
        ),
        T.StructField(
            "modification_history",
            T.MapType(STRING, _fields("user", "action")),
        ),
    ]
)

# What a case payload says about the analyst who owns it.
CASE_OWNER_PAYLOAD = T.StructType([T.StructField("owner", _fields("id", "user_name", "user_login"))])

FORTISIEM_PAYLOAD = _fields(
    "incidentTitle",
    "eventSeverity",
    "incidentStatus",
    "incidentReso",
    "incidentFirstSeen",
    "incidentTarget",
    "incidentClearedUser",
    "incidentClearedTime",
)

FORTIEDR_PAYLOAD = _fields(
    "process", "severity", "firstSeen", "handled", "classification", "deviceName"
)

SENTINELONE_PAYLOAD = T.StructType(
    [
        T.StructField("createdAt", STRING),
        T.StructField(
            "threatInfo",
            _fields("threatName", "confidenceLevel", "incidentStatus", "analystVerdict"),
        ),
        T.StructField("agentRealtimeInfo", _fields("agentComputerName")),
        T.StructField("threatTimeline", _fields("username", "updatedAt")),
    ]
)

RUN_PAYLOAD = T.StructType(
    [
        T.StructField("workflow", _fields("name")),
        T.StructField("status", STRING),
        T.StructField("started_at", STRING),
        T.StructField("completed_at", STRING),
        T.StructField("execution_argument", STRING),
    ]
)

# execution_argument is a JSON object serialised into a JSON string.
RUN_ARGUMENT = _fields("alert_id", "case_id")

SYSTEM_PAYLOAD = _fields("hostname", "sensor", "enrolled_at", "retired_at")
