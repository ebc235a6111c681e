"""Normalisation: raw JSON envelopes into typed staging tables.

Each function is one projection over its raw table: no shuffle, no Python
evaluation.  Payloads are parsed once per row into a struct holding only the
fields the pipeline reads (``parse_once``), and the typed columns are derived
from that struct, so neither many derived columns nor filters on them make
Spark parse a payload twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor import schemas
from watchfloor.functions import (
    from_epoch_millis,
    from_epoch_seconds,
    from_iso_instant,
    from_utc_wallclock,
    parse_once,
    parse_strict,
)

TRUE_POSITIVE = "true_positive"
FALSE_POSITIVE = "false_positive"
UNDETERMINED = "undetermined"

# Case history actions that open and close a case.
CASE_OPENED = "case opened"
CASE_CLOSED = "case closed"

# Vendors with their own alert shape; every other product uses the SentinelOne shape.
FORTISIEM = "FortiSIEM"
FORTIEDR = "FortiEDR"
SENTINELONE = "SentinelOne"

ALERT_COLUMNS = [
    "source_alert_id",
    "tenant_id",
    "source_product",
    "detection_name",
    "severity",
    "event_at",
    "triage_status",
    "resolution",
    "hostname",
    "reviewed_at",
    "reviewed_by",
]


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


# --------------------------------------------------------------------------- cases


def _history_instant(history: Column, action: str) -> Column:
    """Instant of the numerically greatest history key whose action is ``action``."""
    entries = F.filter(F.map_entries(history), lambda e: e["value"]["action"] == F.lit(action))
    seconds = F.array_max(F.transform(entries, lambda e: e["key"].cast("decimal(20,6)")))
    return F.timestamp_seconds(seconds)


def _history_first(history: Column, action: str) -> Column:
    """Instant of the numerically smallest history key whose action is ``action``."""
    entries = F.filter(F.map_entries(history), lambda e: e["value"]["action"] == F.lit(action))
    return F.timestamp_seconds(F.array_min(F.transform(entries, lambda e: e["key"].cast("decimal(20,6)"))))


def _close_principal(history: Column) -> Column:
    """Greatest user (binary order) over all closing entries of the history."""
    closings = F.filter(F.map_entries(history), lambda e: e["value"]["action"] == F.lit(CASE_CLOSED))
    return F.array_max(F.transform(closings, lambda e: e["value"]["user"]))


def _parsed_cases(raw_cases: DataFrame) -> DataFrame:
    return parse_once(
        raw_cases,
        ["source_case_id", "tenant_id"],
        {"p": parse_strict(F.col("payload"), schemas.CASE_PAYLOAD, "case payload")},
    )


def case_lifecycle(raw_cases: DataFrame) -> DataFrame:
    """Latest opening, latest closing and closing principal of each case.

    The modification history is an object keyed by epoch seconds with a
    six-digit fraction.  ``opened_at`` is the greatest key whose action is
    exactly ``case opened``, ``closed_at`` likewise for ``case closed``, exact
    to the microsecond.  ``close_principal`` is the greatest user name in
    binary order over all closing entries (not necessarily the last closer).
    Each is NULL when no entry qualifies.  Array functions reduce the map in
    place: no explode, no shuffle.
    """
    history = F.col("p.modification_history")
    return _parsed_cases(raw_cases).select(
        "source_case_id",
        _history_instant(history, CASE_OPENED).alias("opened_at"),
        _history_instant(history, CASE_CLOSED).alias("closed_at"),
        _close_principal(history).alias("close_principal"),
    )


def case_history_bounds(raw_cases: DataFrame) -> DataFrame:
    """First closing, latest opening and latest closing of each case's history, with its tenant.

    A case whose latest opening comes after its first closing was reopened;
    one whose latest opening comes after its latest closing is open again.
    """
    history = F.col("p.modification_history")
    return _parsed_cases(raw_cases).select(
        "source_case_id",
        "tenant_id",
        _history_first(history, CASE_CLOSED).alias("first_closed_at"),
        _history_instant(history, CASE_OPENED).alias("opened_at"),
        _history_instant(history, CASE_CLOSED).alias("closed_at"),
    )


def case_history(raw_cases: DataFrame) -> DataFrame:
    """Every entry of the cases' modification histories: when, what (``action``) and by whom (``user``)."""
    entries = F.explode(F.map_entries("p.modification_history")).alias("entry")
    return _parsed_cases(raw_cases).select("source_case_id", entries).select(
        "source_case_id", F.timestamp_seconds(F.col("entry.key").cast("decimal(20,6)")).alias("event_at"),
        "entry.value.action", "entry.value.user",
    )


def case_owners(raw_cases: DataFrame) -> DataFrame:
    """The owner of every case that names one by id: ``analyst_id``, ``user_name`` and ``user_login``."""
    parsed = parse_once(raw_cases, [], {"p": parse_strict(F.col("payload"), schemas.CASE_OWNER_PAYLOAD, "case payload")})
    owner = F.col("p.owner")
    return parsed.where(owner["id"].isNotNull()).select(
        owner["id"].cast("long").alias("analyst_id"), owner["user_name"].alias("user_name"), owner["user_login"].alias("user_login")
    )


def normalize_cases(raw_cases: DataFrame) -> DataFrame:
    """``stg_cases``: one typed row per raw case.

    severity_id 4/1/5/6 map to low/medium/high/critical, anything else to
    medium.  status is ``closed`` only for state_id 9.  case_outcome is NULL
    for a non-NULL state_id other than 9; otherwise status_id 2 or 4 is a
    true positive, 1 a false positive, anything else undetermined - so a
    missing state_id yields an ``open`` case that still has an outcome.
    """
    p = F.col("p")
    severity_id = p["severity_id"].cast("int")
    state_id = p["state_id"].cast("int")
    status_id = p["status_id"].cast("int")
    history = p["modification_history"]
    severity = (
        F.when(severity_id == 4, "low")
        .when(severity_id == 1, "medium")
        .when(severity_id == 5, "high")
        .when(severity_id == 6, "critical")
        .otherwise("medium")
    )
    # status_id is tested in the first condition, which every row evaluates, so a
    # status_id that does not cast fails the job even for cases without an outcome.
    no_outcome = state_id.isNotNull() & (state_id != 9)
    outcome = (
        F.when(status_id.isin(2, 4) & ~no_outcome, TRUE_POSITIVE)
        .when((status_id == 1) & ~no_outcome, FALSE_POSITIVE)
        .when(no_outcome, _null("string"))
        .otherwise(UNDETERMINED)
    )
    return _parsed_cases(raw_cases).select(
        "source_case_id",
        "tenant_id",
        severity.alias("severity"),
        F.when(state_id == 9, "closed").otherwise("open").alias("status"),
        outcome.alias("case_outcome"),
        from_iso_instant(p["custom_attributes"]["soc"]["occurred_at"]).alias("occurred_at"),
        _history_instant(history, CASE_OPENED).alias("opened_at"),
        _history_instant(history, CASE_CLOSED).alias("closed_at"),
        p["custom_attributes"]["soc"]["assigned_team"].alias("assigned_team"),
        p["owner"]["user_name"].alias("assigned_analyst"),
        _close_principal(history).alias("close_principal"),
        p["case_soc_id"].alias("source_alert_ref"),
    )


# -------------------------------------------------------------------------- alerts


def _fortisiem(v: Column) -> dict[str, Column]:
    severity = v["eventSeverity"].cast("int")
    status = v["incidentStatus"].cast("int")
    reso = v["incidentReso"].cast("int")
    return {
        "detection_name": v["incidentTitle"],
        "severity": F.when(severity >= 10, "critical")
        .when(severity >= 7, "high")
        .when(severity >= 4, "medium")
        .otherwise("low"),
        "event_at": from_epoch_millis(v["incidentFirstSeen"]),
        "triage_status": F.when(status.isNotNull() & (status != 0), "closed").otherwise("new"),
        "resolution": F.when(reso == 2, TRUE_POSITIVE).when(reso == 3, FALSE_POSITIVE).otherwise(UNDETERMINED),
        "hostname": F.nullif(F.regexp_extract(v["incidentTarget"], r"hostName:([^,]+)", 1), F.lit("")),
        "reviewed_at": from_epoch_millis(v["incidentClearedTime"]),
        "reviewed_by": v["incidentClearedUser"],
    }


def _fortiedr(v: Column) -> dict[str, Column]:
    classification = v["classification"]
    return {
        "detection_name": v["process"],
        "severity": F.lower(v["severity"]),
        "event_at": from_utc_wallclock(v["firstSeen"], "yyyy-MM-dd HH:mm:ss"),
        "triage_status": F.when(F.lower(v["handled"]) == "true", "closed").otherwise("new"),
        "resolution": F.when(classification == "Malicious", TRUE_POSITIVE)
        .when(classification.isin("Safe", "Likely Safe"), FALSE_POSITIVE)
        .otherwise(UNDETERMINED),
        "hostname": v["deviceName"],
        "reviewed_at": _null("timestamp"),
        "reviewed_by": _null("string"),
    }


def _sentinelone(v: Column) -> dict[str, Column]:
    info = v["threatInfo"]
    status = info["incidentStatus"]
    verdict = info["analystVerdict"]
    return {
        "detection_name": info["threatName"],
        "severity": F.when(info["confidenceLevel"] == "malicious", "high").otherwise("medium"),
        "event_at": from_iso_instant(v["createdAt"]),
        "triage_status": F.when(status == "resolved", "closed")
        .when(status == "in_progress", "in_progress")
        .otherwise("new"),
        "resolution": F.when(verdict.isin(TRUE_POSITIVE, FALSE_POSITIVE), verdict).otherwise(UNDETERMINED),
        "hostname": v["agentRealtimeInfo"]["agentComputerName"],
        "reviewed_at": from_iso_instant(v["threatTimeline"]["updatedAt"]),
        "reviewed_by": v["threatTimeline"]["username"],
    }


_VENDORS = {
    "fsm": (schemas.FORTISIEM_PAYLOAD, _fortisiem),
    "edr": (schemas.FORTIEDR_PAYLOAD, _fortiedr),
    "s1": (schemas.SENTINELONE_PAYLOAD, _sentinelone),
}


def _vendor_kind(product: Column) -> Column:
    """Parser branch of a product; compared exactly, unknown or NULL products use ``s1``."""
    return F.when(product == FORTISIEM, "fsm").when(product == FORTIEDR, "edr").otherwise("s1")


def _single_vendor(raw_alerts: DataFrame, kind: str) -> DataFrame:
    schema, columns = _VENDORS[kind]
    rows = raw_alerts.where(_vendor_kind(F.col("source_product")) == kind)
    parsed = parse_once(
        rows,
        ["source_alert_id", "tenant_id", "source_product"],
        {"v": parse_strict(F.col("payload"), schema, f"{kind} alert payload")},
    )
    exprs = columns(F.col("v"))
    return parsed.select(
        "source_alert_id",
        "tenant_id",
        "source_product",
        *[exprs[c].alias(c) for c in ALERT_COLUMNS[3:]],
    )


def normalize_fortisiem(raw_alerts: DataFrame) -> DataFrame:
    """FortiSIEM rows (product exactly ``FortiSIEM``) in the common alert shape.

    Severity from eventSeverity (>=10 critical, >=7 high, >=4 medium, else or
    missing low); times are epoch milliseconds; the hostname is the text after
    ``hostName:`` in incidentTarget up to the next comma, NULL when empty.
    """
    return _single_vendor(raw_alerts, "fsm")


def normalize_fortiedr(raw_alerts: DataFrame) -> DataFrame:
    """FortiEDR rows in the common alert shape.

    Severity is lower-cased without validation; firstSeen is a zoneless UTC
    wall clock; ``handled`` true (JSON or text, any case) closes the triage.
    FortiEDR carries no reviewer, so reviewed_at and reviewed_by are NULL.
    """
    return _single_vendor(raw_alerts, "edr")


def normalize_sentinelone(raw_alerts: DataFrame) -> DataFrame:
    """SentinelOne rows, and rows of any product without its own parser.

    A payload of another shape yields NULL names, times and host, severity
    ``medium``, triage ``new`` and resolution ``undetermined``; it is kept.
    """
    return _single_vendor(raw_alerts, "s1")


def normalize_alerts(raw_alerts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``stg_alerts``: the mixed vendor feed in one typed shape, one row per raw alert.

    ``keep`` names columns of ``raw_alerts`` that follow the typed ones unchanged.

    One scan: each row is parsed only with its own vendor's schema (the other
    two parsed structs are NULL), and each output column picks the
    expression of the row's branch, so one vendor's field shape or cast never
    fails another vendor's row.
    """
    kind = _vendor_kind(F.col("source_product"))
    typed = raw_alerts.select("source_alert_id", "tenant_id", "source_product", "payload", kind.alias("kind"), *keep)
    parsed = parse_once(
        typed,
        ["source_alert_id", "tenant_id", "source_product", "kind", *keep],
        {
            name: F.when(F.col("kind") == name, parse_strict(F.col("payload"), schema, f"{name} alert payload"))
            for name, (schema, _) in _VENDORS.items()
        },
    )
    per_vendor = {name: columns(F.col(name)) for name, (_, columns) in _VENDORS.items()}

    def pick(column: str) -> Column:
        return (
            F.when(F.col("kind") == "fsm", per_vendor["fsm"][column])
            .when(F.col("kind") == "edr", per_vendor["edr"][column])
            .otherwise(per_vendor["s1"][column])
            .alias(column)
        )

    return parsed.select("source_alert_id", "tenant_id", "source_product", *[pick(c) for c in ALERT_COLUMNS[3:]], *keep)


# ---------------------------------------------------------------------------- runs


def normalize_runs(raw_runs: DataFrame) -> DataFrame:
    """``stg_runs``: one typed row per automation run.

    Start and end are whole epoch seconds.  Only status ``FINISHED`` is a success;
    anything else - failed, aborted, still running, NULL - is a failure.  The
    alert and case come from ``execution_argument``, a JSON object stored as
    text; malformed argument text fails the job.
    """
    parsed = parse_once(
        raw_runs,
        ["source_run_id", "tenant_id"],
        {"p": parse_strict(F.col("payload"), schemas.RUN_PAYLOAD, "run payload")},
    )
    with_argument = parse_once(
        parsed,
        ["source_run_id", "tenant_id", "p"],
        {"arg": parse_strict(F.col("p.execution_argument"), schemas.RUN_ARGUMENT, "run execution_argument", whole=True)},
    )
    p = F.col("p")
    return with_argument.select(
        "source_run_id",
        "tenant_id",
        p["workflow"]["name"].alias("workflow_name"),
        from_epoch_seconds(p["started_at"].cast("long")).alias("started_at"),
        from_epoch_seconds(p["completed_at"].cast("long")).alias("ended_at"),
        F.when(p["status"] == "FINISHED", "success").otherwise("failure").alias("result_status"),
        F.col("arg.alert_id").alias("alert_id"),
        F.col("arg.case_id").alias("case_id"),
    )


def run_states(raw_runs: DataFrame) -> DataFrame:
    """Workflow, start, end and the status as reported for every automation run."""
    parsed = parse_once(raw_runs, [], {"p": parse_strict(F.col("payload"), schemas.RUN_PAYLOAD, "run payload")})
    p = F.col("p")
    return parsed.select(
        p["workflow"]["name"].alias("workflow_name"),
        from_epoch_seconds(p["started_at"].cast("long")).alias("started_at"),
        from_epoch_seconds(p["completed_at"].cast("long")).alias("ended_at"),
        p["status"].alias("status"),
    )


# ------------------------------------------------------------------------- systems


def normalize_systems(raw_systems: DataFrame) -> DataFrame:
    """``stg_systems``: hostname and monitoring interval per system record.

    The product is the payload's ``sensor`` rather than the envelope column.
    Records sharing a hostname and intervals ending before they start are kept
    as they are.
    """
    parsed = parse_once(
        raw_systems,
        ["system_id", "tenant_id"],
        {"p": parse_strict(F.col("payload"), schemas.SYSTEM_PAYLOAD, "system payload")},
    )
    p = F.col("p")
    return parsed.select(
        "system_id",
        "tenant_id",
        p["sensor"].alias("source_product"),
        p["hostname"].alias("hostname"),
        from_iso_instant(p["enrolled_at"]).alias("monitored_from"),
        from_iso_instant(p["retired_at"]).alias("monitored_to"),
    )
