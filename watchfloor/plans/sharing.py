"""Copies of the raw feeds for developers and vendors, without the names of customers, hosts and people.

Each name is replaced by a keyed hash (HMAC-SHA256) of it, the same in all
tables, so everything that matches by name still does.  Without the secret,
nobody can compute a replacement or confirm a guessed name.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchfloor import schemas
from watchfloor.functions import parse_strict
from watchfloor.operators.facts import AUTOMATION_USER
from watchfloor.operators.normalize import FORTIEDR, FORTISIEM
from watchfloor.plans.rebuild import RAW_TABLES, validate_feeds, write_concurrently
from watchfloor.sources.store import VersionedStore

HOST_FIELDS = {"hostname", "deviceName", "agentComputerName"}
PERSON_FIELDS = {"user_name", "user", "username", "incidentClearedUser"}
TARGET_FIELD = "incidentTarget"
ARGUMENT_FIELD = "execution_argument"

BLOCK_BYTES = 64


class Pseudonyms:
    """Replacements of names under one secret of at most 64 bytes."""

    def __init__(self, secret: bytes):
        if not 16 <= len(secret) <= BLOCK_BYTES:
            raise ValueError("the secret must have 16 to 64 bytes")
        padded = secret.ljust(BLOCK_BYTES, b"\0")
        self._inner = F.lit(bytes(b ^ 0x36 for b in padded))
        self._outer = F.lit(bytes(b ^ 0x5C for b in padded))

    def name(self, text: Column) -> Column:
        """The replacement of a name; NULL and empty text stay.

        Of several people who closed a case, the last in binary order counts.
        Replacements therefore sort before or after the automation account
        as the names do.
        """
        inner = F.unhex(F.sha2(F.concat(self._inner, text.cast("binary")), 256))
        code = F.substring(F.sha2(F.concat(self._outer, inner), 256), 1, 32)
        place = F.when(text < AUTOMATION_USER, F.lit("name-")).otherwise(F.lit("xname-"))
        return F.when(text == "", text).otherwise(F.concat(place, code))

    def person(self, text: Column) -> Column:
        """The replacement of a person's name; the automation account is none."""
        return F.when(text == AUTOMATION_USER, text).otherwise(self.name(text))

    def target(self, text: Column) -> Column:
        """A target with nothing but the replaced host name, if it names one."""
        host = F.regexp_extract(text, r"hostName:([^,]+)", 1)
        return F.when(host == "", host).otherwise(F.concat(F.lit("hostName:"), self.name(host)))


def _as_sent(kind: T.DataType, name: str = "") -> T.DataType:
    """The declared payload fields, with values that stay read as they are, be they numbers or text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_sent(f.dataType, f.name)) for f in kind])
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, _as_sent(kind.valueType))
    replaced = name in HOST_FIELDS | PERSON_FIELDS | {TARGET_FIELD, ARGUMENT_FIELD}
    return kind if replaced else T.VariantType()


def _replaced(value: Column, kind: T.DataType, names: Pseudonyms, name: str = "") -> Column:
    """A parsed value with all names in it replaced."""
    if isinstance(kind, T.StructType):
        fields = [_replaced(value[f.name], f.dataType, names, f.name).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, v: _replaced(v, kind.valueType, names))
    if name in HOST_FIELDS:
        return names.name(value)
    if name in PERSON_FIELDS:
        return names.person(value)
    if name == TARGET_FIELD:
        return names.target(value)
    if name == ARGUMENT_FIELD:
        return _payload(value, schemas.RUN_ARGUMENT, names)
    return value


def _payload(text: Column, declared: T.StructType, names: Pseudonyms) -> Column:
    """JSON text cut down to the declared fields, with all names in it replaced."""
    parsed = parse_strict(text, _as_sent(declared), "payload to share")
    return F.to_json(_replaced(parsed, declared, names))


def _copies(feeds: Mapping[str, DataFrame], names: Pseudonyms) -> dict[str, Callable[[], DataFrame]]:
    text, product = F.col("payload"), F.col("source_product")
    alert = F.when(product == FORTISIEM, _payload(text, schemas.FORTISIEM_PAYLOAD, names)).when(
        product == FORTIEDR, _payload(text, schemas.FORTIEDR_PAYLOAD, names)
    ).otherwise(_payload(text, schemas.SENTINELONE_PAYLOAD, names))
    payloads = {
        schemas.CASES_TABLE: _payload(text, schemas.CASE_PAYLOAD, names),
        schemas.ALERTS_TABLE: alert,
        schemas.RUNS_TABLE: _payload(text, schemas.RUN_PAYLOAD, names),
        schemas.SYSTEMS_TABLE: _payload(text, schemas.SYSTEM_PAYLOAD, names),
    }
    return {table: lambda table=table: feeds[table].withColumns({
        "tenant_id": names.name(F.col("tenant_id")), "payload": payloads[table]}) for table in RAW_TABLES}


def write_copies(spark: SparkSession, feeds: Mapping[str, DataFrame], out: str, secret: bytes | None = None) -> VersionedStore:
    """Write copies of the four raw feeds, without names, into a new version under ``out``.

    Replaced are tenant ids, the hosts of alerts and systems, and reviewers,
    case owners and history users.  Payloads keep only the fields that the
    staging tables read, in the product's own shape.  Record ids, times and
    all other values stay, so the copies give the same KPIs.

    Without a ``secret`` a new one is drawn and forgotten.  Give one, kept
    where readers of the copies can't see it, to get the same replacements
    again.  It is part of the query plan, so Spark's event log is as
    confidential as the originals.
    """
    validate_feeds(feeds)
    store = VersionedStore(spark, out)
    version = store.new_version()
    write_concurrently(store, version, _copies(feeds, Pseudonyms(secret or secrets.token_bytes(32))))
    store.publish(version, RAW_TABLES)
    return store
