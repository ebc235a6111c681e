"""Profile of the source payloads: which fields each product sends, of which types, and since when."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An object whose keys are times, and a text that holds another JSON object.
KEYED_BY_TIME = "modification_history"
JSON_AS_TEXT = "execution_argument"

_FOUND = "source_product string, path string, json_type string, records bigint, first_micros bigint, last_micros bigint"
_ARROW = pa.schema([
    ("source_product", pa.string()), ("path", pa.string()), ("json_type", pa.string()),
    ("records", pa.int64()), ("first_micros", pa.int64()), ("last_micros", pa.int64()),
])


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


# Numbers need no value here; NaN and Infinity, which Python reads, are no JSON.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_not_json)


def _json_type(value: object) -> str:
    if isinstance(value, bool):
        return "boolean"
    return {dict: "object", list: "array", str: "string", int: "number"}.get(type(value), "null")


def payload_fields(text: str | None) -> set[tuple[str, str]]:
    """The (path, JSON type) pairs found in one payload."""
    if text is None:
        return {("$", "missing")}
    try:
        waiting = [("$", "", _DECODER.decode(text))]
    except ValueError:
        return {("$", "invalid")}
    found = set()
    while waiting:
        path, key, value = waiting.pop()
        found.add((path, _json_type(value)))
        if key == JSON_AS_TEXT and isinstance(value, str):
            try:
                inner = _DECODER.decode(value)
            except ValueError:
                continue
            value = inner if isinstance(inner, dict) else None
        if isinstance(value, dict):
            waiting += [(f"{path}.{'*' if key == KEYED_BY_TIME else k}", k, v) for k, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", "", v) for v in value]
    return found


def _profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[tuple, list] = {}
        for product, micros, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            for path, kind in payload_fields(text):
                entry = found.setdefault((product, path, kind), [0, None, None])
                entry[0] += 1
                if micros is not None:
                    entry[1] = micros if entry[1] is None else min(entry[1], micros)
                    entry[2] = micros if entry[2] is None else max(entry[2], micros)
        # A key may hold half of a surrogate pair, which no text column can.
        rows = [(product, path.encode("utf-8", "replace").decode(), kind, *entry) for (product, path, kind), entry in found.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW)] if rows else
            [pa.array([], field.type) for field in _ARROW], schema=_ARROW)


def payload_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every field of the payloads per table and product, with its JSON types and first and last event time.

    ``$`` is the whole payload, ``.key`` a member and ``[]`` the elements of an
    array.  Keys that are times become ``*``, and a JSON object stored as text
    is followed like any other.  ``$`` has the type ``invalid`` for text that
    isn't one JSON value and ``missing`` for no text.  ``records`` counts
    the records with that path and type.

    Fields are unknown beforehand and nested at will, so Python walks the
    payloads; it hands back one row per field, not per record.
    """
    profile = None
    for name, rows in tables.items():
        product = F.col("source_product") if "source_product" in rows.columns else F.lit(None).cast("string")
        payloads = rows.select(product.alias("source_product"), F.unix_micros("source_event_time").alias("micros"), "payload")
        fields = payloads.mapInArrow(_profile_batches, _FOUND).select(F.lit(name).alias("table_name"), "*")
        profile = fields if profile is None else profile.unionByName(fields)
    return profile.groupBy("table_name", "source_product", "path", "json_type").agg(
        F.sum("records").alias("records"),
        F.timestamp_micros(F.min("first_micros")).alias("first_event_at"),
        F.timestamp_micros(F.max("last_micros")).alias("last_event_at"),
    )
