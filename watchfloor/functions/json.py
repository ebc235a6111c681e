"""Strict JSON column expressions.

``from_json`` in its default mode turns a malformed document into NULL
fields, which would silently erase data.  The pipeline instead fails on
malformed payloads (FAILFAST), rejects single-quoted pseudo-JSON, and raises
explicitly on empty text, which ``from_json`` would otherwise map to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_OPTIONS = {"mode": "FAILFAST", "allowSingleQuotes": "false"}


def parse_strict(text: Column, schema: T.DataType, what: str, whole: bool = False) -> Column:
    """Parse JSON text into ``schema``; malformed or empty text fails the job.

    NULL text gives NULL.  Fields absent from the document, or JSON nulls,
    give NULL fields.  The parser stops after the first value; ``whole`` also
    fails the job on text behind it, for the price of another parse.
    """
    parsed = F.from_json(text, schema, STRICT_OPTIONS)
    bad = F.trim(text) == F.lit("")
    if whole:
        bad = text.isNotNull() & ~is_well_formed_json(text)
    return F.when(bad, F.raise_error(F.lit(f"empty or malformed JSON text in {what}"))).otherwise(parsed)


def is_well_formed_json(text: Column) -> Column:
    """True when non-NULL text holds one well-formed JSON value.

    Surrounding white space is allowed; empty or blank text is not.  Repeated
    object keys are accepted (the session allows duplicate keys), matching
    JSON documents whose later key wins.

    The parser ignores text behind a complete value.  Put before and after
    another element, the value must make an array of exactly two; anything
    behind it breaks one of the two arrays.
    """
    first = F.concat(F.lit("["), text, F.lit(",null]"))
    second = F.concat(F.lit("[null,"), text, F.lit("]"))
    return _has_two_elements(first) & _has_two_elements(second)


def _has_two_elements(text: Column) -> Column:
    elements = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    return F.coalesce(F.size(elements) == 2, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when non-NULL text holds one well-formed JSON object."""
    # A well-formed value whose first non-blank character opens an object.
    return is_well_formed_json(text) & text.rlike(r"^\s*\{")


def parse_once(df: DataFrame, keep: list[str], parsed: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus parsed JSON structs, with every parser evaluated once per row.

    The structs come out of a one-row generator (``inline`` of a one-element
    array).  Catalyst does not push filters on generated columns below the
    generator, so a later filter on a parsed field - including the non-NULL
    filters it infers for join keys - cannot copy the parser into the scan
    and run it a second time.  Every input row yields exactly one output row.
    """
    structs = F.struct(*[column.alias(name) for name, column in parsed.items()])
    return df.select(*keep, F.inline(F.array(structs)))
