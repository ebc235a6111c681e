"""Ranges of a sort key given by splitters, looked up inside Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_of(keys: list[Column], splitters: list[tuple[int, ...]]) -> Column:
    """The number of ``splitters`` that are at most ``keys``, found by binary search.

    ``splitters`` are sorted tuples of integers with one entry per key.  The
    column works for any number of them and takes one step per doubling.
    """
    if not splitters:
        return F.lit(0)
    columns = [
        F.split(F.lit(",".join(str(s[i]) for s in splitters)), ",").cast("array<bigint>") for i in range(len(keys))
    ]
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def narrowed(found: Column, step: Column) -> Column:
        place = found + step
        splitter = F.struct(*[F.get(column, place - 1).alias(f"k{i}") for i, column in enumerate(columns)])
        key = F.struct(*[key.cast("bigint").alias(f"k{i}") for i, key in enumerate(keys)])
        return F.when((place <= len(splitters)) & (splitter <= key), place).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), narrowed)
