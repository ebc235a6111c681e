"""Exact nearest-rank percentiles per group without sorting whole groups in one task.

The value at position ``ceil(p * n)`` of a group is found in three
distributed steps:

1. A mergeable quantile sketch (``percentile_approx``) per group gives two
   values bracketing the target rank: the approximate quantiles at
   ``p - margin`` and ``p + margin``.
2. One aggregation counts, per group, the values below the lower bracket
   and the values inside it.  If the target rank does not fall inside the
   bracket (possible only for tiny groups), the bracket is widened to the
   whole group, so the result is always exact.
3. Only the values inside the bracket - about 4 / ``accuracy`` of the group,
   four in ten thousand by default - are ranked with a window, and the one at
   the target position is taken.

A group holding a large share of all rows is therefore aggregated with
partial (map-side) aggregation and only its narrow bracket is ever sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    condition: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        condition = term if condition is None else condition & term
    return left.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])


def nearest_rank(n: Column, p: float) -> Column:
    """ceil(p * n) in exact integer arithmetic (p taken as the decimal fraction it is written as)."""
    fraction = Fraction(str(p))
    scaled = n.cast("long") * F.lit(fraction.numerator) + F.lit(fraction.denominator - 1)
    return ((scaled - F.pmod(scaled, F.lit(fraction.denominator))) / F.lit(fraction.denominator)).cast("long")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    count_name: str = "n",
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Per group of ``keys``: the non-NULL count of ``value`` and its nearest-rank percentiles.

    ``probabilities`` maps output column names to p in (0, 1].  Equal values
    occupy separate positions; percentiles are NULL for a group without
    values.  Groups with a NULL key are kept.
    """
    keys = list(keys)
    names = list(probabilities)
    margin = 2.0 / accuracy
    lows = [max(0.0, probabilities[n] - margin) for n in names]
    highs = [min(1.0, probabilities[n] + margin) for n in names]
    values = df.select(*keys, F.col(value).cast("double").alias("_v"))
    present = values.where(F.col("_v").isNotNull())
    # Equal values are counted first, so a value shared by most of a group is one row from here on.
    distinct = present.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_times"))

    sketch = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"),
    )
    targets = sketch.select(
        *keys,
        "_n",
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(n) for n in names]).alias("name"),
                F.array(*[nearest_rank(F.col("_n"), probabilities[n]) for n in names]).alias("rank"),
                F.col("_lo").alias("lo"),
                F.col("_hi").alias("hi"),
            )
        ).alias("_t"),
    ).select(*keys, "_n", F.col("_t.name").alias("_name"), F.col("_t.rank").alias("_rank"),
             F.col("_t.lo").alias("_lo"), F.col("_t.hi").alias("_hi"))

    def times(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_times")).otherwise(0))

    paired = _null_safe_join(distinct, targets, keys)
    placed = paired.groupBy(*keys, "_name", "_rank", "_lo", "_hi").agg(
        times(F.col("_v") < F.col("_lo")).alias("_below"),
        times(F.col("_v").between(F.col("_lo"), F.col("_hi"))).alias("_inside"),
    )
    bracket_holds = (F.col("_below") < F.col("_rank")) & (F.col("_rank") <= F.col("_below") + F.col("_inside"))
    brackets = placed.select(
        *keys,
        "_name",
        F.when(bracket_holds, F.col("_rank") - F.col("_below")).otherwise(F.col("_rank")).alias("_pos"),
        F.when(bracket_holds, F.col("_lo")).alias("_lo"),
        F.when(bracket_holds, F.col("_hi")).alias("_hi"),
    )
    inside = _null_safe_join(distinct, brackets, keys).where(
        F.col("_lo").isNull() | F.col("_v").between(F.col("_lo"), F.col("_hi"))
    )
    order = Window.partitionBy(*keys, "_name").orderBy("_v")
    up_to = F.sum("_times").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = inside.withColumn("_last", up_to).where(
        (F.col("_pos") <= F.col("_last")) & (F.col("_pos") > F.col("_last") - F.col("_times"))
    )
    wide = picked.groupBy(*keys).pivot("_name", names).agg(F.first("_v"))

    groups = values.groupBy(*keys).agg(F.count("_v").alias(count_name))
    return _null_safe_join(groups, wide, keys, "left").select(*keys, count_name, *names)
