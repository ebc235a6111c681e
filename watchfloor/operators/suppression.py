"""Rules for suppressing noisy alerts, learned from the analysts' verdicts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.normalize import FALSE_POSITIVE, TRUE_POSITIVE

CONDITIONS = ["tenant_id", "source_product", "detection_name", "severity", "hostname"]
COUNTS = ["judged_alerts", "false_positives", "later_alerts", "later_true_positives"]


def _choices(conditions: list[str]) -> list[tuple[str, ...]]:
    return [chosen for size in range(1, len(conditions) + 1) for chosen in combinations(conditions, size)]


def suppression_rules(stg_alerts: DataFrame, cut_off: dt.datetime, min_judged: int = 20,
                      min_percent: int = 90) -> DataFrame:
    """The most general rules that match almost only false positives, and what each would have silenced since.

    A rule sets one or more of ``CONDITIONS`` to an exact text and leaves the
    others NULL, meaning any; an alert without a value never meets a
    condition on it.  A rule qualifies if it matches at least ``min_judged``
    alerts that were judged a true or false positive and lie before
    ``cut_off``, ``min_percent`` of them or more false positives.  A rule is
    left out if fewer of its conditions make another qualifying one.
    Later alerts, true positives among them, show what the rule would cost.

    Alerts are counted per combination of all five values before these are
    spread over the 31 choices of conditions, so frequent values shuffle as
    counts.
    """
    judged = (F.col("event_at") < F.lit(cut_off)) & F.col("resolution").isin(TRUE_POSITIVE, FALSE_POSITIVE)
    later = F.col("event_at") >= F.lit(cut_off)
    alerts = stg_alerts.where("event_at IS NOT NULL").groupBy(*CONDITIONS).agg(
        F.count_if(judged).alias("judged_alerts"),
        F.count_if(judged & (F.col("resolution") == FALSE_POSITIVE)).alias("false_positives"),
        F.count_if(later).alias("later_alerts"),
        F.count_if(later & (F.col("resolution") == TRUE_POSITIVE)).alias("later_true_positives"),
    ).where("judged_alerts > 0 OR later_alerts > 0")
    matched = _with_choices(alerts, _choices(CONDITIONS), COUNTS)
    rules = matched.groupBy(*CONDITIONS).agg(*[F.sum(c).alias(c) for c in COUNTS]).where(
        (F.col("judged_alerts") >= min_judged) & (F.col("false_positives") * 100 >= F.col("judged_alerts") * min_percent)
    )
    # Every rule with one or more of its conditions dropped; if that is a rule, too, the longer one adds nothing.
    shorter = _with_choices(rules.select("*", F.struct(*CONDITIONS).alias("rule")), _choices(CONDITIONS)[:-1], ["rule"])
    shorter = shorter.where(F.struct(*CONDITIONS) != F.col("rule"))
    implied = _join_rules(shorter, rules.select(*CONDITIONS), "left_semi").select("rule.*").distinct()
    return _join_rules(rules, implied, "left_anti").select(*CONDITIONS, *COUNTS)


def _with_choices(rows: DataFrame, choices: list[tuple[str, ...]], keep: list[str]) -> DataFrame:
    """Each row once per choice of conditions that it has values for, the other conditions being NULL."""
    kinds = {f.name: f.dataType for f in rows.schema}
    options = [
        F.when(
            F.forall(F.array(*[F.col(c).isNotNull() for c in chosen]), lambda known: known),
            F.struct(*[(F.col(c) if c in chosen else F.lit(None).cast(kinds[c])).alias(c) for c in CONDITIONS]),
        )
        for chosen in choices
    ]
    return rows.select(*keep, F.explode(F.array_compact(F.array(*options))).alias("choice")).select("choice.*", *keep)


def _join_rules(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    right = right.select(*[F.col(c).alias(f"_{c}") for c in CONDITIONS])
    same = F.lit(True)
    for c in CONDITIONS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return left.join(right, same, how)
