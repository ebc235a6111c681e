"""Reviewers resolved to analysts: products name one person by login, e-mail address or display name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(name: Column) -> Column:
    """A name without case and outer spaces; NULL if nothing is left.

    Upper case, since some letters have two small forms, such as sigma.
    """
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def resolve_analysts(stg_alerts: DataFrame, owners: DataFrame) -> DataFrame:
    """Every reviewer of alerts with the analyst that the name stands for.

    ``owners`` has ``analyst_id``, ``user_name`` and ``user_login``, as often
    as cases record them.  A reviewer names an analyst by a user name or a
    login, or by an address whose part before the first ``@`` is a login.
    Names are compared without case and outer spaces.  ``matching_analysts``
    counts the analysts named; ``analyst_id`` and ``analyst_name`` (the first
    of the names in binary order) are NULL unless there is exactly one.
    ``reviews`` counts the alerts.
    """
    reviewers = stg_alerts.where("reviewed_by IS NOT NULL").groupBy(F.col("reviewed_by").alias("reviewer")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    known = owners.distinct()
    names = F.array(F.struct(_folded(F.col("user_name")).alias("alias"), F.lit(False).alias("is_login")),
                    F.struct(_folded(F.col("user_login")).alias("alias"), F.lit(True).alias("is_login")))
    aliases = known.select("analyst_id", F.inline(names)).where("alias IS NOT NULL").distinct()
    written = F.array(F.struct(_folded(F.col("reviewer")).alias("alias"), F.lit(False).alias("before_at")),
                      F.struct(_folded(F.substring_index("reviewer", "@", 1)).alias("alias"), F.lit(True).alias("before_at")))
    named = reviewers.select("reviewer", F.inline(written)).join(aliases, "alias").where("is_login OR NOT before_at")
    matches = named.groupBy("reviewer").agg(F.countDistinct("analyst_id").alias("matching"), F.min("analyst_id").alias("_id"))
    first_names = known.groupBy("analyst_id").agg(F.min("user_name").alias("analyst_name"))
    single = F.when(F.col("matching") == 1, F.col("_id"))
    return reviewers.join(matches, "reviewer", "left").withColumn("analyst_id", single).join(
        first_names, "analyst_id", "left"
    ).select("reviewer", F.coalesce("matching", F.lit(0)).cast("long").alias("matching_analysts"), "analyst_id", "analyst_name", "reviews")
