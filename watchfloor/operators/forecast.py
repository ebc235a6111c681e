"""Forecast of alert volumes, to plan how many analysts each shift needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import shift_name, utc_date

SHIFTS = ["day", "evening", "night"]
HISTORY_DAYS = 84
HALF_LIFE_DAYS = 28.0
# The mean over all weekdays counts as much as this many days of one weekday.
PRIOR_DAYS = 8.0


def shift_forecast(stg_alerts: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """Expected alerts per tenant and shift on each of ``days`` dates from ``first_day`` on.

    The forecast is the mean number on the date's weekday over the last twelve
    weeks, drawn towards the mean over all weekdays, since it rests on few
    days.  Recent days weigh more; dates before a tenant's first alert don't
    count.  Tenants without an alert before ``first_day`` have no rows, and
    alerts from that day on change nothing.

    Only counts per tenant, date and shift are shuffled.
    """
    start = F.lit(first_day)
    counts = stg_alerts.where("event_at IS NOT NULL").select(
        "tenant_id", utc_date(F.col("event_at")).alias("on_date"), shift_name(F.col("event_at")).alias("shift_name")
    ).where(F.col("on_date") < start).groupBy("tenant_id", "on_date", "shift_name").agg(F.count(F.lit(1)).alias("alerts"))
    # One array of numbers per tenant: at most as many as there are shifts in the history.
    recent = F.when(F.col("on_date") >= F.date_sub(start, HISTORY_DAYS), F.struct("on_date", "shift_name", "alerts"))
    tenants = counts.groupBy("tenant_id").agg(F.min("on_date").alias("known_since"), F.collect_list(recent).alias("recent"))
    since = F.greatest("known_since", F.date_sub(start, HISTORY_DAYS))
    history = F.sequence(since, F.date_sub(start, 1))
    shifts = tenants.select("tenant_id", history.alias("dates"), "recent", F.explode(F.array(*map(F.lit, SHIFTS))).alias("shift_name"))
    dates = F.sequence(start, F.date_add(start, days - 1))
    rows = shifts.withColumn("recent", F.filter("recent", lambda r: r["shift_name"] == F.col("shift_name"))).select(
        "*", F.explode(dates).alias("shift_date")
    )

    def weight(day):
        return F.pow(F.lit(0.5), F.date_diff(start, day) / F.lit(HALF_LIFE_DAYS))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def same_weekday(day):
        return F.weekday(day) == F.weekday("shift_date")

    mean = total(F.transform("recent", lambda r: weight(r["on_date"]) * r["alerts"])) / total(F.transform("dates", weight))
    on_weekday = F.filter("recent", lambda r: same_weekday(r["on_date"]))
    alerts = total(F.transform(on_weekday, lambda r: weight(r["on_date"]) * r["alerts"]))
    seen = total(F.transform(F.filter("dates", same_weekday), weight))
    expected = (alerts + F.lit(PRIOR_DAYS) * mean) / (seen + F.lit(PRIOR_DAYS))
    return rows.select("tenant_id", "shift_date", "shift_name", expected.alias("expected_alerts"))
