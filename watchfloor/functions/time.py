"""UTC calendar and duration expressions.

All calendar buckets are UTC.  The helpers compute them from the instant's
microseconds since the epoch, so the result does not depend on the session
time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (UTC, 0-23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return month_start(utc_date(ts))


def month_cutoff(month: Column) -> Column:
    """23:59:59.000000 UTC on the last day of the month starting at ``month``."""
    return F.timestamp_seconds(F.unix_date(F.add_months(month, 1)).cast("long") * SECONDS_PER_DAY - 1)


def day_cutoff(day: Column) -> Column:
    """23:59:59.000000 UTC on ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY + (SECONDS_PER_DAY - 1))


def micros_between(end: Column, start: Column) -> Column:
    """Exact signed microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(end: Column, start: Column) -> Column:
    """Signed fractional minutes from ``start`` to ``end``."""
    return (micros_between(end, start) / F.lit(float(MICROS_PER_MINUTE))).cast("double")


def seconds_between(end: Column, start: Column) -> Column:
    """Signed fractional seconds from ``start`` to ``end``."""
    return (micros_between(end, start) / F.lit(float(MICROS_PER_SECOND))).cast("double")


def from_epoch_seconds(text: Column) -> Column:
    """Instant from epoch seconds given as a number or numeric text (exact to the microsecond)."""
    return F.timestamp_seconds(text.cast("decimal(20,6)"))


def from_epoch_millis(text: Column) -> Column:
    """Instant from integral epoch milliseconds given as a number or numeric text."""
    return F.timestamp_millis(text.cast("long"))


def from_utc_wallclock(text: Column, pattern: str) -> Column:
    """Instant from a zoneless wall-clock text that is known to be UTC.

    The explicit ``Z`` offset keeps the reading independent of the session
    time zone; text that does not match ``pattern`` fails the job.
    """
    return F.to_timestamp(F.concat(text, F.lit("Z")), pattern + "X")


def from_iso_instant(text: Column) -> Column:
    """Instant from ISO-8601 text with or without fraction; bad text fails the job."""
    return text.cast("timestamp")


def shift_name(ts: Column, day_start: int = 6, evening_start: int = 14, night_start: int = 22) -> Column:
    """Analyst shift of a review instant by UTC hour; NULL for a NULL instant.

    Hours ``day_start`` .. ``evening_start - 1`` are the day shift,
    ``evening_start`` .. ``night_start - 1`` the evening shift, the rest night.
    """
    hour = utc_hour(ts)
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(hour.between(day_start, evening_start - 1), F.lit("day"))
        .when(hour.between(evening_start, night_start - 1), F.lit("evening"))
        .otherwise(F.lit("night"))
    )
