"""Column expressions shared by the operators: strict JSON and UTC calendar math."""

from watchfloor.functions.json import is_json_object, is_well_formed_json, parse_once, parse_strict
from watchfloor.functions.time import (
    day_cutoff,
    from_epoch_millis,
    from_epoch_seconds,
    from_iso_instant,
    from_utc_wallclock,
    micros_between,
    minutes_between,
    month_cutoff,
    month_start,
    seconds_between,
    shift_name,
    utc_date,
    utc_hour,
    utc_month,
)

__all__ = [
    "day_cutoff",
    "from_epoch_millis",
    "from_epoch_seconds",
    "from_iso_instant",
    "from_utc_wallclock",
    "is_json_object",
    "is_well_formed_json",
    "micros_between",
    "minutes_between",
    "month_cutoff",
    "month_start",
    "parse_once",
    "parse_strict",
    "seconds_between",
    "shift_name",
    "utc_date",
    "utc_hour",
    "utc_month",
]
