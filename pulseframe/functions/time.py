"""Time expressions that do not depend on the session time zone.

Export dates look like ``2024-01-05 08:00:00 -0500``: a wall-clock time and the device's UTC
offset. A fraction of a second may follow the seconds, and a missing offset means UTC. The
metric tables use wall-clock time in one fixed zone (New York by default), truncated to the
second and stored as ``timestamp_ntz``.

Everything here is built from ``timestamp_ntz`` arithmetic and ``convert_timezone`` with an
explicit source zone, because ``date_trunc`` and casts between ``timestamp`` and
``timestamp_ntz`` go through the session zone and would shift buckets on a cluster whose
session is not UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/New_York"

# Wall-clock part, optional fraction, optional offset sign, hours and minutes.
_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?( ?[+-]\d{2}:?\d{2})?$"

# Weekday abbreviations, Sunday first, as dayofweek numbers them (1 = Sunday).
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: Column | str) -> Column:
    """Export date text to its UTC wall-clock time as ``timestamp_ntz``, whole seconds.

    Returns NULL for text that does not match the export format or names no real time.
    Fractions of a second are dropped; offsets are whole minutes, so dropping them before
    the shift gives the same second as dropping them after it.
    """
    t = _col(text)
    local = F.when(t.rlike(_DATE_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz"))
    offset = F.right(F.replace(t, F.lit(":")), F.lit(5))
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 4, 2).try_cast("int")
    shift = F.when(offset.startswith("-"), -minutes).when(offset.startswith("+"), minutes).otherwise(0)
    return local - F.make_dt_interval(F.lit(0), F.lit(0), shift)


def local_timestamp(text: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Export date text to wall-clock time in ``zone``, whole seconds, ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_instant(text))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Calendar tags of a wall-clock ``timestamp_ntz`` at whole seconds.

    ``dateMinute``, ``dateHour`` and ``dateDay`` are the starts of the minute, hour and day;
    ``week`` is the ISO week (no year), ``day`` the weekday with Sunday 1 to Saturday 7,
    ``dayOfWeek`` its abbreviation and ``hourOfDay`` the hour as unpadded text.
    """
    t = _col(ts)
    minute_start = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.second(t))
    hour_start = minute_start - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.lit(0))
    day_start = F.to_date(t).cast("timestamp_ntz")
    return {
        "dateMinute": minute_start,
        "dateHour": hour_start,
        "dateDay": day_start,
        "week": F.weekofyear(t),
        "day": F.dayofweek(t),
        "dayOfWeek": weekday_name(t),
        "hourOfDay": F.hour(t).cast("string"),
    }


def weekday_name(ts: Column | str) -> Column:
    """``Sun`` to ``Sat``; NULL for a NULL time."""
    dow = F.dayofweek(_col(ts))
    expr = None
    for number, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = F.when(dow == number, F.lit(name)) if expr is None else expr.when(dow == number, F.lit(name))
    return expr


def iso_week_year(ts: Column | str) -> Column:
    """ISO week-numbering year of a date or timestamp, so 2024-12-30 belongs to 2025.

    It is the calendar year of the Thursday in the same Monday-to-Sunday week.
    """
    d = F.to_date(_col(ts))
    iso_weekday = (F.dayofweek(d) + 5) % 7 + 1
    return F.year(F.date_add(d, 4 - iso_weekday))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds between two zoneless timestamps, whatever the session's time zone."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")
