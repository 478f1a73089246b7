"""Column expressions: time parsing, calendar tags, values and training zones."""

from pulseframe.functions.time import (
    DEFAULT_ZONE,
    calendar_columns,
    iso_week_year,
    local_timestamp,
    utc_instant,
)
from pulseframe.functions.values import numeric_value, round_measure, short_type_name
from pulseframe.functions.zones import DEFAULT_ZONE_BOUNDS, bpm_range, heart_rate_zone

__all__ = [
    "DEFAULT_ZONE",
    "DEFAULT_ZONE_BOUNDS",
    "bpm_range",
    "calendar_columns",
    "heart_rate_zone",
    "iso_week_year",
    "local_timestamp",
    "numeric_value",
    "round_measure",
    "short_type_name",
    "utc_instant",
]
