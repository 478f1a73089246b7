"""Heart-rate training zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive, beats per minute) of zones 1 to 4; anything above is zone 5.
DEFAULT_ZONE_BOUNDS = (132.0, 143.0, 155.0, 166.0)


def heart_rate_zone(bpm: Column | str, bounds: Sequence[float] = DEFAULT_ZONE_BOUNDS) -> Column:
    """Zone 1 up to and including the first bound, 2 up to the second, and so on.

    A value on an edge takes the lower zone; a NULL value is zone 0.
    """
    c = F.col(bpm) if isinstance(bpm, str) else bpm
    expr = F.when(c.isNull(), F.lit(0))
    for zone, upper in enumerate(bounds, start=1):
        expr = expr.when(c <= F.lit(float(upper)), F.lit(zone))
    return expr.otherwise(F.lit(len(bounds) + 1)).cast("int")


def bpm_range(max_bpm: Column | str, min_bpm: Column | str) -> Column:
    """Rounded maximum minus rounded minimum, not rounded again."""
    hi = F.col(max_bpm) if isinstance(max_bpm, str) else max_bpm
    lo = F.col(min_bpm) if isinstance(min_bpm, str) else min_bpm
    return hi - lo
