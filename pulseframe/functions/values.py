"""Value expressions for raw record text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numbers with an optional exponent, and the names of the special values.
NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|nan|inf(inity)?)\s*$"

# Prefixes removed from record types in the metric tables; other prefixes stay.
TYPE_PREFIXES = ("HKQuantityTypeIdentifier", "HKCategoryTypeIdentifier")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_value(text: Column | str) -> Column:
    """Text to double; NULL when it is not a number. ``NaN`` gives NaN.

    Forms that only a programming language reads as numbers, such as ``12d`` or ``0x1p3``, are text.
    """
    return F.when(_col(text).rlike(NUMBER), _col(text).try_cast("double"))


def short_type_name(text: Column | str) -> Column:
    """Removes the quantity and category prefixes wherever they occur."""
    return F.regexp_replace(_col(text), "|".join(TYPE_PREFIXES), "")


def round_measure(x: Column | str, scale: int = 2) -> Column:
    """Rounds half up to ``scale`` decimals."""
    return F.round(_col(x), scale)


def text_digest(*columns: str) -> Column:
    """128 bits of the SHA-256 of some columns together: short, and equal only for equal values. NULL equals NULL."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))
