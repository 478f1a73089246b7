"""Conversion of sample values to one unit per kind of measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POUNDS = {"lb": 1.0, "kg": 1 / 0.45359237, "st": 14.0}
KILOCALORIES = {"kcal": 1.0, "Cal": 1.0, "cal": 0.001, "kJ": 1 / 4.184}


def unit_factor(factors: dict[str, float], unit: str = "unit") -> Column:
    """What a value is multiplied by, NULL for a unit that ``factors`` lacks. Units are compared exactly."""
    known = F.create_map(*(F.lit(x) for pair in factors.items() for x in pair))
    return F.try_element_at(known, F.col(unit))


def convert_units(rows: DataFrame, factors_by_table: dict[str, dict[str, float]]) -> DataFrame:
    """Adds ``factor`` and ``converted`` to rows of metric tables; both are NULL for unknown units."""
    factor = F.coalesce(*(F.when(F.col("table_name") == t, unit_factor(f)) for t, f in factors_by_table.items()))
    return rows.withColumn("factor", factor).withColumn("converted", F.col("value") * F.col("factor"))
