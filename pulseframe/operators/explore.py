"""Exploring landed raw records: type lists, column profiles, sources and lateness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions.values import short_type_name
from pulseframe.operators.metrics import metric_columns
from pulseframe.sources.registry import STANDARD_COLUMNS, MetricSpec

DRAFT_RULES = {"valid timestamp": "timestamp IS NOT NULL", "valid value": "value IS NOT NULL"}


def distinct_record_types(raw: DataFrame) -> DataFrame:
    """Distinct full record type names, registered or not."""
    return raw.select("type").distinct()


def _rendered(df: DataFrame, column: str, agg) -> F.Column:
    """``agg`` of a column rendered as text: timestamps to the second, everything else as cast."""
    dtype = df.schema[column].dataType
    value = agg(F.col(column))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.substring(value.cast("string"), 1, 19)
    return value.cast("string")


def _profile_exactly(df: DataFrame, column: str) -> DataFrame:
    """The profile of one column from its distinct values and how often each occurs."""
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return values.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count(column).alias("distinct_values"),
        _rendered(df, column, F.min).alias("min_value"),
        _rendered(df, column, F.max).alias("max_value"),
    ).select(F.lit(column).alias("column"), "*")


def profile_columns(df: DataFrame, distinct=None) -> DataFrame:
    """One row per column: rows, nulls, distinct non-NULL values, minimum and maximum as text.

    Minimum and maximum compare typed values, text by code point. ``distinct`` maps a column to its
    distinct-count aggregate; then all columns are measured in one aggregation over the table, and
    ``stack`` turns its single row into one row per column. By default values are counted exactly,
    column by column, so that no row is copied for each of its columns.
    """
    cols = df.columns
    if distinct is None:
        return reduce(DataFrame.union, [_profile_exactly(df, c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count(F.col(c)).alias(f"n{i}"),
            distinct(c).alias(f"d{i}"),
            _rendered(df, c, F.min).alias(f"lo{i}"),
            _rendered(df, c, F.max).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    quoted = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', rows - n{i}, CAST(d{i} AS BIGINT), lo{i}, hi{i}"
        for i, c in enumerate(cols)
    )
    return wide.selectExpr(
        "rows", f"stack({len(cols)}, {quoted}) AS (`column`, nulls, distinct_values, min_value, max_value)"
    ).select("column", "rows", "nulls", "distinct_values", "min_value", "max_value")


def draft_registry_rows(raw: DataFrame, specs: Sequence[MetricSpec]) -> DataFrame:
    """A registry row for each record type that no metric table reads, with figures to choose its rules by.

    ``kept`` counts the records that pass the draft's rules, ``lowest`` and ``highest`` span their finite
    values. With a ``name_clash`` the draft needs another table name: its own is empty or taken, ignoring case.
    """
    unread = metric_columns(raw.where(~F.col("type").isin([s.source_name for s in specs])), keys=())
    passes = F.expr(" AND ".join(DRAFT_RULES.values()))
    finite = F.when(passes & ~F.isnan("value") & (F.abs("value") < float("inf")), F.col("value"))
    types = unread.groupBy(F.col("source_type").alias("source_name")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(passes, F.lit(1))).alias("kept"),
        F.min(finite).alias("lowest"),
        F.max(finite).alias("highest"),
    )
    drafts = types.withColumn("table_name", short_type_name("source_name"))
    name = F.lower("table_name")
    taken = name.isin(["", *(s.table_name.lower() for s in specs)])
    return drafts.select(
        "source_name",
        "table_name",
        F.array(*map(F.lit, STANDARD_COLUMNS)).alias("columns"),
        F.create_map(*(F.lit(x) for rule in DRAFT_RULES.items() for x in rule)).alias("rules"),
        "records",
        "kept",
        "lowest",
        "highest",
        (taken | (F.count(F.lit(1)).over(Window.partitionBy(name)) > 1)).alias("name_clash"),
    )
