"""Typed, calendar-tagged metric tables built from raw records by the registry.

All metric tables come from one pass over the raw records: the type filter reaches the
Parquet scan, each record gets its derived columns once, the registry row it belongs to is
chosen by a CASE on its type (the registry is small configuration already on the driver), and
every rule of that row is evaluated into a sorted array of failed rule names. A record is kept
when that array is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.time import DEFAULT_ZONE, calendar_columns, local_timestamp
from pulseframe.functions.values import numeric_value, short_type_name
from pulseframe.operators.quality import failed_rule_names
from pulseframe.sources.registry import METRIC_COLUMN_TYPES, STANDARD_COLUMNS, MetricSpec

DEFAULT_KEYS = ("subject_id",)


def metric_columns(
    raw: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    zone: str = DEFAULT_ZONE,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Keys, ``extra`` raw columns, ``source_type`` and the twelve standard metric columns."""
    base = raw.select(
        *keys,
        *extra,
        F.col("type").alias("source_type"),
        local_timestamp("startDate", zone).alias("timestamp"),
        numeric_value("value").alias("value"),
        F.col("unit"),
        short_type_name("type").alias("type"),
        F.col("device"),
    )
    cal = calendar_columns("timestamp")
    return base.select(
        *keys,
        *extra,
        "source_type",
        *[cal[c].alias(c) if c in cal else F.col(c) for c in STANDARD_COLUMNS],
    )


def table_name_of(specs: Sequence[MetricSpec], type_col: str = "source_type") -> Column:
    """The registry table a raw type feeds, NULL for unregistered types."""
    expr = None
    for s in specs:
        cond = F.col(type_col) == F.lit(s.source_name)
        expr = F.when(cond, F.lit(s.table_name)) if expr is None else expr.when(cond, F.lit(s.table_name))
    return expr if expr is not None else F.lit(None).cast("string")


def failed_rules_of(specs: Sequence[MetricSpec]) -> Column:
    """Sorted names of the rules of its own table that a candidate breaks."""
    expr = None
    for s in specs:
        cond = F.col("table_name") == F.lit(s.table_name)
        value = failed_rule_names(s.rule_items)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.array().cast("array<string>")


def metric_candidates(
    raw: DataFrame,
    specs: Sequence[MetricSpec],
    keys: Sequence[str] = DEFAULT_KEYS,
    zone: str = DEFAULT_ZONE,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Every raw record of a registered type with its derived columns, before any rule.

    Adds ``table_name`` and ``failed_rules`` (sorted names of the rules it breaks).
    """
    sources = [s.source_name for s in specs]
    typed = metric_columns(raw.where(F.col("type").isin(sources)), keys, zone, extra)
    with_table = typed.withColumn("table_name", table_name_of(specs))
    return with_table.withColumn("failed_rules", failed_rules_of(specs))


def kept_rows(candidates: DataFrame) -> DataFrame:
    """Candidates that pass every rule of their table."""
    return candidates.where(F.size("failed_rules") == 0)


def project_metric(df: DataFrame, spec: MetricSpec, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Keys, then the registry's columns in the registry's order."""
    return df.select(*keys, *spec.columns)


def build_metric_table(
    raw: DataFrame,
    spec: MetricSpec,
    keys: Sequence[str] = DEFAULT_KEYS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """One metric table: its type's records, typed and tagged, that pass its rules."""
    return project_metric(kept_rows(metric_candidates(raw, [spec], keys, zone)), spec, keys)


def metric_union(
    raw: DataFrame,
    specs: Sequence[MetricSpec],
    keys: Sequence[str] = DEFAULT_KEYS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Kept rows of all registry tables at once, ``table_name`` first.

    Columns a table does not list are NULL on its rows.
    """
    return union_projection(kept_rows(metric_candidates(raw, specs, keys, zone)), specs, keys)


def union_projection(kept: DataFrame, specs: Sequence[MetricSpec], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """``table_name``, keys and the standard columns, NULL where a table does not list one."""
    cols = []
    for c in STANDARD_COLUMNS:
        listing = [s.table_name for s in specs if c in s.columns]
        if len(listing) == len(specs):
            cols.append(F.col(c))
        elif not listing:
            cols.append(F.lit(None).cast(METRIC_COLUMN_TYPES[c]).alias(c))
        else:
            cols.append(F.when(F.col("table_name").isin(listing), F.col(c)).alias(c))
    return kept.select("table_name", *keys, *cols)


def alias_measure(df: DataFrame, name: str, source: str = "value") -> DataFrame:
    """Copies ``value`` to a named measure (``kcal``, ``bpm``, ``weightlb``)."""
    return df.withColumn(name, F.col(source))


def filter_record_type(raw: DataFrame, *source_names: str) -> DataFrame:
    """Raw records of the given full types, exact and case-sensitive."""
    if len(source_names) == 1:
        return raw.where(F.col("type") == F.lit(source_names[0]))
    return raw.where(F.col("type").isin(list(source_names)))
