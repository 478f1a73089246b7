"""Jobs that build and publish the registry's metric tables and the analytic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators import rollups
from pulseframe.operators.explore import distinct_record_types
from pulseframe.operators.metrics import DEFAULT_KEYS
from pulseframe.plans import common
from pulseframe.plans.common import load_inputs
from pulseframe.sources.registry import find_tables_by_name as _find_tables
from pulseframe.sources.tables import write_table


def publish_metric(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Builds one registry table from the raw records and publishes it with its comment."""
    inp = load_inputs(spark, tables_dir)
    spec = inp.spec(table_name)
    return write_table(inp.metric(table_name), spec.table_name, root=warehouse, comment=spec.comment, database=database)


def metric_heart_rate_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``heartratevariability`` table."""
    return publish_metric(spark, tables_dir, common.HRV)


def metric_environment_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``environment_audio`` table."""
    return publish_metric(spark, tables_dir, common.ENV_AUDIO)


def metric_active_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``ActiveEnergyBurned`` table."""
    return publish_metric(spark, tables_dir, common.ACTIVE_ENERGY)


def metric_basal_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``BasalEnergyBurned`` table."""
    return publish_metric(spark, tables_dir, common.BASAL_ENERGY)


def metric_headphone_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``headphone_audio`` table."""
    return publish_metric(spark, tables_dir, common.HEADPHONE_AUDIO)


def metric_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``heartrate`` table."""
    return publish_metric(spark, tables_dir, common.HEART_RATE)


def metric_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``sleep`` table."""
    return publish_metric(spark, tables_dir, common.SLEEP)


def metric_step_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``stepcount`` table."""
    return publish_metric(spark, tables_dir, common.STEPS)


def metric_body_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``bodymass`` table."""
    return publish_metric(spark, tables_dir, common.BODY_MASS)


def metric_vo2_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``VO2Max`` table."""
    return publish_metric(spark, tables_dir, common.VO2_MAX)


def metric_exercise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``exercise`` table."""
    return publish_metric(spark, tables_dir, common.EXERCISE)


def load_registry_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded, validated registry: column lists as arrays and rules as maps."""
    return load_inputs(spark, tables_dir).registry


def find_tables_by_name(spark: SparkSession, tables_dir: str, text: str = "EnergyBurned") -> DataFrame:
    """Registry table names containing ``text``, case-sensitively."""
    return _find_tables(load_inputs(spark, tables_dir).registry, text)


def list_record_types(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``datatype``: every distinct full record type, registered or not."""
    inp = load_inputs(spark, tables_dir)
    return write_table(distinct_record_types(inp.raw), "datatype", root=warehouse, comment="distinct record types")


def energy_union(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``kCal_union``: the energy metric tables together, with ``kcal``."""
    inp = load_inputs(spark, tables_dir)
    specs = [s for s in inp.specs if "EnergyBurned" in s.table_name]
    if len({frozenset(s.columns) for s in specs}) != 1:
        raise ValueError(f"the energy tables need the same columns: {[s.table_name for s in specs]}")
    rows = inp.metrics(*(s.table_name for s in specs)).select(*DEFAULT_KEYS, *specs[0].columns)
    out = rollups.energy_union([rows])
    return write_table(out, "kCal_union", root=warehouse, comment="union of the energy metric tables")


def daily_heart_rate(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``dailyAgg_hr_gold``: per person and day, lowest, mean and highest heart rate."""
    inp = load_inputs(spark, tables_dir)
    out = rollups.daily_heart_rate(inp.metric(common.HEART_RATE), DEFAULT_KEYS)
    return write_table(out, "dailyAgg_hr_gold", root=warehouse, comment="avg, min, max HR by day")


def minute_heart_rate_zones(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``MinuteAgg_HRzone_gold``; read it newest minute first."""
    inp = load_inputs(spark, tables_dir)
    out = rollups.minute_heart_rate_zones(inp.metric(common.HEART_RATE), DEFAULT_KEYS)
    stored = write_table(out, "MinuteAgg_HRzone_gold", root=warehouse, comment="calc HR zone by minute")
    return rollups.latest_minutes_first(stored)


def daily_health_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``dailyAgg_mass_move_gold``, the daily heart rate, energy and weight table."""
    inp = load_inputs(spark, tables_dir)
    metrics = (common.HEART_RATE, common.ACTIVE_ENERGY, common.BODY_MASS)
    out = rollups.summarise_days(inp.metrics(*metrics).withColumnRenamed("table_name", "metric"), metrics, DEFAULT_KEYS)
    return write_table(out, "dailyAgg_mass_move_gold", root=warehouse, comment="heart rate, active energy and weight per day")


