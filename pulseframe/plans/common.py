"""Shared inputs of the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulseframe.operators.metrics import DEFAULT_KEYS, build_metric_table, metric_union
from pulseframe.sources.registry import MetricSpec, load_registry, spec_for_table
from pulseframe.sources.tables import read_table

# Registry table names the rollups read.
HEART_RATE = "heartrate"
ACTIVE_ENERGY = "ActiveEnergyBurned"
BASAL_ENERGY = "BasalEnergyBurned"
BODY_MASS = "bodymass"
STEPS = "stepcount"
EXERCISE = "exercise"
VO2_MAX = "VO2Max"
HRV = "heartratevariability"
ENV_AUDIO = "environment_audio"
HEADPHONE_AUDIO = "headphone_audio"
SLEEP = "sleep"


@dataclass
class Inputs:
    """The raw records and the validated registry of one tables folder."""

    spark: SparkSession
    tables_dir: str
    raw: DataFrame
    registry: DataFrame
    specs: list[MetricSpec]

    def metric(self, table_name: str) -> DataFrame:
        """A metric table as the registry defines it, computed from the raw records."""
        return build_metric_table(self.raw, spec_for_table(self.specs, table_name), DEFAULT_KEYS)

    def metrics(self, *table_names: str) -> DataFrame:
        """Several metric tables' rows together with ``table_name``, from one raw scan."""
        return metric_union(self.raw, [spec_for_table(self.specs, t) for t in table_names], DEFAULT_KEYS)

    def spec(self, table_name: str) -> MetricSpec:
        return spec_for_table(self.specs, table_name)


def load_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    raw = read_table(spark, tables_dir, "health_records")
    registry, specs = load_registry(spark, read_table(spark, tables_dir, "metric_registry"))
    return Inputs(spark, tables_dir, raw, registry, specs)
