"""One batch run that rebuilds every table from the export files and the registry.

Stages, in order: validate the registry (before anything is written), parse the export files
into the raw records table, list the record types, fan the raw records out into every
registry table in one job, then build the energy union and the three heart-rate rollups from
the tables just published. Every table is written to a new folder and only then pointed to
by the catalog, so a failure at any stage leaves each table either at its previous version or
at its new one, never half-written; a rerun on the same input writes the same contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulseframe.operators import rollups
from pulseframe.operators.explore import distinct_record_types
from pulseframe.operators.metrics import DEFAULT_KEYS
from pulseframe.plans import common
from pulseframe.plans.fanout import fan_out_metrics
from pulseframe.sources import exports
from pulseframe.sources.registry import find_tables_by_name, load_registry
from pulseframe.sources.tables import RAW_TABLE, qualified_name, read_table, write_table


def refresh_tables(
    spark: SparkSession,
    export_files: DataFrame,
    registry_rows: DataFrame,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuilds all tables; returns (table_name, rows) per table written."""
    registry, specs = load_registry(spark, registry_rows)
    written: list[str] = []

    def publish(df: DataFrame, name: str, comment: str) -> DataFrame:
        stored = write_table(df, name, root=warehouse, comment=comment, database=database)
        written.append(name)
        return stored

    raw = publish(
        exports.raw_records(exports.parse_exports(export_files)), RAW_TABLE, "raw health records, one row per Record"
    )
    publish(distinct_record_types(raw), "datatype", "distinct record types")
    fan = fan_out_metrics(exports.with_usual_columns(raw), specs, root=warehouse, database=database)
    written.extend(fan.published)

    def table(name: str) -> DataFrame:
        return spark.table(qualified_name(name, database))

    energy = [r["table_name"] for r in find_tables_by_name(registry, "EnergyBurned").collect()]
    publish(rollups.energy_union([table(n) for n in energy]), "kCal_union", "union of the energy metric tables")
    heartrate = table(common.HEART_RATE)
    publish(rollups.daily_heart_rate(heartrate, DEFAULT_KEYS), "dailyAgg_hr_gold", "avg, min, max HR by day")
    publish(rollups.minute_heart_rate_zones(heartrate, DEFAULT_KEYS), "MinuteAgg_HRzone_gold", "calc HR zone by minute")
    publish(
        rollups.daily_health_summary(
            heartrate, table(common.ACTIVE_ENERGY), table(common.BODY_MASS), DEFAULT_KEYS
        ),
        "dailyAgg_mass_move_gold",
        "daily_mass_move_gold",
    )
    counts = [(name, table(name).count()) for name in written]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def refresh_all_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuilds every table from the ``export_files`` and ``metric_registry`` tables of a folder."""
    return refresh_tables(
        spark, read_table(spark, tables_dir, "export_files"), read_table(spark, tables_dir, "metric_registry"), warehouse
    )
