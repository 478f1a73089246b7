"""Jobs over landed records and newly exported ones together, each distinct record counted once.

Phones export their whole history every time, so exports overlap. A record is known by its person and its
nine attributes, compared exactly as text; where and when it landed does not matter.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.values import round_measure
from pulseframe.functions.zones import heart_rate_zone
from pulseframe.operators import intervals
from pulseframe.operators.metrics import kept_rows, metric_candidates, union_projection
from pulseframe.operators.records import RECORD_IDENTITY
from pulseframe.plans import common
from pulseframe.plans.common import load_inputs
from pulseframe.sources import exports
from pulseframe.sources.registry import MetricSpec
from pulseframe.sources.stores import add_missing, folder_exists
from pulseframe.sources.tables import default_warehouse, new_version_path, read_table

MERGED_COLUMNS = ("subject_id", "sourceName", "startDate", "endDate")
MERGES = "landed_by string, folder string"  # which folder has the metric rows of the records that a merge landed


def merge_records(records: DataFrame, specs: Sequence[MetricSpec], store: str) -> DataFrame:
    """Adds the records that ``store`` lacks to its raw and metric rows; returns all metric rows.

    A store belongs to one registry. Merging the same records again, or after a failure, changes nothing
    but what was missing.

    Each merge marks the records it lands. Their metric rows are made from them as stored, without
    comparing these again, in a folder that counts once the table ``merges`` names it. Records that a
    failed merge has landed get their metric rows from the next one.
    """
    spark, merge = records.sparkSession, uuid.uuid4().hex
    month = F.regexp_extract("startDate", r"^\d{4}-\d{2}", 0)
    marked = records.select(*RECORD_IDENTITY, month.alias("month"), F.lit(merge).alias("landed_by"))
    is_new = not folder_exists(spark, f"{store}/records")
    landed = add_missing(marked, f"{store}/records", RECORD_IDENTITY, "month")

    log = f"{store}/merges"
    done = spark.read.schema(MERGES).parquet(log).collect() if folder_exists(spark, log) else []
    marks = [merge] if is_new else waiting_marks(landed, [r["landed_by"] for r in done])
    # All records in a file have the same mark, so the reader skips the files of other merges by their statistics.
    is_waiting = F.col("landed_by").isin(marks)
    waiting = landed.where(is_waiting | F.col("landed_by").isNull() if "" in marks else is_waiting)
    fresh = [(mark, merge) for mark in marks]
    fresh = fresh if fresh or done else [(merge, merge)]  # without any records the metric rows are an empty table
    if fresh:
        kept = kept_rows(metric_candidates(waiting, specs, MERGED_COLUMNS))
        union_projection(kept, specs, MERGED_COLUMNS).write.parquet(f"{store}/metrics/{merge}")
        spark.createDataFrame(fresh, MERGES).coalesce(1).write.mode("append").parquet(log)
    folders = sorted({folder for _, folder in [*done, *fresh]})
    return spark.read.parquet(*(f"{store}/metrics/{folder}" for folder in folders))


def waiting_marks(landed: DataFrame, done: Sequence[str]) -> list[str]:
    """The marks of stored records that are not among ``done``; "" stands for records without a mark."""
    landed_by = F.col("landed_by")
    others = landed.where(landed_by.isNull() | ~landed_by.isin(done)).select(landed_by).distinct().collect()
    return sorted({r[0] or "" for r in others} - set(done))


def upsert_metric_tables(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merges the landed records, then those of the export files, into the metric rows of ``store``.

    Without a store a new one is made below the warehouse folder.
    """
    inp = load_inputs(spark, tables_dir)
    store = store or new_version_path(default_warehouse(spark), "merged_metrics")
    merge_records(inp.raw, inp.specs, store)
    merged = merge_records(exported_records(spark, tables_dir), inp.specs, store)
    return merged.select("table_name", *MERGED_COLUMNS, "timestamp", "value", "unit", "device")


def exported_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all export files, with every usual attribute as a column."""
    parsed = exports.parse_exports(read_table(spark, tables_dir, "export_files"))
    return exports.with_usual_columns(exports.raw_records(parsed))


def workout_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported workout: its heart-rate samples, their mean and maximum, and the zone of the mean."""
    inp = load_inputs(spark, tables_dir)
    parsed = exports.parse_exports(read_table(spark, tables_dir, "export_files"))
    workouts = exports.workouts(parsed).select("subject_id", *exports.WORKOUT_ATTRIBUTES).distinct()
    workouts = workouts.withColumns({"start": intervals.instant("startDate"), "end": intervals.instant("endDate")})

    exported = exports.with_usual_columns(exports.raw_records(parsed))
    records = inp.raw.select(*RECORD_IDENTITY).union(exported.select(*RECORD_IDENTITY))
    is_heart_rate = F.col("type") == inp.spec(common.HEART_RATE).source_name
    records = records.where(is_heart_rate).distinct()
    samples = kept_rows(metric_candidates(records, [inp.spec(common.HEART_RATE)], ("subject_id", "startDate")))
    samples = samples.select("subject_id", intervals.instant("startDate").alias("at"), "value")
    return workout_samples(workouts.where("start <= end"), samples)


def workout_samples(workouts: DataFrame, samples: DataFrame) -> DataFrame:
    """Number, mean, maximum and training zone of the samples within each workout; zone 0 without any."""
    met = intervals.samples_within(workouts, samples, ["subject_id"])
    found = met.groupBy("subject_id", *exports.WORKOUT_ATTRIBUTES).agg(
        F.count("at").alias("samples"), F.avg("value").alias("avg_bpm"), F.max("value").alias("max_bpm")
    )
    zone = F.when(F.col("samples") == 0, F.lit(0)).otherwise(heart_rate_zone(round_measure("avg_bpm")))
    return found.withColumn("hrZone", zone.cast("int"))


def steps_counted_once_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and local day: steps with overlapping devices counted once, and all steps."""
    return intervals.steps_counted_once(read_table(spark, tables_dir, "health_records"))


def reconcile_activity_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and day with a summary by the phone: its active energy against that of the distinct records.

    Of several summaries of a day the one exported last counts. Days are those written in the records.
    """
    inp, files = load_inputs(spark, tables_dir), read_table(spark, tables_dir, "export_files")
    parsed = exports.parse_exports(files)
    latest = files.groupBy("path").agg(F.max("modificationTime").alias("exported_at"))
    summaries = exports.activity_summaries(parsed).join(latest, "path")
    summaries = summaries.groupBy(exports.subject_of_path().alias("subject_id"), "day").agg(
        F.max_by("summary_kcal", F.struct("exported_at", "path", "place")).alias("summary_kcal")
    )

    spec = inp.spec(common.ACTIVE_ENERGY)
    exported = exports.with_usual_columns(exports.raw_records(parsed))
    records = inp.raw.select(*RECORD_IDENTITY).union(exported.select(*RECORD_IDENTITY))
    records = records.where(F.col("type") == spec.source_name).distinct()
    kept = kept_rows(metric_candidates(records, [spec], ("subject_id", "startDate")))
    days = kept.groupBy("subject_id", F.substring("startDate", 1, 10).try_cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("value").alias("records_kcal")
    )
    same = F.expr("s.subject_id <=> d.subject_id AND s.day = d.day")
    energy = F.coalesce("records_kcal", F.lit(0.0))
    return summaries.alias("s").join(days.alias("d"), same, "left").select(
        "s.subject_id",
        "s.day",
        "summary_kcal",
        F.coalesce("records", F.lit(0)).alias("records"),
        energy.alias("records_kcal"),
        (F.col("summary_kcal") - energy).alias("missing_kcal"),
    )
