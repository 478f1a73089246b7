"""Jobs that read a table as a stream and keep a result current, in batches of any size.

Each job has a folder with its results and its checkpoint. Run again on the same folder, it goes on where
it stopped and reads only files that are new. Results are written per numbered batch, and a batch that
was interrupted replaces what its first attempt left, so no row is lost or repeated.

Rollups are the same functions as in batch. Their groups are kept in Spark's state store, without an
expiry unless a job says so, so a sample that arrives months late still revises its minute or day. Every batch writes the
groups it changed, and the latest version of a group counts. The daily summary also has a rolling weight: a
batch finds the days whose window holds a changed day, and writes new versions of these alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.functions.time import seconds_between
from pulseframe.operators import activity, checks, rollups
from pulseframe.operators.metrics import DEFAULT_KEYS, build_metric_table, metric_candidates, metric_union
from pulseframe.plans import common
from pulseframe.sources import exports
from pulseframe.sources.registry import load_registry, spec_for_table
from pulseframe.sources.stores import read_batches, replace_batch
from pulseframe.sources.tables import default_warehouse, new_version_path, read_table


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """An input table as a stream of its files, oldest first."""
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
    # A stream takes a table that is a single file only as a pattern.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}[.]parquet")


def run_available(
    stream: DataFrame, write: Callable[[DataFrame, int], None], folder: str, mode: str = "append"
) -> StreamingQuery:
    """Hands everything that has arrived since the last run to ``write``, batch by batch; returns the ended query."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", f"{folder}/checkpoint")
    query = writer.trigger(availableNow=True).foreachBatch(write).start()
    query.awaitTermination()
    return query


def keep_current(groups: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Runs a grouped stream over what has arrived; returns the latest version of every group."""
    spark = groups.sparkSession

    def write(changed: DataFrame, batch: int) -> None:
        replace_batch(changed.withColumn("version", F.lit(batch)), f"{folder}/groups", batch)

    run_available(groups, write, folder, mode="update")
    return latest_versions(read_batches(spark, f"{folder}/groups"), keys).select(groups.columns)


def latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows with equal ``keys``, the one with the highest ``version``."""
    others = [c for c in versions.columns if c not in keys]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*others), "version").alias("latest"))
    return latest.select(*keys, *(F.col(f"latest.{c}") for c in others))


def land_exports(files: DataFrame, folder: str) -> DataFrame:
    """Parses the export files that have arrived on a stream; returns all raw records landed so far.

    Per file, the numbers of landed and rejected records go to ``<folder>/files``.
    """
    now = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())

    def write(arrived: DataFrame, batch: int) -> None:
        parsed = exports.parse_exports(arrived)
        raw = exports.with_usual_columns(exports.raw_records(parsed))
        replace_batch(raw.withColumn("landed_at", now), f"{folder}/records", batch)
        replace_batch(exports.corrupt_records(parsed), f"{folder}/files", batch)

    run_available(files, write, folder)
    return read_batches(files.sparkSession, f"{folder}/records")


def _folder(spark: SparkSession, folder: str | None, job: str) -> str:
    return folder or new_version_path(default_warehouse(spark), job)


def incremental_ingest_exports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Raw records of all export files, landing only those that came since the last run on ``folder``."""
    files = table_stream(spark, tables_dir, "export_files")
    landed = land_exports(files, _folder(spark, folder, "landed_exports"))
    return landed.select("subject_id", "path", *exports.RAW_ATTRIBUTE_ORDER, "landed_at")


def _raw_stream(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    _, specs = load_registry(spark, read_table(spark, tables_dir, "metric_registry"))
    return table_stream(spark, tables_dir, "health_records"), specs


def stream_metric_fan_out(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The kept rows of every metric table, each batch of raw records added once.

    Rows are stored by batch and metric table, so reading one table opens its own files alone.
    """
    raw, specs = _raw_stream(spark, tables_dir)
    folder = _folder(spark, folder, "streamed_metrics")
    rows = metric_union(raw, specs, DEFAULT_KEYS)

    def write(kept: DataFrame, batch: int) -> None:
        replace_batch(kept.hint("rebalance", "table_name"), f"{folder}/rows", batch, ["table_name"])

    run_available(rows, write, folder)
    return read_batches(spark, f"{folder}/rows").select(rows.columns)


def stream_minute_heart_rate(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Heart rate and training zone per person and minute; late samples revise their minute."""
    raw, specs = _raw_stream(spark, tables_dir)
    heartrate = build_metric_table(raw, spec_for_table(specs, common.HEART_RATE))
    minutes = rollups.minute_heart_rate_zones(heartrate)
    return keep_current(minutes, [*DEFAULT_KEYS, "dateMinute"], _folder(spark, folder, "streamed_minutes"))


def stream_minute_heart_rate_bounded_lateness(
    spark: SparkSession, tables_dir: str, folder: str | None = None, lateness: str = "2 days"
) -> DataFrame:
    """The same, for streams without end: minutes older than the newest one by more than ``lateness`` are closed.

    Closed minutes leave the state, which so stays bounded, and keep the values they had. How many minutes of a
    person each batch discarded as too late is in ``<folder>/late``.
    """
    raw, specs = _raw_stream(spark, tables_dir)
    folder = _folder(spark, folder, "streamed_recent_minutes")
    heartrate = build_metric_table(raw, spec_for_table(specs, common.HEART_RATE))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = heartrate.withColumn("event_minute", F.timestamp_seconds(seconds_between(epoch, "dateMinute")))
    minutes = rollups.minute_heart_rate_zones(timed.withWatermark("event_minute", lateness), [*DEFAULT_KEYS, "event_minute"])

    def write(changed: DataFrame, batch: int) -> None:
        replace_batch(changed.withColumn("version", F.lit(batch)), f"{folder}/groups", batch)

    progress = run_available(minutes, write, folder, mode="update").recentProgress
    late = [(p.batchId, sum(o.numRowsDroppedByWatermark for o in p.stateOperators)) for p in progress]
    if late:
        replace_batch(spark.createDataFrame(late, "streamed_batch long, minutes long"), f"{folder}/late", late[-1][0])
    versions = read_batches(spark, f"{folder}/groups")
    return latest_versions(versions, [*DEFAULT_KEYS, "dateMinute"]).select(minutes.columns).drop("event_minute")


def stream_daily_energy_totals(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Active, basal and total energy per person and day; late records revise their day."""
    raw, specs = _raw_stream(spark, tables_dir)
    tables = (common.ACTIVE_ENERGY, common.BASAL_ENERGY)
    rows = metric_union(raw, [spec_for_table(specs, t) for t in tables])
    days = activity.energy_balance(rows, *tables)
    return keep_current(days, [*DEFAULT_KEYS, "dateDay"], _folder(spark, folder, "streamed_energy"))


def stream_quality_counters(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Candidates and failures of every metric table's rules, counted as records arrive."""
    raw, specs = _raw_stream(spark, tables_dir)
    counts = checks.rule_failure_counts(metric_candidates(raw, specs), specs)
    return keep_current(counts, ["table_name", "rule"], _folder(spark, folder, "streamed_counters"))


def stream_daily_health_summary(
    spark: SparkSession, tables_dir: str, folder: str | None = None, reach: int = 7
) -> DataFrame:
    """The daily health summary; a late record revises its day and the rolling weight of ``reach`` days on either side."""
    raw, specs = _raw_stream(spark, tables_dir)
    folder = _folder(spark, folder, "streamed_summary")
    metrics = (common.HEART_RATE, common.ACTIVE_ENERGY, common.BODY_MASS)
    samples = metric_union(raw, [spec_for_table(specs, m) for m in metrics]).withColumnRenamed("table_name", "metric")
    keys = [*DEFAULT_KEYS, "dateDay"]

    def write(changed: DataFrame, batch: int) -> None:
        replace_batch(changed.withColumn("version", F.lit(batch)), f"{folder}/days", batch)
        days = read_batches(spark, f"{folder}/days")
        people = days.where(F.col("version") == batch).select(*DEFAULT_KEYS).distinct()
        days = latest_versions(days.join(people, [*DEFAULT_KEYS], "left_semi"), keys).where("hr_samples > 0")
        near = Window.partitionBy(*DEFAULT_KEYS).orderBy("dateDay").rowsBetween(-reach, reach)
        days = days.withColumn("newest", F.max("version").over(near))
        touched = rollups.rolling_body_mass(days, before=reach, after=reach).where(F.col("newest") == batch)
        touched = touched.drop("hr_samples", "newest").withColumn("version", F.lit(batch))
        replace_batch(touched, f"{folder}/summary", batch)

    run_available(rollups.measure_days(samples, metrics), write, folder, mode="update")
    summary = latest_versions(read_batches(spark, f"{folder}/summary"), keys)
    return rollups.complete_days(summary.drop("version"))
