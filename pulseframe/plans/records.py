"""Jobs over the landed raw records and the export list: sources, months, copies, lateness,
profiles, wear gaps and sleep."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators import activity, explore, intervals, records, stats
from pulseframe.operators.metrics import kept_rows, metric_candidates
from pulseframe.plans import common
from pulseframe.plans.common import load_inputs
from pulseframe.sources.tables import read_table, scan_table, table_comment, write_table


def device_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and source app or device: first and last record, records and types."""
    return records.device_inventory(read_table(spark, tables_dir, "health_records"))


def record_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per full type and local month, and whether the registry reads the type."""
    raw = read_table(spark, tables_dir, "health_records")
    return records.record_counts_by_month(raw, read_table(spark, tables_dir, "metric_registry"))


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: landed rows, distinct records and the copies repeated exports added."""
    return records.duplicate_record_report(read_table(spark, tables_dir, "health_records"))


def dedupe_records(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``records_deduped``: each distinct record once, with where it first landed."""
    out = records.dedupe_records(read_table(spark, tables_dir, "health_records"))
    return write_table(out, "records_deduped", root=warehouse, comment="distinct health records")


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: records dated more than 7 and 30 days before it landed."""
    return records.late_record_report(read_table(spark, tables_dir, "health_records"))


def latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: the characteristics of the most recently landed export."""
    return records.latest_profile(read_table(spark, tables_dir, "exports"))


def profile_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``profile_history``, the versioned profiles.

    The exports are merged into the published history if that came from the same folder: a person's open version
    is closed when a new one starts. Otherwise the history is built from all exports.
    """
    name, comment = "profile_history", f"versioned person profiles of {tables_dir}"
    exports = read_table(spark, tables_dir, "exports")
    if spark.catalog.tableExists(name) and table_comment(spark, name) == comment:
        out = records.merge_profile_history(scan_table(spark, name), exports)
    else:
        out = records.profile_history(exports)
    return write_table(out, name, root=warehouse, comment=comment)


def wear_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without heart-rate samples inside each person's span of such days."""
    inp = load_inputs(spark, tables_dir)
    return records.wear_gaps(inp.metric(common.HEART_RATE))


def sleep_nightly_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and night: minutes asleep and in bed, overlaps counted once."""
    return records.sleep_nightly_duration(read_table(spark, tables_dir, "health_records"))


def sleeping_heart_rate_nightly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and night: samples, lowest and mean heart rate while asleep."""
    inp = load_inputs(spark, tables_dir)
    samples = kept_rows(metric_candidates(inp.raw, [inp.spec(common.HEART_RATE)], ("subject_id", "startDate")))
    samples = samples.select("subject_id", intervals.instant("startDate").alias("at"), "value")
    return intervals.heart_rate_asleep(inp.raw, samples)


def heart_rate_source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and pair of sources: how far their heart rates differ in common minutes.

    A record that several exports carry counts once.
    """
    inp = load_inputs(spark, tables_dir)
    spec = inp.spec(common.HEART_RATE)
    distinct = inp.raw.where(F.col("type") == spec.source_name).select(*records.RECORD_IDENTITY).distinct()
    return activity.source_agreement(kept_rows(metric_candidates(distinct, [spec], ("subject_id", "sourceName"))))


def raw_records_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed export and record type: records and the span of their start dates."""
    raw, exports = (read_table(spark, tables_dir, name) for name in ("health_records", "exports"))
    return records.records_by_export(raw, exports)


def draft_registry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows to consider for the record types that reach no metric table yet."""
    inp = load_inputs(spark, tables_dir)
    return explore.draft_registry_rows(inp.raw, inp.specs)


def profile_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw records: rows, nulls, exact distinct values, minimum and maximum."""
    return explore.profile_columns(read_table(spark, tables_dir, "health_records"))


def approx_profile_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile with distinct values estimated by a mergeable sketch, one pass at scale."""
    return explore.profile_columns(read_table(spark, tables_dir, "health_records"), stats.approx_distinct)


def deidentified_records(
    spark: SparkSession, tables_dir: str, secret: bytes | None = None, warehouse: str | None = None
) -> DataFrame:
    """Publishes ``deidentified_records``, the raw records in a form to share with researchers.

    With the same ``secret``, people keep their pseudonyms from run to run. Without one they get new ones. Keep
    the session's event log as safe as the secret, since query plans show it.
    """
    out = records.deidentify(read_table(spark, tables_dir, "health_records"), secret or secrets.token_bytes(32))
    return write_table(out, "deidentified_records", root=warehouse, comment="records without personal data")
