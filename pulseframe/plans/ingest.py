"""Jobs that land export files: raw records, workouts, profiles, their columns and what was rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.sources import exports
from pulseframe.sources.tables import RAW_TABLE, read_table, write_table

QUARANTINE_TABLE = "rejected_record_tags"
FILE_REPORT_TABLE = "export_file_report"


def parsed_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored parse of every file in the ``export_files`` table."""
    return exports.parse_exports(read_table(spark, tables_dir, "export_files"))


def ingest_export_files(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Parses every export file, zipped or plain, and publishes the raw records table: one row
    per Record, every attribute as text. The numbers of landed and rejected records of each file are
    published beside it."""
    parsed = parsed_exports(spark, tables_dir)
    write_table(exports.corrupt_records(parsed), FILE_REPORT_TABLE, root=warehouse, comment="records landed and rejected per export file")
    raw = exports.raw_records(parsed)
    return write_table(raw, RAW_TABLE, root=warehouse, comment="raw health records, one row per Record")


def corrupt_record_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per export file: records landed, Record tags rejected and whether the file was cut short.

    The rejected tags themselves are published as the quarantine table.
    """
    parsed = parsed_exports(spark, tables_dir)
    write_table(exports.rejected_tags(parsed), QUARANTINE_TABLE, root=warehouse, comment="rejected Record tags")
    return exports.corrupt_records(parsed)


def discover_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute name on Record elements, with how many records and files carry it."""
    return exports.discover_attributes(parsed_exports(spark, tables_dir))


def ingest_workouts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``workouts``: one row per exported workout, every attribute as text."""
    found = exports.workouts(parsed_exports(spark, tables_dir))
    return write_table(found, "workouts", root=warehouse, comment="exported workouts, one row per Workout")


def ingest_export_profiles(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``export_profiles``: per export file its date, locale and the person's characteristics."""
    files = read_table(spark, tables_dir, "export_files")
    arrived = files.select("path", F.col("modificationTime").cast("timestamp_ntz"), exports.subject_of_path().alias("subject_id"))
    profiles = arrived.join(exports.export_profiles(exports.parse_exports(files)), "path")
    return write_table(profiles, "export_profiles", root=warehouse, comment="header of each export file")


def ingest_record_metadata(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes ``record_metadata``: what exports note about single records, such as that a value was typed in by hand."""
    found = exports.record_metadata(read_table(spark, tables_dir, "export_files"))
    return write_table(found, "record_metadata", root=warehouse, comment="metadata entries of exported records")
