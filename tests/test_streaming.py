"""Streamed tables equal the batch jobs, whatever the batch borders and after a run that failed half-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pulseframe.plans import ingest, tables
from pulseframe.streaming import jobs
from tests.helpers import assert_same_rows, spark_rows


def arrive(spark, source, target, name, part):
    """Adds one of three parts of a table's rows to the same table in another folder."""
    rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    rows = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part)
    rows.coalesce(1).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def fail_after_writing(monkeypatch):
    """Makes the next batch fail when its rows are written already."""
    write = jobs.replace_batch

    def failing(*arguments):
        write(*arguments)
        monkeypatch.setattr(jobs, "replace_batch", write)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(jobs, "replace_batch", failing)


def test_exports_land_once(spark, sf001, tmp_path, monkeypatch):
    source, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    for part in range(3):
        arrive(spark, sf001, source, "export_files", part)
        if part == 1:
            fail_after_writing(monkeypatch)
            with pytest.raises(Exception, match="stopped by the test"):
                jobs.incremental_ingest_exports(spark, source, folder)
        else:
            landed = jobs.incremental_ingest_exports(spark, source, folder)
    assert landed.where("landed_at IS NULL").count() == 0
    everything = ingest.ingest_export_files(spark, sf001)
    assert_same_rows(spark_rows(landed.select(everything.columns)), spark_rows(everything))
