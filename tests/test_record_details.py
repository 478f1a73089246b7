"""Record metadata, de-identified records, activity summaries and bounded streams, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pulseframe.operators.records import RECORD_IDENTITY, deidentify
from pulseframe.plans import merging
from pulseframe.sources import exports
from pulseframe.streaming import jobs

RAW_SCHEMA = ", ".join(f"{c} {'long' if c == 'subject_id' else 'string'}" for c in RECORD_IDENTITY)
EXPORT_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
HEART_RATE = "HKQuantityTypeIdentifierHeartRate"
ENERGY = "HKQuantityTypeIdentifierActiveEnergyBurned"

METADATA = """<HealthData>
 <Correlation type="C"><MetadataEntry key="of" value="correlation"/>
  <Record type="A" value="1"><MetadataEntry key="a" value=" x &amp; y "/><MetadataEntry key="b"></MetadataEntry></Record>
  <MetadataEntry key="of" value="correlation again"/></Correlation>
 <Record type="B"/><MetadataEntry key="of" value="root"/>
 <Record type="C"><!-- <MetadataEntry key="hidden"/> --><List><MetadataEntry key="of" value="list"/></List>
  <MetadataEntry key="twice" key="twice"/><MetadataEntry value=""/></Record>
 <Record type="D" type="D"><MetadataEntry key="of" value="rejected record"/></Record>
 <Workout><MetadataEntry key="of" value="workout"/></Workout>
 <Record type="E"><MetadataEntry key="e" value="1"/><MetadataEntry key="cut"
"""


def _record(subject, kind, start, value, end=None):
    return (subject, kind, "phone", None, "count", None, start, end or start, value, "device")


def test_metadata_belongs_to_the_record_around_it():
    expected = [("A", "a", " x & y "), ("A", "b", None), ("C", None, ""), ("E", "e", "1")]
    for size in (1, 100, 10_000):
        slices = exports.cut_text([METADATA.encode()], size)
        found = [pair for _, _, text in slices for pair in exports.scan_metadata(text.decode())]
        assert [(r["type"], m.get("key"), m.get("value")) for r, m in found] == expected


def test_metadata_rows_carry_the_record(spark):
    files = spark.createDataFrame([("/in/subject=7/a.xml", METADATA.encode())] * 2, "path string, content binary")
    rows = exports.record_metadata(files).where("type = 'A' AND metadata_key = 'a'").collect()
    assert [(r.subject_id, r.value, r.metadata_value) for r in rows] == [(7, "1", " x & y ")] * 2


def test_deidentified_records_keep_the_time_line(spark):
    rows = [
        _record(1, HEART_RATE, "2024-01-02 03:00:00 +0000", "60", "2024-01-02 03:00:30 +0000"),  # the evening before in New York
        _record(1, HEART_RATE, "2024-01-04 12:00:01 -0500", "61", "2024-01-04 12:00:00 -0500"),
        _record(1, HEART_RATE, "soon", "62"),
        _record(2, HEART_RATE, "2024-05-01 00:00:00 -0400", None),
        _record(None, HEART_RATE, None, None),
    ]
    secret = b"made up for this test"
    person = lambda subject: hmac.new(secret, subject.encode(), hashlib.sha256).hexdigest()
    found = deidentify(spark.createDataFrame(rows, RAW_SCHEMA), secret)
    assert found.columns == ["person", "day_number", "second_of_day", "duration_s", "type", "unit", "value"]
    assert {tuple(r)[:4] + (r.value,) for r in found.collect()} == {
        (person("1"), 0, 22 * 3600, 30, "60"),
        (person("1"), 3, 12 * 3600 + 1, -1, "61"),
        (person("1"), None, None, None, "62"),
        (person("2"), 0, 0, 0, None),
        (person(""), None, None, None, None),
    }


def _tables(spark, sf001, folder, records):
    """A tables folder with the given records and the usual registry."""
    columns = spark.read.parquet(f"{sf001}/health_records.parquet")
    rows = spark.createDataFrame(records, RAW_SCHEMA)
    columns.limit(0).unionByName(rows, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(f"{folder}/health_records.parquet")
    spark.read.parquet(f"{sf001}/metric_registry.parquet").write.mode("overwrite").parquet(f"{folder}/metric_registry.parquet")


def test_summaries_are_compared_with_distinct_records(spark, sf001, tmp_path):
    folder, day = str(tmp_path), "2024-01-02 23:30:00 +0900"
    _tables(spark, sf001, folder, [_record(7, ENERGY, day, "10"), _record(7, ENERGY, day, "10"), _record(7, ENERGY, day, "5")])
    # Both files are made up for the test; the second one was exported later.
    summary = '<ActivitySummary dateComponents="{}" activeEnergyBurned="{}"/>'
    old = "<HealthData>" + summary.format("2024-01-02", 99) + "</HealthData>"
    record = f'<Record type="{ENERGY}" sourceName="phone" unit="count" startDate="{day}" endDate="{day}" value="{{}}" device="device"/>'
    new = "<HealthData>" + record.format(10) + record.format(2) + "".join(
        summary.format(*s) for s in [("2024-01-02", 50), ("2024-01-02", 20), ("2024-01-03", "none"), ("January", 1)]
    )
    at = dt.datetime(2024, 1, 5)
    files = [("/subject=7/new.xml", at, 0, new.encode()), ("/subject=7/old.xml", at - dt.timedelta(1), 0, old.encode())]
    spark.createDataFrame(files, EXPORT_SCHEMA).write.parquet(f"{folder}/export_files.parquet")
    found = merging.reconcile_activity_summaries(spark, folder).collect()
    expected = [(7, dt.date(2024, 1, 2), 20.0, 3, 17.0, 3.0), (7, dt.date(2024, 1, 3), None, 0, 0.0, None)]
    assert sorted(map(tuple, found)) == expected


def test_samples_beyond_the_allowed_lateness_are_discarded(spark, sf001, tmp_path):
    tables, job = str(tmp_path / "tables"), str(tmp_path / "job")
    at = lambda day: f"2024-01-{day:02} 12:00:00 -0500"
    _tables(spark, sf001, tables, [_record(7, HEART_RATE, at(20), "60"), _record(7, HEART_RATE, at(10), "60")])
    jobs.stream_minute_heart_rate_bounded_lateness(spark, tables, job)
    _tables(spark, sf001, tables, [_record(7, HEART_RATE, at(day), "80") for day in (10, 12, 19, 20)])
    found = jobs.stream_minute_heart_rate_bounded_lateness(spark, tables, job)
    assert sorted((r.dateMinute.day, r.avgBpm) for r in found.collect()) == [(10, 60.0), (19, 80.0), (20, 70.0)]
    assert spark.read.parquet(f"{job}/late").selectExpr("sum(minutes)").first()[0] == 2
