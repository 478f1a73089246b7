"""Merged records, steps counted once and samples within workouts, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from pulseframe.operators.intervals import STEPS_TYPE, steps_counted_once
from pulseframe.operators.metrics import build_metric_table, metric_candidates
from pulseframe.operators.records import RECORD_IDENTITY
from pulseframe.plans import merging
from pulseframe.plans.common import load_inputs
from pulseframe.sources.exports import WORKOUT_ATTRIBUTES
from pulseframe.sources.stores import add_missing
from tests.helpers import assert_same_rows, spark_rows

NEW_YORK = ZoneInfo("America/New_York")
RAW_SCHEMA = ", ".join(f"{c} {'long' if c == 'subject_id' else 'string'}" for c in RECORD_IDENTITY)


def test_merging_again_changes_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = spark_rows(merging.upsert_metric_tables(spark, sf001, store))
    assert_same_rows(spark_rows(merging.upsert_metric_tables(spark, sf001, store)), first)

    inp = load_inputs(spark, sf001)
    exported = merging.exported_records(spark, sf001).select(*RECORD_IDENTITY)
    distinct = inp.raw.select(*RECORD_IDENTITY).union(exported).distinct()
    kept = defaultdict(int)
    for name, *_ in first:
        kept[name] += 1
    for spec in inp.specs:
        assert build_metric_table(distinct, spec).count() == kept[spec.table_name]


def test_failed_merge_is_completed_by_the_next(spark, sf001, tmp_path, monkeypatch):
    inp, store = load_inputs(spark, sf001), str(tmp_path / "store")
    whole = merging.merge_records(inp.raw, inp.specs, str(tmp_path / "other")).count()

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(merging, "union_projection", fail)
        with pytest.raises(OSError):
            merging.merge_records(inp.raw, inp.specs, store)
    assert merging.merge_records(inp.raw.limit(1), inp.specs, store).count() == whole > 0
    assert merging.merge_records(inp.raw, inp.specs, store).count() == whole


def test_records_without_a_mark_get_their_metric_rows_once(spark, sf001, tmp_path):
    inp, store = load_inputs(spark, sf001), str(tmp_path / "store")
    whole = merging.merge_records(inp.raw, inp.specs, str(tmp_path / "other"))
    landed = spark.read.parquet(str(tmp_path / "other" / "records"))
    landed.withColumn("landed_by", F.lit(None).cast("string")).write.parquet(f"{store}/records")
    for _ in range(2):
        assert_same_rows(spark_rows(merging.merge_records(inp.raw, inp.specs, store)), spark_rows(whole))


def test_second_merge_reads_only_new_records_for_metric_rows(spark, sf001, tmp_path, monkeypatch):
    inp, store, given = load_inputs(spark, sf001), str(tmp_path / "store"), []

    def noted(waiting, *rest):
        given.append(waiting)
        return metric_candidates(waiting, *rest)

    monkeypatch.setattr(merging, "metric_candidates", noted)
    merging.merge_records(inp.raw.where("subject_id % 2 = 0"), inp.specs, store)
    merging.merge_records(inp.raw, inp.specs, store)
    rest = given[1].select("subject_id")
    count = len(rest.collect())
    scan = rest._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < count == scan.metrics().apply("numOutputRows").value()
    assert count < spark.read.parquet(f"{store}/records").count()


def test_merged_rows_are_stored_without_keys(spark, sf001, tmp_path):
    inp, store = load_inputs(spark, sf001), str(tmp_path / "store")
    metrics = merging.merge_records(inp.raw, inp.specs, store)
    records = spark.read.parquet(f"{store}/records")
    assert set(records.columns) == {*RECORD_IDENTITY, "month", "landed_by"}
    assert "record_key" not in metrics.columns


def test_only_missing_rows_are_added(spark, tmp_path):
    path, schema = str(tmp_path / "rows"), "key string, month string, n int"
    add_missing(spark.createDataFrame([("a", "1", 1), ("a", "1", 1), ("b", "2", 1)], schema), path, "key", "month")
    stored = add_missing(spark.createDataFrame([("b", "2", 2), ("c", "2", 2), ("d", "", 2)], schema), path, "key", "month")
    assert sorted(map(tuple, stored.collect())) == [("a", "1", 1), ("b", "2", 1), ("c", "2", 2), ("d", "", 2)]


def _text(seconds: int) -> str:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S +0000")


def _steps(subject, source, start, end, value):
    return (subject, STEPS_TYPE, source, None, "count", None, _text(start), _text(end), str(value), None)


def test_steps_of_overlapping_devices(spark):
    draw = random.Random(5)
    midnight = int(dt.datetime(2024, 3, 10, tzinfo=NEW_YORK).timestamp())  # the clocks change on this day
    rows = []
    for _ in range(60):
        start = midnight + draw.randint(-300, 300)
        length = draw.choice([-5, 0, 1, 40, 200, 400])
        rows.append(_steps(draw.randint(1, 2), draw.choice("abc"), start, start + length, draw.randint(0, 90)))
    rows += rows[:5]  # landed twice
    odd = [_steps(1, "a", midnight, midnight + 9, v) for v in ("NaN", "-1", "x", "Infinity")]
    odd.append((1, STEPS_TYPE, "a", None, None, None, "not-a-date", _text(midnight), "5", None))

    pace, once, every = defaultdict(float), defaultdict(float), defaultdict(float)
    day = lambda at: dt.datetime.fromtimestamp(at, NEW_YORK).date()
    for subject, _, source, _, _, _, start, end, value, _ in set(rows):
        start, end = (int(dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S %z").timestamp()) for t in (start, end))
        if end <= start:
            once[subject, day(start)] += float(value)
            every[subject, day(start)] += float(value)
        for at in range(start, end):
            pace[subject, at, source] += float(value) / (end - start)
    fastest = defaultdict(float)
    for (subject, at, _), value in pace.items():
        fastest[subject, at] = max(fastest[subject, at], value)
        every[subject, day(at)] += value
    for (subject, at), value in fastest.items():
        once[subject, day(at)] += value
    expected = [(*key, once[key], every[key]) for key in every]

    found = spark_rows(steps_counted_once(spark.createDataFrame(rows + odd, RAW_SCHEMA)))
    assert_same_rows(found, expected)
    assert all(steps <= total for _, _, steps, total in found)


@pytest.mark.parametrize("longest", [50, 5_000, 400_000_000])
def test_samples_within_overlapping_and_long_workouts(spark, longest):
    draw = random.Random(longest)
    start = 1_700_000_000
    samples = [(draw.randint(1, 2), start + draw.randint(0, 3 * min(longest, 100_000)), draw.uniform(60, 180)) for _ in range(300)]
    workouts = []
    for i in range(40):
        first = draw.choice(samples)[1] - draw.choice([0, 1, longest // 2])
        workouts.append((draw.randint(1, 3), "Run", str(i), "a", "b", first, first + draw.choice([0, longest // 9, longest])))
    columns = ["subject_id", *WORKOUT_ATTRIBUTES, "start", "end"]
    schema = "subject_id long, workoutActivityType string, duration string, startDate string, endDate string, start long, end long"
    found = merging.workout_samples(
        spark.createDataFrame(workouts, schema), spark.createDataFrame(samples, "subject_id long, at long, value double")
    )
    expected = []
    for subject, *texts, first, last in workouts:
        values = [v for s, at, v in samples if s == subject and first <= at <= last]
        mean = sum(values) / len(values) if values else None
        zone = 1 + sum(round(mean, 2) > bound for bound in (132, 143, 155, 166)) if values else 0
        expected.append((subject, *texts, len(values), mean, max(values, default=None), zone))
    assert len(columns) == 7
    assert_same_rows(spark_rows(found), expected)
