"""Record, profile and statistics jobs return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pulseframe.operators.records import RECORD_IDENTITY, duplicate_record_report
from pulseframe.plans import records
from tests.helpers import assert_same_rows, spark_rows


def test_copies_of_records_with_missing_and_similar_texts(spark):
    schema = ", ".join(f"{c} {'long' if c == 'subject_id' else 'string'}" for c in (*RECORD_IDENTITY, "export_id", "landed_at"))
    record = (1, "type", "watch", None, "count", "", "start", "end", "5", "a,b")
    others = [(*record[:3], "", *record[4:]), (*record[:2], "Watch", *record[3:]), (*record[:9], "a"), (2, *record[1:]), (None, *record[1:])]
    rows = [(*record, "e1", "t1")] * 3 + [(*record, "e1", "t2"), (*record, "e2", "t1"), (*record, None, None), (*record, None, None)]
    rows += [(*other, "e1", "t1") for other in others]
    raw = spark.createDataFrame(rows, schema)
    assert_same_rows(spark_rows(duplicate_record_report(raw)), [(1, 10, 4, 6, 3, 3), (2, 1, 1, 0, 0, 1)])
    assert duplicate_record_report(raw.limit(0)).count() == 0


def test_copies_are_counted_without_grouping_by_texts(spark, sf001):
    plan = records.duplicate_record_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "startDate" in line and ("Aggregate" in line or "Exchange" in line)]
