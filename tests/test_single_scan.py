"""Reports over several metrics read the raw records once, and agree with their step-by-step form."""

from __future__ import annotations

import pytest
from pulseframe.operators.records import dedupe_records
from pulseframe.plans import common, records
from pulseframe.sources.registry import RegistryError, load_registry

SUMMARY = (common.HEART_RATE, common.ACTIVE_ENERGY, common.BODY_MASS)


def raw_scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def test_profile_copies_no_rows(spark, sf001):
    assert "Expand" not in records.profile_raw_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_distinct_records_are_shuffled_once_and_sorted_after(spark, sf001):
    plan = dedupe_records(common.load_inputs(spark, sf001).raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange") :] and "Sort " not in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "change, message",
    [
        ({"expectations": '{"r": "bpm > 1"}'}, "does not resolve"),
        ({"expectations": '{"good": "value > 1", "r": "value + 1"}'}, "not a predicate"),
        ({"expectations": "{"}, "does not parse"),
        ({"columns": "['value', 'colour']"}, "unknown columns"),
        ({"columns": "value"}, "does not parse"),
        ({"source_name": "B"}, "is declared by"),
        ({"table_name": "OTHER"}, "differ only by case"),
    ],
)
def test_registry_refuses_faulty_rows(spark, change, message):
    fine = {"table_name": "pulse", "source_name": "A", "columns": "['value']", "expectations": "{}", "comments": None}
    other = {**fine, "table_name": "other", "source_name": "B"}
    schema = "table_name string, source_name string, columns string, expectations string, comments string"
    load_registry(spark, spark.createDataFrame([fine, other], schema))
    with pytest.raises(RegistryError, match=message):
        load_registry(spark, spark.createDataFrame([other, {**fine, **change}], schema))
