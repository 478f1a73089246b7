"""Odd values, unusual exports and publishing, against expectations written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseframe.functions.time import seconds_between
from pulseframe.functions.values import numeric_value
from pulseframe.operators.models import HABIT_FEATURES, kmeans_clusters
from pulseframe.sources import exports
from pulseframe.sources.registry import parse_column_list
from pulseframe.sources.tables import write_table


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 1.5 ", "-3e2", ".5", "12d", "0x1p3", "n/a", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(numeric_value("t")).collect()
    assert [r[0] for r in rows] == [12.0, 1.5, -300.0, 0.5, None, None, None, None, None]


def test_seconds_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert times.select(seconds_between("a", "b")).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_padded_names_in_column_lists(spark):
    lists = spark.createDataFrame([("[' a\t', \"b\" ,]",)], "t string")
    assert lists.select(parse_column_list("t")).first()[0] == ["a", "b"]


@pytest.mark.parametrize("people", [0, 1, 2])
def test_clusters_of_few_people(spark, people):
    schema = "subject_id long, " + ", ".join(f"{c} double" for c in HABIT_FEATURES)
    habits = spark.createDataFrame([(i, *(float(i + j) for j in range(len(HABIT_FEATURES)))) for i in range(people)], schema)
    assert kmeans_clusters(habits, keys=["subject_id"]).count() == people


def test_clustering_computes_habits_once(spark):
    people, computed = 20, spark.sparkContext.accumulator(0)

    def count(value):
        computed.add(1)
        return value

    columns = [(F.col("id") * (i + 3) % 7).cast("double").alias(c) for i, c in enumerate(HABIT_FEATURES)]
    habits = spark.range(people).select(F.col("id").alias("subject_id"), *columns)
    habits = habits.withColumn(HABIT_FEATURES[0], F.udf(count, "double")(HABIT_FEATURES[0]))
    assert len(kmeans_clusters(habits, keys=["subject_id"]).collect()) == people
    assert computed.value == people


def test_invalid_character_references_reject_one_tag(spark):
    # Made-up export: a surrogate pair is one character, the second reference names no character.
    text = '<HealthData><Record value="&#55357;&#56832;"/><Record value="&#99999999;"/><Record value="1"/></HealthData>'
    found = list(exports.scan_tags(text))
    assert [item[0] for item in found] == ["tag", "rejected", "tag", "end"]
    assert found[0][3] == ["\U0001f600"]


def test_managed_tables_are_never_replaced(spark, scratch):
    spark.range(3).write.mode("overwrite").saveAsTable("kept_managed")
    with pytest.raises(ValueError, match="kept_managed"):
        write_table(spark.range(5), "kept_managed")
    assert spark.table("kept_managed").count() == 3


def test_publishing_again_moves_the_table(spark):
    write_table(spark.range(3), "moved", comment="ids")
    write_table(spark.range(5), "moved", comment="ids")
    assert spark.table("moved").count() == 5
    write_table(spark.range(5).withColumn("x", F.lit(1)), "moved", comment="ids")
    assert spark.table("moved").columns == ["id", "x"]
