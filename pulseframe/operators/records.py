"""Reports over landed raw records and export profiles: sources, months, copies and lateness.

Raw records are compared exactly as text. Every report here is one or two grouped
aggregations whose partial (map-side) step shrinks the data before it is shuffled, so a
person or type holding a large share of the rows does not land in one task as raw rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.time import DEFAULT_ZONE, local_timestamp, seconds_between, utc_instant
from pulseframe.functions.values import text_digest

# Columns that identify one health record; export_id and landed_at only say where it landed.
RECORD_IDENTITY = (
    "subject_id",
    "type",
    "sourceName",
    "sourceVersion",
    "unit",
    "creationDate",
    "startDate",
    "endDate",
    "value",
    "device",
)

# Characteristics of a person carried by each export; locale is not one of them.
PROFILE_FIELDS = ("date_of_birth", "biological_sex", "blood_type", "skin_type", "cardio_medications")

SLEEP_TYPE = "HKCategoryTypeIdentifierSleepAnalysis"
ASLEEP_PREFIX = "HKCategoryValueSleepAnalysisAsleep"
IN_BED_VALUE = "HKCategoryValueSleepAnalysisInBed"


def device_inventory(raw: DataFrame) -> DataFrame:
    """Per person and source: records, types, device texts and the first and last start."""
    start = utc_instant("startDate")
    return raw.groupBy("subject_id", "sourceName").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("type").alias("types"),
        F.countDistinct("device").alias("device_variants"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
    )


def local_month(ts: Column | str) -> Column:
    """First day of the calendar month of a wall-clock ``timestamp_ntz``, same type."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(t), "month").cast("timestamp_ntz")


def record_counts_by_month(raw: DataFrame, registry: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per full record type and local month: records, people and whether the registry reads it.

    The registry is joined rather than listed on the driver, so the flag follows the table
    itself; it is a handful of rows and is broadcast by the planner.
    """
    counts = raw.groupBy(
        "type", local_month(local_timestamp("startDate", zone)).alias("month")
    ).agg(F.count(F.lit(1)).alias("records"), F.countDistinct("subject_id").alias("subjects"))
    sources = registry.select(F.col("source_name").alias("type")).distinct().withColumn("registered", F.lit(True))
    return counts.join(sources, "type", "left").select(
        "type", "month", "records", "subjects", F.coalesce("registered", F.lit(False)).alias("registered")
    )


def dedupe_records(raw: DataFrame) -> DataFrame:
    """One row per distinct record with where it first landed and its number of copies.

    The first copy is the one with the earliest ``landed_at``, the smallest ``export_id``
    among copies landed at that time. Few records have copies, so rows are shuffled before they are
    grouped: grouping each input split first would sort all its rows in memory and hardly shrink it.
    """
    first = F.min(F.struct("landed_at", "export_id"))
    return (
        raw.repartition(*RECORD_IDENTITY)
        .groupBy(*RECORD_IDENTITY)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            *RECORD_IDENTITY,
            F.col("_first.landed_at").alias("first_landed_at"),
            F.col("_first.export_id").alias("first_export_id"),
            "copies",
        )
    )


def duplicate_record_report(raw: DataFrame) -> DataFrame:
    """Per person: rows, distinct records, extra copies, exact repeats and exports.

    Most rows are distinct, so grouping them by their texts would hold nearly all texts in memory. Rows
    are shuffled and sorted with a short digest of their identity instead, which brings copies together. Among these,
    the first one stands for the record, and one whose rank is its place is the first of its exact repeats.
    """
    rows = raw.select("subject_id", text_digest(*RECORD_IDENTITY).alias("record"), "export_id", "landed_at")
    copies = Window.partitionBy("record").orderBy("export_id", "landed_at")
    rows = rows.select("subject_id", F.row_number().over(copies).alias("place"), F.rank().over(copies).alias("rank"))
    per_subject = rows.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("place") == 1).alias("distinct_records"),
        F.count_if(F.col("place") == F.col("rank")).alias("distinct_rows"),
    )
    exports = raw.select("subject_id", "export_id").distinct().groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("exports")
    )
    return per_subject.join(exports, "subject_id").select(
        "subject_id",
        "rows",
        "distinct_records",
        (F.col("rows") - F.col("distinct_records")).alias("extra_copies"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "exports",
    )


def late_record_report(raw: DataFrame, thresholds_days: Sequence[int] = (7, 30)) -> DataFrame:
    """Per export: rows, rows dated more than each threshold before landing, unreadable dates
    and the oldest and newest start. ``landed_at`` is UTC wall-clock time."""
    start = utc_instant("startDate")
    def earlier_than(days: int) -> Column:
        return start < F.col("landed_at") - F.make_dt_interval(F.lit(days))

    lateness = [F.count(F.when(earlier_than(days), F.lit(1))).alias(f"late_{days}d") for days in thresholds_days]
    return raw.groupBy("export_id").agg(
        F.min("subject_id").alias("subject_id"),
        F.count(F.lit(1)).alias("rows"),
        *lateness,
        F.count(F.when(start.isNull(), F.lit(1))).alias("unreadable"),
        F.min(start).alias("oldest_start"),
        F.max(start).alias("newest_start"),
    ).select("export_id", "subject_id", "rows", *[f"late_{d}d" for d in thresholds_days],
             "unreadable", "oldest_start", "newest_start")


def _profile_columns(exports: DataFrame) -> list[Column]:
    return [
        F.when(F.col("date_of_birth") == "", F.lit(None).cast("string"))
        .otherwise(F.col("date_of_birth"))
        .alias("date_of_birth"),
        *[F.col(c) for c in PROFILE_FIELDS[1:]],
    ]


def latest_profile(exports: DataFrame) -> DataFrame:
    """Per person: the characteristics of the latest landed export (ties: largest export_id)."""
    carried = ("export_id", "locale", *PROFILE_FIELDS)
    cleaned = exports.select("subject_id", "landed_at", "export_id", "locale", *_profile_columns(exports))
    latest = F.max(F.struct("landed_at", *carried))
    return cleaned.groupBy("subject_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("exports")).select(
        "subject_id",
        "_l.export_id",
        "_l.locale",
        *[f"_l.{c}" for c in PROFILE_FIELDS],
        "exports",
    )


def profile_versions(events: DataFrame) -> DataFrame:
    """Versions of each person's profile from export-like rows in landing order.

    ``events`` has subject_id, export_id, landed_at and the profile fields. A version starts at
    a person's first row and wherever the profile differs from the previous row's (NULL equal
    to NULL). Windows are per person over that person's exports, a few rows each.
    """
    order = Window.partitionBy("subject_id").orderBy("landed_at", "export_id")
    same = None
    for c in PROFILE_FIELDS:
        eq = F.col(c).eqNullSafe(F.lag(c).over(order))
        same = eq if same is None else same & eq
    first = F.row_number().over(order) == 1
    starts = events.withColumn("_starts", first | ~same).where("_starts").drop("_starts")
    versions = Window.partitionBy("subject_id").orderBy("landed_at", "export_id")
    valid_to = F.lead("landed_at").over(versions)
    return starts.select(
        "subject_id",
        "export_id",
        *PROFILE_FIELDS,
        F.col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def profile_history(exports: DataFrame) -> DataFrame:
    """The full versioned profile history from all exports."""
    return profile_versions(exports.select("subject_id", "export_id", "landed_at", *_profile_columns(exports)))


def merge_profile_history(history: DataFrame, new_exports: DataFrame) -> DataFrame:
    """Merges exports landed after the history was built into it.

    Each stored version stands for the export that started it; the exports between versions
    carried the same profile and cannot start one, so the versions and the new exports in
    landing order give the same history as all exports would. The last stored version of a
    person is closed when a new export starts a version after it.
    """
    stored = history.select(
        "subject_id", "export_id", F.col("valid_from").alias("landed_at"), *PROFILE_FIELDS
    )
    arriving = new_exports.select("subject_id", "export_id", "landed_at", *_profile_columns(new_exports))
    return profile_versions(stored.unionByName(arriving))


def wear_gaps(heartrate: DataFrame) -> DataFrame:
    """Runs of days without heart-rate samples strictly inside each person's span of days.

    Works on the distinct (person, day) pairs, at most one row per calendar day each.
    """
    days = heartrate.select("subject_id", F.to_date("dateDay").alias("d")).where(F.col("d").isNotNull()).distinct()
    nxt = F.lead("d").over(Window.partitionBy("subject_id").orderBy("d"))
    return (
        days.withColumn("next_d", nxt)
        .where(F.datediff("next_d", "d") > 1)
        .select(
            "subject_id",
            F.date_add("d", 1).alias("gap_start"),
            F.date_sub("next_d", 1).alias("gap_end"),
            (F.datediff("next_d", "d") - 1).alias("days"),
        )
    )


def records_by_export(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Per export and record type: records, unreadable start dates and the span of the others, in UTC."""
    start = utc_instant("startDate")
    counts = raw.groupBy("subject_id", "export_id", "type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(start.isNull(), F.lit(1))).alias("unreadable"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
    )
    paths = exports.groupBy("export_id").agg(F.min("export_path").alias("export_path"))
    return counts.join(paths, "export_id", "left").select(
        "subject_id", "export_id", "type", "export_path", "records", "unreadable", "first_start", "last_start"
    )


def sleep_pieces(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sleep intervals cut so that those of one person, night and ``kind`` never overlap.

    A night is the local date of the interval's end minus twelve hours. Each interval keeps what lies
    beyond the latest end of the intervals that start before it, from ``new_from`` to ``e``; nothing is left
    of it where ``new_from`` is not before ``e``. One window pass replaces island building.
    """
    start = utc_instant("startDate")
    end = utc_instant("endDate")
    kind = (
        F.when(F.col("value").startswith(ASLEEP_PREFIX), F.lit("asleep"))
        .when(F.col("value") == IN_BED_VALUE, F.lit("in_bed"))
    )
    intervals = (
        raw.where(F.col("type") == SLEEP_TYPE)
        .select("subject_id", kind.alias("kind"), start.alias("s"), end.alias("e"))
        .where(F.col("kind").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") > F.col("s")))
        .withColumn("night", F.to_date(night_of("e", zone)))
    )
    before = Window.partitionBy("subject_id", "night", "kind").orderBy("s", "e").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reach = F.max("e").over(before)
    return intervals.withColumn("new_from", F.greatest(F.col("s"), F.coalesce(reach, F.col("s"))))


def sleep_nightly_duration(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per person and night: minutes asleep and in bed, overlapping intervals counted once."""
    per_kind = sleep_pieces(raw, zone).withColumn("added", F.greatest(F.lit(0), seconds_between("new_from", "e")))
    return per_kind.groupBy("subject_id", "night").agg(
        (F.coalesce(F.sum(F.when(F.col("kind") == "asleep", F.col("added"))), F.lit(0)) / 60.0).alias("asleep_minutes"),
        (F.coalesce(F.sum(F.when(F.col("kind") == "in_bed", F.col("added"))), F.lit(0)) / 60.0).alias("in_bed_minutes"),
    )


def night_of(end_utc: str, zone: str = DEFAULT_ZONE) -> Column:
    """Local wall-clock time of a UTC end time minus twelve hours."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(end_utc)) - F.make_dt_interval(
        F.lit(0), F.lit(12), F.lit(0), F.lit(0)
    )


def pseudonym(column: str, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA256) of a column as text; NULL counts as a person of its own."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def deidentify(raw: DataFrame, secret: bytes, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each record without ids, names, devices or dates, on a time line that starts with the person's first day.

    Rows come in the order of the pseudonyms, as the order of the input could give people away.
    """
    start, end = local_timestamp("startDate", zone), seconds_between(utc_instant("startDate"), utc_instant("endDate"))
    second = F.hour("start") * 3600 + F.minute("start") * 60 + F.second("start")
    rows = raw.select(pseudonym("subject_id", secret).alias("person"), start.alias("start"), end.alias("duration_s"), "type", "unit", "value")
    first = rows.groupBy("person").agg(F.min(F.to_date("start")).alias("first_day"))
    out = rows.join(first, "person").select(
        "person",
        F.datediff(F.to_date("start"), "first_day").alias("day_number"),
        second.cast("int").alias("second_of_day"),
        "duration_s",
        "type",
        "unit",
        "value",
    )
    return out.hint("rebalance", "person").sortWithinPartitions("person", "day_number", "second_of_day")
