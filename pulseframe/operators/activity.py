"""Weekly, daily and per-person activity reports built on the metric tables.

Everything is a grouping on the person keys plus a calendar bucket, so Spark aggregates
partially on the map side before shuffling. Windows are partitioned by person and ordered by
calendar buckets, whose number per person is bounded by the calendar rather than by the
number of samples. Top-k reports filter ``row_number() <= k``, which Spark turns into a
partial group limit before the shuffle, so a very large group sends at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.time import WEEKDAY_NAMES
from pulseframe.operators.metrics import DEFAULT_KEYS


def iso_week_columns(ts: Column | str) -> dict[str, Column]:
    """ISO week-year and ISO week of a wall-clock time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "iso_year": F.extract(F.lit("YEAROFWEEK"), t).cast("int"),
        "iso_week": F.weekofyear(t).cast("int"),
    }


def with_iso_week(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumns(iso_week_columns(ts))


def weekly_activity(
    rows: DataFrame,
    steps: str,
    exercise: str,
    active: str,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Per person and ISO week: summed steps, exercise minutes and active energy, active days.

    ``rows`` holds the kept rows of the three metric tables with their ``table_name``, as one
    pass over the raw records gives them; one aggregation and one shuffle follow.
    """

    def total(table: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("table_name") == table, F.col("value"))), F.lit(0.0))

    return (
        with_iso_week(rows.where(F.col("table_name").isin(steps, exercise, active)))
        .groupBy(*keys, "iso_year", "iso_week")
        .agg(
            total(steps).alias("steps"),
            total(exercise).alias("exercise_minutes"),
            total(active).alias("active_kcal"),
            F.countDistinct("dateDay").alias("active_days"),
        )
    )


def zone_minutes_daily(minute_zones: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per person, day and zone: minutes in the zone and their share of the day's minutes."""
    per_zone = (
        minute_zones.withColumn("dateDay", F.to_date("dateMinute").cast("timestamp_ntz"))
        .groupBy(*keys, "dateDay", "hrZone")
        .agg(F.count(F.lit(1)).alias("minutes"))
    )
    day = Window.partitionBy(*keys, "dateDay")
    return per_zone.withColumn("share", F.col("minutes") / F.sum("minutes").over(day))


def hourly_profile(heartrate: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per person, weekday (Sunday 1) and hour: samples, mean and maximum heart rate."""
    return (
        heartrate.withColumns({"day": F.dayofweek("timestamp"), "hour": F.hour("timestamp")})
        .groupBy(*keys, "day", "hour")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("value").alias("avg_bpm"),
            F.max("value").alias("max_bpm"),
        )
        .withColumn("dayOfWeek", F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day")))
        .select(*keys, "day", "dayOfWeek", "hour", "samples", "avg_bpm", "max_bpm")
    )


def resting_weekly(daily_hr: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per person and ISO week of the day: days, lowest and mean daily minimum heart rate."""
    return (
        with_iso_week(daily_hr, "dateDay")
        .groupBy(*keys, "iso_year", "iso_week")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("restingBpm").alias("min_resting"),
            F.avg("restingBpm").alias("avg_resting"),
        )
    )


def latest_reading(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per person: time and value of the latest reading (ties to the larger value), count, best.

    The latest reading is the maximum of a (timestamp, value) struct, an ordinary aggregate.
    """
    out = df.groupBy(*keys).agg(
        F.max(F.struct("timestamp", "value")).alias("latest"),
        F.count(F.lit(1)).alias("readings"),
        F.max("value").alias("best_value"),
    )
    return out.select(*keys, "latest.timestamp", "latest.value", "readings", "best_value")


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition in ``order``, numbered 1 to k without gaps."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_peak_minutes(minute_zones: DataFrame, k: int = 10, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per person, the ``k`` minutes with the highest peak heart rate, later minutes first on ties."""
    ranked = top_k(minute_zones, keys, [F.col("maxBpm").desc(), F.col("dateMinute").desc()], k)
    return ranked.select(*keys, "rank", "dateMinute", "maxBpm", "avgBpm", "hrZone")


def weekly_step_leaderboard(steps: DataFrame, k: int = 10, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """For each ISO week, the ``k`` people with most steps, the smaller key first on ties."""
    weekly = with_iso_week(steps).groupBy(*keys, "iso_year", "iso_week").agg(F.sum("value").alias("steps"))
    ranked = top_k(weekly, ["iso_year", "iso_week"], [F.col("steps").desc(), *[F.col(c).asc() for c in keys]], k)
    return ranked.select("iso_year", "iso_week", "rank", *keys, "steps")


def calendar_rolling_mean(
    df: DataFrame,
    value: str = "value",
    half_width_days: int = 7,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Per person and day: the daily mean, and the mean of daily means within ``half_width_days``.

    The window is a range over the day number, so it spans calendar days, not rows.
    """
    daily = df.groupBy(*keys, "dateDay").agg(F.avg(value).alias("weight"))
    day_no = F.unix_date(F.to_date("dateDay"))
    w = Window.partitionBy(*keys).orderBy(day_no).rangeBetween(-half_width_days, half_width_days)
    return daily.select(
        *keys,
        "dateDay",
        "weight",
        F.avg("weight").over(w).alias("rolling_weight"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def audio_daily(rows: DataFrame, sources: dict[str, str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per person, day and sound source: samples, mean and maximum sound level.

    ``sources`` names the source label of each metric table in ``rows``.
    """
    label = F.element_at(F.create_map(*[F.lit(x) for kv in sources.items() for x in kv]), F.col("table_name"))
    return (
        rows.where(F.col("table_name").isin(list(sources)))
        .withColumn("source", label)
        .groupBy(*keys, "dateDay", "source")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("value").alias("mean_db"),
            F.max("value").alias("max_db"),
        )
    )


def weekly_mean_change(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per person and ISO week: samples, mean value and its change from the previous week with data."""
    weekly = with_iso_week(df).groupBy(*keys, "iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("value").alias("mean_ms")
    )
    w = Window.partitionBy(*keys).orderBy("iso_year", "iso_week")
    return weekly.withColumn("change_ms", F.col("mean_ms") - F.lag("mean_ms").over(w))


def energy_balance(rows: DataFrame, active: str, basal: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per person and day: active, basal and total energy; a missing side is NULL, 0 in the total."""

    def side(table: str) -> Column:
        return F.sum(F.when(F.col("table_name") == table, F.col("value")))

    out = (
        rows.where(F.col("table_name").isin(active, basal))
        .groupBy(*keys, "dateDay")
        .agg(side(active).alias("active_kcal"), side(basal).alias("basal_kcal"))
    )
    return out.withColumn(
        "total_kcal", F.coalesce(F.col("active_kcal"), F.lit(0.0)) + F.coalesce(F.col("basal_kcal"), F.lit(0.0))
    )


def source_agreement(samples: DataFrame) -> DataFrame:
    """Per person and pair of sources: how their mean heart rates compare in minutes that both recorded.

    ``samples`` has ``subject_id``, ``sourceName``, ``dateMinute`` and ``value``. Every common minute weighs
    the same. Readings of one minute meet by person and minute, where there are as many as the person's devices.
    """
    readings = samples.groupBy("subject_id", "dateMinute", "sourceName").agg(F.avg("value").alias("bpm"))
    first, second = (
        readings.select("subject_id", "dateMinute", F.col("sourceName").alias(f"source_{s}"), F.col("bpm").alias(s))
        for s in ("a", "b")
    )
    pairs = first.join(second, ["subject_id", "dateMinute"]).where("source_a < source_b")
    return pairs.groupBy("subject_id", "source_a", "source_b").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.avg("a").alias("mean_a"),
        F.avg("b").alias("mean_b"),
        F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_difference"),
    )
