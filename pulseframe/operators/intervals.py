"""Operators on records that last for a time: samples within workouts, and steps counted once.

Times are instants in whole seconds. No operator pairs all intervals of a person with each other or with
all samples: they meet in buckets of time, or at the borders within one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.time import DEFAULT_ZONE, seconds_between, utc_instant
from pulseframe.functions.values import numeric_value
from pulseframe.operators.records import RECORD_IDENTITY, sleep_pieces

STEPS_TYPE = "HKQuantityTypeIdentifierStepCount"

# Buckets are an hour long, and from each level to the next this many times longer.
BUCKET_SECONDS = 3600
BUCKET_RATIO = 32
BUCKET_LEVELS = 6


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def instant(text: str) -> Column:
    """Export date text as seconds since 1970, UTC."""
    return seconds_between(_epoch(), utc_instant(text))


def _width(level: Column) -> Column:
    return F.lit(BUCKET_SECONDS) * F.pow(F.lit(BUCKET_RATIO), level).cast("bigint")


def samples_within(intervals: DataFrame, samples: DataFrame, keys: list[str]) -> DataFrame:
    """Each interval with every sample of the same ``keys`` that lies in it, both ends included.

    ``intervals`` has ``start`` and ``end``, ``samples`` has ``at`` and ``value``. An interval is listed in
    buckets that suit its length, some thirty at most, and a sample in one bucket of each level.
    An interval without samples has one row with ``at`` and ``value`` NULL.
    """
    length = F.greatest(F.col("end") - F.col("start"), F.lit(1))
    level = F.ceil(F.log(float(BUCKET_RATIO), length / BUCKET_SECONDS))
    level = F.least(F.greatest(level, F.lit(0)), F.lit(BUCKET_LEVELS - 1)).cast("int")
    listed = intervals.withColumn("level", level)
    levels = [r[0] for r in listed.select("level").distinct().collect()]
    first, last = (F.floor(F.col(c) / _width(F.col("level"))) for c in ("start", "end"))
    listed = listed.withColumn("bucket", F.explode(F.sequence(first, last)))
    placed = samples.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    placed = placed.withColumn("bucket", F.floor(F.col("at") / _width(F.col("level"))))
    met = listed.join(placed, [*keys, "level", "bucket"]).where("at BETWEEN start AND end")
    met = met.select(*intervals.columns, "at", "value")
    return met.unionByName(intervals, allowMissingColumns=True)


def heart_rate_asleep(raw: DataFrame, samples: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per person and night: number, minimum and mean of the heart-rate samples taken while asleep.

    ``samples`` has ``subject_id``, ``at`` and ``value``. A sample counts once per night, at the start of a
    sleep interval but not at its end.
    """
    asleep = sleep_pieces(raw, zone).where("kind = 'asleep' AND new_from < e")
    start, end = seconds_between(_epoch(), "new_from"), seconds_between(_epoch(), "e")
    asleep = asleep.select("subject_id", "night", start.alias("start"), (end - 1).alias("end"))
    met = samples_within(asleep, samples, ["subject_id"]).where("at IS NOT NULL")
    return met.groupBy("subject_id", "night").agg(
        F.count("at").alias("samples"), F.min("value").alias("lowest_bpm"), F.avg("value").alias("mean_bpm")
    )


def counted_steps(raw: DataFrame) -> DataFrame:
    """Distinct step records with readable times and a finite count: subject_id, source, start, end, steps."""
    steps = raw.where(F.col("type") == STEPS_TYPE).select(*RECORD_IDENTITY).distinct()
    steps = steps.select(
        "subject_id",
        F.col("sourceName").alias("source"),
        instant("startDate").alias("start"),
        instant("endDate").alias("end"),
        numeric_value("value").alias("steps"),
    )
    return steps.where("start IS NOT NULL AND end IS NOT NULL AND steps >= 0 AND steps < double('infinity')")


def steps_counted_once(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per person and local day: ``steps`` with overlapping sources counted once, and ``all_steps``.

    A record spreads its steps evenly over its time. At any instant only the source with the highest pace
    counts. Within a day, the borders of all records cut time into pieces of constant pace, and each source's
    pace is the running sum of what starts and ends at them. Work grows with a person's borders in a
    day times that day's sources, never with pairs of records.
    """

    def moment(seconds: str) -> Column:
        return _epoch() + F.make_dt_interval(secs=F.col(seconds))

    def local_day(seconds: str) -> Column:
        return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), moment(seconds)))

    def day_start(day: Column) -> Column:
        return seconds_between(_epoch(), F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz")))

    records = counted_steps(raw).withColumn("lasts", F.col("end") > F.col("start"))
    at_once = records.where("NOT lasts").select("subject_id", local_day("start").alias("day"), "steps")
    at_once = at_once.groupBy("subject_id", "day").agg(F.sum("steps").alias("steps"))

    paced = records.where("lasts").withColumn("pace", F.col("steps") / (F.col("end") - F.col("start")))
    paced = paced.withColumn("day", F.explode(F.sequence(local_day("start"), local_day("end"))))
    parts = paced.select(
        "subject_id",
        "source",
        "day",
        "pace",
        F.greatest("start", day_start(F.col("day"))).alias("start"),
        F.least("end", day_start(F.date_add("day", 1))).alias("end"),
    ).where("end > start")

    changes = F.explode(F.array(F.struct(F.col("start").alias("at"), F.col("pace").alias("change")),
                                F.struct(F.col("end").alias("at"), (-F.col("pace")).alias("change"))))
    changed = parts.select("subject_id", "day", "source", changes.alias("c"))
    changed = changed.groupBy("subject_id", "day", "source", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    sources = changed.select("subject_id", "day", "source").distinct()
    borders = changed.select("subject_id", "day", "at").distinct()
    following = F.lead("at").over(Window.partitionBy("subject_id", "day").orderBy("at"))
    borders = borders.withColumn("lasting", following - F.col("at"))
    grid = borders.join(sources, ["subject_id", "day"]).join(changed, ["subject_id", "day", "source", "at"], "left")
    so_far = Window.partitionBy("subject_id", "day", "source").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("pace", F.sum(F.coalesce("change", F.lit(0.0))).over(so_far))
    fastest = grid.groupBy("subject_id", "day", "at").agg((F.max("pace") * F.first("lasting")).alias("steps"))
    once = fastest.groupBy("subject_id", "day").agg(F.greatest(F.sum("steps"), F.lit(0.0)).alias("steps"))
    every = parts.groupBy("subject_id", "day").agg(F.sum(F.expr("pace * (end - start)")).alias("all_steps"))

    sums = once.join(every, ["subject_id", "day"]).select("subject_id", "day", F.least("steps", "all_steps").alias("steps"), "all_steps")
    sums = sums.union(at_once.select("subject_id", "day", "steps", "steps"))
    return sums.groupBy("subject_id", "day").agg(F.sum("steps").alias("steps"), F.sum("all_steps").alias("all_steps"))
