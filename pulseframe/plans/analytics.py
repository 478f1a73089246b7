"""Reports over the metric tables: weekly activity, heart-rate profiles, trends and leaderboards.

Each job computes its metric rows from the raw records in one scan (several metric tables in a
report share that scan) and returns the report as a DataFrame for the caller to write or show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseframe.operators import activity, rollups
from pulseframe.operators.metrics import DEFAULT_KEYS
from pulseframe.plans import common
from pulseframe.plans.common import load_inputs


def weekly_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and ISO week: steps, exercise minutes, active energy and active days."""
    inp = load_inputs(spark, tables_dir)
    rows = inp.metrics(common.STEPS, common.EXERCISE, common.ACTIVE_ENERGY)
    return activity.weekly_activity(rows, common.STEPS, common.EXERCISE, common.ACTIVE_ENERGY, DEFAULT_KEYS)


def heart_rate_zone_minutes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, day and training zone: minutes in the zone and their share of the day."""
    inp = load_inputs(spark, tables_dir)
    minutes = rollups.minute_heart_rate_zones(inp.metric(common.HEART_RATE), DEFAULT_KEYS)
    return activity.zone_minutes_daily(minutes, DEFAULT_KEYS)


def hourly_heart_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, weekday and hour: heart-rate samples, mean and maximum."""
    inp = load_inputs(spark, tables_dir)
    return activity.hourly_profile(inp.metric(common.HEART_RATE), DEFAULT_KEYS)


def resting_heart_rate_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and ISO week: days, lowest and mean daily minimum heart rate."""
    inp = load_inputs(spark, tables_dir)
    daily = rollups.daily_heart_rate(inp.metric(common.HEART_RATE), DEFAULT_KEYS)
    return activity.resting_weekly(daily, DEFAULT_KEYS)


def latest_vo2max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: the latest VO2 max reading, the number of readings and the best one."""
    inp = load_inputs(spark, tables_dir)
    return activity.latest_reading(inp.metric(common.VO2_MAX), DEFAULT_KEYS)


def top_peak_minutes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per person, the ``k`` minutes with the highest peak heart rate."""
    inp = load_inputs(spark, tables_dir)
    minutes = rollups.minute_heart_rate_zones(inp.metric(common.HEART_RATE), DEFAULT_KEYS)
    return activity.top_peak_minutes(minutes, k, DEFAULT_KEYS)


def subject_step_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each ISO week, the ``k`` people with the most steps."""
    inp = load_inputs(spark, tables_dir)
    return activity.weekly_step_leaderboard(inp.metric(common.STEPS), k, DEFAULT_KEYS)


def calendar_rolling_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and weighing day: daily weight and its mean over 15 calendar days."""
    inp = load_inputs(spark, tables_dir)
    return activity.calendar_rolling_mean(inp.metric(common.BODY_MASS), "value", 7, DEFAULT_KEYS)


def audio_exposure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, day and sound source: samples, mean and maximum sound level."""
    inp = load_inputs(spark, tables_dir)
    rows = inp.metrics(common.ENV_AUDIO, common.HEADPHONE_AUDIO)
    return activity.audio_daily(rows, {common.ENV_AUDIO: "environment", common.HEADPHONE_AUDIO: "headphone"})


def hrv_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and ISO week: mean heart-rate variability and its change from the week before."""
    inp = load_inputs(spark, tables_dir)
    return activity.weekly_mean_change(inp.metric(common.HRV), DEFAULT_KEYS)


def energy_balance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and day: active, basal and total energy."""
    inp = load_inputs(spark, tables_dir)
    rows = inp.metrics(common.ACTIVE_ENERGY, common.BASAL_ENERGY)
    return activity.energy_balance(rows, common.ACTIVE_ENERGY, common.BASAL_ENERGY, DEFAULT_KEYS)
