"""Models over daily habits: clustering people and predicting cardio fitness.

Features are built with Spark joins and aggregations. Clustering uses MLlib's distributed
k-means. The regression accumulates the normal equations (a 4 x 4 matrix and a 4-vector) in
one aggregation, so only those sums reach the driver, and the residuals are a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.metrics import DEFAULT_KEYS
from pulseframe.operators.stats import daily_sum

HABIT_FEATURES = ("mean_daily_bpm", "mean_daily_steps", "mean_daily_kcal")
REGRESSION_TERMS = ("intercept", "resting", "steps", "kcal")


def subject_habits(
    daily_hr: DataFrame, steps: DataFrame, active: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Per person with all three: mean daily heart rate, mean daily steps and mean daily kcal.

    People whose means are not finite numbers (a NaN or infinite value was recorded) are left
    out, as distances to them mean nothing.
    """
    hr = daily_hr.groupBy(*keys).agg(F.avg("avgBpm").alias("mean_daily_bpm"))
    st = daily_sum(steps, "s", keys).groupBy(*keys).agg(F.avg("s").alias("mean_daily_steps"))
    kc = daily_sum(active, "k", keys).groupBy(*keys).agg(F.avg("k").alias("mean_daily_kcal"))
    habits = hr.join(st, list(keys)).join(kc, list(keys))
    finite = None
    for c in HABIT_FEATURES:
        ok = ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))
        finite = ok if finite is None else finite & ok
    return habits.where(finite)


def kmeans_clusters(
    habits: DataFrame, k: int = 3, max_iter: int = 100, seed: int = 7, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Clusters people by standardised habits; iterates until the centres stop moving.

    If people have no more than ``k`` different habits, each of these is a cluster. Returns the
    keys, the cluster number and the habit features. Habits are computed once and kept for all passes
    over them: they have a row for each person only, but come from all samples.
    """
    habits = habits.localCheckpoint()
    different = habits.select(*HABIT_FEATURES).distinct().limit(k + 1).collect()
    if len(different) <= k:
        number = F.lit(0)
        for i, point in enumerate(sorted(different)):
            same = [F.col(c) == F.lit(point[c]) for c in HABIT_FEATURES]
            number = F.when(same[0] & same[1] & same[2], i).otherwise(number)
        return habits.select(*keys, number.alias("cluster"), *HABIT_FEATURES)
    spread = habits.agg(*(f(c) for c in HABIT_FEATURES for f in (F.avg, F.stddev_samp))).first()
    scaled = habits.withColumns(
        {
            f"scaled_{c}": (F.col(c) - spread[2 * i]) / (spread[2 * i + 1] or 1.0)  # 0 if all are alike
            for i, c in enumerate(HABIT_FEATURES)
        }
    )
    scaled = VectorAssembler(inputCols=[f"scaled_{c}" for c in HABIT_FEATURES], outputCol="features").transform(scaled)
    model = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, featuresCol="features").fit(
        scaled
    )
    return model.transform(scaled).select(*keys, F.col("prediction").alias("cluster"), *HABIT_FEATURES)


def fitness_examples(
    vo2: DataFrame,
    daily_hr: DataFrame,
    steps: DataFrame,
    active: DataFrame,
    lookback_days: int = 7,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """One row per VO2 max reading with the means of the week before it.

    The features depend only on the person and the reading's day, so they are computed once
    per distinct (person, reading day): that day is spread over the ``lookback_days`` days
    before it and equi-joined to the daily tables on (person, day), never pairing a reading
    with more than a week of days. Every reading row, repeats included, then takes its day's
    features. A feature with no data, or one that is not a finite number because a NaN was
    recorded, skips the reading.
    """
    readings = vo2.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        *keys, F.col("value").alias("label"), F.to_date("dateDay").alias("d0")
    )
    window_days = readings.select(*keys, "d0").distinct().select(
        *keys, "d0", F.explode(F.sequence(F.date_sub("d0", lookback_days), F.date_sub("d0", 1))).alias("d")
    )
    hr = daily_hr.select(*keys, F.to_date("dateDay").alias("d"), "restingBpm")
    st = daily_sum(steps, "s", keys).select(*keys, F.to_date("dateDay").alias("d"), "s")
    kc = daily_sum(active, "k", keys).select(*keys, F.to_date("dateDay").alias("d"), "k")
    joined = window_days.join(hr, [*keys, "d"], "left").join(st, [*keys, "d"], "left").join(kc, [*keys, "d"], "left")
    feats = joined.groupBy(*keys, "d0").agg(
        F.avg("restingBpm").alias("resting"), F.avg("s").alias("steps"), F.avg("k").alias("kcal")
    )
    for c in ("resting", "steps", "kcal"):
        feats = feats.where(F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf")))
    return readings.join(feats, [*keys, "d0"]).select(*keys, "d0", "label", "resting", "steps", "kcal")


def least_squares(examples: DataFrame, features: Sequence[str] = ("resting", "steps", "kcal")) -> list[tuple[str, float]]:
    """Ordinary least squares of ``label`` on an intercept and ``features``.

    Returns (term, value) pairs: one coefficient per term, then ``rmse`` and ``examples``.
    When the normal matrix is singular the fit is not unique; the minimum-norm solution is
    returned.
    """
    examples = examples.persist()
    cols = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    y = F.col("label").cast("double")
    sums = [F.sum(a * b) for i, a in enumerate(cols) for b in cols[i:]] + [F.sum(a * y) for a in cols]
    row = examples.agg(F.count(F.lit(1)).alias("n"), *sums).collect()[0]
    n = int(row[0])
    p = len(cols)
    if n == 0:
        examples.unpersist()
        return [*((t, float("nan")) for t in REGRESSION_TERMS), ("rmse", float("nan")), ("examples", 0.0)]
    xtx = np.zeros((p, p))
    pos = 1
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[pos]
            pos += 1
    xty = np.array([row[pos + i] for i in range(p)], dtype=float)
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    fitted = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], features):
        fitted = fitted + F.lit(float(b)) * F.col(f).cast("double")
    sse = examples.agg(F.sum(F.pow(y - fitted, 2))).collect()[0][0]
    examples.unpersist()
    rmse = float(np.sqrt(sse / n))
    terms = ["intercept", *features]
    return [*zip(terms, (float(b) for b in beta)), ("rmse", rmse), ("examples", float(n))]
