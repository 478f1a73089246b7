"""Approximate, recursive and model jobs checked against brute force over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pulseframe.operators.records import merge_profile_history, profile_history
from pulseframe.plans.common import load_inputs
from pulseframe.sources.tables import read_table
from tests.helpers import assert_same_rows

SCALES = ["sf001", "sf01", "odd_dir"]


def _rank_ok(sorted_values, q, got) -> bool:
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def _sessions_brute(samples, active=100.0, gap=300, min_samples=5):
    out = []
    by_subject = defaultdict(list)
    for s, ts, v in samples:
        if v >= active:
            by_subject[s].append((ts, v))
    for s, rows in by_subject.items():
        rows.sort()
        run = [rows[0]]
        for prev, cur in zip(rows, rows[1:]):
            if (cur[0] - prev[0]).total_seconds() > gap:
                if len(run) >= min_samples:
                    out.append(run)
                run = []
            run.append(cur)
        if len(run) >= min_samples:
            out.append(run)
        for run in out:
            run.insert(0, s) if not isinstance(run[0], int) else None
    result = []
    for run in out:
        s, pts = run[0], run[1:]
        ts = [p[0] for p in pts]
        vs = [p[1] for p in pts]
        result.append((s, ts[0], ts[-1], len(pts), sum(vs) / len(vs), max(vs), int((ts[-1] - ts[0]).total_seconds())))
    return result


def test_profile_history_merge_equals_full_build(spark, sf01):
    exports = read_table(spark, sf01, "exports")
    landed = sorted(r[0] for r in exports.select("landed_at").collect())
    cut = landed[len(landed) // 2]
    early = exports.where(F.col("landed_at") <= F.lit(cut))
    late = exports.where(F.col("landed_at") > F.lit(cut))
    merged = merge_profile_history(profile_history(early), late)
    assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in profile_history(exports).collect()])


@pytest.mark.parametrize("scale", SCALES)
def test_approx_profile_agrees_with_exact_profile(spark, request, scale):
    from pulseframe.plans import records

    d = request.getfixturevalue(scale)
    exact = {r["column"]: r for r in records.profile_raw_table(spark, d).collect()}
    approx = {r["column"]: r for r in records.approx_profile_raw_table(spark, d).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert (a["rows"], a["nulls"], a["min_value"], a["max_value"]) == (e["rows"], e["nulls"], e["min_value"], e["max_value"])
        if e["distinct_values"] <= 100:
            assert a["distinct_values"] == e["distinct_values"], c
        else:
            assert abs(a["distinct_values"] - e["distinct_values"]) <= 0.1 * e["distinct_values"], c
