"""Publishing metric tables: fail mode, file counts, and what the registry may name."""

from __future__ import annotations

import os

import pytest

from pulseframe.plans import records
from pulseframe.plans.common import load_inputs
from tests.helpers import assert_same_rows, spark_rows


def test_history_is_merged_into_the_published_one(spark, sf001, odd_dir, tmp_path, monkeypatch):
    first = spark_rows(records.profile_history(spark, sf001, str(tmp_path)))
    merged = []
    merge = records.records.merge_profile_history
    monkeypatch.setattr(records.records, "merge_profile_history", lambda *a: merged.append(1) or merge(*a))
    assert_same_rows(spark_rows(records.profile_history(spark, sf001, str(tmp_path))), first)
    assert merged
    records.profile_history(spark, odd_dir, str(tmp_path))
    assert len(merged) == 1  # another folder's people are not mixed in
