"""Data-quality rules: named SQL predicates with drop, report or fail actions.

A row passes a rule only when the predicate is true; false and NULL are both violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ExpectationFailed(RuntimeError):
    """Raised when a rule in fail mode has violations."""

    def __init__(self, message: str, failures: dict[str, int]):
        super().__init__(message)
        self.failures = failures


def passes(rule: str | Column) -> Column:
    """True only where the predicate is true."""
    c = F.expr(rule) if isinstance(rule, str) else rule
    return F.coalesce(c, F.lit(False))


def expect_all_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keeps the rows that satisfy every rule."""
    if not rules:
        return df
    cond = None
    for rule in rules.values():
        cond = passes(rule) if cond is None else cond & passes(rule)
    return df.where(cond)


def expect_or_drop(df: DataFrame, name: str, rule: str) -> DataFrame:
    """Keeps the rows that satisfy one rule."""
    return expect_all_or_drop(df, {name: rule})


def failed_rule_names(rules: Sequence[tuple[str, str]]) -> Column:
    """Names of the rules a row breaks, sorted by code point; empty when it breaks none."""
    ordered = sorted(rules, key=lambda kv: kv[0])
    if not ordered:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~passes(rule), F.lit(name)) for name, rule in ordered]))


def expectation_metrics(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Counts rows failing each rule, keeping every row; one aggregate pass.

    Returns (rule, total, failed, failed_pct), with failed_pct NULL when there are no rows.
    """
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(~passes(rules[n])).alias(f"f{i}") for i, n in enumerate(names)
    ]
    counts = df.agg(*aggs)
    stacked = counts.select(
        "total",
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("rule"), F.col(f"f{i}").alias("failed")) for i, n in enumerate(names)]
            )
        ),
    )
    return stacked.select(
        "rule",
        "total",
        "failed",
        F.when(F.col("total") > 0, F.col("failed") * 100.0 / F.col("total")).alias("failed_pct"),
    )


def expect_or_fail(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Returns ``df`` unchanged if no row violates a rule, else raises :class:`ExpectationFailed`.

    The check is one aggregate pass before anything is published.
    """
    if not rules:
        return df
    report = {r["rule"]: r["failed"] for r in expectation_metrics(df, rules).collect()}
    bad = {k: v for k, v in report.items() if v}
    if bad:
        raise ExpectationFailed(f"rules failed: {bad}", bad)
    return df


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drops a row if any listed column is NULL or NaN."""
    return df.na.drop(subset=list(subset))
