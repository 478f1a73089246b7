"""Comparing Spark results with DuckDB reference SQL and with hand-made expectations."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("health_records", "exports", "export_files", "metric_registry")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, rel=1e-9, abs_tol=1e-9):
    """Equal as multisets of rows; floats compared with a tolerance, NaN equal to NaN."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel, abs_tol), f"row {x} != expected {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare_with_sql(spark_df, tables_dir: str, sql: str, rel=1e-9, abs_tol=1e-9):
    expected = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(spark_rows(spark_df), expected, rel, abs_tol)
