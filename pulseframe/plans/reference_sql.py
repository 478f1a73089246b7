"""Reference SQL for DuckDB that states what several jobs return.

Each ``sql/<job>.sql`` file reads the input tables as views named after them. Files that need
the typed metric rows start with ``WITH {metric_rows}``, which is filled in from
``sql/_metric_rows.sql``. These queries are tests of the Spark jobs, not part of them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "pulseframe.plans"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql(job: str) -> str:
    """The SQL of one job, ready to run."""
    text = _read(f"{job}.sql")
    if "{metric_rows}" in text:
        fragment = "\n".join(
            line for line in _read("_metric_rows.sql").splitlines() if not line.lstrip().startswith("--")
        )
        text = text.replace("{metric_rows}", fragment)
    return text


def all_reference_sql() -> dict[str, str]:
    """Every job that has reference SQL, by name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_PACKAGE).joinpath("sql").iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: reference_sql(n) for n in names}
