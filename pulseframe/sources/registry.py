"""The metric registry: one row per metric table to build from the raw records.

Each row names the output table, the raw ``type`` it selects, an ordered column list (stored
as a list literal in either quote style) and a JSON object of rules, rule name to SQL
predicate over the output columns. The registry is configuration of fixed, small size: it is
decoded with Spark expressions, collected to the driver once, and validated before anything is
written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Columns a metric table may list, with their types, in the standard layout's order.
METRIC_COLUMN_TYPES = {
    "timestamp": T.TimestampNTZType(),
    "value": T.DoubleType(),
    "unit": T.StringType(),
    "dateMinute": T.TimestampNTZType(),
    "dateHour": T.TimestampNTZType(),
    "dateDay": T.TimestampNTZType(),
    "week": T.IntegerType(),
    "day": T.IntegerType(),
    "dayOfWeek": T.StringType(),
    "hourOfDay": T.StringType(),
    "type": T.StringType(),
    "device": T.StringType(),
}
STANDARD_COLUMNS = tuple(METRIC_COLUMN_TYPES)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("expectations", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class RegistryError(ValueError):
    """A registry definition that would build a wrong table."""


@dataclass(frozen=True)
class MetricSpec:
    """One decoded registry row."""

    table_name: str
    source_name: str
    columns: tuple[str, ...]
    rules: dict[str, str] = field(default_factory=dict)
    comment: str | None = None

    @property
    def rule_items(self) -> list[tuple[str, str]]:
        return list(self.rules.items())


def parse_column_list(text) -> "F.Column":
    """A list literal such as ``['a', "b" ,]`` to an array of trimmed names.

    Either quote style is accepted and a trailing comma is removed. Text that does not parse
    gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    no_trailing_comma = F.regexp_replace(c, r",\s*\]\s*$", "]")
    parsed = F.from_json(no_trailing_comma, T.ArrayType(T.StringType()), {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"})
    return F.transform(parsed, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def parse_rule_map(text) -> "F.Column":
    """A JSON object of rule name to predicate text as a map; NULL if it does not parse."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, T.MapType(T.StringType(), T.StringType()))


def decode_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with ``columns`` as an array and ``rules`` as a map, not yet validated."""
    return registry.select(
        "table_name",
        "source_name",
        parse_column_list("columns").alias("columns"),
        parse_rule_map("expectations").alias("rules"),
        F.col("comments"),
        F.col("columns").alias("columns_text"),
        F.col("expectations").alias("rules_text"),
    )


def read_registry(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Registry rows from Parquet, JSON lines or a catalog table name."""
    if fmt == "table":
        return spark.table(path)
    if fmt == "json" or path.endswith(".json"):
        return spark.read.schema(REGISTRY_SCHEMA).json(path)
    return spark.read.parquet(path)


def _check_rules(spark: SparkSession, columns: tuple[str, ...], rules: list[str]) -> None:
    """Fails unless every rule is a predicate over the columns. One analysis covers all of them."""
    probe = spark.range(0).select(*(F.lit(None).cast(METRIC_COLUMN_TYPES[c]).alias(c) for c in columns))
    try:
        found = probe.select(*(F.expr(rule).alias(f"r{i}") for i, rule in enumerate(rules))).schema
    except Exception:  # checking them one by one names the faulty rule
        found = []
    if len(found) != len(rules) or not all(isinstance(f.dataType, (T.BooleanType, T.NullType)) for f in found):
        for rule in rules:
            _check_rule(probe, columns, rule)


def _check_rule(probe: DataFrame, spec_columns: tuple[str, ...], rule: str) -> None:
    try:
        field_type = probe.select(F.expr(rule).alias("r")).schema["r"].dataType
    except AnalysisException as exc:
        raise RegistryError(f"rule {rule!r} does not resolve against columns {list(spec_columns)}: {exc}") from exc
    except Exception as exc:
        raise RegistryError(f"rule {rule!r} is not a valid predicate: {exc}") from exc
    if not isinstance(field_type, (T.BooleanType, T.NullType)):
        raise RegistryError(f"rule {rule!r} is not a predicate (type {field_type.simpleString()})")


def validate_registry(spark: SparkSession, decoded: DataFrame) -> list[MetricSpec]:
    """Collects the decoded registry once and checks every row.

    Fails with :class:`RegistryError` if two rows share a source, two table names differ only
    by case, a list or rule map does not parse, a column is unknown, or a rule uses a column
    its table does not list.
    """
    rows = decoded.collect()
    specs: list[MetricSpec] = []
    seen_sources: dict[str, str] = {}
    seen_tables: dict[str, str] = {}
    rules_by_columns: dict[tuple[str, ...], list[str]] = {}
    for r in rows:
        name, source = r["table_name"], r["source_name"]
        if name is None or source is None:
            raise RegistryError(f"registry row without table or source name: {r.asDict()}")
        if source in seen_sources:
            raise RegistryError(f"source {source!r} is declared by {seen_sources[source]!r} and {name!r}")
        if name.lower() in seen_tables:
            raise RegistryError(f"table names {seen_tables[name.lower()]!r} and {name!r} differ only by case")
        seen_sources[source] = name
        seen_tables[name.lower()] = name
        columns = r["columns"]
        if columns is None or any(c is None for c in columns) or len(columns) == 0:
            raise RegistryError(f"column list of {name!r} does not parse: {r['columns_text']!r}")
        unknown = [c for c in columns if c not in METRIC_COLUMN_TYPES]
        if unknown:
            raise RegistryError(f"table {name!r} lists unknown columns {unknown}")
        if len(set(columns)) != len(columns):
            raise RegistryError(f"table {name!r} lists a column twice: {list(columns)}")
        rules = r["rules"]
        if rules is None:
            raise RegistryError(f"rule map of {name!r} does not parse: {r['rules_text']!r}")
        for rule in rules.values():
            if rule is None:
                raise RegistryError(f"table {name!r} has a rule without a predicate")
            rules_by_columns.setdefault(tuple(columns), []).append(rule)
        specs.append(MetricSpec(name, source, tuple(columns), dict(rules), r["comments"]))
    for columns, rules in rules_by_columns.items():
        _check_rules(spark, columns, rules)
    return specs


def check_catalog_names(specs: Sequence[MetricSpec]) -> None:
    """Fails if a table cannot be published under its name, since a catalog takes plain identifiers only."""
    odd = [s.table_name for s in specs if not _IDENTIFIER.match(s.table_name)]
    if odd:
        raise RegistryError(f"table names {odd} are not plain identifiers and cannot be published")


def load_registry(spark: SparkSession, registry: DataFrame) -> tuple[DataFrame, list[MetricSpec]]:
    """Decodes and validates the registry.

    Returns the decoded registry as a DataFrame (table_name, source_name, columns, rules,
    comments) and the same rows as :class:`MetricSpec` objects for planning.
    """
    decoded = decode_registry(registry)
    specs = validate_registry(spark, decoded)
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("source_name", T.StringType()),
            T.StructField("columns", T.ArrayType(T.StringType())),
            T.StructField("rules", T.MapType(T.StringType(), T.StringType())),
            T.StructField("comments", T.StringType()),
        ]
    )
    # The validated rows are already on the driver; build the result from them so the
    # registry source is read exactly once.
    data = [(s.table_name, s.source_name, list(s.columns), dict(s.rules), s.comment) for s in specs]
    return spark.createDataFrame(data, schema), specs


def find_tables_by_name(registry: DataFrame, text: str = "EnergyBurned") -> DataFrame:
    """Registry table names containing ``text``, case-sensitively."""
    return registry.where(F.col("table_name").contains(text)).select("table_name")


def spec_for_table(specs: list[MetricSpec], table_name: str) -> MetricSpec:
    for s in specs:
        if s.table_name == table_name:
            return s
    raise RegistryError(f"no registry row builds table {table_name!r}")
