"""Formatting tool calls of conversations: linking, ordering, validation and canonical JSON.

Calls and results of one conversation are joined by call id; other conversations may use the same ids. A
call may name another one of its conversation in ``after`` whose result it uses.
The order puts every call behind the one it uses, and otherwise keeps the order of turns: its keys are the
latest turn along the chain of used calls and the length of that chain. Chains are followed by doubling
steps, so one of n calls takes about log2(n) joins; no conversation is ever gathered in one task.

Each row has a ``status``: ``ok``, ``no_result``, ``no_call`` (a result without a call), ``unknown_tool``,
``invalid_arguments`` or ``cycle``. Invalid are arguments that are no JSON, have numbers or halves of
characters that JSON in UTF-8 can't hold, are nested too deeply to read, or break the tool's schema. All but the last
are kept as the text they came as. A missing ``after`` counts as none. Null ids, also of conversations, match nothing. If an id is repeated, each of its calls is linked with each of its results.

Turns that are neither a call nor a result are plain messages: rows of status ``message`` that stand at
their own turn. A null role or text is null in the JSON; a null turn has no place in the order.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.shared import Intermediates

KINDS = {
    "object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None),
}


def fits(value, schema: dict) -> bool:
    """Whether a value obeys a JSON schema of types, enumerations, properties and items."""
    kind = schema.get("type")
    if kind and (not isinstance(value, KINDS[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        return (
            all(name in value for name in schema.get("required", []))
            and (schema.get("additionalProperties", True) or all(name in known for name in value))
            and all(fits(value[name], known[name]) for name in value if name in known)
        )
    return not isinstance(value, list) or all(fits(item, schema.get("items", {})) for item in value)


def canonical(value) -> str:
    """JSON with sorted names and no white space; a ValueError where UTF-8 JSON can't hold the value."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def call_order(calls: DataFrame) -> DataFrame:
    """Per conversation and call: ``latest_turn`` and ``depth`` to order by, null for calls in or behind a cycle."""
    tables = Intermediates(calls.sparkSession, "call-order")
    known = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy("conv_id", "call_id")
    known = known.agg(F.max("turn").alias("latest"), F.min("after").alias("after"))
    used = known.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("exists"))
    steps = known.join(used, ["conv_id", "after"], "left")
    steps = steps.selectExpr("conv_id", "call_id", "latest", "1 AS depth", "IF(exists = 1, after, NULL) AS next")
    steps = tables.table(steps, "steps-0")
    n_open, turn, most = steps.where("next IS NOT NULL").count(), 0, steps.count().bit_length() + 1
    while n_open and turn < most:
        turn += 1
        ahead = steps.select("conv_id", F.col("call_id").alias("next"), *(F.col(c).alias(f"next_{c}") for c in ("latest", "depth", "next")))
        done = steps.where("next IS NULL")
        moved = steps.where("next IS NOT NULL").join(ahead, ["conv_id", "next"])
        latest, depth = "greatest(latest, next_latest) AS latest", "depth + next_depth AS depth"
        moved = moved.selectExpr("conv_id", "call_id", latest, depth, "next_next AS next")
        steps = tables.table(done.union(moved), f"steps-{turn}")
        n_open = steps.where("next IS NOT NULL").count()
    ordered = (f"IF(next IS NULL, {c}, NULL) AS {name}" for c, name in (("latest", "latest_turn"), ("depth", "depth")))
    return steps.selectExpr("conv_id", "call_id", *ordered)


def format_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and per result without a call.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``after``;
    ``results`` has ``conv_id``, ``call_id`` and ``content``; ``schemas`` has the JSON schema of each tool's arguments.
    Order the rows of a conversation by ``latest_turn``, ``depth`` and ``call_id``.
    """

    @F.pandas_udf("status string, json string")
    def write(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in rows.itertuples(index=False):
            turn = {"call": {"id": row.call_id, "name": row.name, "arguments": row.arguments}, "result": row.content}
            status, text = "invalid_arguments", canonical(turn)
            try:
                arguments = turn["call"]["arguments"] = json.loads(row.arguments or "")
                text = canonical(turn)
                if row.name not in schemas:
                    status = "unknown_tool"
                elif fits(arguments, schemas[row.name]):
                    status = "ok"
            except (ValueError, RecursionError):
                pass  # the text stays as it came
            out.append((status, text))
        return pd.DataFrame(out, columns=["status", "json"])

    keys = ["conv_id", "call_id"]
    ordered = calls.join(call_order(calls), keys, "left").withColumn("called", F.lit(True))
    linked = ordered.join(results.select(*keys, "content", F.lit(True).alias("answered")), keys, "full")
    written = linked.withColumn("written", write(F.struct("call_id", "name", "arguments", "content")))
    status = (
        F.when(F.col("called").isNull(), "no_call")
        .when(F.col("depth").isNull() & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull(), "cycle")
        .when((F.col("written.status") == "ok") & F.col("answered").isNull(), "no_result")
        .otherwise(F.col("written.status"))
    )
    return written.select("conv_id", "latest_turn", "depth", "call_id", "name", status.alias("status"), "written.json")


def format_messages(messages: DataFrame) -> DataFrame:
    """One row per plain message, with the columns of ``format_calls``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``content``.
    """

    @F.pandas_udf("string")
    def write(rows: pd.DataFrame) -> pd.Series:
        messages = zip(rows["role"], rows["content"])
        return pd.Series([canonical({"message": {"role": r, "content": c}}) for r, c in messages], dtype=object)

    nothing = F.lit(None).cast("string")
    return messages.select(
        "conv_id",
        F.col("turn").alias("latest_turn"),
        F.lit(0).alias("depth"),
        nothing.alias("call_id"),
        nothing.alias("name"),
        F.lit("message").alias("status"),
        write(F.struct("role", "content")).alias("json"),
    )
