"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.shared import Intermediates


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, tables: Intermediates) -> DataFrame:
    """The smallest node that each linked ``node`` can reach, as ``component``.

    ``links`` has nodes ``u`` and ``v``. Each round points every node's larger neighbours, then its
    smaller ones, at the smallest of them, until all links lead straight to a component's smallest
    node. That takes a few rounds even for long chains. Minima are combined before the shuffle and
    written, so that a node with very many links is spread over tasks where it is joined.
    """
    links = tables.table(links.where("u <> v").select("u", "v").distinct(), "links-0")
    before, step = _state(links), 0
    while before[0]:
        step += 1
        both = links.union(links.select("v", "u")).toDF("u", "v")
        lowest = tables.table(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), f"lowest-{step}")
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = tables.table(larger.distinct(), f"larger-{step}")

        lowest = tables.table(larger.groupBy("u").agg(F.min("v").alias("low")), f"lowest-small-{step}")
        smaller = larger.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = smaller.union(lowest.select("u", "low")).toDF("u", "v").distinct()
        links = tables.table(links, f"links-{step}")
        after = _state(links)
        for name in (f"links-{step - 1}", f"lowest-{step}", f"larger-{step}", f"lowest-small-{step}"):
            tables.drop(name)
        if after == before:
            break
        before = after
    ends = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ends.union(links.select("v", "v")).distinct()
