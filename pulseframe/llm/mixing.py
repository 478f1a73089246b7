"""Mixing sources to target weights, through a tree of budgets.

Documents belong to leaves of a tree, such as domain, language and source. A budget of tokens flows
down from the root. At each node it is divided among the children by weight; a child that cannot fill
its share, even when repeated for all allowed epochs, passes the rest to its siblings. Only what a whole
family cannot use goes to the family's own siblings, as the tokens of a whole subtree bound its share.

Each leaf spends its budget in epochs. An epoch is the leaf's documents in an order drawn from the seed;
the last one is a prefix that ends as close to the budget as whole documents allow. Only the place of that
end is computed per leaf, from sums over slices of the order, and each document compares its own random
number with it. So a leaf with a large share of all documents is never sorted in one task, and texts are
not shuffled.

What leaves miss, by spending too little or too much, is passed on from the bottom of the tree to its top:
in each family the leaf with room for it and the shortest documents takes it on and is cut anew, and what
that leaf still misses goes to the next family above. In the end about half a short document is missed.

Null level values are values of their own. Null and empty texts have no tokens and belong to each full
epoch. Children of weight zero get nothing. Documents that repeat an id share their place in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.shared import Intermediates, read_table

SLICES = 4096
LEVELS = {"domain": "IF(source <=> 'src0', 'crawl', 'curated')", "lang": "lang", "source": "source"}
WEIGHTS = {
    "domain": {"crawl": 0.3, "curated": 0.7},
    "lang": {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13},
}


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """The weight of a node among its siblings; 1 if none is given."""
    weight = F.lit(1.0)
    for value, given in weights.get(level, {}).items():
        weight = F.when(F.col(level) == f"={value}", F.lit(float(given))).otherwise(weight)
    return weight


def divide(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Divides each family's ``budget`` by ``weight``, no node getting more than its ``limit``.

    Nodes that their share would overfill come first in the order of limit per weight. The others
    share what is left: ``rate`` tokens for each unit of weight.
    """
    family = Window.partitionBy("budget", *parents)
    order = family.orderBy(F.col("limit") / F.col("weight"), F.col("limit"))
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = nodes.where("weight > 0").withColumn("rate", (F.col("budget") - before) / rest)
    open_rate = F.max(F.when(F.col("limit") > F.col("rate") * F.col("weight"), F.col("rate"))).over(family)
    share = F.least("limit", F.coalesce(open_rate * F.col("weight"), F.col("limit")))
    return rated.withColumn("budget", share).drop("rate")


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict, budget: float | None = None, epochs: int = 2
) -> DataFrame:
    """The ``budget`` of each leaf; ``leaves`` has the level columns and ``tokens``.

    Without a budget, the mixture has as many tokens as the corpus.
    """
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens")
    found = leaves.agg(total.cast("double").alias("budget"))
    parents: list[str] = []
    for level in levels:
        path = [*parents, level]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * epochs).cast("double").alias("limit"))
        nodes = nodes.withColumn("weight", _weight(level, weights))
        nodes = nodes.join(found, parents) if parents else nodes.join(F.broadcast(found))  # one row
        found = divide(nodes, parents).select(*path, "budget")
        parents = path
    return found


def cut_leaves(sizes: DataFrame, leaves: DataFrame, names: list[str], seed: int) -> DataFrame:
    """Where each leaf's mixture ends: ``full`` epochs, the ``end`` of the last one, and the tokens ``spent``.

    ``leaves`` has the level columns, ``held`` tokens, the ``limit`` and the ``target`` to come close to.
    """
    aim = F.greatest(F.lit(0.0), F.least("target", "limit"))
    full = F.when(F.col("held") > 0, F.floor(aim / F.col("held") + 1e-9)).otherwise(F.lit(1)).cast("int")
    plan = leaves.withColumn("full", full).withColumn("rest", aim - F.col("full") * F.col("held"))

    ordered = sizes.join(plan.where("rest > 0").select(*names, "full", "rest"), names)
    ordered = ordered.select(*names, "tokens", "rest", _place(seed, F.col("full")).alias("place"))
    ordered = ordered.withColumn("slice", F.shiftright("place", 64 - (SLICES.bit_length() - 1)))
    slices = ordered.groupBy(*names, "slice", "rest").agg(F.sum("tokens").alias("sum"))
    slices = slices.withColumn("upto", F.sum("sum").over(Window.partitionBy(*names).orderBy("slice")))
    last = slices.where("upto >= rest AND upto - sum < rest").selectExpr(*names, "slice", "upto - sum AS before")
    inside = ordered.join(last, [*names, "slice"])
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    inside = inside.withColumn("upto", upto).withColumn("miss", F.abs(F.col("upto") - F.col("rest")))
    closest = F.max(F.struct(-F.col("miss"), -F.col("upto"), "place", "upto"))
    ends = inside.groupBy(*names, "rest", "before").agg(closest.alias("closest"), (F.min("place") - 1).alias("none"))
    longer = F.abs(F.col("closest.upto") - F.col("rest")) < F.col("rest") - F.col("before")
    ends = ends.select(
        *names,
        F.when(longer, F.col("closest.place")).otherwise(F.col("none")).alias("end"),
        F.when(longer, F.col("closest.upto")).otherwise(F.col("before")).alias("part"),
    )
    spent = F.col("full") * F.col("held") + F.coalesce("part", F.lit(0))
    return plan.join(ends, names, "left").select(*leaves.columns, "full", "end", spent.alias("spent"))


def _place(seed: int, epoch: Column) -> Column:
    """A document's random place in the order of an epoch."""
    return F.xxhash64("doc_id", F.lit(seed), epoch)


def even_out(sizes: DataFrame, leaves: DataFrame, names: list[str], seed: int, tables: Intermediates) -> DataFrame:
    """Cuts all leaves, then passes what they miss to one leaf per family, from the lowest families to the root."""
    plan = tables.table(cut_leaves(sizes, leaves, names, seed), "cut")
    for depth in reversed(range(len(names))):
        family = Window.partitionBy(*names[:depth])
        missed = plan.withColumn("missed", F.sum(F.col("target") - F.col("spent")).over(family))
        room = F.when(F.col("missed") > 0, F.col("limit") - F.col("spent")).otherwise(F.col("spent"))
        best = family.orderBy(F.least(room, F.abs("missed")).desc(), F.col("held") / F.col("docs"), *names)
        takes = (F.row_number().over(best) == 1) & (F.col("missed") != 0)
        target = F.col("spent") + F.when(F.col("takes"), F.col("missed")).otherwise(F.lit(0.0))
        passed = tables.table(missed.withColumn("takes", takes).withColumn("target", target), f"passed-{depth}")
        anew = cut_leaves(sizes, passed.where("takes").select(*leaves.columns), names, seed)
        plan = tables.table(passed.where("NOT takes").select(*plan.columns).unionByName(anew), f"cut-{depth}")
    return plan


def mix_sources(
    documents: DataFrame,
    levels: dict[str, str] = LEVELS,
    weights: dict[str, dict[str, float]] = WEIGHTS,
    budget: float | None = None,
    epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """The documents of the mixture, all columns as they came, with ``mix_epoch`` from 0.

    ``levels`` names the tree's levels from the top, each with an SQL expression over the documents.
    """
    tables, names = Intermediates(documents.sparkSession, "mixing"), [f"mix_{level}" for level in levels]
    weights = {f"mix_{level}": given for level, given in weights.items()}
    as_text = lambda source: F.coalesce(F.concat(F.lit("="), F.expr(source).cast("string")), F.lit(""))
    places = {name: as_text(source) for name, source in zip(names, levels.values())}
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = documents.select("doc_id", tokens.alias("tokens"), *(c.alias(n) for n, c in places.items()))
    sizes = tables.table(sizes, "sizes")

    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("held"), F.count(F.lit(1)).alias("docs"))
    budgets = leaf_budgets(leaves.withColumnRenamed("held", "tokens"), names, weights, budget, epochs)
    limit = (F.col("held") * epochs).cast("double")
    leaves = leaves.join(budgets, names).select(*names, "held", "docs", limit.alias("limit"), F.col("budget").alias("target"))
    plan = even_out(sizes, tables.table(leaves, "leaves"), names, seed, tables)
    plan = plan.select(*names, F.col("full").alias("mix_full"), F.col("end").alias("mix_end"))

    chosen = documents.withColumns(places).join(plan, names)
    times = F.col("mix_full") + F.coalesce((_place(seed, F.col("mix_full")) <= F.col("mix_end")).cast("int"), F.lit(0))
    copies = F.explode(F.slice(F.sequence(F.lit(0), F.lit(epochs)), F.lit(1), times))
    return chosen.select(*documents.columns, copies.alias("mix_epoch"))


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mixture of all sources holds, and in which epochs."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "n_chars", F.col("mix_epoch").alias("epoch"))
