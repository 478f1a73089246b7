"""Near-duplicate texts: a size-aware join on the Jaccard similarity of their word shingles.

Equal sets are joined first, by digest, and one of them stands for all. The others meet by size:

* A small set lists its subsets, of each size that an overlap with a similar set can have. Two sets
  that share such a subset need no further look, as the sizes alone give their similarity.
* A large set would have too many subsets. Its shingles are dealt into a fixed number of parts, one
  more than the most shingles in which similar sets of its size differ, so similar sets have a part in
  common. Each part is looked up in an inverted list of parts.

Almost every key occurs in one set only. Keys are counted first, and a set is listed under those alone
that a filter of fixed size lets pass.

The border between small and large is the size up to which listing subsets costs no more than
listing the parts and comparing whole sets.

A list may be very long, so its members are not paired with each other. All are compared with one of
them: of subsets the smallest set, of parts the set that shares most lists with others, which in a
group of edited copies is close to the original. Members similar to it are thereby linked. Members that
no chain of these links connects are only compared if their distances to that set are close, since Jaccard
distances obey the triangle inequality, and if their sketches do not differ in more bits than similar
sets differ in shingles. That loses no link between groups and compares few pairs.

A passage that many texts quote gives them some parts in common, but similar sets have more: each
differing shingle spoils one part at most. A set with fewer shared parts than that is not listed, and
two members that meet in fewer lists are not compared. If similar ones do, they are linked to the same
set in another list, or one of them was compared with the other there.

Texts without words have an empty set and are linked with nothing; null is such a text. Rows that
repeat a document id should have the same text. A null id is never linked.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.components import connected_components
from pulseframe.llm.frequent import RANGES, FrequentKeys, SharedKeys, may_be_frequent, pack_ranges, with_ids, without_ids
from pulseframe.llm.shared import Intermediates, read_table
from pulseframe.llm.words import Words, chunks, grams, mix

PART = 63  # the low six bits of a key: the size of the subset it stands for, or this for a part
LEVEL_RATIO = 1.3
SLICE_PAIRS = 1000
PACKED_KEYS = 1 << 18
SKETCH = [f"sketch_{i}" for i in range(16)]


class Plan:
    """How sets of each size are listed, for one threshold."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        size = 1
        while size < PART - 1 and self.subset_count(size + 1) <= self.part_count(size + 1) + size + 1:
            size += 1
        self.largest_small = size
        self.levels = [math.ceil(threshold * (size + 1))]

    def most_different(self, size: int) -> int:
        """In how many shingles two similar sets can differ if neither is larger than ``size``."""
        return math.floor(2 * size * (1 - self.threshold) / (1 + self.threshold))

    def part_count(self, size: int) -> int:
        return self.most_different(size) + 1

    def left_out(self, size: int) -> int:
        """How many shingles of a set a similar set may lack."""
        return size - math.ceil(self.threshold * size)

    def subset_count(self, size: int) -> int:
        return sum(math.comb(size, k) for k in range(self.left_out(size) + 1))

    @functools.cache
    def parts_at(self, size: int) -> list[tuple[int, int, int]]:
        """Where a large set is listed: levels of sizes, each with its numbers of parts and of spare parts.

        A pair is compared at the level of its larger set, so a set near the top of a level is
        listed at the next one too. Spare parts make up for parts that stay empty.
        """
        while self.levels[-1] <= size / self.threshold:
            self.levels.append(math.ceil(self.levels[-1] * max(LEVEL_RATIO, 1 / self.threshold)))
        out = []
        for level, (low, high) in enumerate(zip(self.levels, self.levels[1:])):
            if self.threshold * low <= size < high:
                count = self.part_count(high - 1)
                spare = math.floor(3 * count * math.exp(-self.threshold * low / count))
                out.append((level, count + spare, spare))
        return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted; the whole text is one if it has fewer words."""
    return np.unique(grams(words, min(size, len(words)))) if len(words) else np.empty(0, dtype=np.uint64)


def subset_keys(elements: np.ndarray, plan: Plan) -> list[np.ndarray]:
    """A key for each subset of a small set that a similar set may share; its size is in the low bits."""
    values, out = mix(elements), []
    for k in range(plan.left_out(len(elements)) + 1):
        left_out = [values[list(c)].sum(dtype=np.uint64) for c in combinations(range(len(values)), k)]
        keys = mix(values.sum(dtype=np.uint64) - np.array(left_out, dtype=np.uint64))
        out.append(keys & ~np.uint64(63) | np.uint64(len(values) - k))
    return out


def part_keys(elements: np.ndarray, plan: Plan) -> list[tuple[np.ndarray, int]]:
    """A key for each filled part of a large set, and how many of a deal's keys any similar set has, too.

    Similar sets have one more equal part than there are spare ones. These could all be empty only if
    both sets have so many empty parts; such sets are dealt out again as well.
    """
    out = []
    for level, count, spare in plan.parts_at(len(elements)):
        deal, empty = 0, spare + 1
        while empty > spare:
            salt = np.uint64(((level << 32) + deal + 1) * 0x9E3779B97F4A7C15 % 2**64)
            values = mix(elements + salt)
            part = ((values >> np.uint64(33)) % np.uint64(count)).astype(np.int64)
            sums = np.zeros(count, dtype=np.uint64)
            np.add.at(sums, part, values)
            filled = np.flatnonzero(np.bincount(part, minlength=count))
            deal, empty = deal + 1, count - len(filled)
            keys = mix(sums[filled] + filled.astype(np.uint64) * salt) | np.uint64(PART)
            out.append((keys, max(1, spare + 1 - empty)))
    return out


def sketch(elements: np.ndarray) -> np.ndarray:
    """1024 bits, each telling whether an odd number of elements fell on it, as 16 numbers.

    An element in only one of two sets changes one bit, so sets differ in at least as many elements as bits.
    """
    counts = np.bincount((mix(elements) >> np.uint64(54)).astype(np.int64), minlength=64 * len(SKETCH))
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def describe_sets(documents: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set and its sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch):
                words, rows = Words(texts, lower=True), []
                for i in range(len(texts)):
                    elements = shingles(words.of(i), size)
                    a, b = mix(elements).sum(dtype=np.uint64), mix(~elements).sum(dtype=np.uint64)
                    rows.append((len(elements), a.view(np.int64), b.view(np.int64), *sketch(elements)))
                ids = batch.column("doc_id").slice(first, len(texts))
                numbers = [pa.array(x, pa.int64()) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([ids, *numbers], ["doc_id", "n_shingles", "set_a", "set_b", *SKETCH])

    schema = "doc_id long, n_shingles long, set_a long, set_b long, " + ", ".join(f"{c} long" for c in SKETCH)
    return documents.select("doc_id", "text").mapInArrow(describe, schema)


def keys_of(elements: np.ndarray, plan: Plan) -> list[tuple[np.ndarray, int]]:
    """All keys that a set can be listed under, in groups, each with the least number that a similar set shares."""
    groups, n = [], len(elements)
    if n:
        groups += [(np.concatenate(subset_keys(elements, plan)), 1)] if n <= plan.largest_small else []
        groups += part_keys(elements, plan) if n >= plan.levels[0] else []
    return groups


def shared_keys(elements: np.ndarray, plan: Plan, table: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """The keys that the filter lets pass, without the groups in which too few do for a similar set to exist."""
    groups = [(keys[may_be_frequent(table, keys)], least) for keys, least in keys_of(elements, plan)]
    return [(keys, least) for keys, least in groups if len(keys) >= least]


def pack_keys(documents: DataFrame, size: int, plan: Plan) -> DataFrame:
    """The keys of all sets, packed by range where they are made, so that a task needs one Python worker."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, dtype=np.uint64)
        waiting = [none]
        for batch in batches:
            for _, texts in chunks(batch):
                words = Words(texts, lower=True)
                waiting += [keys for i in range(len(texts)) for keys, _ in keys_of(shingles(words.of(i), size), plan)]
                if sum(map(len, waiting)) >= PACKED_KEYS:
                    yield pack_ranges(np.concatenate(waiting))
                    waiting = [none]
        yield pack_ranges(np.concatenate(waiting))

    return documents.select("text").mapInArrow(packed, RANGES)


def list_keys(documents: DataFrame, size: int, plan: Plan, shared: FrequentKeys) -> DataFrame:
    """One row per key that a set is listed under and that ``shared`` lets pass.

    It has the set's document ``v``, its size ``n`` and the ``least`` number of such keys that a similar set shares.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.table()
        for batch in batches:
            for first, texts in chunks(batch):
                words = Words(texts, lower=True)
                sets = [shingles(words.of(i), size) for i in range(len(texts))]
                lists = [(i, *group) for i, elements in enumerate(sets) for group in shared_keys(elements, plan, table)]
                if not lists:
                    continue
                rows, groups, least = zip(*lists)
                lengths = [len(keys) for keys in groups]
                each = pa.array(np.repeat(rows, lengths))
                ids = batch.column("doc_id").slice(first, len(texts)).take(each)
                sizes = pa.array([len(elements) for elements in sets], pa.int64()).take(each)
                keys, least = np.concatenate(groups).view(np.int64), np.repeat(least, lengths)
                yield pa.RecordBatch.from_arrays([pa.array(keys), ids, sizes, pa.array(least)], ["key", "v", "n", "least"])

    return documents.select("doc_id", "text").mapInArrow(listed, "key long, v long, n long, least long")


def compare(pairs: DataFrame, texts: DataFrame, size: int, tables: Intermediates) -> DataFrame:
    """The size of the ``overlap`` of the shingle sets of each pair ``u`` and ``v``.

    The text of ``u`` goes once to each slice of up to about a thousand pairs, ahead of the other texts.
    """

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.empty(0, dtype=np.uint64)
        for batch in batches:
            found, others = [], batch.column("v").to_pylist()
            for first, group in chunks(batch):
                words = Words(group, lower=True)
                for i in range(len(group)):
                    elements = shingles(words.of(i), size)
                    if others[first + i] is None:
                        centre = elements
                    at = np.minimum(np.searchsorted(centre, elements), len(centre) - 1)
                    found.append(int(np.count_nonzero(centre[at] == elements)))
            columns = [batch.column("u"), batch.column("v"), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["u", "v", "overlap"]).filter(batch.column("v").is_valid())

    groups = pairs.groupBy("u").agg(F.ceil(F.count(F.lit(1)) / SLICE_PAIRS).alias("slices"))
    others = pairs.select("u", "v").join(groups, "u")
    others = others.select("u", F.pmod(F.xxhash64("v"), "slices").alias("slice"), "v", F.col("v").alias("doc_id"))
    centres = groups.select("u", F.explode(F.expr("sequence(0L, slices - 1)")).alias("slice"))
    centres = centres.select("u", "slice", F.lit(None).cast("bigint").alias("v"), F.col("u").alias("doc_id"))
    wanted = tables.table(others.union(centres), f"wanted-{uuid.uuid4().hex}")
    rows = wanted.join(texts, "doc_id").select("u", "slice", "v", "text").repartition("u", "slice")
    rows = rows.sortWithinPartitions("u", "slice", F.asc_nulls_first("v")).select("u", "v", "text")
    return rows.mapInArrow(overlaps, "u long, v long, overlap long")


def similar(overlap: str, left: str, right: str, threshold: Fraction) -> F.Column:
    """Whether sets of the given sizes and overlap reach the threshold, in whole numbers."""
    return F.expr(f"{threshold.denominator} * {overlap} >= {threshold.numerator} * ({left} + {right} - {overlap})")


def near_duplicates(documents: DataFrame, size: int = 5, threshold: str = "0.8") -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    limit = Fraction(threshold)
    plan, tables = Plan(limit), Intermediates(documents.sparkSession, "jaccard")
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = tables.table(describe_sets(documents, size), "sets")

    linkable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = tables.table(linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("holder")), "holders")
    copies = linkable.join(same.select(F.col("holder").alias("doc_id")), "doc_id", "left_anti").select("doc_id")
    copies = tables.table(copies.distinct(), "copies")
    holders = without_ids(documents.where("doc_id IS NOT NULL"), copies)
    shared = SharedKeys(pack_keys(holders, size, plan))
    listed = tables.table(list_keys(holders, size, plan, shared), "listed")
    met = listed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = tables.table(listed.join(met, "key"), "met")
    weights = met.groupBy("v").agg(F.sum("members").alias("weight"))
    is_part = F.col("key").bitwiseAND(63) == PART
    met = met.join(weights, "v").withColumn("order", F.when(is_part, -F.col("weight")).otherwise(F.col("n")))
    first = met.groupBy("key").agg(F.min(F.struct("order", "v", "n")).alias("first"))
    first = first.select("key", F.col("first.v").alias("u"), F.col("first.n").alias("u_n"))
    lists = tables.table(met.select("key", "v", "n", "least").join(first, "key").where("u <> v"), "lists")
    tables.drop("listed")
    tables.drop("met")

    by_subset = lists.withColumn("shared", F.col("key").bitwiseAND(63)).where(F.col("shared") < PART)
    links = by_subset.where(similar("shared", "n", "u_n", limit)).select("u", "v")

    by_part = lists.where(is_part)
    pairs = tables.table(by_part.select("u", "v", "n", "u_n").distinct(), "pairs")
    needed = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct()
    texts = with_ids(documents, tables.table(needed, "needed")).dropDuplicates(["doc_id"])
    texts = tables.table(texts, "texts")
    known = compare(pairs, texts, size, tables).join(pairs, ["u", "v"])
    distance = F.expr("1 - overlap / (n + u_n - overlap)")
    known = known.select("u", "v", similar("overlap", "n", "u_n", limit).alias("linked"), distance.alias("distance"))
    known = tables.table(known, "known")

    links = links.union(known.where("linked").select("u", "v"))
    connected = connected_components(links, Intermediates(documents.sparkSession, "jaccard-links"))
    connected = tables.table(connected, "connected")

    reach = float(1 - limit) + 1e-9
    placed = known.join(connected.toDF("v", "side"), "v", "left").join(connected.toDF("u", "home"), "u", "left")
    placed = placed.withColumn("side", F.coalesce("side", "v")).withColumn("home", F.coalesce("home", "u"))
    placed = placed.select("u", "v", "side", (F.col("side") != F.col("home")).alias("apart"), "distance")
    placed = by_part.join(placed, ["u", "v"]).withColumn("band", F.floor(F.col("distance") / reach)).drop("u", "u_n")
    placed = tables.table(placed, "placed")
    open_lists = placed.groupBy("key").agg(F.min("side").alias("low"), F.max("side").alias("high")).where("low < high")
    sketches = sets.select(F.col("doc_id").alias("v"), *SKETCH).dropDuplicates(["v"])
    sketches = sketches.join(placed.select("v").distinct(), "v", "left_semi")
    placed = placed.join(open_lists.select("key"), "key", "left_semi").join(sketches, "v")
    apart = placed.where("apart").select(
        "key",
        *(F.col(c).alias(f"x_{c}") for c in ("v", "n", "least", "side", "distance", *SKETCH)),
        F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))).alias("band"),
    )
    bits = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"x_{c}"))) for c in SKETCH), F.lit(0))
    close = apart.join(placed, ["key", "band"]).where(
        (F.abs(F.col("distance") - F.col("x_distance")) <= reach)
        & (F.col("side") != F.col("x_side"))
        & (~F.col("apart") | (F.col("v") > F.col("x_v")))
        & (F.least("n", "x_n") >= float(limit) * F.greatest("n", "x_n") - 1e-6)
        & (bits * (limit.denominator + limit.numerator) <= (F.col("n") + F.col("x_n")) * (limit.denominator - limit.numerator))
    )
    either = [f(c, f"x_{c}").alias(name) for f, c, name in
              ((F.least, "v", "u"), (F.greatest, "v", "v"), (F.least, "n", "u_n"), (F.greatest, "n", "n"))]
    more = close.groupBy(*either).agg(F.count(F.lit(1)).alias("met"), F.min(F.greatest("least", "x_least")).alias("least"))
    more = tables.table(more.where("met >= least").select("u", "v", "u_n", "n"), "more")
    tables.drop("placed")
    late = compare(more, texts, size, tables).join(more, ["u", "v"]).where(similar("overlap", "n", "u_n", limit))

    links = connected.toDF("u", "v").union(late.select("u", "v"))
    components = tables.table(connected_components(links, tables), "components")
    for name in ("lists", "pairs", "texts", "known", "connected", "more"):
        tables.drop(name)
    groups = same.join(components, F.col("holder") == F.col("node"), "left")
    groups = groups.select("set_a", "set_b", F.coalesce("component", "holder").alias("component_id"))
    groups = tables.table(groups, "groups")
    linked = F.col("n_shingles") > 0
    found = sets.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
    component = F.when(linked & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(documents: DataFrame, size: int = 5, threshold: str = "0.8") -> DataFrame:
    """The documents with one of each group of near duplicates, all columns as they came."""
    dropped = near_duplicates(documents, size, threshold).where("doc_id <> component_id").select("doc_id")
    tables = Intermediates(documents.sparkSession, "near-copies")
    return without_ids(documents, tables.table(dropped.distinct(), "dropped"))


def join_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more on three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, threshold="0.9")
