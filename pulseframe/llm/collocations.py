"""Phrases whose words stand together more often than chance, from a weighted De Bruijn graph.

Each run of the longest phrase length is an edge between two overlapping nodes: the run without its
last word and the run without its first. Only these edges are counted in the texts. The count of any
shorter phrase is the flow out of its node: the edges that start with it, and those shorter runs that
stop at the end of a piece of text, where no longer one fits. Where all flow through a node goes on to
one neighbour, the path is compacted: the shorter phrase is part of the longer one and is not reported.

Few word pairs are frequent, and a frequent phrase has only frequent pairs. Pairs are therefore counted
first, as 64-bit hashes, and a run also stops at a pair that a filter of fixed size rules out. The
counts of frequent phrases stay exact. Within one task, runs are told apart by 64-bit hashes of their
words; from there on the words themselves are compared.

Everything is per language; a null language is ``und``. A null text is empty and gives no phrase, and a
text of any length is counted whole. Rows that repeat a document count again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.frequent import FrequentKeys, may_be_frequent
from pulseframe.llm.shared import Intermediates, read_table
from pulseframe.llm.words import GRAM_FACTORS, SPACES, Words, chunks, grams, mix

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
BREAKS = SPACES | PIECE_ENDS
TEXT_BYTES = 4 << 20
BLOCK_KEYS = 4_000_000


class Pieces:
    """The words of some texts, hashed with their language, and which of them end a piece of text."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        self.words = Words(texts, lower=True, breaks=BREAKS)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        names = {name: hashlib.blake2b(name.encode(), digest_size=8).digest() for name in set(languages)}
        salts = np.array([int.from_bytes(names[name], "little") for name in languages], dtype=np.uint64)
        self.hashes = mix(self.words.hashes + salts[self.text])
        piece = np.cumsum(PIECE_ENDS[self.words.data])[self.words.starts]
        self.goes_on = (np.diff(piece) == 0) & (np.diff(self.text) == 0)

    def phrases(self, first: np.ndarray, size: np.ndarray) -> pa.Array:
        """The words from ``first`` on, ``size`` of them, joined by one space."""
        data, starts, ends = self.words.data.copy(), self.words.starts, self.words.ends
        keep = ~BREAKS[data]
        after = ends[ends < len(data)]
        data[after], keep[after] = 32, True
        lengths = ends - starts
        moved = np.cumsum(lengths + 1) - (lengths + 1)
        start, last = moved[first], first + size - 1
        length = moved[last] + lengths[last] - start
        offsets = np.concatenate(([0], np.cumsum(length)))
        at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[keep][at])]
        return pa.Array.from_buffers(pa.string(), len(first), buffers)


def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Pieces, list[str]]]:
    """A few megabytes of text at a time, with the language of each text."""
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, texts in chunks(batch, most_bytes=TEXT_BYTES):
            names = languages[first : first + len(texts)]
            yield Pieces(texts, names), names


def count_pairs(documents: DataFrame) -> DataFrame:
    """Counts of neighbouring words as ``key`` and ``n``, combined over some millions of words at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def combined() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        held, size = [], 0
        for pieces, _ in pieces_of(batches):
            keys = grams(pieces.hashes, 2)[pieces.goes_on]
            held, size = [*held, keys], size + len(keys)
            if size >= BLOCK_KEYS:
                yield combined()
                held, size = [], 0
        if size:
            yield combined()

    return documents.mapInArrow(count, "key long, n long")


def count_runs(documents: DataFrame, longest: int, pairs: FrequentKeys) -> DataFrame:
    """Edges of the graph with their weight ``n``.

    Every word starts one run of up to ``longest`` words; it ends sooner where its piece ends or where a
    pair is not frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pairs.table()
        for pieces, names in pieces_of(batches):
            hashes = pieces.hashes
            if not len(hashes):
                continue
            joined = np.append(pieces.goes_on & may_be_frequent(table, grams(hashes, 2)), False)
            size, keys, alive = np.ones(len(hashes), dtype=np.int64), hashes * GRAM_FACTORS[0], joined
            for more in range(1, longest):
                at = np.flatnonzero(alive)
                size[at] += 1
                keys[at] += hashes[at + more] * GRAM_FACTORS[more]
                alive = np.zeros(len(hashes), dtype=bool)
                alive[at] = joined[at + more]
            _, first, n = np.unique(mix(keys), return_index=True, return_counts=True)
            languages = pa.array(names).take(pa.array(pieces.text[first]))
            columns = [languages, pieces.phrases(first, size[first]), pa.array(size[first]), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    runs = documents.mapInArrow(count, "lang string, phrase string, size long, n long")
    return runs.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def first_words(count: F.Column | int) -> F.Column:
    """The first words of ``phrase``, or with a negative number the last ones."""
    return F.call_function("substring_index", "phrase", F.lit(" "), F.lit(count) if isinstance(count, int) else count)


def frequent_phrases(documents: DataFrame, tables: Intermediates, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, and each language's word count."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    pairs = FrequentKeys(count_pairs(texts), least)
    runs = tables.table(count_runs(texts, longest, pairs), "runs")
    words = runs.groupBy("lang").agg(F.sum("n").alias("words"))
    starts = runs.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), F.col("size"))).alias("size"))
    starts = starts.select("lang", first_words(F.col("size").cast("int")).alias("phrase"), "size", "n")
    flow = starts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return tables.table(flow, "phrases"), tables.table(words, "words")


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than chance their parts meet.

    A phrase that occurs ``a`` times among ``n`` words is cut in two parts with ``l`` and ``r`` occurrences;
    its ``score`` is 1000 * a * n / (l * r), rounded down, at the cut where that is lowest. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    tables = Intermediates(documents.sparkSession, "collocations")
    phrases, words = frequent_phrases(documents, tables, longest, least)
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")
    whole = candidates.where("size > 2").withColumn("size", F.col("size").cast("int"))
    parts = F.array(first_words(F.col("size") - 1), first_words(1 - F.col("size")))
    compacted = whole.select("lang", F.explode(parts).alias("phrase"), "a")
    ends = candidates.join(compacted, ["lang", "phrase", "a"], "left_anti")

    cuts = ends.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)))
    cuts = cuts.withColumns({"left": first_words(F.col("cut")), "right": first_words((F.col("cut") - F.col("size")).cast("int"))})
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words.withColumnRenamed("words", "n"), "lang")
    wide = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r", "n")}
    score = F.call_function("div", 1000 * wide["a"] * wide["n"], wide["l"] * wide["r"])
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest)
    scored = scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur 100 times or more."""
    return collocations(read_table(spark, tables_dir, "documents"))
