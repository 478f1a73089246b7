"""Document fingerprints: one-permutation MinHash of word shingles, in packed low-order bits.

Each shingle is hashed once. The hash's first bits choose a bin, and a bin keeps its smallest hash. An
empty bin borrows from a filled one that it picks by a random order of its own (optimal densification),
so two texts borrow alike as far as their filled bins agree. Of each bin only the lowest 8 bits are
stored. Different hashes agree in them once in 256 times, which the likeness corrects for.

Texts are compared by their words in lower case (A to Z), whatever white space stands between them. With
fewer words than a shingle has, the whole sequence is one shingle. Null is an empty text. Texts without
words have an empty fingerprint, which is like another empty one and unlike all others. Texts of any
length are read whole, and equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.llm.shared import read_table
from pulseframe.llm.words import Words, chunks, grams

BINS = 256
SHINGLE_WORDS = 5
CHANCE = 1 / 256
#: For each bin, when it would pick each other bin.
TURNS = np.argsort(np.random.default_rng(13).random((BINS, BINS)), axis=1).astype(np.uint16)


def fingerprint(words: np.ndarray) -> np.ndarray:
    """One byte per bin from the word hashes of a text; empty for a text without words."""
    if not len(words):
        return np.empty(0, dtype=np.uint8)
    hashes = np.sort(grams(words, min(SHINGLE_WORDS, len(words))))
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, out = bins[first], np.empty(BINS, dtype=np.uint8)
    out[filled] = hashes[first].astype(np.uint8)
    if len(filled) < BINS:
        empty = np.ones(BINS, dtype=bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        out[empty] = out[filled[np.argmin(TURNS[np.ix_(empty, filled)], axis=1)]]
    return out


def fingerprints(texts: list[bytes]) -> list[np.ndarray]:
    """The fingerprint of each text."""
    words = Words(texts, lower=True)
    return [fingerprint(words.of(i)) for i in range(len(texts))]


def packed(code: np.ndarray) -> str:
    """A fingerprint as text, for a table."""
    return base64.b64encode(code.tobytes()).decode()


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """The estimated share of common shingles, from 0 to 1."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    return max(0.0, (np.count_nonzero(left == right) / BINS - CHANCE) / (1 - CHANCE))


@F.pandas_udf(T.StringType())
def fingerprint_column(text: pd.Series) -> pd.Series:
    """The fingerprint of each text of a column."""
    return pd.Series([packed(code) for value in text for code in fingerprints([(value or "").encode()])])


@F.pandas_udf(T.DoubleType())
def likeness_column(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike two columns of fingerprints are."""
    read = lambda value: np.frombuffer(base64.b64decode(value), dtype=np.uint8)
    return pd.Series([likeness(read(a), read(b)) for a, b in zip(left, right)])


def in_order(documents: DataFrame) -> DataFrame:
    """The documents by falling id in ranges, each range followed by the document that comes next.

    Returns ``part``, ``follower`` (true for that extra row), ``doc_id`` and ``text``; one task holds
    each part, in order. The last range is followed by the very first document. Null ids come last, and
    rows that repeat an id are ordered by a hash of their text. There are as many ranges as the square root of
    the number of documents, and the driver sees one id of each.
    """
    ids = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = math.isqrt(ids.count()) + 1
    borders = ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    borders = np.unique(np.array(borders, dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        place = len(borders) - np.searchsorted(borders, doc_id.fillna(0).astype("int64"))
        return pd.Series(place).where(doc_id.notna(), len(borders) + 1)

    tops = ids.select("doc_id", part_of("doc_id").alias("part")).groupBy("part").agg(F.max("doc_id")).collect()
    tops = sorted(map(tuple, tops))
    moves = [(tops[i - 1][0], top) for i, (_, top) in enumerate(tops)]
    moves = F.broadcast(documents.sparkSession.createDataFrame(moves, "part int, top bigint"))
    followers = ids.join(moves, F.col("doc_id").eqNullSafe(F.col("top")))
    rows = ids.select(part_of("doc_id").alias("part"), F.lit(False).alias("follower"), "doc_id", "text")
    rows = rows.union(followers.select("part", F.lit(True), "doc_id", "text"))
    order = ["part", "follower", F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    return rows.repartition("part").sortWithinPartitions(*order)


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edit that replaces its last third.

    The edit ends with as many characters from the start of the next document. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and as ``near_edited`` and
    ``near_next`` how alike the document is to its edit and to the next document.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for batch in batches:
            parts, extra, ids = (batch.column(c).to_pylist() for c in ("part", "follower", "doc_id"))
            for first, texts in chunks(batch):
                upto = first + len(texts)
                rows = last + list(zip(parts[first:upto], extra[first:upto], ids[first:upto], texts, fingerprints(texts)))
                last = rows[-1:]
                pairs = [(a, b) for a, b in pairwise(rows) if not a[1]]
                old = [a[3].decode() for a, _ in pairs]
                edited = [t[: len(t) - len(t) // 3] + b[3].decode()[: len(t) // 3] for t, (_, b) in zip(old, pairs)]
                edited = [text.encode() for text in edited]
                codes = fingerprints(edited)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([a[2] for a, _ in pairs], pa.int64()),
                        pa.array([len(text) for text in old], pa.int64()),
                        pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
                        pa.array([packed(a[4]) for a, _ in pairs], pa.string()),
                        pa.array([packed(code) for code in codes], pa.string()),
                        pa.array([likeness(a[4], code) for (a, _), code in zip(pairs, codes)], pa.float64()),
                        pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
                    ],
                    names,
                )

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    return in_order(documents).mapInArrow(describe, schema)


def fingerprint_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edits."""
    return compare_edits(read_table(spark, tables_dir, "documents"))
