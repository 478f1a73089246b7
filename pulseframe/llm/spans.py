"""Removing passages that repeat across or within documents, by compacting a De Bruijn graph.

Each run of ``window`` words is an edge of the graph. Runs are not handled one by one: the edges of a
document are cut into pieces at content-defined anchors (the smallest hash of a few words inside each
run), so equal passages are cut alike wherever they stand. A piece is a path of the graph.

* Pieces whose anchor occurs once are unique and leave the data at once.
* Repeated paths without a branch compact to one row: all places of a piece that agree in every word
  share one source, the earliest place. Every later place is a repetition over its whole length.
* Where different pieces share an anchor, the graph branches. There, and only for the earliest place
  of each piece, the single edges are compared.

Places are document and word position, so each repeated span names the place it repeats. An edge or
piece is known by two independent 64-bit hashes of its words, 128 bits together.

Null and empty texts have no words. Rows without an id keep all their words and are no source for
others; rows that repeat an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.shared import Intermediates, read_table
from pulseframe.llm.words import Words, chunks, grams, span_hashes

WINDOW = 20
ANCHOR_WORDS = 6


def cut_pieces(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of one text: anchor hash, digest of all words, first run and number of runs."""
    runs = len(words) - window + 1
    if runs <= 0:
        return (np.empty(0, dtype=np.uint64),) * 2 + (np.empty(0, dtype=np.int64),) * 2
    size = min(ANCHOR_WORDS, window)
    hashes = grams(words, size)
    best, at = hashes[:runs].copy(), np.arange(runs)
    for step in range(1, window - size + 1):
        lower = np.flatnonzero(hashes[step : step + runs] < best)
        best[lower] = hashes[lower + step]
        at[lower] = lower + step
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(first, runs))
    digest = span_hashes(words, first, first + count - 1 + window) + (at[first] - first).astype(np.uint64)
    return best[first], digest, first, count


def list_pieces(documents: DataFrame, window: int) -> DataFrame:
    """All pieces of all documents with an id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch):
                words = Words(texts)
                pieces = [cut_pieces(words.of(i), window) for i in range(len(texts))]
                key, digest, first, count = (np.concatenate(x) for x in zip(*pieces))
                ids = batch.column("doc_id").slice(row, len(texts)).to_numpy(zero_copy_only=False)
                ids = np.repeat(ids, [len(p[0]) for p in pieces])
                columns = [key.view(np.int64), digest.view(np.int64), ids, first.astype(np.int32), count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", "digest", "doc_id", "first", "count"])

    schema = "key long, digest long, doc_id long, first int, count int"
    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(cut, schema)


def branch_edges(documents: DataFrame, branches: DataFrame, window: int) -> DataFrame:
    """The single edges of the given pieces, each with a hash of its words."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch):
                words, found = Words(texts), []
                for i, pieces in enumerate(batch.column("pieces").slice(row, len(texts)).to_pylist()):
                    hashes = grams(words.of(i), window).view(np.int64)
                    doc_id = batch.column("doc_id")[row + i].as_py()
                    for piece in pieces:
                        at = np.arange(piece["first"], min(piece["first"] + piece["count"], len(hashes)))
                        found.append((np.full(len(at), piece["key"]), hashes[at], np.full(len(at), doc_id), at))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                columns[3] = columns[3].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, ["key", "edge", "doc_id", "first"])

    pieces = branches.groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "count")).alias("pieces"))
    texts = documents.select("doc_id", "text").join(pieces, "doc_id")
    return texts.mapInArrow(edges, "key long, edge long, doc_id long, first int")


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of words that stand earlier as well: ``doc_id``, ``first`` word, ``words``, and their source.

    Spans of one document may overlap. ``source`` is the earliest document and word position.
    """
    tables = Intermediates(documents.sparkSession, "spans")
    repeated = list_pieces(documents, window).groupBy("key").count().where("count > 1").select("key")
    pieces = tables.table(list_pieces(documents, window).join(repeated, "key"), "pieces")

    place = F.struct("doc_id", "first")
    paths = pieces.groupBy("key", "digest").agg(F.min(F.struct("doc_id", "first", "count")).alias("source"))
    paths = tables.table(paths, "paths")
    later = pieces.join(paths, ["key", "digest"]).withColumn("source", F.struct("source.doc_id", "source.first"))
    later = later.where(place != F.col("source"))
    later = later.select("doc_id", "first", (F.col("count") + (window - 1)).alias("words"), "source")

    branching = paths.groupBy("key").count().where("count > 1").select("key")
    branches = paths.join(branching, "key").select("key", "source.*")
    edges = tables.table(branch_edges(documents, branches, window), "edges")
    sources = edges.groupBy("key", "edge").agg(F.min(place).alias("source"), F.count(F.lit(1)).alias("places"))
    sources = tables.table(sources.where("places > 1").select("key", "edge", "source"), "edge-sources")
    single = edges.join(sources, ["key", "edge"]).where(place != F.col("source"))
    return later.union(single.select("doc_id", "first", F.lit(window).alias("words"), "source"))


def remove_spans(documents: DataFrame, spans: DataFrame, with_text: bool = False) -> DataFrame:
    """Takes the words in ``spans`` out of the documents.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the words that stay, joined
    by single spaces; with ``with_text`` also that text as ``kept_text``.
    """
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            ids, counts, removed, digests, kept_texts = [], [], [], [], []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                words = (text.as_py() or "").encode().split()
                kept = words
                if spans.is_valid:
                    marks = np.zeros(len(words) + 1, dtype=np.int64)
                    ends = np.array([(s["first"], s["first"] + s["words"]) for s in spans.as_py()])
                    np.add.at(marks, np.minimum(ends[:, 0], len(words)), 1)
                    np.add.at(marks, np.minimum(ends[:, 1], len(words)), -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
                joined = b" ".join(kept)
                ids.append(doc_id.as_py())
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                digests.append(hashlib.sha256(joined).hexdigest())
                if with_text:
                    kept_texts.append(joined.decode())
            columns = [pa.array(c, pa.int64()) for c in (ids, counts, removed)]
            columns += [pa.array(c, pa.string()) for c in (digests, kept_texts)]
            yield pa.RecordBatch.from_arrays(columns[: len(names)], names)

    merged = spans.groupBy("doc_id").agg(F.collect_set(F.struct("first", "words")).alias("spans"))
    return documents.select("doc_id", "text").join(merged, "doc_id", "left").mapInArrow(remove, schema)


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes passages of 20 words or more that stand earlier out of every document."""
    documents = read_table(spark, tables_dir, "documents")
    return remove_spans(documents, repeated_spans(documents))
