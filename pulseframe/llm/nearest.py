"""Nearest vectors by inner product, through randomly rotated one-bit codes.

Each vector is scaled to unit length, rotated by one random rotation and kept as the signs of its
coordinates, packed into bits, with two scalars: its length and how well the signs match it. From
these the inner product with a query is estimated together with a bound on the error. Within a block
of candidates, only vectors whose upper bound reaches the k-th best lower bound are compared exactly.

Queries and candidates meet block by block; each pair of blocks is one unit of work and returns at
most k rows a query. Vectors that are null, zero, or hold null or non-finite components take no part.
Vectors of different lengths are never compared. Ties go to the smaller id, and rows that repeat an
id are separate candidates, except for queries of that id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.shared import Intermediates, read_table

BLOCK_ROWS = 16_384
ERROR_WIDTH = 4.0


def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def usable(vector: str) -> F.Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """One row per ``block`` and vector length: ids, original vectors, packed signs and scalars, as bytes."""

    def pack(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        dimensions = group.column("dimensions")[0].as_py()
        flat = group.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        x = flat.reshape(-1, dimensions)
        norms = np.sqrt(np.square(x).sum(axis=1))
        turned = (x / norms[:, None]) @ rotation(dimensions)
        match = np.abs(turned).sum(axis=1) / math.sqrt(dimensions)
        cells = [ids.astype(np.int64), x, np.packbits(turned > 0, axis=1), np.stack([norms, match])]
        return pa.table(
            {
                "block": [group.column("block")[0].as_py()],
                "dimensions": [dimensions],
                **{k: [v.tobytes()] for k, v in zip(("ids", "vectors", "signs", "scalars"), cells)},
            },
            schema=pa.schema(
                [("block", pa.int64()), ("dimensions", pa.int32())]
                + [(k, pa.binary()) for k in ("ids", "vectors", "signs", "scalars")]
            ),
        )

    schema = "block long, dimensions int, ids binary, vectors binary, signs binary, scalars binary"
    return vectors.groupBy("block", "dimensions").applyInArrow(pack, schema)


def search_block(q_ids, queries, ids, vectors, signs, scalars, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest candidates of each query in one block: positions of queries, candidate ids, scores."""
    dimensions = queries.shape[1]
    norms, match = scalars
    codes = np.unpackbits(signs, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    codes *= (norms / match / math.sqrt(dimensions))[:, None].astype(np.float32)
    spread = norms * np.sqrt(np.maximum(1 - match**2, 0)) / match * ERROR_WIDTH / math.sqrt(max(dimensions - 1, 1))
    turned = (queries @ rotation(dimensions)).astype(np.float32)
    lengths = np.sqrt(np.square(queries).sum(axis=1))
    found: list[tuple] = []
    for start in range(0, len(queries), 256):
        estimates = turned[start : start + 256] @ codes.T
        for row, estimate in enumerate(estimates, start):
            error = (spread * lengths[row] + 1e-6 * norms * lengths[row]).astype(np.float32)
            chosen = np.flatnonzero(ids != q_ids[row])
            if len(chosen) > k:
                lower = (estimate - error)[chosen]
                bar = np.partition(lower, len(lower) - k)[len(lower) - k]
                chosen = chosen[(estimate + error)[chosen] >= bar]
            scores = (vectors[chosen] * queries[row]).sum(axis=1)
            best = np.lexsort((ids[chosen], -scores))[:k]
            found.append((np.full(len(best), row), ids[chosen][best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(
    vectors: DataFrame, is_query: F.Column, k: int = 20, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The k nearest other rows of each query row; ``vectors`` has ``id`` and ``vector``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner product.
    """
    tables = Intermediates(vectors.sparkSession, "nearest")
    rows = vectors.where(usable("vector")).select(
        "id", F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("dimensions")
    )
    counts = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    n_blocks, n_query_blocks = (max(1, math.ceil(n / block_rows)) for n in counts)
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    candidates = tables.table(pack_blocks(rows.withColumn("block", spread(n_blocks))), "candidates")
    queries = pack_blocks(rows.where(is_query).withColumn("block", spread(n_query_blocks)))
    queries = tables.table(queries.select("block", "dimensions", "ids", "vectors"), "queries")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    pairs = candidates.withColumn("query_block", every(n_query_blocks)).join(
        queries.select(
            F.col("block").alias("query_block"),
            "dimensions",
            F.col("ids").alias("query_ids"),
            F.col("vectors").alias("queries"),
            every(n_blocks).alias("block"),
        ),
        ["block", "query_block", "dimensions"],
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                d = cell["dimensions"].as_py()
                read = lambda name, kind: np.frombuffer(cell[name].as_buffer(), dtype=kind)
                q_ids = read("query_ids", np.int64)
                at, ids, scores = search_block(
                    q_ids,
                    read("queries", np.float64).reshape(-1, d),
                    read("ids", np.int64),
                    read("vectors", np.float64).reshape(-1, d),
                    read("signs", np.uint8).reshape(-1, (d + 7) // 8),
                    read("scalars", np.float64).reshape(2, -1),
                    k,
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[at]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"]
                )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % 20 == 0)
