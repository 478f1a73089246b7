"""Whitening of embeddings: their strongest principal components, each scaled to unit variance.

The components are the leading eigenvectors of the covariance V, found by Chebyshev-filtered subspace
iteration. V itself is never formed: each pass over the vectors multiplies a thin block Q by the centred
X, task by task, as the sum of Xᵀ(XQ). A polynomial of such products damps the unwanted end of the spectrum. The block
is then made orthonormal by QR, and Rayleigh-Ritz turns it towards the eigenvectors. This goes on until
each residual |Vq - eq| certifies its pair to nearly the precision of doubles. A block that converges
slowly, since eigenvalues beyond its edge lie close, is widened. Only blocks of as many rows as a vector has components
reach the driver.

Components are first turned into whole numbers (64 steps per unit), so that sums and centring are exact.
Vectors that are null or empty, or that hold null, non-finite or enormous (2^40 and more) components take
no part; nor do vectors whose length is not the most frequent one. Rows that repeat an id count and are
returned each. Directions without variance are no components, so equal vectors give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.shared import Intermediates, read_table

STEPS = 64
OFFSET = 1_000_000
DEGREE = 10
CERTIFIED = 1e-13


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``x`` as one row per vector."""
    flat = batch.column("x").flatten().to_numpy()
    return flat.reshape(batch.num_rows, -1)


def total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all vectors; it gives arrays of one shape for any number of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(matrix(batch)) for batch in batches if batch.num_rows]
        if sums:
            values = np.sum(sums, axis=0).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    sums = rows.select("x").mapInArrow(add, f"at long, value {kind}")
    found = sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    return found.column("value").to_numpy()


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    ``multiply`` gives the product of the covariance with a block of columns.
    """
    draw = np.random.default_rng(size)
    count = min(count, size)
    block = draw.standard_normal((size, min(size, count + max(8, count // 2))))
    before = math.inf
    while True:
        block = np.linalg.qr(block)[0]
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)
        worst = residuals[:count].max()
        if worst <= CERTIFIED * values[0] or values[0] <= 0 or block.shape[1] == size:
            return values[:count], block[:, :count]
        if worst > before / 4:
            extra = draw.standard_normal((size, min(size - block.shape[1], block.shape[1])))
            block, before = np.hstack([block, extra]), math.inf
            continue
        before = worst
        low = max(0.0, values[-1] - residuals[-1])
        centre, half = (values[-1] + low) / 2, max(values[-1] - low, 1e-9 * values[0]) / 2
        last, block = block, (product - centre * block) / half
        for _ in range(DEGREE - 1):
            last, block = block, 2 * (multiply(block) - centre * block) / half - last
            scale = np.abs(block).max()
            last, block = last / scale, block / scale


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """The vectors that take part, as ``vec_id`` and whole numbers ``x``."""
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**40))
    x = F.transform(values, lambda c: F.floor(c * STEPS) + OFFSET)
    return vectors.where((F.size("embedding") > 0) & usable).select("vec_id", x.alias("x"))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component: its ``whitened`` coordinate and what holds for the component.

    ``n`` is the number of vectors, ``deviation`` n² times the squared distance from the mean (null where
    it exceeds a long), ``explained`` the component's share of all variance, and ``identity_error`` the
    largest difference between the covariance of the whitened coordinates and the identity.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    tables = Intermediates(vectors.sparkSession, "whitening")
    rows = tables.table(whole_numbers(vectors), "whole-numbers")
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = common
    rows = rows.where(F.size("x") == size)
    sums = total(rows, lambda x: x.sum(axis=0), "long")

    centred = lambda x: (x * n - sums) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)

        return total(rows, part).reshape(block.shape) / n

    trace = total(rows, lambda x: np.square(centred(x)).sum(axis=0)).sum() / n
    values, block = leading_eigenpairs(multiply, size, components)
    real = values > 1e-12 * trace
    values, block = values[real], block[:, real]
    scaled = block / np.sqrt(values)

    def squares(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scaled
        return white.T @ white

    count = len(values)
    error = float(np.abs(total(rows, squares).reshape(count, count) / n - np.eye(count)).max()) if count else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = matrix(batch)
            away = x * n - sums
            fits = np.square(away.astype(np.float64)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(away).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n, dtype=np.int64)),
                    deviation.take(pa.array(each)),
                    pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(values / trace, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names,
            )

    names = [column.split()[0] for column in schema.split(", ")]
    return rows.mapInArrow(project, schema)


def whiten_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components."""
    return whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
