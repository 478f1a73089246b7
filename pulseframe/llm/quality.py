"""Text quality scores from a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics (length, shares of letters and symbols,
repetition). Per class, the mean and covariance of the labelled rows are summed over all of them on
the executors; the covariances are shrunk towards the pooled one and towards a multiple of the
identity. A score is the logistic of the difference of the two log densities, whose Mahalanobis
terms use the Cholesky factors computed once per fit.

Null and empty texts have defined statistics and so get a score. Labels that are null, or belong to
no document, are left out. If the labelled rows hold one class only, every score is that class; if
there are none, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.shared import read_table
from pulseframe.llm.words import CHUNK_BYTES, Words, grams

PRODUCTION_THRESHOLD = 0.7

# Kinds of bytes: letters in lower case (and all non-ASCII), upper case, digits, white space,
# sentence punctuation, exclamation marks, bars, other symbols.
KINDS = np.zeros(256, dtype=np.int64)
for _kind, _members in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:'\"-?()", b"!", b"|"), start=1
):
    KINDS[list(_members)] = _kind
KINDS[[b for b in range(128) if not chr(b).isalnum() and KINDS[b] == 0]] = 7

N_STATISTICS = 15


def _log_share(part: float, whole: float) -> float:
    return float(np.log(part / whole + 0.002)) if whole else float(np.log(0.002))


def text_statistics(words: Words, text: int, size: int) -> list[float]:
    """The transformed statistics of one of the texts, ``size`` bytes long."""
    own = words.of(text)
    first, last = words.first[text], words.first[text + 1]
    n = len(own)
    if not n:
        return [0.0] * N_STATISTICS
    start, end = words.starts[first], words.ends[last - 1]
    kinds = np.bincount(KINDS[words.data[start:end]], minlength=8)
    lengths = words.ends[first:last] - words.starts[first:last]
    runs = grams(own, 3)
    odd_ends = KINDS[words.data[words.ends[first:last] - 1]]
    return [
        float(np.log1p(n)),
        *(_log_share(kinds[k], end - start) for k in (1, 2, 4, 5, 6, 7)),
        _log_share(np.count_nonzero(own[1:] == own[:-1]), n + 20),
        _log_share(n - len(np.unique(own)), n + 20),
        _log_share(len(runs) - len(np.unique(runs)), len(runs) + 20),
        float(np.log(lengths.mean())),
        float(np.log1p(lengths.std())),
        _log_share(np.count_nonzero(odd_ends >= 5), n),
        _log_share(np.count_nonzero(lengths == 1), n),
        float(np.log(size / n)),
    ]


def _statistics(texts: pd.Series) -> np.ndarray:
    rows, held, size = [], [], 0

    def flush() -> None:
        words = Words(held)
        rows.extend(text_statistics(words, i, len(t)) for i, t in enumerate(held))
        held.clear()

    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            flush()
            size = 0
    if held:
        flush()
    return np.array(rows, dtype=float).reshape(-1, N_STATISTICS)


def statistics_of(text: Column | str) -> Column:
    """The statistics vector of each text."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics(texts)))

    return statistics(text)


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor and log determinant of the covariance."""

    constant: float | None
    priors: tuple = ()
    means: tuple = ()
    whiteners: tuple = ()
    log_determinants: tuple = ()

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(x), self.constant)
        logs = [
            prior - 0.5 * (np.square((x - mean) @ whitener.T).sum(axis=1) + log_det)
            for prior, mean, whitener, log_det in zip(
                self.priors, self.means, self.whiteners, self.log_determinants
            )
        ]
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """Fits on rows of ``x`` (statistics) and ``label`` (0 or 1).

    Only the two classes' sums and sums of products reach Spark's driver.
    """
    d = N_STATISTICS
    sums = [F.sum(F.col("x")[i]) for i in range(d)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(i, d)]
    rows = labelled.groupBy("label").agg(F.count(F.lit(1)), *sums, *products).collect()
    by_class = {int(r[0]): np.array(r[1:], dtype=float) for r in rows}
    if len(by_class) < 2:
        return Discriminant(float(next(iter(by_class), 0.5)))
    upper = np.triu_indices(d)
    counts, means, scatters = [], [], []
    for label in (0, 1):
        n, total, squares = by_class[label][0], by_class[label][1 : d + 1], np.zeros((d, d))
        squares[upper] = by_class[label][d + 1 :]
        squares = squares + np.triu(squares, 1).T
        counts.append(n)
        means.append(total / n)
        scatters.append(squares - np.outer(total, total) / n)
    pooled = sum(scatters) / sum(counts)
    whiteners, log_determinants = [], []
    for n, scatter in zip(counts, scatters):
        covariance = (1 - shrinkage) * scatter / n + shrinkage * pooled
        covariance = (1 - ridge) * covariance + np.eye(d) * (ridge * np.trace(covariance) / d + 1e-6)
        factor = np.linalg.cholesky(covariance)
        whiteners.append(np.linalg.inv(factor))
        log_determinants.append(2 * np.log(np.diag(factor)).sum())
    priors = tuple(float(np.log(n / sum(counts))) for n in counts)
    return Discriminant(None, priors, tuple(means), tuple(whiteners), tuple(log_determinants))


def quality_score(model: Discriminant, text: Column | str) -> Column:
    """The probability that a text is of good quality."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_statistics(texts)))

    return score(text)


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2


def train_quality_model(documents: DataFrame, labels: DataFrame) -> Discriminant:
    """Fits on every labelled document that is not held out."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id"))
    known = known.select("doc_id", F.col("quality").alias("label"))
    return fit_discriminant(documents.select("doc_id", statistics_of("text").alias("x")).join(known, "doc_id"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document; ``predicted`` is 1 from the production threshold on."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_quality_model(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select(
        "doc_id", held_out("doc_id").alias("held_out"), quality_score(model, "text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= PRODUCTION_THRESHOLD).cast("int"))
