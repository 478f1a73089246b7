"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and \\x09 to \\x0D. Hashes are the same in every
process, so tasks on different machines agree on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
CHUNK_BYTES = 1 << 20
HASHED_BYTES = 1 << 16  # hashed at once; each takes tens of bytes meanwhile
ODD = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
GRAM_FACTORS = np.random.default_rng(21).integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(int(ODD), HASHED_BYTES + 1)
_INVERSES = _powers(pow(int(ODD), -1, 2**64), HASHED_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of each 64-bit value, so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def chunks(
    batch: pa.RecordBatch, column: str = "text", most_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive rows of a batch as (first row, texts), about a megabyte at a time; null is empty."""
    texts, first, size = [], 0, 0
    for row, value in enumerate(batch.column(column)):
        text = (value.as_py() or "").encode()
        if texts and size + len(text) > most_bytes:
            yield first, texts
            texts, first, size = [], row, 0
        texts.append(text)
        size += len(text) + 1
    if texts:
        yield first, texts


class Words:
    """The words of some texts: ``hashes``, byte ranges ``starts``/``ends``, and where each text's words begin.

    ``breaks`` tells for each byte value whether it separates words; space must be among them.
    """

    def __init__(self, texts: Iterable[bytes], lower: bool = False, breaks: np.ndarray = SPACES):
        texts = list(texts)
        data = np.frombuffer(b" ".join(texts), dtype=np.uint8)
        self.data = LOWER[data] if lower else data
        edges = np.diff(np.concatenate(([True], breaks[self.data], [True])).view(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        borders = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.starts, borders)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            upto = max(at + 1, int(np.searchsorted(self.ends, base + HASHED_BYTES, side="right")))
            out[at:upto] = self._hash_block(at, upto, base)
            at = upto
        return mix(out)

    def _hash_block(self, at: int, upto: int, base: int) -> np.ndarray:
        span = int(self.ends[upto - 1] - base)
        powers = _POWERS if span <= HASHED_BYTES else _powers(int(ODD), span + 1)
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[self.data[base : base + span]] * powers[:span], out=sums[1:])
        starts = self.starts[at:upto] - base
        return (sums[self.ends[at:upto] - base] - sums[starts]) * _INVERSES[np.minimum(starts, HASHED_BYTES)]

    def of(self, text: int) -> np.ndarray:
        """The word hashes of one text."""
        return self.hashes[self.first[text] : self.first[text + 1]]


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; empty if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + count] * GRAM_FACTORS[i]
    return mix(total)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run of words from ``starts`` up to ``ends``, independent of where it stands."""
    powers, inverses = _POWERS, _INVERSES
    if len(words) > HASHED_BYTES:
        powers, inverses = _powers(int(ODD), len(words) + 1), _powers(pow(int(ODD), -1, 2**64), len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(mix(words) * powers[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
