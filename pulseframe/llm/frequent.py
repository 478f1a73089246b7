"""A filter of fixed size for 64-bit keys that occur often in a whole corpus.

Keys are counted exactly, in a shuffle. Those that reach a threshold each set one bit of a table of at
most 16 MB, which every task can hold however large the corpus is. Every frequent key passes the
filter. A few others pass too, more of them the more frequent keys there are, so what comes through
still has to be counted: the filter saves work and decides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.shared import small_batches

BITS = 27
RANGE_BITS = 22
CELL_BITS = 18
RANGES = "range int, slots binary"
MAY_BE_IN = "coalesce(filter_bits & filter_bit, 0) <> 0"


class FrequentKeys:
    """The filter as its non-zero 64-bit cells; small enough to travel with a task."""

    def __init__(self, counts: DataFrame, least: int):
        """``counts`` has ``key`` and ``n``, and may hold a key in many rows."""
        frequent = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        slot = F.shiftrightunsigned("key", 64 - BITS)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(F.lit(63)).cast("int"))
        cells = frequent.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.cells = cells.column("cell").to_numpy()
        self.bits = cells.column("bits").to_numpy().view(np.uint64)

    def table(self) -> np.ndarray:
        """All cells, for look-ups in a task."""
        out = np.zeros(1 << (BITS - 6), dtype=np.uint64)
        out[self.cells] = self.bits
        return out


class SharedKeys(FrequentKeys):
    """The same filter for keys listed at least twice, without a row for every key.

    A task sorts its keys by 1,024 ranges and packs the first 32 bits of each into three bytes beside the range. The
    task that owns a range keeps one bit for what it has seen and one for what it has seen again, so its
    memory does not depend on the number of keys.
    """

    def __init__(self, ranges: DataFrame):
        """``ranges`` has the rows of ``pack_ranges``, as a table of ``RANGES``."""
        packed = ranges.repartition("range").sortWithinPartitions("range")
        with small_batches(ranges.sparkSession):
            cells = packed.mapInArrow(_seen_twice, "cell long, bits long").toArrow()
        self.cells = cells.column("cell").to_numpy()
        self.bits = cells.column("bits").to_numpy().view(np.uint64)


def pack_ranges(keys: np.ndarray) -> pa.RecordBatch:
    """Some keys, packed by range."""
    slots = np.sort((keys >> np.uint64(32)).astype("<u4"))
    ranges, first = np.unique(slots >> RANGE_BITS, return_index=True)
    low = slots.view(np.uint8).reshape(-1, 4)[:, :3]  # the third byte's top bits repeat the range
    parts = [part.tobytes() for part in np.split(low, first[1:])] if len(slots) else []
    return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), pa.array(parts, pa.binary())], ["range", "slots"])


def _seen_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def cells() -> pa.RecordBatch:
        marks = np.zeros(1 << (RANGE_BITS + BITS - 32), dtype=bool)
        marks[np.flatnonzero(twice) >> (32 - BITS)] = True
        bits = np.packbits(marks, bitorder="little").view(np.int64)
        filled = np.flatnonzero(bits)
        return pa.RecordBatch.from_arrays([pa.array(filled + current * len(bits)), pa.array(bits[filled])], ["cell", "bits"])

    current, once, twice = None, None, None
    for batch in batches:
        for number, part in zip(batch.column("range").to_pylist(), batch.column("slots")):
            if number != current:
                if current is not None:
                    yield cells()
                current, once, twice = number, np.zeros(1 << RANGE_BITS, dtype=bool), np.zeros(1 << RANGE_BITS, dtype=bool)
            low = np.frombuffer(part.as_py(), dtype=np.uint8).reshape(-1, 3).astype(np.int64)
            slots = (low[:, 0] | low[:, 1] << 8 | low[:, 2] << 16) & ((1 << RANGE_BITS) - 1)
            twice[slots[1:][slots[1:] == slots[:-1]]] = True
            twice[slots[once[slots]]] = True
            once[slots] = True
    if current is not None:
        yield cells()


def may_be_frequent(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key whether it passes the filter."""
    slots = keys >> np.uint64(64 - BITS)
    bits = table[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))
    return (bits & np.uint64(1)).astype(bool)


def with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``. Rows that a filter rules out are not shuffled."""
    return may_match(documents, ids, "doc_id").join(ids, "doc_id", "left_semi")


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``. Rows that a filter rules out are not shuffled."""
    others = may_match(documents, ids, "doc_id")
    return cannot_match(documents, ids, "doc_id").union(others.join(ids, "doc_id", "left_anti").select(documents.columns))


def may_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All rows whose ``column`` is in ``keys``, and some others."""
    return _filtered(rows, keys, column).where(MAY_BE_IN).select(rows.columns)


def cannot_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows that ``may_match`` leaves out. None of them has its ``column`` in ``keys``."""
    return _filtered(rows, keys, column).where(f"NOT ({MAY_BE_IN})").select(rows.columns)


def _filtered(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows with the filter's cell for each. Its table has 2^18 rows at most, which all tasks get."""
    place = F.xxhash64(column)
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int"))
    cells = keys.groupBy(cell.alias("filter_cell")).agg(F.bit_or(bit).alias("filter_bits"))
    marked = rows.withColumns({"filter_place": cell, "filter_bit": bit})
    return marked.join(F.broadcast(cells), F.col("filter_place") == F.col("filter_cell"), "left")
