"""Token counts that follow edits without encoding whole texts again.

Each text is cut into pre-tokens, which are encoded independently of each other. A segment tree over
groups of them holds the characters and tokens of every subtree. An edit encodes only the groups it
touches, with a few characters before it as context, up to the first group border that the new text
shares with the old one; from there on nothing changes. Then the sums above these groups are updated.

Null and empty texts have no tokens. Edits of a document apply in the order of ``seq``, each to the text
that the one before it left; positions beyond the end count as the end, and nulls as 0 or no text.
Documents without edits keep their count. Ids should be unique; edits apply to each row of an id.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = 64  # pre-tokens in a leaf
CONTEXT = 4  # characters before an edit that may decide where a pre-token ends
KEPT_WORDS = 250_000


class Counter:
    """Counts the tokens of pre-tokens with a byte-level vocabulary of ranks, keeping the counts."""

    def __init__(self, path: str):
        import regex
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.pattern = regex.compile(PATTERN)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, pieces: list[str]) -> int:
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return sum([self.known[p] for p in pieces])


@functools.lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """One counter per vocabulary file and process."""
    return Counter(path)


class TextTree:
    """A text with a segment tree of the characters and tokens of its groups of pre-tokens."""

    def __init__(self, text: str, counts: Counter):
        self.text, self.counts, self.encoded = text, counts, 0
        pieces = counts.pattern.findall(text)
        groups = [pieces[i : i + GROUP] for i in range(0, len(pieces), GROUP)] or [[]]
        self.leaves = 1 << (len(groups) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, group in enumerate(groups, self.leaves):
            self.chars[i], self.tokens[i] = sum(map(len, group)), counts.count(group)
        for i in range(self.leaves - 1, 0, -1):
            self._sum(i)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replaces ``removed`` characters from ``start`` on."""
        start = min(max(start, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - start)
        first, begin = self._leaf_at(max(0, start - CONTEXT))
        last, end = self._leaf_at(min(start + removed, max(0, len(self.text) - 1)))
        shift = len(inserted) - removed
        end += self.chars[last] + shift
        self.text = self.text[:start] + inserted + self.text[start + removed :]
        pieces, at = [], begin
        for found in self.counts.pattern.finditer(self.text, begin):
            pieces.append(found[0])
            at = found.end()
            while at > end and last + 1 < 2 * self.leaves:
                last += 1
                end += self.chars[last]
            if at == end and at > start + len(inserted):
                break
        else:
            last = 2 * self.leaves - 1
        self.encoded += at - begin
        for leaf in range(first, last + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[first], self.tokens[first] = at - begin, self.counts.count(pieces)
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


def count_after_edits(documents: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``edits`` has ``doc_id``, ``seq``, ``start``, ``removed`` and ``inserted``. Returns ``doc_id``,
    ``n_tokens_before``, ``n_tokens``, ``n_edits`` and ``encoded_chars``, the characters encoded again.
    """
    names = ["doc_id", "n_tokens_before", "n_tokens", "n_edits", "encoded_chars"]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text, changes in zip(*(batch.column(c) for c in ("doc_id", "text", "edits"))):
                tree = TextTree(text.as_py() or "", counts)
                before, changes = tree.tokens[1], changes.as_py() or []
                for change in changes:
                    tree.edit(change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
                rows.append((doc_id.as_py(), before, tree.tokens[1], len(changes), tree.encoded))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(names)
            yield pa.RecordBatch.from_arrays(columns, names)

    change = F.struct("seq", "start", "removed", "inserted")
    changes = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(change)).alias("edits"))
    texts = documents.select("doc_id", "text").join(changes, "doc_id", "left")
    return texts.mapInArrow(update, ", ".join(f"{name} long" for name in names))
