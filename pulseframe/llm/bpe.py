"""Byte-pair encoding by proposal and check, for vocabularies whose words end in a marked token.

Each new word is first cut greedily into the longest vocabulary entries. A cut is what the merges
would give exactly if no merge can ever cross a border between two neighbouring tokens, so all
distinct neighbouring pairs of a batch are tested at once. Only words with a failing pair go through
the merges, one merge at a time in each of them; long ones take theirs from a queue, so that a word of a million
letters takes seconds. Results per word are kept, as texts repeat most of their words. Decoding starts from the ids.

Texts are normalised and split as the vocabulary file says: NFC, white space, lower case, then
contractions, runs of letters, single digits and runs of symbols. Texts with characters beyond
Latin letters use the tokenizers library for these two steps, whose Unicode tables decide. Null and
empty texts have no tokens and decode to an empty text.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.shared import read_table
from pulseframe.llm.words import chunks

WORD_END = "</w>"
VOCABULARY = "word_bpe_49k.json"
NEVER = np.iinfo(np.int32).max
ID_BITS = 20
UNMERGED = NEVER << ID_BITS
KEPT_WORDS = 100_000
ENCODED_TOGETHER = 128
LONG_WORD = 500

# The split pattern of the vocabulary file, written out for characters below U+0180.
_LETTERS = "a-zªµºÀ-ÖØ-öø-ſ"
_DIGITS = "0-9²³¹¼-¾"
_WHITE = "\t-\r \u0085 "
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_WHITE}{_LETTERS}{_DIGITS}]+")
BEYOND_LATIN = re.compile("[^\u0000-ſ]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordEncoder:
    """Encodes single words with the merges of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        self.path = path
        model = definition["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.texts = {str(i): t for t, i in (self.ids | self.special).items()}
        self.names = {int(i): i for i in self.texts}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.characters = byte_characters()
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[left], self.ids[right]] = rank << ID_BITS | self.ids[left + right]
        self._prepare_pairs()
        self._prepare_proposals()
        self.known: dict[str, str] = {}  # the ids of each word, joined by spaces
        self.earlier: dict[str, str] = {}

    def _prepare_proposals(self) -> None:
        """Entries that may stand inside and at the end of a word, and how long those with a given start are."""
        fit = {t: i for t, i in self.ids.items() if self.proposable[i]}
        self.last = {t.removesuffix(WORD_END): i for t, i in fit.items() if t.endswith(WORD_END) and t != WORD_END}
        self.longest_last = max(map(len, self.last), default=0)
        self.inner = {t: i for t, i in fit.items() if not t.endswith(WORD_END)}
        self.reach: dict[str, int] = {}
        for text in self.inner:
            self.reach[text[:3]] = max(self.reach.get(text[:3], 1), len(text))

    def _prepare_pairs(self) -> None:
        """Per token, what its border symbols are as merges build it up, and until which merge each lasts."""
        size = self.size = max(self.ids.values()) + 1
        pairs = sorted((left * size + right, merge) for (left, right), merge in self.merges.items())
        self.pair_keys, self.pair_merges = np.array(pairs, dtype=np.int64).reshape(-1, 2).T.copy()
        self.proposable = np.zeros(size, dtype=bool)
        for token, merged in zip(self.ids.values(), self._merge([self._symbols(text) for text in self.ids])):
            self.proposable[token] = len(merged) == 1
        halves: dict[int, tuple[int, int, int]] = {}
        for (left, right), merge in self.merges.items():
            halves.setdefault(merge & (1 << ID_BITS) - 1, (merge >> ID_BITS, left, right))
        sides: list[list[list[tuple[int, int]]]] = [[[] for _ in range(size)] for _ in range(2)]
        for token in self.ids.values():
            for side in (0, 1):
                at, until = token, NEVER
                while True:
                    sides[side][token].append((at, until))
                    if at not in halves:
                        break
                    until, at = halves[at][0], halves[at][1 + side]
        depth = max(len(s) for side in sides for s in side)
        self.borders = []
        for side in sides:
            symbol, until = np.full((size, depth), -1, dtype=np.int32), np.full((size, depth), -1, dtype=np.int32)
            for token, steps in enumerate(side):
                for i, step in enumerate(steps):
                    symbol[token, i], until[token, i] = step
            self.borders.append((symbol, until))

    def _symbols(self, text: str) -> list[int]:
        ended = text.endswith(WORD_END) and text != WORD_END
        letters = list(text.removesuffix(WORD_END) if ended else text)
        if ended:
            letters[-1] += WORD_END
        return [self.ids[c] for c in letters]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of symbols, the merge that joins them: its rank, and the new symbol in the low bits."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_merges[at], UNMERGED)

    def _merge(self, words: list[list[int]]) -> list[list[int]]:
        """Applies the merges to the symbols of each word, in order of rank, leftmost first."""
        if not words:
            return []
        symbols = np.array([s for w in words for s in w], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        merges = np.full(len(symbols), UNMERGED)  # of each symbol with the next one of its word
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        merges[inside] = self._joined(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            best = np.repeat(np.minimum.reduceat(merges, starts), sizes)
            more = best < UNMERGED
            if not more.all():
                done.append((owner[~more], symbols[~more]))
                symbols, owner, merges, best = symbols[more], owner[more], merges[more], best[more]
            at = np.flatnonzero(merges == best)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            symbols[at] = merges[at] & (1 << ID_BITS) - 1
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            symbols, owner, merges = symbols[kept], owner[kept], merges[kept]
            at -= np.arange(len(at))  # each word before has lost one symbol
            merges[at] = UNMERGED
            changed = np.concatenate((at, at[at > 0] - 1))
            changed = changed[changed + 1 < len(owner)]
            changed = changed[owner[changed] == owner[changed + 1]]
            merges[changed] = self._joined(symbols[changed], symbols[changed + 1])
        owner, symbols = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(owner, kind="stable")
        symbols, ends = symbols[order].tolist(), np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return [symbols[start:end] for start, end in zip([0, *ends], ends)]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one long word: its possible merges wait in a queue, by rank and place."""
        join, end, gone = self.merges.get, len(symbols), -1
        before, following = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(merge, at) for at, pair in enumerate(pairwise(symbols)) if (merge := join(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            merge, at = heapq.heappop(queue)
            right = following[at]
            if right == end or join((symbols[at], symbols[right])) != merge:
                continue  # an earlier merge took one of the two
            symbols[at], symbols[right] = merge & (1 << ID_BITS) - 1, gone
            left, right = before[at], following[right]
            following[at] = right
            if right < end:
                before[right] = at
                if (merge := join((symbols[at], symbols[right]))) is not None:
                    heapq.heappush(queue, (merge, at))
            if left >= 0 and (merge := join((symbols[left], symbols[at]))) is not None:
                heapq.heappush(queue, (merge, left))
        return [s for s in symbols if s != gone]

    def _propose(self, word: str) -> list[int]:
        """Cuts a word, in vocabulary characters, into the longest entries from the left."""
        inner, last, reach = self.inner.get, self.last.get, self.reach.get
        out, at, end = [], 0, len(word)
        while at < end:
            token = last(word[at:]) if end - at <= self.longest_last else None
            if token is not None:
                out.append(token)
                break
            to = min(end - 1, at + reach(word[at : at + 3], 2))
            while (token := inner(word[at:to])) is None:
                to -= 1
            out.append(token)
            at = to
        return out

    def independent(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of neighbouring tokens, whether no merge ever joins across their border."""
        (a, a_until), (b, b_until) = self.borders[1], self.borders[0]
        fine = np.ones(len(left), dtype=bool)
        for i in range(a.shape[1]):
            for j in range(b.shape[1]):
                x, y = a[left, i], b[right, j]
                rows = np.flatnonzero(fine & (x >= 0) & (y >= 0))
                if not len(rows):
                    break
                rank = self._joined(x[rows], y[rows]) >> ID_BITS
                joins = (rank < NEVER) & (rank < a_until[left[rows], i]) & (rank <= b_until[right[rows], j])
                fine[rows[joins]] = False
        return fine

    def learn(self, words: set[str]) -> None:
        """Encodes new words: proposals for all, one check of their distinct pairs, merges for the rest."""
        names = list(words)
        plain = lambda w: w.isascii() and w.isprintable()
        spelled = [w if plain(w) else "".join([self.characters[b] for b in w.encode()]) for w in names]
        proposals = [self._propose(w) for w in spelled]
        flat = np.array([t for p in proposals for t in p], dtype=np.int64)
        owner = np.repeat(np.arange(len(names)), [len(p) for p in proposals])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        failing = np.unique(owner[inside[~self.independent(pairs // self.size, pairs % self.size)[which]]]).tolist()
        for i in failing:
            if len(spelled[i]) > LONG_WORD:
                proposals[i] = self._merge_long(self._symbols(spelled[i] + WORD_END))
        short = [i for i in failing if len(spelled[i]) <= LONG_WORD]
        for i, tokens in zip(short, self._merge([self._symbols(spelled[i] + WORD_END) for i in short])):
            proposals[i] = tokens
        number = self.names.__getitem__
        for name, tokens in zip(names, proposals):
            self.known[name] = " ".join(map(number, tokens))

    @functools.cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _words_beyond_latin(self, text: str) -> list[str]:
        normal = self.library.normalizer.normalize_str(text)
        back = {c: b for b, c in enumerate(self.characters)}
        pieces = self.library.pre_tokenizer.pre_tokenize_str(normal)
        return [bytes(back[c] for c in piece).decode() for piece, _ in pieces]

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if BEYOND_LATIN.search(text):
            return self._words_beyond_latin(text)
        return LATIN_WORDS.findall((text if text.isascii() else unicodedata.normalize("NFC", text)).lower())

    def split(self, text: str) -> list[str]:
        """All words of a text; special tokens stand for themselves, marked by a leading NUL."""
        if "<|" not in text or not self.special_pattern.search(text):
            return self.words(text)
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += [*self.words(text[at : found.start()]), "\0" + found[0]]
            at = found.end()
        return out + self.words(text[at:])

    def decode(self, ids: str) -> str:
        """The text of ids that are joined by spaces. This vocabulary puts a space between any two tokens."""
        return " ".join(map(self.texts.__getitem__, ids.split()))

    def encode(self, texts: list[str]) -> list[tuple[int, str]]:
        """Per text: number of tokens, and their ids joined by spaces."""
        collecting = gc.isenabled()
        gc.disable()  # the many small lists form no cycles, and walking them takes a tenth of the time
        try:
            return self._encode(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[tuple[int, str]]:
        split = [self.split(t) for t in texts]
        if len(self.known) > KEPT_WORDS:  # words that still occur come back from the earlier half
            self.known, self.earlier = {}, self.known
        found = [list(map(self.known.get, words)) for words in split]
        new = {w for words, values in zip(split, found) if None in values for w, v in zip(words, values) if v is None}
        seen = new.intersection(self.earlier)
        self.known.update({w: self.earlier[w] for w in seen})
        new -= seen
        marked = {w for w in new if w[0] == "\0" and w[1:] in self.special}
        if new:
            self.learn(new - marked)
            self.known.update({w: str(self.special[w[1:]]) for w in marked})
        out = []
        for words, values in zip(split, found):
            ids = " ".join([v or self.known[w] for w, v in zip(words, values)])
            out.append((ids.count(" ") + 1 if ids else 0, ids))
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per vocabulary file and process."""
    return WordEncoder(path)


def decode_ids(ids: Column | str, vocabulary: str) -> Column:
    """The text of an array of token ids; null for a null array. Ids beyond the vocabulary are an error."""

    @F.pandas_udf("string")
    def decode(joined: pd.Series) -> pd.Series:
        return joined.map(encoder(vocabulary).decode, na_action="ignore")

    return decode(F.array_join(ids, " "))


def encode_documents(documents: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Encodes and decodes every text.

    Returns ``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the decoded text; with
    ``with_ids`` also the ``token_ids`` and the ``decoded`` text themselves.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids array<int>, decoded string" if with_ids else ""

    def digests(texts: Iterable[str]) -> pa.Array:
        return pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(vocabulary)
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            for first, texts in chunks(batch):
                for start in range(0, len(texts), ENCODED_TOGETHER):
                    counts, ids = zip(*codec.encode([t.decode() for t in texts[start : start + ENCODED_TOGETHER]]))
                    decoded = [codec.decode(i) for i in ids]
                    doc_ids = batch.column("doc_id").slice(first + start, len(counts))
                    columns = [doc_ids, pa.array(counts, pa.int64()), digests(ids), digests(decoded)]
                    if with_ids:
                        numbers = np.array(" ".join(filter(None, ids)).split(), dtype=np.int32)
                        ends = pa.array(np.cumsum([0, *counts]), pa.int32())
                        columns += [pa.ListArray.from_arrays(ends, pa.array(numbers)), pa.array(decoded, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, schema)


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document with the word vocabulary in the folder TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(read_table(spark, tables_dir, "documents"), vocabulary)
