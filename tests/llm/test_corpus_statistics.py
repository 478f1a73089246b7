"""Phrases, fingerprints and whitening against brute force, on small rows with odd ones among them.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pulseframe.llm import collocations, fingerprints, whitening
from pulseframe.llm.frequent import RANGES, FrequentKeys, SharedKeys, may_be_frequent, pack_ranges

SCHEMA = "doc_id long, text string, lang string, part int, n long, size int, follower string"
LOWER = lambda text: re.sub("[A-Z]", lambda m: m.group().lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Documents with columns that clash with names the operators use."""
    draw = random.Random(11)
    words = ["new", "York", "the", "of", "é", "x-1", "日本", "a'b"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(n))
    texts = [text(draw.randint(0, 80)) for _ in range(60)] + ["state of the art " * 30, "state of the art. " * 9, None, "", " .\n", "👍" * 4000]
    texts += [texts[0], texts[0]]
    return [(7 * i, t, [None, "en", "und", "fr"][i % 4], 1, 1, 1, "f") for i, t in enumerate(texts)]


def best_phrases(rows, longest, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", LOWER(text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and seen[p[i:j]] <= a}
        scored = []
        for p in candidates.keys() - inside:
            a, n = seen[p], words[lang]
            score, cut = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize(("longest", "least", "top"), [(5, 4, 1000), (3, 9, 5)])
def test_phrases_match_a_full_count(spark, rows, longest, least, top):
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), longest, least, top)
    assert sorted(map(tuple, found.collect())) == sorted(best_phrases(rows, longest, least, top))


def test_every_frequent_key_passes_the_filter(spark):
    draw = np.random.default_rng(2)
    keys = draw.integers(-(2**63), 2**63, 3000)
    counts = spark.createDataFrame([(int(k), i % 3) for i, k in enumerate(keys)] + [(int(k), 1) for k in keys], "key long, n long")
    passed = may_be_frequent(FrequentKeys(counts, 3).table(), keys.view(np.uint64))
    assert passed[2::3].all() and passed.sum() <= 1010


def test_every_key_listed_twice_passes_the_filter(spark):
    keys = np.random.default_rng(6).integers(0, 2**64, 3000, dtype=np.uint64)
    lists = [keys[:2000], keys[1000:], np.append(keys[-1:], keys[-1:]), keys[:0]]
    ranges = [tuple(row.values()) for part in lists for row in pack_ranges(part).to_pylist()]
    passed = may_be_frequent(SharedKeys(spark.createDataFrame(ranges, RANGES)).table(), keys)
    assert passed[1000:2000].all() and passed[-1] and passed.sum() <= 1010


def test_fingerprints_estimate_shared_shingles(spark, rows):
    found = {r.doc_id: r for r in fingerprints.compare_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    ordered = sorted(((i, text or "") for i, text, *_ in rows), reverse=True)
    assert len(found) == len(rows)

    def shingles(text):
        words = re.findall("[^\x20\x09-\x0d]+", LOWER(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    def likeness(a, b):
        a, b = shingles(a), shingles(b)
        return len(a & b) / len(a | b) if a | b else 1

    for at, (i, text) in enumerate(ordered):
        after, third = ordered[(at + 1) % len(ordered)][1], len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(found[i].near_edited - likeness(text, edited)) < 0.2
        assert abs(found[i].near_next - likeness(text, after)) < 0.2
    assert found[0].fingerprint == found[7 * (len(rows) - 1)].fingerprint


def test_fingerprints_of_repeated_and_missing_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "d e f"), (None, None), (5, "g h i")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in fingerprints.compare_edits(documents).collect()) == ["1", "1", "5", "None", "None"]
    codes = documents.select("text", fingerprints.fingerprint_column("text").alias("code"))
    alike = codes.alias("a").join(codes.alias("b")).select("a.text", "b.text", fingerprints.likeness_column("a.code", "b.code"))
    assert all((score == 1) == (left == right) for left, right, score in alike.collect())


def test_whitened_coordinates_match_a_full_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((400, 40)) * np.linspace(1, 6, 40)
    odd = [None, [], [1.0], [float("nan")] * 40, [None] * 40, [1e30] * 40]
    rows = [(i, list(map(float, v))) for i, v in enumerate(vectors)] + [(i, v) for i, v in enumerate(odd, 400)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 6).toPandas()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    away = 400 * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / 400**3)
    expected = away / 400 @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    found = found.sort_values(["vec_id", "component"])
    white = found.whitened.to_numpy().reshape(400, 6)
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-9
    assert (found.deviation.to_numpy().reshape(400, 6) == (away**2).sum(axis=1)[:, None]).all()
    assert np.allclose(found.explained[:6], values[::-1][:6] / values.sum()) and found.identity_error.max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    rows = [(i, [1.0, 2.0]) for i in range(5)]
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_empty_tables_give_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(nothing).count() == 0
    assert fingerprints.compare_edits(nothing).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_eigenpairs_of_close_and_repeated_eigenvalues():
    draw = np.random.default_rng(4)
    for spectrum in (np.ones(200), np.linspace(1, 1.001, 200), 0.5 ** np.arange(200), np.append([5.0, 5.0], np.zeros(198))):
        axes = np.linalg.qr(draw.standard_normal((200, 200)))[0]
        covariance = (axes * spectrum) @ axes.T
        values, block = whitening.leading_eigenpairs(lambda q: covariance @ q, 200, 10)
        assert np.allclose(values, np.sort(spectrum)[::-1][:10], atol=1e-10)
        assert np.abs(covariance @ block - block * values).max() < 1e-10
