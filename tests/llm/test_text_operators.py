"""The text operators against brute force, on small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re
import time
import tracemalloc
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseframe.llm import bpe, exact_dedup, jaccard, mixing, nearest, quality, spans, token_counts, tool_calls, warc
from pulseframe.llm.shared import BATCH_BYTES, BATCH_SETTING, Intermediates
from pulseframe.llm.words import CHUNK_BYTES, Words

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, label int"


def texts() -> list[str | None]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(draw.choice(words) for _ in range(n)) for n in (400, 90, 30, 14, 12, 3, 1)]
    near = [t.replace("w1", "v1", 1) for t in base] + [base[0] + " more", base[3].rsplit(" ", 1)[0]]
    shared = [f"start {base[1]} end {draw.random()}" for _ in range(4)]
    return base + near + shared + [base[0].replace(" ", "\n"), base[2], None, "", " \t", "A" * 5000, "be " * 60, "ÄÖ ß 日本 👍"]


@pytest.fixture(scope="module")
def documents(spark):
    """Columns that clash with the operators' own names come along."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 0, "k", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_that_stand_earlier_are_removed(documents, nothing):
    found = {r.doc_id: tuple(r)[1:] for r in spans.remove_spans(documents, spans.repeated_spans(documents)).collect()}
    seen = set()
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        kept = [True] * len(words)
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            if run in seen:
                kept[at : at + 20] = [False] * 20
            seen.add(run)
        left = " ".join(w for w, k in zip(words, kept) if k)
        assert found[i] == (len(words), kept.count(False), hashlib.sha256(left.encode()).hexdigest())
    assert spans.remove_spans(nothing, spans.repeated_spans(nothing)).count() == 0


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_near_duplicates_match_all_pairs(documents, size, threshold):
    sets = {}
    for i, text in enumerate(texts()):
        words = WORD.findall((text or "").lower() if (text or "").isascii() else text or "")
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * float(threshold)) * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents, size, threshold).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_among_quotes(spark):
    """Made-up texts, edited over and over, that all quote one passage."""
    draw = random.Random(8)
    invent = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    quote, made = invent(20), []
    for i in range(160):
        words = list(draw.choice(made)) if i % 8 else invent(draw.randint(150, 250)) + quote
        for _ in range(draw.randint(0, 8) if i % 8 else 0):
            words[draw.randrange(len(words))] = f"v{draw.randrange(10**6)}"
        made.append(words)
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in made]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(made)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(rows).collect()} == dict(enumerate(group))
    assert 20 < len(set(group)) < 150

    alone = rows.where("doc_id % 8 = 0")  # these have nothing but the passage in common
    plan = jaccard.Plan(Fraction("0.8"))
    shared = jaccard.SharedKeys(jaccard.pack_keys(alone, 5, plan))
    assert len(shared.cells) > 0
    assert jaccard.list_keys(alone, 5, plan, shared).count() == 0


def test_near_duplicates_compare_no_connected_copies(spark, monkeypatch):
    """Made-up texts: copies of an original and of a rewritten version, each with two words replaced."""
    draw, copies, compared = random.Random(5), 30, []

    def replaced(words, n):
        places = set(draw.sample(range(len(words)), n))
        return [f"v{draw.randrange(10**6)}" if i in places else w for i, w in enumerate(words)]

    original = [f"w{i}" for i in range(300)]
    version = replaced(original, 13)
    made = [replaced(words, 2) for words in (original, version) for _ in range(copies)]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(made)], "doc_id long, text string")
    compare = jaccard.compare
    monkeypatch.setattr(jaccard, "compare", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(rows).collect()}
    assert found == {i: i // copies * copies for i in range(2 * copies)}
    assert compared[1] < copies


def test_exact_duplicates(documents, nothing):
    normal = [re.sub("[\x20\x09-\x0D]+", " ", t or "") for t in texts()]
    for bucket_rows in (2, 100_000):
        for r in exact_dedup.find_duplicates(documents, bucket_rows).collect():
            text = normal[r.doc_id]
            assert (r.keep_id, r.group_size) == (normal.index(text), normal.count(text))
            assert r.kept == (r.keep_id == r.doc_id) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_duplicates(documents).count() == len(set(normal))
    assert exact_dedup.find_duplicates(nothing).count() == 0


def test_columns_of_any_name_survive_exact_dedup(spark):
    rows = [(1, "a", 1, 2, 3, "x"), (2, "a", 4, 5, 6, "y"), (3, "b", 7, 8, 9, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key int, filter_bits int, kept int, text_sha256 string")
    assert sorted(map(tuple, exact_dedup.drop_duplicates(documents).collect())) == [rows[0], rows[2]]


def test_one_row_of_equal_texts_stays_whatever_its_id(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a  b"), (None, "c"), (None, "c"), (None, "a b"), (2, "d"), (3, "e"), (3, "f")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_duplicates(documents)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b"), (2, "d"), (3, "e"), (3, "f"), (None, "c")]
    found = exact_dedup.find_duplicates(documents).where("kept").collect()
    assert sorted((str(r.doc_id), r.group_size) for r in found) == [("1", 4), ("2", 1), ("3", 1), ("3", 1), ("None", 2)]


def test_bpe_equals_the_library(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, draw = Tokenizer.from_file(path), random.Random(3)
    odd = ["".join(draw.choice("abcdefgéß'1!. Σ\x1ć") for _ in range(40)) for _ in range(500)]
    odd += ["a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "İstanbul", ""]
    odd += ["".join(draw.choice("etaoinshrdé") for _ in range(n)) for n in (499, 501, 3000)] + ["a" * 4001, "ab" * 900]
    for text, (n, ids) in zip(odd, bpe.encoder(path).encode(odd)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert (n, ids) == (len(expected), " ".join(map(str, expected)))
        assert bpe.encoder(path).decode(ids) == library.decode(expected, skip_special_tokens=False)
    encoded = bpe.encode_documents(documents, path, with_ids=True)
    decoded = encoded.select("decoded", bpe.decode_ids("token_ids", path)).collect()
    assert len(decoded) == len(texts()) and all(a == b for a, b in decoded)
    assert bpe.encode_documents(nothing, path).count() == 0


def test_a_word_of_a_million_letters_takes_seconds():
    codec = bpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    draw, start = random.Random(8), time.monotonic()
    codec.encode(["".join(draw.choices("etaoinshrd", k=1_000_000))])
    assert time.monotonic() - start < 60


def test_archives_give_back_every_page(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 3000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n" if i else None, h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, length int")
    tables = Intermediates(spark, "warc-test")
    index = tables.table(warc.write_archives(warc.with_revisits(pages, tables), f"{tables.root}/archives"), "index")
    found = {r.page_id: r for r in warc.read_records(index, f"{tables.root}/archives").collect()}
    assert {i: r.refers_to for i, r in found.items()} == {0: 5, 1: 5, 2: 3, 3: None, 4: None, 5: None}
    assert all(r.payload_bytes == len((html[i] or "").encode()) for i, r in found.items())
    assert bytes(found[4].payload).decode() == html[4] and not found[0].payload
    digests = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, h in enumerate(html)}
    assert {i: r.payload_digest for i, r in found.items()} == digests and all(r.intact for r in found.values())
    tables = Intermediates(spark, "warc-test")
    empty = warc.write_archives(warc.with_revisits(pages.where("false"), tables), f"{tables.root}/archives")
    assert warc.read_records(tables.table(empty, "index"), f"{tables.root}/archives").count() == 0


def test_damaged_records_are_reported():
    member = warc.record_bytes(7, "http://x/7", b"<p>a</p>", warc.payload_digest(b"<p>a</p>"), None)
    assert warc.read_record(member, 7, "http://x/7")["intact"]
    cut = warc.read_record(member[:-9], 7, "http://x/7")
    assert (cut["page_id"], cut["url"], cut["intact"], cut["payload"]) == (7, "http://x/7", False, None)
    other = warc.read_record(warc.record_bytes(7, None, b"<p>b</p>", warc.payload_digest(b"<p>a</p>"), None), 7, None)
    assert not other["intact"] and other["payload_digest"] == warc.payload_digest(b"<p>b</p>")


def test_object_stores_open_under_the_names_spark_uses(monkeypatch):
    opened = []
    monkeypatch.setattr(warc.fs, "FileSystem", type("Files", (), {"from_uri": staticmethod(opened.append)}))
    for scheme in ("s3a", "s3", "hdfs"):
        warc.open_folder(f"{scheme}://bucket/a")
    assert opened == ["s3://bucket/a", "s3://bucket/a", "hdfs://bucket/a"]


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in draw.standard_normal((300, 24))]
    vectors[7:10] = [vectors[0]] * 3
    rows = [*enumerate(vectors), (300, None), (301, [0.0] * 24), (302, [float("nan")] * 24), (303, [1.0, None])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest.nearest(table, F.col("id") % 20 == 0, k=5, block_rows=100).orderBy("query_id", "rank").collect()
    x = np.array(vectors)
    for query in range(0, 300, 20):
        scores = (x * x[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [r.vec_id for r in found if r.query_id == query] == best


def test_quality_scores_tell_held_out_junk(spark):
    draw, rows = random.Random(2), []
    for i in range(400):
        words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(20, 200))]
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if i % 4 == 0 else " ".join(words) + "."))
    documents = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    model = quality.train_quality_model(documents, labels)
    scored = documents.select("doc_id", quality.quality_score(model, "text").alias("score")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 != 0) for r in scored if r.doc_id < 400)
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.train_quality_model(documents, labels.where("false")).constant == 0.5


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("=a", "=x", 100), ("=a", "=y", 900), ("=b", "=z", 1000)], "top string, leaf string, tokens long")
    found = mixing.leaf_budgets(leaves, ["top", "leaf"], {}, budget=1000, epochs=1)
    assert {r.leaf: r.budget for r in found.collect()} == {"=x": 100, "=y": 400, "=z": 500}


def test_mixtures_keep_columns_and_budgets(documents, nothing):
    mixed = mixing.mix_sources(documents, {"source": "source"}, {"source": {"s0": 0.2, "s1": 0.8}})
    assert mixed.columns == [*documents.columns, "mix_epoch"]
    assert mixed.groupBy("doc_id", "mix_epoch").count().where("count > 1").count() == 0
    assert mixing.mix_sources(nothing).count() == 0


def test_mixtures_spend_what_long_documents_leave_over(spark):
    lengths = {"long": [1000, 1000, 1000], "mid": [300] * 10, "short": [7] * 400}
    rows = [(name, "be " * n) for name, sizes in lengths.items() for n in sizes]
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    levels = {"top": "IF(source = 'long', 'a', 'b')", "source": "source"}
    for budget in (900, 2600, 5000):
        mixed = mixing.mix_sources(documents, levels, {}, budget=budget, epochs=1)
        spent = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text") / 3).alias("n")).collect()}
        assert abs(sum(spent.values()) - budget) <= 4
        assert abs(spent.get("long", 0) - budget / 2) <= 500


def test_counts_after_edits_match_a_full_count():
    counts, draw = token_counts.counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), random.Random(4)
    make = lambda n: "".join(draw.choice(["a", " ", "\n", "'re", "1", "é!", "word"]) for _ in range(n))
    for _ in range(200):
        text = make(draw.randint(0, 700))
        tree = token_counts.TextTree(text, counts)
        for _ in range(4):
            start, removed, inserted = draw.randint(0, len(text)), draw.choice([0, 2, 600]), make(draw.choice([0, 1, 90]))
            text = text[:start] + inserted + text[start + removed :]
            tree.edit(start, removed, inserted)
            assert tree.text == text and tree.tokens[1] == len(counts.encoding.encode_ordinary(text))


def test_calls_are_linked_ordered_and_validated(spark):
    calls = [
        (1, 1, "a", "t", '{"n": 1}', "b"), (1, 2, "b", "t", '{"n":2}', None), (1, 3, "c", "t", '{"n":"x"}', "gone"),
        (1, 4, "d", "u", "{}", None), (1, 5, "e", "t", "{", None), (2, 1, "p", "t", '{"n":1}', "q"), (2, 2, "q", "t", '{"n":1}', "p"),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", "one"), (1, "z", None)], "conv_id long, call_id string, content string")
    schema = {"t": {"type": "object", "properties": {"n": {"type": "integer"}}, "required": ["n"]}}
    found = {r.call_id: r for r in tool_calls.format_calls(calls, results, schema).collect()}
    expected = dict(a="ok", b="no_result", c="invalid_arguments", d="unknown_tool", e="invalid_arguments", p="cycle", q="cycle", z="no_call")
    assert {i: r.status for i, r in found.items()} == expected
    assert found["a"].json == '{"call":{"arguments":{"n":1},"id":"a","name":"t"},"result":"one"}'
    assert (found["b"].latest_turn, found["b"].depth) < (found["a"].latest_turn, found["a"].depth)


def test_conversations_may_share_call_ids_and_hold_any_arguments(spark):
    """The arguments are broken on purpose."""
    odd = [r'{"n":"\ud800"}', '{"n":NaN}', '{"n":1e999}', "[" * 100_000, None, '{"n":1}']
    schema = "conv_id long, turn long, call_id string, name string, arguments string, after string"
    calls = [(i, turn, name, "t", text, after) for i, text in enumerate(odd) for turn, name, after in ((1, "x", "y"), (2, "y", None))]
    calls = spark.createDataFrame([*calls, (None, 1, "x", "t", '{"n":1}', None)], schema)
    results = [(i, name, f"{i}{name}") for i in range(len(odd)) for name in "xy"]
    results = spark.createDataFrame([*results, (None, "x", "lost")], "conv_id long, call_id string, content string")
    found = tool_calls.format_calls(calls, results, {"t": {"type": "object"}}).collect()
    assert len(found) == 2 * len(odd) + 2
    for r in found:
        turn = json.loads(r.json, parse_constant=lambda name: pytest.fail(name))
        if r.conv_id is not None:
            assert turn["result"] == f"{r.conv_id}{r.call_id}" and r.depth == (2 if r.call_id == "x" else 1)
            assert r.status == ("ok" if r.conv_id == 5 else "invalid_arguments")
            assert turn["call"]["arguments"] == ({"n": 1} if r.conv_id == 5 else odd[r.conv_id])
    assert {r.status for r in found if r.conv_id is None} == {"no_result", "no_call"}
    assert tool_calls.format_calls(calls.where("false"), results.where("false"), {}).count() == 0


def test_plain_messages_keep_their_turn_and_text(spark):
    rows = [(1, 0, "user", 'say "é"'), (1, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, content string")
    found = {(r.latest_turn, r.status, r.json) for r in tool_calls.format_messages(messages).collect()}
    assert found == {
        (0, "message", '{"message":{"content":"say \\"é\\"","role":"user"}}'),
        (None, "message", '{"message":{"content":null,"role":null}}'),
    }


def test_intermediate_tables_hand_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    before = spark.conf.get(BATCH_SETTING)
    found = [r["size"] for r in Intermediates(spark, "test").table(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 2000 * 10_000
    assert max(found) < 2 * BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING) == before


def most_held(work) -> int:
    """Bytes held at the worst moment of some work, beyond those held before."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashing_words_takes_little_memory():
    text = b"some words " * (CHUNK_BYTES // 11)
    assert most_held(lambda: Words([text], lower=True)) < 12 * len(text)


def test_kept_words_take_little_memory():
    codec = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    letters = random.Random(3)
    made_up = ["".join(letters.choices("etaoinshrd", k=9)) for _ in range(20_000)]

    def learn() -> None:
        for start in range(0, len(made_up), 500):
            codec.encode([" ".join(made_up[start : start + 500])])

    assert most_held(learn) < 180 * len(made_up)
