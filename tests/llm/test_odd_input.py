"""Odd input to the corpus operators: clashing columns, sources without words,
texts that tokenizers treat specially, broken JSON and empty tables.  All rows here
are made up for these tests."""

import random

import numpy as np
import pytest

from marketlens.llm import packing
from marketlens.llm.embeddings import link_vectors
from marketlens.llm.exact_dedup import drop_exact_copies
from marketlens.llm.language_model import score_documents
from marketlens.llm.mixing import document_copies, mixed_documents
from marketlens.llm.near_copies import _leaf_pairs, drop_near_copies, near_copy_groups
from marketlens.llm.packing import default_tokenizer, pack_documents
from marketlens.llm.quality import good_documents
from marketlens.llm.revisits import canonical_url, resolve_revisits
from marketlens.llm.tool_calls import link_calls

CLASHING = ["_hash", "_t", "_i", "_n", "_copies", "hash", "row", "i"]


@pytest.fixture(scope="module")
def clashing(spark):
    rows = [(i, f"line {i} of a text with words {i * 7}\nand more", "ab"[i % 2], *[f"{c}{i}" for c in CLASHING]) for i in range(20)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string", *[f"{c} string" for c in CLASHING]]))


def test_clashing_columns_pass_every_stage(spark, clashing):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    given = {tuple(r) for r in clashing.collect()}
    for stage in (lambda d: good_documents(d, labels), drop_exact_copies, drop_near_copies, mixed_documents):
        kept = stage(clashing)
        assert kept.schema.names == clashing.schema.names
        rows = {tuple(r) for r in kept.collect()}
        assert rows and rows <= given
    assert pack_documents(clashing, default_tokenizer(), 2).select("doc_id").distinct().count() == 20


def test_a_source_without_words_is_not_taken(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, None, "a"), (3, "one two three", "b"), (4, "four five", None)], "doc_id long, text string, source string")
    taken = {u.doc_id: u.copies + u.more for u in document_copies(docs).collect()}
    assert taken[1] == taken[2] == 0 and taken[3] > 0
    assert {r.doc_id for r in mixed_documents(docs).collect()} <= {3, 4}
    assert {u.copies for u in document_copies(docs.where("source = 'a'")).collect()} == {0}


def test_packing_gives_the_tokenizers_ids_in_any_order():
    tokenizer, draw = packing.WordTokenizer(default_tokenizer()), random.Random(7)
    letters = [*"abcdXYZ.,!?'0123", "İ", "ß", "é", "é", "字", "ﬁ", "²", "Ⅷ", "ª", "­", "​", "ǅ", "Σ", "ς", "🙂", "م"]
    special = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "<|startoftext|>"]
    texts = ["İ", "İ.", "İ,"]
    for _ in range(4000):
        words = ["".join(draw.choices(letters, k=draw.randint(1, 5))) for _ in range(draw.randint(1, 5))]
        if draw.random() < 0.05:
            words.insert(0, draw.choice(special))
        texts.append(" ".join(words))
    for start in range(0, len(texts), 50):
        part = texts[start:start + 50]
        for text, ids in zip(part, tokenizer.encode_all([t.encode() for t in part]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_odd_arguments_are_invalid_not_fatal(spark):
    given = {"a": '{"x": "\\ud800"}', "b": '{"x": NaN}', "c": '{"x": 1e999}', "d": '{"x": null}', "e": '{"x": "ok"}', "f": '{"\\udfff": 1}', "g": '{"x": 3}'}
    schema = "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>"
    calls = spark.createDataFrame([(1, k, i, "t", v, None) for i, (k, v) in enumerate(given.items())] * 2, schema)
    results = spark.createDataFrame([(1, "a", 9, "r")] * 2, "conv_id long, call_id string, turn long, content string")
    found = {r.call_id: r for r in link_calls(calls, results, {"t": {"properties": {"x": {"type": ["string", "null"]}}}}).collect()}
    assert {k for k, r in found.items() if r.valid} == {"d", "e"} and len(found) == len(given)
    assert found["g"].errors == ["x: not string or null"] and "NaN" in found["b"].json
    assert link_calls(calls.limit(0), results.limit(0), {}).count() == 0


def test_only_slashes_of_the_path_are_cut(spark):
    urls = ["http://a.org/login?next=/", "http://a.org/login?next=", "http://a.org/login/?next=", "https://www.a.org//", "a.org", "a.org/x/?a?b/"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in frame.select(canonical_url(frame.url)).collect()] == [
        "a.org/login?next=/", "a.org/login?next=", "a.org/login?next=", "a.org", "a.org", "a.org/x?a?b/"]


def test_repeated_revisits_and_equal_times(spark):
    schema = "record_id long, url string, time long, kind string, headers array<struct<name:string,value:string>>"
    rows = [(1, "a.org", 5, "response", None), (2, "a.org", 5, "response", None), (3, "a.org", 5, "revisit", None), (3, "a.org", 5, "revisit", None)]
    assert [r.original_id for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()] == [2, 2]
    assert resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, held boolean")
    assert score_documents(docs, "held").count() == near_copy_groups(docs).count() == drop_near_copies(docs).count() == 0
    assert pack_documents(docs, default_tokenizer(), 2).count() == mixed_documents(docs).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_inner_nodes_lose_no_pair_of_leaves(spark):
    draw = random.Random(3)
    leaves = []
    for leaf in range(300):
        size = 40 + leaf // 3
        leaves.append((leaf // 280, (leaf % 2 << 32) + leaf, size, size + 3, [draw.randint(0, 4) + size // 32 for _ in range(32)]))
    frame = spark.createDataFrame(leaves, "region long, leaf long, smallest long, largest long, top array<int>")
    near = lambda a, b: (a[3] * 100 >= b[2] * 90 and b[3] * 100 >= a[2] * 90
                         and sum(map(min, a[4], b[4])) * 190 >= (a[2] + b[2]) * 90)
    wanted = {(a[1], b[1]) for a in leaves for b in leaves if a[0] == b[0] and a[1] < b[1] and near(a, b)}
    for levels in (0, 1, 2):
        assert {tuple(r) for r in _leaf_pairs(frame, 90, levels).collect()} == wanted
    assert 0 < len(wanted) < 280 * 140
