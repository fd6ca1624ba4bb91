"""Corpus operators against plain versions on small invented rows.

The texts, vectors, archive records and tool calls below are made up for these
tests, odd ones included: NULLs, empty and repeated rows, clashing columns.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import packing
from marketlens.llm.blobs import expand, expand_sorted, squeeze, squeeze_sorted
from marketlens.llm.embeddings import link_vectors, takes_copies
from marketlens.llm.exact_dedup import drop_exact_copies, exact_copy_groups, key_directory, split_buckets
from marketlens.llm.language_model import RARE, _Block, _Runs, discounts, score_documents
from marketlens.llm.mixing import document_copies, mixed_documents
from marketlens.llm.near_copies import drop_near_copies, near_copy_groups
from marketlens.llm.packing import binary_lengths, default_tokenizer, pack_documents
from marketlens.llm.quality import score_quality, train_quality
from marketlens.llm.revisits import resolve_revisits
from marketlens.llm.token_files import count_tokens
from marketlens.llm.tool_calls import call_levels, link_calls
from marketlens.llm.words import mixed, shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, source string, key long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = [[i, " ".join(draw.choices(words, k=draw.randint(1, 90))), draw.choice(["a", "b", None])] for i in range(60)]
    for i in range(60, 90):
        copy = rows[i - 50][1].split()
        copy[draw.randrange(len(copy))] = f"new{i}"
        rows.append([i, " ".join(copy), "b"])
    rows += [[90, None, "a"], [91, "", "b"], [92, " \n\t", None], [None, rows[3][1], "a"], [93, rows[3][1] + "  ", "a"],
             [94, "É ß 字", "c"], [95, "one two " * 3000, "c"], [5, rows[5][1], rows[5][2]], [5, rows[5][1], rows[5][2]]]
    return [(*r, 7, "x") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_blobs_round_trip():
    for values in (np.array([], np.uint64), np.array([3, 3, 9, 2**63], np.uint64)):
        assert (expand(squeeze(values)) == values).all() and (expand_sorted(squeeze_sorted(values)) == values).all()


def test_shingles_are_a_sorted_set():
    words = word_hashes(b"a b A B a b c a b")
    ab, ba, bc, ca = (mixed(mixed(words[i:i + 1]) ^ words[i + 1:i + 2])[0] for i in (0, 1, 5, 6))
    assert shingle_hashes(words, 2).tolist() == sorted([ab, ba, bc, ca])
    assert len(shingle_hashes(words[:1], 2)) == 1 and len(shingle_hashes(words[:0], 2)) == 0


def test_exact_copies(docs):
    groups = defaultdict(list)
    for doc, text, *_ in texts():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()].append((-len(text or ""), doc is None, doc or 0))
    found = exact_copy_groups(docs, bucket_bytes=500).collect()
    assert len(found) == len(texts())
    for r in found:
        best = min(groups[r.text_sha256])
        assert (r.keep_id, r.group_size) == (None if best[1] else best[2], len(groups[r.text_sha256]))
    assert Counter(r.text_sha256 for r in found if r.kept) == dict.fromkeys(groups, 1)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copy_groups(docs.limit(0)).count() == 0


def test_buckets_split_until_they_fit():
    directory = split_buckets(np.array([5, 5, 0, 90, 1, 1, 1, 1]), 10)
    assert directory.tolist() == [0, 0, 1, 2, 3, 3, 3, 3]


def test_directory_doubles_for_keys_of_one_prefix(spark):
    rows = lambda keys: spark.createDataFrame([(k << 45, 99) for k in keys], "key long, n_bytes long")
    depth, sizes, directory = key_directory(rows(range(8)), 250, 1)
    assert depth == 18 and sizes[:4].tolist() == [200] * 4 and directory[:4].tolist() == [0, 1, 2, 3]
    assert key_directory(rows([5] * 8), 250, 1)[0] == 16  # one key cannot be split


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_copies_match_all_pairs(docs, shingle, percent):
    rows = [(d, WORD.findall(low(t))) for d, t, *_ in texts()]
    sets = [{tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set() for _, w in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            root[i] = min([root[i], *(root[j] for j, b in enumerate(sets) if a and 100 * len(a & b) >= percent * len(a | b))])
    least = defaultdict(list)
    for (doc, _), r in zip(rows, root, strict=True):
        least[r] += [doc] if doc is not None else []
    wanted = Counter((rows[i][0], len(sets[i]), min(least[root[i]], default=None)) for i in range(len(rows)))
    assert Counter(map(tuple, near_copy_groups(docs, shingle, percent).collect())) == wanted


def test_one_near_copy_stays(docs):
    kept = drop_near_copies(docs, 3, 90)
    groups = near_copy_groups(docs, 3, 90)
    filled = groups.where("n_shingles > 0").select("component_id").distinct().count()
    assert kept.columns == docs.columns
    assert kept.where(F.regexp_count("text", F.lit(WORD.pattern)) > 0).count() == filled


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_matches_plain_katz(spark, docs, order):
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    found = score_documents(docs.withColumn("out", held), "out", order).collect()
    rows = [(d, zlib.crc32(str("" if d is None else d).encode()) % 5 == 1, [*WORD.findall(low(t)), ""]) for d, t, *_ in texts()]
    runs = lambda words, n: [tuple([*[""] * (n - 1), *words][i:i + n]) for i in range(len(words))]
    seen = [Counter(r for _, out, words in rows if not out for r in runs(words, n)) for n in range(1, order + 1)]
    total, after = sum(seen[0].values()), defaultdict(dict)
    for counts in seen:
        for r, c in counts.items():
            after[r[:-1]][r[-1]] = c
    factors = [discounts([sum(v == r for v in c.values()) for r in range(1, RARE + 2)]) for c in seen]
    backoff = {}

    def chance(context, word):
        follow = after.get(context, {})
        if not follow:
            return chance(context[1:], word)
        factor = factors[len(context)]
        below = sum(follow.values()) + all(c > RARE for c in follow.values())
        if word in follow:
            return factor[min(follow[word], RARE + 1)] * follow[word] / below
        if context not in backoff:
            backoff[context] = 1 - sum(factor[min(c, RARE + 1)] * c for c in follow.values()) / below
            if context:
                backoff[context] /= 1 - sum(chance(context[1:], w) for w in follow)
        return backoff[context] * (chance(context[1:], word) if context else 1)

    for context in (("w1",) * (order - 1), max(seen[-1], key=seen[-1].get)[:-1]):
        assert math.isclose(sum(chance(context, w) for w in [None, *after[()]]), 1)
    wanted = sorted((str(d), len(w), round(sum(math.log10(chance(r[:-1], r[-1])) for r in runs(w, order)), 5)) for d, _, w in rows)
    assert sorted((str(r.doc_id), r.n_tokens, round(r.score, 5)) for r in found) == wanted
    assert {r.train_tokens for r in found} == {total}


def test_longer_runs_build_on_shorter_ones():
    texts = [[3, 1, 3, 1, 0], [0], [1, 3, 1, 0], [2, 2, 2, 0]]  # places of words, 0 ends a text
    tokens = np.concatenate(texts)
    block = _Block({
        "answers_1": [{"part": 0, "places": squeeze(np.arange(4, dtype=np.uint64)), "counts": squeeze(np.bincount(tokens))}],
        "lengths": squeeze(np.array([len(t) for t in texts], np.uint32)), "held": [False] * len(texts),
        "tokens": squeeze(tokens.astype(np.uint32))}, np.zeros(1, np.uint64))
    for length in (2, 3, 4):
        plain = [tuple(([0] * length + t[:i + 1])[-length:]) for t in texts for i in range(len(t))]
        ranked, times = sorted(set(plain)), Counter(plain)
        runs = _Runs(block, length, 3, len(tokens))
        assert runs.ranks.tolist() == [ranked.index(r) for r in plain]
        assert runs.learned[runs.run].tolist() == [times[r] for r in plain]
        for part in range(3):
            own = runs.context[runs.cuts[part]:runs.cuts[part + 1]]
            assert runs.contexts(part).tolist() == sorted({*own.tolist(), *runs.everywhere.tolist()})
        block.lengthen(runs, runs.learned)


@pytest.mark.parametrize("cell_rows, share_rows", [(9, 4096), (12, 5), (1000, 7)])
def test_vectors_match_brute_force(spark, cell_rows, share_rows):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 8))
    chain = np.array([[np.cos(a), np.sin(a), *[0] * 6] for a in np.arange(30) * 0.09])  # each is near the next two only
    x = np.concatenate([base, base[:20] + draw.normal(scale=0.08, size=(20, 8)), base[:3], np.repeat(chain, 2, 0)]).astype(np.float32)
    order = draw.permutation(len(x))
    rows = [(int(i), x[i].tolist(), int(i) % 2) for i in order]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, rows[0][1], None), (903, [float("nan")] * 8, 0), (904, [None] * 8, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(6)
    found = {r.vec_id: r for r in link_vectors(vectors, cell_rows=cell_rows, share_rows=share_rows).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    assert [found[i].n_links for i in range(len(x))] == (links.sum(1) - 1).tolist()
    least = np.arange(len(x))
    for _ in x:
        least = np.where(links, least, len(x)).min(1)
    assert [found[i].component_id for i in range(len(x))] == least.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 905))


def test_one_cell_of_two_takes_copies():
    for cells in range(1, 8):
        takes = takes_copies(np.arange(cells), cells)
        assert (takes ^ takes.T ^ np.eye(cells, dtype=bool)).all()
        assert np.ptp(takes.sum(0)) <= 1


def test_mix_meets_targets(docs):
    units = document_copies(docs).collect()
    taken, targets, largest = Counter(), {}, Counter()
    for u in units:
        taken[u.source] += u["size"] * (u.copies * u.rows + u.more)
        targets[u.source], largest[u.source] = u.target, max(largest[u.source], u["size"])
        assert u.copies + (u.more > 0) <= 3
    assert all(abs(taken[s] - t) <= largest[s] for s, t in targets.items())
    assert math.isclose(sum(targets.values()), sum(len(WORD.findall(t or "")) for _, t, *_ in texts()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(u.copies * u.rows + u.more for u in units)
    assert document_copies(docs.limit(0)).count() == 0


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(default_tokenizer()), defaultdict(list)
    for r in pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), default_tokenizer(), 2, 64).collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc, text, *_ in texts():
        if doc is not None:
            assert [i for _, ids in sorted(pieces[doc]) for i in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert binary_lengths(4096 * 2 + 5, 4096) == [4096, 4096, 4, 1]


def test_full_word_memory_keeps_known_words(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 4)
    tokenizer = packing.WordTokenizer(default_tokenizer())
    for text in ("river house", "river stone, tree runs green", "house river", "a b c d e f g river"):
        wanted = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode_all([text.encode()])[0], "<u4").tolist() == wanted


def test_quality_tells_junk_from_prose(spark):
    draw = random.Random(2)
    prose = lambda: "\n".join(" ".join(draw.choices("the of a river house runs green tree and stone".split(), k=12)) + "." for _ in range(4))
    junk = lambda: "\n".join(f"{draw.choice(['BUY', 'WIN'])}!! " * 9 for _ in range(4))
    rows = [(i, junk() if i % 3 == 0 else prose()) for i in range(150)] + [(None, None), (200, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(100)], "doc_id long, quality int")
    scored = {r.row.c0: r.score for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert all((scored[i] >= 0.3) == (i % 3 != 0) for i in range(150)) and 0 <= scored[None] <= 1
    assert train_quality(docs, labels.limit(0)) == 1.0


def test_token_files(spark, scratch_dir):
    ids = [5, 6, 0, 0, 7, 0, 8, 9]
    path = os.path.join(scratch_dir, "tokens.bin")
    np.array(ids, "<u2").tofile(path)
    for size in (2, 6, 1000):
        files = spark.createDataFrame([(f"file://{path}", 16), (None, 4), (f"file://{path}", 16)], "path string, bytes long")
        found = sorted((r.place, r.start, r.n_tokens, r.ended) for r in count_tokens(files, 0, block_bytes=size).collect())
        assert found == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 1, True), (3, 6, 2, False)]


def test_revisits(spark):
    rows = [(1, "http://www.A.org/x/#top", 10, "response", [("ETag", "a"), ("Content-Type", "text/html"), ("Date", "1")]),
            (2, "https://a.org/x", 20, "revisit", [("etag", "W/a"), ("Date", "2"), ("content-type", "no")]),
            (3, "https://a.org/x", 30, "revisit", [("etag", "b")]), (4, "https://a.org/x", 5, "revisit", []),
            (5, None, 5, "revisit", None), (6, "a.org/x", 40, "response", None), (7, "a.org/x", 50, "revisit", None)]
    records = spark.createDataFrame(rows, "record_id long, url string, time long, kind string, headers array<struct<name:string,value:string>>")
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.state, r.original_id) for k, r in found.items()} == {
        2: ("resolved", 1), 3: ("changed", 1), 4: ("missing", None), 5: ("missing", None), 7: ("resolved", 6)}
    assert sorted(map(tuple, found[2].headers)) == [("content-type", "text/html"), ("date", "2"), ("etag", "W/a")]


def test_tool_calls(spark):
    calls = spark.createDataFrame([
        (1, "a", 1, "add", '{"y": 2, "x": 1}', ["b"]), (1, "b", 2, "add", '{"x": "1"}', ["gone"]), (1, "c", 3, "add", "{", ["c"]),
        (2, "a", 1, "none", "{}", None), (None, "a", 1, "add", "{}", None)],
        "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 4, "3"), (1, "z", 5, "?")], "conv_id long, call_id string, turn long, content string")
    tools = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x", "y"]}}
    found = {(r.conv_id, r.call_id): r for r in link_calls(calls, results, tools).collect()}
    assert {k: (r.level, r.state, r.valid) for k, r in found.items()} == {
        (1, "a"): (1, "answered", True), (1, "b"): (0, "open", False), (1, "c"): (None, "open", False), (2, "a"): (0, "open", False)}
    assert found[1, "a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def test_call_levels_are_longest_chains(spark):
    draw = random.Random(8)
    needs = {(1, i): [i + 1] for i in range(40)} | {(1, 40): []}
    for i in range(30):
        needs[2, i] = draw.sample(range(i + 1, 33), min(2, 32 - i)) if i % 3 else [i + 1]
    needs |= {(2, i): [] for i in range(30, 33)}
    # Circles of one, three and two entangled calls, and calls above and beside them.
    needs |= {(3, 0): [0], (3, 1): [2], (3, 2): [3], (3, 3): [1], (3, 4): [1, 9], (3, 5): [6, 7], (3, 6): [5, 7], (3, 7): [5, 6],
              (3, 8): [9], (3, 9): [10], (3, 10): []}

    def level(at, above=()):
        if at in above:
            return math.inf
        return max([1 + level((at[0], n), (*above, at)) for n in needs[at]], default=0)

    rows = [(c, f"{i:02}", i, [f"{n:02}" for n in v]) for (c, i), v in needs.items()]
    found = call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, turn long, needs array<string>")).collect()
    levels = {(r.conv_id, int(r.call_id)): math.inf if r.level is None else r.level for r in found}
    # Walk the second conversation from its end, so that each level is computed once.
    wanted = {}
    for at in sorted(needs, reverse=True):
        wanted[at] = level(at) if at[0] != 2 else max([1 + wanted[2, n] for n in needs[at]], default=0)
    assert levels == wanted
