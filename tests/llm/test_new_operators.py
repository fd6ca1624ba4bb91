"""Alignment, phrases and toxic terms against plain versions.  All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import phrases
from marketlens.llm.alignment import align_documents, byte_letters, common_ends
from marketlens.llm.phrases import collocations, surviving_keys
from marketlens.llm.blobs import squeeze, squeeze_sorted
from marketlens.llm.toxicity import TermAutomaton, context_score, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, row string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "nu") for b in ("ra", "si", "to")]
    rows = [[i, " ".join(draw.choices(words, k=draw.randint(1, 60))).replace("si lo", draw.choice(["si, lo", "si\nlo", "si\tlo"])),
             draw.choice(["en", "de", None])] for i in range(80)]
    rows += [[i, rows[4][1], "en"] for i in range(80, 95)]
    rows += [[95, None, "en"], [96, "", None], [97, " \n ", "de"], [98, "naïve ▁ straße 字🙂 <|endoftext|> </s>\x00", "de"], [None, "en de en", "de"],
             [99, "de en de " * 12, "en"], [99, "de en de " * 12, "en"], [100, "x" * 3000 + " " * 3000, "und"]]
    return [(*r, "r") for r in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.mark.parametrize("piece", [1, 3, 1000])
def test_merge_pieces_find_every_common_end(piece):
    draw = np.random.default_rng(5)
    for _ in range(100):
        a, b = (np.unique(draw.integers(0, 50, draw.integers(0, 40))) for _ in "ab")
        at_a, at_b = common_ends(a, b, piece)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_matches_a_token_by_token_walk(docs, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first, second, letters = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1]), byte_letters()
    first.encode_special_tokens = True
    wanted, pairs = {}, Counter()
    for i, (_, text, *_) in enumerate(texts):
        a = [(x, bytes(letters[c] for c in first.id_to_token(x))) for x in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(x, bytes([int(p[3:5], 16)]) if second.is_byte(x) else p.replace("▁", " ").encode())
             for x, p in ((x, second.id_to_piece(x)) for x in second.encode(text or ""))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        groups, links, size_a, size_b, left, right = [], [], 0, 0, [], []
        a_, b_ = iter(a), iter(b)
        for x, t in a_:
            left.append(x)
            size_a += len(t)
            while size_b < size_a:
                y, u = next(b_)
                right.append(y)
                size_b += len(u)
                if size_b > size_a:
                    break
            if size_a == size_b:
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                links.append((left[-1], right[-1]))
                left, right = [], []
        pairs.update(links)
        wanted[i] = (len(a), len(b), groups, links)
    best = defaultdict(int)
    for (_, y), n in pairs.items():
        best[y] = max(best[y], n)
    rows = Counter((texts[i][0], n_a, n_b, len(g), len(k), sum(pairs[p] == best[p[1]] for p in k), sum(pairs[p] for p in k),
                    hashlib.sha256(";".join(g).encode()).hexdigest() if g else "", ";".join(g)) for i, (n_a, n_b, g, k) in wanted.items())
    found = align_documents(docs, *paths, with_groups=True).collect()
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")
    assert Counter(tuple(r[n] for n in names) for r in found) == rows
    assert align_documents(docs.limit(0), *paths).count() == 0


def plain_collocations(texts, least, cover, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        phrases_ = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        rows = []
        for p, a in phrases_.items():
            if not any(len(q) > len(p) and 100 * b >= cover * a and p in (q[:2], q[1:]) for q, b in phrases_.items()):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase, -a, left, right, sizes[lang], -score


@pytest.mark.parametrize("block", [300, 8 << 20])
def test_phrases_match_plain_counts(docs, texts, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    found = sorted(map(tuple, collocations(docs, least=5, top=20).collect()))
    assert found == sorted(plain_collocations(texts, 5, 50, 20)) and len(found) > 30
    assert collocations(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(2)
    blocks = [np.unique(np.minimum(draw.geometric(0.01, 400), 300).astype(np.uint64), return_counts=True) for _ in range(30)]
    total = Counter()
    for keys, counts in blocks:
        total.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    kept = set(surviving_keys([(squeeze_sorted(k), squeeze(c)) for k, c in blocks], 60).tolist())
    assert {k for k, n in total.items() if n >= 60} <= kept
    assert len(kept) <= sum(total.values()) // 60 + 1


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    terms, draw = ["badger", "badges", "swine", "rat", "gru*"], random.Random(9)
    automaton = TermAutomaton(terms)
    words = ["".join(draw.choices("abdeginrstuw", k=draw.randint(2, 8))) for _ in range(2000)]
    for term in ("badger", "swine", "rat", "grunt"):
        for _ in range(200):
            word, at = list(term), draw.randrange(len(term))
            word[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "e", "E"])
            words.append("".join(word))
    found = {int(s): (int(t), int(e)) for s, _, t, e in zip(*automaton.find(" ".join(words)), strict=True)}
    start = 0
    for word in words:
        low = word.lower()
        whole = min((edits(low, t) for t in terms[:4] if edits(low, t) <= (len(t) >= 5)), default=None)
        wanted = 0 if low.startswith("gru") else whole
        assert found.get(start, (None, None))[1] == wanted, word
        start += len(word) + 1


def test_quotation_lowers_the_score():
    plain, quoted = "you are a badger today", 'the sign said "badger" in red'
    assert context_score(plain, 10, 16) > 0.9 > 0.2 > context_score(quoted, 15, 21)


def test_toxic_terms_are_learned(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "klmnprst" for b in ("ando", "erli", "isun", "otte")]
    line = lambda: draw.choices(words, k=30)
    rows = []
    for i in range(600):
        text = line()
        if i % 5 == 0:
            text[draw.randrange(30)] = draw.choice(["badger", "badger", "swinehund"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, " ".join([*line(), "bagder", "badgr"])), (1001, None), (1002, ""), (None, "badger")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(3, None)], "doc_id long, toxic int")
    scores = {r.row.c0: r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, _, t in rows)
    assert scores[1000] > scores[1001] == scores[1002] and scores[None] > 0.5
    assert train_toxicity(docs, labels.where("toxic = 0")) == 0.0 == train_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs.limit(0), 0.0).count() == 0
