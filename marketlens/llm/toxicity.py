"""Toxic documents, found by a learned lexicon, misspelled terms included.

The lexicon is learned from labelled documents: words, and word stems that many
inflections share, which toxic documents hold far more often than others.  Its
terms form a trie.  Levenshtein automata, one per term, accept words that differ
from it by one letter; intersected with the trie they become a single automaton,
which reads each word of a text once, whatever the size of the lexicon.  A
misspelling that clean documents use is a word of its own and is passed over.

Each term found gets a context score from the words and marks around it: close to
1 where somebody is addressed, low between quotation marks or after a word of
reporting.  Sums of these scores, apart for exact terms, misspelled terms and
quoted ones, enter a logistic curve.

The model is learned from at most ``sample_docs`` labelled documents of at most
``sample_chars`` characters each, equal texts once; scoring reads every whole text.

Defined results: a NULL text counts as empty and gets the score of a text without
terms.  Repeated rows are scored each on its own.  Labels that are NULL or disagree
are not learned from; without labels of both kinds every document gets the share
of toxic ones, 0 if there are none.  Other columns pass through; an empty table
gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import id_fold, keep, packed_row, read_corpus, slices, unpacked

#: Words after which a term is rather reported than said, in English, German, French and Spanish.
REPORTING = frozenset("said says wrote writes called quoted quote sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
#: Words that address somebody, in the same languages.
ADDRESS = frozenset("you your you're du dich dein ihr tu toi ton vous votre tú eres usted".split())
OPENING, CLOSING = "\"“„«‹", "\"”“»›"
STEM_LETTERS = range(4, 9)
#: Shorter terms have too many ordinary neighbours to be looked for misspelled.
MISSPELLED_LETTERS = 5
WINDOW = 60
_WORD = re.compile(r"[^\W_]+")


class TermAutomaton:
    """Finds terms in texts.  A term that ends in ``*`` is a stem: any word that
    starts with it counts.  Whole terms may have one wrong, missing or added letter."""

    def __init__(self, terms: list[str]):
        self.terms = [t.rstrip("*") for t in terms]
        letters = sorted({c for t in self.terms for c in t})
        number = {c: i + 2 for i, c in enumerate(letters)}
        # Classes of characters: 0 ends a word, 1 is any letter or digit that no term has.
        self.classes = np.zeros(1 << 16, np.int16)
        for code in range(1 << 16):
            c = chr(code)
            if c.isalnum():
                self.classes[code] = number.get(c.lower(), 1)
        children, ends, near = [{}], {}, [False]
        for i, term in enumerate(terms):
            whole, node = not term.endswith("*"), 0
            for c in self.terms[i]:
                if number[c] not in children[node]:
                    children[node][number[c]] = len(children)
                    children.append({})
                    near.append(False)
                node = children[node][number[c]]
                near[node] |= whole and len(term) >= MISSPELLED_LETTERS
            ends[node, whole] = i
        near[0] = any(near)
        self.table, self.outcome, self.edits = self._intersected(children, ends, near, len(letters) + 2)

    @staticmethod
    def _intersected(children: list[dict], ends: dict, near: list[bool], classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Transitions between sets of (trie node, edits so far); the term that a
        word ending there is, and its edits."""
        def closed(states: dict[int, int]) -> frozenset:
            for node, edits in list(states.items()):  # a letter of the term is missing
                for child in children[node].values() if edits == 0 else ():
                    if near[child]:
                        states[child] = min(states.get(child, 1), 1)
            return frozenset(states.items())

        start = closed({0: 0})
        known, waiting, table, outcome, cost = {start: 0}, [start], [], [], []
        while waiting:
            here = waiting.pop(0)
            stems = [ends[node, False] for node, edits in here if edits == 0 and (node, False) in ends]
            whole = min(((edits, ends[node, True]) for node, edits in here if (node, True) in ends and (edits == 0 or near[node])), default=(0, -1))
            outcome.append(stems[0] if stems else whole[1])
            cost.append(0 if stems else whole[0])
            row = np.full(classes, -1, np.int32)
            if stems:
                row[1:] = len(table)
            for c in range(1, 0 if stems else classes):
                states: dict[int, int] = {}
                for node, edits in here:
                    if c in children[node]:
                        child = children[node][c]
                        if edits == 0 or near[child]:
                            states[child] = min(states.get(child, edits), edits)
                    if edits == 0 and near[node]:  # an added letter, or a wrong one
                        for other in (node, *(x for x in children[node].values() if near[x])):
                            states.setdefault(other, 1)
                if states:
                    there = closed(states)
                    if there not in known:
                        known[there] = len(known)
                        waiting.append(there)
                    row[c] = known[there]
            table.append(row)
        return np.array(table), np.array(outcome), np.array(cost)

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, term number and edits of every term in a text."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = np.append(self.classes[np.minimum(codes, (1 << 16) - 1)], np.int16(0))
        starts = np.flatnonzero((codes > 0) & (np.concatenate([[0], codes[:-1]]) == 0))
        state, at, done = np.zeros(len(starts), np.int64), starts.copy(), np.full(len(starts), -1)
        live = np.arange(len(starts))
        while len(live):
            letter = codes[at[live]]
            over = live[letter == 0]
            done[over] = state[over]
            live, letter = live[letter > 0], letter[letter > 0]
            state[live] = self.table[state[live], letter]
            at[live] += 1
            live = live[state[live] >= 0]
        found = np.flatnonzero(done >= 0)
        found = found[self.outcome[done[found]] >= 0]
        return starts[found], at[found], self.outcome[done[found]], self.edits[done[found]]


def context_score(text: str, start: int, end: int) -> float:
    """How likely a term at this place is abuse rather than a quotation."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    words = _WORD.findall(before.lower())[-6:]
    opened = max((before.rfind(c) for c in OPENING), default=-1)
    quoted = opened >= 0 and any(c in after for c in CLOSING)
    cues = 2.0 - 3.0 * quoted - 2.0 * (not REPORTING.isdisjoint(words)) + 1.0 * (not ADDRESS.isdisjoint(words))
    return 1 / (1 + math.exp(-cues))


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, spellings that only look like one, and the logistic curve."""

    automaton: TermAutomaton
    ordinary: frozenset[str]
    weights: np.ndarray

    def found(self, texts: list[str]) -> tuple[list[list[dict]], np.ndarray]:
        """The terms in each text, and sums of their context scores."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        joined, terms, sums = "\n".join(texts), [[] for _ in texts], np.zeros((len(texts), 3))
        for start, end, term, edits in zip(*(x.tolist() for x in self.automaton.find(joined)), strict=True):
            if edits and joined[start:end].lower() in self.ordinary:
                continue
            doc = int(np.searchsorted(ends, start, side="right"))
            first = int(ends[doc]) - len(texts[doc]) - 1
            abuse = context_score(texts[doc], start - first, end - first)
            terms[doc].append({"start": start - first, "end": end - first, "term": self.automaton.terms[term], "abuse": abuse})
            sums[doc, 1 if edits else 0] += abuse
            sums[doc, 2] += 1 - abuse
        return terms, sums

    def scores(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.log1p(sums) @ self.weights[:3] + self.weights[3])))


def _terms_of(text: str) -> set[str]:
    """The words of a text and their stems."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEM_LETTERS if n < len(w)}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            counts[label].update(_terms_of(text))
    terms = list(counts[1])  # a term of clean documents only is no candidate, but its number may count elsewhere
    terms += [t for t in counts[0] if t not in counts[1]]
    yield pa.RecordBatch.from_arrays([
        pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()), pa.array([counts[0][t] for t in terms], pa.int64()),
    ], names=["term", "toxic", "clean"])


def surprise(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Likelihood ratio of a term's documents under its own share of toxic ones
    and under the general share; 0 if its own is lower."""
    both = np.maximum(toxic + clean, 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        value = 2 * (np.where(toxic > 0, toxic * np.log(toxic / both / share), 0) + np.where(clean > 0, clean * np.log(clean / both / (1 - share)), 0))
    return np.where(toxic / both > share, value, 0)


def choose_terms(held: np.ndarray, labels: np.ndarray, names: list[str], least: float, most: int) -> list[str]:
    """Greedy cover of the toxic documents.  ``held`` says which document has
    which candidate.  A document counts for less with each term chosen from it, so
    words that merely stand beside others, as in copies, are not chosen.  A stem
    has to cover more than a whole word does."""
    share, chosen = labels.mean(), []
    handicap = np.array([0.95 if n[-1] == "*" else 1.0 for n in names])
    others, toxic = held[labels == 0], held[labels == 1]
    clean = others.sum(0)
    weight = np.ones(len(toxic))
    while len(chosen) < most:
        value = surprise(weight @ toxic, clean, share) * handicap
        best = int(value.argmax())
        if value[best] < least:
            break
        chosen.append(best)
        weight = np.where(toxic[:, best], weight * 0.7, weight)
        root = names[best].rstrip("*")
        # Stems of a chosen term, and words with a chosen stem, have to cover other documents.
        akin = [i for i, n in enumerate(names) if n.startswith(root) or root.startswith(n.rstrip("*"))]
        for side in (toxic, others):
            side[:, akin] &= ~side[:, [best]]
        clean[akin] = others[:, akin].sum(0)
    return [names[i] for i in chosen]


def fit_curve(sums: np.ndarray, labels: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic weights, held near values that suit an exact term, a misspelled
    one and a quoted one, as samples may lack any of these."""
    usual = np.array([6.0, 3.0, 1.0, -4.0])
    x, at = np.column_stack([np.log1p(sums), np.ones(len(sums))]), usual
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ at)))
        slope = x.T @ (labels - p) - 0.5 * (at - usual)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(4)
        step = np.linalg.solve(curve, slope)
        at = at + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return np.append(np.maximum(at[:3], 0), at[3])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000, sample_chars: int = 100_000,
                   most_candidates: int = 2000, most_terms: int = 200) -> ToxicityModel | float:
    """Learn from the documents of ``labels`` (doc_id, toxic); a plain number, the
    share of toxic labels, if these are not of both kinds."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("toxic").cast("int").alias("label"), F.max("toxic").alias("other")).where("label = other")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).select("doc_id", "label")
    texts = keep(docs.where(F.char_length("text") <= sample_chars).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                 .groupBy("text").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
                 .orderBy(F.xxhash64("text"), "text").limit(sample_docs)
                 .select("text", "label", (F.pmod(F.xxhash64("text", F.lit("part")), F.lit(4)) == 0).alias("later")), "toxic-sample")
    shares = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(shares) < 2:
        return float(next(iter(shares), 0))

    # The lexicon comes from three quarters of the sample, the curve from the rest.
    first = texts.where("NOT later").select("text", "label")
    counts = first.mapInArrow(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3 AND toxic > clean")
    candidates = [r["term"] for r in counts.orderBy((F.col("toxic") - 3 * F.col("clean")).desc(), F.length("term").desc(), "term").limit(most_candidates).collect()]
    place = {t: i for i, t in enumerate(candidates)}

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [[place[t] for t in _terms_of(text) if t in place] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(held, pa.list_(pa.int32()))], names=["label", "held"])

    rows = first.mapInArrow(hold, "label int, held array<int>").collect()
    held, truth = np.zeros((len(rows), len(candidates)), bool), np.array([r["label"] for r in rows])
    for i, r in enumerate(rows):
        held[i, r["held"]] = True
    # By chance, the most surprising of ten thousand terms reaches about this.
    terms = choose_terms(held, truth, candidates, 2 * math.log(1e4), most_terms) if len(set(truth)) == 2 and candidates else []
    automaton = TermAutomaton(terms)

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = set()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                starts, ends, _, edits = automaton.find(text)
                words |= {text[s:e].lower() for s, e, n in zip(starts.tolist(), ends.tolist(), edits.tolist(), strict=True) if n}
        yield pa.RecordBatch.from_arrays([pa.array(sorted(words), pa.string())], names=["word"])

    # No more spellings than the automaton accepts.
    clean = {r["word"] for r in first.where("label = 0").select("text").mapInArrow(ordinary, "word string").distinct().collect()}
    model = ToxicityModel(automaton, frozenset(clean), np.array([6.0, 3.0, 1.0, -4.0]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, sums = model.found(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(sums.tolist(), pa.list_(pa.float64()))], names=["label", "sums"])

    rest = texts.where("later").select("text", "label").mapInArrow(summed, "label int, sums array<double>").collect()
    if rest:
        weights = fit_curve(np.array([r["sums"] for r in rest]), np.array([r["label"] for r in rest]))
        model = ToxicityModel(automaton, model.ordinary, weights)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | float, text: str = "text") -> DataFrame:
    """(row, score, terms) per document: ``row`` is its packed row, ``terms`` the
    terms found, with their places in the text and context scores."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("term", pa.string()), ("abuse", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            texts = [t.decode() for t in batch.column("_text").to_pylist()]
            if isinstance(model, float):
                terms, scores = [[] for _ in texts], np.full(len(texts), model)
            else:
                terms, sums = model.found(texts)
                scores = model.scores(sums)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64()), pa.array(terms, kind)], names=["row", "score", "terms"])

    rows = docs.select(packed_row(docs).alias("row"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double, "
                                  "terms array<struct<start:long,end:long,term:string,abuse:double>>")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; labels of fold 0 are held out."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where(id_fold() != 0)
    scored = score_toxicity(docs, train_toxicity(docs, labels)).select(*unpacked(docs.columns), "score", "terms")
    return scored.select("doc_id", (id_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("terms").alias("n_terms"))
