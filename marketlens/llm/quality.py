"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and its two
neighbours: length, word repetition, shares of capitals, symbols and digits,
and whether the line repeats in the document.  The chain also learns how
likely quality changes from line to line.  Forward-backward gives each line's
probability of being good; their mean, weighted by line length, is the
document's quality, which a logistic curve turns into a probability.

Training data are document labels, taken over by every line.  The model is fit
on the driver from a sample of at most ``sample_docs`` labelled documents of at
most ``sample_chars`` characters each; scoring reads every whole text.

Defined results: a NULL text counts as empty, which is one empty line; repeated
rows are scored each on its own; documents whose labels disagree or are NULL
are not learned from.  Without labels of both kinds every document gets the
share of good labels, 1 if there are none.  Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import id_fold, packed_row, read_corpus, slices, unpacked

CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
LETTERS = CAPITALS + bytes(range(97, 123))
PLAIN = LETTERS + DIGITS + b" \t\r\f\v.,'" + bytes(range(128, 256))


def line_counts(text: bytes) -> list[tuple[int, ...]]:
    """Per line: bytes, words, distinct words, words equal to the one before,
    capitals, symbols, digits, and whether an earlier line was the same."""
    seen, rows = set(), []
    for line in text.split(b"\n"):
        words, n = line.split(), len(line)
        rows.append((
            n, len(words), len(set(words)), sum(map(bytes.__eq__, words, words[1:])),
            n - len(line.translate(None, CAPITALS)), len(line.translate(None, PLAIN)),
            n - len(line.translate(None, DIGITS)), line in seen))
        seen.add(line)
    return rows


def line_features(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of every line and its neighbours; ``first`` marks the lines
    that begin a document."""
    size, words = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1)
    own = np.column_stack([
        np.log1p(counts[:, 0]) / 5, np.log1p(counts[:, 1]) / 5, counts[:, 2] / words, counts[:, 3] / words,
        np.minimum(counts[:, 4] / size * 2, 1), np.minimum(counts[:, 5] / size * 5, 1), np.minimum(counts[:, 6] / size * 2, 1),
        np.minimum(size / words / 20, 2), counts[:, 7]])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1]
    before[first] = 0
    after[:-1] = own[1:]
    last = np.append(first[1:], True)
    after[last] = 0
    return np.column_stack([own, before, after, first, last, np.ones(len(own))])


def marginals(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` are the log odds of good from each line's features, ``change``
    the 2x2 log potentials of neighbouring states.  Gives each line's
    probability of good and the expected number of each transition.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    emit = np.column_stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))])
    step, active = np.exp(change), np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t in range(lengths[0]):
        at = starts[:active[t]] + t
        now = emit[at] if t == 0 else (ahead[at - 1] @ step) * emit[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(lengths[0] - 1, 0, -1):
        at = starts[:active[t]] + t
        coming = emit[at] * back[at]
        both = ahead[at - 1][:, :, None] * step * coming[:, None, :]
        total = both.sum((1, 2), keepdims=True)
        pairs += (both / total).sum(0)
        now = coming @ step.T
        back[at - 1] = now / now.sum(1, keepdims=True)
    good = ahead * back
    return good[:, 1] / good.sum(1), pairs


@dataclass(frozen=True)
class LineModel:
    """Weights of the chain, and the logistic curve from mean line quality to
    the probability that a document is good."""

    weights: np.ndarray
    change: np.ndarray
    slope: float
    offset: float

    def documents(self, counts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and mean line quality of documents with ``lengths`` lines each."""
        starts = np.cumsum(lengths) - lengths
        first = np.zeros(len(counts), bool)
        first[starts] = True
        good, _ = marginals(line_features(counts, first) @ self.weights, starts, lengths, self.change)
        size = counts[:, 0] + 1.0
        share = np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts)
        return 1 / (1 + np.exp(-(self.slope * _log_odds(share) + self.offset))), share


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _climb(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with Adam's step sizes."""
    at, mean, square = start, np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at = at + rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-9)
    return at


def fit_lines(counts: list[np.ndarray], labels: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> LineModel:
    """Fit the chain on three quarters of the documents and the logistic curve
    on the rest."""
    parts = np.arange(len(counts)) % 4 == 0
    if len(set(labels[parts])) < 2 or len(set(labels[~parts])) < 2:
        parts = np.zeros(len(counts), bool)
    chosen = [c for c, p in zip(counts, parts, strict=True) if not p]
    lengths = np.array([len(c) for c in chosen])
    starts, rows = np.cumsum(lengths) - lengths, np.concatenate(chosen)
    first = np.zeros(len(rows), bool)
    first[starts] = True
    x, y = line_features(rows, first), np.repeat(labels[~parts], lengths)
    # A document counts once, however many lines it has.
    wanted = np.zeros((2, 2))
    inner = np.flatnonzero(~first)
    np.add.at(wanted, (y[inner - 1], y[inner]), 1)
    size = x.shape[1]

    def gradient(at: np.ndarray) -> np.ndarray:
        good, pairs = marginals(x @ at[:size], starts, lengths, at[size:].reshape(2, 2))
        return np.concatenate([x.T @ (y - good), (wanted - pairs).ravel()]) / len(rows) - penalty * at

    at = _climb(gradient, np.zeros(size + 4), steps, 0.1)
    model = LineModel(at[:size], at[size:].reshape(2, 2), 1.0, 0.0)
    rest, truth = ([c for c, p in zip(counts, parts, strict=True) if p], labels[parts]) if parts.any() else (counts, labels)
    odds = _log_odds(model.documents(np.concatenate(rest), np.array([len(c) for c in rest]))[1])

    def curve(at: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-(at[0] * odds + at[1])))
        return np.array([((truth - p) * odds).mean(), (truth - p).mean()]) - 1e-3 * (at - [1, 0])

    slope, offset = _climb(curve, np.array([1.0, 0.0]), 300, 0.05)
    return LineModel(model.weights, model.change, max(float(slope), 0.05), float(offset))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        rows = [np.array(line_counts(t), np.int64).tobytes() for t in batch.column("_text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(rows, pa.binary())], names=["label", "counts"])


def train_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 4000,
                  sample_chars: int = 100_000) -> LineModel | float:
    """Fit on the documents of ``labels`` (doc_id, quality); a plain number,
    the share of good labels, if these are not of both kinds."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("_label"), F.max("quality").alias("_other")).where("_label = _other")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).select("doc_id", "_label")
    rows = (docs.where(F.char_length("text") <= sample_chars).select("doc_id", F.col("text").cast("binary").alias("_text"))
            .join(F.broadcast(sample), "doc_id").select("doc_id", "_label", "_text")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "_text").limit(sample_docs)
            .select("_label", "_text").mapInArrow(_counted, "label int, counts binary").collect())
    truth = np.array([r["label"] for r in rows], np.int64)
    if len(set(truth)) < 2:
        return float(truth.mean()) if len(truth) else 1.0
    return fit_lines([np.frombuffer(r["counts"], np.int64).reshape(-1, 8) for r in rows], truth)


def score_quality(docs: DataFrame, model: LineModel | float, text: str = "text") -> DataFrame:
    """(row, score, good_share, lines) per document; ``row`` is its packed row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            counts = [line_counts(t) for t in batch.column("_text").to_pylist()]
            lines = np.array([len(c) for c in counts])
            if isinstance(model, float):
                scores = shares = np.full(len(lines), model)
            else:
                scores, shares = model.documents(np.array([row for rows in counts for row in rows], np.int64), lines)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(scores, pa.float64()), pa.array(shares, pa.float64()),
                 pa.array(lines, pa.int64())], names=["row", "score", "good_share", "lines"])

    rows = docs.select(packed_row(docs).alias("row"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(score, f"row {kind}, score double, good_share double, lines long")


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fold 0."""
    return labels.where(id_fold() != 0)


def good_documents(docs: DataFrame, labels: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The documents that the classifier accepts, columns unchanged."""
    scored = score_quality(docs, train_quality(docs, training_labels(labels)))
    return scored.where(F.col("score") >= least_score).select(*unpacked(docs.columns))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; labels of fold 0 are held out."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_quality(docs, training_labels(read_corpus(spark, data_dir, "labels")))
    slim = docs.select("doc_id", "text")
    scored = score_quality(slim, model).select(*unpacked(slim.columns), "score", "good_share", "lines")
    return scored.select("doc_id", (id_fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "good_share", "lines")
