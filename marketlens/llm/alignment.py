"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both token sequences of a text end at byte offsets; where two ends coincide, a
group of tokens closes.  Finding these places merges two sorted lists of ends.
The merge follows the merge path: binary searches on diagonals cut it into
pieces of equal work, whatever mix of short and very long texts lies behind
them.  Pieces are merged on their own, and an end whose two tokens fell into
neighbouring pieces is stitched at their border.

A group's last tokens, one of each side, are linked.  Links that pair the same
two token ids are counted over the whole corpus.  Of linked tokens one's bytes
end with the other's, so the pairs that can occur are no more than the bytes of
both vocabularies together, about half a million for common vocabularies,
however large the corpus is.  Their counts are therefore sent to all tasks.

Defined results: a text that is NULL or empty, or that one of the tokenizers
does not give back byte by byte, has no tokens: all numbers are 0 and the digest
is empty.  Repeated rows count and are aligned each on its own; other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blobs import expand, squeeze
from marketlens.llm.tables import keep, read_corpus, slices

PIECE_TOKENS = 1 << 17
#: How byte-level vocabularies of this kind cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PROBE = " It's 12 o'clock,\n\n  naïve — Straße! 字\t x" * 3


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, the others from U+0100 on, in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level vocabulary; special tokens inside texts are plain text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        special, letters = self.exact.get_added_tokens_decoder(), byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in self.exact.get_vocab().items() if i not in special}
        self.sizes = np.zeros(max(ids.values()) + 1, np.int64)
        self.sizes[list(ids.values())] = [len(token) for token in ids]
        # If ids follow the order of merges, tiktoken gives the same ids several times faster.
        fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.fast = fast if fast.encode_ordinary(_PROBE) == self._exactly(_PROBE).tolist() else None

    def _exactly(self, text: str) -> np.ndarray:
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.int64)

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
            except ValueError:  # its pattern search gives up on very long runs of white space
                pass
        return self._exactly(text)


class PieceTokenizer:
    """A vocabulary of pieces that puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(p) for p in self.pieces])

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


_loaded: dict[tuple, object] = {}


def loaded(kind: type, path: str):
    """The worker's tokenizer for ``path``, loaded once."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def merge_cuts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` values of the merged list come from
    ``a``; of equal values that of ``a`` comes first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_, other = low < high, np.clip(diagonals - 1 - middle, 0, max(len(b) - 1, 0))
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[other])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending lists without repeats hold equal values: places in
    ``a`` and in ``b``."""
    if not len(a) or not len(b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    from_a = merge_cuts(a, b, diagonals)
    from_b, found = diagonals - from_a, []
    for i, j, i_end, j_end in zip(from_a, from_b, from_a[1:], from_b[1:], strict=False):
        if i and j < len(b) and a[i - 1] == b[j]:  # the border fell between the two
            found.append(([i - 1], [j]))
            j += 1
        left, right = a[i:i_end], b[j:j_end]
        if len(left) and len(right):
            at = np.searchsorted(left, right)
            same = np.flatnonzero(left[np.minimum(at, len(left) - 1)] == right)
            found.append((at[same] + i, same + j))
    return tuple(np.concatenate([f[k] for f in found]).astype(np.int64) if found else np.empty(0, np.int64) for k in (0, 1))


class _Groups:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size_a: int, size_b: int):
        self.size_a, self.size_b = size_a, size_b
        self.texts = [b"%d%b" % (i, mark) for size, last in ((size_a, b"|"), (size_b, b";")) for mark in (b",", last) for i in range(size)]

    def written(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> np.ndarray:
        """A code for each token of both sides, group by group."""
        codes = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[at_a] = last_b[at_b] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        codes[np.arange(len(a)) + np.concatenate([[0], at_b + 1])[group_a]] = a + last_a * self.size_a
        codes[np.arange(len(b)) + (at_a + 1)[group_b]] = b + last_b * self.size_b + 2 * self.size_a
        return codes

    def text(self, codes: np.ndarray) -> bytes:
        return b"".join(map(self.texts.__getitem__, codes.tolist()))[:-1]


def _align(a_path: str, b_path: str, with_groups: bool):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = loaded(ByteTokenizer, a_path), loaded(PieceTokenizer, b_path)
        groups = _Groups(len(first.sizes), len(second.sizes))
        for batch in slices(batches, "text"):
            of_a, of_b, nothing = [], [], np.empty(0, np.int64)
            for raw in batch.column("text").to_pylist():
                ids_a, ids_b = nothing, []
                if raw:
                    text = raw.decode()
                    ids_a, ids_b = first.encode(" " + text), second.encode(text)
                    if first.sizes[ids_a].sum() != len(raw) + 1 or b"".join(map(second.pieces.__getitem__, ids_b)) != b" " + raw:
                        ids_a, ids_b = nothing, []
                of_a.append(ids_a)
                of_b.append(np.array(ids_b, np.int64))
            n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (of_a, of_b))
            a, b = np.concatenate(of_a), np.concatenate(of_b)
            # Both sides of a text have the same bytes, so ends agree over all texts at once.
            at_a, at_b = common_ends(np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b]))
            codes, ends = groups.written(a, b, at_a, at_b), np.cumsum(n_a + n_b)
            links = (a[at_a] * len(second.sizes) + b[at_b]).astype(np.uint64)
            cuts = np.searchsorted(at_a, np.concatenate([[0], np.cumsum(n_a)]))
            texts = [groups.text(codes[end - n:end]) for end, n in zip(ends, n_a + n_b, strict=True)]
            n_links = np.diff(cuts)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(n_links),
                pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts]),
                pa.array([t.decode() for t in texts] if with_groups else [None] * len(texts), pa.string()),
                pa.array([squeeze(links[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)], pa.binary()),
            ], names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "links"])
    return align


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's links pair each two ids."""
    pairs, counts, waiting, held = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0

    def summed() -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([pairs, *waiting]), return_inverse=True)
        total = np.bincount(place[len(pairs):], minlength=len(keys)).astype(np.int64)
        total[place[:len(pairs)]] += counts
        return keys, total

    for batch in batches:
        for links in batch.column("links").to_pylist():
            waiting.append(expand(links))
            held += len(waiting[-1])
            if held > 1 << 21:
                pairs, counts = summed()
                waiting, held = [], 0
    pairs, counts = summed()
    yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "n"])


def align_documents(docs: DataFrame, a_path: str, b_path: str, with_groups: bool = False) -> DataFrame:
    """One row per document: (doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256, groups).

    ``a_path`` names a byte-level vocabulary, ``b_path`` one of pieces.  ``n_best``
    counts links whose two ids are paired as often as any ids with the same
    second one, ``count_sum`` adds up how often each link's ids are paired.
    ``groups`` has the ids of all groups, or NULL unless asked for."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    aligned = keep(rows.mapInArrow(
        _align(a_path, b_path, with_groups), "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, links binary"),
        "aligned")
    counted = aligned.select("links").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, counts = (np.array(counted.column(c), np.int64) for c in ("pair", "n"))
    order, size_b = np.argsort(pairs), len(loaded(PieceTokenizer, b_path).sizes)
    pairs, counts = pairs[order], counts[order]
    best = np.zeros(size_b, np.int64)
    np.maximum.at(best, pairs % size_b, counts)
    table = spark.sparkContext.broadcast((pairs, counts, counts == best[pairs % size_b]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, top = table.value
        for batch in batches:
            n_best, total = [], []
            for links in batch.column("links").to_pylist():
                at = np.searchsorted(pairs, expand(links).astype(np.int64))
                n_best.append(int(top[at].sum()))
                total.append(int(counts[at].sum()))
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_groups", "groups_sha256", "groups"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(n_best, pa.int64()), pa.array(total, pa.int64())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "n_best", "count_sum"])

    return aligned.mapInArrow(rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                    "groups string, n_best long, count_sum long")


def alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two general tokenizers in the folder that TOKENIZER_DIR names over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(read_corpus(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
