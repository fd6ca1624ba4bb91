"""Packing by powers of two: no sequence crosses documents.

A document's tokens are cut into pieces whose lengths are powers of two: as
many pieces of ``max_length`` as fit, then the binary digits of the rest, from
long to short.  Each piece is a whole sequence.  Sequences of equal length form
a bucket, so a batch drawn from one bucket needs no padding and no attention
mask between documents.

Words repeat, so each Python worker remembers the tokens of up to
``REMEMBERED`` words and runs the tokenizer on new words only.  Texts handled
together that have more distinct words than that are remembered whole meanwhile.

Defined results: a NULL text counts as empty and gives one piece with the end
token; repeated rows are packed each on its own; other columns are ignored; an
empty table gives no sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus, slices

REMEMBERED = 1_000_000
_PLAIN = re.compile(r"([^\W\d_]+)([.,]?)")
#: In lower case these are special tokens, in any other plain text, so texts with them keep their case.
_SPECIAL = re.compile(rb"<\|(?:start|end)oftext\|>", re.IGNORECASE)


class WordTokenizer:
    """Token ids of texts under a tokenizer that treats white-space separated
    words apart, lower-cases them and marks word ends."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        #: Words of which is known that a mark after them is a token of its own.
        self.stems: set[str] = set()

    def _encode(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, "<u4")

    def learn(self, words: set[bytes]) -> None:
        """Tokenize words not seen before.  Words of letters, perhaps with one
        mark at the end, go to the tokenizer together and are told apart by
        their word-end tokens; the others go one by one."""
        marks = {m: self._encode(m).tobytes() if m else b"" for m in ("", ".", ",")}
        stems: dict[str, list[tuple[bytes, str]]] = {}
        single = []
        for word in words:
            plain = _PLAIN.fullmatch(word.decode())
            if plain and plain[1] in self.stems:
                self.words[word] = self.words[plain[1].encode()] + marks[plain[2]]
            elif plain and plain[1].isalpha():
                stems.setdefault(plain[1], []).append((word, plain[2]))
            else:
                single.append(word)
        names = list(stems)
        for low in range(0, len(names), 2000):
            part = names[low:low + 2000]
            ids = self._encode(" ".join(part))
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) != len(part) or cuts[-1] != len(ids):
                single += [word for name in part for word, _ in stems[name]]
                continue
            raw, start = ids.tobytes(), 0
            for name, end in zip(part, (cuts * 4).tolist(), strict=True):
                self.words[name.encode()] = raw[start:end]
                self.stems.add(name)
                for word, mark in stems[name]:
                    self.words[word] = raw[start:end] + marks[mark]
                start = end
        for word in single:
            self.words[word] = self._encode(word.decode()).tobytes()

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        split = [text.split() if _SPECIAL.search(text) else text.lower().split() for text in texts]
        new = {word for words in split for word in words if word not in self.words}
        if new and len(self.words) + len(new) > REMEMBERED:  # forget all, then learn every word that these texts need
            self.words, self.stems, new = {}, set(), {word for words in split for word in words}
        if new:
            self.learn(new)
        ids = self.words
        return [b"".join([ids[word] for word in words]) for words in split]


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def binary_lengths(tokens: int, max_length: int) -> list[int]:
    """Piece lengths of a document: full pieces, then descending powers of two."""
    full, rest = divmod(tokens, max_length)
    return [max_length] * full + [1 << b for b in range(max_length.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_token: int, max_length: int = 4096,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per sequence: (doc_id, start, length, ids, doc_tokens,
    sequence_id, bucket).  ``ids`` holds little-endian 32-bit token ids, and
    ``bucket`` is the binary logarithm of the length."""
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequence = word_tokenizer(tokenizer_path), TaskContext.get().partitionId() << 40
        end = np.array([end_token], "<u4").tobytes()
        for batch in slices(batches, "_text"):
            doc, start, length, ids, total = [], [], [], [], []
            coded = tokenizer.encode_all(batch.column("_text").to_pylist())
            for name, raw in zip(batch.column("_id").to_pylist(), coded, strict=True):
                raw, at = raw + end, 0
                for n in binary_lengths(len(raw) // 4, max_length):
                    doc.append(name)
                    start.append(at)
                    length.append(n)
                    ids.append(raw[4 * at:4 * (at + n)])
                    total.append(len(raw) // 4)
                    at += n
            sizes = np.array(length, np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(sizes), pa.array(ids, pa.binary()),
                pa.array(total, pa.int64()), pa.array(np.arange(sequence, sequence + len(sizes))),
                pa.array(np.log2(sizes).astype(np.int32)),
            ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "bucket"])
            sequence += len(sizes)

    rows = docs.select(F.col(doc_id).cast("long").alias("_id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    return rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, bucket int")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens, with a checksum of each piece."""
    packed = pack_documents(read_corpus(spark, data_dir, "documents"), default_tokenizer(), end_token=2)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"), "bucket")
