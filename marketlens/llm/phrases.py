"""Phrases whose words belong together, with exact counts over a whole corpus.

Counting every run of words takes far more memory than the frequent ones need.
Here each hash partition of the runs first keeps a Misra-Gries summary with more
counters than its mass, the number of runs in it, divided by the least frequency.
Such summaries can be merged, and none loses a run that is frequent enough.  A
second pass over the partition then counts the surviving runs exactly.

Texts are joined into blocks.  A block sends each partition the 64-bit hashes of
its distinct runs with their counts, so no run ever is a row of its own.  For
every frequent run one of the blocks that hold it is asked for its words.  What
follows, the association scores and the choice of phrases, is Spark SQL over
frequent runs only; a part of a frequent phrase is frequent too, so all counts
that a score needs are among them.

Defined results: words are runs of anything but space and tab, A-Z lower-cased;
``. , ; : ! ?`` and line ends separate phrases.  A NULL text counts as empty, a
NULL language as ``und``.  Repeated rows count each on its own; other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marketlens.llm.blobs import expand, expand_sorted, squeeze, squeeze_sorted
from marketlens.llm.tables import keep, keep_bucketed, read_corpus, single_rows, slices
from marketlens.llm.words import mixed, range_cuts

BLOCK_BYTES = 8 << 20
_STOPS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
_STOP = np.uint64(xxh3_64_intdigest(b"."))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join texts, one for each language of a block, with a lone ``.`` wherever a
    phrase must end, and count their words."""
    number, held, texts = TaskContext.get().partitionId() << 32, 0, {}

    def closed() -> pa.RecordBatch:
        joined = [b" . ".join(parts) for parts in texts.values()]
        words = [len(t.translate(None, b".").split()) for t in joined]
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([list(texts)]), pa.array([words], pa.list_(pa.int64())), pa.array([joined], pa.list_(pa.binary()))],
            names=["block", "langs", "words", "texts"])

    for batch in slices(batches, "text"):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text.lower().translate(_STOPS).replace(b".", b" . "))
            held += len(text)
            if held >= BLOCK_BYTES:
                yield closed()
                number, held, texts = number + 1, 0, {}
    if texts:
        yield closed()


def word_runs(lang: str, words: list[bytes], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the places where a run of so many words
    starts, and the runs' hashes."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    start = np.flatnonzero(hashes != _STOP)
    # With the seed of words, the run "en" of language "de" would equal "de" of "en".
    keys = np.full(len(start), xxh3_64_intdigest(lang.encode(), seed=1), np.uint64)
    for n in range(1, longest + 1):
        keys = mixed(keys ^ hashes[start + n - 1])
        yield n, start, keys
        on = start + n < len(hashes)
        on[on] = hashes[start[on] + n] != _STOP
        start, keys = start[on], keys[on]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def merged_summary(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A Misra-Gries summary of at most ``capacity`` counters from the counters of
    several: each loses what the largest one without a place has."""
    keys, counts = summed(keys, counts)
    if len(keys) > capacity:
        counts = counts - np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def surviving_keys(parts: list[tuple[bytes, bytes]], least: int) -> np.ndarray:
    """Among others, all keys whose counts add up to ``least`` or more."""
    capacity = sum(int(expand(c).sum(dtype=np.int64)) for _, c in parts) // least + 1
    keys, counts, waiting, held = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0
    for i, (k, c) in enumerate(parts, 1):
        waiting.append((expand_sorted(k), expand(c).astype(np.int64)))
        held += len(waiting[-1][0])
        if held > capacity or i == len(parts):
            keys, counts = merged_summary(*(np.concatenate(x) for x in zip((keys, counts), *waiting, strict=True)), capacity)
            waiting, held = [], 0
    return keys


def _send_runs(longest: int, bins: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            found = [keys for lang, text in zip(row["langs"], row["texts"], strict=True) for _, _, keys in word_runs(lang, text.split(), longest)]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            cuts = range_cuts(keys, bins)
            rows = [(p, row["block"], squeeze_sorted(keys[a:b]), squeeze(counts[a:b].astype(np.uint32)))
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                names=["bin", "block", "keys", "counts"])
    return send


def _count_frequent(least: int):
    """For partitions that arrive one after the other: exact counts of frequent
    runs, each given to one of the blocks that hold it."""
    def counted(blocks: list[int], parts: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        keys = surviving_keys(parts, least)
        total, holder = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for i, (k, c) in enumerate(parts if len(keys) else []):
            k = expand_sorted(k)
            at = np.minimum(np.searchsorted(keys, k), len(keys) - 1)
            same = keys[at] == k
            total[at[same]] += expand(c)[same]
            holder[at[same]] = i
        order = np.flatnonzero(total >= least)
        order = order[np.argsort(holder[order], kind="stable")]
        cuts = np.searchsorted(holder[order], np.arange(len(parts) + 1))
        rows = [(b, squeeze_sorted(keys[order[i:j]]), squeeze(total[order[i:j]])) for b, i, j in zip(blocks, cuts, cuts[1:], strict=False) if j > i]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int64(), pa.binary(), pa.binary()))], names=["block", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, blocks, parts = None, [], []
        for row in single_rows(batches):
            if row["bin"] != last and parts:
                yield counted(blocks, parts)
                blocks, parts = [], []
            last = row["bin"]
            blocks.append(row["block"])
            parts.append((row["keys"], row["counts"]))
        if parts:
            yield counted(blocks, parts)
    return count


def _spell(longest: int):
    """The words of the runs that a block was asked for."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            asked = np.concatenate([expand_sorted(a["keys"]) for a in row["asked"]])
            counts = np.concatenate([expand(a["counts"]) for a in row["asked"]])
            order = np.argsort(asked)
            asked, counts = asked[order], counts[order]
            for lang, text in zip(row["langs"], row["texts"], strict=True):
                words = text.split()
                for n, start, keys in word_runs(lang, words, longest):
                    at = np.minimum(np.searchsorted(asked, keys), len(asked) - 1)
                    here = np.flatnonzero(asked[at] == keys)
                    which, first = np.unique(at[here], return_index=True)
                    phrases = [b" ".join(words[i:i + n]).decode() for i in start[here[first]].tolist()]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                        pa.array([n] * len(phrases), pa.int32()), pa.array(counts[which])], names=["lang", "phrase", "n_words", "f"])
    return spell


def frequent_runs(docs: DataFrame, least: int = 10, longest: int = 3) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n_words, f) of every run of up to ``longest`` words that
    occurs ``least`` times or more in its language; and (lang, n), the number of
    words of each language."""
    bins = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = keep_bucketed(texts.mapInArrow(
        _blocks, "block long, langs array<string>, words array<long>, texts array<binary>"), "block", "phrase-blocks", "zstd")
    sizes = blocks.select(F.explode(F.arrays_zip("langs", "words")).alias("s")).groupBy(F.col("s.langs").alias("lang")).agg(F.sum("s.words").alias("n"))
    sent = blocks.select("block", "langs", "texts").mapInArrow(_send_runs(longest, bins), "bin int, block long, keys binary, counts binary")
    frequent = sent.repartition(bins, "bin").sortWithinPartitions("bin").mapInArrow(
        _count_frequent(least), "block long, keys binary, counts binary")
    asked = keep(frequent, "phrase-runs").groupBy("block").agg(F.collect_list(F.struct("keys", "counts")).alias("asked"))
    spelled = blocks.select("block", "langs", "texts").join(asked, "block").select("langs", "texts", "asked").mapInArrow(
        _spell(longest), "lang string, phrase string, n_words int, f long")
    return keep(spelled, "phrase-counts"), sizes


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, cover_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut where its parts, which occur ``l`` and
    ``r`` times, are least bound: ``score`` is a million times a * a / (l * r).
    Phrases are left out if a longer one around them has ``cover_percent`` of
    their occurrences or more."""
    runs, sizes = frequent_runs(docs, least, longest)
    phrases = runs.where("n_words > 1").select("lang", "phrase", "n_words", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda name, count: runs.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    k, number = F.col("k"), lambda c: F.col(c).cast("decimal(19,0)")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .withColumns({"left": _part(F.lit(1), k), "right": _part(k + 1, F.col("n_words") - k)})
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
            .withColumns({"above": (number("a") * number("a")).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), "below": number("l") * number("r")})
            .withColumn("score", F.expr("above div below")))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    length = F.explode(F.sequence(F.lit(2), F.col("n_words") - 1))
    inner = phrases.where("n_words > 2").withColumn("length", length).withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("length") + 1)))
    around = inner.select("lang", _part(F.col("first"), F.col("length")).alias("phrase"), F.col("a").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * cover_percent))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language over all documents."""
    return collocations(read_corpus(spark, data_dir, "documents"))
