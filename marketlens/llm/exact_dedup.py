"""Exact deduplication with an extendible-hash index on shared files.

Every document becomes an index entry: a 64-bit key, the SHA-256 of its text
without white space, and the text itself.  Entries are written once to the
shared checkpoint folder.  A directory over the leading key bits starts with
65,536 prefixes and doubles while one of them is too full for a bucket and can be
split.  Buckets are ranges of prefixes, two to four for each shuffle partition of the
session, so their number does not grow with the input by itself.  Each has one owner task, which streams its entries in key order and chains entries of equal
keys, comparing their bytes.  No more than one chain is in memory.

Large groups of copies do not gather in one owner: each batch of input rows
first folds equal texts into one entry that carries the text, the number of
copies and the best row, so an owner sees a text once per batch.

Defined results: a NULL text counts as empty; texts equal after removing white
space are one group; of a group the row with the most code points in its
original text stays, then the smallest id, NULL ids last.  Repeated rows are
told apart, so exactly one row of a group stays.  Other columns pass through
whatever their names.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import keep, read_corpus, slices

WHITE_SPACE = b" \t\n\v\f\r"
START_DEPTH = 16
MAX_DEPTH = 24  # enough for millions of buckets; fuller ones are streamed all the same

_ENTRY = ("entry long, key long, text_sha256 string, n_points long, doc_id long, "
          "text binary, n_bytes long, copies long")


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per row; of equal texts in a batch only the best row carries
    the text and the number of copies."""
    entry = TaskContext.get().partitionId() << 40
    for batch in slices(batches, "_text"):
        texts = batch.column("_text").to_pylist()
        points = batch.column("_points").to_pylist()
        ids = batch.column("_id").to_pylist()
        digests, best, copies = [], {}, {}
        for i, text in enumerate(texts):
            digest = hashlib.sha256(text.translate(None, WHITE_SPACE)).digest()
            digests.append(digest)
            copies[digest] = copies.get(digest, 0) + 1
            rank = (-points[i], ids[i] is None, ids[i] or 0, i)
            if digest not in best or rank < best[digest]:
                best[digest] = rank
        kept = {rank[-1]: copies[digest] for digest, rank in best.items()}
        n = len(texts)
        yield pa.RecordBatch.from_arrays([
            batch.column("_row"),
            pa.array(range(entry, entry + n), pa.int64()),
            pa.array(np.frombuffer(b"".join(d[:8] for d in digests), ">i8").astype(np.int64)),
            pa.array([d.hex() for d in digests], pa.string()),
            batch.column("_points"),
            batch.column("_id"),
            pa.array([t if i in kept else None for i, t in enumerate(texts)], pa.binary()),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([kept.get(i) for i in range(n)], pa.int64()),
        ], names=["row", "entry", "key", "text_sha256", "n_points", "doc_id", "text", "n_bytes", "copies"])
        entry += n


def index_entries(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      bucket_bytes: int | None = None) -> DataFrame:
    """The index entries of ``docs``, one per row, written to shared files.
    ``row`` holds the row's other columns."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text]
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct(*others).alias("_row"), value.cast("binary").alias("_text"),
        F.char_length(value).cast("long").alias("_points"), F.col(doc_id).cast("long").alias("_id"))
    schema = f"row {rows.schema['_row'].dataType.simpleString()}, {_ENTRY}"
    return keep(rows.mapInArrow(_fold_batches, schema), "dedup-entries")


def key_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth).cast("int")


def key_directory(entries: DataFrame, bucket_bytes: int | None, tasks: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many key bits the directory needs, the bytes under each prefix, and
    each prefix's bucket.  ``entries`` are those that carry a text.  Without
    ``bucket_bytes``, a bucket holds up to half a task's share of the text."""
    # The entries are read once; every depth is summed from the finest one.
    finest = keep(entries.groupBy(key_prefix(MAX_DEPTH).alias("p")).agg(F.sum(F.col("n_bytes") + 1).alias("n")), "dedup-sizes")
    for depth in range(START_DEPTH, MAX_DEPTH + 1):
        sizes, splits = np.zeros(1 << depth, np.int64), np.zeros(1 << depth, np.int64)
        prefix = F.shiftright("p", MAX_DEPTH - depth).alias("p")
        for p, n, most in finest.groupBy(prefix).agg(F.sum("n"), F.max("n")).collect():
            sizes[p], splits[p] = n, n - most
        most_bytes = bucket_bytes or int(sizes.sum()) // (2 * tasks) + 1
        # A prefix that one finest prefix fills gains nothing from more bits.
        if (splits <= most_bytes).all():
            break
    return depth, sizes, split_buckets(sizes, most_bytes)


def split_buckets(sizes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """The directory: a bucket number for each key prefix.

    ``sizes`` has the bytes under each of the 2**depth prefixes.  A bucket that
    is too full is split at its next key bit until it fits or has one prefix.
    """
    total = np.concatenate([[0], np.cumsum(sizes)])
    directory = np.zeros(len(sizes), np.int64)
    waiting, bucket = [(0, len(sizes))], 0
    while waiting:
        low, high = waiting.pop()
        if total[high] - total[low] <= bucket_bytes or high - low == 1:
            directory[low:high] = bucket
            bucket += 1
        else:
            middle = (low + high) // 2
            waiting += [(middle, high), (low, middle)]
    return directory


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve entries that arrive in key order: one row per distinct text."""
    names = ["key", "text", "text_sha256", "copies", "n_points", "doc_id", "entry", "row"]
    schema, key, chain = None, None, []

    def closed(done: list[list]) -> pa.RecordBatch:
        cols = [pa.array([x[0][-1] for x in done], schema.field("row").type)]
        cols += [pa.array([x[0][i] for x in done], t) for i, t in (
            (3, pa.int64()), (0, pa.binary()))]
        cols += [pa.array([x[1] for x in done], pa.string()), pa.array([x[0][2] for x in done], pa.int64()),
                 pa.array([x[2] for x in done], pa.int64())]
        return pa.RecordBatch.from_arrays(
            cols, names=["row", "keep_entry", "text", "text_sha256", "keep_id", "group_size"])

    for batch in slices(batches, "text"):
        schema, done = batch.schema, []
        rows = zip(*(batch.column(n).to_pylist() for n in names), strict=True)
        for k, text, digest, copies, points, doc_id, entry, row in rows:
            if k != key:
                done += chain
                key, chain = k, []
            plain = text.translate(None, WHITE_SPACE)
            mine = (text, (-points, doc_id is None, doc_id or 0, entry), doc_id, entry, row)
            for link in chain:
                if link[3] == plain:
                    link[2] += copies
                    if mine[1] < link[0][1]:
                        link[0] = mine
                    break
            else:
                chain.append([mine, digest, copies, plain])
        if done:
            yield closed(done)
    if chain:
        yield closed(chain)


def resolve_copies(entries: DataFrame, bucket_bytes: int | None = None) -> DataFrame:
    """One row per distinct text: the row that stays, its text, and the group
    size.  ``entries`` comes from :func:`index_entries`."""
    spark = entries.sparkSession
    carried = entries.where(F.col("copies").isNotNull())
    depth, sizes, directory = key_directory(carried, bucket_bytes, int(spark.conf.get("spark.sql.shuffle.partitions")))
    buckets = int(directory.max()) + 1
    table = spark.createDataFrame(
        [(int(p), int(directory[p])) for p in np.flatnonzero(sizes)], "prefix int, bucket int")
    owned = (carried.withColumn("prefix", key_prefix(depth)).join(F.broadcast(table), "prefix")
             .repartition(buckets, "bucket").sortWithinPartitions("key"))
    row = entries.schema["row"].dataType.simpleString()
    return owned.select(
        "key", "text", "text_sha256", "copies", "n_points", "doc_id", "entry", "row",
    ).mapInArrow(_chain, f"row {row}, keep_entry long, text binary, text_sha256 string, "
                         "keep_id long, group_size long")


def drop_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      bucket_bytes: int | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    kept = resolve_copies(index_entries(docs, text, doc_id), bucket_bytes)
    fields = iter(range(len(docs.columns)))
    return kept.select(*[
        F.col("text").cast("string").alias(c) if c == text and next(fields) >= 0
        else F.col(f"row.c{next(fields)}").alias(c) for c in docs.columns])


def exact_copy_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      bucket_bytes: int | None = None) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256)."""
    entries = index_entries(docs, text, doc_id)
    groups = keep(resolve_copies(entries, bucket_bytes).select(
        "text_sha256", "keep_entry", "keep_id", "group_size"), "dedup-groups")
    return entries.select("doc_id", "entry", "text_sha256").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("entry") == F.col("keep_entry")).alias("kept"),
        "text_sha256")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies among all documents and the row of each that stays."""
    return exact_copy_groups(read_corpus(spark, data_dir, "documents"))
