"""Token counts of flat token files that have no index.

A token file is nothing but fixed-width little-endian token ids; an
end-of-document id closes each document.  Files are cut into blocks of equal
size, and tasks search whole blocks for the separator at once.  Each block then
knows its separators but not where the document open at its start began, nor how
many documents came before.  A prefix scan over one small row per block fills in
both, and the blocks turn their separators into documents.

Defined results: ids between two separators are a document, also if there are
none (0 tokens); ids after the last separator are a document that has not ended.
An empty file has no documents.  A file whose size is no multiple of the id
width is an error.  Repeated paths are counted each on its own only once: paths
are made distinct first; NULL paths are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.blobs import expand_sorted, squeeze_sorted
from marketlens.llm.tables import keep


def _search(separator: int, width: int):
    """Positions of the separator in each block, counted from the file's start."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, start, size in zip(*(batch.column(c).to_pylist() for c in ("path", "block", "start", "size")), strict=True):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(size, start), f"<u{width}")
                found = (np.flatnonzero(ids == separator) + start // width).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([path]), pa.array([block], pa.int64()), pa.array([start // width + len(ids)], pa.int64()),
                    pa.array([len(found)], pa.int64()), pa.array([int(found[-1]) if len(found) else None], pa.int64()),
                    pa.array([squeeze_sorted(found)], pa.binary())],
                    names=["path", "block", "reached", "found", "last", "separators"])
    return search


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ends = expand_sorted(row["separators"]).astype(np.int64)
            starts = np.concatenate([[row["open"]], ends + 1])
            closed = np.ones(len(ends), bool)
            if row["final"] and starts[-1] < row["reached"]:
                ends, closed = np.append(ends, row["reached"]), np.append(closed, False)
            starts = starts[:len(ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["path"]] * len(ends), pa.string()), pa.array(np.arange(len(ends)) + row["before"]),
                pa.array(starts), pa.array(ends - starts), pa.array(closed)],
                names=["path", "place", "start", "n_tokens", "ended"])


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_bytes: int = 8 << 20) -> DataFrame:
    """One row per document of ``files`` (path, bytes): (path, place, start,
    n_tokens, ended).  ``place`` numbers the documents of a file from 0, and
    ``start`` is the first token's position in the file."""
    step = block_bytes // width * width
    known = files.where("path IS NOT NULL AND bytes > 0").groupBy("path").agg(F.max("bytes").alias("bytes"))
    whole = F.when(F.col("bytes") % width == 0, F.col("bytes")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of token ids: "), F.col("path"))).cast("long"))
    parallel = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (known.withColumn("bytes", whole)
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("bytes") - 1) / step))))
              .select("path", "block", (F.col("block") * step).alias("start"),
                      F.least(F.lit(step), F.col("bytes") - F.col("block") * step).alias("size"))
              .repartition(parallel, "path", "block"))
    searched = keep(blocks.mapInArrow(
        _search(separator, width), "path string, block long, reached long, found long, last long, separators binary"), "token-blocks")
    order = Window.partitionBy("path").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    scan = searched.select(
        F.col("path").alias("_path"), F.col("block").alias("_block"),
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open"),
        F.lead("block").over(order).isNull().alias("final"))
    return searched.join(scan, (F.col("path") == F.col("_path")) & (F.col("block") == F.col("_block"))).select(
        "path", "reached", "separators", "before", "open", "final").mapInArrow(
        _documents, "path string, place long, start long, n_tokens long, ended boolean")
