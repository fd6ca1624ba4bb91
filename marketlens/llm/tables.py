"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.workspace import fresh_folder


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read
    it back: later uses neither recompute it nor depend on the executors that
    made it, and read only the columns they need."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keep_bucketed(df: DataFrame, column: str, purpose: str, codec: str = "snappy") -> DataFrame:
    """As :func:`keep`, bucketed by ``column``: in a join on it only the other
    side travels.  The catalog knows the table only until its plan is read."""
    spark, name = df.sparkSession, f"{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", fresh_folder(spark, purpose)).option("compression", codec).saveAsTable(name)
    kept = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # leaves the files, which lie outside the warehouse
    return kept


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time: only its values exist as Python objects."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def id_fold(doc_id: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo 5: a stable fold of a document.
    A NULL id counts as empty text, which falls in fold 0."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5


def packed_row(df: DataFrame) -> Column:
    """All columns of a row as one struct with neutral field names, so that
    no name can clash with an operator's own columns."""
    return F.struct(*[df[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(df.columns)])


def unpacked(columns: list[str], row: str = "row") -> list[Column]:
    """The original columns of a :func:`packed_row`."""
    return [F.col(f"{row}.c{i}").alias(c) for i, c in enumerate(columns)]


def slices(batches: Iterator[pa.RecordBatch], texts: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``most_bytes`` of the binary
    column ``texts``: only that much exists as Python values at a time."""
    for batch in batches:
        sizes = np.array(pc.fill_null(pc.binary_length(batch.column(texts)), 0), np.int64)
        part = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if high > low:
                yield batch.slice(low, high - low)
