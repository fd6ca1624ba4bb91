"""Streaming reads of landed tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.sources.marketplace import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of its files, in arrival order.

    A table stored as a folder is streamed from that folder; a table stored
    as one file is streamed from its parent folder, filtered to that file
    name.  New files that land later are picked up by the next trigger.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + posixpath.basename(path))
    if single_file:
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file that lands in ``folder`` as rows of table
    ``name``."""
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
