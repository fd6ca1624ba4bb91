"""Streaming job: relabel arriving orders and append them to the clean
orders table.

The file sink records each committed batch in its own log and the
checkpoint records the input files read, so a stop and restart, between or
during batches, neither loses nor doubles a row.  Late and repeated rows
pass through unchanged apart from the relabelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.plans.cleaning import mark_ambiguous_orders
from marketlens.sources.workspace import fresh_folder
from marketlens.streaming.sources import stream_table


def start(orders_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start appending relabelled orders to ``target``."""
    writer = (
        mark_ambiguous_orders(orders_stream).writeStream.format("parquet")
        .option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """The clean orders appended so far (only committed batches)."""
    return spark.read.schema(schemas.ORDERS_SCHEMA).parquet(target)


def stream_clean_orders_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Process what has landed since the last run in the shared folder
    ``work``; without one, everything."""
    work = work or fresh_folder(spark, "stream-clean-orders")
    query = start(stream_table(spark, data_dir, schemas.ORDERS), f"{work}/clean_orders", f"{work}/checkpoint")
    query.awaitTermination()
    return read_result(spark, f"{work}/clean_orders")
