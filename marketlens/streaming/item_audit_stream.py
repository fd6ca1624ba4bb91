"""Streaming validation of arriving order items: running violation counts.

A global streaming aggregation keeps seven counters in the state store (one
row of state, whatever the input size).  Each micro-batch writes the full
current counts, tagged with its batch id, through ``foreachBatch``; readers
take the latest batch.  A batch replayed after a restart recomputes the
same counts from the checkpointed state and offsets, so a replay can only
repeat identical rows, which the reader collapses.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.functions.expressions import count_where
from marketlens.operators.profiling import stack_one_row
from marketlens.sources.workspace import fresh_folder
from marketlens.streaming.sources import stream_table

CHECKS = (
    "total_rows", "invalid_price", "negative_freight", "missing_order_id",
    "missing_product_id", "missing_seller_id", "missing_price",
)


def audit_counts(items: DataFrame) -> DataFrame:
    """One row with the seven counters over ``items`` (batch or stream)."""
    return items.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        count_where(F.col("price") <= 0).alias("invalid_price"),
        count_where(F.col("freight_value") < 0).alias("negative_freight"),
        count_where(F.col("order_id").isNull()).alias("missing_order_id"),
        count_where(F.col("product_id").isNull()).alias("missing_product_id"),
        count_where(F.col("seller_id").isNull()).alias("missing_seller_id"),
        count_where(F.col("price").isNull()).alias("missing_price"),
    )


def start(items_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.select(*CHECKS).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "append").partitionBy("batch_id").parquet(target)

    writer = (
        audit_counts(items_stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint).foreachBatch(write_counts)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """(check, violations) from the latest batch; all zero before any."""
    schema = ", ".join(f"{c} BIGINT" for c in CHECKS) + ", batch_id BIGINT"
    try:
        counts = spark.read.schema(schema).parquet(target)
    except AnalysisException:
        counts = spark.createDataFrame([], schema)
    latest = counts.where(F.col("batch_id") == counts.agg(F.max("batch_id")).scalar())
    one = latest.select(*CHECKS).distinct()
    zeros = spark.range(1).select(*[F.lit(0).cast("bigint").alias(c) for c in CHECKS])
    summed = one.unionByName(zeros).agg(*[F.sum(c).cast("bigint").alias(c) for c in CHECKS])
    return stack_one_row(summed, "check", "violations")


def stream_item_audit_counts_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Process what has landed since the last run in the shared folder
    ``work``; without one, everything."""
    work = work or fresh_folder(spark, "stream-item-audit")
    query = start(stream_table(spark, data_dir, schemas.ORDER_ITEMS), f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return read_result(spark, f"{work}/counts")
