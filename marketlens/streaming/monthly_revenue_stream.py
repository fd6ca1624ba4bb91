"""Streaming job: monthly item revenue while orders and items arrive in
any order, with no limit on how late either side may be.

Revenue of a month is the sum, over order ids, of (order rows of that id in
the month) x (summed price of the id's items): the join is bilinear per
order id.  So each batch only adds up what it brings per order id and month,
keeps these sums, and records the change they cause to each month: new orders
times all items so far, plus old orders times the new items.  The current
monthly revenue is the sum of these changes.

Both tables are only added to, and a row is known by its batch and key.  A batch
that is repeated after a stop writes the same rows again, which are then read
once.  All of it is built-in joins and sums; what is kept grows with the number of
order ids, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.functions.expressions import month_start
from marketlens.sources.workspace import fresh_folder
from marketlens.streaming.sources import stream_table

SUMS_KEY = ["batch", "order_id", "is_order", "month"]
SUMS_SCHEMA = "batch long, order_id string, is_order boolean, month date, n long, priced long, cents long"
CHANGES_SCHEMA = "batch long, month date, pairs long, priced_pairs long, cents long"


def order_events(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNotNull()).select(
        "order_id", F.lit(True).alias("is_order"),
        month_start("order_purchase_timestamp").alias("month"),
        F.lit(0).cast("long").alias("cents"), F.lit(0).cast("long").alias("priced"))


def item_events(items: DataFrame) -> DataFrame:
    return items.where(F.col("order_id").isNotNull()).select(
        "order_id", F.lit(False).alias("is_order"), F.lit(None).cast("date").alias("month"),
        F.coalesce((F.col("price") * 100).cast("long"), F.lit(0)).alias("cents"),
        F.col("price").isNotNull().cast("long").alias("priced"))


def fold_batch(events: DataFrame, batch: int, target: str) -> None:
    """Keep the sums of a batch of events and the changes they cause."""
    spark = events.sparkSession
    events.groupBy("order_id", "is_order", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("priced").alias("priced"), F.sum("cents").alias("cents")).select(
        F.lit(batch).cast("long").alias("batch"), "order_id", "is_order", "month", "n", "priced", "cents",
    ).write.mode("append").parquet(f"{target}/sums")

    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{target}/sums").where(F.col("batch") <= batch).dropDuplicates(SUMS_KEY)
    new = F.col("batch") == batch
    months = lambda rows: rows.where("is_order").groupBy("order_id", "month").agg(F.sum("n").alias("orders"))
    goods = lambda rows: rows.where("NOT is_order").groupBy("order_id").agg(
        F.sum("n").alias("items"), F.sum("priced").alias("priced"), F.sum("cents").alias("cents"))
    pairs = months(sums.where(new)).join(goods(sums), "order_id").unionByName(
        months(sums.where(~new)).join(goods(sums.where(new)), "order_id"))
    changes = pairs.groupBy("month").agg(*[
        F.sum(F.col("orders") * F.col(c)).alias(name) for c, name in (("items", "pairs"), ("priced", "priced_pairs"), ("cents", "cents"))])
    changes.select(F.lit(batch).cast("long").alias("batch"), "month", "pairs", "priced_pairs", "cents").coalesce(1).write.mode(
        "append").parquet(f"{target}/changes")


def start(orders_stream: DataFrame, items_stream: DataFrame, target: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = order_events(orders_stream).unionByName(item_events(items_stream)).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(lambda events, batch: fold_batch(events, batch, target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly revenue: round2 of the summed cents of every month
    that has at least one order-item pair; NULL when no paired price is
    known."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{target}/changes").dropDuplicates(["batch", "month"])
    monthly = changes.groupBy("month").agg(
        F.sum("pairs").alias("pairs"), F.sum("priced_pairs").alias("priced"), F.sum("cents").alias("cents"))
    revenue = F.when(F.col("priced") > 0, (F.col("cents").cast("decimal(38,0)") / F.lit(100)))
    return monthly.where(F.col("pairs") > 0).select(
        "month", F.round(revenue, 2).cast("double").alias("revenue")
    ).orderBy(F.col("month").asc_nulls_last())


def stream_monthly_revenue_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Process what has landed since the last run in the shared folder
    ``work``; without one, everything."""
    work = work or fresh_folder(spark, "stream-monthly-revenue")
    query = start(stream_table(spark, data_dir, schemas.ORDERS),
                  stream_table(spark, data_dir, schemas.ORDER_ITEMS),
                  f"{work}/revenue", f"{work}/checkpoint")
    query.awaitTermination()
    return read_result(spark, f"{work}/revenue")
