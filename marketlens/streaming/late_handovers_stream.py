"""Streaming job: orders that were not handed to the carrier by their deadline.

Orders and items arrive in any order.  A folded table keeps what decides about an
order: its earliest deadline, its earliest hand-over and whether it was withdrawn.
The latest purchase read so far is the clock.  ``late_handovers`` compares the two
whenever it is read, so an order appears as soon as the clock has passed its deadline
and disappears when later rows show that it was in time or withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.sources.run_tables import RunTables
from marketlens.sources.workspace import fresh_folder
from marketlens.streaming.folded_table import FoldedTable
from marketlens.streaming.sources import stream_table

LATE_HANDOVERS = "late_handovers"

FACTS = {"deadline": "min", "handed_over_at": "min", "purchased_at": "max", "withdrawn": "max", "ordered": "max", "listed": "max"}


def order_facts(orders: DataFrame) -> DataFrame:
    """What order rows tell.  Rows without an order id only move the clock."""
    return orders.select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("deadline"),
        F.col("order_delivered_carrier_date").alias("handed_over_at"), F.col("order_purchase_timestamp").alias("purchased_at"),
        F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False)).alias("withdrawn"),
        F.lit(True).alias("ordered"), F.lit(False).alias("listed"))


def item_facts(items: DataFrame) -> DataFrame:
    nothing = F.lit(None).cast("timestamp_ntz")
    return items.where("order_id IS NOT NULL").select(
        "order_id", F.col("shipping_limit_date").alias("deadline"), nothing.alias("handed_over_at"), nothing.alias("purchased_at"),
        F.lit(False).alias("withdrawn"), F.lit(False).alias("ordered"), F.lit(True).alias("listed"))


def fold_batch(facts: DataFrame, batch: int, tables: RunTables) -> None:
    kept = FoldedTable(tables, "handover_facts", "order_id", FACTS)
    kept.add(facts, batch)
    source = tables.name(kept.name)
    tables.show(LATE_HANDOVERS, f"""
        SELECT order_id, deadline, handed_over_at FROM {source}
        WHERE order_id IS NOT NULL AND ordered AND listed AND NOT withdrawn
          AND deadline < coalesce(handed_over_at, (SELECT max(purchased_at) FROM {source}))""")


def start(orders_stream: DataFrame, items_stream: DataFrame, tables: RunTables, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``late_handovers`` of ``tables``."""
    writer = order_facts(orders_stream).unionByName(item_facts(items_stream)).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(lambda facts, batch: fold_batch(facts, batch, tables))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def stream_late_handovers_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Process what has landed since the last run in the shared folder
    ``work``; without one, everything."""
    work = work or fresh_folder(spark, "stream-late-handovers")
    tables = RunTables(spark, f"{work}/tables")
    start(stream_table(spark, data_dir, schemas.ORDERS), stream_table(spark, data_dir, schemas.ORDER_ITEMS),
          tables, f"{work}/checkpoint").awaitTermination()
    return tables.read(LATE_HANDOVERS)
