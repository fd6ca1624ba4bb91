"""Streaming job: the current row of every order, however late, repeated or out of
order its exports arrive.

Of several exports of an order the most advanced one is current: the one with the
most milestones, then the latest status, then the greatest row.  That makes it the
maximum of a struct, which a folded table keeps.  Exports without an order id are
kept apart in ``orders_without_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.sources.run_tables import RunTables
from marketlens.sources.workspace import fresh_folder
from marketlens.streaming.folded_table import FoldedTable
from marketlens.streaming.sources import stream_table

CURRENT_ORDERS = "current_orders"
WITHOUT_ID = "orders_without_id"

#: Statuses from the first to the last an order can reach; any other comes before them.
STATUS_ORDER = ("created", "approved", "invoiced", "processing", "shipped", "delivered", "unavailable", "canceled")


def ranked_exports(orders: DataFrame) -> DataFrame:
    """(order_id, export): exports of one order compare by how advanced they are."""
    milestones = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in schemas.MILESTONES])
    status = F.coalesce(F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.col("order_status")), F.lit(0))
    return orders.where("order_id IS NOT NULL").select("order_id", F.struct(
        milestones.alias("milestones"), status.alias("status"), *schemas.ORDER_COLUMNS).alias("export"))


def fold_batch(orders: DataFrame, batch: int, tables: RunTables) -> None:
    exports = FoldedTable(tables, "order_exports", "order_id", {"export": "max"})
    exports.add(ranked_exports(orders), batch)
    columns = ", ".join(f"export.{c}" for c in schemas.ORDER_COLUMNS)
    tables.show(CURRENT_ORDERS, f"SELECT {columns} FROM {tables.name(exports.name)}")
    # A batch that runs again writes the same counted rows, which are read once.
    folder = f"{tables.root}/{WITHOUT_ID}"
    orders.where("order_id IS NULL").groupBy(*schemas.ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "batch", F.lit(batch)).write.mode("append").parquet(folder)
    tables.show(WITHOUT_ID, f"SELECT DISTINCT * FROM parquet.`{folder}`")


def start(orders_stream: DataFrame, tables: RunTables, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``current_orders`` and ``orders_without_id`` of ``tables``."""
    writer = orders_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda orders, batch: fold_batch(orders, batch, tables))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def stream_current_orders_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Process what has landed since the last run in the shared folder
    ``work``; without one, everything."""
    work = work or fresh_folder(spark, "stream-current-orders")
    tables = RunTables(spark, f"{work}/tables")
    start(stream_table(spark, data_dir, schemas.ORDERS), tables, f"{work}/checkpoint").awaitTermination()
    return tables.read(CURRENT_ORDERS)
