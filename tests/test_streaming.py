"""Streaming jobs: results equal the batch queries, and a stop between
batches neither loses nor doubles rows."""

import glob
import os
import shutil

from marketlens import schemas
from marketlens.plans import cleaning, reports
from marketlens.sources.marketplace import read_table
from marketlens.streaming import clean_orders_stream, item_audit_stream, monthly_revenue_stream
from marketlens.streaming.sources import stream_folder
from tests.helpers import assert_same_multiset, spark_rows


def split_table(spark, data_dir, name, out, parts):
    """Write a table as several files, to land them one by one."""
    read_table(spark, data_dir, name).repartition(parts).write.parquet(out)
    return sorted(glob.glob(os.path.join(out, "part-*.parquet")))


def land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_clean_orders_stream_resumes(spark, sf001, scratch_dir):
    files = split_table(spark, sf001, schemas.ORDERS, os.path.join(scratch_dir, "parts"), 5)
    src, out, ckpt = (os.path.join(scratch_dir, d) for d in ("src", "out", "ckpt"))
    land(files[:2], src)
    stream = stream_folder(spark, src, schemas.ORDERS, max_files_per_trigger=1)
    clean_orders_stream.start(stream, out, ckpt).awaitTermination()
    land(files[2:], src)
    stream = stream_folder(spark, src, schemas.ORDERS, max_files_per_trigger=1)
    clean_orders_stream.start(stream, out, ckpt).awaitTermination()
    # A third start with nothing new appends nothing.
    clean_orders_stream.start(stream, out, ckpt).awaitTermination()
    got = spark_rows(clean_orders_stream.read_result(spark, out))
    want = spark_rows(cleaning.clean_orders(read_table(spark, sf001, schemas.ORDERS)))
    assert_same_multiset(got, want)


def test_item_audit_stream_resumes(spark, sf001, scratch_dir):
    files = split_table(spark, sf001, schemas.ORDER_ITEMS, os.path.join(scratch_dir, "parts"), 4)
    src, out, ckpt = (os.path.join(scratch_dir, d) for d in ("src", "out", "ckpt"))
    land(files[:1], src)
    item_audit_stream.start(stream_folder(spark, src, schemas.ORDER_ITEMS, 1), out, ckpt).awaitTermination()
    land(files[1:], src)
    item_audit_stream.start(stream_folder(spark, src, schemas.ORDER_ITEMS, 1), out, ckpt).awaitTermination()
    got = {r.check: r.violations for r in item_audit_stream.read_result(spark, out).collect()}
    batch = item_audit_stream.audit_counts(read_table(spark, sf001, schemas.ORDER_ITEMS)).first().asDict()
    assert got == batch


def test_monthly_revenue_stream_any_arrival_order(spark, sf001, scratch_dir):
    ofiles = split_table(spark, sf001, schemas.ORDERS, os.path.join(scratch_dir, "o"), 4)
    ifiles = split_table(spark, sf001, schemas.ORDER_ITEMS, os.path.join(scratch_dir, "i"), 4)
    osrc, isrc, out, ckpt = (os.path.join(scratch_dir, d) for d in ("osrc", "isrc", "out", "ckpt"))

    def run():
        monthly_revenue_stream.start(stream_folder(spark, osrc, schemas.ORDERS, 1),
                                     stream_folder(spark, isrc, schemas.ORDER_ITEMS, 1),
                                     out, ckpt).awaitTermination()

    # Items arrive long before most of their orders, and the job stops
    # between arrivals.
    land(ifiles[:3], isrc)
    land(ofiles[:1], osrc)
    run()
    land(ofiles[1:3], osrc)
    run()
    land(ofiles[3:], osrc)
    land(ifiles[3:], isrc)
    run()
    got = spark_rows(monthly_revenue_stream.read_result(spark, out))
    clean = cleaning.clean_orders(read_table(spark, sf001, schemas.ORDERS))
    want = spark_rows(reports.monthly_revenue(clean, read_table(spark, sf001, schemas.ORDER_ITEMS)))
    assert_same_multiset(got, want)


def test_a_repeated_batch_of_revenue_counts_once(spark, sf0001, scratch_dir):
    orders, items = read_table(spark, sf0001, schemas.ORDERS), read_table(spark, sf0001, schemas.ORDER_ITEMS)
    half = "order_id < '8'"
    batches = [monthly_revenue_stream.order_events(orders).unionByName(monthly_revenue_stream.item_events(items.where(half))),
               monthly_revenue_stream.item_events(items.where(f"NOT ({half})"))]
    for batch in (0, 0, 1, 1):
        monthly_revenue_stream.fold_batch(batches[batch], batch, scratch_dir)
    want = spark_rows(reports.monthly_revenue(cleaning.clean_orders(orders), items))
    assert_same_multiset(spark_rows(monthly_revenue_stream.read_result(spark, scratch_dir)), want)
