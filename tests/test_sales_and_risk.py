"""The sales table and the late-delivery prediction on invented rows."""

import datetime
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.plans import delivery_risk, sales_mart
from marketlens.plans.trusted import TRUSTED_PREFIX
from marketlens.sources.marketplace import Marketplace, read_marketplace, read_table
from marketlens.sources.run_tables import RunTables
from tests.builders import item, items_df, order, orders_df, product, products_df, seller, sellers_df

DAY = datetime.timedelta(days=1)
START = datetime.datetime(2018, 1, 10)


def customers_df(spark, rows):
    return spark.createDataFrame([(c, None, None, s) for c, s in rows], schemas.CUSTOMERS_SCHEMA)


def trusted_store(spark, folder):
    store = RunTables(spark, folder)
    store.publish({TRUSTED_PREFIX + n: df for n, df in {
        schemas.ORDERS: orders_df(spark, [
            order("o1", "c1", estimated=START), order("o2", "c2", status="shipped"), order("o3", None), order("o4", "c3")]),
        schemas.ORDER_ITEMS: items_df(spark, [item("o1", 1), item("o1", 2, price="0.05"), item("o2"), item("o3"), item("o4")]),
        schemas.PRODUCTS: products_df(spark, [product()]), schemas.SELLERS: sellers_df(spark, [seller()])}.items()})
    return store


def test_sales_rows(spark, scratch_dir):
    customers = customers_df(spark, [("c1", "SP"), ("c1", "SP"), ("c1", None), ("c2", "SP"), ("c2", "sp"), (None, "RJ")])
    rows = sales_mart.publish_sales(trusted_store(spark, scratch_dir), customers).collect()
    assert sorted((r.order_id, r.order_item_id, r.customer_state, r.delivery_status, r.product_category_name, r.seller_state) for r in rows) == [
        ("o1", 1, "SP", "Late", "cat", "SP"), ("o1", 2, "SP", "Late", "cat", "SP"), ("o2", 1, None, None, "cat", "SP"),
        ("o3", 1, None, "On Time", "cat", "SP"), ("o4", 1, None, "On Time", "cat", "SP")]


def test_items_meet_products_before_they_carry_their_order(spark, scratch_dir, capsys):
    store, threshold = trusted_store(spark, scratch_dir), "spark.sql.autoBroadcastJoinThreshold"
    tables = Marketplace.from_names({n: store.read(TRUSTED_PREFIX + n) for n in schemas.TABLE_NAMES})
    before = spark.conf.get(threshold)
    try:
        spark.conf.set(threshold, "-1")
        sales_mart.sales_rows(tables, customers_df(spark, [])).explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out  # later steps come first
    assert plan.index("hashpartitioning(order_id") < plan.index("hashpartitioning(product_id")


def test_an_incomplete_sales_table_is_not_shown(spark, scratch_dir, monkeypatch):
    store, customers = trusted_store(spark, scratch_dir), customers_df(spark, [])
    sales_mart.publish_sales(store, customers)
    whole = sales_mart.sales_rows
    monkeypatch.setattr(sales_mart, "sales_rows", lambda *tables: whole(*tables).where("order_id != 'o1'"))
    with pytest.raises(ValueError, match="trusted items"):
        sales_mart.publish_sales(store, customers)
    assert store.read(sales_mart.SALES).count() == 5


def test_risk_falls_with_the_promised_days_and_ignores_what_comes_later(spark, scratch_dir):
    # Deliveries take 15 to 24 days, so promises of 10 days fail and those of 30 days hold.
    def orders(status, delay):
        rows = [order(f"past{i}", "c", purchase=START, delivered=START + (15 + i % 10) * DAY, estimated=START + (10 + i % 3 * 10) * DAY)
                for i in range(300)]
        new = delivery_risk.CUTOFF
        rows += [order(f"new{days}", "c", status, new, new, new, new + delay * DAY, new + days * DAY) for days in (10, 20, 30)]
        return orders_df(spark, [*rows, rows[-1], order("bare", None, None, new, None, None, None, None), order(None, purchase=new)])

    found = []
    for run, args in enumerate([("delivered", 40), ("canceled", 1)]):
        tables = Marketplace(orders(*args), items_df(spark, []), products_df(spark, []), sellers_df(spark, []))
        store = RunTables(spark, os.path.join(scratch_dir, str(run)))
        rows = delivery_risk.publish_delivery_risk(tables, customers_df(spark, []), store).collect()
        assert len(rows) == 4
        found.append({r.order_id: r.late_probability for r in rows})
    assert found[0]["new10"] > 0.9 > 0.6 > found[0]["new20"] > 0.4 > 0.1 > found[0]["new30"]
    assert found[1] == pytest.approx(found[0], abs=1e-6)


def test_no_orders_to_learn_from(spark, scratch_dir):
    tables = Marketplace(orders_df(spark, [order(purchase=delivery_risk.CUTOFF)]), items_df(spark, []), products_df(spark, []), sellers_df(spark, []))
    rows = delivery_risk.publish_delivery_risk(tables, customers_df(spark, []), RunTables(spark, scratch_dir)).collect()
    assert [r.late_probability for r in rows] == pytest.approx([0.5], abs=1e-3)


def test_prediction_in_a_session_that_observed_a_query(spark, scratch_dir, monkeypatch):
    build, calls = delivery_risk.purchase_features, []
    monkeypatch.setattr(delivery_risk, "purchase_features", lambda *tables: calls.append(1) or build(*tables))
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("rows")).collect()
    tables = Marketplace(orders_df(spark, [order(purchase=delivery_risk.CUTOFF)]), items_df(spark, []), products_df(spark, []), sellers_df(spark, []))
    assert delivery_risk.publish_delivery_risk(tables, customers_df(spark, []), RunTables(spark, scratch_dir)).count() == 1
    assert len(calls) == 1  # old and new purchases meet the other tables once


def test_prediction_beats_the_plain_share(spark, sf001, scratch_dir):
    store = RunTables(spark, scratch_dir)
    delivery_risk.publish_delivery_risk(read_marketplace(spark, sf001), read_table(spark, sf001, schemas.CUSTOMERS), store)
    quality = store.read("late_delivery_quality").where(F.col("orders") >= 100).first()
    assert quality.log_loss < 0.9 * quality.plain_log_loss
