"""Persisted changes, snapshots, the clean publish and its restart."""

import os

import pytest

from marketlens import schemas
from marketlens.plans import lifecycle, quality, reports
from marketlens.plans.explore import table_row_counts
from marketlens.sources.marketplace import read_marketplace, table_path
from marketlens.sources.run_tables import RunTables
from tests.helpers import assert_same_multiset, spark_rows


def landed_store(spark, data_dir, root):
    store = RunTables(spark, root)
    store.adopt({n: table_path(data_dir, n) for n in schemas.TABLE_NAMES})
    return store


def test_change_round_trip_persists_each_step(spark, sf0001):
    store = lifecycle.changeable_orders(spark, sf0001, "round-trip")
    before = spark_rows(lifecycle.read_store_tables(store, [schemas.ORDERS])[schemas.ORDERS])
    lifecycle.insert_order(store, lifecycle.test_order_rows(spark))
    # A new handle on the same folder sees the persisted insert.
    again = RunTables(spark, store.root)
    assert again.read(schemas.ORDERS).count() == len(before) + 1
    lifecycle.update_order_status(again)
    statuses = [r.order_status for r in again.read(schemas.ORDERS).where("order_id = '1'").collect()]
    assert statuses == ["delivered"]
    lifecycle.delete_order(again)
    after = spark_rows(lifecycle.read_store_tables(RunTables(spark, store.root), [schemas.ORDERS])[schemas.ORDERS])
    assert_same_multiset(after, before)


def test_snapshot_refuses_to_overwrite(spark, sf0001, scratch_dir):
    store = landed_store(spark, sf0001, os.path.join(scratch_dir, "store"))
    counts = {r.table_name: r.row_count for r in lifecycle.snapshot_raw_tables(store).collect()}
    raw = table_row_counts(read_marketplace(spark, sf0001).by_name()).collect()
    assert counts == {r.table_name + "_raw": r.row_count for r in raw}
    with pytest.raises(FileExistsError):
        lifecycle.snapshot_raw_tables(store)


def test_clean_publish_restart_reaches_the_same_tables(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    store = landed_store(spark, sf0001, root)
    # A first run that stopped after two snapshots.
    for name in (schemas.ORDERS, schemas.PRODUCTS):
        store.publish({name + lifecycle.RAW_SUFFIX: store.read(name)})
    first = lifecycle.clean_and_publish_all(RunTables(spark, root)).collect()
    published_once = {n: spark_rows(df) for n, df in lifecycle.read_store_tables(RunTables(spark, root)).items()}
    # Running again on the published store must not snapshot clean data.
    second = lifecycle.clean_and_publish_all(RunTables(spark, root)).collect()
    published_twice = {n: spark_rows(df) for n, df in lifecycle.read_store_tables(RunTables(spark, root)).items()}
    assert sorted(first) == sorted(second)
    for n in schemas.TABLE_NAMES:
        assert_same_multiset(published_twice[n], published_once[n])
    raw = read_marketplace(spark, sf0001).by_name()
    snaps = lifecycle.read_store_tables(RunTables(spark, root), [n + "_raw" for n in schemas.TABLE_NAMES])
    for n in schemas.TABLE_NAMES:
        assert_same_multiset(spark_rows(snaps[n + "_raw"]), spark_rows(raw[n]))
    clean_orders = spark_rows(lifecycle.clean_tables(raw)[schemas.ORDERS])
    assert_same_multiset(published_twice[schemas.ORDERS], clean_orders)


def test_full_refresh_figures_match_their_parts(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    figures = {(r.stage, r.name): r.value for r in
               lifecycle.full_refresh_run(spark, sf0001, RunTables(spark, root)).collect()}
    raw = read_marketplace(spark, sf0001).by_name()
    audit = {r.check: r.violations for r in quality.data_quality_audit(raw).collect()}
    assert {n: v for (s, n), v in figures.items() if s == "audit"} == audit
    assert len(audit) == 16
    views = {n for (s, n) in figures if s == "view"}
    assert views == set(lifecycle.REPORT_VIEWS)
    trend = reports.monthly_delivery_trend(lifecycle.clean_tables(raw)[schemas.ORDERS]).count()
    assert figures[("view", "monthly_delivery_trend")] == trend
    assert spark.table("monthly_delivery_trend").count() == trend
    # A rerun after completion reports the same figures.
    again = {(r.stage, r.name): r.value for r in
             lifecycle.full_refresh_run(spark, sf0001, RunTables(spark, root)).collect()}
    assert again == figures


def test_validation_and_audit_count_item_keys_once(spark, sf0001):
    checks = lifecycle.landed_checks(read_marketplace(spark, sf0001).by_name())
    checks.collect()
    plan = checks._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # One of the item counts per order, product and seller, and one that the audit shares within itself.
    assert plan.count("ReusedExchange") >= 4


def test_clean_products_writes_its_checks(spark, sf0001, scratch_dir):
    from marketlens.plans import cleaning
    from marketlens.sources.marketplace import read_table
    store = RunTables(spark, os.path.join(scratch_dir, "store"))
    raw = read_table(spark, sf0001, schemas.PRODUCTS)
    lifecycle.clean_one_table(store, schemas.PRODUCTS, raw)
    again = RunTables(spark, store.root)
    assert set(again.names()) == {"products", "check_products_null_metadata", "check_unknown_category_products"}
    want = cleaning.products_null_metadata(cleaning.blank_category_to_null(raw)).first()[0]
    assert again.read("check_products_null_metadata").first()[0] == want


def test_a_change_leaves_other_partitions_alone(spark, sf0001):
    store = lifecycle.changeable_orders(spark, sf0001, "partitions")
    files = lambda: set(store.read(schemas.ORDERS).inputFiles())
    before = files()
    lifecycle.insert_order(store, lifecycle.test_order_rows(spark))
    assert before < files() and len(files() - before) == 1
    lifecycle.update_order_status(store)
    assert len(before - files()) == 1 and len({os.path.dirname(f) for f in files() - before}) == 1
    # A change that leaves a partition empty empties it.
    rows = lifecycle.test_order_rows(spark)
    store.publish_by_key("one", rows, "order_id")
    store.change("one", "order_id", "1", lambda rows: rows.where("order_id != '1'"))
    assert store.read("one").count() == 0


def test_leftovers_of_a_stopped_run_are_not_read(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    store = lifecycle.landed_store(spark, sf0001, "publish", root)
    # What a run leaves when it stops before its tables are shown.
    store.read(schemas.PRODUCTS).limit(1).write.saveAsTable(store.name("products_stopped"), path=os.path.join(root, "products_stopped"))
    first = lifecycle.clean_and_publish_all_job(spark, sf0001, root).collect()
    assert sorted(lifecycle.clean_and_publish_all_job(spark, sf0001, root).collect()) == sorted(first)
    # The working name now reads the clean table, in this session and by its full name.
    for name in (schemas.PRODUCTS, store.name(schemas.PRODUCTS)):
        assert spark.table(name).count() > 1 and spark.table(name).where("product_category_name IS NULL").count() == 0
