"""Trusted tables on invented rows with known outcomes."""

import os
from collections import Counter

from marketlens import schemas
from marketlens.plans import trusted
from marketlens.sources.run_tables import RunTables

WHEN = "2018-01-0{} 00:00:00"


def frame(spark, name, rows):
    """Rows given by their first columns; the rest is NULL."""
    schema = schemas.SCHEMAS[name]
    texts = [tuple(None if v is None else str(v) for v in r) + (None,) * (len(schema) - len(r)) for r in rows]
    plain = spark.createDataFrame(texts, ", ".join(f"{f.name} string" for f in schema))
    return plain.select(*[plain[f.name].cast(f.dataType) for f in schema])


def test_outcomes_and_second_run(spark, scratch_dir):
    store = RunTables(spark, os.path.join(scratch_dir, "store"))
    day = WHEN.format
    store.publish({
        schemas.ORDERS: frame(spark, schemas.ORDERS, [
            ("a", "c", "delivered", day(1), day(2), day(3), day(4)), ("a", "c", "shipped", day(1), day(2)),
            ("b", "c"), ("b", "c"), ("b", "c"), ("d", "x"), ("d", "y"), (None, "c"), (None, "c")]),
        schemas.PRODUCTS: frame(spark, schemas.PRODUCTS, [("p", "toys"), ("q", "toys"), ("q", "art")]),
        schemas.SELLERS: frame(spark, schemas.SELLERS, [("s", "1")]),
        schemas.ORDER_ITEMS: frame(spark, schemas.ORDER_ITEMS, [
            ("a", 1, "p", "s", None, 5, 1), ("a", 2, "q", "s", None, 5, 1), ("a", 3, "p", None, None, 5, 1),
            ("b", 1, "p", "s", None, 0, 1), ("b", 2, "p", "s", None, 5, None), ("d", 1, "p", "s", None, 5, 1),
            ("b", None, "p", "s", None, 5, 1), ("b", 4, "p", "s", None, 5, 1), ("b", 4, "p", "s", None, 6, 1)]),
    })
    found = {(r.table_name, r.outcome): r.row_count for r in trusted.publish_trusted_tables(store).collect()}
    assert found == {
        ("shop_orders", "trusted"): 2, ("shop_orders", "superseded"): 1, ("shop_orders", "repeat"): 2,
        ("shop_orders", "conflict"): 2, ("shop_orders", "no_key"): 2,
        ("products", "trusted"): 1, ("products", "conflict"): 2, ("sellers", "trusted"): 1,
        ("order_items", "trusted"): 2, ("order_items", "orphan"): 3, ("order_items", "invalid"): 1,
        ("order_items", "no_key"): 1, ("order_items", "conflict"): 2}
    again = RunTables(spark, os.path.join(scratch_dir, "again"))
    again.publish({n: store.read(trusted.TRUSTED_PREFIX + n) for n in schemas.TABLE_NAMES})
    assert {r.outcome for r in trusted.publish_trusted_tables(again).collect()} == {"trusted"}


def test_every_clean_row_has_an_outcome(spark, odd_dir):
    counts = Counter()
    for r in trusted.trusted_tables_run_job(spark, odd_dir).collect():
        counts[r.table_name] += r.row_count
    assert counts == {n: spark.read.parquet(f"{odd_dir}/{n}.parquet").count() for n in schemas.TABLE_NAMES}


def test_rows_travel_once(spark, capsys):
    orders = frame(spark, schemas.ORDERS, [("a", "c"), ("b", "c")])
    trusted.judge_keys(orders, ["order_id"], schemas.MILESTONES).explain()
    # Rows with a key and rows without one are moved once each.
    assert capsys.readouterr().out.count("Exchange ") <= 2
