"""Trusted tables: one row per key and sound references, the rest quarantined.

Every clean row gets the first outcome that applies:

* ``no_key``: a key column is NULL;
* ``repeat``: a further copy of an identical row;
* ``superseded`` (orders): another row of the order knows more milestones;
* ``conflict``: another remaining row has the same key, so none is trusted;
* ``orphan`` (items): the order, product or seller is NULL or not trusted;
* ``invalid`` (items): the price is not positive or the freight is negative;
* ``trusted``.

Identical rows are counted rather than listed: a quarantined row carries in
``copies`` how many rows it stands for.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import any_null
from marketlens.plans.lifecycle import clean_and_publish_all, landed_store, read_store_tables
from marketlens.plans.quality import invalid_price, negative_freight
from marketlens.sources.run_tables import RunTables

KEYS = {
    schemas.ORDERS: ["order_id"],
    schemas.PRODUCTS: ["product_id"],
    schemas.SELLERS: ["seller_id"],
    schemas.ORDER_ITEMS: ["order_id", "order_item_id"],
}
TRUSTED_PREFIX = "trusted_"
QUARANTINE_PREFIX = "quarantine_"


def judge_keys(df: DataFrame, keys: list[str], milestones: tuple[str, ...] = (),
               judge_further: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Distinct rows of ``df`` with ``copies`` and an ``outcome`` as far as keys
    decide it.  Of rows with one key, those with fewer ``milestones`` filled are
    superseded.

    Rows travel once, by their first key column.  ``judge_further`` gets the rows that
    have a key while they lie so, and can join by that column without moving them again."""
    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))

    filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in milestones], F.lit(0))
    keyed = distinct(df.where(~any_null(keys)).repartition(keys[0])).withColumn("_filled", filled)
    fullest = F.max("_filled").over(Window.partitionBy(*keys))
    equally_full = F.count(F.lit(1)).over(Window.partitionBy(*keys, "_filled"))
    outcome = F.when(F.col("_filled") < fullest, "superseded").when(equally_full > 1, "conflict").otherwise("trusted")
    return judge_further(keyed.withColumn("outcome", outcome).drop("_filled")).unionByName(
        distinct(df.where(any_null(keys))).withColumn("outcome", F.lit("no_key")))


def judge_references(items: DataFrame, orders: DataFrame, unsound: Mapping[str, DataFrame]) -> DataFrame:
    """Judged items with those that are orphans or invalid no longer trusted.
    ``orders`` has the trusted order ids, ``unsound`` the ids of each other key that are not trusted."""
    items = items.join(orders.select("order_id", F.lit(True).alias("_order")), "order_id", "left")
    orphan = F.col("_order").isNull()
    for key, ids in unsound.items():
        items = items.join(ids.select(key, F.lit(True).alias(f"_{key}")), key, "left")
        orphan = orphan | F.col(key).isNull() | F.col(f"_{key}").isNotNull()
    outcome = (F.when(F.col("outcome") != "trusted", F.col("outcome")).when(orphan, "orphan")
               .when(invalid_price() | negative_freight(), "invalid").otherwise("trusted"))
    return items.withColumn("outcome", outcome).drop("_order", *[f"_{key}" for key in unsound])


def list_repeats(judged: DataFrame) -> DataFrame:
    """Judged rows with the further copies of each as a ``repeat`` row of its own."""
    def entry(outcome: Column, copies: Column) -> Column:
        return F.struct(copies.cast("bigint").alias("copies"), outcome.alias("outcome"))

    outcome, copies = F.col("outcome"), F.col("copies")
    entries = F.when((outcome != "no_key") & (copies > 1), F.array(entry(outcome, F.lit(1)), entry(F.lit("repeat"), copies - 1)))
    return judged.select(*[c for c in judged.columns if c not in ("copies", "outcome")],
                         F.inline(entries.otherwise(F.array(entry(outcome, copies)))))


def publish_trusted_tables(store: RunTables) -> DataFrame:
    """Split the store's clean tables into trusted and quarantined ones, show
    them once all are written, and count the rows of each outcome.

    All judged rows of a table are written once; the trusted and the quarantined table show their part."""
    clean, table = read_store_tables(store), store.spark.table
    versions = store.write({name: list_repeats(judge_keys(clean[name], KEYS[name], schemas.MILESTONES if name == schemas.ORDERS else ()))
                            for name in KEYS if name != schemas.ORDER_ITEMS})

    def trusted_keys(name: str) -> DataFrame:
        return table(versions[name]).where("outcome = 'trusted'").select(*KEYS[name])

    # Ids without a trusted row are few, as a rule.  Written, their size is known, and few are sent to the items.
    unsound = store.write({key: clean[schemas.ORDER_ITEMS].select(key).where(F.col(key).isNotNull()).distinct().join(
        trusted_keys(name), key, "left_anti") for key, name in (("product_id", schemas.PRODUCTS), ("seller_id", schemas.SELLERS))})
    versions |= store.write({schemas.ORDER_ITEMS: list_repeats(judge_keys(
        clean[schemas.ORDER_ITEMS], KEYS[schemas.ORDER_ITEMS], judge_further=lambda rows: judge_references(
            rows, trusted_keys(schemas.ORDERS), {key: table(ids) for key, ids in unsound.items()})))})
    for name, version in versions.items():
        store.show(TRUSTED_PREFIX + name, f"SELECT {', '.join(clean[name].columns)} FROM {version} WHERE outcome = 'trusted'")
        store.show(QUARANTINE_PREFIX + name, f"SELECT * FROM {version} WHERE outcome != 'trusted'")
    return reduce(DataFrame.unionByName, [
        table(versions[name]).groupBy("outcome").agg(F.sum("copies").alias("row_count")).select(
            F.lit(name).alias("table_name"), "outcome", "row_count") for name in KEYS])


def trusted_tables_run_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clean the landed tables, then publish the trusted ones.  Give ``work``, a
    shared folder, to be able to restart the run there."""
    store = landed_store(spark, data_dir, "trusted", work)
    clean_and_publish_all(store)
    return publish_trusted_tables(store)
