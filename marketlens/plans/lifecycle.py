"""The table lifecycle: publish, validate, change, snapshot, clean, publish
again, and register the report views.

Tables live in Spark's catalog as :class:`RunTables`: the landed files are named
without a copy, rows change by replacing the partition that holds them, and the
clean set is shown under the working names once all of it is written.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import count_where
from marketlens.operators.mutations import append_rows, delete_where, update_where
from marketlens.operators.profiling import row_count
from marketlens.operators.relations import foreign_key_violations
from marketlens.plans import cleaning, reports
from marketlens.plans.explore import table_row_counts
from marketlens.sources.marketplace import read_table, table_path
from marketlens.sources.run_tables import RunTables
from marketlens.sources.workspace import checkpoint_root, fresh_folder

RAW_SUFFIX = "_raw"
FIGURES_PREFIX = "figures_"
REPORT_VIEWS = ("monthly_delivery_trend", "repeat_purchase", "monthly_revenue")


class ConstraintViolation(Exception):
    """Raised by strict validation when a constraint has violations."""


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ publishing


def publish_landed_tables(spark: SparkSession, data_dir: str, store: RunTables | None = None,
                          register_views: bool = True) -> DataFrame:
    """Read each landed table with its declared schema and publish it under
    its working name, unchanged: as a temporary view and, when a store is
    given, as a table of the run that reads the landed files (no copy).
    Returns one row per table with the rows readable through that name."""
    if store is not None:
        store.adopt({n: table_path(data_dir, n) for n in schemas.TABLE_NAMES})
    counts = []
    for name in schemas.TABLE_NAMES:
        df = read_table(spark, data_dir, name)
        if register_views:
            df.createOrReplaceTempView(name)
            df = spark.table(name)
        counts.append(row_count(df, name))
    return _stack(counts)


def read_store_tables(store: RunTables, names=schemas.TABLE_NAMES) -> dict[str, DataFrame]:
    """Store tables cast to their declared schemas."""
    out = {}
    for n in names:
        base = n[: -len(RAW_SUFFIX)] if n.endswith(RAW_SUFFIX) else n
        schema = schemas.SCHEMAS[base]
        df = store.read(n)
        out[n] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return out


# ------------------------------------------------------------ validation


def _raise_if_violated(result: DataFrame) -> None:
    # One row per constraint, so the collect is bounded by the constraint list.
    failed = [(r.column_name, r.violations) for r in result.collect() if r.violations > 0]
    if failed:
        raise ConstraintViolation(f"constraint violations: {failed}")


def require_not_null(df: DataFrame, cols: Sequence[str], table: str, strict: bool = False) -> DataFrame:
    """One row per column of ``cols``: how many rows of ``df`` hold NULL
    there, counted for all columns in a single pass.  In strict mode the job
    fails when any column has a NULL."""
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in cols])
    result = counts.unpivot([], list(cols), "column", "violations").select(
        F.concat(F.lit(f"{table}."), F.col("column")).alias("column_name"), "violations")
    if strict:
        _raise_if_violated(result)
    return result


def require_foreign_keys(child: DataFrame, parents: Mapping[str, DataFrame], table: str,
                         strict: bool = False) -> DataFrame:
    """One row per key of ``parents``: how many rows of ``child`` carry a
    non-NULL key that its parent table does not hold.  NULL keys pass.  Each
    check is a left anti join of the child's keys against the parent's."""
    result = _stack([
        foreign_key_violations(child, key, parent).select(
            F.lit(f"{table}.{key}").alias("column_name"), "violations")
        for key, parent in parents.items()
    ])
    if strict:
        _raise_if_violated(result)
    return result


def validate_constraints(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """One row per constraint: order ids must be present, and every item's
    non-NULL order, product and seller must exist.  In strict mode the job
    fails when any constraint has violations."""
    result = _stack([
        require_not_null(tables[schemas.ORDERS], ["order_id"], schemas.ORDERS),
        require_foreign_keys(tables[schemas.ORDER_ITEMS], {
            "order_id": tables[schemas.ORDERS],
            "product_id": tables[schemas.PRODUCTS],
            "seller_id": tables[schemas.SELLERS],
        }, schemas.ORDER_ITEMS),
    ])
    if strict:
        _raise_if_violated(result)
    return result


# -------------------------------------------------------------- changes

# The fixed canceled test order that the change round trip inserts.
TEST_ORDER = (
    "1", "1", "canceled",
    datetime.datetime(2018, 6, 12, 20, 7, 44),
    datetime.datetime(2018, 6, 12, 20, 44, 26),
    datetime.datetime(2018, 6, 13, 13, 9, 0),
    datetime.datetime(2018, 6, 19, 12, 44, 8),
    datetime.datetime(2018, 7, 17, 0, 0, 0),
)


def test_order_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([TEST_ORDER], schemas.ORDERS_SCHEMA)


def is_order(order_id: str = "1"):
    return F.col("order_id") == F.lit(order_id)


def insert_order(store: RunTables, rows: DataFrame, table: str = schemas.ORDERS) -> DataFrame:
    """Append ``rows`` to the orders table and persist them."""
    store.add_rows(table, append_rows(read_store_tables(store, [table])[table].limit(0), rows), "order_id")
    return read_store_tables(store, [table])[table]


def update_order_status(store: RunTables, order_id: str = "1", status: str = "delivered",
                        table: str = schemas.ORDERS) -> DataFrame:
    """Set the status of every order with ``order_id`` and persist it."""
    store.change(table, "order_id", order_id,
                 lambda rows: update_where(rows, is_order(order_id), {"order_status": F.lit(status)}))
    return read_store_tables(store, [table])[table]


def delete_order(store: RunTables, order_id: str = "1", table: str = schemas.ORDERS) -> DataFrame:
    """Remove every order with ``order_id`` (NULL ids stay) and persist it."""
    store.change(table, "order_id", order_id, lambda rows: delete_where(rows, is_order(order_id)))
    return read_store_tables(store, [table])[table]


def order_lookup(orders: DataFrame, stage: str, order_id: str = "1") -> DataFrame:
    """The rows of one order id, tagged with the stage they were read at."""
    return orders.where(is_order(order_id)).select(F.lit(stage).alias("stage"), *schemas.ORDER_COLUMNS)


# ------------------------------------------------------------ snapshots


def snapshot_raw_tables(store: RunTables, names=schemas.TABLE_NAMES, reuse: bool = False) -> DataFrame:
    """Copy each table to ``<name>_raw`` before cleaning; an existing
    snapshot is never overwritten (an error, or reused when ``reuse``).
    Returns the row counts read back from the copies."""
    missing = [n for n in names if not store.exists(n + RAW_SUFFIX)]
    if len(missing) < len(names) and not reuse:
        taken = [n + RAW_SUFFIX for n in names if n not in missing]
        raise FileExistsError(f"snapshots {taken} already exist")
    # No snapshot is shown before all missing ones are written.
    current = read_store_tables(store, missing)
    if missing:
        store.publish({n + RAW_SUFFIX: current[n] for n in missing})
    snaps = read_store_tables(store, [n + RAW_SUFFIX for n in names])
    return table_row_counts(snaps)


# -------------------------------------------------------------- cleaning


def clean_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The clean set: orders, products and sellers cleaned, items as is."""
    return {
        schemas.ORDERS: cleaning.clean_orders(raw[schemas.ORDERS]),
        schemas.ORDER_ITEMS: raw[schemas.ORDER_ITEMS],
        schemas.PRODUCTS: cleaning.clean_products(raw[schemas.PRODUCTS]),
        schemas.SELLERS: cleaning.clean_sellers(raw[schemas.SELLERS]),
    }


CHECK_PREFIX = "check_"


def cleaning_checks(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The checks taken between cleaning steps, as tables to keep beside
    the clean set: orders relabelled ambiguous, products with no metadata
    once blank categories are NULL, products now in category unknown, and
    sellers per placeholder city before placeholders become NULL."""
    checks: dict[str, DataFrame] = {}
    if schemas.ORDERS in raw:
        checks["ambiguous_orders"] = cleaning.ambiguous_orders(cleaning.clean_orders(raw[schemas.ORDERS]))
    if schemas.PRODUCTS in raw:
        blank_fixed = cleaning.blank_category_to_null(raw[schemas.PRODUCTS])
        checks["products_null_metadata"] = cleaning.products_null_metadata(blank_fixed)
        checks["unknown_category_products"] = cleaning.unknown_category_products(
            cleaning.fill_unknown_category(blank_fixed))
    if schemas.SELLERS in raw:
        checks["city_placeholder_counts"] = cleaning.city_placeholder_counts(raw[schemas.SELLERS])
    return {CHECK_PREFIX + n: df for n, df in checks.items()}


def register_working_names(store: RunTables) -> dict[str, DataFrame]:
    """Let the session's views of the four tables read the store's current
    versions."""
    tables = read_store_tables(store)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def clean_and_publish_all(store: RunTables) -> DataFrame:
    """Snapshot the working tables (once), clean from the snapshots and
    publish the four clean tables under the working names.
    From then on the session's views of these names read the clean tables.

    Cleaning always reads the raw snapshots, so a restart after a stop never
    snapshots or cleans already-cleaned data and publishes the same tables.
    The clean ``order_items`` shows the rows of its raw snapshot, which does not
    change, instead of copying the largest table.
    """
    snapshot_raw_tables(store, reuse=True)
    raw = read_store_tables(store, [n + RAW_SUFFIX for n in schemas.TABLE_NAMES])
    raw = {n[: -len(RAW_SUFFIX)]: df for n, df in raw.items()}
    clean = clean_tables(raw)
    written = {n: df for n, df in clean.items() if n != schemas.ORDER_ITEMS}
    written.update(cleaning_checks(raw))
    store.publish(written, same={schemas.ORDER_ITEMS: schemas.ORDER_ITEMS + RAW_SUFFIX})
    return table_row_counts(register_working_names(store))


def publish_report_views(spark: SparkSession, store: RunTables) -> DataFrame:
    """Register the three report views over the current clean tables and
    return each view's row count.  Call again after publishing a new clean
    version: a view is bound to the table version it was registered on."""
    clean = read_store_tables(store)
    orders, items = clean[schemas.ORDERS], clean[schemas.ORDER_ITEMS]
    views = {
        "monthly_delivery_trend": reports.monthly_delivery_trend(orders),
        "repeat_purchase": reports.repeat_purchase(items),
        "monthly_revenue": reports.monthly_revenue(orders, items),
    }
    counts = []
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        counts.append(row_count(spark.table(name), name, "view_name"))
    return _stack(counts)


def _figures(stage: str, found: DataFrame, name_col: str, value_col: str) -> DataFrame:
    return found.select(
        F.lit(stage).alias("stage"), F.col(name_col).alias("name"), F.col(value_col).cast("bigint").alias("value"))


def landed_checks(landed: Mapping[str, DataFrame]) -> DataFrame:
    """The figures of validation (report only) and of the audit, in one plan."""
    from marketlens.plans.quality import data_quality_audit

    return _figures("constraint", validate_constraints(landed, strict=False), "column_name", "violations").unionByName(
        _figures("audit", data_quality_audit(landed), "check", "violations"))


def full_refresh_run(spark: SparkSession, data_dir: str, store: RunTables) -> DataFrame:
    """The whole job in order: publish the landed tables, validate (report
    only), audit the raw tables, snapshot and clean, register the views.
    One row per reported figure: (stage, name, value).

    Each stage's figures are computed and written to the store before the next
    stage starts; validation and audit, which only read the landed tables, are one
    plan that shares what both count.  A rerun on the same store after a stop
    keeps the figures and snapshots it finds and reaches the same tables; new
    landed data need a new store.
    """
    def figures(stage: str, make: Callable[[], DataFrame], name_col: str, value_col: str) -> DataFrame:
        table = FIGURES_PREFIX + stage
        if not store.exists(table):
            store.publish({table: _figures(stage, make(), name_col, value_col).coalesce(1)})
        return store.read(table)

    def landed_figures() -> DataFrame:
        table = FIGURES_PREFIX + "landed"
        if not store.exists(table):
            store.publish({table: landed_checks(landed).coalesce(1)})
        for stage in ("constraint", "audit"):
            store.show(FIGURES_PREFIX + stage, f"SELECT * FROM {store.name(table)} WHERE stage = '{stage}'")
        return store.read(table)

    landed = {n: read_table(spark, data_dir, n) for n in schemas.TABLE_NAMES}
    done = [
        figures("published", lambda: publish_landed_tables(spark, data_dir, store), "table_name", "row_count"),
        landed_figures(),
        figures("clean", lambda: clean_and_publish_all(store), "table_name", "row_count"),
    ]
    # Views belong to the session, so a rerun registers them again.
    register_working_names(store)
    views = publish_report_views(spark, store)
    return _stack([*done, figures("view", lambda: views, "view_name", "row_count")])


# ------------------------------------------------------------------ jobs


def landed_store(spark: SparkSession, data_dir: str, purpose: str, work: str | None = None) -> RunTables:
    """A store over the landed tables: a new one, or the one that an earlier
    run left in the folder ``work``."""
    store = RunTables(spark, work or fresh_folder(spark, purpose))
    missing = [n for n in schemas.TABLE_NAMES if not store.exists(n)]
    if missing:
        store.adopt({n: table_path(data_dir, n) for n in missing})
    return store


def changeable_orders(spark: SparkSession, data_dir: str, purpose: str) -> RunTables:
    """A new run whose orders table is a copy that can be changed order by order."""
    store = RunTables(spark, fresh_folder(spark, purpose))
    store.publish_by_key(schemas.ORDERS, read_table(spark, data_dir, schemas.ORDERS), "order_id")
    return store


def publish_landed_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_landed_tables(spark, data_dir, RunTables(spark, fresh_folder(spark, "publish")))


def validate_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_constraints({n: read_table(spark, data_dir, n) for n in schemas.TABLE_NAMES})


def require_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_not_null(read_table(spark, data_dir, schemas.ORDERS), ["order_id"], schemas.ORDERS)


def require_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_foreign_keys(read_table(spark, data_dir, schemas.ORDER_ITEMS), {
        "order_id": read_table(spark, data_dir, schemas.ORDERS),
        "product_id": read_table(spark, data_dir, schemas.PRODUCTS),
        "seller_id": read_table(spark, data_dir, schemas.SELLERS),
    }, schemas.ORDER_ITEMS)


def snapshot_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_raw_tables(landed_store(spark, data_dir, "snapshot"))


def insert_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = changeable_orders(spark, data_dir, "insert-order")
    return insert_order(store, test_order_rows(spark))


def update_order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = changeable_orders(spark, data_dir, "update-order")
    insert_order(store, test_order_rows(spark))
    return update_order_status(store)


def delete_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = changeable_orders(spark, data_dir, "delete-order")
    insert_order(store, test_order_rows(spark))
    update_order_status(store)
    return delete_order(store)


order_change_roundtrip_job = delete_order_job


def order_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = changeable_orders(spark, data_dir, "order-lookup")
    # What is found after the insert is kept before the update changes the table.
    checkpoint_root(spark)
    after_insert = order_lookup(insert_order(store, test_order_rows(spark)), "after_insert").checkpoint()
    return after_insert.unionByName(order_lookup(update_order_status(store), "after_update"))


CLEANERS = {
    schemas.ORDERS: cleaning.clean_orders,
    schemas.PRODUCTS: cleaning.clean_products,
    schemas.SELLERS: cleaning.clean_sellers,
}


def clean_one_table(store: RunTables, name: str, raw: DataFrame) -> DataFrame:
    """Write the clean version of one table together with the checks taken
    while cleaning it, and read the clean table back."""
    store.publish({name: CLEANERS[name](raw), **cleaning_checks({name: raw})})
    return read_store_tables(store, [name])[name]


def _clean_one_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = RunTables(spark, fresh_folder(spark, f"clean-{name}"))
    return clean_one_table(store, name, read_table(spark, data_dir, name))


def clean_orders_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_one_job(spark, data_dir, schemas.ORDERS)


def clean_sellers_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_one_job(spark, data_dir, schemas.SELLERS)


def clean_products_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_one_job(spark, data_dir, schemas.PRODUCTS)


def clean_and_publish_all_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Give ``work``, a shared folder, to be able to restart the run there."""
    return clean_and_publish_all(landed_store(spark, data_dir, "clean-publish", work))


def publish_report_views_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    store = landed_store(spark, data_dir, "report-views", work)
    clean_and_publish_all(store)
    return publish_report_views(spark, store)


def full_refresh_run_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Give ``work``, a shared folder, to be able to restart the run there."""
    return full_refresh_run(spark, data_dir, RunTables(spark, work or fresh_folder(spark, "full-refresh")))
