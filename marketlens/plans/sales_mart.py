"""The table that sales reports read: every trusted item sold, with its order,
category, seller, customer state and delivery outcome.

What customers and orders add is joined per order first, so the items, by far the
largest table, meet each of the three other tables once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.relations import left_join_nullable, single_values
from marketlens.plans.lifecycle import clean_and_publish_all, landed_store
from marketlens.plans.reports import delivery_label
from marketlens.plans.trusted import TRUSTED_PREFIX, publish_trusted_tables
from marketlens.sources.marketplace import Marketplace, read_table
from marketlens.sources.run_tables import RunTables

SALES = "sales"

COLUMNS = [
    "order_id", "order_item_id", "purchased_at", "order_status", "delivery_status", "customer_id", "customer_state",
    "product_id", "product_category_name", "seller_id", "seller_city", "seller_state", "price", "freight_value",
]


def sales_rows(trusted: Marketplace, customers: DataFrame) -> DataFrame:
    """One row per trusted item.  A customer listed with several states has none."""
    orders = left_join_nullable(trusted.orders, single_values(customers, "customer_id", "customer_state"), "customer_id").select(
        "order_id", "customer_id", "customer_state", "order_status", F.col("order_purchase_timestamp").alias("purchased_at"),
        F.when(F.col("order_status") == "delivered", delivery_label()).alias("delivery_status"))
    # Items meet products and sellers, which may be too large to send to every task, before they grow by what orders add.
    return (trusted.items.join(trusted.products.select("product_id", "product_category_name"), "product_id", "left")
            .join(trusted.sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "left")
            .join(orders, "order_id", "left").select(*COLUMNS))


def sales_totals(items: DataFrame) -> Row:
    return items.agg(F.count(F.lit(1)).alias("rows"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight")).first()


def publish_sales(store: RunTables, customers: DataFrame) -> DataFrame:
    """Write the sales table from the store's trusted tables.  It replaces the previous
    version only if its rows and sums are those of the trusted items."""
    trusted = Marketplace.from_names({n: store.read(TRUSTED_PREFIX + n) for n in schemas.TABLE_NAMES})

    def check(written: dict[str, DataFrame]) -> None:
        found, expected = sales_totals(written[SALES]), sales_totals(trusted.items)
        if found != expected:
            raise ValueError(f"the sales table has {found}, the trusted items have {expected}")

    store.publish({SALES: sales_rows(trusted, customers)}, check=check)
    return store.read(SALES)


def sales_mart_run_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clean the landed tables, split off what is not trusted, and publish the sales
    table.  Give ``work``, a shared folder, to be able to restart the run there."""
    store = landed_store(spark, data_dir, "sales-mart", work)
    clean_and_publish_all(store)
    publish_trusted_tables(store)
    return publish_sales(store, read_table(spark, data_dir, schemas.CUSTOMERS))
