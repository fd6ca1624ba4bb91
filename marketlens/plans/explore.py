"""Exploration of the raw tables: filters, joins, aggregates, windows, top-k.

Aggregations over the fact table pre-aggregate items by the join key before
joining a dimension, so only one row per key crosses the join and a hot key
is collapsed by the map-side partial aggregate.  Sums stay exact because
they are decimal and the pre-aggregate keeps each key's multiplicity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import (
    exact_mean, seconds_between, month_label, round2,
)
from marketlens.operators.profiling import row_count
from marketlens.operators.ranking import global_rank
from marketlens.operators.relations import left_join_nullable
from marketlens.sources.marketplace import (
    read_items, read_marketplace, read_orders, read_products, read_sellers,
)

# ---------------------------------------------------------------- filters


def canceled_orders(orders: DataFrame, status: str = "canceled") -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    return orders.where(F.col("order_status") == F.lit(status))


def mean_price(items: DataFrame):
    """The exact mean of all non-NULL item prices, as a scalar subquery."""
    return items.agg(exact_mean("price")).scalar()


def items_above_avg_price(items: DataFrame) -> DataFrame:
    """Items priced strictly above the mean item price."""
    return items.where(F.col("price") > mean_price(items))


def products_without_photos(products: DataFrame) -> DataFrame:
    """Products whose photo count is NULL (zero does not match)."""
    return products.where(F.col("product_photos_qty").isNull())


def products_empty_category(products: DataFrame) -> DataFrame:
    """Products whose category is exactly the empty string."""
    return products.where(F.col("product_category_name") == F.lit(""))


def item_price_category(items: DataFrame) -> DataFrame:
    """Each item labelled High Price (price >= mean) or Low Price."""
    label = F.when(F.col("price") >= mean_price(items), F.lit("High Price")).otherwise(F.lit("Low Price"))
    return items.select("order_id", "price", label.alias("price_category"))


def products_with_total_count(products: DataFrame) -> DataFrame:
    """Each product's category next to the total number of product rows."""
    total = products.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    return products.select("product_category_name", total.alias("total_category"))


SUSPECT_CITIES = ("04482255", "rio de janeiro rio de janeiro")


def sellers_in_city(sellers: DataFrame, cities: Sequence[str] = SUSPECT_CITIES) -> DataFrame:
    """Sellers whose city equals one of ``cities`` exactly."""
    return sellers.where(F.col("seller_city").isin(list(cities)))


def city_name_search(sellers: DataFrame, patterns: Sequence[str] = ("sao", "são")) -> DataFrame:
    """Distinct cities containing any of ``patterns``, ignoring letter case."""
    low = F.lower(F.col("seller_city"))
    cond = F.lit(False)
    for p in patterns:
        cond = cond | low.contains(p.lower())
    return sellers.where(cond).select("seller_city").distinct()


def cities_with_slash(sellers: DataFrame) -> DataFrame:
    """Distinct cities that contain a slash."""
    return sellers.where(F.col("seller_city").contains("/")).select("seller_city").distinct()


# ------------------------------------------------------------------ joins


def items_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every item with the category of each matching product row (NULL when
    no product matches)."""
    cats = products.select("product_id", "product_category_name")
    joined = left_join_nullable(items.select("order_id", "product_id", "price"), cats, "product_id")
    return joined.select("order_id", "product_category_name", "price")


def canceled_order_items(items: DataFrame, orders: DataFrame, status: str = "canceled") -> DataFrame:
    """Items of orders whose status equals ``status``."""
    canceled = canceled_orders(orders, status).select("order_id", "order_status")
    return items.select("order_id", "order_item_id").join(canceled, "order_id").select(
        "order_id", "order_item_id", "order_status"
    )


# ------------------------------------------------------------ aggregates


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count."""
    parts = [row_count(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def products_per_category(products: DataFrame) -> DataFrame:
    """Product rows per category value as stored."""
    return products.groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_products")
    )


def price_total_by_item_position(items: DataFrame) -> DataFrame:
    """round2 of the summed price per order_item_id, largest first."""
    return (
        items.groupBy("order_item_id")
        .agg(round2(F.sum("price")).alias("total_price"))
        .orderBy(F.col("total_price").desc_nulls_first())
    )


def high_volume_sellers(items: DataFrame, above: int = 100) -> DataFrame:
    """Sellers with more than ``above`` item rows."""
    return (
        items.groupBy("seller_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_produk"))
        .where(F.col("total_produk") > above)
    )


def heavy_categories(products: DataFrame, above: int = 1000) -> DataFrame:
    """Categories whose unrounded mean weight exceeds ``above`` grams."""
    return (
        products.groupBy("product_category_name")
        .agg(exact_mean("product_weight_g").alias("_mean"))
        .where(F.col("_mean") > above)
        .select("product_category_name", round2("_mean").alias("avg_weight"))
        .orderBy(F.col("avg_weight").desc_nulls_first())
    )


def price_avg_by_item_position(items: DataFrame) -> DataFrame:
    """round2 of the mean price per order_item_id."""
    return items.groupBy("order_item_id").agg(round2(exact_mean("price")).alias("avg_price"))


def avg_delivery_delay_interval(orders: DataFrame) -> DataFrame:
    """Mean of delivered minus estimated, in seconds exact to the
    microsecond, over raw orders of any status with both dates."""
    delay = seconds_between("order_estimated_delivery_date", "order_delivered_customer_date")
    return orders.agg(exact_mean(delay).cast("double").alias("avg_delay"))


def items_per_order(items: DataFrame) -> DataFrame:
    """Item rows per order_id (NULL id is one order)."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_items"))


def order_size_segments(items: DataFrame) -> DataFrame:
    """Orders counted by basket size: Single Item, Small, Medium, Large."""
    n = F.col("n_items")
    segment = (
        F.when(n == 1, "Single Item")
        .when(n <= 3, "Small Order")
        .when(n <= 5, "Medium Order")
        .otherwise("Large Order")
    )
    return items_per_order(items).groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders")
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Order rows per status, most frequent first."""
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"))
        .orderBy(F.col("total_orders").desc())
    )


def distinct_seller_cities(sellers: DataFrame) -> DataFrame:
    """Every distinct city as stored, NULL included, ascending, NULL last."""
    return sellers.select("seller_city").distinct().orderBy(F.col("seller_city").asc_nulls_last())


# --------------------------------------------------------------- windows


def item_price_rank(items: DataFrame) -> DataFrame:
    """Rank of every item by price over the whole table, highest first and
    NULL prices first; ties share a rank and leave gaps."""
    ranked = global_rank(items.select("order_item_id", "price"), "price", "price_rank",
                         descending=True, nulls_first=True)
    return ranked.select("order_item_id", "price", F.col("price_rank").cast("bigint"))


def category_size_per_product(products: DataFrame) -> DataFrame:
    """Every product row with the number of rows in its category.

    Equivalent to count(*) over a window partitioned by category, but
    computed as a grouped count joined back with NULL-safe equality, so a
    huge category is counted by partial aggregation rather than by one
    window task.
    """
    sizes = products.groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("category_size")
    ).withColumnRenamed("product_category_name", "_cat")
    p = products.select("product_category_name")
    return p.join(sizes, p["product_category_name"].eqNullSafe(sizes["_cat"])).select(
        "product_category_name", "category_size"
    )


def revenue_per_seller(items: DataFrame) -> DataFrame:
    """Exact summed price per seller_id (NULL if all prices NULL)."""
    return items.groupBy("seller_id").agg(F.sum("price").alias("revenue"))


def top_seller_per_state(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """The highest-revenue seller of each state, all ties kept."""
    per_seller = revenue_per_seller(items)
    joined = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
    revenue = joined.groupBy("seller_state", "seller_id").agg(F.sum("revenue").alias("total_revenue"))
    w = Window.partitionBy("seller_state").orderBy(F.col("total_revenue").desc_nulls_first())
    return (
        revenue.withColumn("ranking", F.dense_rank().over(w).cast("bigint"))
        .where(F.col("ranking") == 1)
        .select("seller_state", "seller_id", F.col("total_revenue").cast("double"), "ranking")
    )


def revenue_per_order(items: DataFrame) -> DataFrame:
    """Exact summed price per order_id (NULL if all prices NULL), one row
    for every order id that has items."""
    return items.groupBy("order_id").agg(F.sum("price").alias("order_revenue"))


def monthly_revenue_lag(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' purchase month with the revenue of the previous
    month that had sales."""
    joined = revenue_per_order(items).join(
        orders.select("order_id", month_label("order_purchase_timestamp").alias("month")), "order_id"
    )
    monthly = joined.groupBy("month").agg(F.sum("order_revenue").alias("revenue"))
    # One row per month, so a window without partitioning stays small.
    w = Window.orderBy(F.col("month").asc_nulls_last())
    return monthly.select(
        "month",
        F.col("revenue").cast("double").alias("revenue"),
        F.lag(F.col("revenue").cast("double")).over(w).alias("previous_month"),
    )


# ----------------------------------------------------------------- top-k


def top_categories_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most item revenue, unrounded."""
    per_product = items.groupBy("product_id").agg(F.sum("price").alias("_rev"))
    joined = per_product.join(products.select("product_id", "product_category_name"), "product_id")
    return (
        joined.groupBy("product_category_name")
        .agg(F.sum("_rev").cast("double").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_category_name").asc_nulls_last())
        .limit(k)
    )


# ------------------------------------------------------------------- sets

UNION_CATEGORIES = ("moveis_decoracao", "cama_mesa_banho")


def category_volume_union(products: DataFrame,
                          categories: Sequence[str] = UNION_CATEGORIES) -> DataFrame:
    """Distinct (product, category, volume) rows of the chosen categories.

    The union of one filtered scan per category equals a single scan with
    ``isin`` followed by ``distinct``, which is what runs.
    """
    volume = (
        F.col("product_length_cm").cast("bigint")
        * F.col("product_height_cm").cast("bigint")
        * F.col("product_width_cm").cast("bigint")
    )
    return (
        products.where(F.col("product_category_name").isin(list(categories)))
        .select("product_id", "product_category_name", volume.alias("volume"))
        .distinct()
    )


# ------------------------------------------------------------------ jobs


def canceled_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return canceled_orders(read_orders(spark, data_dir))


def items_above_avg_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_above_avg_price(read_items(spark, data_dir))


def products_without_photos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_without_photos(read_products(spark, data_dir))


def products_empty_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_empty_category(read_products(spark, data_dir))


def item_price_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_price_category(read_items(spark, data_dir))


def products_with_total_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_with_total_count(read_products(spark, data_dir))


def sellers_in_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers_in_city(read_sellers(spark, data_dir))


def city_name_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_name_search(read_sellers(spark, data_dir))


def cities_with_slash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities_with_slash(read_sellers(spark, data_dir))


def items_with_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_with_category(read_items(spark, data_dir), read_products(spark, data_dir))


def canceled_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return canceled_order_items(read_items(spark, data_dir), read_orders(spark, data_dir))


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_row_counts(read_marketplace(spark, data_dir).by_name())


def products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_per_category(read_products(spark, data_dir))


def price_total_by_item_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_total_by_item_position(read_items(spark, data_dir))


def high_volume_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_volume_sellers(read_items(spark, data_dir))


def heavy_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_categories(read_products(spark, data_dir))


def price_avg_by_item_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_avg_by_item_position(read_items(spark, data_dir))


def avg_delivery_delay_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_delivery_delay_interval(read_orders(spark, data_dir))


def order_size_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_size_segments(read_items(spark, data_dir))


def order_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_counts(read_orders(spark, data_dir))


def distinct_seller_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_seller_cities(read_sellers(spark, data_dir))


def item_price_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_price_rank(read_items(spark, data_dir))


def category_size_per_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_size_per_product(read_products(spark, data_dir))


def top_seller_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_seller_per_state(read_items(spark, data_dir), read_sellers(spark, data_dir))


def monthly_revenue_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_lag(read_orders(spark, data_dir), read_items(spark, data_dir))


def top_categories_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories_by_revenue(read_items(spark, data_dir), read_products(spark, data_dir))


def category_volume_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_volume_union(read_products(spark, data_dir))




def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table read in full with its declared schema."""
    return read_orders(spark, data_dir)
