"""Data-quality audits of the raw tables.

Audits only report: duplicates, NULLs, blanks, orphans, invalid values,
impossible dates, city spelling problems and outliers.  Nothing is changed.
``data_quality_audit`` runs every check in one plan, grouping the checks of
each table into a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import count_where, strip_spaces
from marketlens.operators.profiling import (
    blank_profile, null_profile, repeated_key_count, stack_one_row,
)
from marketlens.operators.quantiles import iqr_fences, iqr_fences_by_column, outside_fences
from marketlens.operators.relations import orphan_count, orphans
from marketlens.plans.cleaning import delivered_missing_milestone
from marketlens.sources.marketplace import (
    read_items, read_marketplace, read_orders, read_products, read_sellers,
)

# --------------------------------------------------------- repeated keys

KEYS = {
    "duplicate_order_id": (schemas.ORDERS, ["order_id"]),
    "duplicate_order_item": (schemas.ORDER_ITEMS, ["order_id", "order_item_id"]),
    "duplicate_product_id": (schemas.PRODUCTS, ["product_id"]),
    "duplicate_seller_id": (schemas.SELLERS, ["seller_id"]),
}


def duplicate_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: per table, how many key values occur on several rows."""
    out = None
    for name, (table, keys) in KEYS.items():
        one = repeated_key_count(tables[table], keys, name)
        out = one if out is None else out.crossJoin(one)
    return out


# --------------------------------------------------------- NULL profiles


def null_profile_sellers(sellers: DataFrame) -> DataFrame:
    return null_profile(sellers, {
        "missing_seller_id": "seller_id", "missing_zip": "seller_zip_code_prefix",
        "missing_city": "seller_city", "missing_state": "seller_state",
    })


def null_profile_orders(orders: DataFrame) -> DataFrame:
    return null_profile(orders, {
        "missing_order_id": "order_id", "missing_customer_id": "customer_id",
        "missing_order_status": "order_status", "missing_purchase_ts": "order_purchase_timestamp",
        "missing_approved_at": "order_approved_at", "missing_carrier_date": "order_delivered_carrier_date",
        "missing_customer_date": "order_delivered_customer_date",
        "missing_estimated_date": "order_estimated_delivery_date",
    })


def null_profile_order_items(items: DataFrame) -> DataFrame:
    return null_profile(items, {
        "missing_order_id": "order_id", "missing_order_item_id": "order_item_id",
        "missing_product_id": "product_id", "missing_seller_id": "seller_id",
        "missing_shipping_limit_date": "shipping_limit_date", "missing_price": "price",
        "missing_freight": "freight_value",
    })


def null_profile_products(products: DataFrame) -> DataFrame:
    return null_profile(products, {
        "missing_product_id": "product_id", "missing_category": "product_category_name",
        "missing_name_length": "product_name_lenght", "missing_desc_length": "product_description_lenght",
        "missing_photos_qty": "product_photos_qty", "missing_weight": "product_weight_g",
        "missing_length": "product_length_cm", "missing_height": "product_height_cm",
        "missing_width": "product_width_cm",
    })


def blank_profile_sellers(sellers: DataFrame) -> DataFrame:
    return blank_profile(sellers, {
        "missing_seller_id": "seller_id", "missing_seller_city": "seller_city",
        "missing_seller_state": "seller_state",
    })


def blank_profile_products(products: DataFrame) -> DataFrame:
    return blank_profile(
        products, {"missing_product_id": "product_id", "missing_category": "product_category_name"},
        {"missing_name_length": "product_name_lenght"},
    )


def products_missing_metadata(products: DataFrame) -> DataFrame:
    """Products with category exactly '' and no name length, description
    length or photo count."""
    cond = (
        (F.col("product_category_name") == F.lit(""))
        & F.col("product_name_lenght").isNull()
        & F.col("product_description_lenght").isNull()
        & F.col("product_photos_qty").isNull()
    )
    return products.agg(count_where(cond).alias("total_products"))


# ------------------------------------------------------------- milestones


def missing_milestones_by_status(orders: DataFrame) -> DataFrame:
    """Orders missing approval, carrier or delivery time, per status."""
    miss = F.lit(False)
    for c in schemas.MILESTONES:
        miss = miss | F.col(c).isNull()
    return (
        orders.where(miss).groupBy("order_status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"))
        .orderBy(F.col("total_orders").desc())
    )


def delivered_missing_milestones(orders: DataFrame) -> DataFrame:
    """Orders marked delivered that miss a milestone (cleaning relabels
    exactly these)."""
    return orders.where(delivered_missing_milestone())


# ---------------------------------------------------------- value rules


def invalid_price():
    return F.col("price") <= 0


def negative_freight():
    return F.col("freight_value") < 0


def invalid_dimension():
    cond = F.lit(False)
    for m in schemas.MEASURES:
        cond = cond | F.coalesce(F.col(m) <= 0, F.lit(False))
    return cond


def delivered_before_purchase_cond():
    return F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")


def estimate_before_purchase_cond():
    return F.col("order_estimated_delivery_date") < F.col("order_purchase_timestamp")


def city_untrimmed_cond():
    return F.col("seller_city") != strip_spaces("seller_city")


def invalid_price_items(items: DataFrame) -> DataFrame:
    return items.where(invalid_price())


def negative_freight_items(items: DataFrame) -> DataFrame:
    return items.where(negative_freight())


def invalid_dimension_products(products: DataFrame) -> DataFrame:
    return products.where(invalid_dimension())


def delivered_before_purchase(orders: DataFrame) -> DataFrame:
    return orders.where(delivered_before_purchase_cond())


def estimate_before_purchase(orders: DataFrame) -> DataFrame:
    return orders.where(estimate_before_purchase_cond())


# ------------------------------------------------------------------ cities


def city_case_variants(sellers: DataFrame) -> DataFrame:
    """Cities spelled several ways that agree once lower-cased and stripped
    of U+0020 spaces, with the spellings sorted by code point.

    Spellings are made distinct first, so each group collects only its
    distinct spellings, which the output lists anyway.
    """
    spellings = (
        sellers.where(F.col("seller_city").isNotNull())
        .select(F.lower(strip_spaces("seller_city")).alias("normalized_city"), "seller_city")
        .distinct()
    )
    return (
        spellings.groupBy("normalized_city")
        .agg(F.count(F.lit(1)).cast("bigint").alias("variation_count"),
             F.array_join(F.array_sort(F.collect_list("seller_city")), " | ").alias("variations"))
        .where(F.col("variation_count") > 1)
        .orderBy(F.col("variation_count").desc())
    )


def city_untrimmed(sellers: DataFrame) -> DataFrame:
    """Cities with leading or trailing U+0020 spaces, repeats kept."""
    return sellers.where(city_untrimmed_cond()).select("seller_city")


# ---------------------------------------------------------------- outliers


def outlier_items(items: DataFrame, column: str = "price", k: float = 1.5) -> DataFrame:
    """Items whose ``column`` lies strictly outside Tukey's fences."""
    fences = iqr_fences(items, column, k).select("lower_fence", "upper_fence")
    return (
        items.crossJoin(F.broadcast(fences))
        .where(outside_fences(F.col(column)))
        .select(*items.columns)
    )


def outlier_count(items: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """One row: all rows and those with ``column`` outside the fences."""
    fences = iqr_fences(items, column, k).select("lower_fence", "upper_fence")
    return items.crossJoin(F.broadcast(fences)).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_data"),
        count_where(outside_fences(F.col(column))).alias("total_outliers"),
    )


def price_outlier_items(items: DataFrame) -> DataFrame:
    return outlier_items(items, "price")


def price_outlier_count(items: DataFrame) -> DataFrame:
    return outlier_count(items, "price")


def freight_outlier_count(items: DataFrame) -> DataFrame:
    return outlier_count(items, "freight_value")


def approx_price_fences(items: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Approximate price quartiles (within ``rank_error`` in rank) and the
    fences derived from them."""
    f = iqr_fences(items, "price", 1.5, exact=False, rank_error=rank_error)
    return f.select(*[F.col(c).cast("double").alias(c) for c in ("q1", "q3", "lower_fence", "upper_fence")])


# ------------------------------------------------------------ full audit

AUDIT_CHECKS = (
    "duplicate_order_id", "duplicate_order_item", "duplicate_product_id", "duplicate_seller_id",
    "orphan_items_order", "orphan_items_product", "orphan_items_seller", "invalid_price_items",
    "negative_freight_items", "invalid_dimension_products", "delivered_before_purchase",
    "estimate_before_purchase", "delivered_missing_milestones", "city_untrimmed",
    "price_outlier_items", "freight_outliers",
)


def data_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named check with its number of violations, 0 when clean."""
    orders, items = tables[schemas.ORDERS], tables[schemas.ORDER_ITEMS]
    products, sellers = tables[schemas.PRODUCTS], tables[schemas.SELLERS]
    # Price and freight fences come from one scan of the items; the two rows
    # are folded into one, which is broadcast (its size is fixed).
    fences = iqr_fences_by_column(items, ["price", "freight_value"])

    def fence(column: str, side: str) -> Column:
        return F.max(F.when(F.col("column") == F.lit(column), F.col(side)))

    bounds = fences.agg(
        fence("price", "lower_fence").alias("_plo"), fence("price", "upper_fence").alias("_phi"),
        fence("freight_value", "lower_fence").alias("_flo"),
        fence("freight_value", "upper_fence").alias("_fhi"),
    )
    price, freight = F.col("price"), F.col("freight_value")
    item_checks = items.crossJoin(F.broadcast(bounds)).agg(
        count_where(invalid_price()).alias("invalid_price_items"),
        count_where(negative_freight()).alias("negative_freight_items"),
        count_where((price < F.col("_plo")) | (price > F.col("_phi"))).alias("price_outlier_items"),
        count_where((freight < F.col("_flo")) | (freight > F.col("_fhi"))).alias("freight_outliers"),
    )
    order_checks = orders.agg(
        count_where(delivered_before_purchase_cond()).alias("delivered_before_purchase"),
        count_where(estimate_before_purchase_cond()).alias("estimate_before_purchase"),
        count_where(delivered_missing_milestone()).alias("delivered_missing_milestones"),
    )
    parts = [
        duplicate_key_counts(tables),
        orphan_count(items, "order_id", orders, "orphan_items_order"),
        orphan_count(items, "product_id", products, "orphan_items_product"),
        orphan_count(items, "seller_id", sellers, "orphan_items_seller"),
        item_checks,
        products.agg(count_where(invalid_dimension()).alias("invalid_dimension_products")),
        order_checks,
        sellers.agg(count_where(city_untrimmed_cond()).alias("city_untrimmed")),
    ]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.crossJoin(p)
    return stack_one_row(wide.select(*AUDIT_CHECKS), "check", "violations")


# ------------------------------------------------------------------ jobs


def duplicate_key_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_key_counts(read_marketplace(spark, data_dir).by_name())


def null_profile_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile_sellers(read_sellers(spark, data_dir))


def null_profile_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile_orders(read_orders(spark, data_dir))


def null_profile_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile_order_items(read_items(spark, data_dir))


def null_profile_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile_products(read_products(spark, data_dir))


def missing_milestones_by_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_milestones_by_status(read_orders(spark, data_dir))


def delivered_missing_milestones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_missing_milestones(read_orders(spark, data_dir))


def blank_profile_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_profile_sellers(read_sellers(spark, data_dir))


def blank_profile_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_profile_products(read_products(spark, data_dir))


def products_missing_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_missing_metadata(read_products(spark, data_dir))


def invalid_price_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_price_items(read_items(spark, data_dir))


def negative_freight_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_freight_items(read_items(spark, data_dir))


def invalid_dimension_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_dimension_products(read_products(spark, data_dir))


def delivered_before_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_before_purchase(read_orders(spark, data_dir))


def estimate_before_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_before_purchase(read_orders(spark, data_dir))


def city_case_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_case_variants(read_sellers(spark, data_dir))


def city_untrimmed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_untrimmed(read_sellers(spark, data_dir))


def price_outlier_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_outlier_items(read_items(spark, data_dir))


def price_outlier_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_outlier_count(read_items(spark, data_dir))


def freight_outlier_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_outlier_count(read_items(spark, data_dir))


def approx_price_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_fences(read_items(spark, data_dir))


def orphan_items_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphans(read_items(spark, data_dir), "order_id", read_orders(spark, data_dir))


def orphan_items_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphans(read_items(spark, data_dir), "product_id", read_products(spark, data_dir))


def orphan_items_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphans(read_items(spark, data_dir), "seller_id", read_sellers(spark, data_dir))


def data_quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality_audit(read_marketplace(spark, data_dir).by_name())
