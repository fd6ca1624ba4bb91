"""Delivery, basket, seller and revenue reports over the clean tables.

"Completed" orders are clean orders whose status is exactly 'delivered';
after cleaning such an order has its approval, carrier and delivery times.
The report jobs apply the cleaning expressions in the same plan as the
report, so they read the raw files once and need no written clean copy.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    count_where, day_diff, exact_mean, exact_ratio, month_start, round2,
)
from marketlens.operators.relations import left_join_nullable
from marketlens.plans.cleaning import clean_orders, clean_categories, clean_products, clean_sellers
from marketlens.plans.explore import items_per_order, revenue_per_order, revenue_per_seller
from marketlens.sources.marketplace import read_items, read_orders, read_products, read_sellers


def completed_orders(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("order_status") == F.lit("delivered"))


def on_time() -> Column:
    """Delivered no later than the estimate, as timestamps; a NULL estimate
    counts as late."""
    return F.coalesce(
        F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), F.lit(False)
    )


def delivery_label() -> Column:
    return F.when(on_time(), F.lit("On Time")).otherwise(F.lit("Late"))


def on_time_vs_late(clean: DataFrame) -> DataFrame:
    """Completed orders counted as On Time or Late."""
    return completed_orders(clean).groupBy(delivery_label().alias("delivery_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders")
    )


def avg_delay_days(clean: DataFrame) -> DataFrame:
    """round2 mean of delivery date minus estimated date, completed orders."""
    delay = day_diff("order_delivered_customer_date", "order_estimated_delivery_date")
    return completed_orders(clean).agg(round2(exact_mean(delay)).alias("avg_delay_days"))


def estimated_vs_actual_days(clean: DataFrame) -> DataFrame:
    """round2 mean days from purchase to the estimate and to delivery."""
    est = day_diff("order_estimated_delivery_date", "order_purchase_timestamp")
    act = day_diff("order_delivered_customer_date", "order_purchase_timestamp")
    return completed_orders(clean).agg(
        round2(exact_mean(est)).alias("avg_estimated_days"),
        round2(exact_mean(act)).alias("avg_actual_days"),
    )


def on_time_rate(on_time_count: Column, completed: Column) -> Column:
    return round2(exact_ratio(on_time_count * F.lit(100), completed))


def monthly_delivery_trend(clean: DataFrame) -> DataFrame:
    """Percentage of completed orders delivered on time, per purchase month."""
    return (
        completed_orders(clean)
        .groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(on_time_rate(count_where(on_time()), F.count(F.lit(1))).alias("on_time_rate"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def delivery_month_detail(clean: DataFrame, start: str = "2016-09-01",
                          end: str = "2016-10-01") -> DataFrame:
    """Completed orders purchased in [start, end), labelled On Time or Late.
    The half-open range on the raw timestamp reaches the Parquet scan."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    ts = F.col("order_purchase_timestamp")
    return completed_orders(clean).where((ts >= lo) & (ts < hi)).select(
        "order_id", "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date", delivery_label().alias("delivery_status"),
    )


def avg_order_value(items: DataFrame) -> DataFrame:
    """round2 mean of the per-order summed price."""
    return revenue_per_order(items).agg(round2(exact_mean("order_revenue")).alias("avg_order_value"))


def repeat_purchase(items: DataFrame) -> DataFrame:
    """Histogram of orders by their number of item rows."""
    return (
        items_per_order(items)
        .groupBy(F.col("n_items").alias("total_items"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"))
        .orderBy("total_items")
    )


def avg_freight_ratio(items: DataFrame) -> DataFrame:
    """round2 mean of freight / price per item; NULLs and zero prices are
    skipped."""
    ratio = exact_ratio(F.col("freight_value"), F.col("price"))
    return items.agg(round2(exact_mean(ratio)).alias("avg_freight_ratio"))


def avg_shipping_prep_days(clean: DataFrame) -> DataFrame:
    """round2 mean days from purchase to carrier hand-over, any status."""
    prep = day_diff("order_delivered_carrier_date", "order_purchase_timestamp")
    return clean.agg(round2(exact_mean(prep)).alias("avg_shipping_prep_days"))


def seller_categories(items: DataFrame, clean_prod: DataFrame) -> DataFrame:
    """Distinct (seller_id, category) pairs sold.  Items are reduced to
    distinct (seller, product) pairs before the join."""
    pairs = items.select("seller_id", "product_id").distinct()
    cats = clean_prod.select("product_id", "product_category_name")
    return pairs.join(cats, "product_id").select("seller_id", "product_category_name").distinct()


def seller_category_diversity(items: DataFrame, clean_prod: DataFrame) -> DataFrame:
    """Histogram of sellers by their number of distinct categories sold."""
    per_seller = seller_categories(items, clean_prod).groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_categories")
    )
    return (
        per_seller.groupBy("total_categories")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_sellers"))
        .orderBy(F.col("total_categories").desc())
    )


def monthly_revenue_exact(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Exact item revenue per purchase month (decimal), months with pairs."""
    months = clean.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    return revenue_per_order(items).join(months, "order_id").groupBy("month").agg(
        F.sum("order_revenue").alias("revenue")
    )


def monthly_revenue(clean: DataFrame, items: DataFrame) -> DataFrame:
    """round2 item revenue per purchase month, any status, ascending."""
    return monthly_revenue_exact(clean, items).select(
        "month", round2("revenue").alias("revenue")
    ).orderBy(F.col("month").asc_nulls_last())


def revenue_by_state(items: DataFrame, clean_sell: DataFrame) -> DataFrame:
    """round2 item revenue per seller state, largest first."""
    joined = revenue_per_seller(items).join(clean_sell.select("seller_id", "seller_state"), "seller_id")
    return (
        joined.groupBy("seller_state")
        .agg(round2(F.sum("revenue")).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first())
    )


def order_items_in_period(clean: DataFrame, items: DataFrame, start: str = "2018-09-01 00:00:00",
                          end: str = "2018-10-01 00:00:00") -> DataFrame:
    """Clean orders purchased in [start, end), one row per item with its
    price, by purchase time."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    ts = F.col("order_purchase_timestamp")
    orders = clean.where((ts >= lo) & (ts < hi))
    return (
        orders.join(items.select("order_id", "price"), "order_id")
        .select(*clean.columns, "price")
        .orderBy(F.col("order_purchase_timestamp").asc_nulls_last())
    )


def top_categories_by_items(items: DataFrame, clean_prod: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clean categories with the most items sold."""
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_product.join(clean_prod.select("product_id", "product_category_name"), "product_id")
    return (
        joined.groupBy("product_category_name")
        .agg(F.sum("_n").cast("bigint").alias("total_items_sold"))
        .orderBy(F.col("total_items_sold").desc(), F.col("product_category_name").asc_nulls_last())
        .limit(k)
    )


def monthly_business_summary(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: revenue, completed orders and on-time rate.

    The two monthly reports are stacked and grouped by month (NULL month is
    one group), which gives the union of their months without a full outer
    join on a nullable key.
    """
    revenue = monthly_revenue_exact(clean, items).select(
        "month", "revenue", F.lit(None).cast("bigint").alias("completed"),
        F.lit(None).cast("bigint").alias("on_time"))
    delivery = completed_orders(clean).groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.lit(None).cast(revenue.schema["revenue"].dataType).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("completed"),
        count_where(on_time()).alias("on_time"))
    both = revenue.unionByName(delivery)
    completed = F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint")
    return (
        both.groupBy("month")
        .agg(round2(F.sum("revenue")).alias("revenue"), completed.alias("completed_orders"),
             on_time_rate(F.sum("on_time"), F.sum("completed")).alias("on_time_rate"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def category_scorecard(clean_prod: DataFrame, items: DataFrame) -> DataFrame:
    """Per clean category: product rows, mean weight, items sold, revenue."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue"))
    joined = left_join_nullable(
        clean_prod.select("product_id", "product_category_name", "product_weight_g"),
        per_product, "product_id")
    return joined.groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        round2(exact_mean("product_weight_g")).alias("avg_weight_g"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("items_sold"),
        round2(F.sum("_revenue")).alias("revenue"),
    )


# ------------------------------------------------------------------ jobs


def _clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(read_orders(spark, data_dir))


def on_time_vs_late_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_vs_late(_clean_orders(spark, data_dir))


def avg_delay_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_delay_days(_clean_orders(spark, data_dir))


def estimated_vs_actual_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimated_vs_actual_days(_clean_orders(spark, data_dir))


def _as_view(report: DataFrame, name: str) -> DataFrame:
    """Register a report as the session view ``name`` and read it."""
    report.createOrReplaceTempView(name)
    return report.sparkSession.table(name)


def monthly_delivery_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_view(monthly_delivery_trend(_clean_orders(spark, data_dir)), "monthly_delivery_trend")


def delivery_month_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_month_detail(_clean_orders(spark, data_dir))


def avg_order_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_order_value(read_items(spark, data_dir))


def repeat_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_view(repeat_purchase(read_items(spark, data_dir)), "repeat_purchase")


def avg_freight_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_freight_ratio(read_items(spark, data_dir))


def avg_shipping_prep_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_shipping_prep_days(_clean_orders(spark, data_dir))


def seller_category_diversity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_category_diversity(read_items(spark, data_dir),
                                     clean_categories(read_products(spark, data_dir)))


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_view(monthly_revenue(_clean_orders(spark, data_dir), read_items(spark, data_dir)), "monthly_revenue")


def revenue_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_state(read_items(spark, data_dir), clean_sellers(read_sellers(spark, data_dir)))


def order_items_in_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_items_in_period(_clean_orders(spark, data_dir), read_items(spark, data_dir))


def top_categories_by_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories_by_items(read_items(spark, data_dir),
                                   clean_categories(read_products(spark, data_dir)))


def monthly_business_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_business_summary(_clean_orders(spark, data_dir), read_items(spark, data_dir))


def category_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_scorecard(clean_products(read_products(spark, data_dir)), read_items(spark, data_dir))
