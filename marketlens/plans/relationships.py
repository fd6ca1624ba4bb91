"""Reports that relate tables to each other: who delivers late and why, which
routes are slow, what is bought together, who comes back, and whether orders
were paid.

Each report reduces its tables to what one key contributes (an order's sellers,
a customer's months, an order's total) before joining them, so repeated rows do
not multiply and a busy key is collapsed before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import count_where, day_diff, exact_mean, exact_ratio, month_start, round2
from marketlens.operators.ranking import global_rank
from marketlens.operators.relations import left_join_nullable
from marketlens.plans.cleaning import clean_categories, clean_orders
from marketlens.plans.reports import completed_orders, on_time, on_time_rate
from marketlens.sources.marketplace import read_items, read_orders, read_products, read_sellers, read_table
from marketlens.sources.workspace import checkpoint_root


def category_monthly_revenue(clean: DataFrame, items: DataFrame, clean_prod: DataFrame) -> DataFrame:
    """round2 item revenue per product category and purchase month.  Prices are
    summed per product and month before the products are joined."""
    months = clean.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    sold = items.select("order_id", "product_id", "price").join(months, "order_id").groupBy("product_id", "month").agg(
        F.sum("price").alias("revenue"))
    return sold.join(clean_prod.select("product_id", "product_category_name"), "product_id").groupBy(
        "product_category_name", "month").agg(round2(F.sum("revenue")).alias("revenue"))


def seller_delivery_performance(clean: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Completed orders, on-time rate, mean delay in days and rank by on-time
    share of every known seller.  An order counts once for each of its sellers."""
    delay = day_diff("order_delivered_customer_date", "order_estimated_delivery_date")
    orders = completed_orders(clean).select("order_id", on_time().alias("on_time"), delay.alias("delay"))
    per_seller = items.select("order_id", "seller_id").distinct().join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("completed_orders"), count_where(F.col("on_time")).alias("_on_time"),
        round2(exact_mean("delay")).alias("avg_delay_days"))
    known = per_seller.join(sellers.select("seller_id"), "seller_id", "left_semi").withColumn(
        "_share", exact_ratio(F.col("_on_time"), F.col("completed_orders")))
    # The ranking reads the sellers several times.
    checkpoint_root(known.sparkSession)
    return global_rank(known.checkpoint(), "_share", "delivery_rank").select(
        "seller_id", "completed_orders", on_time_rate(F.col("_on_time"), F.col("completed_orders")).alias("on_time_rate"),
        "avg_delay_days", F.col("delivery_rank").cast("bigint").alias("delivery_rank"))


def state_to_state_shipping(clean: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders and mean days from purchase to delivery for each pair of
    seller state and customer state.  An order counts once in each pair."""
    days = day_diff("order_delivered_customer_date", "order_purchase_timestamp")
    from_state = items.select("order_id", "seller_id").distinct().join(
        sellers.select("seller_id", "seller_state").distinct(), "seller_id").select("order_id", "seller_state").distinct()
    to_state = customers.select("customer_id", "customer_state").distinct()
    return (
        completed_orders(clean).select("order_id", "customer_id", days.alias("days"))
        .join(from_state, "order_id").join(to_state, "customer_id")
        .groupBy("seller_state", "customer_state")
        .agg(F.count(F.lit(1)).alias("completed_orders"), round2(exact_mean("days")).alias("avg_delivery_days"))
    )


def late_delivery_causes(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Late completed orders per purchase month, split by whether the seller
    handed over after the earliest deadline of the order's items."""
    late = completed_orders(clean).where(~on_time()).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"), "order_delivered_carrier_date")
    deadlines = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("shipping_limit_date").alias("deadline"))
    missed = F.col("order_delivered_carrier_date") > F.col("deadline")
    return left_join_nullable(late, deadlines, "order_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("late_orders"), count_where(missed).alias("seller_late"),
        count_where(~missed).alias("carrier_late"), count_where(F.col("deadline").isNull()).alias("no_deadline"))


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items and freight cost and what was paid for it."""
    def totals(df: DataFrame, amount: F.Column, rows: str, total: str) -> DataFrame:
        return df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
            F.count(F.lit(1)).alias(rows), F.sum(amount).alias(total))

    zero = F.lit(0).cast(schemas.MONEY)
    cost = F.coalesce("price", zero) + F.coalesce("freight_value", zero)
    both = totals(items, cost, "item_rows", "charged").join(
        totals(payments, F.coalesce("payment_value", zero), "payment_rows", "paid"), "order_id", "full").fillna(0)
    return both.select("order_id", "item_rows", "payment_rows", F.col("charged").cast("double").alias("charged"),
                       F.col("paid").cast("double").alias("paid"), (F.col("paid") - F.col("charged")).cast("double").alias("difference"))


def categories_bought_together(items: DataFrame, clean_prod: DataFrame) -> DataFrame:
    """Pairs of categories found in the same order, with the number of such
    orders and how much more often than by chance (lift) they occur."""
    sold = items.where(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct().join(
        clean_prod.select("product_id", "product_category_name"), "product_id")
    # A basket has no more entries than there are categories.
    checkpoint_root(items.sparkSession)
    baskets = sold.groupBy("order_id").agg(F.collect_set("product_category_name").alias("basket")).select("basket").checkpoint()
    alone = baskets.select(F.explode("basket").alias("category")).groupBy("category").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = baskets.where(F.size("basket") > 1).select("basket", F.explode("basket").alias("category_1")).select(
        "category_1", F.explode(F.filter("basket", lambda c: c > F.col("category_1"))).alias("category_2"))
    total = baskets.agg(F.count(F.lit(1)).cast("double").alias("_total"))
    return (
        pairs.groupBy("category_1", "category_2").agg(F.count(F.lit(1)).alias("orders"))
        .join(alone.select(F.col("category").alias("category_1"), F.col("n").alias("_n1")), "category_1")
        .join(alone.select(F.col("category").alias("category_2"), F.col("n").alias("_n2")), "category_2")
        .crossJoin(F.broadcast(total))
        .select("category_1", "category_2", "orders",
                (F.col("orders") * F.col("_total") / (F.col("_n1") * F.col("_n2"))).alias("lift"))
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers of each first-purchase month who buy again so many
    months later."""
    months = orders.where(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", month_start("order_purchase_timestamp").alias("month"))
    # A customer has no more entries than there are months.
    active = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")).select(
        "cohort_month", F.explode("months").alias("month"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in the first month, the largest count of a cohort.
    everyone = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention_rate", round2(exact_ratio(F.col("active_customers") * 100, everyone)))


# ------------------------------------------------------------------ jobs


def category_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_monthly_revenue(clean_orders(read_orders(spark, data_dir)), read_items(spark, data_dir),
                                    clean_categories(read_products(spark, data_dir)))


def seller_delivery_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_delivery_performance(clean_orders(read_orders(spark, data_dir)), read_items(spark, data_dir),
                                       read_sellers(spark, data_dir))


def state_to_state_shipping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_to_state_shipping(clean_orders(read_orders(spark, data_dir)), read_items(spark, data_dir),
                                   read_sellers(spark, data_dir), read_table(spark, data_dir, schemas.CUSTOMERS))


def late_delivery_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery_causes(clean_orders(read_orders(spark, data_dir)), read_items(spark, data_dir))


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_payment_reconciliation(read_items(spark, data_dir), read_table(spark, data_dir, schemas.PAYMENTS))


def categories_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories_bought_together(read_items(spark, data_dir), clean_categories(read_products(spark, data_dir)))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohort_retention(read_orders(spark, data_dir))
