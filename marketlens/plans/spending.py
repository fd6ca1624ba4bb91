"""Customer spending and seller revenue: summaries, quartiles, segments.

Spending per customer and revenue per seller are exact decimal sums.  Their
percentiles are exact (``operators.quantiles.exact_percentiles``), so the
segment boundaries do not move with sampling; the ``approx_`` variants use a
mergeable sketch for inputs too large to rank exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import exact_mean, round2, round2_double
from marketlens.operators.quantiles import approx_percentiles, exact_percentiles
from marketlens.plans.cleaning import clean_categories
from marketlens.plans.explore import revenue_per_order, revenue_per_seller
from marketlens.plans.reports import seller_categories
from marketlens.sources.marketplace import read_items, read_orders, read_products
from marketlens.sources.workspace import checkpoint_root

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def customer_spending(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Exact summed item price per customer over orders joined to items
    (a repeated order row repeats its items); NULL customer is one group.

    Items are summed per order first, so only one row per order crosses the
    join and a hot order is collapsed before the shuffle.
    """
    joined = revenue_per_order(items).join(orders.select("order_id", "customer_id"), "order_id")
    return joined.groupBy("customer_id").agg(F.sum("order_revenue").alias("spending"))


def customer_spending_stats(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers, round2 mean/median/stddev, unrounded min and max."""
    # The moments and the median both read the per-customer totals; written
    # once, the fact table is scanned and joined once.
    checkpoint_root(orders.sparkSession)
    spend = customer_spending(orders, items).checkpoint()
    basic = spend.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_customer"),
        round2(exact_mean("spending")).alias("mean"),
        round2_double(F.stddev_samp(F.col("spending").cast("double"))).alias("stddev"),
        F.min("spending").cast("double").alias("min_spending"),
        F.max("spending").cast("double").alias("max_spending"),
    )
    median = exact_percentiles(spend, "spending", {"median": 0.5})
    # Both sides are one row.
    return basic.crossJoin(F.broadcast(median)).select(
        "total_customer", "mean", round2("median").alias("median"), "stddev",
        "min_spending", "max_spending",
    )


def customer_spending_quartiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Unrounded quartiles of customer spending."""
    q = exact_percentiles(customer_spending(orders, items), "spending", QUARTILES)
    return q.select(*[F.col(c).cast("double").alias(c) for c in QUARTILES])


def approx_customer_spending_quartiles(orders: DataFrame, items: DataFrame,
                                       rank_error: float = 0.01) -> DataFrame:
    """Quartiles of customer spending within ``rank_error`` in rank."""
    checkpoint_root(orders.sparkSession)
    q = approx_percentiles(customer_spending(orders, items).checkpoint(), "spending", QUARTILES, rank_error)
    return q.select(*[F.col(c).cast("double").alias(c) for c in QUARTILES])


def segment_by_quartiles(values: DataFrame, column: str, labels: tuple[str, str, str],
                         out_col: str) -> DataFrame:
    """Label each row low/middle/high against the exact q1 and q3 of
    ``column``: below q1, below q3, otherwise (NULL values get the last
    label).  The quartiles are one row, broadcast to every row.  ``values`` are
    written once, as both the quartiles and the labels read them."""
    checkpoint_root(values.sparkSession)
    values = values.checkpoint()
    q = exact_percentiles(values, column, {"_q1": 0.25, "_q3": 0.75})
    v = F.col(column)
    label = (F.when(v < F.col("_q1"), F.lit(labels[0]))
             .when(v < F.col("_q3"), F.lit(labels[1]))
             .otherwise(F.lit(labels[2])))
    return values.crossJoin(F.broadcast(q)).withColumn(out_col, label).drop("_q1", "_q3")


def count_by(df: DataFrame, column: str, out_col: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(out_col))


CUSTOMER_LABELS = ("low", "medium", "High")
SELLER_LABELS = ("Small Seller", "Medium Seller", "Large Seller")


def customer_spending_segments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers counted per spending segment."""
    seg = segment_by_quartiles(customer_spending(orders, items), "spending", CUSTOMER_LABELS,
                               "customer_segment")
    return count_by(seg, "customer_segment", "total_customers")


def seller_revenue_segments(items: DataFrame) -> DataFrame:
    """Sellers counted per revenue segment, largest count first."""
    seg = segment_by_quartiles(revenue_per_seller(items), "revenue", SELLER_LABELS, "seller_segment")
    return count_by(seg, "seller_segment", "total_sellers").orderBy(F.col("total_sellers").desc())


def seller_revenue_quartiles(items: DataFrame) -> DataFrame:
    """round2 quartiles of revenue per seller."""
    q = exact_percentiles(revenue_per_seller(items), "revenue", QUARTILES)
    return q.select(*[round2(c).alias(c) for c in QUARTILES])


def seller_activity(items: DataFrame) -> DataFrame:
    """Distinct orders per seller: round2 mean, unrounded median, maximum."""
    checkpoint_root(items.sparkSession)
    per_seller = items.groupBy("seller_id").agg(F.count_distinct("order_id").alias("total_orders")).checkpoint()
    basic = per_seller.agg(
        round2(exact_mean("total_orders")).alias("avg_orders"),
        F.max("total_orders").cast("bigint").alias("max_orders"),
    )
    median = exact_percentiles(per_seller, "total_orders", {"median_orders": 0.5})
    return basic.crossJoin(F.broadcast(median)).select(
        "avg_orders", F.col("median_orders").cast("double"), "max_orders")


def _null_safe_left(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, left[key].eqNullSafe(r["_k"]), "left").drop("_k")


def seller_scorecard(items: DataFrame, clean_prod: DataFrame) -> DataFrame:
    """One row per seller: revenue, items, distinct orders, distinct clean
    categories and revenue segment."""
    per_seller = items.groupBy("seller_id").agg(
        F.sum("price").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )
    seg = segment_by_quartiles(per_seller, "revenue", SELLER_LABELS, "seller_segment")
    cats = seller_categories(items, clean_prod).groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("_categories"))
    out = _null_safe_left(seg, cats, "seller_id")
    return out.select(
        "seller_id", round2("revenue").alias("revenue"), "items", "orders",
        F.coalesce(F.col("_categories"), F.lit(0)).cast("bigint").alias("categories"),
        "seller_segment",
    )


# ------------------------------------------------------------------ jobs


def customer_spending_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spending_stats(read_orders(spark, data_dir), read_items(spark, data_dir))


def customer_spending_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spending_quartiles(read_orders(spark, data_dir), read_items(spark, data_dir))


def approx_customer_spending_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_customer_spending_quartiles(read_orders(spark, data_dir), read_items(spark, data_dir))


def customer_spending_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spending_segments(read_orders(spark, data_dir), read_items(spark, data_dir))


def seller_revenue_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_revenue_segments(read_items(spark, data_dir))


def seller_revenue_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_revenue_quartiles(read_items(spark, data_dir))


def seller_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_activity(read_items(spark, data_dir))


def seller_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_scorecard(read_items(spark, data_dir), clean_categories(read_products(spark, data_dir)))
