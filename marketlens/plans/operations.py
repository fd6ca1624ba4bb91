"""Reports on how the marketplace runs: who works at the limit, what waits where,
who comes back, which days stand out, and what cleaning changed.

Each report turns its rows into changes per key and day before it adds anything
up over time.  The only windows without a fine partition run over days, of which
there are a few thousand however many orders there are.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import month_start
from marketlens.plans import cleaning
from marketlens.plans.trusted import KEYS, judge_keys
from marketlens.sources.marketplace import read_items, read_orders, read_products, read_sellers, read_table
from marketlens.sources.workspace import fresh_folder

#: A day after all others, for what has not happened.
_NEVER = datetime.date(9999, 12, 31)


def seller_peak_open_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The most orders each seller had to prepare at once, and when first.

    An order is open from its purchase until its hand-over.  Openings and
    hand-overs are summed per seller and moment; a seller's moments are then added
    up day by day, so even the busiest seller's are spread over many tasks."""
    opened = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("start"), F.max("order_delivered_carrier_date").alias("end")).where("end > start")
    served = items.where("order_id IS NOT NULL AND seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    moments = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("more")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("more"))))
    changes = served.join(opened, "order_id").select("seller_id", moments.alias("m")).groupBy(
        "seller_id", F.to_date("m.at").alias("day"), F.col("m.at").alias("at")).agg(F.sum("m.more").alias("more"))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("seller_id", "day").agg(F.sum("more").alias("more")).select(
        "seller_id", "day", F.coalesce(F.sum("more").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("seller_id", "day").orderBy("at")
    counted = changes.withColumn("open", F.sum("more").over(within)).join(days, ["seller_id", "day"]).select(
        "seller_id", "at", (F.col("open") + F.col("before")).alias("open"))
    # Of equal numbers the earliest moment counts.
    peaks = counted.groupBy("seller_id", "open").agg(F.min("at").alias("at")).groupBy("seller_id").agg(F.max(F.struct("open", "at")).alias("peak"))
    return peaks.select("seller_id", F.col("peak.open").alias("peak_open_orders"), F.col("peak.at").alias("first_peak_at"))


def customer_repurchase_curve(orders: DataFrame) -> DataFrame:
    """The chance that a customer orders again within so many days.

    Customers who have not come back count as long as they were watched
    (Kaplan-Meier), so recent ones do not lower the estimate."""
    known = orders.where("customer_id IS NOT NULL AND order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL").groupBy(
        "customer_id", "order_id").agg(F.to_date(F.min("order_purchase_timestamp")).alias("day"))
    last = orders.where("customer_id IS NOT NULL AND order_id IS NOT NULL").agg(F.to_date(F.max("order_purchase_timestamp")).alias("last"))
    # A customer has no more entries than there are days.
    per_day = known.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    visits = per_day.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("visits"))
    first, second = F.col("visits")[0], F.get("visits", F.lit(1))
    after = F.when(first["n"] > 1, 0).otherwise(F.datediff(second["day"], first["day"]))
    watched = visits.crossJoin(F.broadcast(last)).select(
        after.isNotNull().alias("came"), F.coalesce(after, F.datediff("last", first["day"])).alias("days"))
    counts = watched.groupBy("days").agg(F.count_if("came").alias("returned"), F.count(F.lit(1)).alias("n"))
    longer, shorter = Window.orderBy(F.col("days").desc()), Window.orderBy("days")
    return (counts.withColumn("at_risk", F.sum("n").over(longer))
            .withColumn("stay", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)).where("returned > 0")
            .select("days", "at_risk", "returned", (1 - F.col("stay")).alias("repurchase_share")))


def fulfilment_backlog(trusted_orders: DataFrame) -> DataFrame:
    """How many orders wait for approval, hand-over or delivery at the end of each
    day, from the first to the last purchase."""
    stages = ("to_approve", "to_hand_over", "in_delivery")
    waits = trusted_orders.where(F.col("order_purchase_timestamp").isNotNull() & F.coalesce(
        ~F.col("order_status").isin("canceled", "unavailable", "ambiguous"), F.lit(True)))
    day = lambda c: F.coalesce(F.to_date(c), F.lit(_NEVER))
    bought, approved, handed, delivered = map(day, (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"))
    spans = ((bought, F.least(approved, handed, delivered)), (F.greatest(bought, approved), F.least(handed, delivered)),
             (F.greatest(bought, handed), delivered))
    steps = F.flatten(F.array(*[F.when(start < end, F.array(
        F.struct(start.alias("day"), F.lit(s).alias("stage"), F.lit(1).alias("more")),
        F.struct(end.alias("day"), F.lit(s).alias("stage"), F.lit(-1).alias("more")))).otherwise(
        F.array().cast("array<struct<day:date,stage:string,more:int>>")) for s, (start, end) in zip(stages, spans, strict=True)]))
    changes = waits.select(F.explode(steps).alias("s")).groupBy(F.col("s.day").alias("day")).agg(
        *[F.sum(F.when(F.col("s.stage") == s, F.col("s.more")).otherwise(0)).alias(s) for s in stages])
    calendar = waits.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("bigint").alias(s) for s in stages])


def _quarters(n: int) -> Column:
    """Four times the n-th quartile of a sorted array ``values``: a whole multiple
    of its unit, so nothing is rounded."""
    place = (F.size("values") - 1) * n
    low, part = (place / 4).cast("int"), place % 4
    return F.col("values")[low] * (4 - part) + F.col("values")[F.least(low + 1, F.size("values") - 1)] * part


def revenue_anomalies(clean: DataFrame, items: DataFrame, clean_prod: DataFrame) -> DataFrame:
    """Days on which a category's revenue departs from its weekly pattern.

    What to expect is the median of the same weekday in the eight weeks before; a
    day stands out if its deviation lies outside Tukey's fences over all days of
    its category.  All amounts are exact until the last step."""
    category, zero = "product_category_name", F.lit(0).cast(schemas.MONEY)
    days = clean.where("order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL").select(
        "order_id", F.to_date("order_purchase_timestamp").alias("day"))
    sold = items.select("order_id", "product_id", "price").join(days, "order_id").groupBy("product_id", "day").agg(
        F.sum(F.coalesce("price", zero)).alias("revenue"))
    daily = sold.join(clean_prod.select("product_id", category), "product_id").groupBy(category, "day").agg(F.sum("revenue").alias("revenue"))
    range_ = daily.groupBy(category).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = range_.select(category, F.explode(F.sequence("first", "last")).alias("day")).join(daily, [category, "day"], "left").select(
        category, "day", F.coalesce("revenue", zero).cast("decimal(22,2)").alias("revenue"))
    weeks = Window.partitionBy(category, F.dayofweek("day")).orderBy("day").rowsBetween(-8, -1)
    past = F.sort_array(F.collect_list("revenue").over(weeks))
    judged = every.withColumn("past", past).where(F.size("past") == 8).select(
        category, "day", "revenue", (F.col("past")[3] + F.col("past")[4]).alias("twice")).withColumn(
        "deviation", F.col("revenue") * 2 - F.col("twice"))  # twice the deviation, which has whole cents
    fences = judged.groupBy(category).agg(F.sort_array(F.collect_list("deviation")).alias("values")).select(
        category, _quarters(1).alias("q1"), _quarters(3).alias("q3")).where("q1 < q3")
    scaled, width = F.col("deviation") * 8, F.col("q3") - F.col("q1")
    half = lambda c: (F.col(c) / 2).cast("double")
    return judged.join(fences, category).where((scaled < F.col("q1") * 2 - width * 3) | (scaled > F.col("q3") * 2 + width * 3)).select(
        category, "day", F.col("revenue").cast("double").alias("revenue"), half("twice").alias("expected"), half("deviation").alias("deviation"))


def cleaning_changes(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every change of a value that cleaning makes, with its number of rows.  The
    raw row travels with the clean one, so no key is needed to compare them."""
    cleaners: dict[str, Callable[[DataFrame], DataFrame]] = {
        schemas.ORDERS: cleaning.clean_orders, schemas.PRODUCTS: cleaning.clean_products, schemas.SELLERS: cleaning.clean_sellers}

    def changes(name: str) -> DataFrame:
        columns = raw[name].columns
        both = cleaners[name](raw[name].withColumn("_raw", F.struct(*columns)))
        values = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_raw.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"_raw.{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value"),
        )) for c in columns])
        return both.select(F.explode(F.array_compact(values)).alias("v")).groupBy("v.column_name", "v.old_value", "v.new_value").agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "column_name", "old_value", "new_value", "row_count")

    return reduce(DataFrame.unionByName, map(changes, cleaners))


def customer_sketches(clean: DataFrame, items: DataFrame, clean_prod: DataFrame, customers: DataFrame, precision: int = 14) -> DataFrame:
    """A mergeable sketch of the distinct customers of each state, category and
    month.  Any span of months can be counted from these without its orders."""
    months = clean.where("order_id IS NOT NULL AND customer_id IS NOT NULL").select(
        "order_id", "customer_id", month_start("order_purchase_timestamp").alias("month")).distinct()
    categories = clean_prod.select("product_id", "product_category_name").distinct()
    bought = items.select("order_id", "product_id").distinct().join(months, "order_id").join(categories, "product_id").select(
        "customer_id", "product_category_name", "month").distinct()
    states = customers.where("customer_id IS NOT NULL").select("customer_id", "customer_state").distinct()
    return bought.join(states, "customer_id", "left").groupBy("customer_state", "product_category_name", "month").agg(
        F.hll_sketch_agg("customer_id", precision).alias("customers"))


def publish_sketches(sketches: DataFrame, folder: str) -> DataFrame:
    """Write sketches to ``folder``, one partition per month; months that are there
    already are replaced, others stay.  Returns all that the folder holds."""
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(folder)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(folder)


def distinct_customers_cube(sketches: DataFrame) -> DataFrame:
    """Distinct customers for every way to split by state, category and month,
    from sketches alone; the relative error is about one percent."""
    split = {"by_state": "customer_state", "by_category": "product_category_name", "by_month": "month"}
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return sketches.cube(*split.values()).agg(
        merged.cast("bigint").alias("customers"), *[(F.grouping(c) == 0).alias(n) for n, c in split.items()]).select(
        *split, *split.values(), "customers")


# ------------------------------------------------------------------ jobs


def seller_peak_open_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_peak_open_orders(read_orders(spark, data_dir), read_items(spark, data_dir))


def customer_repurchase_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_repurchase_curve(read_orders(spark, data_dir))


def fulfilment_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = judge_keys(cleaning.clean_orders(read_orders(spark, data_dir)), KEYS[schemas.ORDERS], schemas.MILESTONES)
    return fulfilment_backlog(judged.where("outcome = 'trusted'"))


def revenue_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_anomalies(cleaning.clean_orders(read_orders(spark, data_dir)), read_items(spark, data_dir),
                             cleaning.clean_categories(read_products(spark, data_dir)))


def cleaning_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_changes({schemas.ORDERS: read_orders(spark, data_dir), schemas.PRODUCTS: read_products(spark, data_dir),
                             schemas.SELLERS: read_sellers(spark, data_dir)})


def distinct_customers_cube_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Sketches stay in the shared folder ``work``; runs over new months add to them."""
    sketches = customer_sketches(
        cleaning.clean_orders(read_orders(spark, data_dir)), read_items(spark, data_dir),
        cleaning.clean_categories(read_products(spark, data_dir)), read_table(spark, data_dir, schemas.CUSTOMERS))
    return distinct_customers_cube(publish_sketches(sketches, work or fresh_folder(spark, "customer-sketches")))
