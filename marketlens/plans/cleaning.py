"""Cleaning of the raw tables, as ordered and named steps.

Cleaning removes no row and never changes ``order_items``.  Orders get one
relabelling rule; products get blank categories fixed and missing measures
imputed from column medians; seller cities go through ten text rules.
Each chain can stop after any step, which the mid-way checks use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import any_null, count_where, strip_spaces
from marketlens.operators import text_rules as tr
from marketlens.operators.quantiles import exact_percentiles
from marketlens.sources.marketplace import read_orders, read_products, read_sellers

# ----------------------------------------------------------------- orders


def delivered_missing_milestone() -> "F.Column":
    """Status exactly 'delivered' while approval, carrier hand-over or
    delivery time is NULL."""
    return (F.col("order_status") == F.lit("delivered")) & any_null(schemas.MILESTONES)


def mark_ambiguous_orders(orders: DataFrame) -> DataFrame:
    """Relabel delivered orders that miss a milestone as 'ambiguous'."""
    return orders.withColumn(
        "order_status",
        F.when(delivered_missing_milestone(), F.lit("ambiguous")).otherwise(F.col("order_status")),
    )


clean_orders = mark_ambiguous_orders


def ambiguous_orders(clean: DataFrame) -> DataFrame:
    """Orders that cleaning relabelled 'ambiguous'."""
    return clean.where(F.col("order_status") == F.lit("ambiguous"))


# --------------------------------------------------------------- products


def blank_category_to_null(products: DataFrame) -> DataFrame:
    """A category that is '' after stripping U+0020 spaces becomes NULL;
    other values stay exactly as they are."""
    cat = F.col("product_category_name")
    return products.withColumn(
        "product_category_name",
        F.when(strip_spaces(cat) == F.lit(""), F.lit(None).cast("string")).otherwise(cat),
    )


def products_null_metadata(products_blank_fixed: DataFrame) -> DataFrame:
    """Count products whose category, name length, description length and
    photo count are all NULL."""
    cond = (
        F.col("product_category_name").isNull()
        & F.col("product_name_lenght").isNull()
        & F.col("product_description_lenght").isNull()
        & F.col("product_photos_qty").isNull()
    )
    return products_blank_fixed.agg(count_where(cond).alias("total_products"))


def fill_unknown_category(products: DataFrame, label: str = "unknown") -> DataFrame:
    """A NULL category becomes ``label``."""
    return products.fillna({"product_category_name": label})


def unknown_category_products(products: DataFrame, label: str = "unknown") -> DataFrame:
    """Products whose category is ``label``."""
    return products.where(F.col("product_category_name") == F.lit(label))


def measure_medians(products: DataFrame, measures: Sequence[str] = schemas.MEASURES) -> DataFrame:
    """One row with the median of each measure over its non-NULL values,
    rounded half to even to an integer.

    The measures are unpivoted so that one scan and one grouped exact
    percentile serve all of them.
    """
    long = products.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures
        ])).alias("m")
    ).select("m.measure", "m.value")
    med = exact_percentiles(long, "value", {"median": 0.5}, by=["measure"])
    wide = med.groupBy().pivot("measure", list(measures)).agg(F.first("median"))
    return wide.select(*[F.bround(F.col(m), 0).cast("int").alias(m) for m in measures])


def impute_product_dimensions(products: DataFrame,
                              measures: Sequence[str] = schemas.MEASURES) -> DataFrame:
    """If any measure is NULL, replace all of them with the table medians
    (taken before the change); rows with all measures keep theirs."""
    medians = measure_medians(products, measures).select(
        *[F.col(m).alias(f"_median_{m}") for m in measures]
    )
    missing = any_null(measures)
    # The medians are one row: broadcasting them has a known size.
    out = products.crossJoin(F.broadcast(medians)).withColumns({
        m: F.when(missing, F.col(f"_median_{m}")).otherwise(F.col(m)) for m in measures
    })
    return out.select(*products.columns)


def clean_categories(products: DataFrame) -> DataFrame:
    """Products with clean categories and measures as they are: no medians are
    computed for reports that read only the category."""
    return fill_unknown_category(blank_category_to_null(products))


def clean_products(products: DataFrame) -> DataFrame:
    """Blank categories to NULL, NULL to 'unknown', then impute measures."""
    return impute_product_dimensions(fill_unknown_category(blank_category_to_null(products)))


# ---------------------------------------------------------------- sellers

# Whole-value fixes of city spellings: a repeated name and two spellings of
# an apostrophe (U+00B4 and a space) in "santa barbara d'oeste".
REPEATED_NAME_FIXES = {"rio de janeiro rio de janeiro": "rio de janeiro"}
APOSTROPHE_FIXES = {
    "santa barbara d oeste": "santa barbara d'oeste",
    "santa barbara d´oeste": "santa barbara d'oeste",
}
# City values that stand for a state or a zip code, not a city.
PLACEHOLDER_CITIES = ("sp", "sp /", "04482255")

CITY_RULES = (
    ("lower_strip", tr.lower_strip),
    ("collapse_spaces", tr.collapse_spaces),
    ("strip_dash_state", tr.strip_dash_state),
    ("strip_state_word", tr.strip_state_word),
    ("strip_trailing_slash", tr.strip_trailing_slash),
    ("fix_repeated_name", tr.replace_exact(REPEATED_NAME_FIXES)),
    ("fix_apostrophe", tr.replace_exact(APOSTROPHE_FIXES)),
    ("null_placeholders", tr.null_values(PLACEHOLDER_CITIES)),
    ("before_first_slash", tr.before_first_slash),
    ("final_strip", tr.final_strip),
)
CITY_RULE_NAMES = tuple(name for name, _ in CITY_RULES)


def clean_seller_city(sellers: DataFrame, through: str | None = None) -> DataFrame:
    """Apply the city rules in order, once, stopping after rule ``through``
    (all rules by default).  Each rule is its own projection, so no rule
    copies the expression tree of the ones before it."""
    out = sellers
    for name, rule in CITY_RULES:
        out = out.withColumn("seller_city", rule(F.col("seller_city")))
        if name == through:
            break
    return out


clean_sellers = clean_seller_city


def city_placeholder_counts(sellers: DataFrame, values: Sequence[str] = ("sp", "sp /")) -> DataFrame:
    """Sellers per placeholder city, after the rules before the
    placeholders are nulled."""
    mid = clean_seller_city(sellers, through="fix_apostrophe")
    return (
        mid.where(F.col("seller_city").isin(list(values)))
        .groupBy("seller_city")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_sellers"))
    )


# ------------------------------------------------------------------- jobs


def ambiguous_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ambiguous_orders(clean_orders(read_orders(spark, data_dir)))


def products_null_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_null_metadata(blank_category_to_null(read_products(spark, data_dir)))


def unknown_category_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_category_products(
        fill_unknown_category(blank_category_to_null(read_products(spark, data_dir)))
    )


def city_placeholder_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_placeholder_counts(read_sellers(spark, data_dir))


# Each cleaning step as its own job: the raw table with the steps up to and
# including that one applied, so every stage of the chain can be inspected.


def mark_ambiguous_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_ambiguous_orders(read_orders(spark, data_dir))


def blank_category_to_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_category_to_null(read_products(spark, data_dir))


def fill_unknown_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_unknown_category(blank_category_to_null(read_products(spark, data_dir)))


def impute_product_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_product_dimensions(fill_unknown_category(blank_category_to_null(read_products(spark, data_dir))))


def city_lower_trim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="lower_strip")


def city_collapse_spaces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="collapse_spaces")


def city_strip_dash_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="strip_dash_state")


def city_strip_state_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="strip_state_word")


def city_strip_trailing_slash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="strip_trailing_slash")


def city_fix_repeated_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="fix_repeated_name")


def city_fix_apostrophe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="fix_apostrophe")


def city_null_placeholders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="null_placeholders")


def city_before_slash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir), through="before_first_slash")


def city_final_trim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_seller_city(read_sellers(spark, data_dir))
