"""Spelling variants of seller cities: similar pairs and their clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import round2_double
from marketlens.operators.components import connected_components
from marketlens.operators.similarity_join import similar_pairs
from marketlens.sources.marketplace import read_sellers
from marketlens.sources.workspace import checkpoint_root


def similar_city_pairs(sellers: DataFrame, threshold: float = 0.4,
                       block: str = "seller_state") -> DataFrame:
    """Different city spellings of one state whose trigram similarity
    exceeds ``threshold``; each unordered pair once, score rounded to 2."""
    pairs = similar_pairs(sellers, "seller_city", block, threshold)
    return pairs.select(
        F.col("text_1").alias("city_1"), F.col("text_2").alias("city_2"),
        round2_double(F.col("similarity").cast("double")).alias("sim_score"),
    )


def city_spelling_clusters(sellers: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Spellings linked by chains of similar pairs, each named by the
    smallest spelling of its cluster, to draft a city mapping."""
    pairs = similar_pairs(sellers, "seller_city", "seller_state", threshold)
    comp = connected_components(pairs, "text_1", "text_2")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("seller_city"), F.col("component").alias("cluster_city"), "cluster_size")


def similar_city_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_city_pairs(read_sellers(spark, data_dir))


def city_spelling_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return city_spelling_clusters(read_sellers(spark, data_dir))
