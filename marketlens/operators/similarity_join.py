"""Similarity self-join of short texts on trigram Jaccard similarity.

Joining every pair that shares any trigram would emit all pairs within the
groups of common trigrams.  Prefix filtering (Chaudhuri, Ganti and Kaushik,
ICDE 2006) avoids that: order trigrams from rarest to most common; two sets
that share at least o trigrams share one of the first |A| - o + 1 of each.
Short texts have few trigrams, and names of one region share even rare ones, so
two refinements keep candidates few:

* Keys are pairs of trigrams.  Sets that share o trigrams share two of the
  first |A| - o + 2, and two particular trigrams rarely meet by chance.
* The prefix depends on who is larger.  A set shares more with a partner of its
  size or above than with a smaller one, so as the smaller one it needs a
  shorter prefix.

Every candidate is then verified exactly.  No pair that qualifies is missed and
nothing is capped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.trigrams import similarity, trigrams

_EPS = 1e-9


def prefix_keys(ranked: Column, least_shared: Column, threshold: float) -> Column:
    """Keys of a set whose trigrams are ranked from rarest to most common, for
    partners with which it shares ``least_shared`` trigrams or more."""
    size = F.size(ranked)
    prefix = F.slice(ranked, 1, F.least(size, F.greatest(size - least_shared + 2, F.lit(0))))
    pairs = F.flatten(F.transform(prefix, lambda g, i: F.transform(
        F.slice(prefix, i + 2, size), lambda h: F.xxhash64(g, h))))
    # Sets that qualify with a single shared trigram have no more than this many.
    alone = F.when(size <= math.floor(1 / threshold + _EPS), F.transform(ranked, lambda g: F.xxhash64(g)))
    return F.array_distinct(F.concat(pairs, F.coalesce(alone, F.array().cast("array<bigint>"))))


def candidate_pairs(nodes: DataFrame, spellings: DataFrame, blocks: list[str], threshold: float) -> DataFrame:
    """Distinct pairs (_a < _b) of texts of one block that share a key.
    ``nodes`` has the texts ``_t`` of each block, ``spellings`` their trigrams ``_g``."""
    grams = spellings.select("_t", F.explode("_g").alias("_gram"))
    rarity = grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_df"))
    ranked = grams.join(rarity, "_gram").groupBy("_t").agg(F.sort_array(F.collect_list(F.struct("_df", "_gram"))).alias("_r")).select(
        "_t", F.col("_r._gram").alias("_r"), F.size("_r").alias("_n"))

    def side(name: str, share: float) -> DataFrame:
        keys = prefix_keys(F.col("_r"), F.ceil(F.col("_n") * F.lit(share) - F.lit(_EPS)).cast("int"), threshold)
        return ranked.select("_t", "_n", F.explode(keys).alias("_key")).join(nodes, "_t").select(
            *blocks, "_key", F.col("_t").alias(f"_{name}"), F.col("_n").alias(f"_n{name}"))

    # The smaller set is in at least 2t / (1 + t) of itself common to both, the larger in t.
    small, large = side("s", 2 * threshold / (1 + threshold)), side("l", threshold)
    near = (F.col("_ns") <= F.col("_nl")) & (F.col("_ns") >= F.col("_nl") * threshold - _EPS) & (F.col("_s") != F.col("_l"))
    return small.join(large, [*blocks, "_key"]).where(near).select(
        F.least("_s", "_l").alias("_a"), F.greatest("_s", "_l").alias("_b")).distinct()


def similar_pairs(texts: DataFrame, text: str, block: str | None, threshold: float) -> DataFrame:
    """Pairs (text_1 < text_2 by code point) of different texts that occur
    in the same ``block`` value (any value when ``block`` is None) and whose
    trigram similarity, as a 4-byte float, exceeds ``threshold``.  Columns:
    text_1, text_2, similarity (float).  Each pair appears once."""
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")
    blocks = [block] if block else []
    nodes = texts.select(*blocks, F.col(text).alias("_t")).where(F.col("_t").isNotNull())
    for b in blocks:
        nodes = nodes.where(F.col(b).isNotNull())
    nodes = nodes.distinct()
    spellings = nodes.select("_t").distinct().withColumn("_g", trigrams(F.col("_t"))).withColumn(
        "_n", F.size("_g"))
    # Slightly below the threshold so that a ratio whose float rounding
    # lifts it over the threshold is still found.
    candidates = candidate_pairs(nodes, spellings, blocks, math.nextafter(threshold, 0.0) - 1e-7)
    ga = spellings.select(F.col("_t").alias("_a"), F.col("_g").alias("_ga"), F.col("_n").alias("_na"))
    gb = spellings.select(F.col("_t").alias("_b"), F.col("_g").alias("_gb"), F.col("_n").alias("_nb"))
    scored = candidates.join(ga, "_a").join(gb, "_b").withColumn(
        "similarity",
        similarity(F.size(F.array_intersect("_ga", "_gb")), F.col("_na"), F.col("_nb")),
    )
    return scored.where(F.col("similarity").cast("double") > F.lit(threshold)).select(
        F.col("_a").alias("text_1"), F.col("_b").alias("text_2"), "similarity")
