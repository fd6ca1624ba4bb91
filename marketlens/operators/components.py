"""Connected components of an undirected graph given as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds, each a few joins and
grouped minimums.  The edge table is checkpointed every round so that the
plan does not grow with the number of rounds, and lost executors recompute
from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlens.sources.workspace import checkpoint_root

#: Few edges do not pay for a task and its shuffle files on every partition.
EDGES_PER_TASK = 100_000


def _normal(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _round(edges: DataFrame, tasks: int) -> DataFrame:
    """A large-star and a small-star step over distinct edges, each of which
    points from its larger node u to its smaller node v.  Stages run at most
    ``tasks`` tasks."""
    edges = edges.coalesce(tasks)
    # Large star: u leaves v for the smallest neighbour of v, if that is smaller still.
    below = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
    moved = edges.join(below, "v", "left").select("u", F.coalesce("m", "v").alias("v")).coalesce(tasks)
    # Small star: u and its smaller neighbours all point to the smallest of them.
    least = moved.groupBy("u").agg(F.min("v").alias("m"))
    others = moved.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.withColumnRenamed("m", "v")).coalesce(tasks).distinct().coalesce(tasks)


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Checkpoint distinct edges; the same job counts them and sums two
    independent hashes, which tell whether the set has changed."""
    seen = Observation()
    done = edges.observe(
        seen, F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("a"),
        F.sum(F.xxhash64("v", "u", F.lit(1)).cast("decimal(38,0)")).alias("b")).checkpoint()
    return done, tuple(seen.get[k] for k in ("n", "a", "b"))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node that has an edge to another;
    ``component`` is the smallest node of its connected component.  Rounds go
    on until one leaves the edges as they were."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    current, before = _written(_normal(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))))
    while before[0]:
        current, after = _written(_round(current, max(spark.sparkContext.defaultParallelism, before[0] // EDGES_PER_TASK)))
        if after == before:
            break
        before = after
    # Every component is now a star: its smallest node and one edge per other node.
    roots = current.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
