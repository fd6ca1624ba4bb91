"""Key relations between tables: orphans and foreign-key checks.

Rows whose key is NULL are split off before joining.  They can never match,
and sending them through a shuffle would put all of them into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` equals no key of ``parent``; a NULL
    key is always an orphan.  Every child column is kept, repeats too."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull())
    present = child.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return child.where(F.col(key).isNull()).unionByName(present)


def orphan_count(child: DataFrame, key: str, parent: DataFrame, name: str = "orphans", nulls: bool = True) -> DataFrame:
    """One row: how many rows :func:`orphans` would return, without those whose
    key is NULL unless ``nulls``.  Child rows are counted per key first, so one
    row per key is joined, NULL being one key.  NULL is left out only of the sum,
    so that a plan with both counts of a key reads and joins its rows once."""
    missing = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).join(parent.select(key), key, "left_anti")
    rows = F.col("_rows") if nulls else F.when(F.col(key).isNotNull(), F.col("_rows"))
    return missing.agg(F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias(name))


def foreign_key_violations(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """One row: ``violations``, the number of child rows whose non-NULL key
    equals no parent key.  NULL child keys pass."""
    return orphan_count(child, key, parent, "violations", nulls=False)


def left_join_nullable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (key), with rows whose key is NULL
    kept out of the shuffle and given NULL right-hand columns."""
    right_cols = [c for c in right.columns if c != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    )
    return matched.unionByName(unmatched)


def single_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) of each non-NULL key with exactly one distinct non-NULL value."""
    known = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return known.groupBy(key).agg(F.min(value).alias(value), F.max(value).alias("_most")).where(
        F.col(value) == F.col("_most")).drop("_most")
