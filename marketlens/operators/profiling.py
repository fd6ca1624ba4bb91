"""Table profiles: row counts, NULL and blank counts, repeated keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import count_where, is_blank, nulls_in


def null_profile(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: ``total_rows`` and, for each output name, the number of NULLs
    in the mapped input column.  One scan, one partial aggregate."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total_rows")]
    aggs += [nulls_in(src).alias(out) for out, src in columns.items()]
    return df.agg(*aggs)


def blank_profile(
    df: DataFrame, text_columns: Mapping[str, str], other_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """One row: ``total_rows``, the number of blank values (NULL, or empty
    after stripping U+0020 spaces) in each text column, and the number of
    NULLs in each non-text column."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total_rows")]
    aggs += [
        F.coalesce(F.sum(F.when(is_blank(src), 1).otherwise(0)), F.lit(0)).cast("bigint").alias(out)
        for out, src in text_columns.items()
    ]
    aggs += [nulls_in(src).alias(out) for out, src in (other_columns or {}).items()]
    return df.agg(*aggs)


def repeated_key_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row: how many distinct key values (NULL counting as a value)
    occur on more than one row.  Counts keys, not surplus rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(count_where(F.col("_n") > 1).alias(name))


def row_count(df: DataFrame, name: str, label_col: str = "table_name",
              count_col: str = "row_count") -> DataFrame:
    """One row: a label and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(
        F.lit(name).alias(label_col), count_col
    )


def stack_one_row(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Turn a one-row table of counts into one row per column."""
    cols = df.columns
    return df.unpivot([], cols, label_col, value_col).select(
        label_col, F.col(value_col).cast("bigint").alias(value_col)
    )
