"""Global rank over a whole table without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quantiles import DEFAULT_BUCKETS, rows_before


def global_rank(
    df: DataFrame,
    column: str,
    rank_col: str = "rank",
    descending: bool = True,
    nulls_first: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add the SQL ``rank()`` of each row by ``column`` over the whole table:
    1 plus the number of rows that sort strictly before it, so ties share a
    rank and leave gaps.

    Rows are counted per distinct value, the counts are prefix-summed inside
    value buckets (see ``operators.quantiles.rows_before``), and the ranks
    are joined back on the value with NULL-safe equality.  The join back is
    an ordinary equi-join: adaptive execution broadcasts the rank table when
    it turns out small and splits a hot value's partition when it is skewed.
    """
    freq = df.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    ranks = rows_before(freq, column, "_c", descending=descending, nulls_first=nulls_first,
                        buckets=buckets).select(
        F.col(column).alias("_rank_value"), (F.col("rows_before") + 1).alias(rank_col)
    )
    return df.join(ranks, df[column].eqNullSafe(ranks["_rank_value"]), "inner").drop("_rank_value")
