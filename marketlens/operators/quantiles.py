"""Exact and approximate percentiles that scale out.

Spark's exact ``percentile`` aggregate merges a map of every distinct value
into one task, which stops working once a column has hundreds of millions of
distinct values (per-customer spending, for instance).  The operators here
find exact percentiles without that bottleneck:

1. count rows per distinct value (a partial aggregate, so a hot value costs
   one row after the map side);
2. cut the distinct values into ordered buckets whose boundaries come from a
   mergeable quantile sketch over the distinct values, so buckets hold
   similar numbers of distinct values;
3. number the rows before each value with a prefix sum inside its bucket
   plus the bucket's offset, taken from a table with one row per bucket;
4. pick the values at the two ranks around each requested position and
   interpolate between them in exact decimal arithmetic.

The same prefix sums give a global rank (see ``operators.ranking``) without
the single-partition window that ``rank().over(Window.orderBy(...))`` needs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import dec
from marketlens.sources.workspace import checkpoint_root

DEFAULT_BUCKETS = 128
SKETCH_ACCURACY = 10000
_FRACTION = T.DecimalType(19, 18)


def _bisect(value: Column, bounds: Column, lo: int, hi: int) -> Column:
    """Number of sorted ``bounds`` elements strictly below ``value``.

    Built as a balanced tree of CASE expressions, so each row does
    log2(len(bounds)) comparisons inside generated code.
    """
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(
        F.element_at(bounds, mid + 1) < value, _bisect(value, bounds, mid + 1, hi)
    ).otherwise(_bisect(value, bounds, lo, mid))


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``right`` onto ``left`` on ``keys`` with NULL-safe equality; a
    one-row ``right`` without keys is broadcast (its size is known)."""
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def rows_before(
    freq: DataFrame,
    value: str,
    weight: str,
    descending: bool = False,
    nulls_first: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rows_before``: the total weight of the rows of the same ``by``
    group that sort strictly before each row's value, and ``rows_total``:
    the total weight of the group.

    ``freq`` holds one row per group and distinct ``value`` (NULL allowed
    once per group) with its row count in ``weight``.
    """
    by = list(by)
    # ``freq`` feeds the sketch, the bucket totals and the prefix sums.
    # Writing it once to the checkpoint folder keeps its input from being
    # scanned and shuffled again for each of them.
    checkpoint_root(freq.sparkSession)
    freq = freq.checkpoint()
    v = F.col(value)
    key = v.cast("double")
    m = buckets - 1
    fractions = [i / buckets for i in range(1, buckets)]
    sketch = F.percentile_approx(key, fractions, SKETCH_ACCURACY).alias("_bounds")
    bounds = freq.groupBy(*by).agg(sketch) if by else freq.agg(sketch)
    bucket = _bisect(key, F.col("_bounds"), 0, m)
    if descending:
        bucket = F.lit(m) - bucket
    null_bucket = -1 if nulls_first else m + 1
    fb = (
        _join_on(freq, bounds, by)
        .withColumn("_bucket", F.when(v.isNull(), F.lit(null_bucket)).otherwise(bucket))
        .drop("_bounds")
    )
    totals = fb.groupBy(*by, "_bucket").agg(F.sum(weight).alias("_bucket_rows"))
    # At most buckets + 2 rows per group, so these windows stay small.
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket", F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(Window.partitionBy(*by)).alias("rows_total"),
    )
    order = v.desc() if descending else v.asc()
    inside = (Window.partitionBy(*by, "_bucket").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    within = fb.withColumn("_within", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    if by:
        joined = _join_on(within, offsets, [*by, "_bucket"])
    else:
        joined = within.join(F.broadcast(offsets), "_bucket")
    return (
        joined.withColumn("rows_before", (F.col("_offset") + F.col("_within")).cast("bigint"))
        .drop("_bucket", "_offset", "_within")
    )


def _covers(rank: Column) -> Column:
    """True on the distinct value whose rows include zero-based ``rank``."""
    return (F.col("rows_before") <= rank) & (rank < F.col("rows_before") + F.col("_c"))


def _as_exact(df: DataFrame, column: str) -> tuple[Column, bool]:
    """The column in a type that can be interpolated exactly."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DecimalType):
        return F.col(column), True
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.col(column).cast(T.DecimalType(20, 0)), True
    return F.col(column).cast("double"), False


def _fraction_items(fractions: Mapping[str, float] | Sequence[float]) -> list[tuple[str, float]]:
    if isinstance(fractions, Mapping):
        return list(fractions.items())
    return [(f"p{i}", p) for i, p in enumerate(fractions)]


def exact_percentiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float] | Sequence[float],
    buckets: int = DEFAULT_BUCKETS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact percentiles of ``column`` over its non-NULL values: linear
    interpolation at zero-based position p*(n-1).  One row, or one row per
    ``by`` group that has a non-NULL value.

    Decimal and integer columns give decimal results, exact to 15 places;
    other numeric columns give doubles.  All NULL when no value is present.
    """
    items = _fraction_items(fractions)
    if not items:
        raise ValueError("at least one fraction is required")
    by = list(by)
    value, exact = _as_exact(df, column)
    freq = (
        df.select(*by, value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # Each row carries its group's total, so the target ranks are computed
    # in place rather than by a second aggregation joined back.
    ranked = rows_before(freq, "_v", "_c", buckets=buckets, by=by)
    cols = []
    for i, (_, p) in enumerate(items):
        pos = dec(p) * (F.col("rows_total") - F.lit(1))
        cols += [
            F.floor(pos).cast("bigint").alias(f"_lo{i}"),
            F.ceil(pos).cast("bigint").alias(f"_hi{i}"),
            (pos - F.floor(pos)).cast(_FRACTION).alias(f"_fr{i}"),
        ]
    joined = ranked.select("*", *cols)
    picks = []
    for i in range(len(items)):
        picks += [
            F.max(F.when(_covers(F.col(f"_lo{i}")), F.col("_v"))).alias(f"_lv{i}"),
            F.max(F.when(_covers(F.col(f"_hi{i}")), F.col("_v"))).alias(f"_hv{i}"),
            F.first(F.col(f"_fr{i}")).alias(f"_f{i}"),
        ]
    chosen = joined.groupBy(*by).agg(*picks) if by else joined.agg(*picks)
    out = []
    for i, (name, _) in enumerate(items):
        lo, hi, fr = F.col(f"_lv{i}"), F.col(f"_hv{i}"), F.col(f"_f{i}")
        if not exact:
            fr = fr.cast("double")
        out.append((lo + fr * (hi - lo)).alias(name))
    return chosen.select(*by, *out)


def approx_percentiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float] | Sequence[float],
    rank_error: float = 0.01,
) -> DataFrame:
    """One row with percentiles of ``column`` whose value for level p lies
    between the exact percentiles at p - rank_error and p + rank_error.

    Spark's mergeable quantile sketch is asked for the two values around the
    position p * (n - 1), which are then interpolated.  ``df`` is read twice,
    to count its values and to fill the sketch.
    """
    items = _fraction_items(fractions)
    schema = T.StructType([T.StructField(name, T.DoubleType()) for name, _ in items])
    n = df.agg(F.count(column)).first()[0]
    if not n:
        return df.sparkSession.createDataFrame([(None,) * len(items)], schema)
    places = [p * (n - 1) for _, p in items]
    levels = [min(1.0, (end + 0.5) / n) for at in places for end in (math.floor(at), math.ceil(at))]
    accuracy = max(SKETCH_ACCURACY, int(math.ceil(20.0 / rank_error)))
    found = df.agg(F.percentile_approx(F.col(column).cast("double"), levels, accuracy)).first()[0]
    values = [float(low + (at - math.floor(at)) * (high - low))
              for at, low, high in zip(places, found[::2], found[1::2], strict=True)]
    return df.sparkSession.createDataFrame([tuple(values)], schema)


def iqr_fences(
    df: DataFrame, column: str, k: float = 1.5, exact: bool = True, rank_error: float = 0.005
) -> DataFrame:
    """One row (q1, q3, lower_fence, upper_fence) of Tukey's fences."""
    fractions = {"q1": 0.25, "q3": 0.75}
    q = exact_percentiles(df, column, fractions) if exact else approx_percentiles(
        df, column, fractions, rank_error=rank_error
    )
    kk = dec(k) if exact else F.lit(float(k))
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1", "q3",
        (F.col("q1") - kk * iqr).alias("lower_fence"),
        (F.col("q3") + kk * iqr).alias("upper_fence"),
    )


def iqr_fences_by_column(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Exact Tukey fences of several columns of one type from one scan of
    ``df``: one row per column, (column, q1, q3, lower_fence, upper_fence).

    The columns are unpivoted into (column, value) rows and the quartiles are
    taken per column, so the input is read and shuffled once for all of them.
    """
    long = df.unpivot([], list(columns), "column", "_value")
    q = exact_percentiles(long, "_value", {"q1": 0.25, "q3": 0.75}, by=["column"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column", "q1", "q3",
        (F.col("q1") - dec(k) * iqr).alias("lower_fence"),
        (F.col("q3") + dec(k) * iqr).alias("upper_fence"),
    )


def outside_fences(value: Column) -> Column:
    """True when value lies strictly outside the fence columns of a row that
    carries lower_fence and upper_fence; NULL values are never outliers."""
    return F.coalesce(
        (value < F.col("lower_fence")) | (value > F.col("upper_fence")), F.lit(False)
    )
