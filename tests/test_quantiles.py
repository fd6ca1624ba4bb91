"""Exact percentiles and the global rank against brute force, on values
with repeats, a hot value holding a third of the rows, NULLs and groups."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.quantiles import approx_percentiles, exact_percentiles, iqr_fences, iqr_fences_by_column
from marketlens.operators.ranking import global_rank


def brute_percentile(values, p):
    xs = sorted(values)
    if not xs:
        return None
    pos = Decimal(str(p)) * (len(xs) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(xs) - 1)
    frac = pos - lo
    return xs[lo] + frac * (xs[hi] - xs[lo])


def make_values(seed, n):
    rnd = random.Random(seed)
    vals = [Decimal(rnd.randint(-500, 100000)) / 100 for _ in range(n)]
    vals += [Decimal("19.99")] * (n // 2)
    vals += [None] * 7
    rnd.shuffle(vals)
    return vals


@pytest.mark.parametrize("seed,n", [(1, 1), (2, 2), (3, 57), (4, 3000)])
def test_exact_percentiles_match_brute_force(spark, seed, n):
    vals = make_values(seed, n)
    df = spark.createDataFrame([(v,) for v in vals], "x decimal(12,2)").repartition(5)
    fr = {"a": 0.0, "b": 0.1, "c": 0.25, "d": 0.5, "e": 0.75, "f": 0.9, "g": 1.0}
    got = exact_percentiles(df, "x", fr, buckets=16).first().asDict()
    present = [v for v in vals if v is not None]
    for name, p in fr.items():
        assert got[name] == brute_percentile(present, p), (name, p)


def test_grouped_percentiles(spark):
    rows = [("g1", i) for i in range(11)] + [("g2", 5)] * 4 + [(None, 1), (None, 3)] + [("g3", None)]
    df = spark.createDataFrame(rows, "g string, x int")
    got = {r.g: r.m for r in exact_percentiles(df, "x", {"m": 0.5}, by=["g"]).collect()}
    assert got == {"g1": 5, "g2": 5, None: 2}


def test_percentiles_of_empty_input(spark):
    df = spark.createDataFrame([(None,)], "x decimal(12,2)")
    assert exact_percentiles(df, "x", [0.5]).first()[0] is None


def test_global_rank_equals_builtin_rank(spark):
    vals = make_values(9, 2000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, x decimal(12,2)").repartition(7)
    ours = {r.id: r.rk for r in global_rank(df, "x", "rk", buckets=8).collect()}
    w = Window.orderBy(F.col("x").desc_nulls_first())
    builtin = {r.id: r.rk for r in df.select("id", F.rank().over(w).alias("rk")).collect()}
    assert ours == builtin


def test_approx_percentiles_within_rank_error(spark):
    rnd = random.Random(5)
    vals = [rnd.random() * 1000 for _ in range(250_000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = approx_percentiles(df, "x", {"q1": 0.25, "q3": 0.75}, rank_error=0.01).first()
    xs = sorted(vals)

    def pct(t):
        t = min(max(t, 0.0), 1.0)
        pos = t * (len(xs) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])

    for name, p in (("q1", 0.25), ("q3", 0.75)):
        assert pct(p - 0.01) <= got[name] <= pct(p + 0.01)


@pytest.mark.parametrize("n,rank_error", [(2001, 0.01), (2600, 0.01), (4001, 0.005), (150, 0.01)])
def test_approx_percentiles_default_cutoff(spark, n, rank_error):
    rnd = random.Random(n)
    # a hot value holds a third of the rows; the rest repeat often
    vals = [7.0 if i % 3 == 0 else float(rnd.randint(0, n // 10)) for i in range(n)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    levels = {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 0.99}
    got = approx_percentiles(df, "x", levels, rank_error=rank_error).first()
    xs = [Decimal(str(v)) for v in vals if v is not None]
    for name, p in levels.items():
        lo = brute_percentile(xs, max(p - rank_error, 0.0))
        hi = brute_percentile(xs, min(p + rank_error, 1.0))
        assert lo <= Decimal(str(got[name])) <= hi, (name, got[name], lo, hi)
    assert got["q1"] <= got["median"] <= got["q3"]


def test_fences_by_column_match_one_column_fences(spark):
    a = make_values(11, 400)
    b = make_values(12, 90) + [None] * 310
    rows = list(zip(a, b[:len(a)]))
    df = spark.createDataFrame(rows, "a decimal(12,2), b decimal(12,2)").repartition(4)
    together = {r.column: r for r in iqr_fences_by_column(df, ["a", "b"]).collect()}
    for column in ("a", "b"):
        alone = iqr_fences(df, column).first()
        got = together[column]
        assert (got.q1, got.q3, got.lower_fence, got.upper_fence) == \
            (alone.q1, alone.q3, alone.lower_fence, alone.upper_fence), column
