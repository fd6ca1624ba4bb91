"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from marketlens.schemas import SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return norm_rows(con.execute(sql).fetchall())


def assert_same_multiset(got: list[tuple], want: list[tuple]):
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).items())[:5]
        missing = list((cw - cg).items())[:5]
        raise AssertionError(
            f"rows differ: got {len(got)}, want {len(want)}; extra {extra}; missing {missing}"
        )
