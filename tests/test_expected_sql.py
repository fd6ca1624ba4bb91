"""Each query with a SQL statement of its result must match DuckDB on the
same tables, row for row (as a multiset; doubles to 9 significant digits)."""

import importlib

import pytest

from marketlens.plans import expected_sql, expected_sql_names
from tests.helpers import assert_same_multiset, duck, duck_rows, spark_rows

PLAN_MODULES = [
    "marketlens.plans.explore",
    "marketlens.plans.quality",
    "marketlens.plans.cleaning",
    "marketlens.plans.reports",
    "marketlens.plans.spending",
    "marketlens.plans.relationships",
    "marketlens.plans.similarity",
    "marketlens.plans.lifecycle",
    "marketlens.streaming.clean_orders_stream",
    "marketlens.streaming.item_audit_stream",
    "marketlens.streaming.monthly_revenue_stream",
]


def job_for(name: str):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("name", expected_sql_names())
def test_matches_sql(spark, data_dir, name):
    df = job_for(name)(spark, data_dir)
    con = duck(data_dir)
    want = duck_rows(con, expected_sql(name))
    got = spark_rows(df)
    assert_same_multiset(got, want)
