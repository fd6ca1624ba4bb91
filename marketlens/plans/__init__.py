"""Queries over the marketplace tables.

Each module holds DataFrame-level functions (tables in, DataFrame out) and,
for each query, a job function ``<query>_job(spark, data_dir)`` that reads
the landed tables from ``data_dir`` and runs it.  Where plain SQL can state a
query's result, ``sql/<query>.sql`` holds that statement for DuckDB over
views named after the tables; the tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
