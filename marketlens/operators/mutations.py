"""Row changes expressed as DataFrame transforms.

An insert, update or delete yields new rows for the part of the table it touches;
``sources.run_tables`` persists them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """All rows of ``df`` followed by ``rows`` (matched by column name)."""
    return df.unionByName(rows.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns]))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``predicate`` is true; rows where it is
    false or NULL keep their values."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.withColumns({
        name: F.when(cond, value.cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, value in assignments.items()
    })


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop the rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))
