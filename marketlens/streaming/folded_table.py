"""A table that a stream keeps current: one row per key, folded from all batches.

Columns are folded by ``min`` or ``max``.  Neither the order of rows nor a repeated
row changes these, so a batch that runs again after a stop adds nothing, and late
rows need no special care.  A batch only appends its own folded rows.  Every so many
batches the rows so far are folded into a new part, so that readers open few files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.run_tables import RunTables


class FoldedTable:
    """Other jobs read it by ``tables.name(name)`` once the first batch is in."""

    def __init__(self, tables: RunTables, name: str, key: str, folds: Mapping[str, str], batches_per_part: int = 64):
        self.tables, self.name, self.key, self.folds, self.batches_per_part = tables, name, key, folds, batches_per_part

    def _folder(self, part: int) -> str:
        return f"{self.tables.root}/{self.name}/part-{part}"

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*[getattr(F, how)(c).alias(c) for c, how in self.folds.items()])

    def add(self, rows: DataFrame, batch: int) -> None:
        """Fold in the rows of a batch; batches are numbered from 0 without gaps."""
        part, place = divmod(batch, self.batches_per_part)
        rows = rows.select(self.key, *self.folds)
        if part and not place:
            rows = rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(self._folder(part - 1)))
        self._fold(rows).write.mode("append").parquet(self._folder(part))
        folded = ", ".join(f"{how}({c}) AS {c}" for c, how in self.folds.items())
        self.tables.show(self.name, f"SELECT {self.key}, {folded} FROM parquet.`{self._folder(part)}` GROUP BY {self.key}")
