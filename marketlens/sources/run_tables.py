"""The named tables of one run, in Spark's catalog.

A run has a database of its own, so any job of the session, or of the cluster where
the catalog is a shared one, reads its tables by name.  Tables are written under a
name of their version first; then a view with the plain name shows the new version.
What a stopped run leaves behind is therefore never read, and whoever reads the
previous version goes on doing so.  Views are replaced one after the other, once
all tables of a set are complete.

Tables whose rows change are partitioned by a hash of their key.  A change then
replaces the partition of that key and leaves the files of all others as they are.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.workspace import checkpoint_root

BUCKET = "key_bucket"


class RunTables:
    """Tables of the run whose files lie under the shared folder ``root``.  A second
    handle on the same folder has the same tables."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.database = f"run_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/catalog'")

    def name(self, table: str) -> str:
        """The name by which other jobs read a table."""
        return f"{self.database}.{table}"

    def names(self) -> list[str]:
        return sorted(r.viewName for r in self.spark.sql(f"SHOW VIEWS IN {self.database}").collect() if not r.isTemporary)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def show(self, table: str, query: str) -> None:
        """Let other jobs read the result of an SQL query under a table's name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS {query}")

    def _show(self, table: str, source: str) -> None:
        self.show(table, f"SELECT * FROM {source}")

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Give names to existing Parquet files, which are not copied."""
        for table, path in paths.items():
            self._show(table, f"parquet.`{path}`")

    def write(self, frames: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write a new version of tables without showing it.  Gives the names of the versions."""
        def write(table: str) -> str:
            version = f"{table}_{uuid.uuid4().hex}"
            frames[table].write.option("path", f"{self.root}/{version}").saveAsTable(self.name(version))
            return self.name(version)

        # Independent writes run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(frames)))) as pool:
            return dict(zip(frames, pool.map(write, frames), strict=True))

    def publish(self, frames: Mapping[str, DataFrame], same: Mapping[str, str] | None = None,
                check: Callable[[dict[str, DataFrame]], None] | None = None) -> None:
        """Write tables, then show all of them under their names.  ``same`` names
        further tables that show another one's rows.  ``check`` gets the written
        tables; if it raises an error, the previous versions stay."""
        versions = self.write(frames)
        if check:
            check({table: self.spark.table(version) for table, version in versions.items()})
        for table, source in (versions | {t: self.name(s) for t, s in (same or {}).items()}).items():
            self._show(table, source)

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def publish_by_key(self, table: str, df: DataFrame, key: str) -> None:
        """Write a table whose rows can be changed by ``key``."""
        (df.withColumn(BUCKET, self._bucket(F.col(key))).repartition(BUCKET).write.partitionBy(BUCKET)
         .option("path", f"{self.root}/{table}_by_key_{uuid.uuid4().hex}").saveAsTable(self.name(f"{table}_by_key")))
        self._show(table, self.name(f"{table}_by_key"))

    def add_rows(self, table: str, rows: DataFrame, key: str) -> None:
        """Add rows to a table that was published by ``key``."""
        rows.withColumn(BUCKET, self._bucket(F.col(key))).write.insertInto(self.name(f"{table}_by_key"))

    def change(self, table: str, key: str, value: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``change`` to the partition that holds the rows whose ``key`` is ``value``."""
        checkpoint_root(self.spark)
        bucket = self.spark.range(1).select(self._bucket(F.lit(value))).first()[0]
        source, view = self.name(f"{table}_by_key"), f"changed_{uuid.uuid4().hex}"
        # The new rows are complete before the old partition goes.
        change(self.spark.table(source).where(F.col(BUCKET) == bucket).drop(BUCKET)).checkpoint().createTempView(view)
        self.spark.sql(f"INSERT OVERWRITE TABLE {source} PARTITION ({BUCKET} = {bucket}) SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)
