"""Read the four landed marketplace tables with their declared schemas.

A table is stored as ``<data_dir>/<name>.parquet``: a single Parquet file or
a directory of part files.  Reading with the declared schema (rather than
inferring one) fixes the column types and lets Spark push filters and column
selections into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table in full with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ORDERS)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ORDER_ITEMS)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.PRODUCTS)


def read_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.SELLERS)


@dataclass(frozen=True)
class Marketplace:
    """The four tables of one marketplace snapshot, raw or clean."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    sellers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            schemas.ORDERS: self.orders,
            schemas.ORDER_ITEMS: self.items,
            schemas.PRODUCTS: self.products,
            schemas.SELLERS: self.sellers,
        }

    @staticmethod
    def from_names(tables: dict[str, DataFrame]) -> "Marketplace":
        return Marketplace(
            orders=tables[schemas.ORDERS],
            items=tables[schemas.ORDER_ITEMS],
            products=tables[schemas.PRODUCTS],
            sellers=tables[schemas.SELLERS],
        )


def read_marketplace(spark: SparkSession, data_dir: str) -> Marketplace:
    """All four landed tables of a folder."""
    return Marketplace.from_names({n: read_table(spark, data_dir, n) for n in schemas.TABLE_NAMES})
