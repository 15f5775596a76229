"""Read the shop's tables from a folder that stores them as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.schemas import Shop

TABLE_SCHEMAS = {
    "order_export": schemas.RAW_ORDERS,
    "order_history": schemas.ORDERS,
    "order_csv_lines": schemas.CSV_LINES,
    "customers": schemas.RAW_CUSTOMERS,
    "products": schemas.PRODUCTS,
    "inventory": schemas.INVENTORY,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder``, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_shop(spark: SparkSession, folder: str, orders: str = "order_history") -> Shop:
    """Read the named orders table and the three dimension tables."""
    return Shop(
        *read_tables(spark, folder, orders, "customers", "products", "inventory")
    )
