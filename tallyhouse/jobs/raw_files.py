"""Read and write the raw input files for the load job.

The raw folder contains ``orders.csv``, ``customers.csv``, ``products.csv`` and ``inventory.csv``.
Each can be a single file or a directory of files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.errors import InputError
from tallyhouse.operators.cleaning import ORDER_ATTRIBUTE_COLUMNS
from tallyhouse.operators.synthetic import ShopSize, generate_shop
from tallyhouse.schemas import Shop
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.files import exists, read_metadata, write_note

FILE_ORDER = "_file_order"

_STATUS_MARKER = "_status"

# Columns required for cleaning and reporting. Any others are optional and passed through.
_REQUIRED_COLUMNS = {
    "orders": ("order_id", *ORDER_ATTRIBUTE_COLUMNS),
    "customers": ("customer_id", "segment", "signup_date"),
    "products": ("product_id", "product_name", "category"),
    "inventory": (
        "product_id",
        "current_stock",
        "reorder_point",
        "lead_time_days",
        "product_name",
    ),
}


def raw_path(raw_folder: str, table_name: str) -> str:
    """Return the path to a table's raw CSV input."""
    return f"{raw_folder}/{table_name}.csv"


def _is_write_incomplete(spark: SparkSession, raw_folder: str) -> bool:
    return read_metadata(spark, f"{raw_folder}/{_STATUS_MARKER}") == "writing"


def has_raw_orders(spark: SparkSession, raw_folder: str) -> bool:
    """Return whether raw orders exist, ignoring any left by an interrupted ``write_raw_files``."""
    return exists(spark, raw_path(raw_folder, "orders")) and not _is_write_incomplete(
        spark, raw_folder
    )


def read_raw_files(spark: SparkSession, raw_folder: str) -> Shop:
    """Read the four inputs without cleaning them, adding a ``FILE_ORDER`` column to the orders.

    Raises:
        InputError: An input or a required column is missing, or the files are incomplete.
    """
    if _is_write_incomplete(spark, raw_folder):
        raise InputError(f"The job that was writing {raw_folder} didn't finish.")

    def make_reader(
        name: str, schema: StructType, position_column: str | None = None
    ) -> partial:
        path = raw_path(raw_folder, name)
        return partial(
            read_csv, spark, path, schema, _REQUIRED_COLUMNS[name], position_column
        )

    readers = (
        make_reader("orders", schemas.RAW_ORDERS, FILE_ORDER),
        make_reader("customers", schemas.RAW_CUSTOMERS),
        make_reader("products", schemas.PRODUCTS),
        make_reader("inventory", schemas.INVENTORY),
    )
    return Shop(*run_concurrently(spark, readers))


def write_raw_files(shop: Shop, raw_folder: str) -> None:
    """Write the four tables as raw CSV inputs, overwriting any existing files."""
    spark = shop.orders.sparkSession
    paths = (raw_path(raw_folder, name) for name in Shop._fields)
    write_note(spark, f"{raw_folder}/{_STATUS_MARKER}", "writing")
    run_concurrently(
        spark, (partial(write_csv, df, path) for df, path in zip(shop, paths))
    )
    write_note(spark, f"{raw_folder}/{_STATUS_MARKER}", "complete")


def build_load_test_files(
    spark: SparkSession, raw_folder: str, size: ShopSize = ShopSize(), seed: int = 42
) -> None:
    """Write synthetic shop data as raw inputs. Rows are deterministic for a given size and seed."""
    write_raw_files(generate_shop(spark, size, seed), raw_folder)
