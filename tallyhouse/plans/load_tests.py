"""Sampling, noise injection and synthetic tables for testing other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tallyhouse.jobs.raw_files import build_load_test_files, raw_path
from tallyhouse.operators import sampling
from tallyhouse.operators.synthetic import ShopSize
from tallyhouse.schemas import ORDERS
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Table


def build_load_test_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write synthetic tables sized to match the source; return orders with a ``copies`` count."""
    tables = read_tables(spark, folder, "customers", "products", "order_history")
    size = ShopSize(*run_concurrently(spark, (table.count for table in tables)))
    raw_folder = new_scratch_path(spark, "load-test")
    build_load_test_files(spark, raw_folder, size, seed=42)
    orders = read_csv(spark, raw_path(raw_folder, "orders"), ORDERS)
    return orders.groupBy(*orders.drop("region_hint").columns).agg(
        count("*").alias("copies")
    )


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly 80 orders."""
    columns = ("order_id", "customer_id", "order_date", "status", "revenue")
    orders = read_table(spark, folder, "order_history").select(*columns)
    return sampling.sample_exact(orders, 80, seed=42, key=["order_id"]).select(
        "draw_no", *columns
    )


def inject_order_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Write orders with 80 duplicates and 60 blanked region hints; summarize noise per order."""
    orders = read_table(spark, folder, "order_history")
    noisy_table = Table(spark, new_scratch_path(spark, "noisy-orders"))
    noisy_table.replace(
        sampling.inject_order_noise(orders, duplicates=80, blanks=60, seed=42)
    )
    return (
        noisy_table.read()
        .groupBy("order_id")
        .agg(
            count("*").alias("copies"),
            count_if("blanked").alias("blanked"),
            F.max("revenue").alias("revenue"),
            F.max("region_hint").alias("region_hint"),
        )
    )
