"""Approximate reports built on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import estimates
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table, read_tables


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, yearly and overall distinct buyers from materialized monthly sketches."""
    summaries = estimates.monthly_buyer_summaries(
        read_table(spark, folder, "order_history")
    )
    return estimates.estimate_buyers_by_period(
        materialize(summaries, "buyer-summaries")
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers over trailing 7-day and 28-day windows for each day."""
    return estimates.estimate_active_customers(
        read_table(spark, folder, "order_history"), spans=(7, 28)
    )


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and approximate p50, p90 and p99 order value per month and category."""
    orders, products = read_tables(spark, folder, "order_history", "products")
    return estimates.order_value_percentiles(orders, products, percents=(50, 90, 99))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers and products with an estimated 0.5% or more of all completed orders."""
    return estimates.heavy_hitters(
        read_table(spark, folder, "order_history"), share=0.005
    )


def approx_export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts and approximate distinct counts for each column of the raw export."""
    return estimates.profile_columns(read_table(spark, folder, "order_export"))
