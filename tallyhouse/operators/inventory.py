"""Reports comparing stock levels with reorder points and recent demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, try_divide, when, zeroifnull

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.dates import day_of
from tallyhouse.operators.kpis import filter_completed_orders

RECENT_DAYS = 28

_REPORT_COLUMNS = ("product_name", "current_stock", "reorder_point", "lead_time_days")


def risk_label(stock_col: str = "current_stock") -> Column:
    """Return ``At Risk`` at or below the reorder point; ``Healthy`` above or if either is null."""
    return when(col(stock_col) <= col("reorder_point"), "At Risk").otherwise("Healthy")


def surplus() -> Column:
    """Return the number of units in stock above the reorder point."""
    return col("current_stock") - col("reorder_point")


def inventory_risk(inventory: DataFrame) -> DataFrame:
    """Return every item with its ``risk_status``, sorted by ascending surplus.

    The product id is the last sort key so Spark can split otherwise tied rows across partitions.
    """
    sorted_inventory = inventory.orderBy(surplus(), *_REPORT_COLUMNS, "product_id")
    return sorted_inventory.select(*_REPORT_COLUMNS, risk_label().alias("risk_status"))


def at_risk_inventory(inventory: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` at-risk items furthest below their reorder point."""
    return inventory_risk(inventory.filter(risk_label() == "At Risk")).limit(limit)


def get_last_sale_date(orders: DataFrame) -> date | None:
    """Collect the latest sale date, so later scans can use it as a literal to skip older files."""
    return filter_completed_orders(orders).agg(F.max(day_of("order_date"))).first()[0]


def days_of_cover(
    inventory: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each item's days of cover from demand in the 28 days up to the shop's latest sale.

    ``runs_out`` flags items that would go out of stock within their lead time.
    """
    first_day = date_sub(lit(get_last_sale_date(orders)), RECENT_DAYS - 1)
    recent_demand = (
        filter_completed_orders(orders)
        .filter(day_of("order_date") >= first_day)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_28d"))
    )
    cover_days = try_divide(col("current_stock") * float(RECENT_DAYS), "units_28d")
    return (
        inventory.drop("product_name")
        .join(recent_demand, "product_id", "left")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "current_stock",
            "lead_time_days",
            risk_label().alias("risk_status"),
            zeroifnull("units_28d").alias("units_28d"),
            cover_days.alias("days_of_cover"),
            is_true(cover_days < col("lead_time_days")).alias("runs_out"),
        )
    )
