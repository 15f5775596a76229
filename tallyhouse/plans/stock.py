"""Query plans for current and forecast inventory risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import demand
from tallyhouse.operators import inventory
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.tables import read_table, read_tables


def inventory_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Classify items as at risk or healthy, sorted by ascending surplus over the reorder point."""
    return inventory.inventory_risk(read_table(spark, folder, "inventory"))


INVENTORY_RISK_SQL = f"""
    SELECT product_name, current_stock, reorder_point, lead_time_days, {sql.RISK_STATUS} AS risk_status
    FROM inventory
    ORDER BY current_stock - reorder_point NULLS FIRST,
        1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST"""


def at_risk_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 at-risk items furthest below their reorder point."""
    return inventory.at_risk_inventory(read_table(spark, folder, "inventory"), limit=20)


AT_RISK_INVENTORY_SQL = """
    SELECT product_name, current_stock, reorder_point, lead_time_days, 'At Risk' AS risk_status
    FROM inventory WHERE current_stock <= reorder_point
    ORDER BY current_stock - reorder_point, 1 NULLS FIRST, 2, 3, 4 NULLS FIRST LIMIT 20"""


def inventory_days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days of cover from recent sales and flag items that stock out within lead time."""
    tables = read_tables(spark, folder, "inventory", "order_history", "products")
    return inventory.days_of_cover(*tables)


INVENTORY_DAYS_OF_COVER_SQL = f"""
    WITH recent AS (
        SELECT product_id, sum(quantity) AS units FROM {sql.SALES}
        WHERE order_date::DATE > (SELECT max(order_date)::DATE - 28 FROM {sql.SALES}) GROUP BY ALL)
    SELECT product_id, p.product_name, current_stock, lead_time_days, {sql.RISK_STATUS} AS risk_status,
        coalesce(units, 0) AS units_28d, current_stock * 28 / units AS days_of_cover,
        coalesce(days_of_cover < lead_time_days, false) AS runs_out
    FROM inventory LEFT JOIN products p USING (product_id) LEFT JOIN recent USING (product_id)"""


def product_stockout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week's unit demand per item and flag items projected to be at risk."""
    return demand.stockout_forecast(
        *read_tables(spark, folder, "order_history", "inventory")
    )


def reorder_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order quantities that keep items above their reorder point after lead-time demand."""
    return demand.reorder_plan(
        *read_tables(spark, folder, "order_history", "inventory")
    )
