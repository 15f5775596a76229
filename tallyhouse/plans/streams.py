"""Query plans for the streaming jobs.

Each job is backfilled from a full table in three batches and restarted between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import sql_parts as sql
from tallyhouse.plans.forecasts import get_forecaster_store
from tallyhouse.plans.products import PRODUCT_REVENUE_SQL
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.inbox import replay
from tallyhouse.streaming.monitoring import AnomalyScoresJob, ForecastJob
from tallyhouse.streaming.raw_orders import (
    CleanOrdersJob,
    DailyRevenueJob,
    FeedHealthJob,
)
from tallyhouse.streaming.stock_alerts import StockAlertsJob
from tallyhouse.streaming.stored_orders import MonthlyKpisJob, TopProductsJob


def stream_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incoming orders and write each order to the warehouse exactly once."""
    root = new_scratch_path(spark, "clean-orders")
    job = CleanOrdersJob(spark, root, Warehouse(spark, f"{root}/warehouse"))
    return replay(job, read_table(spark, folder, "order_export"), "line_no")


STREAM_CLEAN_ORDERS_SQL = f"SELECT * FROM {sql.CLEAN_ORDERS}"


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily completed revenue from raw orders, updating past days for late data."""
    job = DailyRevenueJob(spark, new_scratch_path(spark, "daily-revenue"))
    return replay(job, read_table(spark, folder, "order_export"), "line_no")


STREAM_DAILY_REVENUE_SQL = f"""
    SELECT order_date::DATE AS date, count(*) AS orders, {sql.money()} AS revenue
    FROM {sql.CLEAN_ORDERS} WHERE status = 'Completed' GROUP BY ALL"""


def stream_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Update the monthly KPI table as orders are loaded into the warehouse."""
    job = MonthlyKpisJob(spark, new_scratch_path(spark, "monthly-kpis"))
    return replay(job, read_table(spark, folder, "order_history"), "order_id")


STREAM_MONTHLY_KPIS_SQL = sql.monthly_kpis("order_history")


def stream_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live ranking of the top 10 products by revenue."""
    orders, products = read_tables(spark, folder, "order_history", "products")
    job = TopProductsJob(
        spark, new_scratch_path(spark, "top-products"), products, limit=10
    )
    return replay(job, orders, "order_id")


STREAM_TOP_PRODUCTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS place, *
    FROM ({PRODUCT_REVENUE_SQL}) QUALIFY place <= 10"""


def stream_inventory_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per healthy item when an order takes it to or below its reorder point."""
    export, inventory = read_tables(spark, folder, "order_export", "inventory")
    job = StockAlertsJob(spark, new_scratch_path(spark, "stock-alerts"), inventory)
    return replay(job, export, "line_no")


STREAM_INVENTORY_ALERTS_SQL = f"""
    SELECT product_id, line_no, order_id, received_at, units_sold,
        current_stock - units_sold AS stock_left
    FROM (
        SELECT *, sum(quantity::VARCHAR::DECIMAL(37, 18))
            OVER (PARTITION BY product_id ORDER BY line_no)::DOUBLE AS units_sold
        FROM {sql.CLEAN_ORDERS} WHERE status = 'Completed')
    JOIN inventory USING (product_id)
    WHERE current_stock > reorder_point AND units_sold >= current_stock - reorder_point
    QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)"""


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid and late rows in the order feed per hour."""
    job = FeedHealthJob(spark, new_scratch_path(spark, "feed-health"))
    return replay(job, read_table(spark, folder, "order_export"), "line_no")


STREAM_FEED_HEALTH_SQL = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS rows_received,
        count(*) FILTER (NOT valid) AS invalid,
        count(*) FILTER (received_at::DATE - order_date::DATE > 1) AS late,
        max(received_at::DATE - order_date::DATE)::INT AS max_delay_days
    FROM {sql.PARSED_EXPORT} GROUP BY ALL"""


def stream_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score daily revenue with a saved anomaly model, rescoring when late orders arrive."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    job = AnomalyScoresJob(spark, new_scratch_path(spark, "anomaly-scores"), history)
    return replay(job, export, "line_no")


def stream_forecast_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the rolling seven-day forecast with the saved model as new orders arrive."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    root = new_scratch_path(spark, "forecast")
    job = ForecastJob(spark, root, history, get_forecaster_store(spark, folder))
    return replay(job, export, "line_no").drop("step", "lag_1")
