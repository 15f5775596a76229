"""Query plans for the dashboard report and executive summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import report
from tallyhouse.operators import presentation
from tallyhouse.plans import sql_parts as sql
from tallyhouse.plans.customers import CUSTOMER_SEGMENTS_SQL
from tallyhouse.plans.forecasts import get_forecaster_store
from tallyhouse.plans.products import TOP_PRODUCTS_SQL
from tallyhouse.plans.quality import DATA_QUALITY_SUMMARY_SQL
from tallyhouse.plans.sales import MONTHLY_KPIS_SQL
from tallyhouse.plans.stock import AT_RISK_INVENTORY_SQL
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.tables import read_shop, read_table


def dashboard_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all dashboard tables and return their control totals."""
    published = report.publish_report(
        read_shop(spark, folder),
        get_forecaster_store(spark, folder),
        SnapshotStore(spark, new_scratch_path(spark, "report")),
    )
    return report.compute_control_totals(published)


DASHBOARD_REPORT_JOB_SQL = f"""
    SELECT 'headline_metrics' AS section, 1::BIGINT AS row_count, {sql.money()} AS amount
    FROM {sql.SALES}
    UNION ALL SELECT 'monthly_kpis', count(*), {sql.money()} FROM ({MONTHLY_KPIS_SQL})
    UNION ALL SELECT 'detect_anomalies', count(*), {sql.money()} FROM {sql.daily_series()}
    UNION ALL SELECT 'top_products', count(*), {sql.money()} FROM ({TOP_PRODUCTS_SQL})
    UNION ALL SELECT 'customer_segments', count(*), {sql.money()} FROM ({CUSTOMER_SEGMENTS_SQL})
    UNION ALL SELECT 'at_risk_inventory', count(*), coalesce(sum(current_stock - reorder_point), 0)
    FROM ({AT_RISK_INVENTORY_SQL})
    UNION ALL SELECT 'data_quality_summary', 1, customers + products + orders + inventory_items
    FROM ({DATA_QUALITY_SUMMARY_SQL})
    UNION ALL SELECT 'forecast_next_7_days', 7, NULL"""


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with peak month, latest month and growth, anomalies and forecast total."""
    orders = read_table(spark, folder, "order_history")
    return report.executive_summary(orders, get_forecaster_store(spark, folder))


def summary_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Format the executive summary's amounts and counts as dashboard cards."""
    return presentation.summary_cards(executive_summary(spark, folder))
