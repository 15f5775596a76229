"""Query plans for overall and monthly sales KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import kpis, presentation
from tallyhouse.operators.cleaning import (
    ESSENTIAL_COLUMNS,
    clean_orders,
    coerce_orders,
    filter_valid_orders,
)
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.tables import read_shop, read_table


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, order and customer counts, and average order value for completed orders."""
    return kpis.headline_metrics(read_table(spark, folder, "order_history"))


HEADLINE_METRICS_SQL = f"""
    SELECT *, coalesce(revenue / nullif(orders, 0), 0) AS avg_order_value FROM (
        SELECT {sql.money()} AS revenue, count(DISTINCT order_id) AS orders,
            count(DISTINCT customer_id) AS customers
        FROM {sql.SALES})"""


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue, units, order and customer counts, average order value and growth."""
    return kpis.monthly_kpis(read_table(spark, folder, "order_history"))


MONTHLY_KPIS_SQL = sql.monthly_kpis("order_history")


def export_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw export and compute its monthly KPIs."""
    export = read_table(spark, folder, "order_export").select(*ESSENTIAL_COLUMNS)
    return kpis.monthly_kpis(clean_orders(export))


EXPORT_MONTHLY_KPIS_SQL = sql.monthly_kpis(sql.CLEAN_ORDERS)


def repeated_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly and overall KPIs from valid export rows without deduplicating.

    Duplicate rows contribute to revenue and units, but order counts use distinct order IDs.
    """
    export = read_table(spark, folder, "order_export").select(*ESSENTIAL_COLUMNS)
    return kpis.period_kpis(filter_valid_orders(coerce_orders(export)))


REPEATED_ORDER_KPIS_SQL = f"""
    SELECT *, CASE WHEN period = 'all' THEN coalesce(revenue / nullif(orders, 0), 0)
        ELSE {sql.round2("revenue / orders")} END AS avg_order_value
    FROM (
        SELECT coalesce(month, 'all') AS period, count(*) AS row_count, {sql.money()} AS revenue,
            coalesce(sum(quantity), 0) AS units, count(DISTINCT order_id) AS orders,
            count(DISTINCT customer_id) AS customers
        FROM (SELECT *, {sql.MONTH} AS month FROM {sql.PARSED_EXPORT})
        WHERE valid AND status = 'Completed' GROUP BY ROLLUP (month))"""


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Format the headline metrics and table row counts as labelled dashboard cards."""
    shop = read_shop(spark, folder)
    return presentation.kpi_cards(
        kpis.headline_metrics(shop.orders), kpis.count_table_rows(shop)
    )


KPI_CARDS_SQL = f"""
    SELECT 'headline' AS section,
        unnest(['Revenue', 'Orders', 'Customers', 'Avg. Order Value']) AS label,
        unnest([format('${{:,.0f}}', round_even(revenue, 0)), format('{{:,}}', orders),
            format('{{:,}}', customers), format('${{:,.2f}}', avg_order_value)]) AS value
    FROM ({HEADLINE_METRICS_SQL})
    UNION ALL SELECT 'coverage', 'Customers', format('{{:,}}', count(*)) FROM customers
    UNION ALL SELECT 'coverage', 'Products', format('{{:,}}', count(*)) FROM products
    UNION ALL SELECT 'coverage', 'Orders', format('{{:,}}', count(*)) FROM order_history
    UNION ALL SELECT 'coverage', 'Inventory items', format('{{:,}}', count(*)) FROM inventory"""
