"""Reports by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import products
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.tables import read_table, read_tables


def _read_orders_and_products(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "order_history", "products")


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and units from completed orders by product."""
    return products.product_revenue(*_read_orders_and_products(spark, folder))


PRODUCT_REVENUE_SQL = f"""
    SELECT product_id, product_name, category, {sql.money()} AS revenue, sum(quantity) AS units
    FROM {sql.SALES} JOIN products USING (product_id) GROUP BY ALL"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return products.top_products(*_read_orders_and_products(spark, folder), limit=10)


TOP_PRODUCTS_SQL = f"""
    SELECT product_name, category, revenue, units FROM ({PRODUCT_REVENUE_SQL})
    ORDER BY revenue DESC, product_id LIMIT 10"""


def category_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly KPIs and month-over-month growth per category."""
    return products.category_monthly_kpis(*_read_orders_and_products(spark, folder))


CATEGORY_MONTHLY_KPIS_SQL = sql.monthly_kpis(
    "order_history JOIN products USING (product_id)", key="category"
)


def monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by revenue per month and category, with their revenue share."""
    return products.monthly_top_products(
        *_read_orders_and_products(spark, folder), limit=10
    )


MONTHLY_TOP_PRODUCTS_SQL = f"""
    SELECT month, category,
        row_number() OVER (PARTITION BY month, category ORDER BY revenue DESC, product_id)::INT
            AS place,
        product_id, product_name, revenue, units,
        revenue / nullif(sum(round(revenue * 100)) OVER (PARTITION BY month, category) / 100, 0)
            AS revenue_share
    FROM (
        SELECT {sql.MONTH} AS month, category, product_id, product_name, {sql.money()} AS revenue,
            sum(quantity) AS units
        FROM {sql.SALES} JOIN products USING (product_id) GROUP BY ALL)
    QUALIFY place <= 10"""


def product_peak_and_latest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's peak revenue month, latest month and latest month-over-month growth."""
    return products.product_peak_and_latest_month(
        read_table(spark, folder, "order_history")
    )


PRODUCT_PEAK_AND_LATEST_MONTH_SQL = f"""
    SELECT product_id, first_value(month) OVER best AS peak_month,
        first_value(revenue) OVER best AS peak_revenue, month AS latest_month,
        revenue AS latest_revenue, orders AS latest_orders, mom_growth_pct
    FROM ({sql.monthly_kpis("order_history", key="product_id")})
    WINDOW best AS (PARTITION BY product_id ORDER BY revenue DESC, month)
    QUALIFY month = max(month) OVER (PARTITION BY product_id)"""


def order_status_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order status counts and cancellation and return rates per month and category."""
    return products.order_status_rates(*_read_orders_and_products(spark, folder))


ORDER_STATUS_RATES_SQL = f"""
    SELECT {sql.MONTH} AS month, category, count(*) AS orders,
        count(*) FILTER (status = 'Completed') AS completed,
        count(*) FILTER (status = 'Cancelled') AS cancelled,
        count(*) FILTER (status = 'Returned') AS returned,
        count(*) FILTER (coalesce(status, '') NOT IN ('Completed', 'Cancelled', 'Returned'))
            AS other,
        cancelled / orders AS cancel_rate, returned / orders AS return_rate,
        {sql.money("CASE WHEN status IN ('Cancelled', 'Returned') THEN revenue END")}
            AS lost_revenue
    FROM order_history JOIN products USING (product_id) GROUP BY 1, 2"""


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross sales, net revenue, cost of goods and margin per month and category."""
    return products.category_margin(*_read_orders_and_products(spark, folder))


CATEGORY_MARGIN_SQL = f"""
    SELECT {sql.MONTH} AS month, category, sum(quantity * unit_price) AS gross_sales,
        {sql.money()} AS revenue, count(*) - count(cost) AS uncosted_orders,
        sum(quantity * cost) AS cost_of_goods, sum(revenue - quantity * cost) AS margin
    FROM {sql.SALES} JOIN products USING (product_id) GROUP BY ALL"""
