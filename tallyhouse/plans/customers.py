"""Reports by customer, segment, region and signup cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import customers
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.tables import read_tables


def _read_orders_and_customers(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "order_history", "customers")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered customer count and completed revenue per segment."""
    return customers.customer_segments(*_read_orders_and_customers(spark, folder))


CUSTOMER_SEGMENTS_SQL = f"""
    SELECT segment, count(DISTINCT customer_id) AS customers, {sql.money()} AS revenue
    FROM customers LEFT JOIN {sql.SALES} USING (customer_id)
    GROUP BY segment ORDER BY 3 DESC, segment NULLS FIRST"""


def segment_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's share of completed revenue."""
    return customers.segment_revenue_mix(*_read_orders_and_customers(spark, folder))


SEGMENT_REVENUE_MIX_SQL = f"""
    WITH segments AS ({CUSTOMER_SEGMENTS_SQL})
    SELECT segment, revenue,
        revenue / (SELECT nullif({sql.money()}, 0) FROM segments) AS revenue_share
    FROM segments"""


def region_segment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers, buyers, orders and revenue over a cube of region and segment."""
    return customers.region_segment_kpis(*_read_orders_and_customers(spark, folder))


REGION_SEGMENT_KPIS_SQL = f"""
    SELECT ['region_segment', 'region', 'segment', 'total'][grouping(region, segment) + 1] AS grain,
        region, segment, count(DISTINCT c.customer_id) AS customers,
        count(DISTINCT s.customer_id) AS buyers, count(DISTINCT order_id) AS orders,
        {sql.money()} AS revenue
    FROM customers c LEFT JOIN {sql.SALES} s ON c.customer_id = s.customer_id
    GROUP BY CUBE (region, segment) HAVING count(*) > 0"""


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime orders, revenue and order value per customer, including non-buyers."""
    return customers.customer_revenue(*_read_orders_and_customers(spark, folder))


CUSTOMER_REVENUE_SQL = f"""
    SELECT customer_id, count(order_id) AS orders, count(DISTINCT product_id) AS products,
        coalesce(sum(quantity), 0) AS units, {sql.money()} AS revenue,
        coalesce({sql.money()} / nullif(count(order_id), 0), 0) AS avg_order_value,
        min(order_date) AS first_order, max(order_date) AS last_order
    FROM (SELECT DISTINCT customer_id FROM customers) LEFT JOIN {sql.SALES} USING (customer_id)
    GROUP BY customer_id"""


def top_customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by completed revenue in each segment."""
    return customers.top_customers_by_segment(
        *_read_orders_and_customers(spark, folder), limit=10
    )


TOP_CUSTOMERS_BY_SEGMENT_SQL = f"""
    SELECT segment,
        row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, customer_id)::INT AS place,
        customer_id, orders, revenue
    FROM (SELECT DISTINCT customer_id, segment FROM customers)
    JOIN ({CUSTOMER_REVENUE_SQL}) USING (customer_id)
    WHERE orders > 0 QUALIFY place <= 10"""


def signup_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly buyers and revenue per signup-month cohort."""
    return customers.signup_cohort_revenue(*_read_orders_and_customers(spark, folder))


SIGNUP_COHORT_REVENUE_SQL = f"""
    WITH members AS (
        SELECT customer_id, strftime(min({sql.parse_timestamp("signup_date")}), '%Y-%m') AS cohort
        FROM customers GROUP BY customer_id)
    SELECT cohort, {sql.MONTH} AS month, cohort_size, count(DISTINCT customer_id) AS buyers,
        count(*) AS orders, {sql.money()} AS revenue
    FROM (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM members)
    JOIN {sql.SALES} USING (customer_id) GROUP BY ALL"""


def revenue_growth_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's revenue change by new, regained, retained and lapsed buyers."""
    return customers.revenue_growth_bridge(*read_tables(spark, folder, "order_history"))


REVENUE_GROWTH_BRIDGE_SQL = f"""
    WITH spent AS (
        SELECT *, dense_rank() OVER (ORDER BY month) AS month_no,
            month = min(month) OVER (PARTITION BY customer_id) AS is_new
        FROM (SELECT customer_id, {sql.MONTH} AS month, {sql.money()} AS amount
            FROM {sql.SALES} GROUP BY ALL)),
    compared AS (
        SELECT coalesce(a.month_no, b.month_no + 1) AS month_no, a.amount, b.amount AS earlier,
            CASE WHEN a.amount IS NULL THEN 'lapsed' WHEN b.amount IS NOT NULL THEN 'retained'
                WHEN a.is_new THEN 'new' ELSE 'regained' END AS kind
        FROM spent a FULL JOIN spent b
        ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.month_no = b.month_no + 1)
    SELECT month, {sql.money("amount")} AS revenue, {sql.money("earlier")} AS previous_revenue,
        count(*) FILTER (kind = 'new') AS new_customers,
        count(*) FILTER (kind = 'regained') AS regained_customers,
        count(*) FILTER (kind = 'retained') AS retained_customers,
        count(*) FILTER (kind = 'lapsed') AS lapsed_customers,
        {sql.money("if(kind = 'new', amount, 0)")} AS new_revenue,
        {sql.money("if(kind = 'regained', amount, 0)")} AS regained_revenue,
        {sql.money("amount - earlier")} AS retained_change,
        {sql.money("if(kind = 'lapsed', earlier, 0)")} AS lapsed_revenue
    FROM compared JOIN (SELECT DISTINCT month_no, month FROM spent) USING (month_no)
    GROUP BY month"""
