"""Data quality checks for the raw export and referential integrity checks for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import export_quality, integrity
from tallyhouse.operators.kpis import count_table_rows
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.tables import read_shop, read_table


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the four warehouse tables."""
    return count_table_rows(read_shop(spark, folder))


DATA_QUALITY_SUMMARY_SQL = """
    SELECT (SELECT count(*) FROM customers) AS customers,
        (SELECT count(*) FROM products) AS products,
        (SELECT count(*) FROM order_history) AS orders,
        (SELECT count(*) FROM inventory) AS inventory_items"""


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export rows dropped during cleaning, with their rejection reason."""
    return export_quality.rejected_orders(read_table(spark, folder, "order_export"))


REJECTED_ORDERS_SQL = f"""
    SELECT line_no, order_id, customer_id, product_id, order_date, quantity, unit_price,
        CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN line_no > min(line_no) OVER (PARTITION BY order_id) THEN 'duplicate'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN product_id IS NULL THEN 'missing_product_id'
            WHEN {sql.parse_timestamp("order_date")} IS NULL THEN 'bad_order_date'
            WHEN coalesce({sql.parse_number("quantity")}, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce({sql.parse_number("unit_price")}, 0) <= 0 THEN 'bad_unit_price'
        END AS reason
    FROM order_export QUALIFY reason IS NOT NULL"""


def export_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count kept, dropped and repaired rows per received date, flagging days over 10% invalid."""
    return export_quality.quality_by_day(read_table(spark, folder, "order_export"))


EXPORT_QUALITY_BY_DAY_SQL = f"""
    SELECT *, invalid * 10 > rows_received AS alert FROM (
        SELECT p.received_at::DATE AS received_date, count(*) AS rows_received,
            count(*) FILTER (p.order_id IS NOT NULL AND NOT is_first) AS duplicates,
            count(*) FILTER ((p.order_id IS NULL OR is_first) AND NOT valid) AS invalid,
            count(*) FILTER (is_first AND valid) AS kept,
            count(*) FILTER (is_first AND valid AND {sql.parse_number("e.discount_pct")} IS NULL)
                AS defaulted_discounts
        FROM {sql.PARSED_EXPORT} p JOIN order_export e USING (line_no) GROUP BY ALL)"""


def duplicate_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact duplicates, conflicting versions and orders lost to an invalid first row."""
    return export_quality.duplicate_conflicts(read_table(spark, folder, "order_export"))


DUPLICATE_ORDER_CONFLICTS_SQL = f"""
    SELECT order_id, count(*) AS copies, count(*) FILTER (valid) AS valid_copies,
        count(DISTINCT (customer_id, product_id, order_date, quantity, status, unit_price,
            discount_pct)) AS versions,
        min(line_no) AS first_line_no, max(line_no) AS last_line_no,
        NOT arg_min(valid, line_no) AND bool_or(valid) AS lost
    FROM order_export JOIN (SELECT line_no, valid FROM {sql.PARSED_EXPORT}) USING (line_no)
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source-reported revenue with recomputed revenue by month."""
    return export_quality.revenue_restatement(read_table(spark, folder, "order_export"))


REVENUE_RESTATEMENT_SQL = f"""
    SELECT {sql.MONTH} AS month, count(*) AS orders, count(*) - count(claim) AS unclaimed,
        count(*) FILTER (claim > revenue) AS overstated,
        count(*) FILTER (claim < revenue) AS understated,
        {sql.money("claim")} AS claimed_revenue,
        {sql.money("CASE WHEN claim IS NOT NULL THEN revenue END")} AS recomputed_revenue
    FROM {sql.CLEAN_ORDERS}
    JOIN (SELECT line_no, {sql.round2("revenue")} AS claim FROM order_export) USING (line_no)
    GROUP BY ALL"""


def unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned customer and product keys across the warehouse tables."""
    return integrity.unknown_keys(read_shop(spark, folder))


UNKNOWN_KEYS_SQL = f"""
    WITH uses AS (
        SELECT 'order_customer' AS problem, customer_id AS missing_id, status, revenue
        FROM order_history ANTI JOIN customers USING (customer_id)
        UNION ALL SELECT 'order_product', product_id, status, revenue
        FROM order_history ANTI JOIN products USING (product_id))
    SELECT problem, missing_id, count(*) AS row_count,
        {sql.money("CASE WHEN status = 'Completed' THEN revenue END")} AS revenue
    FROM uses GROUP BY ALL
    UNION ALL SELECT 'inventory_product', product_id, 1, NULL
    FROM inventory ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'product_inventory', product_id, 1, NULL
    FROM products ANTI JOIN inventory USING (product_id)"""


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate customer IDs and the revenue overcounted in the segment report."""
    return integrity.duplicate_customers(read_shop(spark, folder))


DUPLICATE_CUSTOMERS_SQL = f"""
    SELECT customer_id, listings, versions, {sql.money()} AS revenue,
        {sql.money("revenue * (listings - 1)")} AS repeated_revenue
    FROM (
        SELECT customer_id, count(*) AS listings,
            count(DISTINCT (customer_name, region, segment, signup_date)) AS versions
        FROM customers GROUP BY customer_id HAVING count(*) > 1)
    LEFT JOIN {sql.SALES} USING (customer_id) GROUP BY ALL"""


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the product and segment report totals with headline revenue by month."""
    return integrity.revenue_reconciliation(read_shop(spark, folder))


REVENUE_RECONCILIATION_SQL = f"""
    SELECT {sql.MONTH} AS month, {sql.money()} AS revenue,
        {sql.money("revenue * known")} AS product_revenue,
        {sql.money("revenue * (1 - known)")} AS unknown_product_revenue,
        {sql.money("revenue * listed")} AS segment_revenue,
        {sql.money("CASE WHEN listed = 0 THEN revenue END")} AS unknown_customer_revenue,
        {sql.money("revenue * greatest(listed - 1, 0)")} AS repeated_revenue
    FROM (
        SELECT *, (SELECT count(*) FROM products WHERE product_id = s.product_id) AS known,
            (SELECT count(*) FROM customers WHERE customer_id = s.customer_id) AS listed
        FROM {sql.SALES} s)
    GROUP BY ALL"""


def order_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales dated over a year outside the main date range or before the customer's signup."""
    shop = read_shop(spark, folder)
    return integrity.order_date_audit(shop.orders, shop.customers, gap_days=365)


ORDER_DATE_AUDIT_SQL = f"""
    WITH days AS (
        SELECT order_date::DATE AS day, count(*) AS sales,
            day - lag(day) OVER (ORDER BY day) > 365 AS follows_gap
        FROM {sql.SALES} GROUP BY day),
    main AS (
        SELECT min(day) AS first_day, max(day) AS last_day
        FROM (SELECT *, count(*) FILTER (follows_gap) OVER (ORDER BY day) AS period FROM days)
        GROUP BY period ORDER BY sum(sales) DESC, first_day LIMIT 1),
    signups AS (
        SELECT customer_id, min({sql.parse_timestamp("signup_date")})::DATE AS signup_day
        FROM customers GROUP BY customer_id)
    SELECT order_id, customer_id, order_date, revenue,
        CASE WHEN order_date::DATE < first_day THEN 'too_early'
            WHEN order_date::DATE > last_day THEN 'too_late'
            WHEN order_date::DATE < signup_day THEN 'before_signup' END AS problem,
        CASE problem WHEN 'too_early' THEN first_day WHEN 'too_late' THEN last_day
            ELSE signup_day END AS limit_date,
        abs(order_date::DATE - limit_date)::INT AS days_off
    FROM {sql.SALES} LEFT JOIN signups USING (customer_id), main WHERE problem IS NOT NULL"""
