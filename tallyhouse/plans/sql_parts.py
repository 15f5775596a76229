"""DuckDB SQL fragments shared by the query plans."""

from tallyhouse.functions.parsing import MISSING_TOKENS

MONTH = "strftime(order_date, '%Y-%m')"
RISK_STATUS = (
    "CASE WHEN current_stock <= reorder_point THEN 'At Risk' ELSE 'Healthy' END"
)
SALES = "(SELECT * FROM order_history WHERE status = 'Completed')"


def round2(expr: str) -> str:
    """Return SQL that rounds half to even at two decimal places, using double arithmetic."""
    return f"(round_even(({expr}) * 100, 0) / 100)"


def money(amount: str = "revenue") -> str:
    """Return SQL that sums amounts exactly to the cent, defaulting to 0 if there are no values."""
    return f"(coalesce(sum(round(({amount}) * 100)::BIGINT), 0)::DOUBLE / 100)"


def revenue_growth(window: str) -> str:
    """Return SQL for the percentage change in revenue from the previous row in the window."""
    return round2(f"(revenue / nullif(lag(revenue) OVER ({window}), 0) - 1) * 100")


def parse_number(text: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    return f"""CASE WHEN regexp_full_match(
        {text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO date with optional time as a timestamp, or null if invalid."""
    return f"""CASE WHEN regexp_full_match(
        {text}, ' *[0-9]{{4}}(-[0-9]{{2}}){{2}}([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){{2}})? *')
        AND trim({text}) NOT LIKE '0000%' THEN try_cast(trim({text}) AS TIMESTAMP) END"""


def null_if_missing(text: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"CASE WHEN {text} NOT IN ({tokens}) THEN {text} END"


PARSED_EXPORT = f"""(
    SELECT * REPLACE ({round2("(quantity * unit_price) * (1 - discount_pct)")} AS revenue),
        coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
            AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0, false) AS valid,
        line_no = min(line_no) OVER (PARTITION BY order_id) AS is_first
    FROM (
        SELECT * REPLACE (
            {parse_timestamp("order_date")} AS order_date,
            {parse_number("quantity")} AS quantity,
            {parse_number("unit_price")} AS unit_price,
            coalesce({parse_number("discount_pct")}, 0) AS discount_pct)
        FROM order_export))"""

CLEAN_ORDERS = f"(SELECT * EXCLUDE (valid, is_first) FROM {PARSED_EXPORT} WHERE valid AND is_first)"

HISTORY_AND_NEW_ORDERS = f"""(
    SELECT *, 'history' AS origin FROM order_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, received_at), 'export' AS origin FROM {CLEAN_ORDERS}
    WHERE order_id NOT IN (SELECT order_id FROM order_history))"""


def monthly_kpis(orders: str, key: str = "") -> str:
    """Return SQL for the monthly KPIs of ``orders``, optionally grouped by the ``key`` column."""
    key_prefix, partition_clause = (
        (f"{key}, ", f"PARTITION BY {key}") if key else ("", "")
    )
    return f"""
    SELECT *, {round2("revenue / orders")} AS avg_order_value,
        {revenue_growth(f"{partition_clause} ORDER BY month")} AS mom_growth_pct
    FROM (
        SELECT {key_prefix}{MONTH} AS month, {money()} AS revenue, sum(quantity) AS units,
            count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
        FROM {orders} WHERE status = 'Completed' GROUP BY ALL)
    ORDER BY {key_prefix}month"""


def daily_series(sales: str = SALES, key: str = "0") -> str:
    """Return SQL for zero-filled daily revenue and its lags, with ``key`` aliased as ``series``."""
    return f"""(
    WITH totals AS (
        SELECT {key} AS series, order_date::DATE AS date, {money()} AS revenue
        FROM {sales} GROUP BY ALL),
    days AS (
        SELECT series, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM totals GROUP BY series),
    filled AS (
        SELECT days.*, coalesce(revenue, 0) AS revenue FROM days LEFT JOIN totals
        ON days.series IS NOT DISTINCT FROM totals.series AND days.date = totals.date)
    SELECT *, lag(revenue, 1) OVER w AS lag_1, lag(revenue, 7) OVER w AS lag_7,
        lag(revenue, 14) OVER w AS lag_14, lag(revenue, 28) OVER w AS lag_28,
        row_number() OVER w AS day_no, count(*) OVER (PARTITION BY series) AS day_count
    FROM filled WINDOW w AS (PARTITION BY series ORDER BY date))"""
