"""Headline and monthly KPIs for completed orders.

Every load job leaves ``orders`` with one row per order id, so the order count is the row count.
For other inputs, set ``distinct_orders``. Buyer counts are exact; Spark partially aggregates by
customer first, which also mitigates skew from a guest account with a large share of all orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    zeroifnull,
)

from tallyhouse.functions.dates import month_label, month_of
from tallyhouse.functions.money import growth_pct, round2, sum_money
from tallyhouse.operators.joins import combine_single_rows, union_by_name
from tallyhouse.schemas import Shop


def is_sale() -> Column:
    """Return whether the status is exactly ``Completed``. Returned orders are never subtracted."""
    return col("status") == "Completed"


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    """Return only the completed orders."""
    return orders.filter(is_sale())


def with_month(orders: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the order's month."""
    return orders.withColumn("month", month_of("order_date"))


def avg_order_value() -> Column:
    """Return unrounded revenue per order for an aggregated row, or 0 if there are no orders."""
    return coalesce(try_divide("revenue", "orders"), lit(0.0))


def _order_count(distinct_orders: bool) -> Column:
    return count_distinct("order_id") if distinct_orders else count("*")


def _aggregate_headline_metrics(sales: DataFrame, order_count: Column) -> DataFrame:
    return sales.agg(
        sum_money().alias("revenue"),
        order_count.alias("orders"),
        count_distinct("customer_id").alias("customers"),
    ).withColumn("avg_order_value", avg_order_value())


def _kpi_aggregates(order_count: Column) -> list[Column]:
    return [
        sum_money().alias("revenue"),
        F.sum("quantity").cast("double").alias("units"),
        order_count.alias("orders"),
        count_distinct("customer_id").alias("customers"),
    ]


def headline_metrics(orders: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Return one row of revenue, orders, buyers and average order value (zeros if no sales)."""
    return _aggregate_headline_metrics(
        filter_completed_orders(orders), _order_count(distinct_orders)
    )


def monthly_totals(
    orders: DataFrame, group_cols: Sequence[str] = (), distinct_orders: bool = False
) -> DataFrame:
    """Aggregate revenue, units, orders and buyers per group and ``yyyy-MM`` month with sales."""
    grouped = with_month(filter_completed_orders(orders)).groupBy(*group_cols, "month")
    totals = grouped.agg(*_kpi_aggregates(_order_count(distinct_orders)))
    return totals.withColumn("month", month_label("month"))


def buyer_months(orders: DataFrame) -> DataFrame:
    """Pre-aggregate revenue, quantity and orders per buyer and month, for reuse across reports."""
    return (
        with_month(filter_completed_orders(orders))
        .groupBy("customer_id", "month")
        .agg(
            sum_money().alias("revenue"),
            F.sum("quantity").alias("quantity"),
            count("*").alias("orders"),
        )
    )


def headline_metrics_from_buyers(buyers: DataFrame) -> DataFrame:
    """Compute ``headline_metrics`` from the output of ``buyer_months``."""
    return _aggregate_headline_metrics(buyers, zeroifnull(F.sum("orders")))


def monthly_kpis_from_buyers(buyers: DataFrame) -> DataFrame:
    """Compute ``monthly_kpis`` from the output of ``buyer_months``."""
    totals = buyers.groupBy(month_label("month").alias("month")).agg(
        *_kpi_aggregates(F.sum("orders"))
    )
    return with_monthly_ratios(totals).orderBy("month")


def period_kpis(orders: DataFrame) -> DataFrame:
    """Return monthly and overall (``all``) KPIs, summing all rows but counting distinct orders."""
    sales = with_month(filter_completed_orders(orders))
    agg_exprs = count("*").alias("row_count"), *_kpi_aggregates(
        _order_count(distinct_orders=True)
    )
    monthly = sales.groupBy(month_label("month").alias("period")).agg(*agg_exprs)
    overall = sales.agg(lit("all").alias("period"), *agg_exprs).fillna({"units": 0.0})
    return union_by_name(
        monthly.withColumn("avg_order_value", round2(avg_order_value())),
        overall.withColumn("avg_order_value", avg_order_value()),
    )


def with_growth(monthly: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add revenue growth over the group's previous row, even if the months aren't consecutive."""
    previous_revenue = lag("revenue").over(
        Window.partitionBy(*group_cols).orderBy("month")
    )
    return monthly.withColumn("mom_growth_pct", growth_pct("revenue", previous_revenue))


def with_monthly_ratios(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add average order value and growth to ``monthly_totals``, both rounded to two decimals."""
    return with_growth(
        totals.withColumn("avg_order_value", round2(avg_order_value())), group_cols
    )


def monthly_kpis(
    orders: DataFrame, group_cols: Sequence[str] = (), distinct_orders: bool = False
) -> DataFrame:
    """Return monthly totals and ratios, sorted by group and month."""
    totals = monthly_totals(orders, group_cols, distinct_orders)
    return with_monthly_ratios(totals, group_cols).orderBy(*group_cols, "month")


def peak_and_latest_month(
    monthly: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's peak revenue month (earliest on ties) and its latest month."""
    peak_month = min_by("month", struct(-col("revenue"), "month"))
    return (
        monthly.groupBy(*group_cols)
        .agg(
            peak_month.alias("peak_month"),
            F.max("revenue").alias("peak_revenue"),
            F.max("month").alias("latest_month"),
            max_by("revenue", "month").alias("latest_revenue"),
            max_by("orders", "month").alias("latest_orders"),
            max_by("mom_growth_pct", "month").alias("mom_growth_pct"),
        )
        .filter(isnotnull("latest_month"))
    )


def count_table_rows(shop: Shop) -> DataFrame:
    """Return one row with the row count of each of the four tables."""
    tables = {
        "customers": shop.customers,
        "products": shop.products,
        "orders": shop.orders,
        "inventory_items": shop.inventory,
    }
    return combine_single_rows(
        *(table.agg(count("*").alias(name)) for name, table in tables.items())
    )
