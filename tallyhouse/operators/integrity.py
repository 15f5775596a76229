"""Warehouse checks for orphaned keys, duplicate keys and outlier dates, and their report impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    date_from_unix_date,
    desc,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.columns import as_column
from tallyhouse.functions.dates import day_of, month_label
from tallyhouse.functions.money import round2, sum_money
from tallyhouse.operators.cleaning import coerce_timestamp_column
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.kpis import is_sale, filter_completed_orders, with_month
from tallyhouse.schemas import Shop


def unknown_keys(shop: Shop) -> DataFrame:
    """Return the affected row count and completed revenue per ``problem`` and orphaned key."""

    def aggregate_orders_by(key: str) -> DataFrame:
        return shop.orders.groupBy(key).agg(
            count("*").alias("row_count"),
            sum_money(when(is_sale(), col("revenue"))).alias("revenue"),
        )

    def count_by_product(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id").agg(count("*").alias("row_count"))

    checks = {
        "order_customer": (
            aggregate_orders_by("customer_id"),
            shop.customers,
            "customer_id",
        ),
        "order_product": (
            aggregate_orders_by("product_id"),
            shop.products,
            "product_id",
        ),
        "inventory_product": (
            count_by_product(shop.inventory),
            shop.products,
            "product_id",
        ),
        "product_inventory": (
            count_by_product(shop.products),
            shop.inventory,
            "product_id",
        ),
    }
    violations = (
        source.join(reference.select(key).distinct(), key, "anti")
        .withColumnRenamed(key, "missing_id")
        .withColumn("problem", lit(problem))
        for problem, (source, reference, key) in checks.items()
    )
    return union_by_name(*violations).select(
        "problem", "missing_id", "row_count", "revenue"
    )


def duplicate_customers(shop: Shop) -> DataFrame:
    """Return duplicated customer ids and the revenue the segment report overcounts for each.

    ``versions`` counts a customer's distinct rows, so 1 means they are exact duplicates.
    """
    duplicates = (
        shop.customers.groupBy(*map(as_column, shop.customers.columns))
        .agg(count("*").alias("listings"))
        .groupBy("customer_id")
        .agg(F.sum("listings").alias("listings"), count("*").alias("versions"))
        .filter(col("listings") > 1)
    )
    spending = (
        filter_completed_orders(shop.orders)
        .groupBy("customer_id")
        .agg(sum_money().alias("revenue"))
    )
    return (
        duplicates.join(spending, "customer_id", "left")
        .fillna({"revenue": 0.0})
        .withColumn("repeated_revenue", round2(col("revenue") * (col("listings") - 1)))
    )


def _sales_with_match_counts(
    orders: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return monthly revenue per key, with the number of matching dimension rows."""
    match_counts = dimension.groupBy(key).agg(count("*").alias("listings"))
    return (
        with_month(filter_completed_orders(orders))
        .groupBy(key, "month")
        .agg(sum_money().alias("revenue"))
        .join(match_counts, key, "left")
        .fillna({"listings": 0})
    )


def revenue_reconciliation(shop: Shop) -> DataFrame:
    """Reconcile the product and segment reports with headline revenue, per month.

    Both reports drop sales with unmatched ids, and the segment report counts a sale once per
    matching customer row (join fan-out).
    """
    match_count = col("listings")

    def sum_weighted_revenue(weight: Column) -> Column:
        return sum_money(col("revenue") * weight.cast("bigint"))

    by_product = (
        _sales_with_match_counts(shop.orders, shop.products, "product_id")
        .groupBy("month")
        .agg(
            sum_money().alias("revenue"),
            sum_weighted_revenue(match_count > 0).alias("product_revenue"),
            sum_weighted_revenue(match_count == 0).alias("unknown_product_revenue"),
        )
    )
    by_customer = (
        _sales_with_match_counts(shop.orders, shop.customers, "customer_id")
        .groupBy("month")
        .agg(
            sum_weighted_revenue(match_count).alias("segment_revenue"),
            sum_weighted_revenue(match_count == 0).alias("unknown_customer_revenue"),
            sum_weighted_revenue(greatest(match_count - 1, lit(0))).alias(
                "repeated_revenue"
            ),
        )
    )
    return by_product.join(by_customer, "month").withColumn(
        "month", month_label("month")
    )


def order_date_audit(
    orders: DataFrame, customers: DataFrame, gap_days: int = 365
) -> DataFrame:
    """Return sales dated outside the main sales period or before the customer's first signup.

    A gap of more than ``gap_days`` between sales starts a new period, and the main period is the
    one with the most sales. A single placeholder date can extend the daily series by years; this
    audit reports such sales for correction without modifying them.
    """
    sales = filter_completed_orders(orders).select(
        "order_id", "customer_id", "order_date", "revenue"
    )
    first_day, last_day = _main_period_bounds(sales, gap_days)
    signups = customers.groupBy("customer_id").agg(
        day_of(F.min(coerce_timestamp_column(customers, "signup_date"))).alias(
            "signup_day"
        )
    )

    def build_violation(problem: str, limit_date: Column) -> Column:
        return struct(lit(problem).alias("problem"), limit_date.alias("limit_date"))

    order_day = day_of("order_date")
    signup_day = col("signup_day")
    violation = (
        when(order_day < first_day, build_violation("too_early", first_day))
        .when(order_day > last_day, build_violation("too_late", last_day))
        .when(order_day < signup_day, build_violation("before_signup", signup_day))
    )
    return (
        lookup(sales, signups, "customer_id", spread_by="order_id")
        .withColumn("found", violation)
        .filter(isnotnull("found"))
        .select(*sales.columns, "found.*")
        .withColumn("days_off", F.abs(date_diff(order_day, "limit_date")))
    )


def _main_period_bounds(sales: DataFrame, gap_days: int) -> list[Column]:
    """Return the first and last day of the period with the most sales (earliest on ties)."""
    day_window = Window.orderBy("day")
    follows_gap = col("day") - lag("day").over(day_window) > gap_days
    bounds = (
        sales.groupBy(unix_date(day_of("order_date")).alias("day"))
        .count()
        .withColumn("follows_gap", follows_gap)
        .withColumn("period", count_if("follows_gap").over(day_window))
        .groupBy("period")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.sum("count").alias("sales"),
        )
        .orderBy(desc("sales"), "first")
        .select("first", "last")
        .first()
    )
    return [date_from_unix_date(lit(day).cast("int")) for day in bounds or (None, None)]
