"""Reports by customer, segment, region and signup cohort.

Both sides are aggregated per customer before joining, so neither a guest account with many orders
nor a customer with many duplicate records becomes a hot key. Sales with no matching customer
record are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import day_of, month_label
from tallyhouse.functions.money import round2, sum_money
from tallyhouse.operators.cleaning import coerce_timestamp_column
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.kpis import (
    buyer_months,
    avg_order_value,
    filter_completed_orders,
    with_month,
)
from tallyhouse.operators.ranking import top_per_group

_GRAINS = {
    "region_segment": ("region", "segment"),
    "region": ("region",),
    "segment": ("segment",),
    "total": (),
}


def _aggregate_customer_spend(sales: DataFrame, *group_cols: str) -> DataFrame:
    return sales.groupBy("customer_id", *group_cols).agg(
        count("*").alias("orders"), sum_money().alias("revenue")
    )


def _join_customer_spend(
    spend_df: DataFrame, customers: DataFrame, *dimensions: str
) -> DataFrame:
    """Count records per customer and ``dimensions``, then left join each customer's spend."""
    record_counts = customers.groupBy("customer_id", *dimensions).agg(
        count("*").alias("listings")
    )
    return record_counts.join(spend_df, "customer_id", "left")


def _record_weighted_revenue() -> Column:
    return sum_money(col("revenue") * col("listings")).alias("revenue")


def _segment_totals(spend_df: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        _join_customer_spend(spend_df, customers, "segment")
        .groupBy("segment")
        .agg(count("customer_id").alias("customers"), _record_weighted_revenue())
    )


def customer_segments(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the registered customer count and revenue per segment, highest revenue first.

    A sale is counted once per matching customer record; ``revenue_reconciliation`` reports how
    much revenue this join fan-out adds.
    """
    return aggregate_customer_segments(filter_completed_orders(orders), customers)


def aggregate_customer_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``customer_segments`` from sales or any sales aggregate with ``customer_id``."""
    return _segment_totals(_aggregate_customer_spend(sales), customers).orderBy(
        desc("revenue"), "segment"
    )


def revenue_mix(segments: DataFrame) -> DataFrame:
    """Compute each row's share of the total revenue in ``segments``; null if the total is 0."""
    total_revenue = segments.agg(sum_money()).scalar()
    return segments.select(
        "segment",
        "revenue",
        try_divide("revenue", total_revenue).alias("revenue_share"),
    )


def segment_revenue_mix(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each segment's revenue and its share of the total across segments."""
    return revenue_mix(
        _segment_totals(
            _aggregate_customer_spend(filter_completed_orders(orders)), customers
        )
    )


def region_segment_kpis(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, buyers, orders and revenue by region and segment.

    Includes subtotals and a grand total. A customer with records in two segments counts once for
    the region, so records are merged per customer at every grain. Unlike grouping sets, ``inline``
    preserves the join's partitioning for that aggregation.
    """
    dimensions = ("region", "segment")
    grain_structs = [
        struct(
            lit(grain).alias("grain"),
            *(
                when(lit(name in group_cols), col(name)).alias(name)
                for name in dimensions
            ),
        )
        for grain, group_cols in _GRAINS.items()
    ]
    return (
        _join_customer_spend(
            _aggregate_customer_spend(filter_completed_orders(orders)),
            customers,
            *dimensions,
        )
        .select(
            "customer_id",
            "orders",
            "revenue",
            "listings",
            inline(array(*grain_structs)),
        )
        .groupBy("customer_id", "orders", "revenue", "grain", *dimensions)
        .agg(F.sum("listings").alias("listings"))
        .groupBy("grain", *dimensions)
        .agg(
            count("customer_id").alias("customers"),
            count("orders").alias("buyers"),
            zeroifnull(F.sum("orders")).alias("orders"),
            _record_weighted_revenue(),
        )
    )


def customer_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime metrics for every registered customer, with zero totals for non-buyers."""
    lifetime_metrics = (
        filter_completed_orders(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            count_distinct("product_id").alias("products"),
            F.sum("quantity").alias("units"),
            sum_money().alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    metric_cols = ["orders", "products", "units", "revenue"]
    return (
        customers.select("customer_id")
        .distinct()
        .join(lifetime_metrics, "customer_id", "left")
        .fillna(0, metric_cols)
        .withColumn("avg_order_value", avg_order_value())
        .select(
            "customer_id", *metric_cols, "avg_order_value", "first_order", "last_order"
        )
    )


def top_customers_by_segment(
    orders: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top buyers by revenue per segment. A buyer can rank in multiple segments."""
    buyers = (
        customers.select("customer_id", "segment")
        .distinct()
        .join(_aggregate_customer_spend(filter_completed_orders(orders)), "customer_id")
    )
    return top_per_group(
        buyers, ["segment"], [desc("revenue"), "customer_id"], limit
    ).select("segment", "place", "customer_id", "orders", "revenue")


def signup_cohort_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return monthly buyers, orders and revenue by cohort (earliest valid signup month)."""
    first_signup = F.min(coerce_timestamp_column(customers, "signup_date"))
    customer_cohorts = (
        customers.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(month_label(day_of(first_signup)).alias("cohort"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("customer_id").alias("cohort_size")
    )
    activity = (
        _aggregate_customer_spend(with_month(filter_completed_orders(orders)), "month")
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            sum_money().alias("revenue"),
        )
    )
    return null_safe_join(activity, cohort_sizes, ["cohort"]).select(
        "cohort",
        month_label("month").alias("month"),
        "cohort_size",
        "buyers",
        "orders",
        "revenue",
    )


def revenue_growth_bridge(orders: DataFrame) -> DataFrame:
    """Break down each month's revenue change by new, regained, retained and lapsed buyers.

    Each month is compared with the previous month that has sales. Buyers are aggregated by current
    and previous purchase month, so downstream steps process only one row per pair of months.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    transitions = (
        buyer_months(orders)
        .withColumn("last_month", lag("month").over(customer_window))
        .withColumn("last_revenue", lag("revenue").over(customer_window))
        .groupBy("month", "last_month")
        .agg(
            count("*").alias("buyers"),
            sum_money().alias("revenue"),
            sum_money("last_revenue").alias("last_revenue"),
        )
    )
    prior_months_window = Window.orderBy(unix_date("month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    buyer_type = (
        when(isnull("last_month"), "new")
        .when(col("last_month") == F.max("month").over(prior_months_window), "retained")
        .otherwise("regained")
    )

    def value_for_type(type_name: str, col_name: str) -> Column:
        return when(col("kind") == type_name, col(col_name)).otherwise(0)

    def previous_month_value(col_name: str) -> Column:
        return lag(col_name, default=0).over(Window.orderBy("month"))

    buyer_types = ("new", "regained", "retained")
    monthly_totals = (
        transitions.withColumn("kind", buyer_type)
        .groupBy("month")
        .agg(
            sum_money().alias("revenue"),
            F.sum("buyers").alias("buyers"),
            *(
                F.sum(value_for_type(name, "buyers")).alias(f"{name}_customers")
                for name in buyer_types
            ),
            *(
                sum_money(value_for_type(name, "revenue")).alias(f"{name}_revenue")
                for name in buyer_types
            ),
            sum_money(value_for_type("retained", "last_revenue")).alias(
                "retained_before"
            ),
        )
    )
    return monthly_totals.select(
        month_label("month").alias("month"),
        "revenue",
        previous_month_value("revenue").alias("previous_revenue"),
        *(f"{name}_customers" for name in buyer_types),
        (previous_month_value("buyers") - col("retained_customers")).alias(
            "lapsed_customers"
        ),
        "new_revenue",
        "regained_revenue",
        round2(col("retained_revenue") - col("retained_before")).alias(
            "retained_change"
        ),
        round2(previous_month_value("revenue") - col("retained_before")).alias(
            "lapsed_revenue"
        ),
    )
