"""Reports by product and category.

Additive metrics are pre-aggregated by product before the catalogue join, so a best seller is a
single row and can't skew the join. Orders for products missing from the catalogue are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
)

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import sum_money
from tallyhouse.operators import kpis
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.kpis import filter_completed_orders, with_month

# Number of hash buckets that each (month, category) group is split into for ranking.
_RANKING_BUCKETS = 1024


def product_ranking_order() -> list[Column]:
    """Return the sort order for product rankings: revenue descending, then id ascending."""
    return [desc("revenue"), asc("product_id")]


def with_product_attributes(
    orders: DataFrame, products: DataFrame, spread_by: str
) -> DataFrame:
    """Add name, category, ``list_price`` and ``known_product`` to every row."""
    catalogue = products.select(
        "product_id",
        "product_name",
        "category",
        col("selling_price").alias("list_price"),
        lit(True).alias("known_product"),
    )
    return lookup(orders, catalogue, "product_id", spread_by).fillna(
        {"known_product": False}
    )


def categorized_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Join each sale to its category, for metrics that can't be pre-aggregated by product."""
    categories = products.select("product_id", "category")
    return lookup(
        filter_completed_orders(orders),
        categories,
        "product_id",
        spread_by="order_id",
        how="inner",
    )


def product_totals(orders: DataFrame) -> DataFrame:
    """Aggregate completed revenue and units per product id. Also supports streaming DataFrames."""
    return (
        filter_completed_orders(orders)
        .groupBy("product_id")
        .agg(
            sum_money().alias("revenue"),
            F.sum("quantity").cast("double").alias("units"),
        )
    )


def enrich_product_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add product name and category to ``product_totals``, dropping unknown products."""
    return products.select("product_id", "product_name", "category").join(
        totals, "product_id"
    )


def product_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return completed revenue and units for each known product with sales."""
    return enrich_product_totals(product_totals(orders), products)


def top_products(orders: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by descending revenue, or all if ``limit`` is negative."""
    ranked = product_revenue(orders, products).orderBy(*product_ranking_order())
    return (ranked if limit < 0 else ranked.limit(limit)).drop("product_id")


def _aggregate_by_product_month(orders: DataFrame, /, **agg_exprs: Column) -> DataFrame:
    return (
        with_month(orders)
        .groupBy("product_id", "month")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn("month", month_label("month"))
    )


def category_monthly_kpis(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly KPIs for each category."""
    totals = kpis.monthly_totals(categorized_sales(orders, products), ["category"])
    return kpis.with_monthly_ratios(totals, ["category"])


def monthly_top_products(
    orders: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products per month and category, with their share of the group's revenue.

    A window sum over a whole category would send all its rows to one task. Each category is
    therefore hashed into buckets first, keeping only each bucket's top products and subtotal.
    """
    group_cols = ["month", "category"]
    bucketed_sales = (
        _aggregate_by_product_month(
            filter_completed_orders(orders),
            revenue=sum_money(),
            units=F.sum("quantity"),
        )
        .join(products.select("product_id", "product_name", "category"), "product_id")
        .withColumn("slice", pmod(F.hash("product_id"), lit(_RANKING_BUCKETS)))
    )
    bucket_window = Window.partitionBy(*group_cols, "slice")
    group_window = Window.partitionBy(*group_cols)
    candidates = bucketed_sales.withColumns(
        {
            "place_in_slice": row_number().over(
                bucket_window.orderBy(*product_ranking_order())
            ),
            "subtotal": sum_money(over=bucket_window),
        }
    ).filter(col("place_in_slice") <= limit)
    total = sum_money(
        when(col("place_in_slice") == 1, col("subtotal")), over=group_window
    )
    return candidates.select(
        *group_cols,
        row_number()
        .over(group_window.orderBy(*product_ranking_order()))
        .alias("place"),
        "product_id",
        "product_name",
        "revenue",
        "units",
        try_divide("revenue", total).alias("revenue_share"),
    ).filter(col("place") <= limit)


def product_peak_and_latest_month(orders: DataFrame) -> DataFrame:
    """Return the peak month and the latest month, with its growth, for each product with sales."""
    monthly = _aggregate_by_product_month(
        filter_completed_orders(orders), revenue=sum_money(), orders=count("*")
    )
    return kpis.peak_and_latest_month(
        kpis.with_growth(monthly, ["product_id"]), ["product_id"]
    )


def order_status_rates(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return status counts, cancel and return rates, and lost revenue per month and category."""
    status = col("status")
    counts = {
        "orders": count("*"),
        "completed": count_if(kpis.is_sale()),
        "cancelled": count_if(status == "Cancelled"),
        "returned": count_if(status == "Returned"),
    }
    lost_revenue = sum_money(when(status.isin("Cancelled", "Returned"), col("revenue")))
    known_status_count = col("completed") + col("cancelled") + col("returned")
    return (
        _aggregate_by_product_month(orders, **counts, lost=lost_revenue)
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("month", "category")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            sum_money("lost").alias("lost_revenue"),
        )
        .select(
            "month",
            "category",
            *counts,
            (col("orders") - known_status_count).alias("other"),
            (col("cancelled") / col("orders")).alias("cancel_rate"),
            (col("returned") / col("orders")).alias("return_rate"),
            "lost_revenue",
        )
    )


def category_margin(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales before and after discounts, cost of goods and margin per month and category.

    Products with a null cost count towards sales but are excluded from both cost and margin.
    """
    per_product = _aggregate_by_product_month(
        filter_completed_orders(orders),
        gross=F.sum(col("quantity") * col("unit_price")),
        revenue=sum_money(),
        units=F.sum("quantity"),
        orders=count("*"),
    )
    has_cost = isnotnull("cost")
    cost_of_goods = F.sum(col("units") * col("cost"))
    return (
        per_product.join(
            products.select("product_id", "category", "cost"), "product_id"
        )
        .groupBy("month", "category")
        .agg(
            F.sum("gross").alias("gross_sales"),
            sum_money().alias("revenue"),
            F.sum(when(has_cost, 0).otherwise(col("orders"))).alias("uncosted_orders"),
            cost_of_goods.alias("cost_of_goods"),
            (sum_money(when(has_cost, col("revenue"))) - cost_of_goods).alias("margin"),
        )
    )
