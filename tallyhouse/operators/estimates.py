"""Approximate reports that accept a small, bounded error to avoid shuffling all distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import as_column
from tallyhouse.functions.dates import day_of, month_label
from tallyhouse.functions.money import sum_money
from tallyhouse.operators.kpis import (
    avg_order_value,
    filter_completed_orders,
    with_month,
)
from tallyhouse.operators.products import categorized_sales
from tallyhouse.operators.series import fill_missing_days
from tallyhouse.operators.sketches import frequent_values, summarize

# Daily sketches are numerous and merged into dozens of windows, so keep them smaller (0.6% error).
_DAILY_HLL_PRECISION = 15


def monthly_buyer_summaries(orders: DataFrame) -> DataFrame:
    """Return a compact, storable row per month: ``orders``, ``revenue`` and a ``buyers`` sketch."""
    return summarize(
        with_month(filter_completed_orders(orders)),
        ["month"],
        counts={"orders": count("*")},
        distinct={"buyers": col("customer_id")},
        amounts=["revenue"],
    )


def estimate_buyers_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up orders, revenue and estimated buyers by month, by year and overall (``all``).

    A month may have multiple summary rows, for example one per load.
    """
    month = month_label("month")
    periods = array(month, substring(month, 1, 4), lit("all"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("orders").alias("orders"),
            sum_money().alias("revenue"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
        )
    )


def estimate_active_customers(
    orders: DataFrame, spans: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return daily order counts and estimated buyers over trailing windows of ``spans`` days."""
    daily = summarize(
        filter_completed_orders(orders).withColumn("date", day_of("order_date")),
        ["date"],
        counts={"orders": count("*")},
        distinct={"buyers": col("customer_id")},
        log_registers=_DAILY_HLL_PRECISION,
    )
    estimates = []
    for days in spans:
        sketch = hll_union_agg("buyers").over(
            Window.orderBy("date").rowsBetween(1 - days, 0)
        )
        estimates.append(hll_sketch_estimate(sketch).alias(f"customers_{days}d"))
    return (
        fill_missing_days(daily)
        .fillna({"orders": 0})
        .select("date", "orders", *estimates)
    )


def order_value_percentiles(
    orders: DataFrame, products: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return average order value and estimated percentiles (e.g. ``p50``) by month and category."""
    summaries = summarize(
        with_month(categorized_sales(orders, products)),
        ["month", "category"],
        counts={"orders": count("*")},
        distinct={},
        amounts=["revenue"],
        ranked={"sketch": col("revenue")},
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percents])
    )
    has_values = kll_sketch_get_n_double("sketch") > 0
    return summaries.withColumn("values", when(has_values, quantiles)).select(
        month_label("month").alias("month"),
        "category",
        "orders",
        avg_order_value().alias("avg_order_value"),
        *(col("values")[index].alias(f"p{pct}") for index, pct in enumerate(percents)),
    )


def heavy_hitters(orders: DataFrame, share: float = 0.005) -> DataFrame:
    """Return the customers and products that account for at least ``share`` of completed orders.

    The threshold is 10% below ``share``, a margin larger than the sketch's error. As a result
    there are no false negatives, and nothing below 80% of ``share`` is reported.
    """
    ids = filter_completed_orders(orders).select(
        col("customer_id").alias("customer"), col("product_id").alias("product")
    )
    unpivoted = ids.unpivot([], ids.columns, "kind", "id")
    frequent_ids = frequent_values(unpivoted, "id", 0.9 * share, keys=["kind"])
    return frequent_ids.withColumnsRenamed(
        {"estimate": "orders", "total": "total_orders"}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single pass."""
    columns = dict(enumerate(map(as_column, df.columns)))
    summary = summarize(
        df,
        [],
        counts={"rows": count("*")}
        | {f"filled_{index}": count(column) for index, column in columns.items()},
        distinct={
            f"values_{index}": when(column.isNotNull(), xxhash64(column))
            for index, column in columns.items()
        },
    )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            col("rows").alias("row_count"),
            (col("rows") - col(f"filled_{index}")).alias("null_count"),
            hll_sketch_estimate(f"values_{index}").alias("distinct_values"),
        )
        for index, name in enumerate(df.columns)
    ]
    return summary.select(inline(array(*profiles)))
