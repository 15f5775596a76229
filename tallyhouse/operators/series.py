"""Daily revenue time series and forecasting features.

Series are identified by ``keys``: empty for the shop-wide series, or columns such as the product id
to process multiple series at once. Windows run only over daily aggregates, so a window partition
is bounded by the number of days, regardless of order volume.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    dayofyear,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import round2, sum_money
from tallyhouse.operators.kpis import filter_completed_orders
from tallyhouse.operators.products import categorized_sales
from tallyhouse.operators.ranking import top_per_group

LAGS = (1, 7, 14, 28)
FEATURES = (*(f"lag_{lag}" for lag in LAGS), "dow", "dayofyear")

# Minimum days of history required for each use case.
MIN_FORECAST_DAYS = max(LAGS)
MIN_ANOMALY_DAYS = 30
MIN_TRAINING_DAYS = 60

TRAINING_SHARE = 0.8


def _date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def daily_totals(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate completed ``orders`` and ``revenue`` per series and ``date`` with sales."""
    return (
        filter_completed_orders(orders)
        .groupBy(*keys, day_of("order_date").alias("date"))
        .agg(count("*").alias("orders"), sum_money().alias("revenue"))
    )


def merge_daily_totals(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Re-aggregate ``daily_totals`` output to one row per ``keys`` and date."""
    return totals.groupBy(*keys, "date").agg(
        F.sum("orders").alias("orders"), sum_money().alias("revenue")
    )


def category_daily_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``daily_totals`` per category."""
    product_totals = daily_totals(orders, ["product_id"])
    categories = products.select("product_id", "category")
    return merge_daily_totals(
        product_totals.join(categories, "product_id"), ["category"]
    )


def market_daily_totals(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute ``daily_totals`` per category and region.

    A sale is counted once in each region its customer belongs to.
    """
    customer_totals = daily_totals(
        categorized_sales(orders, products), ["customer_id", "category"]
    )
    regions = customers.select("customer_id", "region").distinct()
    return merge_daily_totals(
        customer_totals.join(regions, "customer_id"), ["category", "region"]
    )


def fill_missing_days(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Insert a row of nulls for each missing day between a series' first and last date."""
    value_columns = [name for name in df.columns if name not in (*keys, "date")]
    gap_days = date_diff(lead("date").over(_date_window(keys)), "date") - 1
    return (
        df.withColumn("_skipped", zeroifnull(gap_days))
        .withColumn("_offset", explode(sequence(lit(0), "_skipped")))
        .select(
            *keys,
            date_add("date", "_offset").alias("date"),
            *(
                when(col("_offset") == 0, col(name)).alias(name)
                for name in value_columns
            ),
        )
    )


def to_daily_series(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert daily totals to series of ``date`` and ``revenue``, filling missing days with 0."""
    gap_filled = fill_missing_days(totals.select(*keys, "date", "revenue"), keys)
    return gap_filled.fillna({"revenue": 0.0})


def daily_series(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return completed revenue for every day from a series' first sale to its last."""
    return to_daily_series(daily_totals(orders, keys), keys)


def calendar_features() -> dict[str, Column]:
    """Return day-of-week (Monday is 0) and day-of-year expressions for ``date``."""
    return {"dow": weekday("date"), "dayofyear": dayofyear("date")}


def with_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``FEATURES`` to gap-filled series. Lags that precede the start of a series are null."""
    lags = {
        f"lag_{lag}": F.lag("revenue", lag).over(_date_window(keys)) for lag in LAGS
    }
    return series.withColumns(lags | calendar_features())


def training_rows(usable_days: Column) -> Column:
    """Return the training set size for a series with ``usable_days`` days."""
    return floor(usable_days * TRAINING_SHARE)


def chronological_split(
    series: DataFrame,
    keys: Sequence[str] = (),
    warm_up_days: int = MIN_FORECAST_DAYS,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Add ``subset``: ``train`` for the earliest 80% of each series and ``test`` for the rest.

    The first ``warm_up_days``, whose lags are incomplete, are dropped before the split, and so
    are series shorter than ``min_days``. A random split would leak future data into training.
    """
    position = row_number().over(_date_window(keys)) - warm_up_days
    series_days = count("*").over(Window.partitionBy(*keys))
    is_train = col("_position") <= training_rows(col("_days") - warm_up_days)
    return (
        series.withColumns({"_position": position, "_days": series_days})
        .filter((col("_position") > 0) & (col("_days") >= min_days))
        .withColumn("subset", when(is_train, "train").otherwise("test"))
        .drop("_position", "_days")
    )


def check_product_history(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Report whether each product has enough history to forecast, detect anomalies and train."""
    history_lengths = (
        daily_totals(orders, ["product_id"])
        .groupBy("product_id")
        .agg(
            count("*").alias("sale_days"),
            (date_diff(F.max("date"), F.min("date")) + 1)
            .cast("bigint")
            .alias("series_days"),
        )
    )
    days = col("series_days")
    usable_days = when(days >= MIN_TRAINING_DAYS, days - MIN_FORECAST_DAYS).otherwise(0)
    return (
        products.select("product_id")
        .join(history_lengths, "product_id", "left")
        .fillna(0, ["sale_days", "series_days"])
        .withColumns(
            {
                "can_forecast": days >= MIN_FORECAST_DAYS,
                "can_detect": days >= MIN_ANOMALY_DAYS,
                "can_train": days >= MIN_TRAINING_DAYS,
                "training_rows": training_rows(usable_days),
                "test_rows": usable_days - training_rows(usable_days),
            }
        )
    )


def weekly_movers(
    orders: DataFrame, days: Collection[date], limit: int = 5
) -> DataFrame:
    """Return the top products by absolute week-over-week revenue change for each of ``days``."""
    # Unlike an IN list, each equality becomes a timestamp range that is pushed down to the scan.
    scan_days = sorted({*days, *(day - timedelta(weeks=1) for day in days)})
    filtered_orders = orders.filter(
        any_of([day_of("order_date") == day for day in scan_days])
    )
    changes = (
        daily_totals(filtered_orders, ["product_id"])
        .withColumn("lag", explode(lit([0, 7])))
        .withColumn("date", date_add("date", "lag"))
        .filter(col("date").isin(*days))
        .groupBy("date", "product_id")
        .agg(
            sum_money(when(col("lag") == 0, col("revenue"))).alias("revenue"),
            sum_money(when(col("lag") == 7, col("revenue"))).alias("lag_7"),
        )
        .withColumn("difference", round2(col("revenue") - col("lag_7")))
    )
    movers = top_per_group(
        changes, ["date"], [F.abs("difference").desc(), "product_id"], limit
    )
    return movers.select(
        "date", "place", "product_id", "revenue", "lag_7", "difference"
    )
