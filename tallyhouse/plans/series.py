"""Query plans for daily time series, forecast features and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import series
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.tables import read_table, read_tables

_FEATURES_SQL = """date, revenue, lag_1, lag_7, lag_14, lag_28,
    (isodow(date) - 1)::INT AS dow, dayofyear(date)::INT AS dayofyear"""


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue from completed orders, zero-filling days without sales."""
    return series.daily_series(read_table(spark, folder, "order_history")).orderBy(
        "date"
    )


DAILY_SERIES_SQL = f"SELECT date, revenue FROM {sql.daily_series()} ORDER BY date"


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the forecast feature table: daily revenue, four lags, day of week and day of year."""
    daily_revenue = series.daily_series(read_table(spark, folder, "order_history"))
    return series.with_features(daily_revenue).orderBy("date")


FORECAST_FEATURES_SQL = (
    f"SELECT {_FEATURES_SQL} FROM {sql.daily_series()} ORDER BY date"
)


def product_forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build a zero-filled daily series with forecast features for each product."""
    daily_revenue = series.daily_series(
        read_table(spark, folder, "order_history"), ["product_id"]
    )
    return series.with_features(daily_revenue, ["product_id"])


PRODUCT_FORECAST_FEATURES_SQL = f"""
    SELECT series AS product_id, {_FEATURES_SQL} FROM {sql.daily_series(key="product_id")}"""


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each category's daily series chronologically into training and test sets."""
    daily_totals = series.category_daily_totals(
        *read_tables(spark, folder, "order_history", "products")
    )
    return series.chronological_split(
        series.to_daily_series(daily_totals, ["category"]), ["category"]
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
    SELECT series AS category, date, revenue,
        CASE WHEN day_no - 28 <= (day_count - 28) * 4 // 5 THEN 'train' ELSE 'test' END AS subset
    FROM {sql.daily_series(f"{sql.SALES} JOIN products USING (product_id)", key="category")}
    WHERE day_count >= 60 AND day_no > 28"""


def product_history_guards(spark: SparkSession, folder: str) -> DataFrame:
    """Check if each product has enough history for forecasting, anomaly detection and training."""
    return series.check_product_history(
        *read_tables(spark, folder, "order_history", "products")
    )


PRODUCT_HISTORY_GUARDS_SQL = f"""
    SELECT *, series_days >= 28 AS can_forecast, series_days >= 30 AS can_detect,
        series_days >= 60 AS can_train,
        CASE WHEN can_train THEN (series_days - 28) * 4 // 5 ELSE 0 END AS training_rows,
        CASE WHEN can_train THEN series_days - 28 - training_rows ELSE 0 END AS test_rows
    FROM (
        SELECT product_id, count(DISTINCT order_date::DATE) AS sale_days,
            coalesce(max(order_date)::DATE - min(order_date)::DATE + 1, 0) AS series_days
        FROM products LEFT JOIN {sql.SALES} USING (product_id) GROUP BY product_id)"""
