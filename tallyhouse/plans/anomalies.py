"""Anomaly detection queries for daily revenue and individual orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import anomalies
from tallyhouse.operators import presentation
from tallyhouse.operators.series import daily_series, daily_totals, weekly_movers
from tallyhouse.sources.tables import read_table


def _score_daily_revenue(orders: DataFrame) -> DataFrame:
    return anomalies.detect_anomalies(daily_series(orders))


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score daily revenue with an isolation forest and flag the most anomalous 3% of days."""
    return _score_daily_revenue(read_table(spark, folder, "order_history")).orderBy(
        "date"
    )


def recent_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recent daily revenue anomalies, oldest first."""
    scored_days = _score_daily_revenue(read_table(spark, folder, "order_history"))
    return presentation.recent_anomalies(scored_days, limit=20)


def anomaly_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by absolute week-over-week revenue change per anomalous day."""
    orders = read_table(spark, folder, "order_history")
    anomaly_dates = [
        row["date"] for row in _score_daily_revenue(orders).filter("anomaly").collect()
    ]
    return weekly_movers(orders, anomaly_dates, limit=5)


def product_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily revenue anomalies for each product, relative to its own history."""
    totals = daily_totals(read_table(spark, folder, "order_history"), ["product_id"])
    return anomalies.detect_series_anomalies(totals, ["product_id"])


def order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score completed orders for anomalies to catch data entry errors that pass cleaning."""
    return anomalies.detect_order_anomalies(read_table(spark, folder, "order_history"))
