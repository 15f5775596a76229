"""Training, evaluation and inference queries for the revenue forecaster."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.experiments import (
    backtest,
    build_candidate_grid,
    select_forecaster,
)
from tallyhouse.models.forecaster import (
    ForecasterStore,
    pooled_forecast,
    train_forecaster,
    training_split,
)
from tallyhouse.models.metrics import last_week_baseline
from tallyhouse.models.recursion import linear_predictor, recent_history, roll_forward
from tallyhouse.models.registry import ModelRegistry
from tallyhouse.operators.cleaning import ESSENTIAL_COLUMNS, clean_orders
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.presentation import forecast_table, model_metric_cards
from tallyhouse.operators.series import (
    to_daily_series,
    daily_series,
    daily_totals,
    market_daily_totals,
)
from tallyhouse.plans import sql_parts as sql
from tallyhouse.scratch import get_application_folder, new_scratch_path
from tallyhouse.sources.tables import read_table, read_tables


def get_forecaster_store(spark: SparkSession, folder: str) -> ForecasterStore:
    """Return the forecaster store shared by this application's queries over ``folder``."""
    folder_hash = hashlib.sha256(str(folder).rstrip("/").encode()).hexdigest()[:16]
    return ForecasterStore(
        spark, f"{get_application_folder(spark)}/forecaster-{folder_hash}"
    )


def _read_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return daily_series(read_table(spark, folder, "order_history"))


def train_revenue_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the daily revenue forecaster; return its row counts and holdout metrics."""
    store = get_forecaster_store(spark, folder)
    store.retrain(_read_daily_series(spark, folder))
    return store.read().select(
        "training_rows", "test_rows", "features", "mae", "rmse", "r2"
    )


def forecast_next_7_days(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast revenue for the seven days after the last sale, using the saved forecaster."""
    series = _read_daily_series(spark, folder)
    model = get_forecaster_store(spark, folder).load_or_train(series)
    return model.forecast(series, horizon=7).select("date", "forecast_revenue")


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format the seven-day forecast for the dashboard: string dates, revenue rounded to cents."""
    return forecast_table(forecast_next_7_days(spark, folder))


def forecast_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved forecaster's holdout metrics as numbers and as dashboard card text."""
    store = get_forecaster_store(spark, folder)
    if not store.exists():
        store.retrain(_read_daily_series(spark, folder))
    return model_metric_cards(store.read())


def forecast_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train a new forecaster and return its one-day-ahead prediction for each holdout day."""
    trained = train_forecaster(training_split(_read_daily_series(spark, folder)))
    return trained.holdout().select("date", "revenue", "prediction")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest seven-day forecasts against actual revenue at four historical cutoff dates."""
    return backtest(_read_daily_series(spark, folder), days_back=(7, 35, 63, 91))


def forecast_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare six hyperparameter sets on a validation period, then refit and save the best."""
    store = ForecasterStore(spark, new_scratch_path(spark, "selected-forecaster"))
    trials = select_forecaster(
        _read_daily_series(spark, folder), store, build_candidate_grid()
    )
    return trials.drop("trial", "trees")


def forecast_model_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with the export's new orders and serve the version that predicts them better."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    new_orders = clean_orders(export.select(*ESSENTIAL_COLUMNS)).join(
        history, "order_id", "anti"
    )
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.retrain(daily_series(history))
    return registry.retrain(daily_series(union_by_name(history, new_orders)))


def market_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast seven days of revenue per category and region with a single pooled forest."""
    keys = ["category", "region"]
    tables = read_tables(spark, folder, "order_history", "products", "customers")
    store = ForecasterStore(spark, new_scratch_path(spark, "market-forecaster"))
    forecast = pooled_forecast(
        to_daily_series(market_daily_totals(*tables), keys), keys, store
    )
    return forecast.select(*keys, "date", "lag_7", "forecast_revenue")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-product holdout metrics for the seasonal naive (7-day lag) baseline."""
    series = daily_series(read_table(spark, folder, "order_history"), ["product_id"])
    return last_week_baseline(series, ["product_id"])


REGRESSION_METRICS_SQL = f"""
    SELECT series AS product_id, count(*) AS test_rows, avg(abs(revenue - lag_7)) AS mae,
        sqrt(avg((revenue - lag_7) ** 2)) AS rmse,
        CASE WHEN count(DISTINCT revenue) > 1
            THEN 1 - avg((revenue - lag_7) ** 2) / var_pop(revenue)
            ELSE bool_and(revenue = lag_7)::DOUBLE END AS r2
    FROM {sql.daily_series(key="product_id")}
    WHERE day_count >= 60 AND day_no - 28 > (day_count - 28) * 4 // 5 GROUP BY series"""


def forecast_recursion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a recursive seven-day forecast for all products, using a fixed linear model."""
    model = linear_predictor(
        {"lag_1": 0.5, "lag_7": 0.5, "lag_14": 0.25, "lag_28": -0.25}
    )
    totals = daily_totals(read_table(spark, folder, "order_history"), ["product_id"])
    forecast = roll_forward(recent_history(totals, ["product_id"]), model, horizon=7)
    return forecast.select("product_id", "step", "date", "forecast_revenue")


FORECAST_RECURSION_SQL = f"""
    WITH RECURSIVE steps AS (
        SELECT series AS product_id, 0 AS step, max(date) AS date,
            list(revenue ORDER BY date)[-28:] AS past
        FROM {sql.daily_series(key="product_id")} WHERE day_count >= 28 GROUP BY series
        UNION ALL
        SELECT product_id, step + 1, date + 1, list_append(past,
            greatest(0, 0.5 * past[-1] + 0.5 * past[-7] + 0.25 * past[-14] - 0.25 * past[-28]))
        FROM steps WHERE step < 7)
    SELECT product_id, step, date, past[-1] AS forecast_revenue FROM steps WHERE step > 0"""
