"""Backtesting and hyperparameter tuning. Models within an experiment are trained concurrently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyhouse.models.forecaster import (
    ForecasterStore,
    ForestSettings,
    RevenueForest,
    subset,
    train_forecaster,
    training_split,
)
from tallyhouse.models.metrics import regression_metrics
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.series import (
    FEATURES,
    MIN_TRAINING_DAYS,
    chronological_split,
    with_features,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently

_BACKTEST_SCHEMA = "origin date, step int, date date, revenue double, baseline double, forecast_revenue double"


def backtest(
    series: DataFrame,
    days_back: Sequence[int] = (7, 35, 63, 91),
    horizon: int = 7,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run a rolling-origin backtest and join the recursive forecasts to the actuals.

    Each forest is trained only on data up to its origin; origins with under 60 days of history are
    skipped. ``baseline`` is the revenue one week before the forecast date.
    """
    features_df = materialize(with_features(series), "backtest-days")
    day_count, last_day = features_df.agg(count("*"), F.max("date")).first()
    origins = [
        last_day - timedelta(days)
        for days in days_back
        if day_count - days >= MIN_TRAINING_DAYS
    ]
    if not origins:
        return features_df.sparkSession.createDataFrame([], _BACKTEST_SCHEMA)

    def forecast_from(origin: date) -> DataFrame:
        history = features_df.filter(col("date") <= origin)
        forest = RevenueForest.fit(history.dropna(subset=FEATURES), settings)
        return forest.forecast(history, horizon).withColumn("origin", lit(origin))

    forecasts = run_concurrently(
        features_df.sparkSession, (partial(forecast_from, day) for day in origins)
    )
    actuals = features_df.select("date", "revenue", col("lag_7").alias("baseline"))
    return (
        union_by_name(*forecasts)
        .join(actuals, "date")
        .select("origin", "step", "date", "revenue", "baseline", "forecast_revenue")
    )


def build_candidate_grid(num_trees: int = ForestSettings.trees) -> list[ForestSettings]:
    """Build a grid of six depth and leaf size combinations with a fixed number of trees."""
    return [
        ForestSettings(trees=num_trees, max_depth=depth, min_leaf_rows=leaf_rows)
        for depth in (4, 8, 12)
        for leaf_rows in (10, 2)
    ]


def select_forecaster(
    series: DataFrame, store: ForecasterStore, candidates: Sequence[ForestSettings]
) -> DataFrame:
    """Evaluate each candidate, save the best model with all trial results, and return the results.

    The training set is split again chronologically for validation, so the holdout doesn't leak
    into model selection. The candidate with the lowest RMSE is selected, with ties going to the
    simpler forest, and is then refitted on the full training set.
    """
    split = training_split(series)
    inner_split = chronological_split(
        subset(split, "train"), warm_up_days=0, min_days=0
    )
    fit_row_count = subset(inner_split, "train").count()

    def run_trial(trial_id: int, settings: ForestSettings) -> DataFrame:
        return regression_metrics(
            train_forecaster(inner_split, settings).holdout()
        ).select(
            lit(trial_id).alias("trial"),
            lit(settings.trees).alias("trees"),
            lit(settings.max_depth).alias("max_depth"),
            lit(settings.min_leaf_rows).alias("min_leaf_rows"),
            lit(fit_row_count).cast("bigint").alias("fit_rows"),
            col("test_rows").alias("validation_rows"),
            "mae",
            "rmse",
        )

    tasks = (
        partial(run_trial, trial_id, settings)
        for trial_id, settings in enumerate(candidates)
    )
    trials = materialize(
        union_by_name(*run_concurrently(split.sparkSession, tasks)), "trials"
    )
    best_id = trials.orderBy(
        "rmse", "max_depth", desc("min_leaf_rows"), "trial"
    ).first()["trial"]
    store.save(
        train_forecaster(split, candidates[best_id]),
        trials=trials.withColumn("chosen", col("trial") == best_id),
    )
    return store.read("trials")
