"""The daily revenue forecaster: an MLlib random forest over lags and calendar features."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache, partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.errors import InputError, InsufficientHistoryError
from tallyhouse.models.metrics import regression_metrics
from tallyhouse.models.recursion import linear_predictor, recent_history, roll_forward
from tallyhouse.operators.series import (
    FEATURES,
    MIN_FORECAST_DAYS,
    MIN_TRAINING_DAYS,
    chronological_split,
    with_features,
)
from tallyhouse.scratch import materialize_as_literals, materialize, temporary_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_metadata, write_note
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

# MLlib runs one split-search task per input partition, but each partition also sends a histogram
# for every node. Small tables train fastest with four partitions.
_MIN_TRAINING_TASKS = 4
_EXAMPLES_PER_TASK = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every split considers all features."""

    trees: int = 300
    max_depth: int = 12
    min_leaf_rows: int = 2
    max_bins: int = 32
    seed: int = 42


# Pooling series yields far more rows, so fewer, shallower trees are enough. The series differ in
# scale by orders of magnitude, though, so the bins must be fine enough to separate the largest.
POOLED_SETTINGS = ForestSettings(trees=30, max_depth=8, min_leaf_rows=5, max_bins=128)


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


@dataclass(frozen=True)
class RevenueForest:
    """A fitted random forest that predicts daily revenue from ``FEATURES``."""

    model: RandomForestRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame, settings: ForestSettings) -> RevenueForest:
        """Fit a forest on all of ``train_df``, using ``revenue`` as the label.

        Bootstrap sampling depends on partitioning and row order, so both are derived only from row
        values and the row count. This makes the result independent of the cluster and file layout.

        Raises:
            InsufficientHistoryError: ``train_df`` is empty, e.g. for a series of under 60 days.
        """
        row_count = train_df.count()
        if not row_count:
            raise InsufficientHistoryError(
                f"Training needs {MIN_TRAINING_DAYS} days of sales history."
            )
        columns = (*FEATURES, "revenue")
        num_partitions = max(
            _MIN_TRAINING_TASKS, math.ceil(row_count / _EXAMPLES_PER_TASK)
        )
        partitioned_df = train_df.select(*columns).repartition(num_partitions, *columns)
        estimator = RandomForestRegressor(
            labelCol="revenue",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            featureSubsetStrategy="all",
            seed=settings.seed,
            # Avoid resending the partially trained forest to the executors at every level.
            cacheNodeIds=True,
        )
        return cls(
            estimator.fit(
                _assemble_features(partitioned_df.sortWithinPartitions(*columns))
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclamped ``prediction`` column. ``df`` must contain the feature columns."""
        return self.model.transform(_assemble_features(df)).drop("features")

    def forecast_each(
        self, daily_df: DataFrame, keys: Sequence[str], horizon: int = 7
    ) -> DataFrame:
        """Recursively forecast every series with at least 28 days of history."""
        return roll_forward(recent_history(daily_df, keys), self.predict, horizon)

    def forecast(self, daily_df: DataFrame, horizon: int = 7) -> DataFrame:
        """Recursively forecast a single series and sort the result by date.

        Each step is a single row, so it is scored on the driver to avoid broadcasting a forest of
        roughly 100,000 nodes at every step.

        Raises:
            InsufficientHistoryError: The series has fewer than 28 days.
        """
        history = materialize_as_literals(recent_history(daily_df))
        if history.isEmpty():
            raise InsufficientHistoryError(
                f"Forecasting needs {MIN_FORECAST_DAYS} days of sales history."
            )
        return roll_forward(history, self._predict_row, horizon).orderBy("date")

    def _predict_row(self, row_df: DataFrame) -> DataFrame:
        features = Vectors.dense(row_df.select(*FEATURES).first())
        return row_df.withColumn("prediction", lit(self.model.predict(features)))


@dataclass(frozen=True)
class TrainedForecaster:
    """A forest fitted on the training set of ``split``, with the test set held out."""

    forest: RevenueForest
    settings: ForestSettings
    split: DataFrame

    def holdout(self) -> DataFrame:
        """Return the test set with a ``prediction`` column computed from the actual lag values."""
        return self.forest.predict(subset(self.split, "test"))

    def summary(self) -> DataFrame:
        """Return one row with the row counts, feature names, holdout metrics and settings."""
        return regression_metrics(self.holdout()).select(
            lit(subset(self.split, "train").count())
            .cast("bigint")
            .alias("training_rows"),
            "test_rows",
            lit(",".join(FEATURES)).alias("features"),
            "mae",
            "rmse",
            "r2",
            *(lit(value).alias(name) for name, value in asdict(self.settings).items()),
        )


def subset(split: DataFrame, name: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a chronological split."""
    return split.filter(col("subset") == name).drop("subset")


def training_split(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Materialize features and a chronological split for series with enough history to train."""
    return materialize(
        chronological_split(with_features(series, keys), keys), "training-split"
    )


def train_forecaster(
    split: DataFrame, settings: ForestSettings = ForestSettings()
) -> TrainedForecaster:
    """Fit one forest on the training rows of all series in a ``training_split``."""
    return TrainedForecaster(
        RevenueForest.fit(subset(split, "train"), settings), settings, split
    )


class ForecasterStore:
    """Persistent storage for a forecaster and its summary, which are replaced atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._snapshots = SnapshotStore(spark, root)

    def exists(self) -> bool:
        """Return whether a forecaster has been saved."""
        return self._snapshots.current() is not None

    def save(self, forecaster: TrainedForecaster, **artifacts: DataFrame) -> None:
        """Replace the saved forecaster, storing any additional ``artifacts`` with it."""
        with self._snapshots.publish() as snapshot:
            writes = [
                partial(
                    forecaster.forest.model.write().overwrite().save,
                    f"{snapshot.path}/forest",
                ),
                lambda: snapshot.write("summary", forecaster.summary()),
                *(partial(snapshot.write, name, df) for name, df in artifacts.items()),
            ]
            run_concurrently(snapshot.spark, writes)
            write_note(snapshot.spark, f"{snapshot.path}/_save_id", uuid.uuid4().hex)
        _get_snapshot_cache_slot(snapshot).append(forecaster.forest)

    def load(self) -> RevenueForest:
        """Load the saved forest. Each version is cached per application on save or first load."""
        snapshot = self._snapshots.current()
        if snapshot is None:
            raise InputError(f"No forecaster has been saved at {self._root}.")
        cache_slot = _get_snapshot_cache_slot(snapshot)
        if not cache_slot:
            cache_slot.append(
                RevenueForest(
                    RandomForestRegressionModel.load(f"{snapshot.path}/forest")
                )
            )
        return cache_slot[0]

    def read(self, artifact_name: str = "summary") -> DataFrame:
        """Read the summary or another artifact saved with the forest."""
        return self._snapshots.read(artifact_name)

    def retrain(
        self, series: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> RevenueForest:
        """Train on one series and save the model. On failure, the saved model is unchanged."""
        with temporary_table(chronological_split(with_features(series))) as split:
            forecaster = train_forecaster(split, settings)
            self.save(forecaster)
        return forecaster.forest

    def load_or_train(
        self, series: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> RevenueForest:
        """Load the saved forest, even if the data has changed, or train one if none exists."""
        return self.load() if self.exists() else self.retrain(series, settings)


@lru_cache(maxsize=4)
def _get_cache_slot(
    application: str, path: str, version: int, save_id: str | None
) -> list[RevenueForest]:
    """Return an application's mutable cache slot for a saved model version, initially empty."""
    return []


def _get_snapshot_cache_slot(snapshot: Snapshot) -> list[RevenueForest]:
    save_id = read_metadata(snapshot.spark, f"{snapshot.path}/_save_id")
    application = snapshot.spark.sparkContext.applicationId
    return _get_cache_slot(application, snapshot.path, snapshot.version, save_id)


def clear_forest_cache() -> None:
    """Clear the in-memory model cache so that the next ``load`` reads from storage."""
    _get_cache_slot.cache_clear()


def pooled_forecast(
    series: DataFrame,
    keys: Sequence[str],
    store: ForecasterStore,
    settings: ForestSettings = POOLED_SETTINGS,
    horizon: int = 7,
) -> DataFrame:
    """Train and save one forest on all series of 60 days or more, and forecast each of them.

    If no series qualifies, the forecast is empty and nothing is saved.
    """
    split = training_split(series, keys)
    if split.isEmpty():
        return roll_forward(recent_history(split, keys), linear_predictor({}), horizon)
    forecaster = train_forecaster(split, settings)
    store.save(forecaster)
    return forecaster.forest.forecast_each(split, keys, horizon)
