"""Isolation forest anomaly detection on Spark, with one model per table or per series.

Scoring adds two columns. ``anomaly_score`` is the row's raw score minus the threshold (the
``contamination`` quantile of the training scores), and ``anomaly`` is true where that is negative.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pandas_udf,
    percentile,
    sequence,
    struct,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.draws import SeededRandom
from tallyhouse.models import isolation_trees
from tallyhouse.models.isolation_trees import Trees, grow_trees, score, fit_and_score_1d
from tallyhouse.operators.kpis import filter_completed_orders
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.series import MIN_ANOMALY_DAYS, to_daily_series
from tallyhouse.scratch import cached, materialize
from tallyhouse.sources.snapshots import Snapshot

# Pickle the tree module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

ORDER_FEATURES = ("quantity", "unit_price", "discount_pct", "revenue")

# At this expected size, a half-full bucket is over eleven standard deviations below the mean.
_MIN_SAMPLE_BUCKET_SIZE = 512

# The trees in a group are fitted together, in a single call within one task.
_TREES_PER_GROUP = 25
_TREE_SCHEMA = (
    "tree bigint, feature array<bigint>, split array<double>, path_length array<double>"
)

# Scoring costs far more per row than scanning, so inputs with few splits are repartitioned first.
_ROWS_PER_SCAN_SPLIT = 2_000_000
_MIN_ROWS_TO_REPARTITION = 20_000


@dataclass(frozen=True)
class IsolationSettings:
    """Isolation forest hyperparameters, including the fraction of training rows to flag."""

    trees: int = 200
    sample_size: int = 256
    contamination: float = 0.03
    min_rows: int = MIN_ANOMALY_DAYS
    seed: int = 42


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted forest and its threshold. With too few rows, both are None and nothing is flagged.

    Model size depends only on the settings: about 1 MB by default.
    """

    features: Sequence[str]
    trees: Trees | None = None
    threshold: float | None = None

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly`` and ``anomaly_score`` to a DataFrame with the model's feature columns."""
        if self.trees is None:
            return _with_anomaly_flag(df, lit(None).cast("double"))
        return _with_anomaly_flag(
            df, _raw_score(self.trees, self.features) - self.threshold
        )

    def save(self, snapshot: Snapshot) -> None:
        """Save the model as a one-row table."""
        tree_arrays = self.trees._asdict() if self.trees else {}
        row = {
            "features": pa.array([list(self.features)]),
            "threshold": pa.array([self.threshold], pa.float64()),
            **{name: pa.array([list(array)]) for name, array in tree_arrays.items()},
        }
        snapshot.write(
            "isolation_forest", snapshot.spark.createDataFrame(pa.table(row))
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> AnomalyModel:
        """Load a model written by ``save``."""
        row = snapshot.read("isolation_forest").first()
        if row["threshold"] is None:
            return cls(row["features"])
        trees = Trees(*(np.array(row[name]) for name in Trees._fields))
        return cls(row["features"], trees, row["threshold"])


def fit_and_flag(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    settings: IsolationSettings = IsolationSettings(),
) -> tuple[AnomalyModel, DataFrame]:
    """Fit one forest on ``df``, whose unique key is ``key``, and flag anomalies in the same rows.

    The features must not be null. ``df`` is scanned three times: to count, sample and score.
    """
    row_count = df.count()
    if row_count < settings.min_rows:
        model = AnomalyModel(features)
        return model, model.flag(df)

    trees = _fit_forest(
        sample_rows_per_tree(df, features, key, row_count, settings), settings.seed
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_ROWS_TO_REPARTITION < row_count < parallelism * _ROWS_PER_SCAN_SPLIT:
        df = df.repartition(parallelism, key)
    scored = materialize(
        df.withColumn("_score", _raw_score(trees, features)), "anomaly-scores"
    )
    histogram = scored.groupBy("_score").count()
    threshold = histogram.agg(
        percentile("_score", settings.contamination, col("count"))
    )
    model = AnomalyModel(features, trees, threshold.first()[0])
    return model, _with_anomaly_flag(scored, col("_score") - model.threshold).drop(
        "_score"
    )


def sample_rows_per_tree(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    row_count: int,
    settings: IsolationSettings,
) -> DataFrame:
    """Sample uniformly without replacement for each ``tree``, in one pass and a small shuffle.

    Rows are hashed into buckets of about twice the sample size. Each tree draws ``sample_size``
    random rows from one bucket. If there are fewer buckets than trees, the rows are rehashed in
    additional rounds.
    """
    num_buckets = max(
        1, row_count // max(2 * settings.sample_size, _MIN_SAMPLE_BUCKET_SIZE)
    )
    trees_per_round = min(num_buckets, settings.trees)
    num_rounds = math.ceil(settings.trees / trees_per_round)
    rng = SeededRandom(settings.seed, key, "deal")
    candidates = (
        df.withColumn("deal", explode(sequence(lit(0), lit(num_rounds - 1))))
        .withColumn("hand", rng.integer("hand", 0, num_buckets - 1))
        .withColumn("tree", col("deal") * trees_per_round + col("hand"))
        .where((col("hand") < trees_per_round) & (col("tree") < settings.trees))
        .select("tree", rng.bits("rank").alias("rank"), *features)
    )
    return top_per_group(candidates, ["tree"], ["rank"], settings.sample_size).select(
        "tree", *(col(name).cast("double") for name in features)
    )


def _fit_forest(samples: DataFrame, seed: int) -> Trees:
    def fit_tree_group(table: pa.Table) -> pa.Table:
        tree_ids = np.unique(table["tree"]).tolist()
        points = np.column_stack(
            table.sort_by("tree").drop_columns(["tree", "grove"]).columns
        )
        trees = grow_trees(
            points, len(tree_ids), np.random.default_rng([seed, tree_ids[0]])
        )
        return pa.table([tree_ids, *map(list, trees)], ["tree", *trees._fields])

    groups = samples.withColumn("grove", floor(col("tree") / _TREES_PER_GROUP)).groupBy(
        "grove"
    )
    fitted_trees = (
        groups.applyInArrow(fit_tree_group, _TREE_SCHEMA).toArrow().sort_by("tree")
    )
    return Trees(*(np.stack(fitted_trees[name].to_numpy()) for name in Trees._fields))


def _raw_score(trees: Trees, features: Sequence[str]) -> Column:
    @pandas_udf(DoubleType())
    def isolation_score(points: pd.DataFrame) -> pd.Series:
        return pd.Series(score(trees, points.to_numpy(float)))

    return isolation_score(struct(*features))


def _with_anomaly_flag(df: DataFrame, anomaly_score: Column) -> DataFrame:
    return df.withColumn("anomaly_score", anomaly_score).select(
        *df.columns, is_true(col("anomaly_score") < 0).alias("anomaly"), "anomaly_score"
    )


def fit_daily_anomalies(
    series: DataFrame, settings: IsolationSettings = IsolationSettings()
) -> tuple[AnomalyModel, DataFrame]:
    """Run ``fit_and_flag`` on one daily revenue series, flagging both high and low outliers."""
    with cached(series):
        return fit_and_flag(series, ["revenue"], "date", settings)


def detect_anomalies(
    series: DataFrame, settings: IsolationSettings = IsolationSettings()
) -> DataFrame:
    """Return each day of a single series with its anomaly flag and score."""
    return fit_daily_anomalies(series, settings)[1]


def detect_order_anomalies(
    orders: DataFrame, settings: IsolationSettings = IsolationSettings()
) -> DataFrame:
    """Score and flag each completed order on quantity, price, discount and revenue jointly."""
    completed_orders = filter_completed_orders(orders).select(
        "order_id", *ORDER_FEATURES
    )
    return fit_and_flag(completed_orders, ORDER_FEATURES, "order_id", settings)[1]


def detect_series_anomalies(
    totals: DataFrame,
    keys: Sequence[str],
    settings: IsolationSettings = IsolationSettings(),
) -> DataFrame:
    """Score and flag each day of each series in ``daily_totals``, fitting one forest per series.

    A task holds one series in memory at a time, so its size is bounded by the date range.
    """
    # Unpack to primitives so executors don't need to import this module for the settings class.
    num_trees, sample_size, contamination, min_rows, seed = astuple(settings)

    def score_series(table: pa.Table) -> pa.Table:
        if len(table) < min_rows:
            return table.append_column("_score", pa.nulls(len(table), pa.float64()))
        rng = np.random.default_rng(seed)
        scores = fit_and_score_1d(
            table["revenue"].to_numpy(), num_trees, sample_size, rng
        )
        return table.append_column(
            "_score", pa.array(scores - np.quantile(scores, contamination))
        )

    # Set the partition count explicitly, or AQE would coalesce these small partitions by byte size.
    spark = totals.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    series = to_daily_series(totals.repartition(num_partitions, *keys), keys)
    schema = StructType([*series.schema, StructField("_score", DoubleType())])
    scored = series.groupBy(*keys).applyInArrow(score_series, schema)
    return _with_anomaly_flag(scored, col("_score")).drop("_score")
