"""Streaming jobs that apply saved models to daily revenue. The models are never retrained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.anomalies import AnomalyModel, fit_daily_anomalies
from tallyhouse.models.forecaster import ForecasterStore
from tallyhouse.operators.series import to_daily_series, daily_series
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore
from tallyhouse.streaming.raw_orders import DailyRevenueJob


class AnomalyScoresJob(DailyRevenueJob):
    """Rescores all days after each batch, using an anomaly model fitted on ``history``.

    The model and its threshold are saved under ``root`` and reused on restart.
    """

    table = "scored_days"

    def __init__(self, spark: SparkSession, root: str, history: DataFrame) -> None:
        super().__init__(spark, root, history)
        model_store = SnapshotStore(spark, f"{root}/model")
        if current_snapshot := model_store.current():
            self.model = AnomalyModel.load(current_snapshot)
        else:
            self.model, _ = fit_daily_anomalies(daily_series(history))
            with model_store.publish() as snapshot:
                self.model.save(snapshot)

    def update(
        self, batch_df: DataFrame, previous: Snapshot | None, snapshot: Snapshot
    ) -> None:
        daily_df = self.update_days(batch_df, previous, snapshot)
        snapshot.write(self.table, self.model.flag(to_daily_series(daily_df)))


class ForecastJob(DailyRevenueJob):
    """Replaces the seven-day forecast after each batch.

    Uses the saved forecaster, or trains one on ``history`` if none exists.
    """

    table = "forecast"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        model_store: ForecasterStore,
    ) -> None:
        super().__init__(spark, root, history)
        self.forest = model_store.load_or_train(daily_series(history))

    def update(
        self, batch_df: DataFrame, previous: Snapshot | None, snapshot: Snapshot
    ) -> None:
        daily_df = self.update_days(batch_df, previous, snapshot)
        snapshot.write(self.table, self.forest.forecast(daily_df))
