"""Streaming jobs over raw order rows. Files must arrive in ``line_no`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_of
from tallyhouse.jobs.incremental import store_first_copies
from tallyhouse.operators.cleaning import ESSENTIAL_COLUMNS
from tallyhouse.operators.export_quality import feed_health
from tallyhouse.operators.joins import union_by_name, anti_join
from tallyhouse.operators.series import merge_daily_totals, daily_totals
from tallyhouse.scratch import workspace
from tallyhouse.sources.snapshots import Snapshot
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.first_copies import (
    with_running_order_counts,
    clean_order_batch,
    deduplicate_order_batch,
)
from tallyhouse.streaming.job import SnapshotJob, StreamJob


class CleanOrdersJob(StreamJob):
    """Appends each clean order to the warehouse exactly once, even after loads by other jobs.

    Resent orders are first deduplicated using the streaming state, which narrows the range of ids
    to look up in the warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse) -> None:
        super().__init__(spark, root)
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_running_order_counts(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        store_first_copies(
            self.warehouse, self.stage(deduplicate_order_batch(batch_df))
        )

    def result(self) -> DataFrame:
        return self.warehouse.orders.read()


class DailyRevenueJob(SnapshotJob):
    """Maintains daily completed order counts and revenue; late orders count on their order date.

    If given, ``history`` seeds the totals, and incoming rows with the same order ids are ignored.
    It must contain the same orders on every restart.
    """

    table = "daily_revenue"

    def __init__(
        self, spark: SparkSession, root: str, history: DataFrame | None = None
    ) -> None:
        super().__init__(spark, root)
        self.history = history

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_running_order_counts(stream_df.select(*ESSENTIAL_COLUMNS))

    def update(
        self, batch_df: DataFrame, previous: Snapshot | None, snapshot: Snapshot
    ) -> None:
        self.update_days(batch_df, previous, snapshot)

    @workspace()
    def update_days(
        self, batch_df: DataFrame, previous: Snapshot | None, snapshot: Snapshot
    ) -> DataFrame:
        """Merge the batch into the daily totals, write them to ``snapshot`` and return them."""
        orders_df = clean_order_batch(batch_df).select(
            "order_id", "order_date", "status", "revenue"
        )
        if self.history is not None:
            orders_df = anti_join(self.stage(orders_df), self.history, "order_id")
        partial_totals = [daily_totals(orders_df)]
        if previous:
            partial_totals.append(previous.read(DailyRevenueJob.table))
        elif self.history is not None:
            partial_totals.append(daily_totals(self.history))
        daily_df = merge_daily_totals(union_by_name(*partial_totals))
        return snapshot.write(
            DailyRevenueJob.table, daily_df.repartition(month_of("date"))
        )


class FeedHealthJob(SnapshotJob):
    """Counts invalid and late rows per arrival hour. Its input files may arrive in any order."""

    table = "feed_health"
    output_mode = "complete"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed_health(stream_df)

    def update(
        self, batch_df: DataFrame, previous: Snapshot | None, snapshot: Snapshot
    ) -> None:
        snapshot.write(self.table, batch_df.repartition(month_of("hour_start")))
