"""Streaming jobs over clean orders, one row per order id. Files may arrive in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import sum_money
from tallyhouse.operators.joins import semi_join, union_by_name
from tallyhouse.operators.kpis import (
    filter_completed_orders,
    with_month,
    with_monthly_ratios,
)
from tallyhouse.operators.products import (
    product_ranking_order,
    enrich_product_totals,
    product_totals,
)
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.snapshots import Snapshot
from tallyhouse.streaming.change_log import ChangeLog
from tallyhouse.streaming.first_copies import (
    is_new_key,
    batch_row_count,
    with_running_key_counts,
)
from tallyhouse.streaming.job import SnapshotJob


class MonthlyKpisJob(SnapshotJob):
    """Maintains the monthly KPI table, with exact distinct customer counts.

    A customer is counted only in the first batch in which they appear for a given month. This
    makes every aggregate additive, so the cost of a batch is proportional to its own size.
    """

    table = "monthly_kpis"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sales_df = with_month(filter_completed_orders(stream_df)).select(
            "month", "customer_id", "revenue", "quantity"
        )
        return with_running_key_counts(sales_df, ["month", "customer_id"])

    def update(
        self, batch_df: DataFrame, previous: Snapshot | None, snapshot: Snapshot
    ) -> None:
        customer_totals_df = batch_df.groupBy("month", "customer_id").agg(
            sum_money().alias("revenue"),
            F.sum("quantity").alias("units"),
            batch_row_count().alias("orders"),
            is_new_key().cast("bigint").alias("customers"),
        )
        partial_totals_df = customer_totals_df.withColumn("month", month_label("month"))
        if previous:
            partial_totals_df = union_by_name(
                partial_totals_df, previous.read(self.table)
            )
        totals_df = partial_totals_df.groupBy("month").agg(
            sum_money().alias("revenue"),
            *(F.sum(name).alias(name) for name in ("units", "orders", "customers")),
        )
        snapshot.write(self.table, with_monthly_ratios(totals_df))


class TopProductsJob(SnapshotJob):
    """Publishes the top N products by revenue. All totals are kept, so any product can move up.

    Each batch stores only the totals it updated and ranks them against the previous top N. All
    products are reranked only if refunds drop a top product below the previous cutoff.
    """

    table = "top_products"

    def __init__(
        self, spark: SparkSession, root: str, products: DataFrame, limit: int = 10
    ) -> None:
        super().__init__(spark, root)
        self.products = products
        self.limit = limit
        self.totals = ChangeLog(spark, f"{root}/totals", "product_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return product_totals(stream_df)

    def update(
        self, batch_df: DataFrame, previous: Snapshot | None, snapshot: Snapshot
    ) -> None:
        updated_df = self.totals.record(snapshot.version, batch_df)
        if not previous:
            self._publish(enrich_product_totals(updated_df, self.products), snapshot)
            return
        previous_top_df = previous.read(self.table)
        cutoff_row = previous_top_df.filter(col("place") == self.limit).first()
        eligible_df = (
            updated_df.filter(_ranks_at_or_above(cutoff_row))
            if cutoff_row
            else updated_df
        )
        candidates_df = union_by_name(
            previous_top_df.drop("place").join(updated_df, "product_id", "anti"),
            enrich_product_totals(
                eligible_df, semi_join(self.products, eligible_df, "product_id")
            ),
        )
        if self._publish(candidates_df, snapshot).count() < self.limit and cutoff_row:
            all_totals_df = self.totals.latest(
                self.totals.versions(snapshot.version, updated_df)
            )
            self._publish(enrich_product_totals(all_totals_df, self.products), snapshot)

    def _publish(self, totals_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        top_df = top_per_group(totals_df, [], product_ranking_order(), self.limit)
        return snapshot.write(self.table, top_df.select("place", *totals_df.columns))


def _ranks_at_or_above(cutoff_row: Row) -> Column:
    """Return a predicate for product totals that rank at least as high as ``cutoff_row``."""
    revenue = col("revenue")
    tiebreaker = col("product_id") <= cutoff_row.product_id
    return (revenue > cutoff_row.revenue) | (
        (revenue == cutoff_row.revenue) & tiebreaker
    )
