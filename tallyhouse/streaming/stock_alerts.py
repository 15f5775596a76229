"""Low-stock alerts from the raw order stream. Orders must arrive in ``line_no`` order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_sum

from tallyhouse.operators.cleaning import ESSENTIAL_COLUMNS
from tallyhouse.operators.inventory import surplus
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.kpis import filter_completed_orders
from tallyhouse.operators.running_totals import find_threshold_crossings
from tallyhouse.streaming.change_log import ChangeLog
from tallyhouse.streaming.first_copies import (
    with_running_order_counts,
    clean_order_batch,
)
from tallyhouse.streaming.job import StreamJob

# Sum units as decimals: with doubles, rounding of fractions such as 0.1 would make the sale that
# triggers an alert depend on batch boundaries. This type fits any stock level and preserves full
# double precision for values of 0.01 and above.
_UNITS_TYPE = "decimal(37,18)"
_STOCK_UPPER_BOUND = 2.0**63


class StockAlertsJob(StreamJob):
    """Emits one alert per item above its reorder point, on the sale that reaches that point.

    Each batch reads and writes state only for the items it sells, tracking the units ``left``
    above the reorder point. Only items with no surplus left are searched for a threshold crossing.
    Item state and alerts go to per-batch directories, which a replayed batch overwrites.
    """

    def __init__(self, spark: SparkSession, root: str, inventory: DataFrame) -> None:
        super().__init__(spark, root)
        self.inventory = inventory
        self.items = ChangeLog(spark, f"{root}/items", "product_id")
        self._alerts = f"{root}/alerts"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_running_order_counts(
            stream_df.select(*ESSENTIAL_COLUMNS, "received_at")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = ("product_id", "line_no", "order_id", "received_at", "quantity")
        units = (
            least("quantity", lit(_STOCK_UPPER_BOUND)).cast(_UNITS_TYPE).alias("units")
        )
        sales_df = self.stage(
            filter_completed_orders(clean_order_batch(batch_df)).select(*columns, units)
        )
        updated_df = self.items.record(batch_id, self._drawn_down(sales_df, batch_id))
        alerts_df = _alerts(sales_df, updated_df.filter(col("left") == 0))
        alerts_df.write.mode("overwrite").parquet(f"{self._alerts}/batch={batch_id}")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self._alerts).drop("batch")

    def _drawn_down(self, sales_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduct the batch's sales from the sold items that still have a surplus.

        ``target`` is the surplus before the batch, and ``left`` is the surplus after it.
        """
        monitored_df = semi_join(
            self.inventory.filter(surplus() > 0), sales_df, "product_id"
        )
        versions_df = self.items.versions(
            batch_id - 1, monitored_df.select("product_id", _surplus("left"))
        )
        previous_df = self.items.latest(semi_join(versions_df, sales_df, "product_id"))
        units_sold_df = sales_df.groupBy("product_id").agg(
            try_sum("units").alias("sold")
        )
        target = coalesce("left", _surplus())
        return (
            monitored_df.join(previous_df, "product_id", "left")
            .filter(target > 0)
            .join(units_sold_df, "product_id")
            .select(
                "product_id",
                "current_stock",
                "reorder_point",
                target.alias("target"),
                # ``try_sum`` returns null on overflow, which ``least`` ignores.
                (target - least("sold", target).cast(_UNITS_TYPE))
                .cast(_UNITS_TYPE)
                .alias("left"),
            )
        )


def _surplus(alias: str = "surplus") -> Column:
    return surplus().cast(_UNITS_TYPE).alias(alias)


def _alerts(sales_df: DataFrame, low_stock_df: DataFrame) -> DataFrame:
    crossings_df = find_threshold_crossings(
        sales_df, low_stock_df, "product_id", "line_no", "units"
    )
    sold_before = (_surplus() - col("missing")).cast(_UNITS_TYPE)
    units_above_cap = greatest(col("quantity") - _STOCK_UPPER_BOUND, lit(0.0))
    units_sold = (sold_before + col("units")).cast("double") + units_above_cap
    return (
        crossings_df.join(sales_df, ["product_id", "line_no"])
        .join(low_stock_df, "product_id")
        .select(
            "product_id",
            "line_no",
            "order_id",
            "received_at",
            units_sold.alias("units_sold"),
            (col("current_stock") - units_sold).alias("stock_left"),
        )
    )
