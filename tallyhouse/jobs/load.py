"""Full load job: clean the raw CSV files, write the export and warehouse, retrain the forecaster."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from tallyhouse.functions.money import sum_money
from tallyhouse.jobs.raw_files import (
    FILE_ORDER,
    build_load_test_files,
    has_raw_orders,
    read_raw_files,
)
from tallyhouse.models.forecaster import ForecasterStore, ForestSettings
from tallyhouse.operators.cleaning import (
    coerce_customers,
    coerce_orders,
    invalid_order_ids,
    filter_valid_orders,
)
from tallyhouse.operators.joins import combine_single_rows, union_by_name
from tallyhouse.operators.ranking import keep_first_materialized
from tallyhouse.operators.series import daily_series
from tallyhouse.schemas import Shop
from tallyhouse.scratch import materialize_as_literals, temporary_table, workspace
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadSource:
    """Location and parsing options for the raw input.

    Attributes:
        raw_folder: Directory containing the four CSV inputs.
        date_formats: Spark datetime patterns to accept in addition to ISO dates.
    """

    raw_folder: str
    date_formats: Sequence[str] = ()


@workspace()
def load_warehouse(source: LoadSource, warehouse: Warehouse) -> DataFrame:
    """Clean the raw files, export the clean orders as CSV and overwrite the four tables.

    Orders are deduplicated by keeping the row with the lowest ``line_no``, falling back to file
    order when it is tied, null or absent. Nothing is written unless all inputs can be read in full.

    Returns:
        One summary row per table, computed from the stored data: rows read and stored, distinct
        ID count, date range and total order revenue.
    """
    raw = read_raw_files(warehouse.spark, source.raw_folder)
    customers = coerce_customers(raw.customers, source.date_formats)

    # Materialized so the orders CSV is parsed only once for the export, the tables and the count.
    deduplicated_orders = _deduplicate_raw_orders(raw.orders, source.date_formats)
    orders = filter_valid_orders(deduplicated_orders.drop("_copies"))
    write_tasks = [
        partial(warehouse.orders.replace, orders),
        partial(write_csv, orders, warehouse.clean_export),
        partial(warehouse.customers.replace, customers),
        partial(warehouse.products.replace, raw.products),
        partial(warehouse.inventory.replace, raw.inventory),
        partial(warehouse.rejected_ids.replace, invalid_order_ids(deduplicated_orders)),
    ]
    count_tasks = [
        lambda: deduplicated_orders.agg(zeroifnull(F.sum("_copies"))).first()[0],
        raw.customers.count,
        raw.products.count,
        raw.inventory.count,
    ]
    rows_read = run_concurrently(warehouse.spark, write_tasks + count_tasks)[
        len(write_tasks) :
    ]
    return _build_load_summary(warehouse.read(), dict(zip(Shop._fields, rows_read)))


def _deduplicate_raw_orders(
    raw_orders: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    coerced = coerce_orders(raw_orders, date_formats)
    order_by = (
        ("line_no", FILE_ORDER) if "line_no" in coerced.columns else (FILE_ORDER,)
    )
    return keep_first_materialized(
        coerced, "order_id", *order_by, count_as="_copies"
    ).drop(FILE_ORDER)


def _build_load_summary(tables: Shop, rows_read: Mapping[str, int]) -> DataFrame:
    def summarize(table_name: str, id_column: str, *extra_aggs: Column) -> DataFrame:
        return getattr(tables, table_name).agg(
            lit(table_name).alias("table_name"),
            lit(rows_read[table_name]).cast("bigint").alias("rows_read"),
            count("*").alias("rows_stored"),
            count_distinct(id_column).alias("distinct_ids"),
            *extra_aggs,
        )

    def date_range_aggs(column: str) -> tuple[Column, Column]:
        return F.min(column).alias("first_date"), F.max(column).alias("last_date")

    return union_by_name(
        summarize(
            "orders",
            "order_id",
            *date_range_aggs("order_date"),
            sum_money().alias("revenue"),
        ),
        summarize("customers", "customer_id", *date_range_aggs("signup_date")),
        summarize("products", "product_id"),
        summarize("inventory", "product_id"),
    )


def load_and_train(
    source: LoadSource,
    warehouse: Warehouse,
    store: ForecasterStore,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Reload the warehouse, then retrain the forecaster on the newly loaded orders.

    If the raw folder has no orders, it is first seeded with synthetic data so that a fresh
    installation has something to display.

    Returns:
        A single row with the stored order count, the length and revenue of the daily series, and
        the saved model's row counts and holdout metrics.

    Raises:
        ShortHistoryError: The orders span fewer than 60 days. They are still loaded, and any
            existing model is left unchanged.
    """
    if not has_raw_orders(warehouse.spark, source.raw_folder):
        build_load_test_files(warehouse.spark, source.raw_folder)
    load_warehouse(source, warehouse)

    orders = warehouse.orders.read()
    with temporary_table(daily_series(orders)) as series:
        store.retrain(series, settings)
        series_stats = series.agg(
            count("*").alias("series_days"), sum_money().alias("series_revenue")
        )
        return combine_single_rows(
            orders.agg(count("*").alias("orders_stored")),
            materialize_as_literals(series_stats),
            store.read().select("training_rows", "test_rows", "mae", "rmse", "r2"),
        )
