"""Load reseller CSV files, either storing or quarantining every line."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tallyhouse.functions.money import sum_money
from tallyhouse.operators.cleaning import (
    coerce_orders,
    order_rejection_reason,
    filter_valid_orders,
)
from tallyhouse.operators.csv_lines import parse_csv_lines
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import ORDERS
from tallyhouse.scratch import temporary_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

# Maps each summary count column to the quarantine reason it counts.
_QUARANTINE_REASONS = {
    "malformed": "malformed",
    "duplicates": "duplicate",
    "invalid": "invalid",
}


def load_reseller_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the orders table with the valid lines and the quarantine table with the rest.

    ``lines`` has ``file_id``, ``line_no`` and ``line_text``, as returned by ``read_csv_lines``. A
    line is quarantined under the first reason that applies: ``malformed``, ``duplicate`` (same
    order ID as an earlier well-formed line in any file) or ``invalid``. Bad lines never fail the
    job.

    Returns:
        One summary row per file, computed from the written data: line counts by outcome, plus the
        date range and revenue of its stored orders.
    """
    with temporary_table(
        coerce_orders(parse_csv_lines(lines, ORDERS, ["line_text"]))
    ) as parsed:
        classified = _with_quarantine_reason(parsed)
        reason = col("reason")
        orders = classified.filter(reason.isNull()).select(
            *ORDERS.names, "file_id", "line_no"
        )
        rejected = classified.filter(reason.isNotNull())
        invalid_ids = classified.filter(reason == "invalid").select("order_id").dropna()
        quarantined = rejected.select("file_id", "line_no", "line_text", "reason")
        write_tasks = [
            partial(warehouse.orders.replace, filter_valid_orders(orders)),
            partial(warehouse.quarantine.replace, quarantined),
            partial(warehouse.rejected_ids.replace, invalid_ids),
        ]
        run_concurrently(warehouse.spark, write_tasks)
    return _summarize_file_loads(lines.select("file_id").distinct(), warehouse)


def _with_quarantine_reason(parsed: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` column, which is null for accepted lines.

    Each order's first line is found by aggregation and joined back on ``line_no``, so a heavily
    duplicated order does not skew the join.
    """
    first_lines = parsed.groupBy("order_id").agg(F.min("line_no").alias("line_no"))
    flagged = parsed.join(
        first_lines.select("line_no", lit(True).alias("is_first")), "line_no", "left"
    )
    reason = (
        when(col("malformed"), "malformed")
        .when(isnotnull("order_id") & isnull("is_first"), "duplicate")
        .when(order_rejection_reason(parsed).isNotNull(), "invalid")
    )
    return flagged.withColumn("reason", reason)


def _summarize_file_loads(file_ids: DataFrame, warehouse: Warehouse) -> DataFrame:
    combined = union_by_name(
        file_ids, warehouse.orders.read(), warehouse.quarantine.read()
    )
    return combined.groupBy("file_id").agg(
        count("line_no").alias("lines_read"),
        *(
            count_if(col("reason") == reason).alias(name)
            for name, reason in _QUARANTINE_REASONS.items()
        ),
        count("order_id").alias("stored"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        sum_money().alias("revenue"),
    )
