"""Deduplicate a stream by detecting the first occurrence of each key across all batches.

``dropDuplicates`` is unsuitable: it keeps an arbitrary row within a batch, and it shuffles every
row of a hot key to one task. Instead, the state holds a running row count per key, and a key is
new when that count equals its row count in the current batch. This doesn't depend on timestamps,
and hot keys are partially aggregated before every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, isnull, min_by, struct

from tallyhouse.operators.cleaning import coerce_orders, filter_valid_orders
from tallyhouse.operators.joins import union_by_name

_RUNNING_COUNT_COLUMN = "_rows_so_far"


def with_running_key_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a running-count row for each key in a batch. Requires the update output mode."""
    return union_by_name(
        stream, stream.groupBy(*keys).agg(count("*").alias(_RUNNING_COUNT_COLUMN))
    )


def batch_row_count() -> Column:
    """Count a key's rows in the current batch, excluding the running-count row.

    Use as a per-key aggregate on a batch from ``with_running_key_counts``.
    """
    return count_if(isnull(_RUNNING_COUNT_COLUMN))


def is_new_key() -> Column:
    """Check whether a key appears for the first time in the current batch.

    Use as a per-key aggregate on a batch from ``with_running_key_counts``.
    """
    return F.max(_RUNNING_COUNT_COLUMN) == batch_row_count()


def with_running_order_counts(raw_orders: DataFrame) -> DataFrame:
    """Drop rows with a null order id and add a running-count row for each id."""
    return with_running_key_counts(
        raw_orders.filter(isnotnull("order_id")), ["order_id"]
    )


def deduplicate_order_batch(batch_df: DataFrame) -> DataFrame:
    """Return the first row for each previously unseen order id, with its types coerced.

    ``batch_df`` must come from ``with_running_order_counts``.
    """
    # Running-count rows sort after data rows.
    sort_key = struct(_RUNNING_COUNT_COLUMN, isnull("line_no"), "line_no")
    per_order = batch_df.groupBy("order_id").agg(
        min_by(struct("*"), sort_key).alias("first"), is_new_key().alias("is_new")
    )
    return coerce_orders(
        per_order.filter("is_new").select("first.*").drop(_RUNNING_COUNT_COLUMN)
    )


def clean_order_batch(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a batch and return its valid orders with their revenue."""
    return filter_valid_orders(deduplicate_order_batch(batch_df))
