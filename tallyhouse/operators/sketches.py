"""Mergeable, bounded-size sketches for distinct counts, quantiles and frequent items.

Sketches are merged in two stages. With a single stage, the reducer for a group would fetch a
sketch from every map task, and a 100 TB scan has close to a million map tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    percentile_approx,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import TimestampNTZType

from tallyhouse.functions.money import sum_money

_MERGE_BUCKETS = 256

# 2^16 registers give a standard error of 0.4% in at most 64 KB.
DEFAULT_HLL_PRECISION = 16

# This size keeps the rank error within 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# A frequent-items sketch has an error of at most 3.5 / (items tracked) of the row count. Tracking
# this many items per reportable item keeps the error below 7% of the threshold.
_TRACKED_ITEMS_FACTOR = 50

# Quantiles computed per range partition in each merge bucket. This limits the boundary error to
# about 3% of a partition.
_VALUES_PER_PART = 32


def _group_by_merge_bucket(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Column],
    distinct: Mapping[str, Column],
    amounts: Sequence[str] = (),
    log_registers: int = DEFAULT_HLL_PRECISION,
    ranked: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact counts and sums, plus HyperLogLog and KLL sketches, per group.

    Args:
        counts: Count aggregates, keyed by output name.
        distinct: Bigint expressions for distinct-count sketches, keyed by output name.
            Nulls are ignored.
        amounts: Monetary columns to sum.
        ranked: Double expressions for quantile sketches, keyed by output name.
    """
    ranked, kll_k = ranked or {}, _QUANTILE_SKETCH_SIZE
    totals = [sum_money(name).alias(name) for name in amounts]
    partial = _group_by_merge_bucket(df, keys).agg(
        *(count.alias(name) for name, count in counts.items()),
        *totals,
        *(
            hll_sketch_agg(expr, log_registers).alias(name)
            for name, expr in distinct.items()
        ),
        *(
            kll_sketch_agg_double(expr, kll_k).alias(name)
            for name, expr in ranked.items()
        ),
    )
    return partial.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts),
        *totals,
        *(hll_union_agg(name).alias(name) for name in distinct),
        *(kll_merge_agg_double(name, kll_k).alias(name) for name in ranked),
    )


def approx_range_boundaries(
    df: DataFrame, column: str, num_ranges: int
) -> list[Column]:
    """Return ascending boundaries that split ``column`` into ``num_ranges`` similar-sized ranges.

    Each boundary is the upper bound of a range; the last range has none. The column must hold
    non-null numbers, dates or timestamps. Ties yield fewer boundaries, and empty input yields none.
    """
    steps = num_ranges * _VALUES_PER_PART
    quantiles = percentile_approx(
        column, [step / steps for step in range(1, steps + 1)]
    )
    buckets = _group_by_merge_bucket(df, []).agg(
        quantiles.alias("values"), F.count("*").alias("weight")
    )
    points = sorted(
        buckets.select(explode("values").alias("value"), "weight").collect()
    )
    if not points:
        return []
    ranks = list(accumulate(point.weight for point in points))
    indices = (
        bisect_left(ranks, ranks[-1] * i / num_ranges) for i in range(1, num_ranges)
    )
    boundaries = sorted({points[index].value for index in indices})
    if df.schema[column].dataType == TimestampNTZType():
        # A datetime literal would use the system time zone, which may differ from the session's.
        return [
            lit(boundary.isoformat()).cast(TimestampNTZType())
            for boundary in boundaries
        ]
    return [lit(boundary) for boundary in boundaries]


def frequent_values(
    df: DataFrame, column: str, min_share: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Find values of ``column`` estimated to occur in at least ``min_share`` of a group's rows.

    Returns at most ``1 / min_share`` rows per group with the keys, ``column``, ``estimate`` (the
    value's estimated row count) and ``total`` (the group's exact row count). Runs in one pass and
    shuffles only sketches.
    """
    top_k = math.ceil(1 / min_share)
    max_tracked = lit(top_k * _TRACKED_ITEMS_FACTOR)
    partial = _group_by_merge_bucket(df, keys).agg(
        F.count("*").alias("total"),
        call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant to avoid a global aggregate: approx_top_k_combine fails on empty tasks.
    merged = partial.groupBy(*keys, lit(True).alias("_all")).agg(
        F.sum("total").alias("total"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    estimates = merged.select(
        *keys, inline(top_items).alias(column, "estimate"), "total"
    )
    return estimates.filter(col("estimate") >= col("total") * min_share)
