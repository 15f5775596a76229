"""Compaction of the small files that incremental loads leave in monthly partitions."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    count,
    count_if,
    lit,
    map_keys,
    pmod,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tallyhouse.errors import OrderIntegrityError
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import sum_money
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.kpis import with_month
from tallyhouse.sources.warehouse import OrdersTable

SMALL_FILE_BYTES = 32 * 2**20

# Target this multiple of the small-file threshold, so new files stay above it if they shrink.
_HEADROOM_FACTOR = 4

# Number of order id hash buckets used for comparison. Each bucket has its own checksum.
_CHECKSUM_BUCKETS = 256


class _PartitionStats(NamedTuple):
    small_files: int
    total_bytes: int


def compact_orders(
    table: OrdersTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact each monthly partition with two or more small files so that at most one remains.

    Staged data is validated against the original on every column before commit. Other partitions
    are untouched. An interrupted run loses no data, and a rerun completes the job.

    Returns:
        One row per month with orders: small-file counts before and after, a ``rewritten`` flag,
        post-compaction totals, and ``changed_orders``.

    Raises:
        OrderIntegrityError: The staged data differs from the original. The old files are kept.
    """
    before = _collect_partition_stats(table.files(), small_file_bytes)
    months = [month for month, stats in before.items() if stats.small_files >= 2]
    changed_count = 0
    if months:
        staged = _stage(
            table, {month: before[month] for month in months}, small_file_bytes
        )
        if changed_count := count_changed_orders(table.in_months(months), staged):
            raise OrderIntegrityError(
                f"Compacting {table.path} would change {changed_count} orders."
            )
        table.commit_staged(months)
    after = _collect_partition_stats(table.files(), small_file_bytes)

    counts = {
        "month": pa.array(list(before), pa.date32()),
        "small_files_before": pa.array(
            [before[m].small_files for m in before], pa.int64()
        ),
        "small_files_after": pa.array(
            [after[m].small_files for m in before], pa.int64()
        ),
    }
    totals = (
        with_month(table.read())
        .groupBy("month")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            sum_money().alias("revenue"),
        )
    )
    return totals.join(table.spark.createDataFrame(pa.table(counts)), "month").select(
        month_label("month").alias("month"),
        "small_files_before",
        "small_files_after",
        (col("small_files_before") >= 2).alias("rewritten"),
        *totals.columns[1:],
        lit(changed_count).cast("bigint").alias("changed_orders"),
    )


def count_changed_orders(old: DataFrame, new: DataFrame) -> int:
    """Count the order ids that were removed, added, duplicated or modified in any column.

    Each bucket's checksum consists of its row count and the sums of two 64-bit hashes over all
    columns. Only buckets with mismatched checksums are shuffled and compared row by row.
    """
    signed_dfs = (
        df.select(struct("*").alias("order"), lit(sign).alias("sign"))
        for df, sign in ((old, -1), (new, 1))
    )
    signed = union_by_name(*signed_dfs).withColumn(
        "bucket", pmod(xxhash64("order.order_id"), _CHECKSUM_BUCKETS)
    )
    buckets = _find_mismatched_buckets(signed)
    if not buckets:
        return 0
    candidates = signed.filter(col("bucket").isin(buckets))
    count_deltas = candidates.groupBy("order").agg(F.sum("sign").alias("balance"))
    return (
        count_deltas.filter(col("balance") != 0)
        .select("order.order_id")
        .distinct()
        .count()
    )


def _find_mismatched_buckets(signed: DataFrame) -> list[int]:
    values = _hash_input(col("order"), signed.schema["order"].dataType)
    hashes = {f"hash_{seed}": xxhash64(lit(seed), *values) for seed in (1, 2)}
    # Split each hash into signed 32-bit halves so the sums don't overflow a bigint.
    halves = [
        shiftright(shiftleft(name, bits), 32) for name in hashes for bits in (0, 32)
    ]
    buckets = signed.withColumns(hashes).groupBy("sign", "bucket")
    checksums = buckets.agg(count("*"), *map(F.sum, halves)).collect()
    old, new = ({row[1:] for row in checksums if row.sign == sign} for sign in (-1, 1))
    return sorted({bucket for bucket, *_ in old ^ new})


def _hash_input(value: Column, data_type: DataType) -> list[Column]:
    """Expand a value into hash inputs, adding the null flags and lengths Spark's hashes ignore."""
    if isinstance(data_type, StructType):
        parts = [
            p
            for field in data_type
            for p in _hash_input(value[field.name], field.dataType)
        ]
    elif isinstance(data_type, ArrayType):
        items = transform(
            value, lambda item: struct(*_hash_input(item, data_type.elementType))
        )
        parts = [size(value), items]
    elif isinstance(data_type, MapType):
        keys = array_sort(map_keys(value))
        items = transform(keys, lambda key: value[key])
        parts = _hash_input(keys, ArrayType(data_type.keyType))
        parts += _hash_input(items, ArrayType(data_type.valueType))
    else:
        parts = [value]
    return [value.isNull(), *parts]


def _collect_partition_stats(
    files: DataFrame, small_file_bytes: int
) -> dict[date, _PartitionStats]:
    is_small = col("bytes") < small_file_bytes
    monthly_stats = (
        files.dropna().groupBy("month").agg(count_if(is_small), F.sum("bytes"))
    )
    return {month: _PartitionStats(*stats) for month, *stats in monthly_stats.collect()}


def _stage(
    table: OrdersTable,
    stats_by_month: dict[date, _PartitionStats],
    small_file_bytes: int,
) -> DataFrame:
    """Stage compacted partitions, retrying with fewer files while any has multiple small files."""

    def estimate_file_count(stats: _PartitionStats) -> int:
        return max(1, stats.total_bytes // (_HEADROOM_FACTOR * small_file_bytes))

    file_counts = {
        month: estimate_file_count(stats) for month, stats in stats_by_month.items()
    }
    while True:
        orders, files = table.stage_compacted(file_counts)
        reduced_counts = {
            month: min(file_counts[month] - 1, estimate_file_count(stats))
            for month, stats in _collect_partition_stats(
                files, small_file_bytes
            ).items()
            if stats.small_files >= 2
        }
        if not reduced_counts:
            return orders
        file_counts |= reduced_counts
