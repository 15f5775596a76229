"""Find where a running sum reaches a target, without sorting all of a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, shiftright, try_sum, when


def find_threshold_crossings(
    df: DataFrame,
    targets: DataFrame,
    key: str,
    position_col: str,
    amount_col: str,
    block_bits: int = 16,
) -> DataFrame:
    """Find the row where each key's running sum of ``amount_col`` first reaches its target.

    Amounts are summed hierarchically: over blocks of ``2 ** block_bits`` positions, over blocks of
    those blocks, and so on. The search starts at the coarsest level and descends only into the
    block that reaches the target, so no window partition or join group exceeds one block's entries.

    Args:
        df: Rows with ``key``, a unique bigint ``position_col`` and a positive ``amount_col``. It
            is read several times, so materialize it first.
        targets: One row per ``key``, with a positive ``target``.

    Returns:
        ``key``, ``position_col`` and ``missing``, the target minus the running sum before that
        row. Keys that never reach their target are omitted.
    """
    min_position, max_position = df.agg(
        F.min(position_col), F.max(position_col)
    ).first()
    min_position, span = (
        (0, 0) if min_position is None else (min_position, max_position - min_position)
    )

    offset = col(position_col) - min_position
    amount_type = df.schema[amount_col].dataType
    crossings = targets.select(
        key, lit(0).alias("_block"), col("target").alias("missing")
    )
    for shift in reversed(range(0, max(span.bit_length(), 1), block_bits)):
        blocks = df.select(key, shiftright(offset, shift).alias("_block"), amount_col)
        if shift:
            blocks = blocks.groupBy(key, "_block").agg(
                try_sum(amount_col).alias(amount_col)
            )
        # A sum that overflows is null. ``least`` skips nulls, so it counts as the full remainder.
        capped_amount = least(amount_col, "missing")
        preceding = Window.partitionBy(key, "_parent").orderBy("_block")
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        prior_sum = when(
            count("*").over(preceding) > 0, try_sum(capped_amount).over(preceding)
        )
        remaining = col("missing") - prior_sum.otherwise(0).try_cast(amount_type)
        crossings = (
            blocks.withColumn("_parent", shiftright("_block", block_bits))
            .join(
                crossings.select(key, col("_block").alias("_parent"), "missing"),
                [key, "_parent"],
            )
            .withColumns(
                {"_counted": capped_amount, "missing": remaining.try_cast(amount_type)}
            )
            .filter((col("missing") > 0) & (col("missing") <= col("_counted")))
        )
    return crossings.select(
        key, (col("_block") + min_position).alias(position_col), "missing"
    )
