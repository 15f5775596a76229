"""Deterministic fixed-size sampling and controlled noise injection.

Rows are sampled by a hash of ``key``, which must be unique, so a sample depends only on the seed
and the keys. Each task keeps its top ``n`` rows and one task merges them, so ``n`` should be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallyhouse.functions.draws import SeededRandom
from tallyhouse.operators.ranking import top_per_group


def sample_exact(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """Sample ``n`` rows without replacement (all if fewer), numbered from 1 in ``draw_no``."""
    sampled = top_per_group(df, [], [SeededRandom(seed, *key).bits("sample"), *key], n)
    return sampled.withColumnRenamed("place", "draw_no")


def inject_duplicates(
    df: DataFrame, n: int, seed: int, key: Sequence[str]
) -> DataFrame:
    """Return all rows with ``copy_no`` 1, plus ``n`` sampled duplicates with ``copy_no`` 2."""
    duplicates = sample_exact(df, n, seed, key).drop("draw_no")
    return df.withColumn("copy_no", lit(1)).unionByName(
        duplicates.withColumn("copy_no", lit(2))
    )


def inject_nulls(
    df: DataFrame, column: str, n: int, seed: int, key: Sequence[str]
) -> DataFrame:
    """Set ``column`` to null on ``n`` sampled rows and flag them as ``blanked``.

    If the column doesn't exist, it is added as a string column.
    """
    if column not in df.columns:
        df = df.withColumn(column, lit(None).cast("string"))
    sampled = sample_exact(df.select(*key), n, seed, key).select(
        *key, lit(True).alias("blanked")
    )
    return (
        df.join(sampled, list(key), "left")
        .withColumn(column, when(isnull("blanked"), col(column)))
        .select(*df.columns, isnotnull("blanked").alias("blanked"))
    )


def inject_order_noise(
    orders: DataFrame, duplicates: int = 80, blanks: int = 60, seed: int = 42
) -> DataFrame:
    """Build test data from ``orders`` by injecting duplicates, then null ``region_hint`` values."""
    with_duplicates = inject_duplicates(orders, duplicates, seed, ["order_id"])
    return inject_nulls(
        with_duplicates, "region_hint", blanks, seed + 1, ["order_id", "copy_no"]
    )
