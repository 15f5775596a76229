"""Select the first, last or top N rows of each group.

Each operator reduces groups map-side, so a hot key with a large share of the rows sends only a
few of them through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, min_by, struct

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.joins import split_by_keys
from tallyhouse.scratch import materialize


def keep_first(
    df: DataFrame,
    key: str,
    order_col: str,
    *tiebreakers: str,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_col`` (nulls last).

    Null keys form a single group. If set, ``count_as`` names an extra column holding each key's
    original row count. The ``tiebreakers`` columns resolve ties in ``order_col`` and are dropped
    from the result.
    """
    sort_key = struct(isnull(order_col), order_col, *tiebreakers)
    row = struct(*map(as_column, df.drop(*tiebreakers).columns))
    count_cols = [count("*").alias(count_as)] if count_as else []
    first_rows = df.groupBy(key).agg(min_by(row, sort_key).alias("_row"), *count_cols)
    return first_rows.select("_row.*", *first_rows.columns[2:])


def keep_first_materialized(
    df: DataFrame,
    key: str,
    order_col: str,
    *tiebreakers: str,
    count_as: str | None = None,
) -> DataFrame:
    """Apply ``keep_first``, evaluating ``df`` once and backing the result with scratch tables.

    Only the keys are shuffled to find duplicates, so rows with a unique key can skip the
    shuffle.
    """
    materialized = materialize(df, "all-copies")
    key_counts = materialized.groupBy(key).agg(count("*").alias("_rows"))
    candidates, unique_rows = split_by_keys(
        materialized, key_counts.filter(col("_rows") > 1), key
    )
    first_rows = keep_first(candidates, key, order_col, *tiebreakers, count_as=count_as)
    count_cols = [lit(1).cast("bigint").alias(count_as)] if count_as else []
    return (
        unique_rows.drop(*tiebreakers)
        .select("*", *count_cols)
        .union(materialize(first_rows, "first-copies"))
    )


def keep_last(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_col``; nulls rank lowest."""
    last_rows = df.groupBy(key).agg(
        max_by(struct("*"), struct(order_col)).alias("_row")
    )
    return last_rows.select("_row.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, numbered from 1 in ``place``.

    Spark applies the row number filter both before and after the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
