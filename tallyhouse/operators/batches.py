"""Split a large table into consecutive batches to load a backlog incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.sketches import approx_range_boundaries


def split_into_batches(
    df: DataFrame, position: str, num_batches: int
) -> list[DataFrame]:
    """Split into at most ``num_batches`` similarly sized ranges of non-null column ``position``."""
    if num_batches < 2:
        return [df]
    batches, remaining_df = [], df
    for boundary in approx_range_boundaries(df, position, num_batches):
        batches.append(remaining_df.filter(col(position) <= boundary))
        remaining_df = df.filter(col(position) > boundary)
    return [*batches, remaining_df]
