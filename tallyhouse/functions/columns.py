"""Helpers for referencing and combining columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return the value as a Column, quoting names so dots (e.g. in CSV headers) stay literal."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree to avoid deeply nested expressions."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expression only once per row.

    The optimizer inlines a projected expression into every filter that references it. Wrapping
    the expressions in a generator that emits exactly one row per input row prevents this.
    """
    temp_names = {name: f"_computed_{name}" for name in columns}
    values = struct(
        *(column.alias(temp_names[name]) for name, column in columns.items())
    )
    return (
        df.select("*", inline(array(values)))
        .withColumns(
            {name: as_column(temp_name) for name, temp_name in temp_names.items()}
        )
        .drop(*temp_names.values())
    )
