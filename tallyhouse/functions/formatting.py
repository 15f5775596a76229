"""Locale-independent number formatting with half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, concat, format_number, lit

from tallyhouse.functions.columns import ColumnOrName, as_column


def _format_number(value: ColumnOrName, pattern: str) -> Column:
    return call_function("format_number", as_column(value), lit(pattern))


def format_count(value: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,000``."""
    return format_number(value, 0)


def money_text(value: ColumnOrName, decimals: int = 0) -> Column:
    """Format an amount as currency, e.g. ``$1,234,568`` or ``$-152.30``."""
    return concat(lit("$"), format_number(value, decimals))


def ratio_text(value: ColumnOrName) -> Column:
    """Format a ratio to two decimal places, e.g. ``-0.07``."""
    return _format_number(value, "0.00")


def growth_text(percent: ColumnOrName) -> Column:
    """As ``+4.2%``, or ``not available`` for null."""
    formatted = concat(_format_number(percent, "+0.0;-0.0"), lit("%"))
    return coalesce(formatted, lit("not available"))
