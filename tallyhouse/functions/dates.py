"""Date truncation and filtering helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    hour,
    lit,
    make_dt_interval,
    substring,
    trunc,
)

from tallyhouse.functions.columns import ColumnOrName, any_of, as_column


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports sentinel dates before the year 1000."""
    return lit(day.isoformat()).cast("date")


def day_of(moment: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(moment).cast("date")


def month_of(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month, a cheaper grouping key than a string."""
    return trunc(day_of(moment), "month")


def hour_of(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a DST gap.
    """
    midnight = day_of(moment).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(as_column(moment)))


def month_label(month: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(month).cast("string"), 1, 7)


def in_months(moment: ColumnOrName, months: Iterable[date]) -> Column:
    """Check whether a timestamp is in ``months``, using ranges for Parquet predicate pushdown."""
    moment = as_column(moment)
    return any_of(
        [
            (moment >= start.cast("timestamp_ntz"))
            & (moment < add_months(start, 1).cast("timestamp_ntz"))
            for start in map(date_literal, months)
        ]
    )
