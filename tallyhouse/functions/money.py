"""Arithmetic on monetary amounts stored as doubles with cent precision."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, rint, try_divide, zeroifnull

from tallyhouse.functions.columns import ColumnOrName, as_column

# A power of two, so splitting an amount into a multiple and a remainder adds no rounding error.
_SPLIT_UNIT = float(2**13)


def round2(value: ColumnOrName) -> Column:
    """Round half to even at two decimal places using floating-point arithmetic.

    ``round`` and ``bround`` use the double's decimal representation instead, and differ by a
    cent for values such as 1.015.
    """
    return rint(as_column(value) * 100) / 100


def sum_money(
    amount: ColumnOrName = "revenue", over: WindowSpec | None = None
) -> Column:
    """Sum amounts exactly to the cent, returning 0 if there are no values.

    Each amount is split into a multiple of 8,192 and a remainder in cents. Remainders are summed
    as integers, which can't overflow below 2e13 rows. Multiples are summed as doubles, which is
    exact up to 7e19 and never raises beyond that. The total is thus independent of partitioning.
    """

    def sum_or_zero(values: Column) -> Column:
        return zeroifnull(F.sum(values).over(over) if over else F.sum(values))

    amount = as_column(amount)
    multiple = rint(amount / _SPLIT_UNIT) * _SPLIT_UNIT
    remainder_cents = nanvl(rint((amount - multiple) * 100), lit(0.0)).cast("bigint")
    return (sum_or_zero(multiple) * 100 + sum_or_zero(remainder_cents)) / 100


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change to two decimal places, or null if ``previous`` is null or 0."""
    return round2((try_divide(current, previous) - 1) * 100)
