"""Strict string parsing. Invalid values become null instead of failing the job.

Spark's casts are too lenient (``1d``, ``NaN``, ``2025-10``), so input is validated by regex first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    get,
    lit,
    regexp_replace,
    to_timestamp_ntz,
    trim,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Missing-value markers that spreadsheets, databases and C libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "1.#IND",
    "1.#QNAN",
    "-NaN",
    "-nan",
    "-1.#IND",
    "-1.#QNAN",
)

TYPES_NARROW_TO_WIDE = (LongType(), DoubleType(), StringType())

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+{pattern} *+\z")


def null_if_missing(text: Column) -> Column:
    """Replace values in ``MISSING_TOKENS`` with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string with an optional sign and exponent as a finite double."""
    return when(_matches(text, _NUMBER), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint, returning null on overflow."""
    return when(_matches(text, _INTEGER), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse any whole number that fits in a bigint, such as ``17``, ``17.0`` or ``1.7e1``.

    The value is cast through a decimal because doubles lose precision for ids above 2^53. It is
    whole if truncation preserves all of its significant digits.
    """
    digits = _significant_digits(text)
    magnitude = F.abs(parse_number(text))
    truncated = text.try_cast("decimal(38,19)").try_cast("bigint")
    # The lambda also keeps a projection of many parsed columns out of whole-stage code generation,
    # which would emit a single method too large for the JVM to compile.
    exact_matches = F.filter(
        array(truncated), lambda x: _significant_digits(x) == digits
    )
    return (
        when(_matches(text, _INTEGER), text.try_cast("bigint"))
        .when(magnitude >= 1, get(exact_matches, 0))
        .when((magnitude == 0) & (digits == ""), lit(0))
    )


def _significant_digits(number: Column) -> Column:
    mantissa_digits = regexp_replace(number.cast("string"), "[eE].*|[^0-9]", "")
    return btrim(mantissa_digits, lit("0"))


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd``, optionally with a space or ``T`` and ``HH:mm:ss``, as timestamp_ntz.

    ``formats`` are fallback Spark datetime patterns, tried in order. Formats are never inferred,
    so the result doesn't depend on row order. Invalid dates become null.
    """
    is_iso = _matches(text, f"{_DATE}(?:[ T]{_TIME_OF_DAY})?")
    parsed = when(is_iso, text.try_cast("timestamp_ntz"))
    for pattern in formats:
        matches_format = try_to_timestamp(trim(text), lit(pattern)).isNotNull()
        parsed = parsed.when(matches_format, to_timestamp_ntz(trim(text), lit(pattern)))
    return parsed


def type_rank(text: Column) -> Column:
    """Return the first compatible type's index in ``TYPES_NARROW_TO_WIDE``; null if missing."""
    return (
        when(null_if_missing(text).isNull(), None)
        .when(parse_integer(text).isNotNull(), TYPES_NARROW_TO_WIDE.index(LongType()))
        .when(parse_number(text).isNotNull(), TYPES_NARROW_TO_WIDE.index(DoubleType()))
        .otherwise(TYPES_NARROW_TO_WIDE.index(StringType()))
    )


def parse_as(
    text: Column, data_type: DataType, date_formats: Sequence[str] = ()
) -> Column:
    """Parse a string column as the given Spark data type."""
    match data_type:
        case StringType():
            return text
        case LongType():
            return parse_whole_number(text)
        case DoubleType():
            return parse_number(text)
        case TimestampNTZType():
            return parse_timestamp(text, date_formats)
        case _:
            return text.try_cast(data_type)
