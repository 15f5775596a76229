"""Type coercion, deduplication and validation of raw orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import is_true, with_expensive_columns
from tallyhouse.functions.money import round2
from tallyhouse.functions.parsing import finite_or_null, parse_number, parse_timestamp
from tallyhouse.operators.ranking import keep_first, keep_last

# An order's business attributes, excluding notes and derived values supplied by the source.
ORDER_ATTRIBUTE_COLUMNS = (
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "status",
    "unit_price",
    "discount_pct",
)

# Columns required for cleaning and sales metrics. Deduplication shuffles whole rows, so a job that
# needs only these columns should select them first.
ESSENTIAL_COLUMNS = ("line_no", "order_id", *ORDER_ATTRIBUTE_COLUMNS)


def coerce_double_column(df: DataFrame, col_name: str) -> Column:
    """Convert a string or numeric column to a finite double; invalid values become null."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return parse_number(col(col_name))
    return finite_or_null(col(col_name).cast("double"))


def coerce_timestamp_column(
    df: DataFrame, col_name: str, formats: Sequence[str] = ()
) -> Column:
    """Convert a string, date or timestamp column to a timestamp; invalid values become null."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return parse_timestamp(col(col_name), formats)
    return col(col_name).cast("timestamp_ntz")


def coerce_orders(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse date, quantity, price and discount. Invalid values become null, or 0 for discounts."""
    parsed_columns = {
        "order_date": coerce_timestamp_column(raw_df, "order_date", date_formats),
        "quantity": coerce_double_column(raw_df, "quantity"),
        "unit_price": coerce_double_column(raw_df, "unit_price"),
        "discount_pct": coalesce(
            coerce_double_column(raw_df, "discount_pct"), lit(0.0)
        ),
    }
    return with_expensive_columns(raw_df, parsed_columns)


def coerce_customers(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the signup date. Invalid dates become null and the row is kept."""
    return raw_df.withColumn(
        "signup_date", coerce_timestamp_column(raw_df, "signup_date", date_formats)
    )


def order_rejection_reason(orders: DataFrame) -> Column:
    """Return the first validation rule that a raw or coerced order fails, or null if valid."""
    return (
        when(isnull("order_id"), "missing_order_id")
        .when(isnull("customer_id"), "missing_customer_id")
        .when(isnull("product_id"), "missing_product_id")
        .when(coerce_timestamp_column(orders, "order_date").isNull(), "bad_order_date")
        .when(~is_true(coerce_double_column(orders, "quantity") > 0), "bad_quantity")
        .when(
            ~is_true(coerce_double_column(orders, "unit_price") > 0), "bad_unit_price"
        )
    )


def order_revenue() -> Column:
    """Compute revenue net of discount, rounded to cents. ``discount_pct`` is a fraction."""
    return round2(col("quantity") * col("unit_price") * (1 - col("discount_pct")))


def filter_valid_orders(coerced_df: DataFrame) -> DataFrame:
    """Keep valid orders and replace the source's revenue with a recomputed value."""
    return coerced_df.filter(order_rejection_reason(coerced_df).isNull()).withColumn(
        "revenue", order_revenue()
    )


def invalid_order_ids(coerced_df: DataFrame) -> DataFrame:
    """Return the few IDs that ``filter_valid_orders`` rejects, rebalanced into few partitions."""
    invalid_df = coerced_df.filter(order_rejection_reason(coerced_df).isNotNull())
    return invalid_df.select("order_id").dropna().hint("rebalance")


def clean_orders(
    raw_df: DataFrame, position: str = "line_no", date_formats: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate orders, keeping the first row by ``position``, then validate them.

    An order whose first row is invalid is therefore dropped even if a later duplicate is valid.
    Status and foreign keys aren't checked, and other columns pass through.
    """
    deduplicated_df = keep_first(raw_df, "order_id", position)
    return filter_valid_orders(coerce_orders(deduplicated_df, date_formats))


def latest_valid_orders(
    raw_df: DataFrame, position: str = "line_no", date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid row per order, for feeds where later rows correct earlier ones."""
    return keep_last(
        filter_valid_orders(coerce_orders(raw_df, date_formats)), "order_id", position
    )
