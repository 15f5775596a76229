"""Data quality reports on a raw order export: what cleaning drops, fixes and restates, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.dates import day_of, hour_of, month_label
from tallyhouse.functions.money import round2, sum_money
from tallyhouse.operators.cleaning import (
    ESSENTIAL_COLUMNS,
    ORDER_ATTRIBUTE_COLUMNS,
    clean_orders,
    coerce_double_column,
    order_rejection_reason,
    coerce_timestamp_column,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.kpis import with_month

_VALIDATED_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
)


def rejected_orders(export: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning rejects, each with the first applicable ``reason``.

    First occurrences are joined back on the line number because it is unique. Joining on order id
    would send every duplicate of a frequently resent order to one task.
    """
    first_lines = (
        export.groupBy("order_id")
        .agg(F.min("line_no").alias("line_no"))
        .select("line_no", lit(True).alias("is_first"))
    )
    is_duplicate = isnotnull("order_id") & isnull("is_first")
    reason = when(is_duplicate, "duplicate").otherwise(order_rejection_reason(export))
    return (
        export.join(first_lines, "line_no", "left")
        .select("line_no", *_VALIDATED_COLUMNS, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def quality_by_day(export: DataFrame, alert_one_in: int = 10) -> DataFrame:
    """Count duplicate, invalid and kept rows, and defaulted discounts, per arrival day.

    ``alert`` is true when the invalid rate exceeds ``1 / alert_one_in``.
    """
    flagged = export.select(
        "order_id",
        "line_no",
        day_of("received_at").alias("received_date"),
        order_rejection_reason(export).isNull().alias("valid"),
        coerce_double_column(export, "discount_pct").isNull().alias("defaulted"),
    )
    received_counts = flagged.groupBy("received_date").agg(
        count("*").alias("rows_received"), count("order_id").alias("identified")
    )
    deduplicated_counts = (
        flagged.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(*(min_by(name, "line_no").alias(name) for name in flagged.columns[2:]))
        .groupBy("received_date")
        .agg(
            count("*").alias("first_copies"),
            count_if("valid").alias("kept"),
            count_if(col("valid") & col("defaulted")).alias("defaulted_discounts"),
        )
    )
    counts = union_by_name(received_counts, deduplicated_counts)
    duplicate_count = col("identified") - col("first_copies")
    invalid_count = col("rows_received") - duplicate_count - col("kept")
    return (
        counts.groupBy("received_date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]))
        .select(
            "received_date",
            "rows_received",
            duplicate_count.alias("duplicates"),
            invalid_count.alias("invalid"),
            "kept",
            "defaulted_discounts",
            (invalid_count * alert_one_in > col("rows_received")).alias("alert"),
        )
    )


def feed_health(export: DataFrame, grace_days: int = 1) -> DataFrame:
    """Return total, invalid and late row counts and the maximum delay in days per arrival hour.

    Also supports streaming DataFrames.
    """
    delay = date_diff(
        day_of("received_at"), day_of(coerce_timestamp_column(export, "order_date"))
    )
    return export.groupBy(hour_of("received_at").alias("hour_start")).agg(
        count("*").alias("rows_received"),
        count(order_rejection_reason(export)).alias("invalid"),
        count_if(delay > grace_days).alias("late"),
        F.max(delay).alias("max_delay_days"),
    )


def duplicate_conflicts(export: DataFrame) -> DataFrame:
    """Return the number of occurrences and distinct versions of each duplicated order id.

    An order is flagged as ``lost`` if its first occurrence is invalid but a later one is valid.
    """
    versions = (
        export.filter(isnotnull("order_id"))
        .groupBy("order_id", *ORDER_ATTRIBUTE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .withColumn("valid", order_rejection_reason(export).isNull())
    )
    first_valid_line = F.min(when(col("valid"), col("first_line")))
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.sum(when(col("valid"), col("copies")).otherwise(0)).alias("valid_copies"),
            count("*").alias("versions"),
            F.min("first_line").alias("first_line_no"),
            F.max("last_line").alias("last_line_no"),
            is_true(first_valid_line > F.min("first_line")).alias("lost"),
        )
        .filter(col("copies") > 1)
    )


def revenue_restatement(export: DataFrame) -> DataFrame:
    """Compare source-reported revenue with recomputed revenue for cleaned orders, per month."""
    claimed_revenue = col("claim")
    revenue = col("revenue")
    raw_orders = export.select(*ESSENTIAL_COLUMNS, round2(revenue).alias("claim"))
    return (
        with_month(clean_orders(raw_orders))
        .groupBy("month")
        .agg(
            count("*").alias("orders"),
            count_if(claimed_revenue.isNull()).alias("unclaimed"),
            count_if(claimed_revenue > revenue).alias("overstated"),
            count_if(claimed_revenue < revenue).alias("understated"),
            sum_money(claimed_revenue).alias("claimed_revenue"),
            sum_money(when(claimed_revenue.isNotNull(), revenue)).alias(
                "recomputed_revenue"
            ),
        )
        .withColumn("month", month_label("month"))
    )
