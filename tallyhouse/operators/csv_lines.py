"""Parse CSV files stored as one row per line, where each file has its own header.

Spark's CSV reader applies one header to all files and parses malformed quoting on a best-effort
basis. Here, columns are mapped by each file's own header and a malformed line doesn't affect other
lines. The input has the columns ``file_id``, ``line_no`` and ``line_text``; a file's header is the
line with the lowest ``line_no``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.csv_text import split_fields, unescaped
from tallyhouse.functions.parsing import (
    TYPES_NARROW_TO_WIDE,
    null_if_missing,
    parse_as,
    type_rank,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, plus ``names`` and ``width`` (null if malformed)."""
    headers = (
        lines.groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line"),
            min_by("line_text", "line_no").alias("text"),
        )
        .withColumn("names", transform(split_fields(col("text")), unescaped))
        .select("file_id", "header_line", "names", array_size("names").alias("width"))
    )
    return materialize(headers, "csv-headers")


def _parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split the non-empty lines after each header into ``fields`` and flag ``malformed`` ones."""
    return (
        lookup(lines, headers, "file_id", spread_by="line_no", how="inner")
        .filter((col("line_no") > col("header_line")) & (col("line_text") != ""))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("malformed", ~is_true(array_size("fields") <= col("width")))
    )


def parse_csv_lines(
    lines: DataFrame, schema: StructType, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-empty data line into a row of ``schema``, plus ``line_no`` and ``file_id``.

    A line is flagged ``malformed``, with all values null, if it or its header has invalid quoting
    or it has more fields than the header. Otherwise, absent columns, missing-value tokens and
    values of the wrong type become null. Columns not in the schema are ignored.
    ``passthrough_cols`` lists the columns of ``lines`` to include in the output.
    """
    field_indices = [
        array_position("names", name).cast("int") - 1 for name in schema.names
    ]
    headers = (
        _parse_headers(lines).withColumn("slots", array(*field_indices)).drop("names")
    )
    raw_df = _parse_data_lines(lines, headers).select(
        "line_no",
        "file_id",
        "malformed",
        *passthrough_cols,
        *(
            when(~col("malformed"), get("fields", col("slots")[index])).alias(
                f"_{index}"
            )
            for index in range(len(schema))
        ),
    )
    parsed_columns = []
    for index, field in enumerate(schema):
        text = col(f"_{index}")
        if isinstance(field.dataType, StringType):
            text = null_if_missing(unescaped(text))
        parsed_columns.append(parse_as(text, field.dataType).alias(field.name))
    return raw_df.select(
        "line_no", "file_id", *parsed_columns, "malformed", *passthrough_cols
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the row count, missing count and narrowest compatible type per file and column.

    Inference uses all values, without sampling. Empty and date columns are inferred as ``string``.
    """
    headers = _parse_headers(lines)
    columns = headers.select(
        "file_id", posexplode("names").alias("slot", "column_name")
    )

    padding = array_repeat(lit(""), col("width") - array_size("fields"))
    padded_fields = when(~col("malformed"), concat("fields", padding))
    cells = _parse_data_lines(lines, headers.drop("names")).select(
        "file_id", posexplode(padded_fields).alias("slot", "text")
    )
    column_stats = (
        cells.withColumn("type_rank", type_rank(col("text")))
        .groupBy("file_id", "slot")
        .agg(
            count("*").alias("data_rows"),
            count_if(isnull("type_rank")).alias("missing"),
            F.max("type_rank").alias("widest"),
        )
    )
    type_names = [data_type.simpleString() for data_type in TYPES_NARROW_TO_WIDE]
    widest_type = get(lit(type_names), col("widest"))
    return columns.join(column_stats, ["file_id", "slot"], "left").select(
        "file_id",
        (col("slot") + 1).alias("column_no"),
        "column_name",
        zeroifnull("data_rows").alias("data_rows"),
        zeroifnull("missing").alias("missing"),
        coalesce(widest_type, lit("string")).alias("inferred_type"),
    )
