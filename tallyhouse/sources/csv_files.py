"""Read and write CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, monotonically_increasing_id, struct
from pyspark.sql.types import DataType, StringType, StructType

from tallyhouse.errors import InputError
from tallyhouse.functions.columns import as_column
from tallyhouse.functions.csv_text import parse_record_values
from tallyhouse.functions.parsing import (
    TYPES_NARROW_TO_WIDE,
    null_if_missing,
    parse_as,
    type_rank,
)
from tallyhouse.sources.csv_records import read_records
from tallyhouse.sources.files import exists

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SUBSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Limit file size, because many other tools read a multiline CSV file in a single task.
_ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with ``rows`` as CSV files, each with a header."""
    timestamp_cols = [
        name for name, data_type in rows.dtypes if data_type == "timestamp_ntz"
    ]
    (
        rows.withColumns(
            {name: as_column(name).cast("string") for name in timestamp_cols}
        )
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, matching columns by name.

    Columns in ``schema`` are parsed as their declared types, with null for invalid values. Other
    columns are inferred as the narrowest of bigint, double and string that fits all their values.
    Missing-value tokens become null. Files are splittable regardless of line endings and quoted
    line breaks.

    Args:
        required: Columns that must be present in the header.
        position: Name of a sort key column to add, which orders the rows as in the source files.

    Raises:
        InputError: The path or a required column is missing, the files' headers differ, or a
            quote is never closed.
    """
    if not exists(spark, path):
        raise InputError(f"CSV input not found: {path}")
    records = read_records(spark, path)
    names = _resolve_column_names(records.headers)
    missing_cols = [name for name in required if name not in names]
    if missing_cols:
        raise InputError(f"{path} lacks the columns {', '.join(missing_cols)}")

    rows = records.rows.withColumn("values", parse_record_values(col("text")))
    raw_cols = {name: get("values", index) for index, name in enumerate(names)}
    types = {field.name: field.dataType for field in schema}
    types |= _infer_types(
        rows, {name: raw_cols[name] for name in names if name not in types}
    )
    columns = [
        _parse_column(text, types[name]).alias(name) for name, text in raw_cols.items()
    ]
    if position:
        columns.append(struct("file", "split", "line").alias(position))
    return rows.select(*columns)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines, for ``operators.csv_lines`` to parse by each file's header.

    ``file_id`` is the file path, and ``line_no`` is a sort key for the lines of that file.
    """
    text_df = spark.read.text(path)
    return text_df.select(
        _file_order(text_df).alias("line_no"),
        text_df.metadataColumn("_metadata")["file_path"].alias("file_id"),
        col("value").alias("line_text"),
    )


def _resolve_column_names(headers: dict[str, str]) -> list[str]:
    """Return the shared header's column names, suffixing empty or duplicate ones by index."""
    expected_names = None
    for file, header in headers.items():
        if "\r" in re.sub(r'(?<![^,])(?:"[^"]*")+', "", header):
            raise InputError(f"The lines of {file} must end in LF or CRLF.")
        names = next(csv.reader([header]))
        expected_names = expected_names or names
        if names != expected_names:
            raise InputError(
                f"The header of {file} differs from that of {next(iter(headers))}."
            )
    unique_names = {}
    for index, name in enumerate(expected_names or ()):
        name = name if name and name.lower() not in unique_names else f"{name}_c{index}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _infer_types(rows: DataFrame, raw_cols: dict[str, Column]) -> dict[str, DataType]:
    if not raw_cols:
        return {}
    ranks = rows.agg(*(F.max(type_rank(text)) for text in raw_cols.values())).first()
    return {
        name: StringType() if rank is None else TYPES_NARROW_TO_WIDE[rank]
        for name, rank in zip(raw_cols, ranks)
    }


def _parse_column(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return null_if_missing(text)
    return parse_as(text, data_type, [_SUBSECOND_FORMAT])


def _file_order(text_df: DataFrame) -> Column:
    """Build a (file, split, row) sort key. Tasks read a split sequentially, even on retry."""
    metadata = text_df.metadataColumn("_metadata")
    return struct(
        metadata["file_name"].alias("file"),
        metadata["file_block_start"].alias("split"),
        monotonically_increasing_id().alias("row"),
    )
