"""Split CSV files into records in parallel, with a task count that scales with file size.

An unquoted LF or CRLF ends a record. A task that starts mid-file can't know whether it starts
inside quotes, so a first pass computes each split's final quote state for both cases. The actual
state is then propagated through the file using one summary row per split. Only lines of multiline
records are shuffled for reassembly; all other lines stay in their input partitions.
"""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_prepend,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.errors import InputError
from tallyhouse.functions.csv_text import (
    has_closed_quotes,
    ends_in_quotes,
    is_well_formed,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import cached, materialize

# Sentinel for a record left open by an earlier split, whose first line is not yet known.
_CONTINUED_RECORD = -1


class CsvRecords(NamedTuple):
    """Each file's first record in ``headers``, and the ``text`` of all data records in ``rows``.

    Sorting by ``file``, ``split`` and ``line`` restores file order. Blank lines are skipped.
    """

    headers: dict[str, str]
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read the CSV records of a file or folder. The records don't depend on split boundaries.

    Raises:
        InputError: A file has a quote that is never closed.
    """
    lines = _read_numbered_lines(spark, path)
    with cached(_scan_split_quotes(lines)) as splits:
        summaries = sorted(splits.drop("marks").collect())
        open_ids = _propagate_open_records(summaries)
        first_lines = {
            split.file: split.first for split in reversed(summaries) if split.first
        }
        headers = {
            file: row.text.removesuffix("\r") for file, row in first_lines.items()
        }
        header_lines = _create_split_table(
            spark, line=[row.line for row in first_lines.values()]
        )
        if any(split.has_opening for split in summaries):
            open_df = _create_split_table(
                spark, first_line=[*open_ids], carried=[*open_ids.values()]
            )
            lines, assembled_df = _assemble_records(
                lines, _find_multiline_members(splits, open_df)
            )
            headers |= _validate_and_extract_headers(assembled_df, header_lines)
    rows = lines.join(header_lines, "line", "anti").withColumn(
        "text", _strip_trailing_cr()
    )
    return CsvRecords(dict(sorted(headers.items())), rows.filter(col("text") != ""))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, keeping any trailing CR. ``line`` is unique and consecutive per split."""
    text_df = spark.read.text(path, lineSep="\n")
    metadata = text_df.metadataColumn("_metadata")
    jdf = text_df.select(
        metadata["file_path"].alias("file"),
        metadata["file_block_start"].alias("split"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )._jdf
    # Spark would replan the splits on each pass, based on the cores available at the time. Going
    # through the JVM RDD pins the splits, and therefore the line numbers, without copying data.
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _strip_trailing_cr() -> Column:
    """Return ``text`` without the trailing CR of a CRLF line ending."""
    text = col("text")
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _scan_split_quotes(lines: DataFrame) -> DataFrame:
    """Compute each split's quote state transitions (``marks``) and any record it leaves open."""
    text = col("text")
    mark = struct(
        "line",
        ends_in_quotes(text, starts_in_quotes=False).alias("opens"),
        ends_in_quotes(text, starts_in_quotes=True).alias("stays_open"),
        is_well_formed(_strip_trailing_cr()).alias("looks_whole"),
    )

    def update_open_record(record_id: Column, mark: Column) -> Column:
        if_outside = when(mark.opens, mark.line)
        if_inside = when(mark.stays_open, record_id)
        return when(record_id.isNull(), if_outside).otherwise(if_inside)

    def find_open_record(initial_record_id: int | None) -> Column:
        return aggregate(
            "marks", lit(initial_record_id).cast("bigint"), update_open_record
        )

    return (
        lines.groupBy("file", "split")
        .agg(
            F.min("line").alias("first_line"),
            F.max("line").alias("last_line"),
            F.min(when(~text.isin("", "\r"), struct("line", "text"))).alias("first"),
            sort_array(collect_list(when(text.contains('"'), mark))).alias("marks"),
        )
        .withColumns(
            {
                "from_outside": find_open_record(None),
                "from_inside": find_open_record(_CONTINUED_RECORD),
                "has_opening": array_contains("marks.opens", True),
            }
        )
    )


def _propagate_open_records(summaries: list[Row]) -> dict[int, int]:
    """Map the first line of each split that starts inside quotes to its record's first line."""
    open_ids = {}
    for file, splits in groupby(summaries, lambda split: split.file):
        open_id = None
        for split in splits:
            if open_id is None:
                open_id = split.from_outside
            else:
                open_ids[split.first_line] = open_id
                open_id = (
                    open_id
                    if split.from_inside == _CONTINUED_RECORD
                    else split.from_inside
                )
        if open_id is not None:
            raise _unclosed_quote_error(file)
    return open_ids


def _create_split_table(spark: SparkSession, **columns: list[int]) -> DataFrame:
    """Create a lookup table of bigint columns, broadcast unless broadcasting is disabled.

    It has at most one row per split, so it is much smaller than the scan's own split metadata.
    """
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    df = spark.createDataFrame(table)
    broadcast_enabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    return broadcast(df) if broadcast_enabled else df


def _find_multiline_members(splits: DataFrame, open_records: DataFrame) -> DataFrame:
    """Return ``line``, ``record`` and ``looks_whole`` for every line of a multiline record."""
    starts_in_quotes = col("carried").isNotNull()
    initial = struct(
        (col("first_line") - 1).alias("line"),
        starts_in_quotes.alias("opens"),
        starts_in_quotes.alias("stays_open"),
        lit(None).cast("boolean").alias("looks_whole"),
    )
    transitions = (
        splits.join(open_records, "first_line", "left")
        .filter(col("has_opening") | starts_in_quotes)
        .select(
            "first_line",
            "last_line",
            "carried",
            inline(array_prepend("marks", initial)),
        )
    )

    # Each transition sets, toggles or preserves the quote state. The state after a transition is
    # therefore the last value set, inverted once for each toggle since then.
    window = Window.partitionBy("first_line").orderBy("line")
    line = col("line")
    opens = col("opens")
    stays_open = col("stays_open")
    toggle_parity = count_if(opens & ~stays_open).over(window) % 2 == 1
    base_state = last(when(opens == stays_open, opens != col("flipped")), True).over(
        window
    )
    starts_record = col("inside") & ~lag("inside", default=True).over(window)
    record_id = coalesce(last(when(col("begins"), line), True).over(window), "carried")
    next_transition = coalesce(
        lead(struct("line", "looks_whole")).over(window),
        struct(col("last_line").alias("line"), lit(True).alias("looks_whole")),
    )
    line_ranges = (
        transitions.withColumn("flipped", toggle_parity)
        .withColumn("inside", base_state != col("flipped"))
        .withColumn("begins", starts_record)
        .withColumns({"record": record_id, "following": next_transition})
    )

    start = when(col("begins"), line).otherwise(line + 1)
    end = col("following.line")
    line_is_well_formed = (
        when(col("member") == line, col("looks_whole"))
        .when(col("member") == end, col("following.looks_whole"))
        .otherwise(True)
    )
    members = (
        line_ranges.filter(col("inside") & (start <= end))
        .withColumn("member", explode(sequence(start, end)))
        .select(
            col("member").alias("line"),
            "record",
            line_is_well_formed.alias("looks_whole"),
        )
    )
    return materialize(members, "csv-spanning-lines")


def _assemble_records(
    lines: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all records, and separately the subset that is multiline or malformed.

    Most fragments of a multiline record can be detected from their quoting alone, so the lookup
    joined to every line only needs the few fragments that are well-formed on their own.
    """
    ambiguous_df = members.filter("looks_whole").select(
        "line", lit(True).alias("disguised")
    )
    flagged_df = lookup(lines, ambiguous_df, "line", spread_by="line")
    is_standalone = col("disguised").isNull() & is_well_formed(_strip_trailing_cr())
    fragments = sort_array(collect_list(struct("split", "line", "text")))
    assembled_df = (
        flagged_df.filter(~is_standalone)
        .join(members, "line", "left")
        .groupBy("file", coalesce("record", "line").alias("line"))
        .agg(
            F.min("split").alias("split"),
            array_join(fragments["text"], "\n").alias("text"),
        )
    )
    assembled_df = materialize(assembled_df, "csv-joined-records")
    return (
        flagged_df.filter(is_standalone).drop("disguised").unionByName(assembled_df),
        assembled_df,
    )


def _validate_and_extract_headers(
    records: DataFrame, header_lines: DataFrame
) -> dict[str, str]:
    """Check the reassembled records for unclosed quotes and return any headers among them.

    An unclosed quote merges records up to the next quoted field, where it seems to close mid-field.
    """
    is_unclosed = col("text").contains("\n") & ~has_closed_quotes(_strip_trailing_cr())
    file_summaries = (
        records.join(header_lines.withColumn("is_header", lit(True)), "line", "left")
        .groupBy("file")
        .agg(bool_or(is_unclosed), F.max(when(col("is_header"), _strip_trailing_cr())))
        .collect()
    )
    for file, has_unclosed_quote, _ in file_summaries:
        if has_unclosed_quote:
            raise _unclosed_quote_error(file)
    return {file: header for file, _, header in file_summaries if header is not None}


def _unclosed_quote_error(file: str) -> InputError:
    return InputError(f"{file} has a quote that is never closed.")
