"""Corpus table schemas, readers and helpers for joining annotations back to wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, translate

from tallyhouse.operators.joins import measure_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

MAX_BROADCAST_BYTES = 32 * 2**20

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which has at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping null ids."""
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def is_held_out(num_folds: int) -> Column:
    """Return true for one in ``num_folds`` documents, by the CRC-32 of ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0


def join_annotations(
    rows: DataFrame, annotations_df: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join wide rows to the much narrower ``annotations_df`` by id.

    Measuring the annotations takes an extra scan, so they should be cheap to read twice. They are
    broadcast up to ``MAX_BROADCAST_BYTES`` to avoid shuffling the text, and shuffle-joined above it.
    """
    can_broadcast = measure_bytes(annotations_df) <= MAX_BROADCAST_BYTES
    return rows.join(
        broadcast(annotations_df) if can_broadcast else annotations_df, on, how
    )
