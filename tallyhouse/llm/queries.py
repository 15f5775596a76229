"""Predefined corpus queries. Each takes ``(spark, folder)`` and processes a full table.

The folder contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    explode_outer,
    sort_array,
    when,
)

from tallyhouse.llm import warc
from tallyhouse.llm.collision_search import nearest_by_cosine
from tallyhouse.llm.exact_search import quantize, top_inner_products
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.licenses import LICENSE_TEMPLATES, TEXT_KEY, scan_licenses
from tallyhouse.llm.minhash import SimilaritySettings
from tallyhouse.llm.mixing import MixRecipe, plan_mix
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.pieces import encode_and_verify, load_piece_model
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.tables import is_held_out, read_corpus_table
from tallyhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tallyhouse.scratch import new_scratch_path

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3

# Phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def _cyclic_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


MIX_RECIPE = MixRecipe(_cyclic_weights, volume=1.5, max_repeats=2)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner products for every 100th id, quantizing vectors in steps of 1/1024."""
    vectors = quantize(read_corpus_table(spark, folder, "embeddings"), scale=1024)
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th id by collision counting."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_by_cosine(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` to every page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, folder, "pages"), build_rule_table(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return sampled word counts per document at 150% volume, cycling source weights 3, 1, 2."""
    return plan_mix(read_corpus_table(spark, folder, "documents"), MIX_RECIPE)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact ``BASE_PHRASES`` positions and fuzzy license template matches per document.

    ``score`` is the highest containment among matching templates, or 0 if none match.
    """
    scan = scan_licenses(read_corpus_table(spark, folder, "documents"))
    base_template_ids = [
        i
        for i, template in enumerate(LICENSE_TEMPLATES)
        if " ".join(template.words) in BASE_PHRASES
    ]
    base_position = when(col("template").isin(base_template_ids), col("place"))
    match_summary = (
        scan.matches.withColumn("place", explode_outer("places"))
        .groupBy(*TEXT_KEY)
        .agg(
            collect_set(base_position).alias("places"),
            _join_distinct_labels(when(base_position.isNotNull(), col("label"))).alias(
                "base_labels"
            ),
            _join_distinct_labels(col("label")).alias("labels"),
            F.max("containment").alias("score"),
        )
    )
    report = scan.lengths.join(match_summary, list(TEXT_KEY), "left").select(
        "doc_id",
        "n_words",
        array_size("places").cast("bigint").alias("n_base"),
        array_min("places").alias("first_word"),
        array_max("places").alias("last_word"),
        "base_labels",
        "labels",
        "score",
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _join_distinct_labels(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, then read them back and summarize each record."""
    pages = read_corpus_table(spark, folder, "pages")
    archives = warc.write_archives(pages, new_scratch_path(spark, "archives"))
    return warc.summarize_records(warc.read_archives(archives)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
        "chunks",
        "intact",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 10% holdout."""
    scores = score_texts(
        read_corpus_table(spark, folder, "documents"), ~is_held_out(10)
    )
    return scores.withColumn("trained_on", ~col("trained_on")).withColumnRenamed(
        "trained_on", "held_out"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier with a 20% holdout and score every document."""
    documents = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out(5))
    return score_quality(documents, train_quality_model(documents, labels)).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document with 10% BPE-dropout and check that the ids decode to its text."""
    return encode_and_verify(
        read_corpus_table(spark, folder, "documents"), load_piece_model()
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    documents = read_corpus_table(spark, folder, "documents")
    return near_duplicate_groups(
        documents, SimilaritySettings(shingle_words=4, threshold=0.8)
    )
