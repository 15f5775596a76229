"""Prune skewed LSH buckets, where otherwise dissimilar documents share a common passage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, xxhash64

from tallyhouse.llm.arrays import lengths_to_offsets, slice_batches
from tallyhouse.llm.minhash import SimilaritySettings, compute_shingle_sets
from tallyhouse.llm.tables import join_annotations
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize


def prune_skewed_buckets(
    bucket_members: DataFrame,
    docs: DataFrame,
    likeness: SimilaritySettings,
    max_seekers: int,
) -> DataFrame:
    """Remove unmatchable documents from buckets with more than ``max_seekers`` probes.

    Probes are the rows where ``seeks`` is true, and comparing them has quadratic cost per bucket.
    A document must share at least the threshold fraction of its shingles with any near-duplicate,
    so it has no match in the skewed buckets if too few of them occur in other components there.
    Pruning loses no matches and needs a single count over the shingles of those buckets' documents.

    Args:
        bucket_members: Has ``group``, ``doc_id``, ``component`` and ``seeks``. Scanned repeatedly.
        docs: Has ``doc_id`` and ``text``.
    """
    probe_counts = bucket_members.filter("seeks").groupBy("group").count()
    skewed_buckets = probe_counts.filter(col("count") > max_seekers).select("group")
    skewed_buckets = materialize(
        skewed_buckets.withColumn("crowded", lit(True)), "crowded"
    )
    if skewed_buckets.isEmpty():
        return bucket_members

    flagged = lookup(bucket_members, skewed_buckets, "group", spread_by="doc_id")
    is_probe = bool_or("seeks").alias("seeks")
    candidates = flagged.filter("crowded").groupBy("doc_id", "component").agg(is_probe)
    unmatchable = _find_unmatchable_probes(candidates.join(docs, "doc_id"), likeness)
    unmatchable = materialize(unmatchable.withColumn("crowded", lit(True)), "hopeless")
    pruned = join_annotations(flagged, unmatchable, ["doc_id", "crowded"], "anti").drop(
        "crowded"
    )
    return materialize(pruned, "thinned")


def _find_unmatchable_probes(
    candidates: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    shingle_sets = candidates.withColumn("version", xxhash64("text")).mapInArrow(
        partial(_with_shingles, shingle_words=likeness.shingle_words),
        "doc_id bigint, component bigint, seeks boolean, version bigint, shingles array<bigint>",
    )
    shingles = materialize(shingle_sets, "crowd").withColumn(
        "shingle", explode("shingles")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("is_shared"))
        .filter("is_shared")
    )
    threshold = likeness.ratio
    can_match = (
        count("is_shared") * threshold.denominator >= count("*") * threshold.numerator
    )
    return (
        lookup(
            shingles.filter("seeks"),
            materialize(shared_shingles, "shared"),
            "shingle",
            "doc_id",
        )
        .groupBy("doc_id", "version")
        .agg(can_match.alias("has_a_chance"))
        .groupBy("doc_id")
        .agg(bool_or("has_a_chance").alias("has_a_chance"))
        .filter(~col("has_a_chance"))
        .select("doc_id")
    )


def _with_shingles(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        shingle_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )
        yield batch.drop_columns("text").append_column("shingles", shingle_lists)
