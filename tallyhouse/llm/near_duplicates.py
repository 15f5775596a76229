"""Near-duplicate clustering with MinHash LSH, odd sketch filtering and exact Jaccard verification.

No step materializes all pairs in a bucket, so duplicate clusters can be arbitrarily large.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each representative is compared with its *anchor*, the smallest id it shares a bucket with.
   This connects most of each cluster with one comparison per text.
3. Buckets that still span multiple components are resolved exhaustively: every text outside the
   bucket's largest component is compared with all others by sketch, and passing pairs are verified.
   Skewed buckets are first pruned of texts that provably have no near-duplicate in them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
)

from tallyhouse.llm import arrays, minhash
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.crowded_buckets import prune_skewed_buckets
from tallyhouse.llm.group_tiles import assign_tiles, map_tiles
from tallyhouse.llm.minhash import SimilaritySettings
from tallyhouse.llm.tables import join_annotations, select_texts
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import leaves_only_its_result, materialize

BLOCK_DOCUMENTS = 512

# When sizing blocks, this many shingles count as one additional document.
_SHINGLES_PER_LOAD = 2000


@leaves_only_its_result
def near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents share an edge if the Jaccard similarity of their word shingle sets meets the
    threshold. ``component_id`` is the smallest id in the connected component, and that document is
    marked ``kept``. Every edge is verified against the full sets of 64-bit shingle hashes.

    - Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
      shingle size yields a single shingle.
    - Null or blank text has no shingles and never matches, even other null or blank text.
    - Rows with the same id are all returned, in one component. Rows with a null id are dropped.
    """
    texts = select_texts(documents)
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_compute_fingerprints, likeness=likeness),
            "doc_id bigint, n_shingles bigint, digest string, sketch binary, buckets array<bigint>",
        ),
        "summaries",
    )
    exact_duplicates = _find_exact_duplicates(fingerprints)
    representatives = join_annotations(
        fingerprints.dropna(subset="digest"),
        exact_duplicates,
        ["doc_id", "digest"],
        "anti",
    )
    shared_buckets = _find_shared_buckets(representatives)
    anchors = materialize(
        shared_buckets.groupBy("doc_id").agg(F.min("first").alias("anchor")), "anchors"
    )
    candidates = _build_candidates(texts, representatives, anchors)
    find_edges = partial(_find_verified_edges, candidates, likeness, block_documents)

    anchor_components = connected_components(find_edges(_group_by_anchor(anchors)))
    filtered_members = _prefilter_groups(
        candidates,
        likeness,
        block_documents,
        _find_unresolved_buckets(shared_buckets, anchor_components),
    )
    edges = (
        exact_duplicates.drop("digest")
        .union(anchor_components)
        .union(find_edges(filtered_members))
    )
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")

    return (
        fingerprints.select("doc_id", "n_shingles")
        .join(roots, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows whose id ``near_duplicate_groups`` marks ``kept``, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, likeness).filter(~col("kept")).select("doc_id")
    )
    valid_docs = documents.filter(col("doc_id").isNotNull())
    packed = valid_docs.select("doc_id", struct("*").alias("document"))
    return join_annotations(packed, duplicate_ids, "doc_id", "anti").select(
        "document.*"
    )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], likeness: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        shingle_sets = minhash.compute_shingle_sets(
            batch["text"], likeness.shingle_words
        )
        signatures = minhash.compute_signatures(shingle_sets, likeness)
        sketches = minhash.compute_odd_sketches(signatures, likeness)
        digests = [
            hashlib.blake2b(s, digest_size=16).hexdigest() if len(s) else None
            for s in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": pa.array(digests, pa.string()),
                "sketch": [sketch.tobytes() for sketch in sketches],
                "buckets": arrays.to_list_array(
                    minhash.compute_band_keys(signatures, likeness)
                ),
            }
        )


def _with_first_id_of_shared_key(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents, adding the smallest id as ``first``."""
    first_ids = (
        df.groupBy(key)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(col("first") < col("last"))
        .drop("last")
    )
    return lookup(
        df, materialize(first_ids, "firsts"), key, spread_by="doc_id", how="inner"
    )


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as a document with a smaller id.

    Returns ``doc_id``, ``digest`` and ``first``, the smallest id with that digest.
    """
    digest_matches = _with_first_id_of_shared_key(
        fingerprints.select("doc_id", "digest").dropna(), "digest"
    )
    return materialize(digest_matches.filter(col("doc_id") != col("first")), "copies")


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the ``first`` id for buckets with multiple documents."""
    memberships = representatives.select("doc_id", explode("buckets").alias("bucket"))
    return materialize(_with_first_id_of_shared_key(memberships, "bucket"), "buckets")


def _build_candidates(
    texts: DataFrame, representatives: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Join the columns needed for pairwise comparison of documents that share a bucket."""
    load = (1 + col("n_shingles") / _SHINGLES_PER_LOAD).alias("load")
    fingerprints = representatives.select("doc_id", "n_shingles", "sketch", load)
    with_anchors = materialize(
        join_annotations(fingerprints, anchors, "doc_id", "inner").distinct(),
        "anchored",
    )
    return materialize(
        join_annotations(texts, with_anchors, "doc_id", "inner").distinct(),
        "candidates",
    )


def _group_by_anchor(anchors: DataFrame) -> DataFrame:
    """Group documents by anchor, with the anchor as the group's only probe (``seeks``)."""

    def build_member(id_column: str, is_probe: bool) -> Column:
        ids = (col(id_column).alias(name) for name in ("doc_id", "component"))
        return struct(col("anchor").alias("group"), *ids, lit(is_probe).alias("seeks"))

    anchor_pairs = anchors.filter(col("doc_id") != col("anchor"))
    return anchor_pairs.select(
        inline(array(build_member("doc_id", False), build_member("anchor", True)))
    )


def _find_unresolved_buckets(
    shared_buckets: DataFrame, anchor_components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Members outside the bucket's largest component are marked as probes (``seeks``).
    """
    roots = anchor_components.withColumnRenamed("node", "doc_id")
    members = join_annotations(shared_buckets, roots, "doc_id", "left").select(
        col("bucket").alias("group"),
        "doc_id",
        coalesce("root", "doc_id").alias("component"),
    )
    largest_component = max_by("component", struct("count", "component"))
    unresolved_buckets = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(largest_component.alias("largest"), count("*").alias("components"))
        .filter(col("components") > 1)
        .drop("components")
    )
    unresolved_members = lookup(
        members, materialize(unresolved_buckets, "mixed"), "group", "doc_id", "inner"
    )
    return unresolved_members.withColumn(
        "seeks", col("component") != col("largest")
    ).drop("largest")


def _prefilter_groups(
    candidates: DataFrame,
    likeness: SimilaritySettings,
    block_documents: int,
    members: DataFrame,
) -> DataFrame:
    """Regroup members, keeping only those in a pair that passes the sketch filter."""
    with_sketches = materialize(
        members.join(candidates.drop("text"), "doc_id"), "sketched"
    )
    texts = candidates.select("doc_id", "text")
    pruned = prune_skewed_buckets(with_sketches, texts, likeness, block_documents)
    return map_tiles(
        assign_tiles(pruned, block_documents),
        partial(_prefilter_tiles, likeness=likeness),
        "group bigint, doc_id bigint, component bigint, seeks boolean",
    )


def _find_verified_edges(
    candidates: DataFrame,
    likeness: SimilaritySettings,
    block_documents: int,
    members: DataFrame,
) -> DataFrame:
    """Return edges connecting each probe to its near-duplicates within its group.

    A connection may be direct or transitive.
    """
    members = members.groupBy("group", "doc_id", "component").agg(
        F.max("seeks").alias("seeks")
    )
    loads = candidates.groupBy("doc_id").agg(F.sum("load").alias("load"))
    tiles = assign_tiles(
        materialize(members.join(loads, "doc_id"), "members"), block_documents
    )
    return map_tiles(
        tiles.join(candidates.drop("load", "anchor"), "doc_id"),
        partial(_verify_tile_pairs, likeness=likeness),
        "seeker bigint, partner bigint",
    )


class _PairFilter:
    """Filters out pairs in a batch that are already connected or fail the size or sketch bounds."""

    def __init__(self, batch: pa.RecordBatch, likeness: SimilaritySettings) -> None:
        self.components = batch["component"].to_numpy().copy()
        self._seeks = batch["seeks"].to_numpy(zero_copy_only=False)
        self._is_sought = batch["is_sought"].to_numpy(zero_copy_only=False)
        self._sizes = batch["n_shingles"].to_numpy()
        self._sketches = (
            arrays.to_byte_buffer(batch["sketch"])[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        self._smallest_partners = np.floor(self._sizes * likeness.threshold)
        self._max_distance = likeness.max_sketch_distance

    def seekers(self, tile: slice) -> np.ndarray:
        return tile.start + np.flatnonzero(self._seeks[tile])

    def partners(self, probe: int, tile: slice) -> np.ndarray:
        """Return row indices of the probe's candidate matches in the tile, most similar first."""
        eligible_rows = tile.start + np.flatnonzero(
            self._is_sought[tile]
            & (self.components[tile] != self.components[probe])
            & (self._sizes[tile] >= self._smallest_partners[probe])
            & (self._smallest_partners[tile] <= self._sizes[probe])
        )
        distances = minhash.hamming_distances(
            self._sketches[eligible_rows], self._sketches[probe]
        )
        within_bound = distances <= self._max_distance
        return eligible_rows[within_bound][distances[within_bound].argsort()]


def _prefilter_tiles(
    batch: pa.RecordBatch, tiles: list[tuple[int, int]], likeness: SimilaritySettings
) -> pa.RecordBatch:
    """Regroup matched probes and their candidate matches under the probe's anchor.

    A pair can collide in many bands, but always has the same anchor, so its texts are shuffled
    only once.
    """
    pair_filter = _PairFilter(batch, likeness)
    anchors = batch["anchor"].to_numpy()
    groups = [np.empty(0, np.int64)]
    rows = [np.empty(0, np.int64)]
    probe_flags = [np.empty(0, bool)]
    for tile in (slice(*bounds) for bounds in tiles):
        probes = pair_filter.seekers(tile)
        for anchor in set(anchors[probes].tolist()):
            is_match, has_matches = np.zeros((2, len(batch)), bool)
            for probe in probes[anchors[probes] == anchor]:
                matches = pair_filter.partners(probe, tile)
                is_match[matches], has_matches[probe] = True, len(matches) > 0
            rows.append(np.flatnonzero(is_match | has_matches))
            probe_flags.append(has_matches[rows[-1]])
            groups.append(np.full(len(rows[-1]), anchor))
    members = batch.select(["doc_id", "component"]).take(np.concatenate(rows))
    return pa.record_batch(
        [np.concatenate(groups), *members.columns, np.concatenate(probe_flags)],
        ["group", "doc_id", "component", "seeks"],
    )


def _verify_tile_pairs(
    batch: pa.RecordBatch, tiles: list[tuple[int, int]], likeness: SimilaritySettings
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    pair_filter = _PairFilter(batch, likeness)
    threshold = likeness.ratio
    shingle_sets = minhash.compute_shingle_sets(batch["text"], likeness.shingle_words)
    edges = []
    for tile in (slice(*bounds) for bounds in tiles):
        components = pair_filter.components[tile]
        for probe in pair_filter.seekers(tile):
            for candidate in pair_filter.partners(probe, tile).tolist():
                probe_root = pair_filter.components[probe]
                candidate_root = pair_filter.components[candidate]
                if probe_root != candidate_root and minhash.meets_jaccard_threshold(
                    shingle_sets[probe], shingle_sets[candidate], threshold
                ):
                    components[components == candidate_root] = probe_root
                    edges.append((probe, candidate))
    ids = batch["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.record_batch({"seeker": ids[:, 0], "partner": ids[:, 1]})
