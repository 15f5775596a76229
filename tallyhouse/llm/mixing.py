"""Mix sources to target weights by allocating fixed-size blocks of words."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
)

from tallyhouse.errors import InputError
from tallyhouse.functions.draws import SeededRandom
from tallyhouse.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tallyhouse.llm.tables import join_annotations, select_texts
from tallyhouse.operators.joins import union_by_name
from tallyhouse.scratch import materialize

# Weights keyed by source, or a function from sources (sorted by code point, nulls last) to weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Per-source weights are held in driver memory, so the number of sources is limited.
MAX_SOURCES = 1_000_000

# The block size is reduced so that every source's target spans at least this many blocks.
_BLOCKS_PER_SOURCE = 200

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix.

    The word budget, ``volume`` times the corpus word count, is split across sources by ``weights``.
    A source missing from the mapping has weight 0. No word is sampled more than ``max_repeats``
    times, and any source's shortfall is redistributed to the others. Blocks have ``block_words``
    words, or fewer if needed to approximate a small source's target. Each shard has about
    ``shard_documents`` documents.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 2
    block_words: int = 1024
    shard_documents: int = 8192
    seed: int = 0


def plan_mix(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute the number of words to sample from each document, including repeats.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (per source),
    ``taken``, ``source`` and ``shard``. Sainte-Lague apportionment allocates blocks to sources,
    then each source's blocks to shards, so that every shard is itself a representative mix. Within
    a shard, each source's documents form a ring: a circular sequence in seeded random order. The
    block quota is read from it consecutively, starting at a seeded random block. Only the documents
    at the two ends of that range are partially sampled.

    - Null is treated as a regular source. Null or blank text has size 0 and isn't sampled.
    - Duplicate rows count separately; null ids are dropped; empty input produces no rows.
    - The result is deterministic for the same rows and seed, regardless of partitioning.
    """
    size = regexp_count("text", lit(_WORD)).cast("bigint").alias("size")
    sizes = materialize(
        select_texts(documents, "source").select("doc_id", "source", size), "sizes"
    )
    source_quotas, block_words = _compute_source_quotas(sizes, recipe)
    num_shards = max(1, math.ceil(sizes.count() / recipe.shard_documents))
    rng = SeededRandom(recipe.seed, "doc_id")
    sharded_docs = (
        sizes.join(broadcast(source_quotas), col("source").eqNullSafe(col("name")))
        .drop("name")
        .withColumn("shard", rng.integer("shard", 0, num_shards - 1))
    )
    # Each ring's selection row sorts before its documents so the window can propagate it.
    # Partitioning by shard keeps tasks balanced regardless of source skew.
    rings = union_by_name(
        _select_blocks(sharded_docs, block_words, recipe), sharded_docs
    ).repartition("shard")
    running_window = (
        Window.partitionBy("shard", "source_no")
        .orderBy(isnull("selection"), rng.bits("order"), "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    words_taken = _words_taken_before(col("stop")) - _words_taken_before(
        col("stop") - col("size")
    )
    return (
        rings.withColumns(
            {
                "stop": F.sum("size").over(running_window),
                "run": first("selection").over(running_window),
            }
        )
        .filter(isnull("selection"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "source",
            "shard",
        )
    )


def mix_documents(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Resample documents according to ``plan_mix``, preserving all columns.

    Texts are never truncated: a partial copy is included if at least half of it is sampled.
    """
    sampling_ratio = try_divide(F.sum("taken"), F.sum("size"))
    copy_counts = (
        plan_mix(documents, recipe)
        .groupBy("doc_id")
        .agg(F.round(sampling_ratio).alias("copies"))
    )
    selected = materialize(copy_counts.filter(col("copies") > 0), "copies")
    packed = documents.select("doc_id", struct("*").alias("document"))
    return join_annotations(packed, selected, "doc_id", "inner").select(
        inline(array_repeat("document", col("copies").cast("int")))
    )


def number_copies(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``copy``, a zero-based index within each (id, text) group.

    Duplicates are counted map-side and expanded after the shuffle, so a task shuffles each text
    once however often the mix repeats it. Null text is treated as empty; null ids are dropped.
    """
    copy_counts = select_texts(documents).groupBy("doc_id", "text").count()
    copy_indices = sequence(lit(0), (col("count") - 1).cast("int"))
    return copy_counts.select("doc_id", "text", explode(copy_indices).alias("copy"))


def _compute_source_quotas(
    sizes: DataFrame, recipe: MixRecipe
) -> tuple[DataFrame, int]:
    """Return per-source sizes, targets and block quotas, along with the block size in words."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"))
    totals = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(totals) > MAX_SOURCES:
        raise InputError(
            f"A mix can weigh at most {MAX_SOURCES:,} sources; group them first."
        )
    word_counts = totals["words"].to_numpy()
    caps = word_counts * recipe.max_repeats
    weights = _resolve_weights(totals["source"].to_pylist(), recipe.weights)
    targets = allocate_capped_shares(recipe.volume * word_counts.sum(), weights, caps)
    max_block_words = targets[targets > 0].min(initial=math.inf) / _BLOCKS_PER_SOURCE
    block_words = int(np.clip(max_block_words, 1, recipe.block_words))
    block_counts = allocate_sainte_lague(
        round(targets.sum() / block_words), targets, -(-caps // block_words)
    )
    quotas = {
        "name": totals["source"],
        "source_no": np.arange(len(totals)),
        "source_size": word_counts,
        "target": targets,
        "source_blocks": block_counts,
    }
    return sizes.sparkSession.createDataFrame(pa.table(quotas)), block_words


def _resolve_weights(sources: list[str | None], weights: Weights) -> np.ndarray:
    values = (
        weights(sources) if callable(weights) else [weights.get(s, 0) for s in sources]
    )
    values = np.array(values, np.float64)
    if len(values) != len(sources) or not (np.isfinite(values) & (values >= 0)).all():
        raise InputError("Every source needs a finite weight of 0 or more.")
    return values


def _select_blocks(
    sharded_docs: DataFrame, block_words: int, recipe: MixRecipe
) -> DataFrame:
    """Return the ring length and the selected word range for each source and shard."""
    max_repeats = recipe.max_repeats

    def allocate_shard_quotas(rings: pa.Table) -> pa.Table:
        rings = rings.sort_by("shard")
        word_counts = rings["ring_words"].to_numpy()
        caps = -(-word_counts * max_repeats // block_words)
        quotas = allocate_sainte_lague(
            rings["source_blocks"][0].as_py(), word_counts, caps
        )
        return rings.drop_columns("source_blocks").append_column(
            "quota", pa.array(quotas)
        )

    quotas = (
        sharded_docs.groupBy("source_no", "shard", "source_blocks")
        .agg(F.sum("size").alias("ring_words"))
        .groupBy("source_no")
        .applyInArrow(
            allocate_shard_quotas,
            "source_no bigint, shard bigint, ring_words bigint, quota bigint",
        )
    )
    ring_words = greatest("ring_words", lit(1))
    random_bits = SeededRandom(recipe.seed, "source_no", "shard").bits("block")
    start = pmod(random_bits, ceil(ring_words / block_words)) * block_words
    length = least(col("quota") * block_words, ring_words * max_repeats)
    selection = struct(
        ring_words.alias("ring_words"),
        start.alias("start"),
        (start + length).alias("stop"),
    )
    return quotas.select("source_no", "shard", selection.alias("selection"))


def _words_taken_before(position: Column) -> Column:
    """Count the sampled words before ``position`` in the ring, including wraparound repeats."""
    ring_words = col("run.ring_words")

    def count_up_to(offset: Column) -> Column:
        full_passes = call_function("div", offset, ring_words)
        return full_passes * position + least(offset % ring_words, position)

    return count_up_to(col("run.stop")) - count_up_to(col("run.start"))
