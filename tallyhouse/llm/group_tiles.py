"""Compare a subset of each group's rows against the whole group, in tiles of bounded size.

A single group can hold a third of the corpus, so its query rows and its full set of rows are each
hash-partitioned by id into blocks. A tile pairs one query block with one candidate block. The cost
of a group with few query rows is therefore linear in its size. Tasks receive rows, never row pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import find_equal_runs
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

# Maps a batch of complete tiles and the row range of each tile to a batch of result rows.
TileFunction = Callable[[pa.RecordBatch, list[tuple[int, int]]], pa.RecordBatch]

_ROWS_PER_BATCH = 512


def assign_tiles(members_df: DataFrame, target_block_load: int) -> DataFrame:
    """Replicate rows to each ``tile`` that uses them as a query or a candidate.

    ``members_df`` must have ``group``, ``doc_id``, ``seeks`` and ``load`` columns, and is read more
    than once. The total ``load`` per block is approximately ``target_block_load``. In the result,
    ``seeks`` flags a tile's query rows and ``is_sought`` flags its candidate rows.
    """
    query_load = F.sum(when(col("seeks"), col("load")))
    large_groups_df = (
        members_df.groupBy("group")
        .agg(
            ceil(query_load / target_block_load).alias("seeker_blocks"),
            ceil(F.sum("load") / target_block_load).alias("member_blocks"),
        )
        .filter(col("member_blocks") > 1)
    )
    joined_df = lookup(
        members_df,
        materialize(large_groups_df, "large-groups"),
        "group",
        spread_by="doc_id",
    )
    num_query_blocks, num_candidate_blocks = (
        coalesce(name, lit(1)) for name in ("seeker_blocks", "member_blocks")
    )
    query_block, candidate_block = (
        pmod(xxhash64("doc_id"), n) for n in (num_query_blocks, num_candidate_blocks)
    )
    candidate_tiles = transform(
        _index_sequence(num_query_blocks),
        lambda i: i * num_candidate_blocks + candidate_block,
    )
    query_tiles = transform(
        _index_sequence(num_candidate_blocks),
        lambda i: query_block * num_candidate_blocks + i,
    )
    tile_indices = when(
        col("seeks"), array_union(candidate_tiles, query_tiles)
    ).otherwise(candidate_tiles)
    return (
        joined_df.withColumn("place", explode(tile_indices))
        .withColumn(
            "seeks",
            col("seeks") & (floor(col("place") / num_candidate_blocks) == query_block),
        )
        .withColumn("is_sought", col("place") % num_candidate_blocks == candidate_block)
        .withColumn("tile", xxhash64("group", "place"))
        .drop("group", "load", "place", "seeker_blocks", "member_blocks")
    )


def map_tiles(tiles_df: DataFrame, func: TileFunction, schema: str) -> DataFrame:
    """Repartition by tile and apply ``func``, batching multiple small tiles into each call."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield func(batch, list(find_equal_runs(batch["tile"].to_numpy())))

    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _index_sequence(length: Column) -> Column:
    return sequence(lit(0).cast("bigint"), length - 1)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by tile into small batches that end on tile boundaries."""
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            tile_ids = chunk["tile"].to_numpy()
            if last_tile_start := int(tile_ids.searchsorted(tile_ids[-1])):
                yield pa.concat_batches([*buffered, chunk.slice(0, last_tile_start)])
                buffered = []
            buffered.append(chunk.slice(last_tile_start))
    if buffered:
        yield pa.concat_batches(buffered)
