"""Searching every shard of a vector table for every block of queries, and merging the results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tallyhouse.llm.arrays import matrix_of, offsets_of, starts_run


class Vectors(NamedTuple):
    """Distinct ids in ascending order, and a matrix row for each."""

    ids: np.ndarray
    matrix: np.ndarray


# From the queries and one shard to each query's best ids with their scores.
ShardSearch = Callable[[Vectors, Vectors], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Tiling:
    """How many vectors and queries meet in one call, and how many top lists one merge takes."""

    shard_rows: int = 8192
    query_rows: int = 8192
    fan_in: int = 64

    def __post_init__(self) -> None:
        if min(self.shard_rows, self.query_rows) < 1 or self.fan_in < 2:
            raise ValueError(
                "Tiles need at least one row, and merges at least two lists."
            )


def finite_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows with an id and only finite components."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return table.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint"), "embedding"
    )


def best_first(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, by partial selection; ties go to the smaller id."""
    if len(scores) > k:
        contenders = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[contenders], scores[contenders]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_in_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    search: ShardSearch,
    k: int,
    score_type: str,
    tiling: Tiling,
) -> DataFrame:
    """Every query's ``k`` best vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Rows are dealt out by a hash of their id, so a crowd of equal vectors spreads like any other
    rows, and neither side is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    shards = max(1, math.ceil(vectors.count() / tiling.shard_rows))
    blocks = max(1, math.ceil(queries.count() / tiling.query_rows))

    def search_tile(asked: pa.Table, stored: pa.Table) -> pa.Table:
        return _search_tile(
            asked, stored, search, pa.type_for_alias(_ARROW_TYPES[score_type])
        )

    lists = (
        _tiles(queries, block=_one_of(blocks), shard=_each_of(shards))
        .cogroup(_tiles(vectors, block=_each_of(blocks), shard=_one_of(shards)))
        .applyInArrow(
            search_tile,
            f"query_id bigint, shard bigint, best array<struct<cost: {score_type}, id: bigint>>",
        )
    )
    while shards > 1:
        shards = math.ceil(shards / tiling.fan_in)
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        parent = (col("shard") % shards).alias("shard")
        lists = lists.groupBy("query_id", parent).agg(merged.alias("best"))
    return lists.select("query_id", posexplode("best").alias("place", "found")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("found.id").alias("vec_id"),
        (0 - col("found.cost")).alias("score"),
    )


_ARROW_TYPES = {"bigint": "int64", "double": "float64"}


def _one_of(count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(count))


def _each_of(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))


def _tiles(rows: DataFrame, block: Column, shard: Column):
    # The new names keep the two sides apart when both come from one table.
    dealt = rows.select(
        block.alias("block"),
        shard.alias("shard"),
        col("vec_id").alias("id"),
        col("embedding").alias("vector"),
    )
    return dealt.groupBy("block", "shard")


def _search_tile(
    asked: pa.Table, stored: pa.Table, search: ShardSearch, score_type: pa.DataType
) -> pa.Table:
    """One row per query with its top list. Costs are negated scores, so lists sort ascending."""
    entry = pa.struct({"cost": score_type, "id": pa.int64()})
    schema = pa.schema(
        {"query_id": pa.int64(), "shard": pa.int64(), "best": pa.list_(entry)}
    )
    if not len(asked) or not len(stored):
        return schema.empty_table()
    width = max(
        pc.max(pc.list_value_length(side["vector"])).as_py() for side in (asked, stored)
    )
    queries = _vectors_of(asked, width)
    ids, scores = zip(*search(queries, _vectors_of(stored, width)))
    entries = pa.StructArray.from_arrays(
        [-np.concatenate(scores), np.concatenate(ids)], type=entry
    )
    lists = pa.ListArray.from_arrays(offsets_of([len(found) for found in ids]), entries)
    return pa.table(
        [queries.ids, pa.repeat(stored["shard"][0], len(ids)), lists], schema=schema
    )


def _vectors_of(rows: pa.Table, width: int) -> Vectors:
    ids = rows["id"].to_numpy()
    matrix = matrix_of(rows["vector"], width)
    order = np.argsort(ids)
    if not starts_run(ids[order]).all():
        order = np.lexsort((*matrix.T[::-1], ids))
        order = order[starts_run(ids[order])]
    return Vectors(ids[order], matrix[order])
