"""Exact top-k search by inner product: tiled matrix products, partial selection, tree merging."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform
from pyspark.sql.types import IntegralType

from tallyhouse.llm.vector_tiles import (
    Tiling,
    Vectors,
    best_first,
    finite_vectors,
    search_in_tiles,
)

_SCORES_PER_PRODUCT = 1 << 21
_LARGEST_SCORE = 2**63 - 1


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """The finite vectors with each component x as ``floor(scale * x)``, held to a bigint."""
    whole = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return finite_vectors(vectors).withColumn("embedding", whole)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, tiling: Tiling = Tiling()
) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. If both hold integers the score is an exact
    bigint, which stops at ±(2**63 - 1); otherwise it is a double.

    - Ties go to the smaller id, and a query never finds the vector with its own id.
    - Rows with a null id or vector, or a null or non-finite component, take no part.
    - A shorter vector, even an empty one, counts as filled up with zeros.
    - An id that is listed several times counts once, with its smallest vector.
    - A query with fewer than ``k`` candidates gets them all, so an empty table gives no rows.
    """
    whole = all(
        isinstance(side.schema["embedding"].dataType.elementType, IntegralType)
        for side in (queries, vectors)
    )
    search = partial(_search_shard, k=k, whole=whole)
    score_type = "bigint" if whole else "double"
    return search_in_tiles(
        finite_vectors(queries), finite_vectors(vectors), search, k, score_type, tiling
    )


def _search_shard(
    queries: Vectors, shard: Vectors, k: int, whole: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    number_type = _exact_type(queries.matrix, shard.matrix) if whole else np.float64
    stored = shard.matrix.astype(number_type).T
    step = max(1, _SCORES_PER_PRODUCT // len(shard.ids))
    for start in range(0, len(queries.ids), step):
        scores = queries.matrix[start : start + step].astype(number_type) @ stored
        if whole:
            scores = scores.clip(-_LARGEST_SCORE, _LARGEST_SCORE).astype(np.int64)
        for query_id, row in zip(queries.ids[start:], scores):
            others = shard.ids != query_id
            yield best_first(shard.ids[others], row[others], k)


def _exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest number type in which no sum of products of these integers is rounded."""
    largest = [np.abs(side.astype(np.float64)).max(initial=1) for side in (left, right)]
    bound = largest[0] * largest[1] * left.shape[1]
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object
