"""Approximate nearest neighbours by counting collisions in query-centred windows.

After Huang et al., "Query-Aware Locality-Sensitive Hashing" (VLDB 2015). A shard keeps one sorted
array for each random projection. A vector collides with a query where it lies in a window around
the query's own projection. The windows widen step by step, which is like hashing again with a
larger radius but needs no new table, and a vector's cosine is computed once it has collided often
enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from tallyhouse.llm.vector_tiles import (
    Tiling,
    Vectors,
    best_first,
    finite_vectors,
    search_in_tiles,
)

# Radii are distances between unit vectors. A window reaches _REACH radii to either side.
_FIRST_RADIUS = 0.125
_GROWTH = 2.0
_REACH = 1.1


def nearest_by_cosine(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    projections: int = 96,
    miss_rate: float = 0.05,
    seed: int = 0,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """The ``k`` nearest vectors found per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; every vector is indexed. The score is the exact
    cosine. The collision threshold is set so that a true neighbour is missed with a chance of
    about ``miss_rate`` at most; more ``projections`` leave fewer other vectors to verify.

    - Ties go to the smaller id, and a query never finds the vector with its own id.
    - Rows with a null id, or a vector that is null, empty, zero or not finite, take no part.
    - A shorter vector counts as filled up with zeros.
    - An id that is listed several times counts once, with its smallest vector.
    - A query with fewer than ``k`` candidates gets them all, so an empty table gives no rows.
    """
    threshold = collision_threshold(projections, miss_rate)
    search = partial(
        _search_shard, k=k, projections=projections, threshold=threshold, seed=seed
    )
    has_direction = exists("embedding", lambda x: x != 0)
    sides = [finite_vectors(side).filter(has_direction) for side in (queries, vectors)]
    return search_in_tiles(*sides, search, k, "double", tiling)


def collision_threshold(projections: int, miss_rate: float) -> int:
    """The count that a vector exactly at the radius reaches, but for a chance of ``miss_rate``."""
    chance = 2 * NormalDist().cdf(_REACH) - 1
    collisions = NormalDist(
        projections * chance, math.sqrt(projections * chance * (1 - chance))
    )
    return max(1, round(collisions.inv_cdf(miss_rate)))


class ProjectionIndex:
    """The sorted projections of one shard's unit vectors.

    The arrays are shifted apart and laid end to end, so one binary search serves all of them.
    """

    def __init__(self, units: np.ndarray, projections: int, seed: int) -> None:
        self._size, width = units.shape
        self._directions = _directions(projections, width, seed)
        self._longest_reach = 3 * math.sqrt(max(projections, width))
        self._shifts = np.arange(projections) * 2 * self._longest_reach
        projected = self._directions @ units.T + self._shifts[:, None]
        order = np.argsort(projected, axis=1)
        self._values = np.take_along_axis(projected, order, axis=1).ravel()
        self._owners = order.ravel().astype(np.min_scalar_type(self._size))

    def collisions(self, unit: np.ndarray) -> _Windows:
        """Empty windows around the projections of a unit vector."""
        return _Windows(self, self._directions @ unit + self._shifts)

    def bounds(self, centres: np.ndarray, radius: float) -> tuple[list[int], list[int]]:
        """Where the windows of a radius start and stop."""
        reach = min(_REACH * radius, self._longest_reach)
        return tuple(
            np.searchsorted(self._values, [centres - reach, centres + reach]).tolist()
        )

    def count(self, starts: list[int], stops: list[int]) -> np.ndarray:
        """How many of these stretches of the sorted arrays each vector lies in."""
        entered = np.concatenate([self._owners[a:b] for a, b in zip(starts, stops)])
        return np.bincount(entered, minlength=self._size)


class _Windows:
    """One query's windows. Widening them counts only the entries that they newly cover."""

    def __init__(self, index: ProjectionIndex, centres: np.ndarray) -> None:
        self._index = index
        self._centres = centres
        self._counts = 0
        self._starts, self._stops = index.bounds(centres, 0.0)

    def widen(self, radius: float) -> np.ndarray:
        starts, stops = self._index.bounds(self._centres, radius)
        self._counts += self._index.count(starts + self._stops, self._starts + stops)
        self._starts, self._stops = starts, stops
        return self._counts


def _directions(count: int, width: int, seed: int) -> np.ndarray:
    """Random projections of unit variance. Being orthogonal steadies the collision counts."""
    longer = max(count, width)
    shorter = min(count, width)
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((longer, shorter))
    )
    return math.sqrt(longer) * (basis if count >= width else basis.T)


def _search_shard(
    queries: Vectors,
    shard: Vectors,
    k: int,
    projections: int,
    threshold: int,
    seed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    stored, norms = _with_norms(shard.matrix)
    index = ProjectionIndex(stored / norms[:, None], projections, seed)
    for query_id, query, norm in zip(queries.ids, *_with_norms(queries.matrix)):
        windows = index.collisions(query / norm)
        unverified = shard.ids != query_id
        ids, scores = shard.ids[:0], np.empty(0)
        radius, kth_distance = 0.0, math.inf
        while radius < kth_distance and unverified.any():
            radius = min(max(radius * _GROWTH, _FIRST_RADIUS), kth_distance)
            frequent = np.flatnonzero((windows.widen(radius) >= threshold) & unverified)
            unverified[frequent] = False
            # Row by row rather than as a matrix product, so that equal vectors tie exactly.
            cosines = np.einsum("ij,j->i", stored[frequent], query) / (
                norms[frequent] * norm
            )
            ids, scores = best_first(
                np.concatenate([ids, shard.ids[frequent]]),
                np.concatenate([scores, cosines]),
                k,
            )
            if len(ids) == k:
                kth_distance = math.sqrt(max(0.0, 2 - 2 * scores[-1]))
        yield ids, scores


def _with_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and their lengths, scaled by powers of two so that no square overflows."""
    matrix = matrix.astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    matrix = np.ldexp(matrix, -exponents[:, None])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))
