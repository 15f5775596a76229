"""The array arithmetic that a task does to grow and walk isolation trees.

The method is that of Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): random splits set an
unusual point apart in few steps. Scores are negated, so near -1 is unusual and above -0.5 normal.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Scores are kept to this many places. That bounds the number of distinct scores, and with it the
# memory that an exact percentile needs.
SCORE_DECIMALS = 6


class Trees(NamedTuple):
    """Complete binary trees, one per array row, with node ``i`` above ``2i`` and ``2i + 1``.

    A node that needn't split has an infinite ``split``, so its points slide down its left edge.
    ``path_length`` is given for the bottom level, as a multiple of the sample's average.
    """

    feature: np.ndarray
    split: np.ndarray
    path_length: np.ndarray


def _depth_limit(sample_size: int) -> int:
    return math.ceil(math.log2(sample_size))


def _average_path_lengths(max_size: int) -> np.ndarray:
    """How deep a point is expected to lie in a fully grown tree of 0 to ``max_size`` points."""
    sizes = np.arange(3, max_size + 1)
    larger = 2 * (np.log(sizes - 1) + np.euler_gamma) - 2 * (sizes - 1) / sizes
    return np.concatenate([[0.0, 0.0, 1.0], larger])


def _as_score(relative_path_length: np.ndarray) -> np.ndarray:
    return np.round(-(2.0**-relative_path_length), SCORE_DECIMALS)


def grow_trees(points: np.ndarray, trees: int, random: np.random.Generator) -> Trees:
    """Grow ``trees`` trees, a level at a time, on equal consecutive parts of the points' rows."""
    sample_size = len(points) // trees
    row = np.arange(len(points))
    node, depth = row // sample_size, np.zeros(trees)
    features = [np.zeros(trees, np.intp)]
    splits = [np.full(trees, np.inf)]
    for level in range(_depth_limit(sample_size)):
        low = np.full((trees << level, points.shape[1]), np.inf)
        high = -low
        np.minimum.at(low, node, points)
        np.maximum.at(high, node, points)
        varies = low < high

        feature = np.argmax(varies + random.random(varies.shape), axis=1)
        split = np.full(len(feature), np.inf)
        active = np.flatnonzero(varies.any(axis=1))
        split[active] = random.uniform(
            low[active, feature[active]], high[active, feature[active]]
        )
        features.append(feature)
        splits.append(split)

        depth = np.repeat(depth + np.isfinite(split), 2)
        node = 2 * node + (points[row, feature[node]] > split[node])

    average = _average_path_lengths(sample_size)
    path_length = (depth + average[np.bincount(node, minlength=len(depth))]) / average[
        -1
    ]
    return Trees(
        np.hstack([level.reshape(trees, -1) for level in features]),
        np.hstack([level.reshape(trees, -1) for level in splits]),
        path_length.reshape(trees, -1),
    )


def score(trees: Trees, points: np.ndarray) -> np.ndarray:
    """The score of every row of ``points``."""
    count, width = trees.split.shape
    values = points.ravel()
    row_starts = np.arange(len(points)) * points.shape[1]
    total_length = np.zeros(len(points))
    for feature, split, path_length in zip(*trees):
        node = np.ones(len(points), np.intp)
        for _ in range(_depth_limit(width)):
            node = 2 * node + (values[row_starts + feature[node]] > split[node])
        total_length += path_length[node - width]
    return _as_score(total_length / count)


def fit_and_score_1d(
    values: np.ndarray, trees: int, sample_size: int, random: np.random.Generator
) -> np.ndarray:
    """Score single values by a forest grown on those same values, without keeping the trees.

    With one feature a node is just a range of the sorted distinct values. All trees' copies of
    them are laid end to end, and ``start`` and ``stop`` are the ranges of one level's nodes.
    """
    distinct, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    size = min(sample_size, len(values))
    width = len(distinct)
    drawn = random.multivariate_hypergeometric(
        counts, size, trees, method="count"
    ).ravel()
    samples = np.repeat(np.tile(distinct, trees), drawn)
    drawn_before = np.concatenate([[0], np.cumsum(drawn)])
    average = _average_path_lengths(size)
    increments = np.zeros(width + 1)

    tree = np.arange(trees) * width
    start = np.zeros(trees, int)
    stop = np.full(trees, width)
    for depth in range(_depth_limit(size) + 1):
        first = drawn_before[tree + start]
        end = drawn_before[tree + stop]
        low, high = samples[first], samples[end - 1]
        splits = (low < high) & (depth < _depth_limit(size))

        added_length = np.where(splits, 1.0, average[end - first])
        increments += np.bincount(start, added_length, width + 1)
        increments -= np.bincount(stop, added_length, width + 1)

        below_high = np.nextafter(high[splits], -np.inf)
        cut = np.searchsorted(
            distinct, random.uniform(low[splits], below_high), side="right"
        )
        tree = np.tile(tree[splits], 2)
        start = np.concatenate([start[splits], cut])
        stop = np.concatenate([cut, stop[splits]])
    return _as_score(np.cumsum(increments) / trees / average[-1])[which]
