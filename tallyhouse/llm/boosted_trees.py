"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for model size and for regularization against overfitting noisy labels."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.12
    min_leaf_rows: int = 3
    leaf_penalty: float = 1.0
    min_gain: float = 0.2


class FlatForest(NamedTuple):
    """Complete binary trees, one per row, with the children of node n at 2n + 1 and 2n + 2.

    Values above a node's threshold go right. Nodes that don't split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, vectorized across samples and trees."""
        num_trees, num_splits = self.features.shape
        tree_idx = np.arange(num_trees)
        sample_idx = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            goes_right = (
                samples[sample_idx, self.features[tree_idx, nodes]]
                > self.thresholds[tree_idx, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _logistic(
            self.prior + self.leaves[tree_idx, nodes - num_splits].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> FlatForest:
    """Fit trees by Newton boosting on log loss. With no samples, the model always predicts 0.5."""
    edges = _compute_bin_edges(samples, settings.bins)
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    num_splits = 2**settings.depth - 1
    forest = FlatForest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.trees, num_splits), np.intp),
        thresholds=np.zeros((settings.trees, num_splits)),
        leaves=np.zeros((settings.trees, num_splits + 1)),
    )
    logits = np.full(len(labels), forest.prior)
    for features, thresholds, leaves in zip(*forest[1:]):
        probs = _logistic(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_idx = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(settings.depth):
            feature, split_bin = _find_best_splits(
                binned, node_idx, num_nodes, residuals, hessians, settings
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[level], thresholds[level] = feature, edges[feature, split_bin]
            goes_right = (
                binned[feature[node_idx], np.arange(len(labels))] > split_bin[node_idx]
            )
            node_idx = 2 * node_idx + goes_right
        residual_sum, hessian_sum = (
            np.bincount(node_idx, values, num_splits + 1)
            for values in (residuals, hessians)
        )
        leaves[:] = (
            settings.learning_rate
            * residual_sum
            / (hessian_sum + settings.leaf_penalty)
        )
        logits += leaves[node_idx]
    return forest


def _compute_bin_edges(samples: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges per feature: half at quantiles, half uniform, the last infinite.

    The uniform edges cover the gaps between clusters, which quantile edges miss.
    """
    edges = np.full((samples.shape[1], num_bins), np.inf)
    if len(samples):
        fractions = np.arange(1, num_bins // 2) / (num_bins // 2)
        uniform_edges = samples.min(axis=0) + fractions[:, None] * np.ptp(
            samples, axis=0
        )
        finite_edges = np.concatenate(
            [np.quantile(samples, fractions, axis=0), uniform_edges]
        )
        edges[:, : len(finite_edges)] = np.sort(finite_edges, axis=0).T
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    flat_bins = node_idx * settings.bins + binned

    def build_cumulative_histograms(values: np.ndarray | None) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(bin_idx, values, num_nodes * settings.bins)
                for bin_idx in flat_bins
            ]
        )
        return (
            histograms.reshape(-1, num_nodes, settings.bins)
            .cumsum(axis=2)
            .swapaxes(0, 1)
        )

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum * residual_sum / (hessian_sum + settings.leaf_penalty)

    left_resid, left_hess, left_count = map(
        build_cumulative_histograms, (residuals, hessians, None)
    )
    total_resid = left_resid[..., -1:]
    total_hess = left_hess[..., -1:]
    total_count = left_count[..., -1:]
    gains = score_leaf(left_resid, left_hess) + score_leaf(
        total_resid - left_resid, total_hess - left_hess
    )
    gains -= score_leaf(total_resid, total_hess)
    gains[np.minimum(left_count, total_count - left_count) < settings.min_leaf_rows] = (
        0.0
    )

    best_feature = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(num_nodes), best_feature]
    best_gain = gains.max(axis=1)
    # Empty bins produce tied gains. Pick the middle one to maximize the margin on both sides.
    cumulative_ties = (gains == best_gain[:, None]).cumsum(axis=1)
    middle_bin = (2 * cumulative_ties >= cumulative_ties[:, -1:]).argmax(axis=1)
    return best_feature, np.where(
        best_gain > settings.min_gain, middle_bin, settings.bins - 1
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
