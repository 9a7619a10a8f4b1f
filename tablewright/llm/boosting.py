"""Histogram-based gradient boosting for binary classification, with trees stored in flat arrays."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ROWS_PER_BATCH = 2048


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    ``ridge`` is the L2 penalty on leaf values, and ``min_weight`` is the minimum Hessian sum per
    leaf. Each tree samples a random ``feature_share`` of the features, so the ensemble does not
    rely on just one of several correlated features.
    """

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    ridge: float = 0.5
    min_weight: float = 0.05
    min_gain: float = 0.05
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row.

    The children of node n are 2n + 1 and 2n + 2. A sample goes right if its feature value exceeds
    the node's threshold. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over rows and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        margins = np.empty(len(rows))
        for start in range(0, len(rows), ROWS_PER_BATCH):
            batch = rows[start : start + ROWS_PER_BATCH]
            nodes = np.zeros((len(batch), num_trees), np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                values = np.take_along_axis(
                    batch, self.features[tree_ids, nodes], axis=1
                )
                nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
            margins[start : start + len(batch)] = self.leaves[
                tree_ids, nodes - num_internal_nodes
            ].sum(axis=1)
        return sigmoid(self.prior + margins)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges at midpoints between values, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(distinct))
    if len(distinct) > num_bins:
        lower_indices = np.unique(
            np.searchsorted(
                counts.cumsum(), np.arange(1, num_bins) * len(values) / num_bins
            )
        )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    midpoints = (
        distinct[lower_indices].astype(float) + distinct[lower_indices + 1]
    ) / 2
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    gradients: np.ndarray, weights: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    ``gradients`` and ``weights`` (Hessians) are histograms indexed by node, feature and bin.
    """
    left_grad = gradients.cumsum(axis=2)
    left_hess = weights.cumsum(axis=2)
    total_grad = left_grad[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    gains = (
        left_grad**2 / (left_hess + params.ridge)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + params.ridge)
        - total_grad**2 / (total_hess + params.ridge)
    )
    gains[np.minimum(left_hess, total_hess - left_hess) < params.min_weight] = 0
    gains = gains.reshape(len(gains), -1)
    features, bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, bins, params.bins - 1
    )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on log loss. An empty training set gives a constant 0.5."""
    edges = np.stack([_compute_bin_edges(column, params.bins) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    shape = (params.trees, 2**params.depth - 1)
    forest = Forest(
        prior=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros(shape, np.intp),
        thresholds=np.zeros(shape),
        leaves=np.zeros((params.trees, 2**params.depth)),
    )
    margins = np.full(len(labels), forest.prior)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        sampled_features = rng.permutation(len(binned))[
            : math.ceil(params.feature_share * len(binned))
        ]
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.intp)
        for width in (2**level for level in range(params.depth)):
            histograms = np.empty((2, width, len(sampled_features), params.bins))
            for i, feature in enumerate(sampled_features):
                flat_bins = nodes * params.bins + binned[feature]
                for histogram, values in zip(histograms, (gradients, hessians)):
                    sums = np.bincount(flat_bins, values, width * params.bins)
                    histogram[:, i] = sums.reshape(width, -1)
            best_indices, bins = _find_best_splits(*histograms, params)
            features = sampled_features[best_indices]
            forest.features[tree, width - 1 : 2 * width - 1] = features
            forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[features, bins]
            nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
        leaf_grad, leaf_hess = (
            np.bincount(nodes, x, 2**params.depth) for x in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * leaf_grad / (leaf_hess + params.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest
