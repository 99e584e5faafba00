"""Histogram-based gradient-boosted decision trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree uses a seeded random `feature_share` of the features."""

    trees: int = 120
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.1
    feature_share: float = 0.5
    seed: int = 0


class Forest(NamedTuple):
    """Complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its value of the node's feature exceeds the threshold. A node that does
    not split has an infinite threshold, so that all samples take the same number of steps.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimise the logistic loss with Newton steps. With no samples, the model always predicts 0.5."""
    num_trees = params.trees if len(samples) else 0
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((num_trees, num_internal_nodes), np.intp),
        thresholds=np.full((num_trees, num_internal_nodes), np.inf),
        leaves=np.zeros((num_trees, num_internal_nodes + 1)),
    )
    if not num_trees:
        return forest
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            column_edges.searchsorted(column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    rng = np.random.default_rng(params.seed)
    margins = np.full(len(samples), forest.prior)
    sample_indices = np.arange(len(samples))
    for tree in range(num_trees):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(len(edges))[
            : int(np.ceil(params.feature_share * len(edges)))
        ]
        node = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(params.depth):
            best_index, split_bin = _best_splits(
                binned[feature_subset], node, width, residuals, hessians, params
            )
            feature = feature_subset[best_index]
            level = slice(width - 1, 2 * width - 1)
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = edges[feature, split_bin]
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, w, num_internal_nodes + 1) for w in (residuals, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * residual_sum / (hessian_sum + params.l2)
        )
        margins += forest.leaves[tree, node]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between distinct values. The last is infinite."""
    distinct = np.unique(values).astype(np.float64)
    midpoints = (distinct + np.append(distinct[1:], np.inf)) / 2
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return midpoints[distinct.searchsorted(quantiles)]


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, return the row of `binned` to split on and the last bin that goes left."""
    num_bins = params.bins
    flat_bins = node * num_bins + binned

    def compute_split_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(row, weights, width * num_bins).reshape(width, num_bins)
            for row in flat_bins
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    residual_sums, hessian_sums, counts = map(
        compute_split_sums, (residuals, hessians, None)
    )
    scores = sum(
        residual**2 / (hessian + params.l2)
        for residual, hessian in zip(residual_sums, hessian_sums)
    )
    gains = np.where(
        np.minimum(*counts) >= params.min_leaf_rows, scores - scores[:, :, -1:], 0
    )
    gains = gains.reshape(width, -1)
    best_index, split_bin = np.divmod(gains.argmax(axis=1), num_bins)
    return best_index, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, num_bins - 1
    )
