"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. `l2` regularization shrinks the values of leaves with few rows."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its value for the node's feature exceeds the threshold. Nodes that do
    not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, vectorized over rows and trees per level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: Boosting = Boosting()
) -> Forest:
    """Minimise the log-loss with one Newton step per tree, starting from the positive class prior.

    The prior is smoothed with one extra positive row, so an empty training set always predicts 1.
    """
    prior = min((labels.sum() + 1) / (len(labels) + 1), 0.999)
    bias = float(np.log(prior / (1 - prior)))
    n_splits = 2**params.depth - 1
    features = np.zeros((params.n_trees, n_splits), np.intp)
    thresholds = np.full((params.n_trees, n_splits), np.inf)
    leaves = np.zeros((params.n_trees, n_splits + 1))
    if len(labels):
        edges = np.array([_bin_edges(col, params.n_bins) for col in rows.T])
        bins = np.array(
            [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, rows.T)]
        )
        margins = np.full(len(labels), bias)
        rng = np.random.default_rng(params.seed)
        for tree in range(params.n_trees):
            sampled_cols = rng.permutation(len(bins))[
                : math.ceil(params.feature_share * len(bins))
            ]
            probs = _sigmoid(margins)
            split_features, split_bins, leaves[tree], leaf_indices = _grow_tree(
                bins[sampled_cols], probs - labels, probs * (1 - probs), params
            )
            features[tree] = sampled_cols[split_features]
            thresholds[tree] = edges[features[tree], split_bins]
            margins += leaves[tree, leaf_indices]
    return Forest(bias, features, thresholds, leaves)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway from each quantile to the next value. The last is infinite."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles
        + sorted_values[np.searchsorted(sorted_values, quantiles, side="right")]
    ) / 2


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, params: Boosting
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return its split features, split bins, leaf values and each row's leaf.

    A node's split bin is the last bin assigned to its left child.
    """
    n_bins = params.n_bins
    nodes = np.zeros(len(gradients), np.intp)
    features, split_bins = [], []
    for level in range(params.depth):
        hist_indices = nodes * n_bins + bins
        histograms = [
            [np.bincount(indices, weights, n_bins << level) for indices in hist_indices]
            for weights in (gradients, hessians, None)
        ]
        left = (
            np.reshape(histograms, (3, len(bins), -1, n_bins))
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        total = left[..., -1:]
        gains = sum(
            child[0] ** 2 / (child[1] + params.l2) for child in (left, total - left)
        )
        gains -= total[0] ** 2 / (total[1] + params.l2)
        gains[np.minimum(left[2], total[2] - left[2]) < params.min_leaf_rows] = 0
        gains = gains.reshape(1 << level, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
        split_bin[gains.max(axis=1) <= 1e-9] = n_bins - 1
        nodes = 2 * nodes + (
            bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
        features.append(feature)
        split_bins.append(split_bin)
    gradient_sums, hessian_sums = (
        np.bincount(nodes, weights, 2**params.depth)
        for weights in (gradients, hessians)
    )
    leaf_values = -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
    return np.concatenate(features), np.concatenate(split_bins), leaf_values, nodes


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
