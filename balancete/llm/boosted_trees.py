"""Histogram gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored like a heap: the children of node `i` are `2i + 1` and `2i + 2`.
A batch therefore traverses all trees at once, with one array lookup per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters controlling ensemble size and regularization."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Forest:
    """Tree ensemble with one array row per tree. Samples above a node's threshold go right."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges midway between each quantile and the next value, ending in inf."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    derivatives: list,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = binned + nodes * params.bins
    gradient, hessian, counts = (
        np.stack(
            [
                np.bincount(idx, weights, num_nodes * params.bins)
                for idx in histogram_indices
            ]
        )
        .reshape(len(binned), num_nodes, params.bins)
        .swapaxes(0, 1)
        .cumsum(axis=2)
        for weights in (*derivatives, None)
    )
    left = gradient**2 / (hessian + params.l2)
    right = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + params.l2
    )
    is_valid_split = (
        np.minimum(counts, counts[..., -1:] - counts) >= params.min_leaf_rows
    )
    gains = np.where(is_valid_split, left + right - left[..., -1:], 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit the ensemble with Newton steps on logistic loss. With no training rows, it predicts 0.5.

    Ties between splits are broken by lowest feature index, then lowest threshold.
    """
    num_internal = 2**params.depth - 1
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        bias,
        np.zeros((params.trees, num_internal), np.intp),
        np.full((params.trees, num_internal), np.inf),
        np.zeros((params.trees, num_internal + 1)),
    )
    if not len(rows):
        return forest

    edges = np.stack([_compute_bin_edges(values, params.bins) for values in rows.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    margins = np.full(len(rows), bias)
    row_indices = np.arange(len(rows))
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        derivatives = [probabilities - labels, probabilities * (1 - probabilities)]
        nodes = np.zeros(len(rows), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, num_nodes, derivatives, params
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = edges[feature, split_bin]
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        gradient, hessian = (
            np.bincount(nodes, weights, num_internal + 1) for weights in derivatives
        )
        forest.leaves[tree] = -params.learning_rate * gradient / (hessian + params.l2)
        margins += forest.leaves[tree, nodes]
    return forest
