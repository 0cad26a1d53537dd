"""Gradient-boosted decision trees for binary classification on integer features in `[0, N_BINS)`."""

from typing import NamedTuple

import numpy as np

N_BINS = 64

_SHRINKAGE = 0.3
_LEAF_PENALTY = 1.0

# Examples with gradients this small are excluded from split finding but still contribute to leaf values.
_CONVERGENCE_TOLERANCE = 0.005


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order. A row goes right if its feature exceeds the node's threshold."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        margins = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        n_leaves = self.leaves.shape[1]
        for features, thresholds, leaves in zip(*self, strict=True):
            node_ids = np.ones(len(rows), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node_ids = 2 * node_ids + (
                    rows[row_indices, features[node_ids]] > thresholds[node_ids]
                )
            margins += leaves[node_ids - n_leaves]
        return margins


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 5
) -> BoostedTrees:
    """Fit histogram-based trees by Newton boosting on logistic loss. Examples are deduplicated and weighted by count."""
    examples, weights = np.unique(
        np.c_[rows, labels].astype(np.uint8), axis=0, return_counts=True
    )
    columns = np.ascontiguousarray(examples[:, :-1].T)
    labels = examples[:, -1]
    shape = (n_trees, 1 << depth)
    trees = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape)
    )
    margins = np.zeros(len(labels))
    row_indices = np.arange(len(labels))
    for features, thresholds, leaves in zip(*trees, strict=True):
        predicted = 1 / (1 + np.exp(-margins))
        gradients, hessians = weights * (predicted - labels), weights * predicted * (
            1 - predicted
        )
        node_ids = np.ones(len(labels), np.int64)
        active = np.flatnonzero(np.abs(gradients) > _CONVERGENCE_TOLERANCE)
        split_inputs = columns.take(active, axis=1), gradients[active], hessians[active]
        for n_nodes in 1 << np.arange(depth):
            level = slice(n_nodes, 2 * n_nodes)
            features[level], thresholds[level] = _best_splits(
                node_ids[active] - n_nodes, n_nodes, *split_inputs
            )
            node_ids = 2 * node_ids + (
                columns[features[node_ids], row_indices] > thresholds[node_ids]
            )
        leaf_ids = node_ids - len(leaves)
        grad_sums, hess_sums = (
            np.bincount(leaf_ids, values, len(leaves))
            for values in (gradients, hessians)
        )
        leaves[:] = -_SHRINKAGE * grad_sums / (hess_sums + _LEAF_PENALTY)
        margins += leaves[leaf_ids]
    return trees


def _best_splits(
    node_ids: np.ndarray,
    n_nodes: int,
    columns: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(node_ids * N_BINS + column, values, n_nodes * N_BINS)
            for column in columns
        ]
        return (
            np.reshape(histograms, (len(columns), n_nodes, N_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    grad_sums = cumulative_histograms(gradients)
    hess_sums = cumulative_histograms(hessians)
    left_gain = grad_sums**2 / (hess_sums + _LEAF_PENALTY)
    right_gain = (grad_sums[..., -1:] - grad_sums) ** 2 / (
        hess_sums[..., -1:] - hess_sums + _LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), N_BINS
    )
