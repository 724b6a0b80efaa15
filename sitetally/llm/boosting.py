"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row, in heap order: node `n` has children `2n + 1` and `2n + 2`.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over all rows and trees, one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), dtype=np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.base + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss. `l2` regularizes leaf values, and a split must gain at least `min_gain`."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 0.01

    def fit(
        self, rows: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray | int = 1
    ) -> TreeEnsemble:
        """Fit an ensemble, counting each row `sample_weight` times. With no rows, the model predicts 0.5."""
        edges = np.array([self._bin_edges(column) for column in rows.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, rows.T)
            ]
        )
        n_internal_nodes = 2**self.depth - 1
        row_indices = np.arange(len(rows))
        features = np.zeros((self.trees, n_internal_nodes), dtype=np.int64)
        split_bins = features.copy()
        leaves = np.zeros((self.trees, n_internal_nodes + 1))
        base_logit = float(
            np.log(
                ((sample_weight * labels).sum() + 1)
                / ((sample_weight * (1 - labels)).sum() + 1)
            )
        )
        logits = np.full(len(rows), base_logit)
        for tree in range(self.trees):
            predicted = _sigmoid(logits)
            gradient, hessian = sample_weight * (
                predicted - labels
            ), sample_weight * predicted * (1 - predicted)
            node = np.zeros(len(rows), dtype=np.int64)
            for n_nodes in 2 ** np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    binned, node, n_nodes, gradient, hessian
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                features[tree, level], split_bins[tree, level] = feature, split_bin
                node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
            gradient_sum, hessian_sum = (
                np.bincount(node, values, n_internal_nodes + 1)
                for values in (gradient, hessian)
            )
            leaves[tree] = -self.learning_rate * gradient_sum / (hessian_sum + self.l2)
            logits += leaves[tree, node]
        return TreeEnsemble(features, edges[features, split_bins], leaves, base_logit)

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge: the midpoint of a quantile and the next value, or infinity for the last bin."""
        edges = np.full(self.bins, np.inf)
        values = np.unique(column)
        if len(values) > 1:
            quantiles = np.quantile(
                column, np.arange(1, self.bins) / self.bins, method="lower"
            )
            lower_indices = np.unique(
                np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
            )
            edges[: len(lower_indices)] = (
                values[lower_indices] + values[lower_indices + 1]
            ) / 2
        return edges

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""
        histograms = np.zeros((2, n_nodes, len(binned), self.bins))
        for feature, bins in enumerate(binned):
            flat_indices = node * self.bins + bins
            for histogram, values in zip(histograms, (gradient, hessian)):
                histogram[:, feature] = np.bincount(
                    flat_indices, values, n_nodes * self.bins
                ).reshape(n_nodes, self.bins)

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.l2)

        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        gains = (
            score_node(left) + score_node(parent - left) - score_node(parent)
        ).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(
            gains.max(axis=1) >= self.min_gain, split_bin, self.bins - 1
        )
