"""Histogram-based gradient-boosted trees, stored as flat arrays.

Each tree is a complete binary tree in heap layout: node ``i`` has children ``2i + 1`` and
``2i + 2``. This lets all rows traverse all trees at once, with one array operation per level.
"""

from typing import NamedTuple

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class TreeEnsemble(NamedTuple):
    """The split features, split thresholds and leaf log-odds contributions of each tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Values above a threshold go right."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


class GradientBoostingTrainer(NamedTuple):
    """Trainer that fits a tree ensemble by Newton boosting on logistic loss, with quantile bins."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    features_per_tree: float = 0.5

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to 0/1 ``labels``. With no training rows, it predicts 0.5."""
        n_internal = 2**self.depth - 1
        n_features = rows.shape[1]
        ensemble = TreeEnsemble(
            features=np.zeros((self.n_trees, n_internal), np.intp),
            thresholds=np.full((self.n_trees, n_internal), np.inf),
            leaves=np.zeros((self.n_trees, n_internal + 1)),
            prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        )
        if not len(rows):
            return ensemble
        edges = np.stack([self._edges(column) for column in rows.T])
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
        )
        logits = np.full(len(rows), ensemble.prior)
        rng = np.random.default_rng(0)
        n_sampled = int(np.ceil(n_features * self.features_per_tree))
        for tree in range(self.n_trees):
            sampled_features = rng.permutation(n_features)[:n_sampled]
            probs = sigmoid(logits)
            neg_grad, hess = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(rows), np.intp)
            for n_nodes in 2 ** np.arange(self.depth):
                best_idx, split_bin = self._best_splits(
                    bins[sampled_features], nodes, n_nodes, neg_grad, hess
                )
                feature = sampled_features[best_idx]
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                ensemble.features[tree, level] = feature
                ensemble.thresholds[tree, level] = edges[feature, split_bin]
                nodes = 2 * nodes + (
                    bins[feature[nodes], np.arange(len(rows))] > split_bin[nodes]
                )
            grad_sums, hess_sums = (
                np.bincount(nodes, x, n_internal + 1) for x in (neg_grad, hess)
            )
            ensemble.leaves[tree] = (
                self.learning_rate * grad_sums / (hess_sums + self.ridge)
            )
            logits += ensemble.leaves[tree, nodes]
        return ensemble

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Compute upper bin edges midway between adjacent values. The last edge is infinite."""
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.n_bins + 1) / self.n_bins, method="lower"
        )
        return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        neg_grad: np.ndarray,
        hess: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each node's best split feature and last left bin. The final bin means no split."""

        def cumulative_histograms(values: np.ndarray) -> np.ndarray:
            flat_indices = nodes * self.n_bins + bins
            size = n_nodes * self.n_bins
            histograms = np.stack(
                [np.bincount(idx, values, size) for idx in flat_indices]
            )
            return (
                histograms.reshape(len(bins), n_nodes, self.n_bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        grad_sums = cumulative_histograms(neg_grad)
        hess_sums = cumulative_histograms(hess)
        left_gain = grad_sums**2 / (hess_sums + self.ridge)
        right_gain = (grad_sums[..., -1:] - grad_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + self.ridge
        )
        return np.divmod(
            (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), self.n_bins
        )
