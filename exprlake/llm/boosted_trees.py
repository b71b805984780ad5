"""Histogram gradient-boosted trees for binary classification (after Ke et al., NeurIPS 2017)."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``penalty`` is the L2 regularization on leaf values."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    min_leaf_rows: int = 3
    penalty: float = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of approximately equal-frequency bins, padded with infinity."""
    distinct = np.unique(values)
    if len(distinct) > n_bins:
        quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        lower_idx = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
    else:
        lower_idx = np.arange(len(distinct) - 1)
    edges = np.full(n_bins, np.inf)
    edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    grad_hess: tuple,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and bin for each node in a tree level.

    The split bin is the highest bin sent to the left child, so the last bin means no split.
    """
    histograms = np.empty((3, n_nodes, len(binned), config.bins))
    for feature, bins in enumerate(binned):
        flat_idx = node_ids * config.bins + bins
        for histogram, weights in zip(histograms, (*grad_hess, None)):
            sums = np.bincount(flat_idx, weights, n_nodes * config.bins)
            histogram[:, feature] = sums.reshape(n_nodes, -1)

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.penalty)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(
        is_valid, leaf_gain(left) + leaf_gain(right) - leaf_gain(parent), 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, config.bins - 1)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored as arrays, one row per tree.

    Node ``i`` routes a sample to node ``2i + 2`` if its value for ``features[i]`` exceeds
    ``thresholds[i]``, and to ``2i + 1`` otherwise. A node with no split has an infinite threshold.
    """

    baseline: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Minimize log loss on labels in [0, 1]. With no samples, the model always predicts 0.5."""
        n_leaves = 1 << config.depth
        ensemble = cls(
            baseline=float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))),
            features=np.zeros((config.trees, n_leaves - 1), np.int64),
            thresholds=np.full((config.trees, n_leaves - 1), np.inf),
            leaves=np.zeros((config.trees, n_leaves)),
        )
        edges = np.array(
            [_compute_bin_edges(column, config.bins) for column in samples.T]
        )
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.int16
        )
        logits = np.full(len(samples), ensemble.baseline)
        sample_idx = np.arange(len(samples))
        for tree in range(config.trees):
            probs = sigmoid(logits)
            grad_hess = (probs - labels, probs * (1 - probs))
            node_ids = np.zeros(len(samples), np.int64)
            for n_nodes in (1 << level for level in range(config.depth)):
                feature, split_bin = _find_best_splits(
                    binned, node_ids, n_nodes, grad_hess, config
                )
                ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
                ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                    feature, split_bin
                ]
                node_ids = 2 * node_ids + (
                    binned[feature[node_ids], sample_idx] > split_bin[node_ids]
                )
            gradient, hessian = (
                np.bincount(node_ids, values, n_leaves) for values in grad_hess
            )
            newton_step = -gradient / (hessian + config.penalty)
            ensemble.leaves[tree] = config.learning_rate * newton_step
            logits += ensemble.leaves[tree, node_ids]
        return ensemble

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each sample.

        Traversal is vectorized over all samples and trees, one level per iteration.
        """
        tree_idx = np.arange(len(self.leaves))
        sample_idx = np.arange(len(samples))[:, None]
        node_ids = np.zeros((len(samples), len(tree_idx)), np.int64)
        n_internal_nodes = self.features.shape[1]
        for _ in range(n_internal_nodes.bit_length()):
            goes_right = (
                samples[sample_idx, self.features[tree_idx, node_ids]]
                > self.thresholds[tree_idx, node_ids]
            )
            node_ids = 2 * node_ids + 1 + goes_right
        return sigmoid(
            self.baseline
            + self.leaves[tree_idx, node_ids - n_internal_nodes].sum(axis=1)
        )
