"""Histogram-based gradient-boosted decision trees with logistic loss."""

from dataclasses import dataclass

import numpy as np

from graphtables.llm.common.fitting import sigmoid

_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per row in each array.

    Node `n` routes a row to `2n + 1` if its feature is at most the threshold, else to `2n + 2`.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each feature row."""
        tree_ids = np.arange(len(self.features))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaf_values[tree_ids, nodes - num_internal].sum(axis=1)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees level by level, each taking a Newton step on the loss scaled by `learning_rate`."""
    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = [
        np.searchsorted(col_edges, column)
        for col_edges, column in zip(edges, rows.T, strict=True)
    ]
    bins = np.array(bins, np.uint8)
    margins, ensemble = np.zeros(len(rows)), []
    for _ in range(trees):
        probs = sigmoid(margins)
        gradient, hessian = probs - labels, probs * (1 - probs)
        nodes, splits = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, 2**level, gradient, hessian
            )
            splits.append((feature, edges[feature, split_bin]))
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(rows))] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, stat, 2**depth) for stat in (gradient, hessian)
        )
        leaf_values = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += leaf_values[nodes]
        ensemble.append((*map(np.concatenate, zip(*splits, strict=True)), leaf_values))
    return BoostedTrees(*map(np.array, zip(*ensemble, strict=True)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges padded with infinity: distinct values if few, otherwise quantiles."""
    values = np.unique(column)
    if len(values) > _BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _BINS), method="lower")
        )
    return np.pad(
        values[:-1].astype(float), (0, _BINS - len(values) + 1), constant_values=np.inf
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and last left bin for each of a level's `width` nodes."""
    gains, offsets = [], nodes * _BINS
    for column in bins:
        cum_grad, cum_hess = (
            np.bincount(offsets + column, stat, width * _BINS)
            .reshape(width, _BINS)
            .cumsum(axis=1)
            for stat in (gradient, hessian)
        )
        right_gain = (cum_grad[:, -1:] - cum_grad) ** 2 / (
            cum_hess[:, -1:] - cum_hess + _L2_PENALTY
        )
        gains.append(cum_grad**2 / (cum_hess + _L2_PENALTY) + right_gain)
    return np.divmod(np.hstack(gains).argmax(axis=1), _BINS)
