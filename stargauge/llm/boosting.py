"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEAF_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored by level. Each node splits on a feature; values above its threshold go right."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        rows = np.arange(len(x))
        node = np.zeros(len(x), np.int64)
        for features, thresholds in zip(self.features, self.thresholds):
            node = 2 * node + (x[rows, features[node]] > thresholds[node])
        return self.leaves[node]


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss and histogram-based split finding."""

    n_trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3

    def fit(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> list[Tree]:
        """Fit trees whose predictions sum to the log odds of ``y``. The first is a single leaf holding the prior."""
        prior = np.log((weights @ y + 0.5) / (weights @ (1 - y) + 0.5))
        trees = [Tree([], [], np.array([prior]))]
        margins = np.full(len(y), prior)
        edges = np.stack([_bin_edges(column) for column in x.T])
        bins = np.stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, x.T)
            ]
        )
        for _ in range(self.n_trees):
            p = sigmoid(margins)
            trees.append(
                self._grow(bins, edges, weights * (y - p), weights * p * (1 - p))
            )
            margins += trees[-1].predict(x)
        return trees

    def _grow(
        self,
        bins: np.ndarray,
        edges: np.ndarray,
        neg_grads: np.ndarray,
        hessians: np.ndarray,
    ) -> Tree:
        rows, node, features, thresholds = (
            np.arange(len(neg_grads)),
            np.zeros(len(neg_grads), np.int64),
            [],
            [],
        )
        for level in range(self.depth):
            node_bins = bins + node * _BINS
            grad, hess = (
                _cumulative_bin_sums(node_bins, values, 2**level)
                for values in (neg_grads, hessians)
            )
            right_grad = grad[..., -1:] - grad
            right_hess = hess[..., -1:] - hess
            gains = grad**2 / (hess + _LEAF_L2_PENALTY) + right_grad**2 / (
                right_hess + _LEAF_L2_PENALTY
            )
            feature, last_left_bin = np.divmod(
                gains.reshape(2**level, -1).argmax(axis=1), _BINS
            )
            features.append(feature)
            thresholds.append(edges[feature, last_left_bin])
            node = 2 * node + (bins[feature[node], rows] > last_left_bin[node])
        grad, hess = (
            np.bincount(node, values, 2**self.depth) for values in (neg_grads, hessians)
        )
        return Tree(
            features, thresholds, self.learning_rate * grad / (hess + _LEAF_L2_PENALTY)
        )


@dataclass(frozen=True)
class CalibratedTrees:
    """One ensemble per fold, and an isotonic calibration curve that maps their mean margin to a probability."""

    ensembles: list[list[Tree]]
    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        weights: np.ndarray,
        folds: np.ndarray,
        boosting: Boosting,
    ) -> CalibratedTrees:
        """Fit one ensemble with each fold held out, then calibrate on the out-of-fold margins."""
        ensembles, oof_margins = [], np.zeros(len(y))
        for fold in np.unique(folds):
            is_holdout = folds == fold
            ensembles.append(
                boosting.fit(x[~is_holdout], y[~is_holdout], weights[~is_holdout])
            )
            oof_margins[is_holdout] = sum(
                tree.predict(x[is_holdout]) for tree in ensembles[-1]
            )
        return cls(ensembles, *fit_isotonic(oof_margins, y, weights))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, or zero if the model was fitted on no rows."""
        if not self.ensembles:
            return np.zeros(len(x))
        margins = sum(
            tree.predict(x) for trees in self.ensembles for tree in trees
        ) / len(self.ensembles)
        return np.interp(margins, self.margins, self.probabilities).clip(0, 1)


def fit_isotonic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm, and return its breakpoints."""
    values, inverse = np.unique(x, return_inverse=True)
    pools = []
    for high, total, weight in zip(
        values, np.bincount(inverse, weights * y), np.bincount(inverse, weights)
    ):
        low = high
        while pools and pools[-1][2] / pools[-1][3] >= total / weight:
            low, _, prev_total, prev_weight = pools.pop()
            total, weight = total + prev_total, weight + prev_weight
        pools.append((low, high, total, weight))
    breakpoints = {
        bound: total / weight
        for low, high, total, weight in pools
        for bound in (low, high)
    }
    return np.array(list(breakpoints)), np.array(list(breakpoints.values()))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge: a midpoint between adjacent distinct values, or infinity for unused bins."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.concatenate([midpoints, np.full(_BINS - len(midpoints), np.inf)])


def _cumulative_bin_sums(
    node_bins: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return cumulative sums of ``values`` over bins, indexed by node, feature and bin."""
    histograms = [
        np.bincount(indices, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
        for indices in node_bins
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)
