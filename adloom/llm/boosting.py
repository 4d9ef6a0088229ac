"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. Both child indices of a leaf point to the leaf itself."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees together level by level."""
        rows = np.arange(len(features))[:, None]
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit the log-odds of ``labels`` using histogram-based Newton boosting.

    The predicted probability is non-decreasing in features with monotonic constraint 1 and non-increasing
    in those with constraint -1. With no training rows, it is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(constraints), config)
    margin, roots = np.full(len(labels), bias), []
    for _ in range(config.trees if len(labels) else 0):
        predicted = _sigmoid(margin)
        roots.append(
            builder.add_tree(predicted - labels, predicted * (1 - predicted), margin)
        )
    feature, threshold, left, right, value = np.array(builder.nodes).reshape(-1, 5).T
    feature, left, right, roots = (
        np.array(x, np.intp) for x in (feature, left, right, roots)
    )
    return Forest(bias, config.depth, roots, feature, threshold, left, right, value)


class _TreeBuilder:
    """Builds trees into a shared list of (feature, threshold, left, right, value) nodes."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, config: BoostingConfig
    ):
        self.nodes: list[tuple] = []
        self._settings = config
        self._directions = constraints[:, None]
        self._edges = [_compute_bin_edges(column, config.bins) for column in features.T]
        bin_indices = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._edges, features.T)]
        )
        self._cells = bin_indices + config.bins * np.arange(len(self._edges))

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray, margin: np.ndarray
    ) -> int:
        """Grow a tree, add its output to ``margin`` in place, and return the index of its root."""

        def build_node(
            rows: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            node = len(self.nodes)
            leaf_weight = self._weight(
                gradient[rows].sum(), hessian[rows].sum(), low, high
            )
            self.nodes.append(
                (0, 0.0, node, node, leaf_weight * self._settings.learning_rate)
            )
            split = (
                self._best_split(rows, gradient, hessian, low, high)
                if remaining_depth
                else None
            )
            if split is None:
                margin[rows] += leaf_weight * self._settings.learning_rate
                return node
            feature, split_bin, midpoint = split
            # Bound each subtree's leaf weights at the midpoint so that deeper splits cannot violate monotonicity.
            lower = (low, midpoint)
            upper = (midpoint, high)
            inherited = (low, high)
            bounds = {1: (lower, upper), -1: (upper, lower), 0: (inherited, inherited)}[
                self._directions[feature, 0]
            ]
            goes_left = self._cells[rows, feature] % self._settings.bins <= split_bin
            left = build_node(rows[goes_left], remaining_depth - 1, *bounds[0])
            right = build_node(rows[~goes_left], remaining_depth - 1, *bounds[1])
            self.nodes[node] = (
                feature,
                self._edges[feature][split_bin],
                left,
                right,
                0.0,
            )
            return node

        return build_node(np.arange(len(margin)), self._settings.depth, -np.inf, np.inf)

    def _best_split(
        self, rows, gradient, hessian, low, high
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child weights), or None without gain."""
        flat_bins = self._cells[rows]
        shape = (len(self._edges), self._settings.bins)

        def cumulative_histogram(values: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                flat_bins.ravel(), np.repeat(values, shape[0]), shape[0] * shape[1]
            )
            return histogram.reshape(shape).cumsum(axis=1)

        left = np.stack(
            [
                cumulative_histogram(x)
                for x in (gradient[rows], hessian[rows], np.ones(len(rows)))
            ]
        )
        right = left[:, :, -1:] - left
        weights = [self._weight(side[0], side[1], low, high) for side in (left, right)]
        loss = sum(
            side[0] * weight + (side[1] + self._settings.ridge) * weight**2 / 2
            for side, weight in zip((left, right), weights)
        )
        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._directions * (weights[1] - weights[0]) >= 0
        gain = np.where(is_valid, loss[0, -1] - loss, 0)
        best = np.unravel_index(gain.argmax(), shape)
        return (
            (*best, (weights[0][best] + weights[1][best]) / 2)
            if gain[best] > 1e-9
            else None
        )

    def _weight(self, gradient, hessian, low: float, high: float):
        return np.clip(-gradient / (hessian + self._settings.ridge), low, high)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges at quantiles of the distinct values, each midway between two adjacent values."""
    distinct_values = np.unique(column)
    midpoints = (distinct_values[1:] + distinct_values[:-1]) / 2
    positions = np.linspace(0, len(midpoints) - 1, min(num_bins - 1, len(midpoints)))
    return midpoints[positions.round().astype(int)]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
