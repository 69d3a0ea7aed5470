"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``penalty`` is the L2 regularization term, which shrinks leaves with little data."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 256
    min_leaf_rows: int = 2
    penalty: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A flattened tree ensemble. A row moves to ``child``, or ``child + 1`` if its feature exceeds the threshold.

    A leaf is its own child and has an infinite threshold, so all rows can take the same number of steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``, vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.child[nodes] + goes_right
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit 0/1 labels using Newton boosting on the logistic loss. With no training rows, every prediction is 0.5.

    The probability is non-decreasing in features with direction 1 and non-increasing in those with direction -1.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(directions), params)
    margins, roots = np.full(len(labels), bias), []
    for _ in range(params.trees):
        probs = _sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(labels - probs, probs * (1 - probs))
    return Forest(
        bias, params.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Builds trees on binned features. ``nodes`` holds (feature, threshold, child, value) tuples."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, params: BoostingParams
    ):
        self.features = features
        self.directions = directions
        self.boosting = params
        ranks = np.column_stack(
            [np.searchsorted(np.sort(column), column) for column in features.T]
        )
        # Bin index of each value, offset so that indices are unique across features.
        self.cells = (
            ranks * params.bins // max(len(ranks), 1)
            + np.arange(len(directions)) * params.bins
        )
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Fit a tree to the residuals (negative gradients) and Hessians, and return each row's margin update."""
        updates = np.zeros(len(residuals))
        stack = [(len(self.nodes), np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < self.boosting.depth and self._best_split(
                rows, residuals[rows], hessians[rows], bounds
            )
            if not split:
                step = (
                    self._step(residuals[rows].sum(), hessians[rows].sum(), bounds)
                    * self.boosting.learning_rate
                )
                self.nodes[node], updates[rows] = (0, np.inf, node, step), step
                continue

            feature, goes_left, midpoint = split
            left, right = rows[goes_left], rows[~goes_left]
            threshold = (
                self.features[left, feature].max() + self.features[right, feature].min()
            ) / 2
            # To enforce monotonicity, the midpoint bounds one subtree's leaves from above and the other's from below.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
                self.directions[feature]
            ]
            child = len(self.nodes)
            self.nodes[node] = (feature, threshold, child, 0.0)
            self.nodes += [None, None]
            stack += [
                (child, left, depth + 1, child_bounds[0]),
                (child + 1, right, depth + 1, child_bounds[1]),
            ]
        return updates

    def _step(
        self,
        residual_sum: np.ndarray,
        hessian_sum: np.ndarray,
        bounds: tuple[float, float],
    ) -> np.ndarray:
        return np.clip(residual_sum / (hessian_sum + self.boosting.penalty), *bounds)

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best valid split as (feature, left row mask, midpoint of the two Newton steps), or None."""
        bin_indices = self.cells[rows]
        shape = (len(self.directions), self.boosting.bins)
        histograms = [
            np.bincount(
                bin_indices.ravel(), np.repeat(weights, shape[0]), np.prod(shape)
            ).reshape(shape)
            for weights in (residuals, hessians, np.ones(len(rows)))
        ]
        left_sums = np.cumsum(histograms, axis=2)
        residual_sum, hessian_sum, count = np.stack(
            [left_sums, left_sums[:, :, -1:] - left_sums], axis=1
        )
        steps = self._step(residual_sum, hessian_sum, bounds)
        scores = (
            2 * residual_sum * steps - (hessian_sum + self.boosting.penalty) * steps**2
        ).sum(axis=0)

        is_valid = (count >= self.boosting.min_leaf_rows).all(axis=0)
        is_valid &= (steps[1] - steps[0]) * self.directions[:, None] >= 0
        gains = np.where(is_valid, scores - scores[:, -1:], 0)
        if gains.max() <= 1e-9:
            return None
        feature, split_bin = np.unravel_index(gains.argmax(), shape)
        return (
            int(feature),
            bin_indices[:, feature] <= gains.argmax(),
            steps[:, feature, split_bin].mean(),
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
