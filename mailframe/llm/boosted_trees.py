"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from mailframe.llm.logistic import logit, sigmoid

_NUM_BINS = 128
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


class Forest(NamedTuple):
    """A tree ensemble as node arrays. A row goes `left` if its `feature` <= `threshold`; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict a probability for each row, traversing all trees together one level at a time."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


def fit_forest(
    rows: np.ndarray,
    targets: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss to `targets` in [0, 1].

    Predictions are non-decreasing in features with constraint 1 and non-increasing in features with constraint -1.
    With no training rows, the model always predicts 0.5.
    """
    builder = _TreeBuilder(rows, np.array(monotone_constraints), learning_rate)
    base_score = logit((targets.sum() + 1) / (len(targets) + 2))
    roots = [builder.leaf(np.arange(len(rows)), base_score)]
    for _ in range(num_trees):
        predictions = sigmoid(builder.scores)
        grad_hess = np.stack([predictions - targets, predictions * (1 - predictions)])
        roots.append(
            builder.grow(
                np.arange(len(rows)), grad_hess, max_depth, -math.inf, math.inf
            )
        )
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), max_depth)


class _TreeBuilder:
    """Builds trees into a shared node list using histogram-based splits, and tracks each row's running score."""

    def __init__(
        self, rows: np.ndarray, monotone_constraints: np.ndarray, learning_rate: float
    ) -> None:
        self._directions = monotone_constraints
        self._rate = learning_rate
        self._edges = [_compute_bin_edges(column) for column in rows.T]
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._edges, rows.T)
            ],
            np.uint8,
        )
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.scores = np.zeros(len(rows))

    def leaf(self, row_indices: np.ndarray, value: float) -> int:
        self.scores[row_indices] += value
        self.nodes.append((0, math.inf, len(self.nodes), len(self.nodes), value))
        return len(self.nodes) - 1

    def grow(
        self,
        row_indices: np.ndarray,
        grad_hess: np.ndarray,
        depth: int,
        lower_bound: float,
        upper_bound: float,
    ) -> int:
        """Build a subtree and return the index of its root.

        `grad_hess` holds the rows' gradients and Hessians. Leaf values are clipped to the bounds before shrinkage.
        """
        total_sums = grad_hess.sum(axis=1)
        value, parent_gain = _compute_leaf_value(total_sums, lower_bound, upper_bound)
        if not depth:
            return self.leaf(row_indices, self._rate * value)

        bins = self._bins[:, row_indices]
        left_sums = np.array(
            [
                [np.bincount(column, derivative, _NUM_BINS) for column in bins]
                for derivative in grad_hess
            ]
        ).cumsum(axis=2)
        right_sums = total_sums[:, None, None] - left_sums
        (left_values, left_gain), (right_values, right_gain) = _compute_leaf_value(
            left_sums, lower_bound, upper_bound
        ), _compute_leaf_value(right_sums, lower_bound, upper_bound)
        is_monotonic = self._directions[:, None] * (right_values - left_values) >= 0
        gains = np.where(is_monotonic, left_gain + right_gain - parent_gain, 0)
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, split_bin] < _MIN_GAIN:
            return self.leaf(row_indices, self._rate * value)

        # Bound both children by the midpoint so that deeper splits cannot violate the monotonic constraint.
        midpoint = (
            left_values[feature, split_bin] + right_values[feature, split_bin]
        ) / 2
        constraint = self._directions[feature]
        child_bounds = (
            [(lower_bound, midpoint), (midpoint, upper_bound)][::constraint]
            if constraint
            else [(lower_bound, upper_bound)] * 2
        )
        goes_left = bins[feature] <= split_bin
        children = [
            self.grow(row_indices[mask], grad_hess[:, mask], depth - 1, *bounds)
            for mask, bounds in zip((goes_left, ~goes_left), child_bounds)
        ]
        self.nodes.append((feature, self._edges[feature][split_bin], *children, 0.0))
        return len(self.nodes) - 1


def _compute_leaf_value(
    grad_hess_sums: np.ndarray, lower_bound: float, upper_bound: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipped Newton step for summed gradients and Hessians, and the resulting loss reduction."""
    gradient = grad_hess_sums[0]
    hessian = grad_hess_sums[1] + _L2_PENALTY
    value = np.clip(-gradient / hessian, lower_bound, upper_bound)
    return value, -value * (gradient + hessian * value / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values that divide those values evenly into bins."""
    values = np.unique(column).astype(np.float64)
    midpoints = (values[:-1] + values[1:]) / 2
    return (
        midpoints
        if len(midpoints) < _NUM_BINS
        else midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)]
    )
