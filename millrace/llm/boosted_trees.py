"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Each tree takes a Newton step on the logistic loss (Chen and Guestrin, 2016), using histogram-based split finding.
A split on a constrained feature must order its child values according to the constraint, and their midpoint then
bounds the values in both subtrees. This makes every tree, and therefore the ensemble, monotonic in that feature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_NUM_BINS = 256
_CELLS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``shrinkage`` is the learning rate and ``penalty`` is the L2 regularization weight."""

    trees: int = 60
    depth: int = 4
    shrinkage: float = 0.2
    penalty: float = 1.0
    min_leaf_examples: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    A row moves to the left child, ``lower[node]``, or to ``lower[node] + 1`` if its feature exceeds the threshold.
    Leaves have an infinite threshold and point to themselves, so traversal is vectorized as ``depth`` steps over all
    rows and trees. Internal nodes store the value they would have had as leaves.
    """

    features: np.ndarray
    thresholds: np.ndarray
    lower: np.ndarray
    values: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each sample."""
        margins = np.full(len(samples), self.bias)
        for batch in self._slices(len(samples)):
            *_, leaves = self._paths(samples[batch])
            margins[batch] += self.values[leaves].sum(axis=1)
        return margins

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(samples))

    def contributions(self, samples: np.ndarray) -> np.ndarray:
        """Return per-feature contributions to each sample's log odds, relative to the bias plus the root values."""
        contributions = np.zeros(samples.shape)
        for batch in self._slices(len(samples)):
            for parents, children in pairwise(self._paths(samples[batch])):
                indices = np.arange(len(parents))[:, None], self.features[parents]
                np.add.at(
                    contributions[batch],
                    indices,
                    self.values[children] - self.values[parents],
                )
        return contributions

    def _slices(self, num_samples: int) -> Iterator[slice]:
        batch_size = _CELLS_PER_STEP // max(len(self.roots), 1)
        return (
            slice(start, start + batch_size)
            for start in range(0, num_samples, batch_size)
        )

    def _paths(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each sample's node index in each tree, level by level from the roots to the leaves."""
        nodes = np.tile(self.roots, (len(samples), 1))
        yield nodes
        for _ in range(self.depth):
            nodes = self.lower[nodes] + (
                np.take_along_axis(samples, self.features[nodes], 1)
                > self.thresholds[nodes]
            )
            yield nodes


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings,
) -> Forest:
    """Fit a boosted tree ensemble to boolean ``labels``.

    ``constraints`` sets each feature's monotonicity: 1 for non-decreasing, -1 for non-increasing, 0 for unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    builder = _TreeBuilder(samples, np.array(constraints), settings, bias)
    roots = [builder.add_tree(labels) for _ in range(settings.trees)]
    features, thresholds, left_children, values = map(
        np.array, zip(*builder.nodes, strict=True)
    )
    return Forest(
        features,
        thresholds,
        left_children,
        values,
        np.array(roots),
        settings.depth,
        bias,
    )


class _TreeBuilder:
    """Appends trees to ``nodes`` and updates the training margins with their leaf values."""

    def __init__(
        self,
        samples: np.ndarray,
        constraints: np.ndarray,
        settings: BoostingSettings,
        bias: float,
    ):
        self._rows = samples
        self._directions = constraints
        self._settings = settings
        self._bins = np.array([_bin_values(values) for values in samples.T], np.uint8)
        self._margins = np.full(len(samples), bias)
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self, labels: np.ndarray) -> int:
        predictions = _sigmoid(self._margins)
        root = len(self.nodes)
        residuals = labels - predictions
        hessians = predictions * (1 - predictions)
        self.nodes.append(None)
        stack = [(root, np.arange(len(labels)), 0, (-np.inf, np.inf))]
        while stack:
            node, indices, depth, bounds = stack.pop()
            weights = residuals[indices], hessians[indices]
            split = (
                self._best_split(indices, weights, bounds)
                if depth < self._settings.depth
                else None
            )
            value = (
                self._settings.shrinkage
                * self._step(weights[0].sum(), weights[1].sum(), bounds)[0]
            )
            if split is None:
                self.nodes[node] = 0, np.inf, node, value
                self._margins[indices] += value
                continue
            feature, split_bin, midpoint = split
            is_left = self._bins[feature, indices] <= split_bin
            child_rows, left_child = (indices[is_left], indices[~is_left]), len(
                self.nodes
            )
            # Place the threshold midway between the two sides to generalize best to unseen samples.
            threshold = (
                self._rows[child_rows[0], feature].max()
                + self._rows[child_rows[1], feature].min()
            ) / 2
            self.nodes[node] = feature, threshold, left_child, value
            self.nodes += [None, None]
            direction = self._directions[feature]
            child_bounds = (
                [(bounds[0], midpoint), (midpoint, bounds[1])][::direction]
                if direction
                else [bounds, bounds]
            )
            stack += [
                (left_child + side, child_rows[side], depth + 1, child_bounds[side])
                for side in (0, 1)
            ]
        return root

    def _best_split(
        self,
        indices: np.ndarray,
        weights: tuple[np.ndarray, np.ndarray],
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None if there is no gain."""
        binned = self._bins[:, indices].astype(np.intp)
        left = np.array(
            [
                [np.bincount(bins, weight, _NUM_BINS) for bins in binned]
                for weight in (*weights, None)
            ]
        ).cumsum(2)
        total = left[:, :, -1:]
        right = total - left
        (left_value, left_gain), (right_value, right_gain) = (
            self._step(side[0], side[1], bounds) for side in (left, right)
        )
        is_monotonic = self._directions[:, None] * (right_value - left_value) >= 0
        is_valid = is_monotonic & (
            np.minimum(left[2], right[2]) >= self._settings.min_leaf_examples
        )
        gains = np.where(
            is_valid,
            left_gain + right_gain - self._step(total[0], total[1], bounds)[1],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*map(int, best), (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _step(
        self, residual_sum, hessian_sum, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value, clipped to ``bounds``, and the resulting loss reduction."""
        regularized_hessian = hessian_sum + self._settings.penalty
        value = np.clip(residual_sum / regularized_hessian, *bounds)
        return value, value * (residual_sum - regularized_hessian * value / 2)


def _bin_values(values: np.ndarray) -> np.ndarray:
    """Spread distinct values evenly across bins, so that a very frequent value does not crowd out rare ones."""
    distinct, ranks = np.unique(values, return_inverse=True)
    return ranks * _NUM_BINS // max(len(distinct), 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
