"""Permutation indexing of vectors by their nearest pivots, with the search width calibrated to a target recall.

Similar vectors share many pivots when the data is uniformly distributed. Embeddings often share a dominant direction
instead, so high cosine similarity says much less about the residual, which is all that distinguishes pivots. No fixed
number of posting lists suits both cases, so the :class:`SearchWidth` is calibrated on known matching pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from millrace.llm.ragged import Ragged

CELLS_PER_PRODUCT = 1 << 21

_MAX_POSTING_LISTS = 64
_WIDENING_FACTOR = 1.25
# Fraction of the false negative budget allocated to the posting lists. The rest goes to the shared-pivot filter.
_LIST_MISS_FRACTION = 0.75


@dataclass(frozen=True)
class SearchWidth:
    """Search parameters: keep ``nearest`` pivots, index under ``lists`` of them, and require ``shared`` in common."""

    lists: int
    nearest: int
    shared: int


class LinkedPairs(NamedTuple):
    """Row-aligned pairs of matching unit vectors, weighted by the number of links each pair represents."""

    left: np.ndarray
    right: np.ndarray
    weights: np.ndarray


class Pivots:
    """Reference unit vectors. Each pivot's mean cosine is subtracted so central pivots do not dominate the index."""

    def __init__(self, units: np.ndarray):
        self.units = units
        self.centre = units.sum(axis=0) / max(len(units), 1)

    def __len__(self) -> int:
        return len(self.units)

    @classmethod
    def spread_over(cls, sample: np.ndarray, threshold: float) -> "Pivots":
        """Build pivots from a sample, dropping vectors near an earlier one so no direction dominates permutations."""
        sample_f32 = sample.astype(np.float32)
        is_distinct = np.ones(len(sample), bool)
        batch_size = CELLS_PER_PRODUCT // max(len(sample), 1)
        for start in range(0, len(sample), batch_size):
            is_close = (
                sample_f32[start : start + batch_size]
                @ sample_f32[: start + batch_size].T
                >= threshold
            )
            is_distinct[start : start + batch_size] = ~np.tril(is_close, start - 1).any(
                axis=1
            )
        return cls(sample[is_distinct])

    def permutations(self, units: np.ndarray, num_nearest: int) -> np.ndarray:
        """Return the indices of each vector's ``num_nearest`` closest pivots, nearest first."""
        permutations = np.zeros((len(units), num_nearest), np.int16)
        batch_size = CELLS_PER_PRODUCT // len(self)
        for start in range(0, len(units), batch_size):
            distances = (self.centre - units[start : start + batch_size]) @ self.units.T
            nearest_indices = np.argpartition(distances, num_nearest - 1)[
                :, :num_nearest
            ]
            order = np.argsort(
                np.take_along_axis(distances, nearest_indices, 1), kind="stable"
            )
            permutations[start : start + batch_size] = np.take_along_axis(
                nearest_indices, order, 1
            )
        return permutations

    def borderline_pairs(self, probes: np.ndarray, threshold: float) -> LinkedPairs:
        """Generate each probe's worst-case match: at the threshold, with the same projection on the mean direction."""
        mean_direction = _l2_normalize(self.centre[None])
        projections = probes @ mean_direction.T
        residuals = _l2_normalize(probes - projections * mean_direction)
        shifted = np.roll(residuals, 1, axis=0)
        orthogonal = _l2_normalize(
            shifted - (shifted * residuals).sum(axis=1, keepdims=True) * residuals
        )
        residual_norm_sq = np.maximum(1 - projections**2, 1e-12)
        cosine = np.clip((threshold - projections**2) / residual_norm_sq, -1, 1)
        matches = projections * mean_direction + np.sqrt(residual_norm_sq) * (
            cosine * residuals + np.sqrt(1 - cosine**2) * orthogonal
        )
        return LinkedPairs(probes, _l2_normalize(matches), np.ones(len(probes)))

    def narrowest_width(
        self, min_width: SearchWidth, samples: Sequence[LinkedPairs], recall: float
    ) -> SearchWidth | None:
        """Widen the search until it reaches ``recall`` on every sample, within one pair. Return that width, or None."""
        samples, pivots_per_list = [
            pairs for pairs in samples if len(pairs.weights)
        ], min_width.nearest / min_width.lists
        max_lists = max(_MAX_POSTING_LISTS, min_width.lists)
        depths = [
            self._depths_shared(
                pairs, min(len(self), math.ceil(max_lists * pivots_per_list))
            )
            for pairs in samples
        ]

        def meets_recall(width: SearchWidth, target_recall: float) -> bool:
            for pairs, depth in zip(samples, depths, strict=True):
                is_found = (depth < width.lists).any(axis=1) & (
                    (depth < width.nearest).sum(axis=1) >= width.shared
                )
                if np.average(
                    is_found, weights=pairs.weights
                ) < target_recall - 1 / len(is_found):
                    return False
            return True

        num_lists = min_width.lists
        while num_lists <= max_lists:
            num_nearest = min(len(self), math.ceil(num_lists * pivots_per_list))
            if meets_recall(
                SearchWidth(num_lists, num_nearest, 1),
                1 - _LIST_MISS_FRACTION * (1 - recall),
            ):
                max_shared = math.ceil(
                    min_width.shared * num_nearest / min_width.nearest
                )
                widths = (
                    SearchWidth(num_lists, num_nearest, num_shared)
                    for num_shared in range(max_shared, 0, -1)
                )
                return next(width for width in widths if meets_recall(width, recall))
            num_lists = math.ceil(num_lists * _WIDENING_FACTOR)
        return None

    def _depths_shared(self, pairs: LinkedPairs, num_nearest: int) -> np.ndarray:
        """For each pair, return the larger of each shared pivot's two ranks. All other entries are int32 max."""
        combined = np.hstack(
            [self.permutations(side, num_nearest) for side in (pairs.left, pairs.right)]
        )
        order = np.argsort(combined, axis=1)
        is_shared = np.diff(np.take_along_axis(combined, order, 1)) == 0
        ranks = order % num_nearest
        return np.where(
            is_shared, np.maximum(ranks[:, :-1], ranks[:, 1:]), np.iinfo(np.int32).max
        )


def chunk_size_for(matrix: np.ndarray) -> int:
    """Return a chunk size, in vector elements, that bounds the size of a chunk's product with ``matrix``."""
    return matrix.shape[1] * CELLS_PER_PRODUCT // max(matrix.shape)


def rescale_vectors(vectors: Ragged) -> Ragged:
    """Cast to float64 and scale each vector by a power of two, which is exact and keeps its squares in range."""
    values = vectors.values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), vectors.offsets[:-1]))
    return Ragged(
        np.ldexp(values, -np.repeat(exponents, vectors.lengths)), vectors.offsets
    )


def unit_vectors(vectors: Ragged, width: int | None = None) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``width`` dimensions."""
    values = rescale_vectors(vectors).values
    norms = np.sqrt(Ragged(values**2, vectors.offsets).sums(np.float64))
    return Ragged(
        values / np.repeat(norms, vectors.lengths), vectors.offsets
    ).to_matrix(width)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
