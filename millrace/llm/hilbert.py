"""N-dimensional Hilbert curve indices, used as locality-preserving sort keys for vectors."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 62
_LEAST_BITS_PER_AXIS, _MOST_BITS_PER_AXIS = 2, 12


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over a grid on selected ``axes``. Each row of ``edges`` splits one axis into ``2 ** bits`` cells."""

    axes: np.ndarray
    edges: np.ndarray
    bits: int

    @classmethod
    def through(cls, sample: np.ndarray) -> "HilbertCurve":
        """Fit a curve to ``sample``, using as many of the highest-variance axes as fit in a key, binned by quantile."""
        sample = sample if sample.size else np.zeros((1, 1))
        axes = np.argsort(-sample.var(axis=0), kind="stable")[
            : _KEY_BITS // _LEAST_BITS_PER_AXIS
        ]
        bits = min(_KEY_BITS // len(axes), _MOST_BITS_PER_AXIS)
        quantile_indices = np.arange(1, 1 << bits) * len(sample) >> bits
        return cls(
            axes, np.sort(sample[:, axes], axis=0)[quantile_indices].T.copy(), bits
        )

    @property
    def width(self) -> int:
        """The number of leading vector dimensions required by :meth:`keys`."""
        return int(self.axes.max()) + 1

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = [
            np.searchsorted(edges, vectors[:, axis])
            for axis, edges in zip(self.axes, self.edges, strict=True)
        ]
        return hilbert_keys(np.array(cells), self.bits)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells`` using Skilling's algorithm (2004).

    Starting at the coarsest level, the lower bits are inverted or swapped with those of the first axis, which aligns
    each subcube with its neighbours. The interleaved bits are then the Gray code of the key.
    """
    axes = cells.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((keys ^ axis >> level) & 1)
    return keys
