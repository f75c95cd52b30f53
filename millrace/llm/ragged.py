"""Ragged arrays: variable-length rows stored in a flat NumPy array, using Arrow's string and list layout."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

_CELLS_PER_BLOCK = 1 << 21
# Approximate cost of counting one pair of equal values, in matrix multiply-add operations.
_PRODUCTS_PER_PAIR = 300


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Sequence], dtype: type) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list or binary column, which must not contain nulls."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if isinstance(array, pa.ListArray | pa.LargeListArray):
            offsets = array.offsets.to_numpy().astype(np.int64)
            return cls(
                array.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
            )
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_matrix(self, width: int | None = None, fill: int = 0) -> np.ndarray:
        """Return a dense matrix with each row truncated to ``width`` or padded with ``fill``.

        ``width`` defaults to the length of the longest row, with a minimum of 1.
        """
        width = width or self.lengths.max(initial=1)
        matrix = np.full((len(self), width), fill, self.values.dtype)
        column_indices = np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], self.lengths
        )
        matrix[np.arange(width) < self.lengths[:, None]] = self.values[
            column_indices < width
        ]
        return matrix

    def to_bytes(self) -> pa.Array:
        raw = self.view(np.uint8)
        buffers = [
            None,
            pa.array(raw.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(raw.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def view(self, dtype: type | str) -> "Ragged":
        """Reinterpret the underlying bytes as ``dtype`` and rescale the offsets."""
        values = self.values.view(dtype)
        return Ragged(values, self.offsets * self.values.itemsize // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def slice(self, start: int, stop: int) -> "Ragged":
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        return Ragged(self.values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sums(self, dtype: type) -> np.ndarray:
        is_nonempty = self.lengths > 0
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def lagged(self, fill: int = 0) -> "Ragged":
        """Shift each row right by one position, using ``fill`` as its first value."""
        values = np.roll(self.values, 1)
        values[self.offsets[:-1][self.lengths > 0]] = fill
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_run_start = self.values != np.roll(self.values, 1)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return is_run_start

    def as_sets(self) -> "Ragged":
        """Sort and deduplicate each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for start, stop in pairwise(self.offsets.tolist()):
            sorted_rows.values[start:stop].sort()
        return sorted_rows.where(sorted_rows.run_starts())

    def tallies(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts. Values must be in ``[0, 2 ** 32)``."""
        keys, counts = np.unique(self.owners() << 32 | self.values, return_counts=True)
        return (
            Ragged(
                keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(self) + 1) << 32)
            ),
            counts,
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and ``right``.

    Counts pairs of equal values directly when there are few, and multiplies indicator matrices otherwise.
    """
    sets = left if right is left else left.followed_by(right)
    order = np.argsort(sets.values)
    values = sets.values[order]
    rows = sets.owners()[order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    column_count = columns.max(initial=-1) + 1
    block_width = _CELLS_PER_BLOCK // max(len(sets), 1) + 1
    left_rows = slice(len(left))
    right_rows = slice(len(sets) - len(right), None)
    pair_counts = np.cumsum(np.bincount(columns))[columns] - np.arange(len(columns)) - 1
    if pair_counts.sum() <= min(
        _CELLS_PER_BLOCK, len(left) * len(right) * column_count // _PRODUCTS_PER_PAIR
    ):
        cells = (
            np.repeat(rows * len(sets), pair_counts)
            + rows[ranges(np.arange(len(columns)) + 1, pair_counts)]
        )
        directed_counts = np.bincount(cells, minlength=len(sets) ** 2).reshape(
            len(sets), len(sets)
        )
        counts = (
            directed_counts[left_rows, right_rows]
            + directed_counts[right_rows, left_rows].T
        )
    else:
        counts = np.zeros((len(left), len(right)), np.int64)
        for block_start in range(0, column_count, block_width):
            entries = slice(
                *np.searchsorted(columns, [block_start, block_start + block_width])
            )
            block = np.zeros(
                (len(sets), min(block_width, column_count - block_start)), np.float32
            )
            block[rows[entries], columns[entries] - block_start] = 1
            counts += (block[left_rows] @ block[right_rows].T).astype(np.int64)
    if right is left:
        np.fill_diagonal(counts, left.lengths)
    return counts
