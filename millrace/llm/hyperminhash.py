"""HyperMinHash sketches (Yu and Weber, 2020): MinHash in 16 bits per bucket.

The top 8 bits of a hash select its bucket. Each bucket's register stores its minimum hash as a floating-point number:
6 bits for the count of leading zeros plus 1, and the 10 bits after the leading one. An empty bucket stores 0.
"""

import math

import numpy as np

from millrace.llm.ragged import Ragged, splitmix64_hash

NUM_BUCKETS = 256

_REMAINDER_BITS = 56
_MANTISSA_BITS = 10
_MAX_FALSE_NEGATIVE_RATE = 1e-5


def compute_registers(hash_sets: Ragged) -> np.ndarray:
    """Compute one row of registers for each sorted set of 64-bit hashes."""
    min_hashes = hash_sets.where(
        Ragged(hash_sets.values >> _REMAINDER_BITS, hash_sets.offsets).run_starts()
    )
    # A double represents 53 bits exactly, so its exponent and fraction give the two parts of a register.
    fractions, exponents = np.frexp(
        (min_hashes.values << (64 - _REMAINDER_BITS) >> 11 | 1).astype(np.float64)
    )
    mantissas = ((2 * fractions - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    sketches = np.zeros((len(hash_sets), NUM_BUCKETS), np.uint16)
    sketches[min_hashes.owners(), min_hashes.values >> _REMAINDER_BITS] = (
        54 - exponents
    ) << _MANTISSA_BITS | mantissas
    return sketches


def choose_band_width(threshold: float) -> int:
    """Return the widest LSH band, in registers, with a false negative rate of at most 1e-5 at ``threshold``."""
    widths = range(1, 17)
    return max(
        (
            n
            for n in widths
            if (1 - threshold**n) ** (NUM_BUCKETS // n) <= _MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each LSH band of each sketch. Sketches must come from non-empty sets.

    Short texts would otherwise match on their empty buckets, so sketches are densified (Shrivastava, 2017): each
    empty bucket copies the first non-empty one in its own probe sequence, which is the same across sketches.
    """
    registers = sketches.ravel()
    is_non_empty = registers != 0
    source_indices = np.arange(registers.size)
    empty_indices = np.flatnonzero(~is_non_empty)
    for probe_mask in np.argsort(
        splitmix64_hash(np.arange(NUM_BUCKETS, dtype=np.uint64))
    ).tolist():
        has_source = is_non_empty.take(empty_indices ^ probe_mask)
        source_indices[empty_indices.compress(has_source)] ^= probe_mask
        empty_indices = empty_indices.compress(~has_source)
    # Each value packs the target bucket, the source bucket and the source bucket's register.
    packed = (
        (source_indices & (NUM_BUCKETS - 1)) << 16 | registers.take(source_indices)
    ).reshape(sketches.shape) | np.arange(NUM_BUCKETS) << 32
    num_bands = NUM_BUCKETS // band_width
    return (
        splitmix64_hash(packed.view(np.uint64))[:, : num_bands * band_width]
        .reshape(len(sketches), num_bands, band_width)
        .sum(axis=2)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate pairwise Jaccard similarity as the fraction of occupied buckets that match, corrected for collisions."""
    match_counts = np.zeros((len(left), len(right)))
    for row, sketch in zip(match_counts, left, strict=True):
        row[:] = (right == sketch).sum(axis=1, dtype=np.uint16)
    both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    return (
        match_counts
        - both_empty
        - expected_collisions(left_sizes[:, None], right_sizes)
    ) / (NUM_BUCKETS - both_empty)


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match between disjoint sets because of hash rounding.

    A bucket's minimum hash is exponentially distributed, with the set's items per bucket as its rate. A register's
    quantization step at x averages x / (2 ln 2) times the mantissa resolution. The formula integrates the two
    densities over one step.
    """
    left_rate = left_size / NUM_BUCKETS
    right_rate = right_size / NUM_BUCKETS
    total_rate = left_rate + right_rate
    relative_step = 1 / (2 * math.log(2) * (1 << _MANTISSA_BITS))
    return (
        NUM_BUCKETS
        * relative_step
        * left_rate
        * right_rate
        / total_rate**2
        * (1 - (1 + total_rate) * np.exp(-total_rate))
    )


def estimate_lower_bound(threshold: float) -> float:
    """Return a lower bound for the Jaccard estimate: five standard errors plus one bucket below ``threshold``."""
    return (
        threshold
        - 5 * math.sqrt(threshold * (1 - threshold) / NUM_BUCKETS)
        - 1 / NUM_BUCKETS
    )
