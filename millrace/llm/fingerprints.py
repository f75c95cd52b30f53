"""Document similarity digests modelled on TLSH (Oliver, Cheng and Chen, 2013).

Byte triplets from a five-byte sliding window are hashed into 256 buckets. The digest encodes the quartile of each
bucket's count, so a small edit changes only a few codes. A digest has 136 hex digits:

=======  ==========================================================================
digits   meaning
=======  ==========================================================================
1-4      checksum of the text
5-6      length in bytes, on a logarithmic scale with base 1.25
7, 8     ratios of the first and second quartiles to the third, scaled to 0-15
9-136    two bits per bucket
=======  ==========================================================================
"""

import zlib
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import let
from millrace.llm.frames import to_utf8_bytes, with_computed_columns
from millrace.llm.ragged import Ragged, splitmix64_hash

# Approximate distance between the digests of unrelated texts. Larger values carry no extra information.
MAX_DISTANCE = 600

_NUM_BUCKETS = 256
_WINDOW_BYTES = 5
_LENGTH_STEP = 1.25
_HEADER_DIGITS = 8
_DIGITS_PER_WORD = 8
_LOW_BITS_MASK = 0x55555555


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the digest of each text as column ``name``, without a shuffle.

    Identical texts, and therefore duplicate rows, have identical digests. Every text gets one: null is treated as
    empty, and windows shorter than five bytes are zero-padded. A count equal to a quartile gets the lower code.
    """
    return with_computed_columns(
        docs,
        to_utf8_bytes(text_col),
        f"`{name}` string",
        lambda texts: [_compute_digests(texts)],
    )


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DISTANCE``, or null if either is null.

    Each bucket adds the distance between its two codes, or 6 if they are at opposite extremes. The length and
    quartile ratios each add 1 for the first step of difference and 12 per further step. A checksum mismatch adds 1.
    """

    def parse_hex(digest: Column, start: Column | int, num_digits: int) -> Column:
        return F.conv(F.substring(digest, start, num_digits), 16, 10).cast("long")

    def header_cost(start: int, num_digits: int) -> Column:
        steps = F.abs(
            parse_hex(left, start, num_digits) - parse_hex(right, start, num_digits)
        )
        return F.greatest(steps, 12 * steps - 11)

    def add_word_distance(acc: Column, start: Column) -> Column:
        words = F.array(
            parse_hex(left, start, _DIGITS_PER_WORD),
            parse_hex(right, start, _DIGITS_PER_WORD),
        )
        return acc + let(words, lambda pair: _code_distances(pair[0], pair[1]))

    checksum_cost = (F.substring(left, 1, 4) != F.substring(right, 1, 4)).cast("long")
    header_distance = (
        checksum_cost + header_cost(5, 2) + header_cost(7, 1) + header_cost(8, 1)
    )
    word_starts = F.sequence(
        F.lit(_HEADER_DIGITS + 1),
        F.lit(_HEADER_DIGITS + _NUM_BUCKETS // 2),
        F.lit(_DIGITS_PER_WORD),
    )
    return F.aggregate(
        word_starts,
        header_distance,
        add_word_distance,
        lambda total: F.when(total > MAX_DISTANCE, MAX_DISTANCE).otherwise(total),
    )


def likeness(left: Column, right: Column) -> Column:
    """Convert :func:`difference` to a similarity score from 0 to 1, where 1 means identical digests."""
    return 1 - difference(left, right) / MAX_DISTANCE


def _code_distances(left: Column, right: Column) -> Column:
    """Sum the distances of sixteen packed two-bit code pairs, based on the quartile boundaries between each pair."""

    def above_quartile_masks(word: Column) -> list[Column]:
        high_bits = F.shiftright(word, 1)
        return [high_bits.bitwiseOR(word), high_bits, high_bits.bitwiseAND(word)]

    mask_pairs = zip(
        above_quartile_masks(left), above_quartile_masks(right), strict=True
    )
    q1_diff, q2_diff, q3_diff = (
        a.bitwiseXOR(b).bitwiseAND(_LOW_BITS_MASK) for a, b in mask_pairs
    )
    return (
        F.bit_count(q1_diff)
        + F.bit_count(q2_diff)
        + F.bit_count(q3_diff)
        + 3 * F.bit_count(q1_diff.bitwiseAND(q3_diff))
    )


def bucket_counts(texts: Ragged) -> np.ndarray:
    """Count triplets per text and hash bucket. A triplet is a byte plus any two of the four preceding bytes."""
    window = [Ragged(texts.values.astype(np.uint32), texts.offsets)]
    while len(window) < _WINDOW_BYTES:
        window.append(window[-1].lagged())
    current_bits = window[0].values << 16 | 1 << 24
    lagged_pairs = list(combinations(window[1:], 2))
    multipliers = (
        splitmix64_hash(np.arange(1, len(lagged_pairs) + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    row_offsets = texts.owners() * _NUM_BUCKETS
    counts = np.zeros(len(texts) * _NUM_BUCKETS, np.int64)
    for (second, third), multiplier in zip(lagged_pairs, multipliers, strict=True):
        buckets = (current_bits | second.values << 8 | third.values) * multiplier >> 24
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    return counts.reshape(len(texts), _NUM_BUCKETS)


def _compute_digests(texts: Ragged) -> list[str]:
    counts = bucket_counts(texts)
    quartiles = np.sort(counts)[:, _NUM_BUCKETS // 4 - 1 : -1 : _NUM_BUCKETS // 4]
    codes = sum((counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T)
    bodies = (
        codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    )
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    log_lengths = (np.log1p(texts.lengths) / np.log(_LENGTH_STEP)).astype(np.int64)
    checksums = [
        zlib.crc32(texts.values[start:stop]) & 0xFFFF
        for start, stop in pairwise(texts.offsets)
    ]
    return [
        f"{checksum:04x}{log_length:02x}{q1_ratio:x}{q2_ratio:x}{body.tobytes().hex()}"
        for checksum, log_length, (q1_ratio, q2_ratio), body in zip(
            checksums, log_lengths, ratios.tolist(), bodies, strict=True
        )
    ]
