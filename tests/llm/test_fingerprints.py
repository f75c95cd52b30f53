import math
import re
import zlib
from itertools import combinations, product

import numpy as np
from pyspark.sql import functions as F

from millrace.llm.fingerprints import (
    MAX_DISTANCE,
    bucket_counts,
    difference,
    likeness,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_prose,
    make_ragged_texts,
    with_conflicting_columns,
)
from tests.support.builders import make_df


def compute_digests(texts) -> list[str]:
    return collect_sorted_by_id(with_fingerprint(make_docs_df(texts)), "fingerprint")


def compare_pairs(metric, pairs) -> list:
    df = make_df(
        "n long, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    return collect_sorted_by_id(
        df.withColumn("result", metric(F.col("a"), F.col("b"))), "result"
    )


def unpack_digest_codes(digest: str) -> list[int]:
    return [code for digit in digest[8:] for code in divmod(int(digit, 16), 4)]


def reference_digest(data: bytes) -> str:
    """Compute the expected digest in pure Python, counting one byte triplet at a time."""

    def hash_multiplier(state: int) -> int:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> shift) * factor % 2**64
        return state % 2**32 | 1

    counts, padded = [0] * 256, bytes(4) + data
    for seed, (near_lag, far_lag) in enumerate(combinations(range(1, 5), 2), 1):
        for i in range(4, len(padded)):
            triplet = int.from_bytes(
                [1, padded[i], padded[i - near_lag], padded[i - far_lag]]
            )
            counts[triplet * hash_multiplier(seed) % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[i] for i in (63, 127, 191)]
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    q1_ratio, q2_ratio = (
        15 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]
    )
    log_length = int(math.log(len(data) + 1, 1.25))
    return f"{zlib.crc32(data) % 2**16:04x}{log_length:02x}{q1_ratio:x}{q2_ratio:x}{int(codes, 4):0128x}"


def reference_difference(left: str, right: str) -> int:
    deltas = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((4, 6), (6, 7), (7, 8))
    ]
    header_distance = (left[:4] != right[:4]) + sum(
        delta if delta <= 1 else 1 + 12 * (delta - 1) for delta in deltas
    )
    body_distance = sum(
        [0, 1, 2, 6][abs(a - b)]
        for a, b in zip(
            unpack_digest_codes(left), unpack_digest_codes(right), strict=True
        )
    )
    return min(header_distance + body_distance, MAX_DISTANCE)


def test_counts_six_triplets_per_byte_regardless_of_batching():
    texts = ["", "a", generate_prose(0), "", "é😀", generate_prose(1)]
    counts = bucket_counts(make_ragged_texts(texts))
    assert counts.sum(axis=1).tolist() == [6 * len(text.encode()) for text in texts]
    assert np.array_equal(
        counts, np.vstack([bucket_counts(make_ragged_texts([text])) for text in texts])
    )


def test_digests_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "abcd",
        "abcde",
        "a" * 999,
        generate_prose(0, 3000),
        generate_prose(1, 40, "dd"),
    ]
    assert compute_digests(texts) == [
        reference_digest((text or "").encode()) for text in texts
    ]


def test_similarity_decreases_as_more_words_are_replaced(spark):
    original_words = generate_prose(0, 400).split()
    replacement_words = generate_prose(1, 400, "cc").split()
    digests = compute_digests(
        [
            " ".join(original_words[: 400 - n] + replacement_words[:n])
            for n in (0, 4, 60, 200, 400)
        ]
    )
    scores = compare_pairs(likeness, [(digests[0], digest) for digest in digests])
    assert scores[0] == 1 and scores[1] > 0.9 and scores[-1] < 0.5
    assert all(earlier > later >= 0 for earlier, later in combinations(scores, 2))


def test_distances_match_reference(spark):
    digests = compute_digests(
        [*EDGE_CASE_TEXTS, *[generate_prose(n, 20 * n) for n in range(1, 6)]]
    )
    pairs = list(product(digests, digests))
    assert compare_pairs(difference, [*pairs, (None, digests[0])]) == [
        *(reference_difference(*pair) for pair in pairs),
        None,
    ]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    long_text = generate_prose(0, 250_000)
    digests = compute_digests([*EDGE_CASE_TEXTS, long_text + "a", long_text + "b"])
    assert all(re.fullmatch("[0-9a-f]{136}", digest) for digest in digests)
    assert (
        digests[0] == digests[1]
        and digests[3] == digests[-3]
        and digests[-2] != digests[-1]
    )
    assert preserves_input_columns(
        with_fingerprint(with_conflicting_columns(make_docs_df(["a"])), name="key"),
        "key",
    )
    assert compute_digests([]) == []
