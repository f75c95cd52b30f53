import random
from itertools import combinations

import numpy as np
import pytest

from millrace.errors import SettingsError
from millrace.llm import hyperminhash, near_duplicates
from millrace.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from millrace.llm.ragged import Ragged
from millrace.llm.tiles import NO_CLIQUE, compare_in_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    preserves_input_columns,
    reference_connected_components,
    generate_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows


def plain_groups(texts: dict[int, str | None], percent: int) -> list[tuple]:
    """Compute the expected near-duplicate groups by brute-force pairwise Jaccard similarity."""
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values()), strict=True):
        shingles[doc_id] = (
            {" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    def are_near_duplicates(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return intersection_size > 0 and 100 * intersection_size >= percent * (
            len(left) + len(right) - intersection_size
        )

    roots = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if are_near_duplicates(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_edge_case_texts() -> dict[int, str | None]:
    passage = generate_prose(1, 60)
    long_text = generate_prose(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose(3)] * 40,
        *[
            apply_random_edits(generate_prose(4, 150), 1 + seed % 4, seed)
            for seed in range(60)
        ],
        *[
            f"{passage} {generate_prose(seed, 2 + seed % 25)}"
            for seed in range(100, 160)
        ],
        *[make_numbered_words("drift", 5 * n, 5 * n + 100) for n in range(25)],
        *[make_numbered_words("tie", 0, num_words) for num_words in (24, 21, 17)],
        *[make_numbered_words("short", 0, num_words) for num_words in range(3, 12)],
        long_text,
        apply_random_edits(long_text, 300, 0).upper(),
        long_text[:200_000] + generate_prose(5, 20_000),
    ]
    return dict(
        zip(random.Random(0).sample(range(-50, 2**40), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize(("percent", "block_docs"), [(85, 256), (85, 6), (80, 16)])
def test_groups_match_brute_force(spark, percent, block_docs):
    texts = make_edge_case_texts()
    docs_df = with_conflicting_columns(
        make_df("doc_id long, text string", texts.items())
    )
    assert_same_rows(
        near_duplicate_groups(docs_df, percent / 100, block_docs=block_docs),
        plain_groups(texts, percent),
    )


def test_shorter_outlier_does_not_force_pairwise_comparison_of_large_clique(
    spark, monkeypatch
):
    texts = {n: f"{make_numbered_words('w', 0, 100)} own{n}" for n in range(400)} | {
        400: make_numbered_words("w", 0, 80)
    }
    no_clique_counts = []

    def compare_in_tiles_spy(members_df, *args):
        no_clique_counts.append(
            members_df.where(members_df.clique == NO_CLIQUE).count()
        )
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(
        "millrace.llm.near_duplicates.compare_in_tiles", compare_in_tiles_spy
    )
    groups_df = near_duplicate_groups(
        make_df("doc_id long, text string", texts.items()), 0.85, block_docs=20
    )
    assert_same_rows(groups_df, plain_groups(texts, 85))
    assert no_clique_counts and not any(no_clique_counts)


@pytest.mark.parametrize("pages_per_phrase", [1, 6])
def test_comparison_count_scales_linearly_for_templated_pages(
    spark, monkeypatch, pages_per_phrase
):
    original_links_within = near_duplicates._links_within
    group_sizes = []

    def links_within_spy(members_df, *args):
        group_sizes.extend(
            row["count"] for row in members_df.groupBy("group").count().collect()
        )
        return original_links_within(members_df, *args)

    def count_comparisons(num_pages: int) -> int:
        rng = random.Random(0)
        template = make_numbered_words("fixed", 0, 300)
        slots = [rng.sample(range(num_pages), num_pages) for _ in "ab"]
        phrases = [
            [
                f"slot{s}-{permutation[n] // pages_per_phrase}-"
                for s, permutation in enumerate(slots)
            ]
            for n in range(num_pages)
        ]
        page_texts = [
            f"{make_numbered_words(a, 0, 18)} {template} {make_numbered_words(b, 0, 18)}"
            for a, b in phrases
        ]
        texts = dict(
            enumerate([*page_texts, *[f"{text} more" for text in page_texts[::25]]])
        )
        group_sizes.clear()
        groups_df = near_duplicate_groups(
            make_df("doc_id long, text string", texts.items()), 0.9, block_docs=16
        )
        assert_same_rows(groups_df, plain_groups(texts, 90))
        return sum(size * (size - 1) // 2 for size in group_sizes)

    monkeypatch.setattr(near_duplicates, "_links_within", links_within_spy)
    small_comparisons = count_comparisons(300)
    large_comparisons = count_comparisons(600)
    assert large_comparisons < 2.5 * small_comparisons and large_comparisons < 40 * 600


def test_keeps_one_row_per_duplicate_group(spark, tiny_limits):
    text = generate_prose(0)
    rows = [
        (1, text),
        (1, text),
        (1, "shorter"),
        (2, text + " more"),
        (3, None),
        (4, None),
        (None, "no id"),
        (5, "a"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df("doc_id long, text string", rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, text), (3, None), (4, None), (5, "a")],
    )
    assert preserves_input_columns(deduplicated_df)


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(make_docs_df([])).collect() == []
    with pytest.raises(SettingsError, match="threshold"):
        near_duplicate_groups(make_docs_df([]), threshold=0)


def make_sketch_pairs(
    num_pairs: int, set_size: int, intersection_size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(set_size).integers(
        0, 2**64, (num_pairs, 2 * set_size - intersection_size), np.uint64
    )
    left, right = (
        Ragged.from_matrix(np.sort(part))
        for part in (hashes[:, :set_size], hashes[:, -set_size:])
    )
    return hyperminhash.compute_registers(left), hyperminhash.compute_registers(right)


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010101011_111 << 39
    (sketch,) = hyperminhash.compute_registers(
        Ragged.of([[min_hash, min_hash | 1 << 55]], np.uint64)
    )
    assert sketch[7] == (3 + 1) << 10 | 0b1010101011 and np.count_nonzero(sketch) == 1


@pytest.mark.parametrize(("size", "shared"), [(9, 8), (90, 80), (4500, 4000)])
def test_pairs_at_threshold_share_lsh_band_and_exceed_estimate_lower_bound(
    size, shared
):
    left, right = make_sketch_pairs(300, size, shared)
    bands = [
        hyperminhash.band_keys(sketches, hyperminhash.choose_band_width(0.8))
        for sketches in (left, right)
    ]
    assert (bands[0] == bands[1]).any(axis=1).all() and not (
        bands[0][1:] == bands[1][:-1]
    ).any()
    estimates = hyperminhash.estimate_jaccard(
        left, right, np.full(300, size), np.full(300, size)
    ).diagonal()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.min() > hyperminhash.estimate_lower_bound(0.8)


def test_jaccard_estimate_corrects_for_register_collisions():
    left, right = make_sketch_pairs(300, 2000, 0)
    uncorrected = (left[:, None] == right).mean()
    corrected = hyperminhash.estimate_jaccard(
        left, right, np.full(300, 2000), np.full(300, 2000)
    ).mean()
    assert abs(corrected) < 0.1 * uncorrected
