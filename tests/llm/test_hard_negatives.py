import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.llm.hard_negatives import mine_hard_negatives
from millrace.llm.hilbert import hilbert_keys
from millrace.llm.vector_blocks import BlockSettings, VectorBlocks, exact_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, kind int"
SMALL_BLOCKS = BlockSettings(
    block_vectors=16, shelf_bytes=6000, panel_queries=9, sample_vectors=50
)
QUERIES_SCHEMA = "query long, label long, key long, vector array<int>, floors array<long>, ceilings array<long>"
STORED_VECTORS_SCHEMA = "id long, label long, vector array<int>, is_marked boolean"


def reference_triples(rows: list[tuple], every: int):
    """Yield the expected triples by scoring every row against every anchor with exact integer arithmetic."""
    valid_rows = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in (vec_id for vec_id in valid_rows if vec_id % every == 0):
        anchor_vector, anchor_label = valid_rows[anchor]
        scores = {
            vec_id: sum(map(int.__mul__, anchor_vector, vector))
            for vec_id, (vector, _) in valid_rows.items()
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][1] != anchor_label
        ]
        for positive in [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][1] == anchor_label
        ][:5]:
            candidates = [
                n
                for n in negatives
                if 30 * scores[positive] <= 100 * scores[n] <= 90 * scores[positive]
            ]
            for rank, negative in enumerate(candidates[:10], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def assert_mining_matches_reference(
    rows: list[tuple], every: int, settings: BlockSettings | None = SMALL_BLOCKS
) -> None:
    vectors = with_conflicting_columns(make_df(VECTORS_SCHEMA, rows))
    expected = list(reference_triples(rows, every))
    result = mine_hard_negatives(
        vectors, F.col("vec_id") % every == 0, label="kind", settings=settings
    )
    assert_same_rows(result, expected)
    assert expected


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 3), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("largest", [100, 10**6, 2**28])
def test_inner_products_are_exact_across_magnitudes(largest):
    left, right = np.random.default_rng(0).integers(-largest, largest, (2, 9, 30))
    assert (
        exact_inner_products(left, right).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


@pytest.mark.parametrize(
    ("dimensions", "settings"), [(2, SMALL_BLOCKS), (40, SMALL_BLOCKS), (40, None)]
)
def test_triples_match_reference_with_many_duplicate_vectors(
    spark, dimensions, settings
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(900, dimensions)) / 8
    vectors[rng.random(900) < 1 / 3] = vectors[0]
    rows = zip(
        range(-100, 800),
        vectors.tolist(),
        rng.integers(0, 4, 900).tolist(),
        strict=True,
    )
    assert_mining_matches_reference(list(rows), every=25, settings=settings)


@pytest.mark.parametrize(
    "settings",
    [SMALL_BLOCKS, replace(SMALL_BLOCKS, shelf_bytes=1000, first_wave_shelves=1)],
)
def test_handles_ties_and_scores_on_range_boundaries(spark, settings):
    rng = np.random.default_rng(1)
    rows = [(n, (rng.integers(-2, 6, 2) / 256).tolist(), n % 40) for n in range(200)]
    assert_mining_matches_reference(rows, every=1, settings=settings)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    valid_vectors = [
        [],
        [0.0],
        [1.0],
        [1.0, 0.5],
        [0.5] * 3000,
        [-1.0, 0.0],
        [5e6, 1.0],
        [4e6, 3.0],
        [3e6, 2.0],
        [0.4, 0.1],
    ]
    rows = [
        (n, vector, n % 2)
        for n, vector in enumerate(
            [*invalid_vectors, *valid_vectors, *valid_vectors[::-1], [0.3, 0.0]]
        )
    ]
    assert_mining_matches_reference(
        [*rows, *rows[6:9], (None, [1.0], 0), (50, [1.0], None), (51, [1.0], 7)],
        every=1,
    )


def test_skips_vectors_that_could_overflow_and_accepts_string_labels(spark):
    rows = [(0, [1.0], "a"), (1, [1.0], "a"), (2, [0.5], "b"), (3, [1e300], "a")]
    result = mine_hard_negatives(
        make_df("vec_id long, embedding array<double>, label string", rows), F.lit(True)
    )
    assert_same_rows(result, [(0, 1, 1, 2, 65536, 32768), (1, 0, 1, 2, 65536, 32768)])


def test_zone_maps_prune_most_blocks_in_low_dimensions(spark):
    points = np.random.default_rng(2).integers(-500, 500, (4000, 2))
    rows = [(n, 0, point, False) for n, point in enumerate(points.tolist())]
    vectors_df = make_df(STORED_VECTORS_SCHEMA, rows)
    index = VectorBlocks.build(
        vectors_df, BlockSettings(block_vectors=40, shelf_bytes=12_000)
    )
    query_batches = index.in_panels(
        make_df(QUERIES_SCHEMA, [(-1, 1, 0, [3, -1], [1500], [1600])])
    )
    assert (
        0
        < index.blocks_to_read(query_batches, same_label=False).count()
        <= 0.15 * index.blocks.count()
    )

    hits = index.search(query_batches, 1000, same_label=False)
    scores = (points @ [3, -1]).tolist()
    assert dict(collect_rows(hits.select("id", "score"))) == {
        n: s for n, s in enumerate(scores) if 1500 <= s <= 1600
    }


def test_prunes_blocks_by_rare_label_when_score_bounds_are_not_selective(spark):
    points = np.random.default_rng(3).integers(-500, 500, (3000, 24))
    vectors_df = make_df(
        STORED_VECTORS_SCHEMA,
        [
            (n, int(n % 1000 == 7), point, False)
            for n, point in enumerate(points.tolist())
        ],
    )
    index = VectorBlocks.build(vectors_df, BlockSettings(block_vectors=30))
    for label, same_label in [(1, True), (0, False)]:
        query_batches = index.in_panels(
            make_df(QUERIES_SCHEMA, [(-1, label, 0, [1] * 24, [-(10**9)], [10**9])])
        )
        assert index.blocks_to_read(query_batches, same_label).count() <= 3
        hits = index.search(query_batches, 5, same_label).select("id", "score")
        assert_same_rows(hits, [(n, int(points[n].sum())) for n in (7, 1007, 2007)])
    assert index.blocks_to_read(query_batches, same_label=True).count() >= 100


def test_multi_pass_search_returns_same_results_with_fewer_candidates(
    spark, monkeypatch
):
    points, queries = (
        np.random.default_rng(count).integers(-500, 500, (count, 24))
        for count in (3200, 12)
    )
    vectors_df = make_df(
        STORED_VECTORS_SCHEMA,
        [(n, 0, point, False) for n, point in enumerate(points.tolist())],
    )
    index = VectorBlocks.build(
        vectors_df,
        BlockSettings(block_vectors=50, shelf_bytes=11_200, first_wave_shelves=2),
    )
    score_ranges = [(0, 10**9), (10**5, 4 * 10**5)]
    query_rows = [
        (n, 1, n, query, *map(list, zip(*score_ranges, strict=True)))
        for n, query in enumerate(queries.tolist())
    ]
    query_batches = index.in_panels(make_df(QUERIES_SCHEMA, query_rows))
    original_hits = VectorBlocks.hits
    hit_counts = []
    single_pass_count = index.hits(query_batches, 3, False, F.lit(True)).count()

    def spy_hits(*args):
        result = original_hits(*args)
        hit_counts.append(result.count())
        return result

    monkeypatch.setattr(VectorBlocks, "hits", spy_hits)
    expected = []
    for (query, scores), (range_index, (low, high)) in product(
        enumerate((queries @ points.T).tolist()), enumerate(score_ranges)
    ):
        candidates = sorted(
            (-score, n) for n, score in enumerate(scores) if low <= score <= high
        )
        expected += [
            (query, range_index, n, scores[n], rank)
            for rank, (_, n) in enumerate(candidates[:3], 1)
        ]
    assert_same_rows(index.search(query_batches, 3, same_label=False), expected)
    assert len(hit_counts) == 3 and sum(hit_counts) < 0.4 * single_pass_count


def test_handles_empty_input_or_no_anchors_and_rejects_invalid_percents(spark):
    for rows in ([], [(1, [1.0], 0)]):
        assert (
            mine_hard_negatives(
                make_df(VECTORS_SCHEMA, rows), F.col("vec_id") == 0, label="kind"
            ).collect()
            == []
        )
    with pytest.raises(SettingsError, match="percents"):
        mine_hard_negatives(make_df(VECTORS_SCHEMA, []), F.lit(True), percents=(90, 30))
