import math

import numpy as np
import pytest

from millrace.errors import SettingsError
from millrace.llm.embedding_duplicates import (
    IndexSettings,
    Recall,
    embedding_duplicate_groups,
    measure_link_recall,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so its similarity to the original is ``cosine``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    """Compute the expected duplicate groups by brute-force pairwise cosine similarity."""
    normalized = units(vectors.astype(np.float32).astype(np.float64))
    adjacency = normalized @ normalized.T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, root, root == n) for n, root in roots.items()
    ]


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(0)
    originals = units(rng.normal(size=(4000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_randomly(originals[:800], 0.901, rng),
            rotate_randomly(originals[-800:], 0.899, rng),
        ]
    )
    actual = np.array(
        collect_sorted_by_id(
            embedding_duplicate_groups(
                make_df(VECTORS_SCHEMA, enumerate(vectors.tolist()))
            ),
            "n_links",
        )
    )
    expected = np.array(
        [n_links for _, n_links, _, _ in reference_duplicate_groups(vectors)]
    )
    assert (
        expected.sum() == 1600
        and (actual <= expected).all()
        and actual.sum() >= 0.98 * expected.sum()
    )


def make_anisotropic_vectors(
    num_vectors: int, num_pairs: int, dimensions: int, background: float, cosine: float
) -> np.ndarray:
    """Generate unit vectors with similarity near ``background``, pairing the first and last ``num_pairs`` at ``cosine``."""
    rng = np.random.default_rng(4)
    residuals = units(rng.normal(size=(num_vectors - num_pairs, dimensions - 1)))
    residuals = np.vstack(
        [
            residuals,
            rotate_randomly(
                residuals[:num_pairs], (cosine - background) / (1 - background), rng
            ),
        ]
    )
    return np.column_stack(
        [
            np.full(num_vectors, math.sqrt(background)),
            math.sqrt(1 - background) * residuals,
        ]
    )


@pytest.mark.parametrize("background", [0.5, 0.75])
def test_recall_for_anisotropic_vectors(spark, background):
    vectors = make_anisotropic_vectors(7000, 1000, 384, background, cosine=0.91)
    groups = embedding_duplicate_groups(
        make_df(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert 950 <= sum(collect_sorted_by_id(groups, "n_links")) / 2 <= 1000


def test_full_recall_is_exact_with_high_background_similarity(spark):
    vectors = make_anisotropic_vectors(500, 50, 96, background=0.86, cosine=0.901)
    df = make_df(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    settings = IndexSettings(recall=1, block_vectors=200)
    assert_same_rows(
        embedding_duplicate_groups(df, settings=settings),
        reference_duplicate_groups(vectors),
    )


def test_measured_recall_drops_with_too_few_index_lists(spark):
    rng = np.random.default_rng(2)
    originals = units(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [originals, rotate_randomly(originals[:200], 0.91, rng), originals[[-1] * 40]]
    )
    df = make_df(
        VECTORS_SCHEMA,
        [*enumerate(vectors.tolist()), (1000, None), (1001, [0.0] * 64), (1002, [1.0])],
    )
    groups = embedding_duplicate_groups(df, settings=IndexSettings(lists=1, recall=0))
    near_duplicate_links = sum(collect_sorted_by_id(groups, "n_links")) - 41 * 40
    recall = measure_link_recall(df, groups)
    assert (
        recall == Recall(found=near_duplicate_links, exact=400)
        and 0 < recall.share == near_duplicate_links / 400 < 1
    )
    assert measure_link_recall(df.limit(0), groups).share == 1


@pytest.mark.parametrize("block_vectors", [512, 24])
def test_duplicates_dense_clusters_and_chains_match_reference(spark, block_vectors):
    rng = np.random.default_rng(1)
    originals = units(rng.normal(size=(150, 32)))
    clusters = [
        rotate_randomly(originals[[n] * 80], cosine, rng)
        for n, cosine in enumerate([0.999, 0.975, 0.95])
    ]
    chain = [originals[[3]]]
    while len(chain) < 12:
        chain.append(rotate_randomly(chain[-1], 0.93, rng))
    duplicates = [originals[[4] * 60], 8 * originals[4:7], clusters[0][:9]]
    vectors = rng.permutation(np.vstack([originals, *duplicates, *clusters, *chain]))
    settings = IndexSettings(block_vectors=block_vectors, pivots_per_root=4)
    df = with_conflicting_columns(make_df(VECTORS_SCHEMA, enumerate(vectors.tolist())))
    assert_same_rows(
        embedding_duplicate_groups(df, settings=settings),
        reference_duplicate_groups(vectors),
    )


def test_dense_cluster_excludes_vector_of_different_dimension(spark):
    rng = np.random.default_rng(3)
    cluster = rotate_randomly(units(np.ones((40, 8))), 0.9999, rng).tolist()
    df = make_df(VECTORS_SCHEMA, enumerate([*cluster, [*cluster[0], 0.0]]))
    expected = [*((n, 39, 0, n == 0) for n in range(40)), (40, 0, 40, True)]
    assert_same_rows(
        embedding_duplicate_groups(df, settings=IndexSettings(block_vectors=24)),
        expected,
    )


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark, tiny_limits):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 0.0]),
        (22, [4.0, 3.0]),
        (23, [-1e-300, 0.0]),
    ]
    edge_case_rows = [(24, [1.0, 0.0, 0.0]), (25, [1.0] * 5000), (None, [1.0, 0.0])]
    df = make_df(
        "vec_id long, embedding array<double>",
        [*enumerate(invalid_vectors), *valid_rows, *edge_case_rows],
    )
    singletons = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 23, 24, 25]]
    duplicates = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert_same_rows(
        embedding_duplicate_groups(df, threshold=0.8), singletons + duplicates
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert embedding_duplicate_groups(make_df(VECTORS_SCHEMA, [])).collect() == []
    with pytest.raises(SettingsError, match="threshold"):
        embedding_duplicate_groups(make_df(VECTORS_SCHEMA, []), threshold=1.5)
