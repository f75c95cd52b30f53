import re
from itertools import pairwise

import numpy as np
import pytest

from millrace.llm.quality import fit, score_quality, train_quality_model
from millrace.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.builders import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def generate_junk_text(seed: int, num_words: int = 60) -> str:
    """Generate low-quality text: uppercase with exclamation marks, pipe-separated, or a single repeated word."""
    clean_words = generate_prose(seed, num_words).split()
    return [
        "!! ".join(clean_words).upper(),
        " | ".join(clean_words),
        " ".join(clean_words[:1] * num_words),
    ][seed % 3]


TEXTS = [
    generate_junk_text(n) if n % 4 == 0 else generate_prose(n, 10 + n % 90)
    for n in range(400)
]
TRUE_LABELS = [int(n % 4 != 0) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        with_conflicting_columns(make_docs_df(TEXTS)),
        with_conflicting_columns(make_df(LABELS_SCHEMA, enumerate(TRUE_LABELS[:250]))),
    )


def test_classifies_held_out_documents(model):
    scores = collect_sorted_by_id(score_quality(make_docs_df(TEXTS), model), "score")
    assert [int(score >= 0.5) for score in scores[250:]] == TRUE_LABELS[250:]


def plain_ngrams(text: str) -> set[tuple]:
    """Return unhashed word n-grams (n <= 2) and word-shape n-grams (n <= 3). None marks the start of the text."""
    words = text.split()
    char_classes = [
        re.sub(
            "[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]|[^\0-\x7f]", "a", word))
        )
        for word in words
    ]
    shapes = [
        (classes[0], classes[-1], a == b)
        for classes, (a, b) in zip(char_classes, pairwise([None, *words]), strict=True)
    ]
    ngram_inputs = [
        ([None, *items], n)
        for items, max_n in ((words, 2), (shapes, 3))
        for n in range(1, max_n + 1)
    ]
    return {
        tuple(items[max(stop - n, 0) : stop])
        for items, n in ngram_inputs
        for stop in range(2, len(words) + 2)
    }


def test_decision_values_match_dense_solver_on_unhashed_ngrams(spark, monkeypatch):
    monkeypatch.setattr("millrace.llm.quality._TOLERANCE", 1e-5)
    monkeypatch.setattr("millrace.llm.quality._MAX_EPOCHS", 2000)
    texts = TEXTS[:90]
    signs = np.where(TRUE_LABELS[:60], 1, -1) * np.where(np.arange(60) % 13, 1, -1)
    ngram_sets = list(map(plain_ngrams, texts))
    vocabulary = set().union(*ngram_sets[:60])
    indicators = np.array(
        [[ngram in doc_ngrams for ngram in vocabulary] for doc_ngrams in ngram_sets],
        float,
    )
    pos_counts, neg_counts = (
        indicators[:60][signs == sign].sum(axis=0) for sign in (1, -1)
    )
    scaled = indicators * np.log(
        (pos_counts + 1)
        / (pos_counts.sum() + 2**20)
        / ((neg_counts + 1) / (neg_counts.sum() + 2**20))
    )
    features = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(90)]
    )
    signed_features = signs[:, None] * features[:60]
    dual_coefs = np.zeros(60)
    gram_matrix = signed_features @ signed_features.T
    for _ in range(20_000):
        dual_coefs = np.clip(dual_coefs + (1 - gram_matrix @ dual_coefs) / 120, 0, 2)

    labels_df = make_df(LABELS_SCHEMA, enumerate((signs > 0).astype(int).tolist()))
    scores = np.array(
        collect_sorted_by_id(
            score_quality(
                make_docs_df(texts), train_quality_model(make_docs_df(texts), labels_df)
            ),
            "score",
        )
    )
    assert np.log(scores / (1 - scores)) / 4 == pytest.approx(
        features @ (dual_coefs @ signed_features), abs=0.02
    )


def test_training_ignores_duplicate_documents(spark):
    docs_df = make_docs_df(TEXTS[:40])
    labels_df = make_df(LABELS_SCHEMA, enumerate(TRUE_LABELS))
    baseline_model, model_with_duplicates = (
        train_quality_model(df, labels_df)
        for df in (docs_df, docs_df.union(docs_df.limit(9)))
    )
    assert np.array_equal(baseline_model.weights, model_with_duplicates.weights)


def test_scores_long_text_without_truncation(model):
    clean_prefix = generate_prose(0, 200_000)
    scores = collect_sorted_by_id(
        score_quality(
            make_docs_df(
                [clean_prefix, f"{clean_prefix} {generate_junk_text(3, 200_000)}"]
            ),
            model,
        ),
        "score",
    )
    assert scores[0] > 0.5 and scores[1] < scores[0] - 0.2


def test_scores_edge_case_rows(model):
    scored_df = score_quality(
        with_conflicting_columns(make_docs_df(EDGE_CASE_TEXTS)), model
    )
    scores = collect_sorted_by_id(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores) and preserves_input_columns(
        scored_df, "score"
    )
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[-1]
    assert score_quality(make_docs_df([]), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "side"),
    [
        ([], 0),
        ([(0, None), (None, 1), (1, 7), (2, 0), (2, 1), (99, 1)], 0),
        ([(1, 1), (1, 1)], 1),
    ],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, side):
    docs_df = make_docs_df([None, *TEXTS[:5]])
    scores = collect_sorted_by_id(
        score_quality(
            docs_df, train_quality_model(docs_df, make_df(LABELS_SCHEMA, labels))
        ),
        "score",
    )
    assert len(set(scores)) == 1 and np.sign(scores[0] - 0.5) == side


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = make_docs_df(TEXTS)
    labels_df = make_df(LABELS_SCHEMA, enumerate(TRUE_LABELS))
    baseline_model, retrained_model = (
        train_quality_model(docs_df.repartition(n), labels_df, max_indicators=3000)
        for n in (1, 5)
    )
    assert 0 < np.count_nonzero(baseline_model.ratios) <= 3000 and np.array_equal(
        baseline_model.weights, retrained_model.weights
    )


def test_fit_satisfies_margin_on_separable_data():
    rng = np.random.default_rng(0)
    is_positive = np.arange(80) % 2 == 0
    features = Ragged.of(
        [{int(label), *rng.integers(2, 30, 6)} for label in is_positive], np.int32
    )
    model = fit(features, is_positive, cost=100)
    margins = np.where(is_positive, 1, -1) * model.decision_values(features)
    assert 0.9 < margins.min() < 1.1 and model.ratios[1] > 3 and model.ratios[0] < -3
