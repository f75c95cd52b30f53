import random
import re
import string
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from millrace.errors import SettingsError
from millrace.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from millrace.llm.quality_rules import (
    apply_quality_rules,
    load_quality_rules,
    save_quality_rules,
    train_quality_rules,
)
from millrace.llm.text_statistics import STATISTICS, with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_quality import LABELS_SCHEMA, generate_junk_text
from tests.support.builders import make_df, physical_plan

TEXTS = [
    generate_junk_text(n, 50 + n % 70) if n % 4 == 0 else generate_prose(n, 50 + n % 90)
    for n in range(400)
]
TRUE_LABELS = [int(n % 4 != 0) for n in range(400)]


def plain_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    joined = "".join(words)
    trigram_counts = Counter(trigrams)
    word_counts = Counter(words)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    char_classes = [
        "#*$%&|<>",
        string.digits,
        string.ascii_uppercase,
        string.punctuation,
        ".!?",
    ]
    return (
        len(words),
        len(joined),
        *[sum(map(joined.count, char_class)) for char_class in char_classes],
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(word_counts),
        max(word_counts.values(), default=0),
        sum(prev_word == word for prev_word, word in pairwise(words)),
    )


def reference_margin(forest: Forest, row: np.ndarray) -> float:
    def leaf_value(node: int) -> float:
        if forest.lower[node] == node:
            return forest.values[node]
        return leaf_value(
            forest.lower[node]
            + int(row[forest.features[node]] > forest.thresholds[node])
        )

    return forest.bias + sum(map(leaf_value, forest.roots))


def reference_contributions(forest: Forest, row: np.ndarray) -> list[float]:
    contributions = [0.0] * len(row)
    for node in forest.roots:
        while forest.lower[node] != node:
            child = forest.lower[node] + int(
                row[forest.features[node]] > forest.thresholds[node]
            )
            contributions[forest.features[node]] += (
                forest.values[child] - forest.values[node]
            )
            node = child
    return contributions


def make_nonmonotonic_examples(
    num_examples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate examples whose log-odds oscillate upward in feature 0, downward in feature 1, and peak in feature 2."""
    rng = np.random.default_rng(seed)
    features = rng.uniform(-1, 1, (num_examples, 3))
    oscillating_trends = 3 * features + np.sin(12 * features)
    return (
        features,
        rng.logistic(size=num_examples)
        < oscillating_trends[:, 0]
        - oscillating_trends[:, 1]
        + 2
        - 6 * features[:, 2] ** 2,
    )


@pytest.fixture(scope="module")
def rules(spark) -> Forest:
    labels_df = with_conflicting_columns(
        make_df(LABELS_SCHEMA, enumerate(TRUE_LABELS[:250]))
    )
    return train_quality_rules(
        with_text_statistics(with_conflicting_columns(make_docs_df(TEXTS))), labels_df
    )


def test_statistics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "A",
        "b",
        "é",
        "#",
        "<1>",
        ".",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a a a a",
        *random_texts,
        f"{generate_prose(0, 300_000)}\nend of it\nend of it",
    ]
    stats_df = with_text_statistics(make_docs_df(texts).coalesce(1))
    assert collect_sorted_by_id(stats_df, *STATISTICS) == list(
        map(plain_statistics, texts)
    )


def test_vectorized_margins_match_recursive_tree_traversal():
    features, labels = make_nonmonotonic_examples(500, seed=0)
    forest = fit_forest(features, labels, [1, -1, 0], BoostingSettings(trees=15))
    boundary_rows = np.repeat(
        forest.thresholds[np.isfinite(forest.thresholds), None], 3, axis=1
    )
    test_features = np.vstack([features[:100], boundary_rows])
    assert forest.margins(test_features) == pytest.approx(
        [reference_margin(forest, row) for row in test_features]
    )


def test_contributions_match_reference_and_sum_to_margin(monkeypatch):
    monkeypatch.setattr("millrace.llm.boosted_trees._CELLS_PER_STEP", 500)
    features, labels = make_nonmonotonic_examples(200, seed=4)
    forest = fit_forest(features, labels, [1, -1, 0], BoostingSettings(trees=15))
    contributions = forest.contributions(features)
    base_margin = forest.bias + forest.values[forest.roots].sum()
    assert np.allclose(
        contributions, [reference_contributions(forest, row) for row in features]
    )
    assert np.allclose(
        base_margin + contributions.sum(axis=1), forest.margins(features)
    )


def test_stump_selects_highest_gain_split():
    features, labels = make_nonmonotonic_examples(200, seed=1)
    stump = fit_forest(
        features,
        labels,
        [0, 0, 0],
        BoostingSettings(trees=1, depth=1, shrinkage=1, min_leaf_examples=1),
    )
    prior = (labels.sum() + 1) / (len(features) + 2)

    def newton_step(mask: np.ndarray) -> float:
        return (labels[mask] - prior).sum() / (mask.sum() * prior * (1 - prior) + 1)

    splits = [
        features[:, feature] <= threshold
        for feature in range(3)
        for threshold in features[:, feature]
    ]
    best_split = max(
        splits,
        key=lambda left_mask: sum(
            newton_step(mask) * (labels[mask] - prior).sum()
            for mask in (left_mask, ~left_mask)
        ),
    )
    assert stump.margins(features) - stump.bias == pytest.approx(
        np.where(best_split, newton_step(best_split), newton_step(~best_split))
    )


def test_monotonic_constraints_hold_on_nonmonotonic_data():
    (train_features, train_labels), (test_features, test_labels) = (
        make_nonmonotonic_examples(4000, seed=2),
        make_nonmonotonic_examples(2000, seed=3),
    )
    unconstrained, constrained = (
        fit_forest(train_features, train_labels, constraints, BoostingSettings())
        for constraints in ([0, 0, 0], [1, -1, 0])
    )

    def margin_deltas(forest: Forest, feature: int) -> np.ndarray:
        grid = np.repeat(test_features[:100, None], 200, axis=1)
        grid[:, :, feature] = np.linspace(-1.5, 1.5, 200)
        return np.diff(forest.margins(grid.reshape(-1, 3)).reshape(100, 200))

    assert (
        margin_deltas(unconstrained, 0).min() < -0.1
        and margin_deltas(constrained, 2).min()
        < -0.1
        < 0.1
        < margin_deltas(constrained, 2).max()
    )
    assert (
        margin_deltas(constrained, 0).min() > -1e-12
        and margin_deltas(constrained, 1).max() < 1e-12
    )
    assert np.mean((constrained.margins(test_features) > 0) == test_labels) > 0.8


def test_classifies_held_out_documents_without_shuffle(rules):
    verdicts_df = apply_quality_rules(with_text_statistics(make_docs_df(TEXTS)), rules)
    assert collect_sorted_by_id(verdicts_df, "kept")[250:] == TRUE_LABELS[
        250:
    ] and "Exchange" not in physical_plan(verdicts_df)
    assert (False, False) in collect_sorted_by_id(verdicts_df, "base_failed", "kept")[
        250:
    ]


def test_base_thresholds_are_inclusive_and_reject_edge_case_texts(rules):
    def make_repetitive_text(num_unique_words: int) -> str:
        return " ".join(
            [f"r{n}" for n in range(15)] * 2
            + [f"w{n}" for n in range(num_unique_words)]
        )

    texts = [
        generate_prose(1, 50),
        make_repetitive_text(30),
        generate_prose(2, 200_000),
        generate_prose(1, 49),
        make_repetitive_text(29),
        *EDGE_CASE_TEXTS,
    ]
    verdicts_df = apply_quality_rules(
        with_text_statistics(with_conflicting_columns(make_docs_df(texts))),
        rules,
        min_score=0,
    )
    assert collect_sorted_by_id(verdicts_df, "base_failed", "kept") == [
        (False, True)
    ] * 3 + [(True, False)] * (len(texts) - 3)
    assert collect_sorted_by_id(verdicts_df, "reason")[:6] == [
        None,
        None,
        None,
        "too_short",
        "too_repetitive",
        "too_short",
    ]
    assert all(
        0 <= score <= 1 for score in collect_sorted_by_id(verdicts_df, "score")
    ) and preserves_input_columns(verdicts_df, "score")
    assert (
        apply_quality_rules(with_text_statistics(make_docs_df([])), rules).collect()
        == []
    )


def test_rejection_reason_identifies_defect_in_held_out_document(spark):
    # Synthetic defects: all-uppercase text, and text with vowels replaced by digits.
    transforms_by_reason = {
        None: str,
        "capital_share": str.upper,
        "digit_share": lambda text: re.sub("[aeiou]", "7", text),
    }
    reasons = list(transforms_by_reason) * 60
    stats_df = with_text_statistics(
        make_docs_df(
            [
                transforms_by_reason[reason](generate_prose(n, 60 + n % 7))
                for n, reason in enumerate(reasons)
            ]
        )
    )
    labels_df = make_df(
        LABELS_SCHEMA,
        [(n, int(reason is None)) for n, reason in enumerate(reasons[:120])],
    )
    assert (
        collect_sorted_by_id(
            apply_quality_rules(stats_df, train_quality_rules(stats_df, labels_df)),
            "reason",
        )
        == reasons
    )


def test_load_restores_latest_saved_rules(rules, folder):
    with pytest.raises(SettingsError, match="no quality rules"):
        load_quality_rules(folder)
    save_quality_rules(replace(rules, bias=-50.0), folder)
    save_quality_rules(rules, folder)
    stats_df = with_text_statistics(make_docs_df(TEXTS))
    expected_df, actual_df = (
        apply_quality_rules(stats_df, forest)
        for forest in (rules, load_quality_rules(folder))
    )
    assert collect_sorted_by_id(actual_df, "score", "reason") == collect_sorted_by_id(
        expected_df, "score", "reason"
    )


@pytest.mark.parametrize(
    ("labels", "side"),
    [([(0, None), (None, 1), (1, 7), (2, 0), (2, 1)], 0), ([(1, 0)] * 2, -1)],
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, side):
    stats_df = with_text_statistics(make_docs_df([None, *TEXTS[:5]]))
    verdicts_df = apply_quality_rules(
        stats_df, train_quality_rules(stats_df, make_df(LABELS_SCHEMA, labels))
    )
    assert {
        np.sign(score - 0.5) for score in collect_sorted_by_id(verdicts_df, "score")
    } == {side}
    assert collect_sorted_by_id(verdicts_df, "reason")[2] == (
        "no_feature" if side else None
    )


def test_training_sample_is_bounded_and_independent_of_duplicates_and_partitioning(
    spark,
):
    stats_df = with_text_statistics(make_docs_df(TEXTS))
    labels_df = make_df(LABELS_SCHEMA, enumerate(TRUE_LABELS))
    baseline_rules = train_quality_rules(stats_df, labels_df, max_examples=60)
    retrained_rules = train_quality_rules(
        stats_df.union(stats_df).repartition(5),
        labels_df.union(labels_df),
        max_examples=60,
    )
    assert np.array_equal(baseline_rules.values, retrained_rules.values)
    assert baseline_rules.bias in [
        pytest.approx(np.log((num_positive + 1) / (61 - num_positive)))
        for num_positive in range(61)
    ]
    with pytest.raises(SettingsError, match="constraint"):
        train_quality_rules(stats_df, labels_df, monotonic={"beauty": 1})
