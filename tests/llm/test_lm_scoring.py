import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from millrace.llm.lm_scoring import score_documents, train_language_model
from millrace.llm.log_bilinear import EOS_ID, LogBilinear
from millrace.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_prose,
    with_conflicting_columns,
    words_of,
)


def sentences(seed: int, count: int = 40) -> str:
    """Generate synthetic sentences with a fixed word order and one rare word each."""
    rng = random.Random(seed)
    slots = [
        ["The", "A"],
        ["cat", "dog", "hen"],
        ["sees", "bites"],
        generate_prose(seed, count).split(),
    ]
    return " ".join(rng.choice(slot) for _ in range(count) for slot in slots)


TRAINING = [*map(sentences, range(300)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(make_docs_df(TRAINING)),
        symbols=40,
        common_words=50,
        shard_tokens=10_000,
    )


@pytest.fixture
def network() -> LogBilinear:
    untrained = LogBilinear.untrained(np.array([0.1, 0.2, 0.3, 0.4]), dimensions=3)
    return replace(
        untrained,
        parameters=np.random.default_rng(0).normal(0, 0.7, len(untrained.parameters)),
    )


def reference_logits(
    network: LogBilinear, parameters: np.ndarray, prev2_id: int, prev1_id: int
) -> np.ndarray:
    vocab_size = len(network.frequencies)
    dim = network.dimensions
    weights = parameters[:-vocab_size].reshape(-1, dim)
    context_embeddings, prev2_matrix, prev1_matrix, target_embeddings = np.split(
        weights, [vocab_size, vocab_size + dim, vocab_size + 2 * dim]
    )
    return (
        target_embeddings
        @ (
            context_embeddings[prev2_id] @ prev2_matrix
            + context_embeddings[prev1_id] @ prev1_matrix
        )
        + parameters[-vocab_size:]
    )


def reference_score(model, counts: Counter, text: str | None) -> float:
    """Sum log10(P(class | context) * P(word | class)) over the text, computing a full softmax per token."""
    shortlist = model.alphabet.words.to_pylist()
    suffixes = model.alphabet.endings.to_pylist()

    def get_symbol_id(word: str) -> int:
        word_bytes = word.encode()
        if word_bytes in shortlist:
            return 2 + shortlist.index(word_bytes)
        return (
            EOS_ID
            if not word_bytes
            else (
                2 + len(shortlist) + suffixes.index(word_bytes[-3:])
                if word_bytes[-3:] in suffixes
                else 1
            )
        )

    class_totals = Counter(
        [1, *range(2 + len(shortlist), 2 + len(shortlist) + len(suffixes))]
    )
    for word, count in counts.items():
        class_totals[get_symbol_id(word)] += count + 1
    log_prob, context = 0.0, [EOS_ID, EOS_ID]
    for word in [*words_of(text), ""]:
        unnormalized_probs = model.network.frequencies * np.exp(
            reference_logits(model.network, model.network.parameters, *context)
        )
        log_prob += math.log10(
            unnormalized_probs[get_symbol_id(word)]
            / unnormalized_probs.sum()
            * (counts[word] + 1)
            / class_totals[get_symbol_id(word)]
        )
        context = [context[1], get_symbol_id(word)]
    return log_prob


def test_counts_and_scores_match_reference(model, tiny_limits):
    counts = Counter(word for text in TRAINING for word in [*words_of(text), ""])
    texts = [
        *EDGE_CASE_TEXTS,
        *map(sentences, range(298, 304)),
        "unseen " * 90,
        generate_prose(0, 30, "dd"),
    ]
    scored_rows = collect_sorted_by_id(
        score_documents(make_docs_df(texts), model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for text, (n_tokens, n_known, base_score, score) in zip(
        texts, scored_rows, strict=True
    ):
        tokens = [*words_of(text), ""]
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        unigram_probs = [
            (counts[token] + 1) / (counts.total() + len(counts) + 1) for token in tokens
        ]
        assert base_score == pytest.approx(
            sum(map(math.log10, unigram_probs)), rel=1e-9
        )
        assert score == pytest.approx(reference_score(model, counts, text), rel=1e-5)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(model):
    text = sentences(999, 100_000)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 400_000))
    original_scores, shuffled_scores = collect_sorted_by_id(
        score_documents(make_docs_df([text, shuffled_text]), model),
        "base_score",
        "score",
    )
    assert original_scores[0] == pytest.approx(shuffled_scores[0])
    assert (
        original_scores[1]
        > original_scores[0] + 0.3 * 400_000
        > shuffled_scores[1] + 0.3 * 400_000
    )


def test_training_is_independent_of_partitioning(model):
    retrained_model = train_language_model(
        make_docs_df(TRAINING).repartition(3),
        symbols=40,
        common_words=50,
        shard_tokens=10_000,
    )
    assert np.array_equal(retrained_model.network.parameters, model.network.parameters)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(model):
    docs_df = with_conflicting_columns(make_docs_df([sentences(5)]))
    scored_df = score_documents(docs_df.union(docs_df), model)
    first, second = scored_df.collect()
    assert first == second and preserves_input_columns(scored_df, "score", "n_tokens")
    assert score_documents(make_docs_df([]), model).collect() == []
    empty_model_row = score_documents(
        make_docs_df(["a b"]).drop("doc_id"), train_language_model(make_docs_df([]))
    ).first()
    assert empty_model_row[:3] == (3, 0, 0.0) and empty_model_row.score < 0


def test_probabilities_sum_to_one_in_every_context(network):
    sequences = Ragged.from_matrix(np.indices((4, 4, 4)).reshape(3, -1).T)
    last_token_log_probs = network.log_probabilities(
        sequences, network.log_normalizers()
    )[2::3]
    assert np.exp(last_token_log_probs).reshape(16, 4).sum(axis=1) == pytest.approx(
        np.ones(16)
    )


def test_nce_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    trigrams = rng.integers(0, 4, (3, 2, 5))
    noise = rng.integers(0, 4, (2, 3))

    def nce_log_likelihood(parameters: np.ndarray) -> float:
        total = 0.0
        for group, noise_ids in enumerate(noise):
            for prev2_id, prev1_id, target_id in trigrams[:, group].T:
                odds = np.exp(
                    reference_logits(network, parameters, prev2_id, prev1_id)
                ) / len(noise_ids)
                total += (
                    np.log(odds[target_id] / (1 + odds[target_id]))
                    - np.log1p(odds[noise_ids]).sum()
                )
        return total

    steps = 1e-6 * np.eye(len(network.parameters))
    numerical_gradient = [
        (
            nce_log_likelihood(network.parameters + step)
            - nce_log_likelihood(network.parameters - step)
        )
        / 2e-6
        for step in steps
    ]
    assert network.gradient(network.parameters, trigrams, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_long_words_are_counted_but_never_collected(spark):
    long_word = "x" * 100_000
    docs_df = make_docs_df([f"{long_word} {long_word} a", f"{long_word} a b"])
    model = train_language_model(docs_df)
    assert (
        model.common["word"].to_pylist()
        == model.alphabet.words.to_pylist()
        == [b"a", b"b"]
    )
    # Add-one smoothing over 8 tokens (4 distinct) gives each token a probability of (count + 1) / 13.
    expected = [
        (4, pytest.approx(math.log10(product / 13**4)))
        for product in (4 * 4 * 3 * 3, 4 * 3 * 2 * 3)
    ]
    assert (
        collect_sorted_by_id(score_documents(docs_df, model), "n_known", "base_score")
        == expected
    )


def test_equal_frequency_words_fill_vocabulary_and_are_counted_once(spark):
    words = [f"w{n:03}" for n in range(100)]
    tied_model = train_language_model(
        make_docs_df([" ".join(words)]), symbols=2 + 2 * 60, common_words=99
    )
    assert tied_model.alphabet.words.to_pylist() == [
        word.encode() for word in words[:60]
    ]
    assert (len(tied_model.common), tied_model.rare.count()) == (99, 1)
    ((n_known, score),) = collect_sorted_by_id(
        score_documents(make_docs_df([" ".join(words)]), tied_model), "n_known", "score"
    )
    assert (n_known, score) == (
        101,
        pytest.approx(
            reference_score(tied_model, Counter([*words, ""]), " ".join(words)),
            rel=1e-5,
        ),
    )


def test_scores_long_text_without_truncation(model):
    sentence = sentences(0, count=1) + " "
    repeats = [1, 2, 150_000]
    single_result, double_result, long_result = collect_sorted_by_id(
        score_documents(make_docs_df(sentence * n for n in repeats), model),
        "n_tokens",
        "score",
    )
    assert long_result == (
        600_001,
        pytest.approx(
            single_result[1] + 149_999 * (double_result[1] - single_result[1]), rel=1e-5
        ),
    )
