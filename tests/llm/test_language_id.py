import math
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from millrace.errors import SettingsError
from millrace.llm.language_id import identify_languages, train_language_profiles
from millrace.llm.ragged import Ragged, lengths_to_offsets
from millrace.llm.viterbi import decode_label_runs
from tests.llm.corpus import (
    SYLLABLES,
    make_docs_df,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.builders import make_df

LABELLED_SCHEMA = "text string, lang string"
RESULT_COLUMNS = ("lang_pred", "score")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_prose(seed, lang=lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "aa"),
        (generate_prose(0, 5000, "bb"), None),
        rows[0],
    ]
    return train_language_profiles(
        with_conflicting_columns(make_df(LABELLED_SCHEMA, rows + edge_case_rows))
    )


def identified(profiles, texts, *columns):
    return collect_sorted_by_id(
        identify_languages(make_docs_df(texts).coalesce(1), profiles), *columns
    )


def test_identifies_held_out_texts_regardless_of_case_and_length(profiles):
    texts = [
        (generate_prose(100 + n, num_words, lang), lang)
        for n, num_words in enumerate([4, 30, 60_000])
        for lang in SYLLABLES
    ]
    texts += [(text.upper(), lang) for text, lang in texts[4:8]]
    results = identified(profiles, [text for text, _ in texts], "lang_pred", "score")
    assert [lang for lang, _ in results] == [lang for _, lang in texts]
    assert all(0.95 < score <= 1 for _, score in results)


def test_splits_mixed_text_at_language_boundaries(profiles):
    parts = [
        (generate_prose(50, 30, "bb"), "bb"),
        (generate_prose(51, 1, "dd"), "dd"),
        (generate_prose(52, 120, "cc"), "cc"),
    ]
    parts.append((generate_prose(53, 20, "aa"), "aa"))
    text = " - ".join(part for part, _ in parts)
    spans, lang, score = identified(
        profiles, ["é before", text], "spans", "lang_pred", "score"
    )[1]
    assert [(text[span.start : span.stop], span.lang) for span in spans] == parts
    assert lang == "cc" and score == pytest.approx(
        sum(map(str.isalpha, parts[2][0])) / sum(map(str.isalpha, text))
    )


def test_switch_penalty_prevents_split_on_single_foreign_word(profiles):
    (spans,) = identified(
        profiles,
        [f"{generate_prose(60, 20)} schungkeit {generate_prose(61, 20)}"],
        "spans",
    )
    assert [span.lang for span in spans] == ["aa"]


def test_handles_texts_without_letters_or_in_unknown_script(profiles):
    texts = [None, "", " \n", "12 ² 😀 !?", "́ा", "漢字"]
    assert identified(profiles, texts, "lang_pred", "score") == [("und", 0)] * 5 + [
        ("aa", 0)
    ]
    assert identified(profiles, texts[:5], "spans") == [[]] * 5
    assert identified(profiles, [], "score") == []
    assert preserves_input_columns(
        identify_languages(with_conflicting_columns(make_docs_df(["th"])), profiles),
        "score",
    )


def reference_trigrams(word: str) -> list[int]:
    """Return the 16-bit character trigram hashes of a Latin-script word."""
    char_codes = [0, *[1 << 24 | ord(letter) << 1 | 1 for letter in word.lower()], 0]
    trigrams = zip(char_codes, char_codes[1:], char_codes[2:], strict=False)
    return [
        ((a * 0x9E3779B1 + b) * 0x85EBCA6B + c) * 0xC2B2AE35 % 2**32 >> 16
        for a, b, c in trigrams
    ]


def reference_language_id(
    training_texts: dict[str, str], text: str
) -> tuple[str, float]:
    """Return the language and score using word-by-word Viterbi decoding. Supports Latin script only."""
    counts = {
        lang: Counter(t for word in sample.split() for t in reference_trigrams(word))
        for lang, sample in training_texts.items()
    }
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def trigram_score(lang: str, trigram: int) -> int:
        background_prob = (
            sum(counts[other][trigram] / totals[other] for other in counts) + 2**-16
        ) / (len(counts) + 1)
        return round(
            16
            * math.log(
                0.99 * counts[lang][trigram] / totals[lang] + 0.01 * background_prob
            )
        )

    words, scores, paths = (
        re.findall(r"[^\W\d_]+", text),
        [],
        dict.fromkeys(counts, (0, [])),
    )
    for word in words:
        raw_scores = {
            lang: sum(
                trigram_score(lang, trigram) for trigram in reference_trigrams(word)
            )
            for lang in counts
        }
        scores.append(
            {
                lang: max(score - max(raw_scores.values()), -12 * 16)
                for lang, score in raw_scores.items()
            }
        )
        best_path = max(paths.values(), key=lambda path: path[0])
        predecessors = {
            lang: max(
                path,
                (best_path[0] - 256, best_path[1]),
                key=lambda candidate: candidate[0],
            )
            for lang, path in paths.items()
        }
        paths = {
            lang: (total + scores[-1][lang], [*labels, lang])
            for lang, (total, labels) in predecessors.items()
        }

    labelled_words = list(
        zip(
            max(paths.values(), key=lambda path: path[0])[1], words, scores, strict=True
        )
    )
    predicted_lang = max(
        counts,
        key=lambda lang: sum(
            len(word) for label, word, _ in labelled_words if label == lang
        ),
    )
    expected_letters = 0
    for span in (
        list(run) for _, run in groupby(labelled_words, key=lambda entry: entry[0])
    ):
        odds = {
            lang: math.exp(sum(word_scores[lang] for *_, word_scores in span) / 48)
            for lang in counts
        }
        expected_letters += (
            sum(len(word) for _, word, _ in span)
            * odds[predicted_lang]
            / sum(odds.values())
        )
    return predicted_lang, expected_letters / sum(map(len, words))


def test_predictions_and_scores_match_reference(spark):
    training_texts = {lang: generate_prose(0, 300, lang) for lang in ("aa", "bb", "cc")}
    rng = random.Random(0)
    parts = [
        generate_prose(seed, rng.randint(1, 6), rng.choice(list(training_texts)))
        for seed in range(120)
    ]
    texts = [", ".join(parts[n : n + 1 + n % 4]) + " Xe" * (n % 3) for n in range(100)]
    actual = identified(
        train_language_profiles(
            make_df("lang string, text string", training_texts.items())
        ),
        texts,
        *RESULT_COLUMNS,
    )
    expected = [reference_language_id(training_texts, text) for text in texts]
    assert actual == [(lang, pytest.approx(score)) for lang, score in expected]


def test_distinguishes_hundreds_of_languages(spark):
    def generate_text(lang: int, seed: int) -> str:
        letters = random.Random(lang).sample("abcdefghijklmnopqrstuvwxyzäéîõü", 5)
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=6)) for _ in range(100))

    language_profiles = train_language_profiles(
        make_df(
            LABELLED_SCHEMA,
            [(generate_text(lang, 0), f"l{lang}") for lang in range(300)],
        )
    )
    assert identified(
        language_profiles, [generate_text(lang, 1) for lang in range(300)], "lang_pred"
    ) == [f"l{n}" for n in range(300)]
    assert (
        language_profiles.scores.nbytes + language_profiles.trigrams.values.nbytes
        < 300 * 1000
    )


def test_breaks_ties_by_language_frequency(spark):
    tied_profiles = train_language_profiles(
        make_df(
            LABELLED_SCHEMA, [("same", "rare"), ("same", "usual"), ("same", "usual")]
        )
    )
    assert identified(tied_profiles, ["same same"], "lang_pred", "score") == [
        ("usual", 0.5)
    ]


def test_training_accepts_empty_input_and_rejects_too_many_languages(spark):
    assert identified(
        train_language_profiles(make_df(LABELLED_SCHEMA, [])),
        ["word"],
        "lang_pred",
        "spans",
    ) == [("und", [])]
    with pytest.raises(SettingsError, match="more than 1 languages"):
        train_language_profiles(
            make_df(LABELLED_SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )


@pytest.mark.parametrize("penalty", [0, 7, 100_000])
def test_decoded_path_score_matches_sequential_viterbi(penalty):
    offsets = lengths_to_offsets(np.array([0, 1, 700, 0, 5, 128, 300]))
    scores = Ragged(
        np.random.default_rng(penalty).integers(-6, 1, (offsets[-1], 3), np.int32),
        offsets,
    )
    starts, labels = decode_label_runs(scores, penalty)
    paths = Ragged(np.repeat(labels, np.diff(starts, append=offsets[-1])), offsets)
    for row in range(len(scores)):
        emissions = scores.slice(row, row + 1).values
        path = paths.slice(row, row + 1).values
        best_scores = np.zeros(3)
        for emission in emissions:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + emission
            )
        assert (
            emissions[np.arange(len(path)), path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )
