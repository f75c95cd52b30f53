"""Span-level language identification for mixed-language text.

A word is a run of letters in the same script. Its candidate languages are those that used the script in training,
and each candidate gets a naive Bayes score over the word's character trigrams. Viterbi decoding of those scores,
with a penalty for each language switch, segments the text into spans.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.llm.frames import (
    CHUNK_BYTES,
    iter_chunks,
    limit_arrow_batch_size,
    to_utf8_bytes,
    with_computed_columns,
)
from millrace.llm.ragged import Ragged
from millrace.llm.texts import code_points, map_code_points
from millrace.llm.viterbi import decode_label_runs

UNDETERMINED = "und"

# Unicode blocks per script, as inclusive code point ranges. All other letters share one catch-all script.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han and kana": [
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0xFF66, 0xFF9F),
        (0x20000, 0x323AF),
    ],
}
_NO_SCRIPT = 0
_OTHER_SCRIPT = len(_SCRIPT_RANGES) + 1

# Per-language feature vector layout: hashed trigram counts, followed by letter counts per script.
_TRIGRAM_BITS = 16
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
_NUM_FEATURES = _NUM_TRIGRAM_BUCKETS + _OTHER_SCRIPT + 1

# Scores are fixed-point integers in units of 1/16 nat, so ties and sums are exact.
_UNITS_PER_NAT = 16
# Cap the per-word penalty (in nats), since names and loanwords can score very poorly in the correct language.
_MAX_WORD_PENALTY = 12
_EXCLUDED_SCORE = -(1 << 20)
# Each letter appears in three trigrams, so log-likelihoods are divided by this before conversion to probabilities.
_OVERLAP = 3
# Interpolation weight of the background trigram distribution, which is pooled over all languages.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram scores and script usage per language, ordered from most to least common language.

    Each row of ``trigrams`` holds only the trigrams observed for that language, and ``scores`` is aligned with it.
    Unobserved trigrams fall back to ``unseen_scores``, which all languages share.
    """

    languages: list[str]
    trigrams: Ragged
    scores: np.ndarray
    unseen_scores: np.ndarray
    uses_script: np.ndarray

    def trigram_scores(self, language_id: int) -> np.ndarray:
        scores = self.unseen_scores.copy()
        row_slice = slice(*self.trigrams.offsets[language_id : language_id + 2])
        scores[self.trigrams.values[row_slice]] = self.scores[row_slice]
        return scores


@dataclass(frozen=True)
class _WordFeatures:
    """Each word's trigrams, script and start position within its text, plus the word offsets of each text."""

    trigrams: Ragged
    scripts: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray


def train_language_profiles(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    min_script_share: float = 0.05,
    max_languages: int = 10_000,
) -> LanguageProfiles:
    """Train profiles from the trigram and script counts of rows with a non-null ``lang``, including duplicates.

    A language is a candidate for each script that accounts for at least ``min_script_share`` of its letters. Tasks
    shuffle only pre-aggregated counts, regardless of language skew. Each profile takes four bytes per observed
    trigram, up to 256 KiB. ``max_languages`` guards against a column that does not hold language labels; its
    default exceeds the number of languages in the world.
    """
    labelled_df = docs.select(
        F.col(lang).cast("string").alias("lang"), to_utf8_bytes(text).alias("text")
    ).dropna(subset="lang")
    language_counts_df = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [row.lang for row in language_counts_df.take(max_languages + 1)]
    if len(languages) > max_languages:
        raise SettingsError(f"column {lang} holds more than {max_languages} languages")
    language_to_id = {name: language_id for language_id, name in enumerate(languages)}

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = np.zeros(_NUM_FEATURES, np.int64)
                for words in map(
                    _extract_word_features,
                    iter_chunks(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    ),
                ):
                    counts += np.bincount(
                        words.trigrams.values, minlength=_NUM_FEATURES
                    )
                    np.add.at(
                        counts[_NUM_TRIGRAM_BUCKETS:],
                        words.scripts,
                        words.trigrams.lengths,
                    )
                feature_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    [
                        language_to_id[language.as_py()] * _NUM_FEATURES + feature_ids,
                        counts[feature_ids],
                    ],
                    ["cell", "count"],
                )

    partial_counts_df = limit_arrow_batch_size(labelled_df).mapInArrow(
        count_features, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count")).toArrow().sort_by("cell")
    )
    return _build_profiles(
        languages,
        *np.divmod(totals[0].to_numpy(), _NUM_FEATURES),
        totals[1].to_numpy(),
        min_script_share,
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    switch_penalty: float = 16.0,
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` and ``score`` columns, computed from the text alone and without a shuffle.

    Each span has a ``lang`` and covers ``[start, stop)`` in zero-based code points. A language switch must gain
    more than ``switch_penalty`` nats. ``lang_pred`` is the language whose spans contain the most letters, and
    ``score`` is the expected fraction of all letters in that language. Ties go to the more common language.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as does every text if ``profiles``
    is empty. Words in a script that no language uses are merged into an adjacent span and add nothing to the score.
    """

    def predict_batch(texts: Ragged) -> list:
        if not profiles.languages:
            return [
                [[]] * len(texts),
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
            ]
        return _predict_languages(
            _extract_word_features(texts),
            profiles,
            round(switch_penalty * _UNITS_PER_NAT),
        )

    output_schema = "spans array<struct<start: long, stop: long, lang: string>>, lang_pred string, score double"
    return with_computed_columns(
        docs,
        to_utf8_bytes(text),
        output_schema,
        predict_batch,
        8 * CHUNK_BYTES // max(8, len(profiles.languages)),
    )


def _build_profiles(
    languages: list[str],
    language_ids: np.ndarray,
    feature_ids: np.ndarray,
    counts: np.ndarray,
    min_script_share: float,
) -> LanguageProfiles:
    """Build profiles from nonzero feature counts, which must be sorted by ``language_ids``."""
    is_script = feature_ids >= _NUM_TRIGRAM_BUCKETS
    letter_counts = np.zeros((len(languages), _NUM_FEATURES - _NUM_TRIGRAM_BUCKETS))
    letter_counts[
        language_ids[is_script], feature_ids[is_script] - _NUM_TRIGRAM_BUCKETS
    ] = counts[is_script]
    uses_script = (letter_counts > 0) & (
        letter_counts >= min_script_share * letter_counts.sum(axis=1, keepdims=True)
    )

    language_ids = language_ids[~is_script]
    trigrams = feature_ids[~is_script]
    counts = counts[~is_script]
    frequencies = counts / np.bincount(language_ids, counts)[language_ids]
    background_probs = (
        _SMOOTHING
        * (
            np.bincount(trigrams, frequencies, _NUM_TRIGRAM_BUCKETS)
            + 1 / _NUM_TRIGRAM_BUCKETS
        )
        / (len(languages) + 1)
    )
    smoothed_probs = (1 - _SMOOTHING) * frequencies + background_probs[
        trigrams
    ], background_probs
    scores, unseen_scores = (
        (_UNITS_PER_NAT * np.log(probs)).round().astype(np.int16)
        for probs in smoothed_probs
    )
    trigrams_by_language = Ragged(
        trigrams.astype(np.uint16),
        np.searchsorted(language_ids, np.arange(len(languages) + 1)),
    )
    return LanguageProfiles(
        languages, trigrams_by_language, scores, unseen_scores, uses_script
    )


def _predict_languages(
    words: _WordFeatures, profiles: LanguageProfiles, switch_penalty: int
) -> list:
    scores = _score_words(words, profiles)
    word_lengths = words.trigrams.lengths
    span_starts, labels = decode_label_runs(
        Ragged(scores, words.per_text), switch_penalty
    )
    span_word_offsets = np.append(span_starts, len(scores))
    text_span_offsets = np.searchsorted(span_starts, words.per_text)

    log_likelihoods = Ragged(scores, span_word_offsets).sums(np.int64) / (
        _UNITS_PER_NAT * _OVERLAP
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    supported_letters = Ragged(
        word_lengths * profiles.uses_script.any(axis=0)[words.scripts],
        span_word_offsets,
    ).sums(np.int64)[:, None]
    expected_letters = Ragged(
        supported_letters * likelihoods / likelihoods.sum(axis=1, keepdims=True),
        text_span_offsets,
    ).sums(np.float64)
    one_hot_labels = labels[:, None] == np.arange(len(profiles.languages))
    predicted_ids = (
        Ragged(supported_letters * one_hot_labels, text_span_offsets)
        .sums(np.int64)
        .argmax(axis=1)
    )
    total_letters = Ragged(word_lengths, words.per_text).sums(np.int64)
    expected_shares = expected_letters[
        np.arange(len(predicted_ids)), predicted_ids
    ] / np.maximum(total_letters, 1)

    label_names = pa.array([*profiles.languages, UNDETERMINED])
    char_stops = (words.starts + word_lengths)[span_word_offsets[1:] - 1]
    spans = pa.StructArray.from_arrays(
        [words.starts[span_starts], char_stops, label_names.take(labels)],
        ["start", "stop", "lang"],
    )
    return [
        pa.ListArray.from_arrays(pa.array(text_span_offsets, pa.int32()), spans),
        label_names.take(
            np.where(total_letters > 0, predicted_ids, len(profiles.languages))
        ),
        np.minimum(expected_shares, 1),
    ]


def _score_words(words: _WordFeatures, profiles: LanguageProfiles) -> np.ndarray:
    """Return a (word, language) matrix of scores relative to each word's best candidate language."""
    word_starts = words.trigrams.offsets[:-1]
    is_candidate = profiles.uses_script.take(words.scripts, axis=1)
    scores = np.zeros(is_candidate.shape, np.int64)
    for language_id in np.flatnonzero(is_candidate.any(axis=1)):
        trigram_scores = profiles.trigram_scores(language_id).take(
            words.trigrams.values
        )
        scores[language_id] = np.add.reduceat(
            trigram_scores.astype(np.int64), word_starts
        )
    best_scores = np.where(is_candidate, scores, scores.min(initial=0)).max(axis=0)
    relative_scores = np.maximum(
        scores - best_scores, -_MAX_WORD_PENALTY * _UNITS_PER_NAT
    )
    return np.where(
        is_candidate, relative_scores, _EXCLUDED_SCORE * is_candidate.any(axis=0)
    ).T.astype(np.int32, order="C")


def _extract_word_features(texts: Ragged) -> _WordFeatures:
    """Split texts into words and hash one lowercase trigram per character, zero-padded at word boundaries."""
    characters, _ = code_points(texts)
    packed_chars = map_code_points(
        characters.values,
        lambda unique_chars: [*map(_pack_char_properties, unique_chars)],
        np.uint32,
    )
    scripts = (packed_chars >> 24).astype(np.uint8)
    has_letter = Ragged((packed_chars & 1).astype(bool), characters.offsets).sums(
        np.bool_
    )
    in_word = (scripts != _NO_SCRIPT) & np.repeat(has_letter, characters.lengths)
    is_word_start = in_word & Ragged(scripts, characters.offsets).run_starts()
    word_starts = np.flatnonzero(is_word_start)

    word_chars = packed_chars[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_chars))
    prev_chars = Ragged(word_chars, offsets).lagged().values
    next_chars = np.roll(word_chars, -1)
    next_chars[offsets[1:] - 1] = 0
    hashes = (
        (prev_chars * 0x9E3779B1 + word_chars) * 0x85EBCA6B + next_chars
    ) * 0xC2B2AE35
    trigrams = Ragged((hashes >> (32 - _TRIGRAM_BITS)).astype(np.intp), offsets)

    text_offsets = np.searchsorted(word_starts, characters.offsets)
    return _WordFeatures(
        trigrams,
        scripts[word_starts],
        word_starts - np.repeat(characters.offsets[:-1], np.diff(text_offsets)),
        text_offsets,
    )


def _pack_char_properties(character: str) -> int:
    """Pack the script ID (one byte), lowercase code point and is-letter bit into an integer, high bits first.

    A known script's combining marks, such as vowel signs, count as word characters. Other non-letters return 0.
    """
    category = unicodedata.category(character)[0]
    code_point = ord(character)
    matching_scripts = (
        script
        for script, blocks in enumerate(_SCRIPT_RANGES.values(), 1)
        if any(first <= code_point <= last for first, last in blocks)
    )
    script = next(matching_scripts, _OTHER_SCRIPT)
    if category == "L" or (category == "M" and script != _OTHER_SCRIPT):
        return script << 24 | ord(character.lower()[0]) << 1 | (category == "L")
    return 0
