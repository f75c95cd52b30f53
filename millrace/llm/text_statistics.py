"""Exact word, line, character and repetition counts used by text quality rules."""

import string

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.frames import to_utf8_bytes, with_computed_columns
from millrace.llm.ragged import Ragged
from millrace.llm.texts import is_word_byte, find_byte_runs, split_words

# Maps each output column to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
    "n_punctuation": string.punctuation,
    "n_sentence_marks": ".!?",
}
_REPETITION_STATISTICS = (
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
)
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    *_REPETITION_STATISTICS,
)

_NGRAM_SIZE = 3


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the :data:`STATISTICS` columns, computed over each full text without a shuffle.

    Words are split on ASCII whitespace and compared case-sensitively by value rather than by hash.

    * ``word_chars``: code points in words.
    * ``n_symbols``, ``n_digits``, ``n_capitals``, ``n_punctuation``, ``n_sentence_marks``: ASCII characters per class.
    * ``n_lines``: non-blank lines, split on line feeds.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    * ``n_distinct_words``: distinct words.
    * ``n_top_word``: occurrences of the most frequent word.
    * ``n_doubled_words``: words equal to the previous word.

    All counts are 0 for null, empty or blank text. Duplicate rows are processed independently.
    """

    def compute_statistics(texts: Ragged) -> list[np.ndarray]:
        words, text_offsets = split_words(texts)
        return [
            np.diff(text_offsets),
            *_character_counts(Ragged(words.values, words.offsets[text_offsets])),
            *_line_counts(texts),
            *_repetition_counts(Ragged(_dictionary_encode(words), text_offsets)),
        ]

    return with_computed_columns(
        docs,
        to_utf8_bytes(text_col),
        ", ".join(f"{name} long" for name in STATISTICS),
        compute_statistics,
    )


def _character_counts(word_bytes: Ragged) -> list[np.ndarray]:
    """Count the code points and the characters in each class, per text.

    Most bytes are lowercase letters or UTF-8 continuation bytes, so they are filtered out before classification.
    """
    continuations = word_bytes.where((word_bytes.values & 0xC0) == 0x80)
    candidates = word_bytes.where(
        (word_bytes.values < 0x80) & ((word_bytes.values - ord("a")) >= 26)
    )
    masks = [
        np.isin(np.arange(0x80), list(characters.encode()))
        for characters in _CHARACTER_CLASSES.values()
    ]
    return [
        word_bytes.lengths - continuations.lengths,
        *[candidates.where(mask[candidates.values]).lengths for mask in masks],
    ]


def _line_counts(texts: Ragged) -> list[np.ndarray]:
    lines, text_offsets = find_byte_runs(texts, texts.values != ord("\n"))
    has_word = Ragged(is_word_byte(lines.values), lines.offsets).sums(np.bool_)
    nonblank_lines = Ragged(_dictionary_encode(lines), text_offsets).where(has_word)
    return [
        nonblank_lines.lengths,
        nonblank_lines.lengths - nonblank_lines.tallies()[0].lengths,
    ]


def _repetition_counts(words: Ragged) -> list[np.ndarray]:
    distinct, counts = words.tallies()
    max_counts = np.zeros(len(words), np.int64)
    np.maximum.at(max_counts, distinct.owners(), counts)
    return [
        _words_in_repeated_ngrams(words).lengths,
        distinct.lengths,
        max_counts,
        words.where(~words.run_starts()).lengths,
    ]


def _words_in_repeated_ngrams(words: Ragged) -> Ragged:
    """Return the words covered by an n-gram that repeats within the same text.

    An n-gram can only repeat if its prefix does, so candidates are pruned as the prefix grows.
    """
    vocab_size = words.values.max(initial=0) + 1
    ends = np.repeat(words.offsets[1:], words.lengths)
    starts = np.flatnonzero(np.arange(len(words.values)) + _NGRAM_SIZE <= ends)
    prefix_ids = words.owners()[starts]
    for position in range(_NGRAM_SIZE):
        prefix_keys = prefix_ids * vocab_size + words.values[starts + position]
        _, prefix_ids, counts = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(words.values), bool)
    is_covered[starts[:, None] + np.arange(_NGRAM_SIZE)] = True
    return words.where(is_covered)


def _dictionary_encode(byte_strings: Ragged) -> np.ndarray:
    """Encode byte strings as integer ids, with one id per distinct value."""
    return (
        byte_strings.to_bytes().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
