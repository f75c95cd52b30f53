"""Vectorized character, word and n-gram operations on texts stored as :class:`Ragged` rows of UTF-8 bytes."""

from collections.abc import Callable, Sequence

import numpy as np

from millrace.llm.ragged import Ragged, lengths_to_offsets, splitmix64_hash

# Words are separated by ASCII whitespace only. This pattern applies the same rule in Spark regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def lower_ascii(texts: Ragged) -> Ragged:
    is_uppercase = (texts.values - ord("A")) < 26
    return Ragged(
        texts.values + is_uppercase.view(np.uint8) * np.uint8(32), texts.offsets
    )


def is_word_byte(values: np.ndarray) -> np.ndarray:
    return (values != 0x20) & ((values - 0x09) > 4)


def split_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return all words and the offsets that group them by text."""
    return find_byte_runs(texts, is_word_byte(texts.values))


def find_byte_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the maximal byte runs where ``mask`` is true and the offsets that group them by text."""
    starts = np.flatnonzero(mask & ~Ragged(mask, texts.offsets).lagged().values)
    continues_run = np.append(mask, False)
    continues_run[starts] = False
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Ragged(
        texts.values[mask], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, texts.offsets)


def word_hashes(words: Ragged) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading words of any length in 8-byte chunks."""
    padded = np.append(words.values, np.zeros(8, np.uint8))
    chunk_view = np.ndarray(len(words.values), "<u8", padded, strides=(1,))
    chunk_counts = (words.lengths + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    starts = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
        words.offsets[:-1] - 8 * chunk_offsets[:-1], chunk_counts
    )
    bytes_left = (np.repeat(words.offsets[1:], chunk_counts) - starts).view(np.uint64)
    chunks = chunk_view[starts] << (64 - 8 * np.minimum(bytes_left, 8))
    prefix_sums = np.cumsum(splitmix64_hash(splitmix64_hash(chunks) + bytes_left))[
        chunk_offsets[1:] - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def ngram_hashes(hashes: Ragged, max_n: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each item, for n from 1 to ``max_n``. N-grams are truncated at the start of a row."""
    ngrams = [hashes.values]
    for _ in range(1, max_n):
        ngrams.append(
            splitmix64_hash(Ragged(ngrams[-1], hashes.offsets).lagged().values + 1)
            + hashes.values
        )
    return ngrams


def code_points(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Decode the texts and return their code points and the byte offset of each code point."""
    byte_offsets = np.flatnonzero((texts.values & 0xC0) != 0x80)
    codepoints = np.frombuffer(str(texts.values, "utf-8").encode("utf-32-le"), "<u4")
    return (
        Ragged(codepoints, np.searchsorted(byte_offsets, texts.offsets)),
        byte_offsets,
    )


def map_code_points(
    codepoints: np.ndarray, map_fn: Callable[[str], Sequence[int]], dtype: type
) -> np.ndarray:
    """Map code points to integers via a lookup table. ``map_fn`` receives the distinct characters as one string."""
    is_present = np.zeros(int(codepoints.max(initial=0)) + 1, bool)
    indices = codepoints.astype(np.intp)
    is_present[indices] = True
    lookup_table = np.zeros(len(is_present), dtype)
    lookup_table[is_present] = map_fn("".join(map(chr, np.flatnonzero(is_present))))
    return lookup_table.take(indices)
