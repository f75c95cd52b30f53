"""Byte-level BPE: vocabulary loading, pre-tokenization into words, and merging of bytes into tokens."""

import json
import re
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

from millrace.errors import SettingsError
from millrace.llm.ragged import Ragged
from millrace.llm.texts import code_points, map_code_points

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_SYMBOL = -1
_MAX_MATRIX_WIDTH = 32


@dataclass(frozen=True)
class Vocabulary:
    spellings: Ragged
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    ranks: dict[int, int]
    special_ids: dict[bytes, int]

    def merge(self, word: bytes) -> tuple[list[int], int]:
        """Apply BPE merges and return the symbol at each byte position (negative if none) and the merge count.

        Symbols form a linked list, with adjacent pairs in a heap ordered by rank and position. Heap entries
        invalidated by an earlier merge are skipped, so a word of n bytes takes O(n log n) time.
        """
        get_rank, merges = self.ranks.get, self.merges
        symbols = [*map(self.byte_ids.__getitem__, word), _NO_SYMBOL]
        prev_positions = list(range(-1, len(word)))
        next_positions = list(range(1, len(word) + 1))
        heap = [
            rank << 32 | pos
            for pos, (left, right) in enumerate(pairwise(symbols))
            if (rank := get_rank(left << 32 | right)) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            entry = heappop(heap)
            pos = entry & 0xFFFFFFFF
            left, right, merged = merges[entry >> 32]
            right_pos = next_positions[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_positions[pos]
            next_pos = next_positions[right_pos]
            next_positions[pos], prev_positions[next_pos] = next_pos, pos
            if (rank := get_rank(symbols[prev_pos] << 32 | merged)) is not None:
                heappush(heap, rank << 32 | prev_pos)
            if (rank := get_rank(merged << 32 | symbols[next_pos])) is not None:
                heappush(heap, rank << 32 | pos)
        return symbols, num_merges


class BatchMerger:
    """Vectorized BPE merging that produces the same token IDs as :meth:`Vocabulary.merge`.

    Words with the same symbol count form a matrix. Each applies its lowest-rank merge and moves to the next narrower
    matrix. This takes quadratic time per word, so the rare long words fall back to the heap-based implementation.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._no_rank = len(vocabulary.merges)
        self._pairs, self._ranks = np.array(
            sorted([*vocabulary.ranks.items(), (1 << 62, self._no_rank)])
        ).T.copy()
        self._merged_ids = np.array(
            [merged for _, _, merged in vocabulary.merges], np.int64
        )
        self._byte_ids = np.array(vocabulary.byte_ids)

    def ids(self, words: Ragged) -> Ragged:
        lengths = words.lengths
        long_rows = np.flatnonzero(lengths > _MAX_MATRIX_WIDTH)
        long_word_symbols = [
            self._vocabulary.merge(word)[0]
            for word in words.take(long_rows).to_bytes().to_pylist()
        ]
        ids = Ragged.of(long_word_symbols, np.int64)
        ids = ids.where(ids.values != _NO_SYMBOL)
        finished_rows = [long_rows]

        max_width = lengths.max(initial=0, where=lengths <= _MAX_MATRIX_WIDTH)
        rows, symbols, ranks = (
            np.empty(shape, np.int64)
            for shape in (0, (0, max_width + 2), (0, max_width + 1))
        )
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols = np.full((len(new_rows), width + 2), _NO_SYMBOL)
            new_symbols[:, 1:-1] = self._byte_ids[words.take(new_rows).values].reshape(
                -1, width
            )
            rows = np.append(rows, new_rows)
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack(
                [ranks, self._rank_of(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            is_done = ranks.min(axis=1) == self._no_rank
            finished_rows.append(rows[is_done])
            ids = ids.followed_by(Ragged.from_matrix(symbols[is_done, 1:-1]))
            rows, (symbols, ranks) = rows[~is_done], self._merge_best(
                symbols[~is_done], ranks[~is_done]
            )
        return ids.take(np.argsort(np.concatenate(finished_rows)))

    def _merge_best(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(ranks))
        positions = ranks.argmin(axis=1)
        merged = self._merged_ids[ranks[rows, positions]]
        is_prefix = np.arange(ranks.shape[1]) <= positions[:, None]
        symbols = np.where(is_prefix, symbols[:, :-1], symbols[:, 1:])
        ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
        symbols[rows, positions] = merged
        ranks[rows, positions - 1] = self._rank_of(symbols[rows, positions - 1], merged)
        ranks[rows, positions] = self._rank_of(merged, symbols[rows, positions + 1])
        return symbols, ranks

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a plain byte-level BPE ``tokenizer.json`` file. Raise ``SettingsError`` for other tokenizer types."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise SettingsError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = spec["model"]["vocab"]
    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }

    # The file stores printable Latin-1 bytes as is and maps the rest to consecutive code points from U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 0x100))
    token_to_id = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in ids.items()
    }
    id_to_token = {
        token_id: token
        for token, token_id in [*token_to_id.items(), *special_ids.items()]
    }

    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return Vocabulary(
        spellings=Ragged.of(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            np.uint8,
        ),
        byte_ids=[token_to_id[bytes([byte])] for byte in range(256)],
        merges=merges,
        ranks={
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        },
        special_ids=special_ids,
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            spec.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, model_options))
        )
        and not any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


def pretokenize(
    texts: Ragged, special_tokens: list[bytes]
) -> tuple[Ragged, np.ndarray]:
    """Split texts into words for BPE merging, returning the words and each text's offset into them.

    A word is a special token, a contraction, or a run of letters, digits, whitespace or other characters.
    When whitespace precedes another run, its last character is split off and, if it is a space, prefixed to that run.
    """
    characters, byte_offsets = code_points(texts)
    char_codes = characters.values
    special_spans = np.searchsorted(
        byte_offsets, _find_special_token_spans(texts, special_tokens)
    )
    is_boundary = np.zeros(len(char_codes) + 1, bool)
    is_boundary[characters.offsets] = is_boundary[special_spans] = True

    categories = map_code_points(char_codes, _classify_characters, np.uint8)
    is_last_space = (
        (categories[:-1] == _SPACE) & (categories[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start = is_boundary.copy()
    is_start[1:-1] |= (categories[1:] != categories[:-1]) & (
        char_codes[:-1] != ord(" ")
    )
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero((char_codes == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[char_codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    for start, stop in special_spans:
        is_start[start + 1 : stop] = False

    starts = byte_offsets[np.flatnonzero(is_start[:-1])]
    return Ragged(texts.values, np.append(starts, len(texts.values))), np.searchsorted(
        starts, texts.offsets
    )


def _find_special_token_spans(texts: Ragged, special_tokens: list[bytes]) -> np.ndarray:
    raw, spans = texts.values.tobytes(), []
    if any(token in raw for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for bounds in pairwise(texts.offsets)
            for match in pattern.finditer(raw, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_characters(characters: str) -> list[int]:
    """Classify characters with the ``tokenizers`` regex engine, since the set of letters varies by Unicode version."""
    categories = {}
    for category, negated_pattern in (
        (_LETTER, r"\P{L}"),
        (_NUMBER, r"\P{N}"),
        (_SPACE, r"\S"),
    ):
        categories |= dict.fromkeys(
            normalizers.Replace(Regex(negated_pattern), "").normalize_str(characters),
            category,
        )
    return [categories.get(character, _OTHER) for character in characters]
