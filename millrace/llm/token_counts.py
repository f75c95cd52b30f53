"""Count BPE tokens without materializing them."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.byte_pairs import Vocabulary, pretokenize
from millrace.llm.frames import to_utf8_bytes, with_computed_columns
from millrace.llm.ragged import Ragged


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the length of each text in UTF-8 bytes and in tokens, without a shuffle.

    A word starts with one symbol per byte and each merge removes one, so only merges need to be counted. Special
    tokens in the text count as one token each, and none are inserted. Both counts are 0 for null or empty text.
    When pairs tie in rank, the leftmost is merged first. Duplicate rows are counted independently.
    """
    special_tokens = list(vocabulary.special_ids)
    cache = _WordCache(
        lambda word: (
            1
            if word in vocabulary.special_ids
            else len(word) - vocabulary.merge(word)[1]
        )
    )

    def count_batch(texts: Ragged) -> list[np.ndarray]:
        words, text_offsets = pretokenize(texts, special_tokens)
        encoded = words.to_bytes().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        tokens_per_word = np.fromiter(
            map(cache.__getitem__, distinct_words), np.int64, len(distinct_words)
        )
        return [
            texts.lengths,
            Ragged(tokens_per_word[encoded.indices.to_numpy()], text_offsets).sums(
                np.int64
            ),
        ]

    return with_computed_columns(
        docs, to_utf8_bytes(text_col), "n_bytes long, n_tokens long", count_batch
    )


class _WordCache(dict):
    """Memoize ``compute`` per word, clearing the cache when its estimated size exceeds ``budget`` bytes."""

    def __init__(self, compute: Callable[[bytes], int], budget: int = 48 << 20):
        super().__init__()
        self.compute = compute
        self.budget = budget
        self.spent = 0

    def __missing__(self, word: bytes) -> int:
        if self.spent > self.budget:
            self.clear()
            self.spent = 0
        self.spent += 100 + len(word)
        result = self[word] = self.compute(word)
        return result
