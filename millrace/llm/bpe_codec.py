"""Encode text as BPE token IDs and decode token IDs back to text.

Frequent corpus words and their token IDs are compiled into a :class:`Transducer`, which executors memory-map.
Other words fall back to exact BPE merging, so the choice of precompiled words affects only speed, never the IDs.
"""

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from millrace.llm.byte_pairs import BatchMerger, Vocabulary, pretokenize
from millrace.llm.frames import (
    CHUNK_BYTES,
    collect_top_words,
    to_utf8_bytes,
    with_computed_columns,
    count_words,
)
from millrace.llm.ragged import Ragged
from millrace.llm.transducer import Transducer
from millrace.sources.storage import materialize, create_work_folder

_MAX_LEXICON_WORD_LENGTH = 64
_TOKEN_ID_DTYPE = "<u4"
_DECODED_SCHEMA = "decoded string"


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary and the ``SparkFiles`` name of the transducer file distributed to executors."""

    vocabulary: Vocabulary
    file_name: str


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", max_words: int = 65_536
) -> Lexicon:
    """Compile up to ``max_words`` of the corpus's most frequent words into a transducer file in the shared folder."""
    special_tokens = list(vocabulary.special_ids)
    word_counts = count_words(
        docs, text, lambda texts: pretokenize(texts, special_tokens)[0]
    )
    candidates = word_counts.where(
        (F.col("count") > 1) & (F.length("word") <= _MAX_LEXICON_WORD_LENGTH)
    )
    words = collect_top_words(materialize(candidates), max_words)["word"]
    ids = BatchMerger(vocabulary).ids(Ragged.from_arrow(words)).to_lists().to_pylist()
    entries = dict(zip(words.to_pylist(), map(tuple, ids), strict=True))
    transducer = Transducer.compile(
        entries
        | {token: (token_id,) for token, token_id in vocabulary.special_ids.items()}
    )

    folder = create_work_folder(docs.sparkSession, "lexicon")
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    folder.write_bytes(file_name, transducer.to_bytes())
    docs.sparkSession.sparkContext.addFile((folder / file_name).uri())
    return Lexicon(vocabulary, file_name)


def encode(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` and ``n_tokens`` columns without a shuffle.

    ``token_ids`` is an array, or a binary value of little-endian uint32s if ``packed`` is set. Special tokens in
    the text map to their own IDs, but none are inserted. Null or empty text produces no IDs. Ties in merge rank
    go to the leftmost pair. Duplicate rows are each encoded.

    ``round_trip`` also adds the output of :func:`decode`, avoiding the memory cost of a second Python worker per task.
    """
    vocabulary = lexicon.vocabulary
    special_tokens = list(vocabulary.special_ids)
    merger = BatchMerger(vocabulary)

    def encode_chunk(texts: Ragged) -> list:
        words, doc_offsets = pretokenize(texts, special_tokens)
        dict_encoded = words.to_bytes().dictionary_encode()
        transducer = Transducer.memory_mapped(SparkFiles.get(lexicon.file_name))
        distinct_words = Ragged.from_arrow(dict_encoded.dictionary)
        is_known, known_ids = transducer.translate(distinct_words)
        fallback_ids = merger.ids(distinct_words.take(np.flatnonzero(~is_known)))

        row_indices = np.where(
            is_known, np.arange(len(is_known)), len(is_known) + np.cumsum(~is_known) - 1
        )
        ids_per_word = known_ids.followed_by(fallback_ids).take(
            row_indices[dict_encoded.indices.to_numpy()]
        )
        ids = Ragged(
            ids_per_word.values.astype(_TOKEN_ID_DTYPE),
            ids_per_word.offsets[doc_offsets],
        )
        results = [ids.to_bytes() if packed else ids.to_lists(), ids.lengths]
        return (
            [*results, _decode_token_ids(ids, vocabulary.spellings)]
            if round_trip
            else results
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_columns(
        docs,
        to_utf8_bytes(text),
        f"{schema}, {_DECODED_SCHEMA}" if round_trip else schema,
        encode_chunk,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column from the array or packed token IDs produced by :func:`encode`.

    Special tokens are kept in the output. Null input decodes to an empty string, null and unknown IDs are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = vocabulary.spellings
    is_packed = isinstance(df.schema[token_ids].dataType, BinaryType)

    def decode_chunk(chunk: Ragged) -> list:
        return [
            _decode_token_ids(
                chunk.view(_TOKEN_ID_DTYPE) if is_packed else chunk, token_bytes
            )
        ]

    if is_packed:
        return with_computed_columns(
            df, F.coalesce(token_ids, F.lit(b"")), _DECODED_SCHEMA, decode_chunk
        )
    return with_computed_columns(
        df,
        F.coalesce(F.array_compact(token_ids), F.array()),
        _DECODED_SCHEMA,
        decode_chunk,
        CHUNK_BYTES // 4,
    )


def _decode_token_ids(ids: Ragged, token_bytes: Ragged) -> list[str]:
    valid_ids = ids.where((ids.values >= 0) & (ids.values < len(token_bytes)))
    tokens = token_bytes.take(valid_ids.values)
    texts = Ragged(tokens.values, tokens.offsets[valid_ids.offsets]).to_bytes()
    return [raw.decode(errors="replace") for raw in texts.to_pylist()]
