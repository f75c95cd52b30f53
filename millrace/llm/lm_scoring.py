"""Document likelihood scoring with a language model trained on the corpus.

Texts are split on ASCII whitespace with A-Z lowercased, and each ends with an EOS token. A :class:`LogBilinear`
network predicts each token's *symbol*: the most frequent words have their own symbols, and the rest are grouped into
classes by their three-byte suffix. Within a class, probabilities follow add-one smoothed word counts, with one count
reserved for unseen words. The model therefore covers the full corpus vocabulary, which stays in a distributed table.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import (
    CHUNK_BYTES,
    collect_top_words,
    unpack_input_columns,
    to_utf8_bytes,
    with_computed_columns,
    count_words,
    pack_input_columns,
)
from millrace.llm.log_bilinear import EOS_ID, LogBilinear
from millrace.llm.ragged import Ragged
from millrace.llm.texts import lower_ascii, split_words
from millrace.operators.joins import salted_join
from millrace.sources.storage import materialize

_UNKNOWN_SUFFIX_ID = EOS_ID + 1
_FIRST_WORD_ID = EOS_ID + 2
_SUFFIX_BYTES = 3
# Text without whitespace yields arbitrarily long words. Words over this limit are never collected, even if frequent.
_MAX_COMMON_WORD_LENGTH = 64

# Cross-task sums use fixed-point arithmetic so that results do not depend on task completion order.
_FIXED_POINT_SCALE = float(1 << 32)


@dataclass(frozen=True)
class SymbolTable:
    """Maps words and suffixes to symbol IDs. ``masses`` holds each symbol's total add-one smoothed token count."""

    words: pa.Array
    endings: pa.Array
    masses: np.ndarray

    def symbols(self, words: pa.Array, text_offsets: np.ndarray) -> Ragged:
        suffix_indices = pc.index_in(
            pc.binary_slice(words, -_SUFFIX_BYTES), self.endings
        )
        vocab_indices = pc.coalesce(
            pc.index_in(words, self.words), pc.add(suffix_indices, len(self.words))
        )
        symbols = (
            pc.add(vocab_indices, _FIRST_WORD_ID)
            .fill_null(_UNKNOWN_SUFFIX_ID)
            .to_numpy()
            .astype(np.uint16)
        )
        return Ragged(
            np.insert(symbols, text_offsets[1:], EOS_ID),
            text_offsets + np.arange(len(text_offsets)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``common`` holds the word counts kept in task memory, and ``rare`` holds the rest."""

    alphabet: SymbolTable
    network: LogBilinear
    common: pa.Table
    rare: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    symbols: int = 2048,
    dimensions: int = 16,
    common_words: int = 1 << 18,
    phases: int = 3,
    shard_tokens: int = 2_000_000,
    learning_rate: float = 0.03,
) -> LanguageModel:
    """Count the words in ``docs`` and train the network for one epoch. Duplicate rows are included.

    Documents are hash-partitioned into ``phases``, each split into shards of about ``shard_tokens`` tokens. A phase's
    shards train in parallel from the same parameters, and their average initializes the next phase. The driver
    collects only the network (at most ``symbols`` symbols) and the counts of at most ``common_words`` short words.
    """
    counts_df = materialize(
        count_words(docs, text, lambda texts: split_words(lower_ascii(texts))[0])
    )
    num_words, vocab_size = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    num_docs = docs.count()
    common_counts = collect_top_words(counts_df.where(_is_short_word()), common_words)
    symbol_table = _build_symbol_table(
        counts_df,
        common_counts,
        (symbols - _FIRST_WORD_ID) // 2,
        num_docs,
        num_words + vocab_size,
    )

    def encode_batch(texts: Ragged) -> list[pa.Array]:
        return [symbol_table.symbols(*_split_words(texts)).to_bytes()]

    hashed_df = docs.select(
        F.xxhash64(doc_id, text).alias("draw"), F.col(text).alias("text")
    )
    num_shards = phases * max(
        1, math.ceil((num_words + num_docs) / (phases * shard_tokens))
    )
    sequences_df = materialize(
        with_computed_columns(
            hashed_df, to_utf8_bytes("text"), "symbols binary", encode_batch
        ).drop("text")
    )
    sequences_df = sequences_df.withColumn("shard", F.pmod("draw", F.lit(num_shards)))

    network = LogBilinear.untrained(
        symbol_table.masses / symbol_table.masses.sum(), dimensions
    )
    lr_schedule = np.linspace(learning_rate, 0, phases + 1)
    for phase in range(phases):
        network = _train_and_average_shards(
            network,
            sequences_df.where(F.col("shard") % phases == phase),
            *lr_schedule[phase : phase + 2],
        )
    corpus_stats = num_docs, num_words + num_docs, vocab_size + bool(num_docs)
    return LanguageModel(
        symbol_table,
        network,
        common_counts,
        _exclude_frequent_words(counts_df, common_counts),
        *corpus_stats,
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text. ``base_score`` is the add-one smoothed unigram baseline,
    so the difference measures the contribution of word order. ``n_known`` counts the tokens seen in training.

    A null or blank text is scored as a single EOS token. Identical texts get the same score, and duplicate rows are
    kept. A model trained on no documents gives 0 for ``n_known`` and ``base_score``. Only rare words are shuffled,
    not full texts.
    """
    symbol_table = model.alphabet
    network = model.network
    common_words = model.common["word"].combine_chunks()
    common_log_counts = np.append(np.log10(model.common["count"].to_numpy() + 1), 0)
    log_normalizers_bc = docs.sparkSession.sparkContext.broadcast(
        network.log_normalizers()
    )

    def score_batch(texts: Ragged) -> list:
        words, text_offsets = _split_words(texts)
        symbols = symbol_table.symbols(words, text_offsets)
        log_probs_per_count = (
            network.log_probabilities(symbols, log_normalizers_bc.value)
            - np.log(symbol_table.masses)[symbols.values]
        )
        common_indices = pc.index_in(words, common_words).fill_null(-1).to_numpy()
        rare_positions = Ragged(np.arange(len(words)), text_offsets).where(
            common_indices < 0
        )
        return [
            symbols.lengths,
            Ragged(log_probs_per_count, symbols.offsets).sums(np.float64)
            / math.log(10),
            Ragged(common_log_counts[common_indices], text_offsets).sums(np.float64),
            np.diff(text_offsets) - rare_positions.lengths,
            pa.ListArray.from_arrays(
                pa.array(rare_positions.offsets, pa.int32()),
                words.take(rare_positions.values),
            ),
        ]

    output_schema = "n_tokens long, per_count double, common_logs double, n_common long, rare array<binary>"
    # Replace the text with a constant placeholder, because a row with no columns cannot be stored.
    passthrough_cols = [
        F.lit(0).alias(name) if name == text else F.col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
    ]
    partial_scores_df = with_computed_columns(
        pack_input_columns(docs, passthrough_cols, text=F.col(text)),
        to_utf8_bytes("text"),
        output_schema,
        score_batch,
        4 * CHUNK_BYTES,
    )
    partial_scores_df = materialize(
        partial_scores_df.drop("text").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )

    rare_counts_df = salted_join(
        partial_scores_df.select("row_no", F.explode("rare").alias("word")),
        model.rare,
        ["word"],
    )
    rare_log_sum = (
        F.sum(F.rint(F.log10(F.col("count") + 1) * _FIXED_POINT_SCALE).cast("long"))
        / _FIXED_POINT_SCALE
    )
    rare_stats_df = rare_counts_df.groupBy("row_no").agg(
        F.count("*").alias("n_rare"), rare_log_sum.alias("rare_logs")
    )
    log_counts = (
        F.col("common_logs")
        + F.zeroifnull("rare_logs")
        + math.log10(model.documents + 1)
    )
    score_cols = {
        "n_known": F.col("n_common")
        + F.zeroifnull("n_rare")
        + int(model.documents > 0),
        "base_score": log_counts
        - F.col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1),
        "score": log_counts + F.col("per_count"),
    }
    return unpack_input_columns(
        partial_scores_df.join(rare_stats_df, "row_no", "left").withColumns(score_cols),
        "n_tokens",
        *score_cols,
    ).drop(text)


def _split_words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    words, text_offsets = split_words(lower_ascii(texts))
    return words.to_bytes(), text_offsets


def _is_short_word() -> Column:
    return F.length("word") <= _MAX_COMMON_WORD_LENGTH


def _exclude_frequent_words(counts_df: DataFrame, top_words: pa.Table) -> DataFrame:
    """Filter out ``top_words``, which must be the top short words as returned by :func:`collect_top_words`."""
    if not len(top_words):
        return counts_df
    cutoff_word = top_words["word"][-1].as_py()
    cutoff_count = top_words["count"][-1].as_py()
    is_after_cutoff = (F.col("count") < cutoff_count) | (
        (F.col("count") == cutoff_count) & (F.col("word") > F.lit(cutoff_word))
    )
    return counts_df.where(is_after_cutoff | ~_is_short_word())


def _build_symbol_table(
    counts_df: DataFrame,
    common_counts: pa.Table,
    top_k: int,
    num_docs: int,
    total_word_mass: int,
) -> SymbolTable:
    """Assign symbols to the ``top_k`` words and the ``top_k`` suffixes of the rest, breaking ties by byte order."""
    top_words = common_counts.slice(0, top_k)
    suffix = F.substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("word")
    suffix_counts_df = (
        _exclude_frequent_words(counts_df, top_words)
        .groupBy(suffix)
        .agg(F.sum(F.col("count") + 1).alias("count"))
    )
    top_suffixes = collect_top_words(materialize(suffix_counts_df), top_k)

    word_masses = top_words["count"].to_numpy() + 1
    suffix_masses = top_suffixes["count"].to_numpy()
    unknown_mass = total_word_mass - word_masses.sum() - suffix_masses.sum()
    masses = np.concatenate(
        [[num_docs + 1, unknown_mass + 1], word_masses, suffix_masses + 1]
    )
    return SymbolTable(
        top_words["word"].combine_chunks(),
        top_suffixes["word"].combine_chunks(),
        masses,
    )


def _train_and_average_shards(
    network: LogBilinear, sequences_df: DataFrame, start_lr: float, end_lr: float
) -> LogBilinear:
    """Train ``network`` on each shard and average the parameters. Averaging runs in Spark to scale to any shard count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols = Ragged.from_arrow(shard.sort_by("draw")["symbols"]).view(np.uint16)
        parameters = network.parameters_after(
            symbols, start_lr, end_lr, seed=shard["shard"][0].as_py()
        )
        return pa.table(
            [
                np.arange(len(parameters)),
                (parameters * _FIXED_POINT_SCALE).astype(np.int64),
            ],
            ["place", "value"],
        )

    shard_params_df = sequences_df.groupBy("shard").applyInArrow(
        train_shard, "place long, value long"
    )
    mean_params = (
        shard_params_df.groupBy("place")
        .agg(F.sum("value") / F.count("*") / _FIXED_POINT_SCALE)
        .toArrow()
        .sort_by("place")
    )
    return (
        replace(network, parameters=mean_params[1].to_numpy().astype(np.float32))
        if len(mean_params)
        else network
    )
