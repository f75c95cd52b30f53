"""Weighted mixing of data sources with exact word budgets.

Each document's sampling key is a hash of its ID. A source's budget consists of full epochs plus a remainder, which
is sampled in key order. Keys are uniform, so equal-width key ranges split a source of any size into balanced slices.
Prefix sums over the slices, and then within the slice that exhausts the remainder, locate the *cutoff* key. Texts
are never shuffled: a document's allocation is determined by comparing its key with its source's cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.functions.common import floor_div
from millrace.llm.frames import unpack_input_columns, pack_input_columns
from millrace.llm.texts import WORD_PATTERN
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import with_row_number, with_running_aggregates, total
from millrace.sources.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_KEY_BITS = 62


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: the documents, their word counts, and each source's target, full epochs and cutoff."""

    keyed_docs: DataFrame
    text: str
    sizes: DataFrame
    cuts: DataFrame

    def shares(self) -> DataFrame:
        """Return each document's ID, ``size``, ``source_size``, ``target`` and words ``taken`` across all epochs."""
        size, key = F.col("size"), F.col("key")
        partial_epoch_words = F.when(key < F.col("cut_key"), size).when(
            key == F.col("cut_key"), F.least(size, "cut_words")
        )
        sampled_words = F.col("epochs") * size + partial_epoch_words.otherwise(0)
        allocations_df = lookup_join(self.sizes, self.cuts, ["source_key"]).withColumn(
            "taken", sampled_words
        )
        return unpack_input_columns(
            allocations_df, "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per sampled document and ``epoch``. ``is_cut`` flags truncated text."""
        is_at_cutoff = (F.col("key") == F.col("cut_key")) & (F.col("cut_words") > 0)
        num_copies = F.col("epochs") + F.when(
            (F.col("key") < F.col("cut_key")) | is_at_cutoff, 1
        ).otherwise(0)
        exploded_df = (
            lookup_join(self.keyed_docs, self.cuts, ["source_key"])
            .withColumn(
                "epoch",
                F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))),
            )
            .withColumn(
                "is_cut",
                F.coalesce(
                    is_at_cutoff & (F.col("epoch") == F.col("epochs")), F.lit(False)
                ),
            )
        )
        truncated_text = F.regexp_substr(
            "text", F.format_string(r"\A(?:\s*+\S++){%d}+", "cut_words")
        )
        text = F.coalesce(F.when(F.col("is_cut"), truncated_text), "text")
        return unpack_input_columns(exploded_df, "epoch", "is_cut", **{self.text: text})


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    docs_per_slice: int = 1000,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated across sources by ``weights``.

    ``weights`` is either a mapping from source to weight (0 for missing sources) or a sequence assigned round-robin
    to the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed to the other sources by weight. Each source contributes its target, rounded to
    whole words, so at most one of its documents is truncated.

    Null is treated as a regular source. Null and blank texts have size 0. Rows with duplicate IDs, including null,
    all count and share a key: they are sampled together and split the words remaining at the cutoff, rounded down.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise SettingsError(
            "a mix needs weights, and neither they nor its size may be negative"
        )
    key_cols = {
        # Non-null join key that preserves the source sort order, with nulls last.
        "source_key": F.coalesce(
            F.concat(F.lit("+"), F.col(source).cast("string")), F.lit("null")
        ),
        "key": F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - _KEY_BITS),
    }
    word_count = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes_df = materialize(
        pack_input_columns(docs, [doc_id], size=word_count, **key_cols)
    )
    num_slices = F.ceil(F.count("*") / docs_per_slice).alias("slices")
    sources_df = materialize(
        sizes_df.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), num_slices
        )
    )

    budget = F.floor(F.col("target") + 0.5)
    source_size = F.greatest("source_size", F.lit(1))
    budgets_df = _with_targets(
        _with_weights(sources_df, weights), total_share, max_epochs
    ).withColumns(
        {
            "epochs": F.call_function("div", budget, source_size),
            "rest": budget % source_size,
        }
    )
    cutoffs_df = materialize(_with_cutoffs(materialize(budgets_df), sizes_df))
    return MixPlan(
        pack_input_columns(docs, text=F.col(text), **key_cols),
        text,
        sizes_df,
        cutoffs_df,
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    corpus_df = sources_df.withColumn("corpus", F.lit(0))
    if isinstance(weights, Mapping):
        source_keys = F.lit(
            ["null" if name is None else f"+{name}" for name in weights]
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return corpus_df.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    ranked_df = with_row_number(corpus_df, ["corpus"], ["source_key"], "rank")
    return ranked_df.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def _with_targets(
    sources_df: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute source targets by water-filling: ``min(capacity, weight * level)`` for a shared level.

    Sources saturate in order of capacity divided by weight. Assuming all preceding sources are saturated gives each
    source a lower bound on the level. The bound is tight for one source, so the level is the maximum of the bounds.
    """
    total_words, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    active_sources_df = sources_df.where(weight > 0).withColumn(
        "full_at", F.try_divide(capacity, weight)
    )
    prefix_sums_df = with_running_aggregates(
        active_sources_df,
        ["corpus"],
        ["full_at", "source_key"],
        given=total(capacity),
        served=total(weight),
    )
    remaining_words = total_share * (total_words or 0) - F.zeroifnull("given")
    level = prefix_sums_df.agg(
        F.max(
            F.try_divide(remaining_words, (total_weight or 0) - F.zeroifnull("served"))
        )
    ).first()[0]
    return sources_df.select(
        "source_key",
        "source_size",
        "slices",
        F.least(capacity, weight * (level or 0)).alias("target"),
    )


def _with_cutoffs(budgets_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add each source's cutoff key and the words to keep per row at that key. Both are null if there is no remainder."""
    remainders_df = budgets_df.where(F.col("rest") > 0).select(
        "source_key", "slices", "rest"
    )
    slice_id = F.floor(
        floor_div(F.col("key"), 1 << 10)
        / float(1 << (_KEY_BITS - 10))
        * F.col("slices")
    )
    sliced_df = lookup_join(
        sizes_df.select("source_key", "key", "size"), remainders_df, ["source_key"]
    ).withColumn("slice", slice_id)

    def find_cutoff_rows(df: DataFrame) -> DataFrame:
        remaining_df = df.withColumn("rest", F.col("rest") - F.zeroifnull("before"))
        return remaining_df.where(
            (F.col("rest") > 0) & (F.col("rest") <= F.col("size"))
        )

    slice_sizes_df = materialize(
        sliced_df.groupBy("source_key", "slice", "rest").agg(
            F.sum("size").alias("size")
        )
    )
    cutoff_slices_df = find_cutoff_rows(
        with_running_aggregates(
            slice_sizes_df, ["source_key"], ["slice"], before=total("size")
        )
    )
    candidates_df = lookup_join(
        sliced_df.drop("rest"),
        cutoff_slices_df.select("source_key", "slice", "rest"),
        ["source_key", "slice"],
    )
    key_sizes_df = candidates_df.groupBy("source_key", "key", "rest").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    preceding_window = (
        Window.partitionBy("source_key")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff_keys_df = find_cutoff_rows(
        key_sizes_df.withColumn("before", F.sum("size").over(preceding_window))
    )
    cutoff_words = F.call_function("div", F.col("rest"), F.col("rows")).alias(
        "cut_words"
    )
    return budgets_df.join(
        cutoff_keys_df.select(
            "source_key", F.col("key").alias("cut_key"), cutoff_words
        ),
        "source_key",
        "left",
    )
