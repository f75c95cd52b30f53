"""Measure term distribution divergence between sources, and between each source and its language as a whole.

A *group* is a (language, source) pair. Its smoothed probability for a term is p, scaled by 1e9, and two probabilities
are compared using triangular discrimination, f = (p - q)^2 / (p + q). Most terms are absent from most groups, and an
absent term gets the group's *baseline* probability. The sum of f over a language's vocabulary therefore decomposes into
three components, of which only the last needs the terms of both groups:

1. The vocabulary size times f of the two baselines.
2. For each of the two groups, a correction for its own terms, assuming they are absent from the other group. This
   depends only on the histogram of its probabilities.
3. A correction for the terms shared by both groups. This is a sparse matrix product, computed with Gustavson's
   algorithm (1978): each group scatters its terms through the inverted index into a dense accumulator with one cell
   per peer.

The index is sharded by term. Tasks emit only the accumulated cells of each row, never individual pairs of postings.
"""

import math
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.limits import get_shuffle_partitions
from millrace.llm.frames import iter_chunks, limit_arrow_batch_size, to_utf8_bytes
from millrace.llm.ragged import Ragged, lengths_to_offsets, ranges
from millrace.llm.texts import lower_ascii, find_byte_runs
from millrace.operators.joins import lookup_join
from millrace.sources.storage import frees_its_scratch, materialize

PAIR, TERM = "pair", "term"

_PROBABILITY_SCALE = 10**9
_GROUP_COLUMNS = ("lang", "source")
_PAIR_VALUES_SCHEMA = "lang string, source string, item string, value long"
_HELD_BYTES = 48 << 20
_CELLS_PER_SCATTER = 1 << 20
_CELLS_PER_BATCH = 1 << 16

_Part = TypeVar("_Part")


@frees_its_scratch
def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    shard_postings: int = 1_000_000,
) -> DataFrame:
    """Return ``part``, ``item``, ``value`` and ``rank`` rows per ``lang`` and ``source``, in exact integer arithmetic.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V
    terms that occur in at least ``min_documents`` of its documents. A group with N occurrences of vocabulary terms
    assigns each term the scaled probability ``1 + floor(1e9 * (count + smoothing) / (N + smoothing * V))``. The same
    formula applies to the language as a whole.

    The "pair" rows list every other source in the language, with f summed over the vocabulary. The "term" rows list the
    ``top_terms`` terms with the highest f among those that occur in the group and are more probable there than in the
    language overall. Ranks start at 1 in descending order of value, with ties broken by the item's byte order.

    A null text, language or source is treated as an empty string, and rows are not deduplicated. A group without terms
    still gets pair rows, whose values are 0 if the vocabulary is empty. Each task holds about ``shard_postings``
    postings of the index.
    """
    if min(min_documents, smoothing, shard_postings) < 1:
        raise SettingsError(
            "min_documents, smoothing and shard_postings must be at least 1"
        )
    group_cols = [to_utf8_bytes(name).cast("string") for name in (lang, source)]
    texts = docs.select(*group_cols, to_utf8_bytes(text)).toDF(*_GROUP_COLUMNS, "text")
    counts = materialize(_count_frequent_terms(texts, min_documents))
    group_stats = materialize(
        _compute_group_stats(texts.select(*_GROUP_COLUMNS), counts, smoothing)
    )

    postings = lookup_join(counts, group_stats, _GROUP_COLUMNS).withColumn(
        "share", _smoothed_probability(F.col("count"), "mass", smoothing)
    )
    default_parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(default_parallelism, math.ceil(counts.count() / shard_postings))
    ranked_pairs = _rank_values(
        _compute_pair_contributions(postings, group_stats, num_shards), PAIR
    )

    lang_probability = _smoothed_probability(
        F.col("lang_count"), "lang_mass", smoothing
    )
    overrepresented = postings.withColumn("in_lang", lang_probability).where(
        F.col("share") > F.col("in_lang")
    )
    term_scores = overrepresented.withColumns(
        {
            "item": F.col("term"),
            "value": _triangular_discrimination(F.col("share"), F.col("in_lang")),
        }
    )
    return ranked_pairs.unionByName(
        _rank_values(term_scores, TERM).where(F.col("rank") <= top_terms)
    )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary term per group (``count``) and per language (``lang_count``).

    ``is_first`` flags exactly one row per language and term.

    Requires a single shuffle, by language and term. Map-side aggregation emits a term once per few dozen megabytes of
    postings, regardless of the term's frequency or the number of rows in a source.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_term_counts = (
            table for batch in batches for table in _count_terms_per_document(batch)
        )
        for tables in _batch_by_size(
            doc_term_counts, lambda table: table.nbytes, _HELD_BYTES
        ):
            yield from _aggregate_by_term(pa.concat_tables(tables)).to_batches(
                max_chunksize=1 << 16
            )

    schema = "lang string, term string, documents long, count long, sources array<string>, counts array<long>"
    term_window = Window.partitionBy("lang", "term")
    aggregations = {
        "documents": F.sum("documents"),
        "lang_count": F.sum("count"),
        "first": F.min(F.array_min("sources")),
    }
    return (
        limit_arrow_batch_size(texts)
        .mapInArrow(count_partition_terms, schema)
        .withColumns(
            {name: agg.over(term_window) for name, agg in aggregations.items()}
        )
        .where(F.col("documents") >= min_documents)
        .select(
            "lang",
            "term",
            "lang_count",
            "first",
            F.inline(F.arrays_zip("sources", "counts")),
        )
        .groupBy(
            "lang", "term", "lang_count", "first", F.col("sources").alias("source")
        )
        .agg(F.sum("counts").alias("count"))
        .select(
            *_GROUP_COLUMNS,
            "term",
            "count",
            "lang_count",
            (F.col("source") == F.col("first")).alias("is_first"),
        )
    )


def _count_terms_per_document(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    row_offset = 0
    for texts in map(lower_ascii, iter_chunks(batch["text"])):
        terms, doc_offsets = find_byte_runs(
            texts, ((texts.values - ord("a")) < 26) | (texts.values > 0x7F)
        )
        encoded = terms.to_bytes().view(pa.string()).dictionary_encode()
        distinct_term_ids, counts = Ragged(
            encoded.indices.to_numpy(), doc_offsets
        ).tallies()
        group_keys = batch.select(_GROUP_COLUMNS).take(
            row_offset + distinct_term_ids.owners()
        )
        yield pa.table(
            [
                *group_keys.columns,
                encoded.dictionary.take(distinct_term_ids.values),
                counts,
            ],
            [*_GROUP_COLUMNS, "term", "count"],
        )
        row_offset += len(texts)


def _aggregate_by_term(doc_term_counts: pa.Table) -> pa.Table:
    by_source = doc_term_counts.group_by([*_GROUP_COLUMNS, "term"], use_threads=False)
    source_term_counts = by_source.aggregate([([], "count_all"), ("count", "sum")])
    aggregations = [
        ("count_all", "sum"),
        ("count_sum", "sum"),
        ("source", "list"),
        ("count_sum", "list"),
    ]
    term_counts = source_term_counts.group_by(
        ["lang", "term"], use_threads=False
    ).aggregate(aggregations)
    return term_counts.rename_columns(
        ["lang", "term", "documents", "count", "sources", "counts"]
    )


def _compute_group_stats(
    group_keys: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Compute each group's ``baseline``, ``vocabulary`` size, and the denominators ``mass`` and ``lang_mass``."""
    combined = counts.unionByName(group_keys, allowMissingColumns=True)
    group_totals = combined.groupBy(*_GROUP_COLUMNS).agg(
        F.zeroifnull(F.sum("count")).alias("own"),
        F.count_if("is_first").alias("firsts"),
    )
    lang_window = Window.partitionBy("lang")
    smoothing_mass = smoothing * F.col("vocabulary")
    return (
        group_totals.withColumns(
            {
                "vocabulary": F.sum("firsts").over(lang_window),
                "all": F.sum("own").over(lang_window),
            }
        )
        .select(
            *_GROUP_COLUMNS,
            "vocabulary",
            (F.col("own") + smoothing_mass).alias("mass"),
            (F.col("all") + smoothing_mass).alias("lang_mass"),
        )
        .withColumn("baseline", _smoothed_probability(F.lit(0), "mass", smoothing))
    )


def _compute_pair_contributions(
    postings: DataFrame, group_stats: DataFrame, num_shards: int
) -> DataFrame:
    """Sum the divergence contributions per source pair, adding each one to both (a, b) and (b, a)."""
    index = postings.select(
        *_GROUP_COLUMNS,
        "term",
        "share",
        "baseline",
        F.pmod(F.xxhash64("term"), num_shards).alias("shard"),
    )
    shared_corrections = index.groupBy("lang", "shard").applyInArrow(
        _accumulate_shard_contributions, _PAIR_VALUES_SCHEMA
    )
    reversed_pair = F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")
    )
    symmetric_pairs = F.array(F.struct("source", "item"), reversed_pair)
    contributions = shared_corrections.unionByName(
        _compute_baseline_contributions(postings, group_stats)
    ).select("lang", F.inline(symmetric_pairs), "value")
    return contributions.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_baseline_contributions(
    postings: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Compute components 1 and 2 (see the module docstring) for each group and peer.

    The histograms stay small because N occurrences produce fewer than sqrt(2 N) distinct counts.
    """
    histogram_bins = postings.groupBy(*_GROUP_COLUMNS, "share").count()
    histograms = histogram_bins.groupBy(*_GROUP_COLUMNS).agg(
        F.collect_list(F.struct("share", "count")).alias("histogram")
    )
    peers = group_stats.select(
        "lang", F.col("source").alias("item"), F.col("baseline").alias("peer_baseline")
    )
    group_histograms = group_stats.join(
        histograms, list(_GROUP_COLUMNS), "left"
    ).repartition(get_shuffle_partitions(group_stats.sparkSession), *_GROUP_COLUMNS)

    peer_baseline = F.col("peer_baseline")
    baseline_divergence = F.col("both_absent")

    def add_bin_correction(acc: Column, histogram_bin: Column) -> Column:
        return acc + histogram_bin["count"] * (
            _triangular_discrimination(histogram_bin["share"], peer_baseline)
            - baseline_divergence
        )

    baseline_total = F.when(
        F.col("source") < F.col("item"), F.col("vocabulary") * baseline_divergence
    ).otherwise(0)
    return (
        lookup_join(group_histograms, peers, ["lang"])
        .where(F.col("source") != F.col("item"))
        .withColumn(
            "both_absent", _triangular_discrimination(F.col("baseline"), peer_baseline)
        )
        .withColumn(
            "value",
            F.coalesce(
                F.aggregate("histogram", baseline_total, add_bin_correction),
                baseline_total,
            ),
        )
        .select(*_GROUP_COLUMNS, "item", "value")
    )


def _accumulate_shard_contributions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the shared-term correction (component 3) for one shard.

    Completed rows are streamed out, so no task holds the full source-by-source matrix in memory.
    """
    shard = pa.Table.from_batches(batches)
    sources, terms = (
        shard[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    term_major_order = np.lexsort(
        (sources.indices.to_numpy(), terms.indices.to_numpy())
    )
    columns = (sources.indices, terms.indices, shard["share"], shard["baseline"])
    rows = _iter_product_rows(
        *(column.to_numpy()[term_major_order] for column in columns)
    )
    for row_batch in _batch_by_size(rows, lambda row: row.shape[1], _CELLS_PER_BATCH):
        group_ids, peer_ids, values = np.hstack(row_batch)
        key_columns = [
            pa.repeat(shard["lang"][0], len(values)),
            *map(sources.dictionary.take, (group_ids, peer_ids)),
        ]
        yield pa.record_batch(
            [*key_columns, values], [*_GROUP_COLUMNS, "item", "value"]
        )


def _iter_product_rows(
    group_ids: np.ndarray,
    term_ids: np.ndarray,
    probabilities: np.ndarray,
    baselines: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each group's nonzero cells of the sparse product as stacked group IDs, peer IDs and values.

    Postings must be in term-major order. The product is symmetric, so for each term a group visits only the postings
    after its own.
    """
    successor_counts = (
        np.searchsorted(term_ids, term_ids, "right") - np.arange(len(term_ids)) - 1
    )
    postings_by_group = Ragged(
        np.argsort(group_ids, kind="stable"), lengths_to_offsets(np.bincount(group_ids))
    )

    accumulator = np.zeros(len(postings_by_group), np.int64)
    for group_id in range(len(postings_by_group)):
        postings = postings_by_group.slice(group_id, group_id + 1).values
        cumulative_pairs = np.cumsum(successor_counts[postings])
        for chunk in np.split(
            postings,
            np.flatnonzero(np.diff(cumulative_pairs // _CELLS_PER_SCATTER)) + 1,
        ):
            left_idx = np.repeat(chunk, successor_counts[chunk])
            right_idx = ranges(chunk + 1, successor_counts[chunk])
            correction = _shared_term_correction(
                probabilities[left_idx],
                baselines[chunk[0]],
                probabilities[right_idx],
                baselines[right_idx],
            )
            np.add.at(accumulator, group_ids[right_idx], correction)
        peer_ids = np.flatnonzero(accumulator)
        yield np.stack(
            [np.full(len(peer_ids), group_id), peer_ids, accumulator[peer_ids]]
        )
        accumulator[peer_ids] = 0


def _batch_by_size(
    items: Iterator[_Part], size_fn: Callable[[_Part], int], size: int
) -> Iterator[list[_Part]]:
    """Group consecutive items into batches, flushing each batch as soon as its total size reaches ``size``."""
    for first in items:
        batch, batch_size = [first], size_fn(first)
        while batch_size < size and (item := next(items, None)) is not None:
            batch.append(item)
            batch_size += size_fn(item)
        yield batch


def _shared_term_correction(
    p: np.ndarray, p_baseline: int, q: np.ndarray, q_baselines: np.ndarray
) -> np.ndarray:
    """Return f(p, q) minus the amount that components 1 and 2 already contribute for the term."""

    def divergence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // (a + b)

    return (
        divergence(p, q)
        - divergence(p, q_baselines)
        - divergence(p_baseline, q)
        + divergence(p_baseline, q_baselines)
    )


def _smoothed_probability(count: Column, mass_col: str, smoothing: int) -> Column:
    """Return the additively smoothed probability as a scaled integer.

    Uses decimal arithmetic because scaling a count of ten billion would overflow 64 bits. The mass is 0 only when the
    vocabulary is empty.
    """
    scaled = (count + smoothing).cast("decimal(20, 0)") * _PROBABILITY_SCALE
    return 1 + F.call_function("div", scaled, F.greatest(mass_col, F.lit(smoothing)))


def _triangular_discrimination(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _rank_values(values: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return values.select(
        *_GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
