"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. Compute each text's shingle set digest and HyperMinHash LSH bands in one pass. Documents with identical sets are
   represented by a single document in later stages.
2. Within each LSH bucket, use corrected Jaccard estimates to merge candidate duplicates into *clusters*.
3. Split oversized buckets and clusters, such as pages sharing a template, by their rarest shingles.
4. Verify the remaining candidates against the full sets. The connected components are the duplicate groups.

Only connectivity matters, so tasks compare in memory and emit at most one edge per document. Buckets are not capped.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.llm import hyperminhash
from millrace.llm.frames import (
    unpack_input_columns,
    to_utf8_bytes,
    with_computed_columns,
    pack_input_columns,
)
from millrace.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    intersection_sizes,
    splitmix64_hash,
)
from millrace.llm.texts import lower_ascii, ngram_hashes, split_words, word_hashes
from millrace.llm.tiles import NO_CLIQUE, compare_in_tiles
from millrace.operators.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from millrace.operators.joins import lookup_join, salted_join
from millrace.operators.ordered import last_per_key
from millrace.sources.storage import frees_its_scratch, materialize

# A document with more shingles than this counts as several documents when sizing blocks.
_SHINGLES_PER_PLACE = 2048
_DRAWN_ANCHORS = 3


@frees_its_scratch
def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    block_docs: int = 256,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the component's minimum id) and a ``kept`` flag for each integer id.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold`` (inclusive).
    Text is split on ASCII whitespace with A-Z lowercased, and shingles are identified by a 64-bit hash. A text with
    too few words has one shingle; null or blank text has no shingles and no links. Rows with a null id are dropped,
    and duplicate ids resolve to the row with the most shingles. Each task compares about ``block_docs`` documents
    against as many others; this setting does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise SettingsError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")
    ).dropna(subset="id")
    sketches = materialize(_compute_sketches(texts, shingle_words, ratio))
    unique_docs = materialize(
        last_per_key(sketches.drop("bands"), ["id"], ["size", "digest"])
    )
    distinct_sets = materialize(
        unique_docs.where("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("id").alias("id"))
    )

    members = materialize(_find_candidate_buckets(sketches).join(distinct_sets, "id"))
    payloads = _build_candidate_payloads(
        texts, members.select("id", "digest").distinct(), shingle_words
    )
    payloads = materialize(
        payloads.dropDuplicates(["id"])
        if sketches.count() > unique_docs.count()
        else payloads
    )
    buckets, oversized_bucket_docs = _split_oversized_groups(
        members.drop("digest"), block_docs
    )

    candidate_edges = _links_within(
        buckets,
        payloads.drop("shingles"),
        _make_approximate_matcher(threshold),
        block_docs,
    )
    clusters = connected_components(candidate_edges)
    clustered = clusters.select(
        F.col("root").alias("group"), F.explode(F.array("id", "root")).alias("id")
    ).distinct()
    members = materialize(clustered.join(payloads.select("id", "size"), "id"))
    members, oversized_cluster_docs = _split_oversized_groups(members, block_docs)
    if oversized_dfs := [
        ids
        for ids in (oversized_bucket_docs, oversized_cluster_docs)
        if ids is not None
    ]:
        oversized_payloads = lookup_join(
            payloads,
            reduce(lambda acc, df: acc.union(df), oversized_dfs).distinct(),
            ["id"],
            "semi",
        )
        members = materialize(
            members.unionByName(_group_by_prefix_filter(oversized_payloads, ratio))
        )
    groups = connected_components(
        _links_within(
            members, payloads, _make_exact_matcher(threshold, ratio), block_docs
        )
    )

    roots = distinct_sets.join(groups, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("root")
    )
    component = F.coalesce("root", "id")
    return salted_join(unique_docs, roots, ["digest"], "left").select(
        F.col("id").alias(doc_id),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row of ``docs`` per group from :func:`near_duplicate_groups`. Duplicate ids keep the longest text."""
    groups = near_duplicate_groups(
        docs, threshold, shingle_words, doc_id, text
    ).withColumnRenamed(doc_id, "id")
    rows = pack_input_columns(
        docs,
        id=F.col(doc_id).cast("long"),
        length=F.octet_length(text),
        draw=F.xxhash64(text),
    )
    # Most documents are kept as is, so join only against the ids that are dropped or repeated.
    duplicates = materialize(
        rows.groupBy("id").count().join(groups, "id").where("NOT kept OR count > 1")
    )
    deduplicated = lookup_join(
        rows.dropna(subset="id"), duplicates.select("id"), ["id"], "anti"
    )
    repeated_ids = duplicates.where("kept").select("id")
    if not repeated_ids.isEmpty():
        longest_rows = last_per_key(
            lookup_join(rows, repeated_ids, ["id"], "semi"), ["id"], ["length", "draw"]
        )
        deduplicated = deduplicated.unionByName(longest_rows)
    return unpack_input_columns(deduplicated)


def shingle_sets(texts: Ragged, shingle_words: int) -> Ragged:
    words, text_offsets = split_words(lower_ascii(texts))
    shingles = Ragged(
        ngram_hashes(Ragged(word_hashes(words), text_offsets), shingle_words)[-1],
        text_offsets,
    )
    first_full_shingle = (
        text_offsets[:-1] + np.minimum(shingles.lengths, shingle_words) - 1
    )
    return shingles.where(
        np.arange(len(words)) >= np.repeat(first_full_shingle, shingles.lengths)
    ).as_sets()


def _compute_digests(sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each set."""
    sums = [
        Ragged(splitmix64_hash(sets.values + salt), sets.offsets).sums(np.uint64)
        for salt in (1, 2)
    ]
    return Ragged.from_matrix(np.stack(sums, axis=1)).to_bytes()


def _compute_sketches(
    texts: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    band_width = hyperminhash.choose_band_width(float(ratio))

    def sketch_chunk(chunk: Ragged) -> list:
        sets = shingle_sets(chunk, shingle_words)
        # If one extra shingle would put a set below the threshold, it can only match identical sets. Skip banding it.
        is_banded = (
            sets.lengths * ratio.denominator >= (sets.lengths + 1) * ratio.numerator
        )
        keys = hyperminhash.band_keys(
            hyperminhash.compute_registers(sets)[is_banded], band_width
        )
        bands = Ragged(
            keys.ravel().view(np.int64), lengths_to_offsets(is_banded * keys.shape[1])
        )
        return [sets.lengths, _compute_digests(sets), bands.to_lists()]

    return with_computed_columns(
        texts,
        to_utf8_bytes("text"),
        "size long, digest binary, bands array<long>",
        sketch_chunk,
    ).drop("text")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of buckets with multiple distinct sets. Buckets with the same sets merge into one ``group``."""
    postings = sketches.select(
        "id", F.xxhash64("digest").alias("set"), F.explode("bands").alias("bucket")
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("set").alias("least"), F.max("set").alias("most")
    )
    candidate_buckets = buckets.where("least != most").select(
        "bucket", F.xxhash64("least", "most").alias("group")
    )
    return (
        salted_join(postings.drop("set"), candidate_buckets, ["bucket"])
        .select("group", "id")
        .distinct()
    )


def _build_candidate_payloads(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the candidates' sketches and full shingle sets. These are never stored for other documents."""

    def compute_payloads(chunk: Ragged) -> list:
        sets = shingle_sets(chunk, shingle_words)
        sketches = Ragged.from_matrix(hyperminhash.compute_registers(sets)).to_bytes()
        return [
            _compute_digests(sets),
            sets.lengths,
            sketches,
            sets.view(np.int64).to_lists(),
        ]

    schema = "found binary, size long, sketch binary, shingles array<long>"
    payloads = with_computed_columns(
        lookup_join(texts, candidates, ["id"]),
        to_utf8_bytes("text"),
        schema,
        compute_payloads,
    )
    return payloads.where("found = digest").select("id", "size", "sketch", "shingles")


def _split_oversized_groups(
    members: DataFrame, block_docs: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return members of groups with at most ``block_docs`` rows, and the document ids in larger groups (or None)."""
    oversized = materialize(
        members.groupBy("group")
        .count()
        .where(F.col("count") > block_docs)
        .select("group")
    )
    if oversized.isEmpty():
        return members, None
    return lookup_join(members, oversized, ["group"], "anti"), lookup_join(
        members, oversized, ["group"], "semi"
    ).select("id")


def _group_by_prefix_filter(payloads: DataFrame, ratio: Fraction) -> DataFrame:
    """Group documents by prefix filtering (Xiao et al., 2008) so that every matching pair shares a group.

    Each set is sorted by ascending document frequency. Matching sets overlap in at least ``ratio`` of the larger set
    and ``2 * ratio / (1 + ratio)`` of the smaller, so their first common shingle is in a prefix of the larger and a
    *short* prefix of the smaller. Pages that differ by more than that have no template shingles in their short prefix.
    """
    shingles = payloads.select("id", "size", F.explode("shingles").alias("shingle"))
    doc_frequencies = materialize(
        shingles.groupBy("shingle").count().where("count > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ].alias("shared")
    sorted_sets = (
        lookup_join(shingles, doc_frequencies, ["shingle"])
        .groupBy("id", "size")
        .agg(rarest_first)
    )

    def count_shared_in_prefix(overlap: Fraction) -> Column:
        min_overlap = (
            F.call_function(
                "div", F.col("size") * overlap.numerator - 1, F.lit(overlap.denominator)
            )
            + 1
        )
        return F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")

    prefix = F.posexplode(F.slice("shared", 1, count_shared_in_prefix(ratio))).alias(
        "place", "shingle"
    )
    short_length = count_shared_in_prefix(2 * ratio / (1 + ratio)).alias("short")
    postings = materialize(
        sorted_sets.select("id", "size", "shared", short_length).select(
            "id", "size", "short", prefix
        )
    )
    # Merge shingles that occur in the same documents, such as those from one phrase, into one group.
    posting_lists = postings.groupBy("shingle").agg(
        F.xxhash64(F.min("id"), F.max("id")).alias("group"),
        (F.bool_or(F.col("place") < F.col("short")) & (F.count("*") > 1)).alias(
            "may_link"
        ),
    )
    return (
        lookup_join(postings, posting_lists.where("may_link"), ["shingle"])
        .select("group", "id", "size")
        .distinct()
    )


def _links_within(
    members: DataFrame,
    payloads: DataFrame,
    are_linked: Callable[[pa.Table, pa.Table], np.ndarray],
    block_docs: int,
) -> DataFrame:
    """Return edges spanning the connected components that ``are_linked`` defines within each group.

    Large groups are first compared block by block, with a few *anchors* replicated to every block: the group's
    shortest document and some sampled by hash. This connects a duplicate cluster of any size in linear time.
    Cross-block comparisons then cover only members that are not already connected through the same anchor.
    """

    def find_block_edges(block: pa.Table) -> pa.Table:
        # Sort anchors first so they become the roots. Sorting by id keeps edges deterministic across task retries.
        block, roots = block.sort_by(
            [("anchor_no", "ascending"), ("id", "ascending")]
        ), np.arange(len(block))
        nodes, node_roots = local_connected_components(
            *np.nonzero(are_linked(block, block))
        )
        roots[nodes] = node_roots
        block_edges = block.select(["group", "id", "load", "goes_on"]).append_column(
            "root", block["id"].take(roots)
        )
        return block_edges.append_column(
            "clique", block["anchor_no"].take(roots).fill_null(NO_CLIQUE)
        )

    def find_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, columns = np.nonzero(are_linked(left, right))
        return pa.table(
            list(
                local_connected_components(
                    left["id"].to_numpy()[rows], right["id"].to_numpy()[columns]
                )
            ),
            ["id", "root"],
        )

    slots = F.least(F.ceil(F.col("size") / _SHINGLES_PER_PLACE), F.lit(block_docs))
    weighted_members = members.withColumn("load", slots / block_docs)
    sort_keys = [
        F.col("size"),
        *[F.xxhash64(F.lit(seed), "id") for seed in range(_DRAWN_ANCHORS)],
    ]
    anchors = F.array(
        *[F.min(F.struct(sort_key, "id"))["id"] for sort_key in sort_keys]
    ).alias("anchors")
    large_groups = materialize(
        weighted_members.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("parts"), anchors)
        .where("parts > 1")
    )

    anchor_no = F.nullifzero(F.array_position("anchors", F.col("id")))
    hash_partition = F.array(F.pmod(F.xxhash64("id"), "parts"))
    partitions = F.when(anchor_no.isNull(), hash_partition).otherwise(
        F.sequence(F.lit(0), F.col("parts") - 1)
    )
    assignments = lookup_join(
        weighted_members.drop("size"), large_groups, ["group"], "left"
    ).withColumn("part", F.explode(partitions))
    assignments = assignments.withColumns(
        {
            "anchor_no": anchor_no,
            "goes_on": F.col("parts").isNotNull() & anchor_no.isNull(),
        }
    )
    blocks = lookup_join(
        payloads, assignments.drop("anchors", "parts"), ["id"]
    ).groupBy("group", "part")
    edges = blocks.applyInArrow(
        find_block_edges,
        f"{EDGE_SCHEMA}, group long, load double, goes_on boolean, clique long",
    )
    if large_groups.isEmpty():
        return edges.where("id != root")

    edges = materialize(edges)
    pending_members = edges.where("goes_on").select("group", "id", "load", "clique")
    pending_payloads = lookup_join(
        payloads, pending_members.select("id").distinct(), ["id"], "semi"
    )
    cross_block_edges = compare_in_tiles(
        pending_members, pending_payloads, find_tile_edges, EDGE_SCHEMA
    )
    return edges.where("id != root").select("id", "root").union(cross_block_edges)


def _make_approximate_matcher(
    threshold: float,
) -> Callable[[pa.Table, pa.Table], np.ndarray]:
    def get_sketches(block: pa.Table) -> np.ndarray:
        return (
            Ragged.from_arrow(block["sketch"])
            .values.view(np.uint16)
            .reshape(len(block), hyperminhash.NUM_BUCKETS)
        )

    def are_linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        sizes = left["size"].to_numpy(), right["size"].to_numpy()
        estimates = hyperminhash.estimate_jaccard(
            get_sketches(left), get_sketches(right), *sizes
        )
        return estimates >= hyperminhash.estimate_lower_bound(threshold)

    return are_linked


def _make_exact_matcher(
    threshold: float, ratio: Fraction
) -> Callable[[pa.Table, pa.Table], np.ndarray]:
    """Build an exact Jaccard matcher that compares full sets only in blocks with at least one approximate match."""
    approximate_matcher = _make_approximate_matcher(threshold)

    def are_linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        is_candidate = approximate_matcher(left, right)
        if not (np.triu(is_candidate, 1) if right is left else is_candidate).any():
            return is_candidate
        left_sets = Ragged.from_arrow(left["shingles"])
        right_sets = (
            left_sets if right is left else Ragged.from_arrow(right["shingles"])
        )
        overlap_sizes = intersection_sizes(left_sets, right_sets)
        union_sizes = left_sets.lengths[:, None] + right_sets.lengths - overlap_sizes
        return overlap_sizes * ratio.denominator >= union_sizes * ratio.numerator

    return are_linked
