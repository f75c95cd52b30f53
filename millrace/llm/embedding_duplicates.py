"""Near-duplicate detection for embeddings using a pivot-permutation index (Amato and Savino, 2008).

A vector's *permutation* lists its nearest pivots in order, and the vector is added to the inverted lists of the
first few. Two vectors in a list are a candidate pair if their permutations share enough pivots. The lists store only
permutations; vectors are fetched for the postings that have a candidate, and verified by exact cosine similarity.

Identical vectors are indexed once. Vectors within half the threshold angle of the same pivot form a clique, so the
links in a large clique are counted without pairwise comparison.

The required number of lists and shared pivots depends on the data, and is calibrated before the search.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from millrace.errors import SettingsError
from millrace.llm.frames import bounded_sample, with_computed_columns
from millrace.llm.pivots import (
    LinkedPairs,
    Pivots,
    SearchWidth,
    chunk_size_for,
    rescale_vectors,
    unit_vectors,
)
from millrace.llm.ragged import Ragged, intersection_sizes
from millrace.llm.tiles import NO_CLIQUE, compare_in_tiles
from millrace.operators.components import (
    connected_components,
    local_connected_components,
)
from millrace.operators.joins import lookup_join, salted_join
from millrace.sources.storage import frees_its_scratch, materialize

_MAX_PIVOT_COORDINATES = 1 << 15
# Floating-point tolerance for cases where a link is inferred from a cosine rather than computed directly.
_EPSILON = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. The search starts at ``lists``, ``nearest`` and ``min_shared`` and widens to reach ``recall``.

    Recall is measured on two samples: links found by a full scan for ``max_probes`` probe vectors, and synthetic
    links to those probes exactly at the threshold. If 64 lists are not enough, all pairs are compared in tiles.
    A ``recall`` of 1 forces that exact search, and 0 disables widening.

    The pivots are a sample of size ``pivots_per_root`` times the square root of the distinct vector count, capped
    at ``max_pivots``. Only the pivots and the sampled vectors are collected or broadcast.
    """

    recall: float = 0.96
    nearest: int = 32
    lists: int = 10
    min_shared: float = 0.2
    max_probes: int = 1024
    pivots_per_root: int = 16
    max_pivots: int = 32_768
    block_vectors: int = 512


@dataclass(frozen=True)
class Recall:
    """Link counts for a set of vectors, from the index (``found``) and from an exact search (``exact``)."""

    found: int
    exact: int

    @property
    def share(self) -> float:
        """The fraction of links found, or 1 if there are none to find."""
        return self.found / self.exact if self.exact else 1.0


@frees_its_scratch
def embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    settings: IndexSettings | None = None,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest connected id) and a ``kept`` flag for each integer id.

    Candidates are linked if their double-precision cosine similarity is at least ``threshold``; identical vectors
    are always linked. Null, empty and zero vectors have no links, nor do those with null or non-finite elements.
    Vectors of different lengths are never linked. Rows with a null id are dropped, and duplicate ids are
    deduplicated to one vector, chosen by its hash.
    """
    settings = settings or IndexSettings()
    if not 0 < threshold <= 1 or settings.max_pivots > _MAX_PIVOT_COORDINATES:
        raise SettingsError(
            f"the threshold must be above 0 and at most 1, with at most {_MAX_PIVOT_COORDINATES} pivots"
        )
    id_digests, distinct_vectors = _deduplicate_vectors(vectors, vec_id, embedding)
    links = materialize(_search_neighbours(distinct_vectors, threshold, settings))

    components = connected_components(links.where("id != root"))
    neighbour_counts = links.groupBy("id").agg(F.sum("neighbours").alias("neighbours"))
    per_digest = (
        distinct_vectors.join(neighbour_counts, "id", "left")
        .join(components, "id", "left")
        .withColumns(
            {
                "n_links": F.zeroifnull("neighbours") + F.col("copies") - 1,
                "root": F.coalesce("root", "id"),
            }
        )
    )
    component_id = F.coalesce("root", "id")
    return salted_join(
        id_digests, per_digest.select("digest", "n_links", "root"), ["digest"], "left"
    ).select(
        F.col("id").alias(vec_id),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def measure_link_recall(
    vectors: DataFrame,
    groups: DataFrame,
    threshold: float = 0.9,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    max_probes: int = 2048,
) -> Recall:
    """Measure the link recall of :func:`embedding_duplicate_groups` on ``vectors`` against a brute-force search.

    Use this to check whether :class:`IndexSettings` suit a table. A deterministic sample of at most ``max_probes``
    distinct vectors is compared with all others in one scan. Links between identical vectors do not depend on the
    index and are not counted.
    """
    _, distinct_vectors = _deduplicate_vectors(vectors, vec_id, embedding)
    sample = materialize(
        bounded_sample(distinct_vectors, "digest", max_probes, distinct_vectors.count())
    )
    probes = Ragged.from_arrow(sample.select("vector").toArrow()[0])
    if not len(probes):
        return Recall(found=0, exact=0)
    probe_matches = _with_probe_matches(distinct_vectors, probes, threshold)
    exact_count = probe_matches.agg(F.sum(F.col("probes") * F.col("copies"))).first()[0]
    probe_link_counts = groups.select(F.col(vec_id).alias("id"), "n_links").join(
        F.broadcast(sample.drop("vector")), "id"
    )
    found_count, identical_count = probe_link_counts.agg(
        F.sum(F.col("n_links") + 1), F.sum("copies")
    ).first()
    return Recall(
        found=found_count - identical_count, exact=exact_count - identical_count
    )


def _deduplicate_vectors(
    vectors: DataFrame, vec_id: str, embedding: str
) -> tuple[DataFrame, DataFrame]:
    """Return the id-to-``digest`` mapping, and each distinct valid ``vector`` with its minimum ``id`` and ``copies``."""
    is_float = isinstance(
        vectors.select(embedding).schema[0].dataType.elementType, FloatType
    )
    vector = F.col(embedding) if is_float else F.col(embedding).cast("array<double>")
    df = vectors.select(
        F.col(vec_id).cast("long").alias("id"), vector.alias("vector")
    ).dropna(subset="id")
    df = df.withColumn("digest", _digest_if_valid(F.col("vector")))

    id_digests = materialize(df.groupBy("id").agg(F.max("digest").alias("digest")))
    digest_stats = id_digests.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return id_digests, materialize(
        digest_stats.join(
            df.groupBy("digest").agg(F.first("vector").alias("vector")), "digest"
        )
    )


def _digest_if_valid(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is invalid.

    NaN sorts above infinity, so the minimum and maximum are enough to check that all elements are finite.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )
    return F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("low"), F.xxhash64(F.lit(1), vector).alias("high")
        ),
    )


def _search_neighbours(
    distinct_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return rows of ``id``, a connected ``root`` and a partial ``neighbours`` count. Each neighbour is counted once."""
    pivots, width = _fit_index(distinct_vectors, threshold, settings)
    indexed = materialize(
        _index_vectors(distinct_vectors.drop("digest"), pivots, threshold, width)
    )
    large_cliques = materialize(
        indexed.where(F.col("clique") != NO_CLIQUE)
        .groupBy("clique")
        .agg(
            F.count("*").alias("size"),
            F.sum("copies").alias("crowd"),
            F.min("id").alias("root"),
        )
        .where(F.col("size") * 4 >= settings.block_vectors)
    )
    with_cliques = lookup_join(indexed, large_cliques, ["clique"], "left")
    in_large_clique = F.col("crowd").isNotNull()
    clique_links = with_cliques.where(in_large_clique).select(
        "id", "root", (F.col("crowd") - F.col("copies")).alias("neighbours")
    )

    index_entries = with_cliques.withColumns(
        {
            "clique": F.when(in_large_clique, F.col("clique")).otherwise(NO_CLIQUE),
            "load": F.lit(1 / settings.block_vectors),
        }
    )
    postings = index_entries.select(
        "id", "clique", "load", F.explode("lists").alias("group")
    )
    permutations = indexed.select("id", "permutation")
    candidates = compare_in_tiles(
        postings, permutations, _make_candidate_filter(width), "group long, id long"
    )
    candidates = materialize(
        candidates.distinct().join(index_entries.select("id", "clique", "load"), "id")
    )

    payloads = permutations.join(distinct_vectors.drop("digest"), "id")
    verify = _make_verifier(threshold, width)
    output_schema = "id long, root long, neighbours long"
    return compare_in_tiles(candidates, payloads, verify, output_schema).unionByName(
        clique_links
    )


def _fit_index(
    distinct_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> tuple[Pivots, SearchWidth]:
    """Choose the pivots and search width. An exact search uses a single pivot whose list contains all vectors."""
    row_count = distinct_vectors.count()

    def sample_vectors(key: str, size: int) -> Ragged:
        return Ragged.from_arrow(
            bounded_sample(distinct_vectors, key, size, row_count)
            .select("vector")
            .toArrow()[0]
        )

    num_pivots = min(
        settings.max_pivots, settings.pivots_per_root * math.isqrt(row_count)
    )
    pivots = Pivots.spread_over(
        unit_vectors(sample_vectors("digest", num_pivots)), threshold
    )
    num_nearest = min(settings.nearest, len(pivots))
    width = SearchWidth(
        min(settings.lists, num_nearest),
        num_nearest,
        max(1, math.ceil(settings.min_shared * num_nearest)),
    )
    if row_count and 0 < settings.recall < 1:
        probes = sample_vectors("id", settings.max_probes)
        dimensions = pivots.units.shape[1]
        synthetic_pairs = pivots.borderline_pairs(
            unit_vectors(probes, dimensions), threshold
        )
        sampled_pairs = _sample_links(distinct_vectors, probes, threshold, dimensions)
        width = pivots.narrowest_width(
            width, [synthetic_pairs, sampled_pairs], settings.recall
        )
    return (
        (pivots, width)
        if width and settings.recall < 1
        else (Pivots(pivots.units[:1]), SearchWidth(1, 1, 1))
    )


def _sample_links(
    distinct_vectors: DataFrame, probes: Ragged, threshold: float, dimensions: int
) -> LinkedPairs:
    """Sample up to ``len(probes)`` vectors linked to a non-parallel probe, and pair each with one such probe."""
    linked = _with_probe_matches(distinct_vectors, probes, threshold).where(
        F.col("partner") >= 0
    )
    sample = (
        linked.orderBy("digest")
        .limit(len(probes))
        .select("vector", "partner", "probes")
        .toArrow()
    )
    matched_probes = unit_vectors(probes, dimensions)[sample["partner"].to_numpy()]
    return LinkedPairs(
        unit_vectors(Ragged.from_arrow(sample["vector"]), dimensions),
        matched_probes,
        sample["probes"].to_numpy(),
    )


def _with_probe_matches(
    distinct_vectors: DataFrame, probes: Ragged, threshold: float
) -> DataFrame:
    """Add ``probes`` (the number of linked probes) and ``partner`` (the index of the first non-parallel one, or -1)."""
    probe_lengths = probes.lengths
    unit_probes = unit_vectors(probes)

    def match_probes(chunk: Ragged) -> list[np.ndarray]:
        cosines = unit_vectors(chunk, unit_probes.shape[1]) @ unit_probes.T
        is_match = (cosines >= threshold - _EPSILON) & (
            chunk.lengths[:, None] == probe_lengths
        )
        is_partner = is_match & (cosines < 1 - _EPSILON)
        return [
            is_match.sum(axis=1),
            np.where(is_partner.any(axis=1), is_partner.argmax(axis=1), -1),
        ]

    return with_computed_columns(
        distinct_vectors,
        F.col("vector"),
        "probes long, partner int",
        match_probes,
        chunk_size_for(unit_probes),
    )


def _index_vectors(
    vectors: DataFrame, pivots: Pivots, threshold: float, width: SearchWidth
) -> DataFrame:
    """Replace each vector with its ``permutation``, its inverted ``lists`` and the list id of its candidate ``clique``."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2)

    def index_chunk(chunk: Ragged) -> list:
        normalized = unit_vectors(chunk, pivots.units.shape[1])
        permutations = pivots.permutations(normalized, width.nearest)
        list_ids = (
            permutations[:, : width.lists]
            + _MAX_PIVOT_COORDINATES * chunk.lengths[:, None]
        )
        is_near_first_pivot = (normalized * pivots.units[permutations[:, 0]]).sum(
            axis=1
        ) >= half_angle_cosine + _EPSILON
        cliques = np.where(is_near_first_pivot, list_ids[:, 0], NO_CLIQUE)
        return [
            Ragged.from_matrix(permutations).to_bytes(),
            Ragged.from_matrix(list_ids).to_lists(),
            cliques,
        ]

    output_schema = "permutation binary, lists array<long>, clique long"
    return with_computed_columns(
        vectors,
        F.col("vector"),
        output_schema,
        index_chunk,
        chunk_size_for(pivots.units),
    ).drop("vector")


def _candidate_mask(left: pa.Table, right: pa.Table, width: SearchWidth) -> np.ndarray:
    """Flag the pairs in a list that share enough pivots. Pairs also in a lower-numbered list are handled there."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), bool)
    pivot = left["group"][0].as_py() % _MAX_PIVOT_COORDINATES
    blocks = [left] if right is left else [left, right]
    permutations = [
        Ragged.from_arrow(block["permutation"]).view(np.uint16) for block in blocks
    ]
    is_candidate = intersection_sizes(permutations[0], permutations[-1]) >= width.shared
    is_candidate = np.triu(is_candidate, 1) if right is left else is_candidate
    if not is_candidate.any():
        return is_candidate
    has_posting = np.arange(width.nearest) < width.lists
    lower_lists = [
        perm.where((perm.values < pivot) & np.tile(has_posting, len(perm)))
        for perm in permutations
    ]
    return is_candidate & (intersection_sizes(lower_lists[0], lower_lists[-1]) == 0)


def _make_candidate_filter(
    width: SearchWidth,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def filter_candidates(left: pa.Table, right: pa.Table) -> pa.Table:
        is_candidate = _candidate_mask(left, right, width)
        sides = ((left, is_candidate.any(axis=1)), (right, is_candidate.any(axis=0)))
        return pa.concat_tables(
            block.select(["group", "id"]).filter(has_candidate)
            for block, has_candidate in sides
        )

    return filter_candidates


def _make_verifier(
    threshold: float, width: SearchWidth
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def verify(left: pa.Table, right: pa.Table) -> pa.Table:
        combined = left if right is left else pa.concat_tables([left, right])
        left_slice = slice(len(left))
        right_slice = slice(len(combined) - len(right), None)
        vectors = rescale_vectors(Ragged.from_arrow(combined["vector"])).values.reshape(
            len(combined), -1
        )
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (
            vectors[left_slice]
            @ vectors[right_slice].T
            / np.outer(norms[left_slice], norms[right_slice])
        )
        is_linked = _candidate_mask(left, right, width) & (cosines >= threshold)

        copies = combined["copies"].to_numpy()
        neighbour_counts = np.zeros(len(combined), np.int64)
        neighbour_counts[left_slice] += is_linked @ copies[right_slice]
        neighbour_counts[right_slice] += copies[left_slice] @ is_linked
        left_indices, right_indices = np.nonzero(is_linked)
        node_indices, root_indices = local_connected_components(
            left_indices, right_indices + right_slice.start
        )
        ids = combined["id"].to_numpy()
        roots = ids.copy()
        roots[node_indices] = ids[root_indices]
        return pa.table(
            [ids, roots, neighbour_counts], ["id", "root", "neighbours"]
        ).filter(neighbour_counts > 0)

    return verify
