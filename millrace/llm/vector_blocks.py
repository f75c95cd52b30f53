"""Integer vectors stored in Parquet blocks with zone maps, and exact top-k inner product search in score windows.

Vectors are sorted along a Hilbert curve and split into *blocks*. A block's *zone map* holds the minimum and maximum of
each dimension, so interval arithmetic bounds a query's inner product with any vector in it. It also lists the block's
labels, so a search within a rare label reads few blocks even when the bounds are loose. Adjacent blocks form a *shard*
(the ``shelf`` column), which is one Parquet file.

A search groups its queries into batches called *panels*. Each panel is first checked against the zone maps to prune
blocks whose bounds overlap none of its score windows. Only the remaining blocks are read and scored, one shard per
task. No task holds more than one panel and one shard. Apart from the sample used to fit the curve, only panel and
shard numbers are collected to the driver.

When there are many shards, they are searched in rounds called *waves*, each spread along the curve and three times as
large as all previous waves combined. A window that already has k hits uses its k-th score as its lower bound in the
next wave. The number of shuffled hits therefore grows logarithmically with the number of shards, ignoring ties, and
the narrower windows prune more blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.common import among
from millrace.llm.frames import bounded_sample, with_computed_columns
from millrace.llm.hilbert import HilbertCurve
from millrace.llm.ragged import Ragged
from millrace.sources.storage import materialize

# With squared norms below this, every inner product and bound fits safely in 64 bits.
MAX_SQUARED_NORM = 2**62
LOWEST = -MAX_SQUARED_NORM
HIGHEST = MAX_SQUARED_NORM

_BLOCK_SCHEMA = """
    block long, key long, vectors binary, ids array<long>, labels array<long>, marked array<long>,
    lows array<int>, highs array<int>, label_set array<long>
"""
_HIT_SCHEMA = "query long, window int, id long, score long"
_QUERIES_PER_MATMUL = 1024
_WAVE_GROWTH = 4
# Bounds are summed as doubles, then widened by far more than the possible rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockSettings:
    """Tuning sizes that never affect results. The Hilbert curve is fitted to at most ``sample_vectors`` vectors."""

    block_vectors: int = 1024
    shelf_bytes: int = 32 << 20
    panel_queries: int = 8192
    sample_vectors: int = 4096
    first_wave_shelves: int = 16


@dataclass(frozen=True)
class Block:
    """The vectors of one block as a matrix, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> "Block":
        ids, labels = (
            Ragged.from_arrow(row[name]).values for name in ("ids", "labels")
        )
        packed = row["vectors"][0].as_buffer()
        dims = len(row["lows"][0])
        return cls(
            ids,
            labels,
            np.frombuffer(packed, f"<i{packed.size // (len(ids) * dims)}").reshape(
                -1, dims
            ),
        )

    def with_labels(self, labels: np.ndarray) -> "Block":
        mask = np.isin(self.labels, labels)
        return Block(self.ids[mask], self.labels[mask], self.vectors[mask])


@dataclass(frozen=True)
class VectorBlocks:
    """A vector index. ``blocks`` has one row per ``block``, identified by its minimum vector id.

    Each row also has the block's shard (``shelf``, from 0 to ``shelves - 1``), its minimum Hilbert ``key``, and the
    indices of its ``marked`` vectors.
    """

    blocks: DataFrame
    shelves: int
    settings: BlockSettings

    @classmethod
    def build(cls, rows: DataFrame, settings: BlockSettings) -> "VectorBlocks":
        """Build the index from ``rows`` with a unique ``id``, a ``label``, an integer ``vector`` and ``is_marked``.

        Rows with equal keys are range-partitioned by id, so duplicate vectors spread over as many shards as needed.
        """
        row_count, value_count = rows.agg(
            F.count("*"), F.zeroifnull(F.sum(F.size("vector")))
        ).first()
        sample = (
            bounded_sample(rows, "id", settings.sample_vectors, row_count)
            .select("vector")
            .toArrow()
        )
        sample = Ragged.from_arrow(sample[0])
        curve = HilbertCurve.through(
            sample.to_matrix(len(sample.values) // max(len(sample), 1))
        )
        keyed = with_computed_columns(
            rows,
            F.col("vector"),
            "key long",
            lambda batch: [curve.keys(batch.to_matrix(curve.width))],
        )

        parallelism = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            row_count // settings.block_vectors,
        )
        num_shards = max(
            1,
            parallelism,
            math.ceil((4 * value_count + 16 * row_count) / settings.shelf_bytes),
        )
        clustered = keyed.repartitionByRange(
            num_shards, "key", "id"
        ).sortWithinPartitions("key", "id")
        blocks = clustered.mapInArrow(
            lambda batches: map(_pack_block, _runs(batches, settings.block_vectors)),
            _BLOCK_SCHEMA,
        )
        return cls(
            materialize(blocks.withColumn("shelf", F.spark_partition_id())),
            num_shards,
            settings,
        )

    def in_panels(self, queries: DataFrame) -> DataFrame:
        """Materialize queries with a ``panel`` assigned by Hilbert ``key``, as nearby queries read similar blocks."""
        materialized = materialize(queries.withColumn("panel", F.lit(0)))
        num_panels = math.ceil(materialized.count() / self.settings.panel_queries)
        if num_panels <= 1:
            return materialized
        clustered = materialized.repartitionByRange(num_panels, "key", "query")
        return materialize(clustered.withColumn("panel", F.spark_partition_id()))

    def search(self, panels: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` vectors per query and score window, ordered by ``score`` descending, then ``id``.

        Each query has a ``query`` id, a ``label``, a ``vector``, and the inclusive bounds of its score windows in the
        arrays ``floors`` and ``ceilings``. With ``same_label`` it matches only vectors with its label, excluding
        itself; otherwise only vectors with other labels. Result rows have ``query``, a 0-based ``window``, ``id``,
        ``score`` and a 1-based ``rank``.
        """
        first_wave, *later_waves = self.waves()
        top_hits = _top_k_hits(self.hits(panels, count, same_label, first_wave), count)
        for wave in later_waves:
            top_hits = materialize(top_hits)
            hits = self.hits(
                materialize(_with_updated_thresholds(panels, top_hits, count)),
                count,
                same_label,
                wave,
            )
            top_hits = _top_k_hits(hits.unionByName(top_hits.drop("rank")), count)
        return top_hits

    def waves(self) -> list[Column]:
        """Return one predicate on ``shelf`` per wave. Each shard matches exactly one.

        The first wave covers at least ``first_wave_shelves`` shards, if there are that many.
        """
        strides = [1]
        while self.shelves >= strides[-1] * _WAVE_GROWTH * max(
            1, self.settings.first_wave_shelves
        ):
            strides.append(strides[-1] * _WAVE_GROWTH)
        covered = [F.col("shelf") % stride == 0 for stride in reversed(strides)]
        return [
            covered[0],
            *(current & ~previous for previous, current in pairwise(covered)),
        ]

    def hits(
        self, panels: DataFrame, count: int, same_label: bool, wave: Column
    ) -> DataFrame:
        """Return the unranked per-shard top hits for one wave of :meth:`search`."""
        read_plan = materialize(self.blocks_to_read(panels, same_label, wave))
        shard_ids = read_plan.select("shelf").distinct().toArrow()[0].to_pylist()
        blocks = self.blocks.where(among("shelf", shard_ids)).join(
            read_plan, ["shelf", "block"]
        )
        queries = panels.join(read_plan.select("panel", "shelf").distinct(), "panel")
        return _apply_per_tile(
            queries,
            blocks,
            lambda panel, shard: _top_k_in_shard(panel, shard, count, same_label),
            _HIT_SCHEMA,
        )

    def blocks_to_read(
        self, panels: DataFrame, same_label: bool, wave: Column | bool = True
    ) -> DataFrame:
        """Return the ``panel``, ``shelf`` and ``block`` combinations that remain after zone map pruning."""

        def prune_blocks(panel: pa.Table, zone_maps: pa.Table) -> pa.Table:
            windows = _QueryWindows(panel, same_label)
            is_needed = [
                windows.reach(zone_maps.slice(i, 1)).any()
                for i in range(len(zone_maps))
            ]
            return zone_maps.select(["panel", "shelf", "block"]).filter(
                pa.array(is_needed, pa.bool_())
            )

        panel_ids = panels.agg(F.collect_set("panel")).scalar()
        zone_maps = self.blocks.select(
            "shelf", "block", "lows", "highs", "label_set", panel_ids.alias("panel")
        )
        queries = panels.withColumn(
            "shelf", F.explode(F.sequence(F.lit(0), F.lit(self.shelves - 1)))
        )
        inputs = [
            df.where(F.lit(wave))
            for df in (queries, zone_maps.withColumn("panel", F.explode("panel")))
        ]
        return _apply_per_tile(
            *inputs, prune_blocks, "panel int, shelf int, block long"
        )


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise row inner products of integer matrices, in the fastest dtype that keeps partial sums exact."""
    dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :dims], right[:, :dims]
    upper_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    dtype = (
        np.float32
        if upper_bound < 2**23
        else np.float64 if upper_bound < 2**52 else np.int64
    )
    return (left.astype(dtype) @ right.astype(dtype).T).astype(
        np.int32 if upper_bound < 2**30 else np.int64
    )


class _QueryWindows:
    """A panel's queries and score windows as matrices. Queries with fewer windows are padded with empty ones."""

    def __init__(self, panel: pa.Table, same_label: bool):
        self.labels = panel["label"].to_numpy()
        self.same_label = same_label
        self.vectors = Ragged.from_arrow(panel["vector"]).to_matrix()
        self.floors = Ragged.from_arrow(panel["floors"]).to_matrix(fill=HIGHEST)
        self.ceilings = Ragged.from_arrow(panel["ceilings"]).to_matrix(fill=LOWEST)
        self._rising = np.maximum(self.vectors, 0.0)
        self._falling = np.minimum(self.vectors, 0.0)

    def reach(self, zone_map: pa.Table) -> np.ndarray:
        """Return a mask of the windows that could have a hit in a block, given its zone map's bounds and labels."""
        dims = self.vectors.shape[1]
        bounds = np.vstack(
            [
                Ragged.from_arrow(zone_map[name]).to_matrix(dims)
                for name in ("lows", "highs")
            ]
        ).T.astype(float)
        magnitudes = np.abs(bounds).max(axis=1, keepdims=True)
        bounds += _ROUNDING_TOLERANCE * magnitudes * [-1, 1]
        min_score, max_score = (
            self._rising @ bounds + self._falling @ bounds[:, ::-1]
        ).T[:, :, None]
        label_set = Ragged.from_arrow(zone_map["label_set"]).values
        has_query_label = np.isin(self.labels, label_set)[:, None]
        eligible = (
            has_query_label
            if self.same_label
            else ~has_query_label | (len(label_set) > 1)
        )
        return (
            eligible
            & (self.floors <= max_score)
            & (self.ceilings >= min_score)
            & (self.floors <= self.ceilings)
        )


class _TopKSearch(_QueryWindows):
    """The running top-k hits per window. A window's k-th score becomes its lower bound, which prunes more blocks."""

    def __init__(self, panel: pa.Table, count: int, same_label: bool):
        super().__init__(panel, same_label)
        self._queries = panel["query"].to_numpy()
        self._count = count
        self._scores = np.full((*self.floors.shape, count), LOWEST)
        self._ids = np.zeros_like(self._scores)

    def visit(self, block: Block, query_indices: np.ndarray) -> None:
        """Score a block against the panel's queries at ``query_indices`` and update their top hits."""
        block = (
            block.with_labels(self.labels[query_indices]) if self.same_label else block
        )
        scores = exact_inner_products(self.vectors[query_indices], block.vectors)
        labels_match = self.labels[query_indices, None] == block.labels
        eligible = (
            labels_match & (self._queries[query_indices, None] != block.ids)
            if self.same_label
            else ~labels_match
        )
        bounds = np.array([self.floors[query_indices], self.ceilings[query_indices]])
        dtype_max = np.iinfo(scores.dtype).max
        floors, ceilings = bounds.clip(-dtype_max, dtype_max).astype(scores.dtype)
        for window in range(floors.shape[1]):
            mask = (
                eligible
                & (scores >= floors[:, window, None])
                & (scores <= ceilings[:, window, None])
            )
            matched = np.flatnonzero(mask.any(axis=1))
            self._admit(
                (query_indices[matched], window),
                *_top_k_per_row(scores[matched], mask[matched], block.ids, self._count),
            )

    def hits(self) -> pa.Table:
        indices = np.nonzero(self._scores > LOWEST)
        columns = [
            self._queries[indices[0]],
            indices[1].astype(np.int32),
            self._ids[indices],
            self._scores[indices],
        ]
        return pa.table(columns, ["query", "window", "id", "score"])

    def _admit(
        self,
        windows: tuple[np.ndarray, int],
        new_scores: np.ndarray,
        new_ids: np.ndarray,
    ) -> None:
        scores = np.hstack([self._scores[windows], new_scores])
        ids = np.hstack([self._ids[windows], new_ids])
        top_k = np.lexsort((ids, -scores))[:, : self._count]
        self._scores[windows], self._ids[windows] = (
            np.take_along_axis(values, top_k, 1) for values in (scores, ids)
        )
        self.floors[windows] = np.maximum(
            self.floors[windows], self._scores[windows][:, -1]
        )


def _top_k_hits(hits: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= count
    )


def _with_updated_thresholds(
    panels: DataFrame, top_hits: DataFrame, count: int
) -> DataFrame:
    """Raise the lower bound of each window that has ``count`` hits to its lowest hit score.

    The bound stays inclusive because a vector with a tied score may have a smaller id.
    """
    score_by_window = F.map_from_entries(
        F.collect_list(F.struct("window", "score"))
    ).alias("worst")
    thresholds = (
        top_hits.where(F.col("rank") == count).groupBy("query").agg(score_by_window)
    )
    floors = F.transform(
        "floors",
        lambda floor, window: F.greatest(floor, F.try_element_at("worst", window)),
    )
    return (
        panels.join(thresholds, "query", "left")
        .withColumn("floors", floors)
        .drop("worst")
    )


def _apply_per_tile(
    queries: DataFrame,
    blocks: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup queries and blocks by panel and shard, and apply ``func`` to each group."""
    grouped = [
        df.toDF(*df.columns).groupBy("panel", "shelf") for df in (queries, blocks)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(func, schema)


def _top_k_in_shard(
    panel: pa.Table, shard: pa.Table, count: int, same_label: bool
) -> pa.Table:
    """Return a panel's top hits within one shard.

    Queries are sorted by label so that each matrix multiplication needs only a few of a block's labels.
    """
    search = _TopKSearch(panel.sort_by("label"), count, same_label)
    for row in (shard.slice(i, 1) for i in range(len(shard))):
        query_indices = np.flatnonzero(search.reach(row).any(axis=1))
        for start in range(0, len(query_indices), _QUERIES_PER_MATMUL):
            search.visit(
                Block.of(row), query_indices[start : start + _QUERIES_PER_MATMUL]
            )
    return search.hits()


def _top_k_per_row(
    scores: np.ndarray, mask: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``count`` scores and ids where ``mask`` is true, unsorted. Ties go to earlier columns."""
    overflow_rows = np.flatnonzero(mask.sum(axis=1) > count)
    if len(overflow_rows):
        masked_scores = np.where(
            mask[overflow_rows], scores[overflow_rows], np.iinfo(scores.dtype).min
        )
        kth_score = np.partition(masked_scores, -count, axis=1)[:, -count, None]
        above = masked_scores > kth_score
        tied = masked_scores == kth_score
        mask[overflow_rows] = above | (
            tied & (tied.cumsum(axis=1) <= count - above.sum(axis=1, keepdims=True))
        )
    rows, columns = np.nonzero(mask)
    offsets = np.searchsorted(rows, np.arange(len(scores) + 1))
    selected = Ragged(scores[rows, columns].astype(np.int64), offsets), Ragged(
        ids[columns], offsets
    )
    return selected[0].to_matrix(count, fill=LOWEST), selected[1].to_matrix(count)


def _runs(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    """Rechunk batches into tables of ``chunk_size`` rows, preserving order. The last table may be shorter."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and len(buffer):
        yield buffer


def _pack_block(rows: pa.Table) -> pa.RecordBatch:
    """Serialize rows into one block, using the narrowest signed integer type that fits the vectors."""
    rows = rows.sort_by("id")
    vectors = Ragged.from_arrow(rows["vector"]).to_matrix()
    lows = vectors.min(axis=0)
    highs = vectors.max(axis=0)
    dtype = np.min_scalar_type(min(-1, lows.min(), ~highs.max())).newbyteorder("<")
    ids = rows["id"].to_numpy()
    labels = rows["label"].to_numpy()
    marked = np.flatnonzero(rows["is_marked"].to_numpy())
    columns = {
        "block": ids[:1],
        "key": [rows["key"].to_numpy().min()],
        "vectors": [vectors.astype(dtype).tobytes()],
    }
    zone_map = {"lows": lows, "highs": highs, "label_set": np.unique(labels)}
    arrays = {"ids": ids, "labels": labels, "marked": marked} | zone_map
    return pa.record_batch(
        columns
        | {
            name: Ragged.from_matrix(row[None]).to_lists()
            for name, row in arrays.items()
        }
    )
