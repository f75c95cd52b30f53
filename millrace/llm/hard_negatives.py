"""Hard negative mining for contrastive training: vectors of another label that score nearly as high as a positive.

Both positives and negatives are exact. They come from score-range searches over
:class:`~millrace.llm.vector_blocks.VectorBlocks`, which prunes blocks using zone maps. Pruning works well when the
vectors are clustered or have low intrinsic dimensionality. With uniformly distributed vectors, each anchor needs an
inner product with every row to find its negatives, and with every row of the same label to find its positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.llm.frames import with_computed_columns
from millrace.llm.ragged import Ragged
from millrace.llm.vector_blocks import (
    HIGHEST,
    LOWEST,
    MAX_SQUARED_NORM,
    Block,
    BlockSettings,
    VectorBlocks,
    exact_inner_products,
)
from millrace.operators.ordered import last_per_key
from millrace.sources.storage import frees_its_scratch, materialize


@frees_its_scratch
def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    scale: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    settings: BlockSettings | None = None,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Each element x is quantized to ``floor(scale * x)``, and a row's score is its integer inner product with the anchor.
    Rows are ranked by score descending, then by id ascending. An anchor's positives are the top ``positives`` other
    rows with the same label. For each positive, the negatives are the top ``negatives`` rows with a different label
    that score within the inclusive ``percents`` range of the positive's score. A positive that scores below 0
    therefore has no negatives. Anchors without a triplet are omitted.

    A row is dropped if its id, label or vector is null, if the vector contains a null or non-finite element, or if its
    quantized squared norm would reach 2 ** 62. Shorter vectors are zero-padded, and an empty vector scores 0.
    Duplicate ids are deduplicated to one row, chosen by its hash, which is an anchor if any of the duplicates is.
    """
    if min(positives, negatives, scale) < 1 or not 0 <= percents[0] <= percents[1]:
        raise SettingsError(
            "the counts and the scale must be positive, and the percents must rise from 0 or more"
        )
    columns = {
        "id": F.col(vec_id).cast("long"),
        "label": F.col(label),
        "numbers": F.col(embedding),
    }
    input_df = vectors.select(
        *[column.alias(name) for name, column in columns.items()],
        is_anchor.alias("is_marked")
    )
    quantized = materialize(
        _quantize_embeddings(
            input_df.dropna(subset=list(columns)).fillna(False, "is_marked"), scale
        )
    )
    if not quantized.groupBy("id").count().where("count > 1").isEmpty():
        hashed = quantized.withColumn(
            "draw", F.xxhash64("label", "vector")
        ).withColumnRenamed("is_marked", "was_marked")
        quantized = materialize(
            last_per_key(
                hashed, ["id"], ["draw"], F.bool_or("was_marked").alias("is_marked")
            )
        )
    index = VectorBlocks.build(quantized, settings or BlockSettings())

    anchors = index.in_panels(_build_anchor_queries(index, positives))
    positive_matches = index.search(anchors, positives, same_label=True)
    ranked_positives = F.sort_array(
        F.collect_list(F.struct("rank", "id", "score"))
    ).alias("positives")
    score_bounds = {
        "floors": F.transform(
            "positives.score", lambda score: -_percent_of(-score, percents[0])
        ),
        "ceilings": F.transform(
            "positives.score", lambda score: _percent_of(score, percents[1])
        ),
    }
    negative_queries = materialize(
        anchors.join(
            positive_matches.groupBy("query").agg(ranked_positives), "query"
        ).withColumns(score_bounds)
    )

    positive = F.col("positives")[F.col("window")]
    return (
        index.search(negative_queries, negatives, same_label=False)
        .join(negative_queries.select("query", "positives"), "query")
        .select(
            F.col("query").alias("anchor_id"),
            positive["id"].alias("positive_id"),
            "rank",
            F.col("id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
    )


def _quantize_embeddings(df: DataFrame, scale: int) -> DataFrame:
    """Quantize embeddings, drop invalid ones, and hash labels of any type to 64 bits (collision-free for integers)."""

    def quantize(chunk: Ragged) -> list:
        with np.errstate(over="ignore", invalid="ignore"):
            scaled = np.floor(chunk.values.astype(np.float64) * scale)
            # Nulls arrive as NaN, which fails this comparison, as does infinity.
            is_valid = (
                Ragged(scaled**2, chunk.offsets).sums(np.float64) < MAX_SQUARED_NORM
            )
            return [Ragged(scaled.astype(np.int32), chunk.offsets).to_lists(), is_valid]

    quantized = with_computed_columns(
        df, F.col("numbers"), "vector array<int>, is_usable boolean", quantize
    )
    return quantized.where("is_usable").select(
        "id", F.xxhash64("label").alias("label"), "vector", "is_marked"
    )


def _build_anchor_queries(index: VectorBlocks, positives: int) -> DataFrame:
    """Build a query per anchor, using the top same-label scores in its own block as a lower bound for its positives."""

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = Block.of(row)
            anchor_indices = Ragged.from_arrow(row["marked"]).values
            is_positive = (block.labels[anchor_indices, None] == block.labels) & (
                block.ids[anchor_indices, None] != block.ids
            )
            scores = np.where(
                is_positive,
                exact_inner_products(block.vectors[anchor_indices], block.vectors),
                np.int64(LOWEST),
            )
            lower_bounds = np.sort(scores, axis=1)[
                :, [max(0, len(block.ids) - positives)]
            ]
            array_cols = {
                "vector": block.vectors[anchor_indices].astype(np.int32),
                "floors": lower_bounds,
            }
            scalar_cols = {
                "query": block.ids[anchor_indices],
                "label": block.labels[anchor_indices],
                "key": pa.repeat(row["key"][0], len(anchor_indices)),
            }
            yield pa.record_batch(
                scalar_cols
                | {
                    name: Ragged.from_matrix(matrix).to_lists()
                    for name, matrix in array_cols.items()
                }
            )

    output_schema = (
        "query long, label long, key long, vector array<int>, floors array<long>"
    )
    anchors = index.blocks.where(F.size("marked") > 0).mapInArrow(
        build_queries, output_schema
    )
    return anchors.withColumn("ceilings", F.array(F.lit(HIGHEST)))


def _percent_of(score: Column, percent: int) -> Column:
    """Compute ``floor(score * percent / 100)`` without overflow, clamped to the valid score range."""
    product = score.cast("decimal(20, 0)") * percent
    floored = (product - F.pmod(product, F.lit(100))) / 100
    return F.least(F.greatest(floored, F.lit(LOWEST)), F.lit(HIGHEST)).cast("long")
