"""Tiled pairwise comparison within groups of any size, with bounded task size and no intermediate row per pair."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.sources.storage import materialize

NO_CLIQUE = -1


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Compare each pair of members in a ``group`` exactly once, except for pairs in the same ``clique``.

    ``members`` must also have ``id``, the join key for ``payloads``, and ``load``, the fraction of a block the member
    occupies. Each group is partitioned into blocks. ``compare_fn`` is called on every pair of blocks, including a
    block paired with itself. A clique is a set of members whose links are already known, so the cost of a large
    group of duplicates is bounded by its size times the number of blocks outside the clique.
    """
    block_count = F.col("blocks")
    group_window = Window.partitionBy("group")
    block_layout = (
        members.groupBy("group", "clique")
        .agg(F.ceil(F.sum("load")).alias("blocks"))
        .withColumn(
            "first",
            F.sum(block_count).over(group_window.orderBy("clique")) - block_count,
        )
        .withColumn("all_blocks", F.sum(block_count).over(group_window))
    )
    with_layout = lookup_join(
        members,
        materialize(block_layout.where(F.col("all_blocks") > 1)),
        ["group", "clique"],
        "left",
    )

    skipped_blocks = F.when(F.col("clique") == NO_CLIQUE, 0).otherwise(block_count)
    block = F.col("first") + F.pmod(F.xxhash64("id"), block_count)
    other_block = F.col("turn") + F.when(
        F.col("turn") >= F.col("first"), skipped_blocks
    ).otherwise(0)
    tiled = (
        with_layout.fillna({"first": 0, "blocks": 1, "all_blocks": 1})
        .where(F.col("all_blocks") > skipped_blocks)
        .join(payloads, "id")
        .withColumn(
            "turn",
            F.explode(F.sequence(F.lit(0), F.col("all_blocks") - skipped_blocks - 1)),
        )
        .withColumns(
            {
                "low": F.least(block, other_block),
                "high": F.greatest(block, other_block),
                "is_low": block <= other_block,
            }
        )
        .select("group", "low", "high", "is_low", *payloads.columns)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return compare_fn(tile, tile)
        return compare_fn(
            tile.filter(tile["is_low"]), tile.filter(pc.invert(tile["is_low"]))
        )

    return tiled.groupBy("group", "low", "high").applyInArrow(
        compare_tile, output_schema
    )
