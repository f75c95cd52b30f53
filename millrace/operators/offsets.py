"""Assign and query offsets. Offsets can have gaps, so message counts are never derived by subtracting them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.common import midpoint
from millrace.functions.offsets import (
    Offsets,
    unread_offsets_filter,
    partition_name,
    parse_partition_name,
)
from millrace.functions.times import DAY, period_index, period_start
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import as_of_join, with_row_number, total
from millrace.schemas import INT, LONG, PARTITION, STRING, struct_of
from millrace.sources.settings_tables import create_literal_table
from millrace.sources.storage import materialize

_COUNT_BLOCK_BITS = 8


def offset_block(bits: int, offset_column: str = "msg_offset") -> Column:
    """Return the first offset of the aligned ``2 ** bits`` block, which holds at most that many messages."""
    return F.shiftleft(F.shiftright(offset_column, bits), bits)


def offset_bit() -> Column:
    """Return a message's bitmask within the 64-bit bitmap of its ``offset_block(6)``."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col("msg_offset").bitwiseAND(63).cast("int"),
    )


def end_offsets(log: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset``: the offset its next message will be assigned."""
    return log.groupBy(*PARTITION).agg((F.max("msg_offset") + 1).alias("end_offset"))


def first_offsets_since(log: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the lowest ``msg_offset`` created at or after ``timestamp``, for each partition that has one."""
    return (
        log.where(F.col("created_at") >= timestamp)
        .groupBy(*PARTITION)
        .agg(F.min("msg_offset").alias("msg_offset"))
    )


def collect_offsets(per_partition: DataFrame, offset_column: str) -> Offsets:
    """Collect the non-null offsets from a DataFrame with one row per partition."""
    return dict(
        per_partition.dropna(subset=offset_column)
        .select(partition_name(), offset_column)
        .collect()
    )


def offsets_table(
    spark: SparkSession, offsets: Offsets, offset_column: str
) -> DataFrame:
    rows = [
        (*parse_partition_name(partition), offset)
        for partition, offset in offsets.items()
    ]
    return create_literal_table(
        spark, rows, struct_of(topic=STRING, partition_no=INT, **{offset_column: LONG})
    )


def filter_from_positions(log: DataFrame, positions: Offsets) -> DataFrame:
    """Return messages at or after ``positions`` using predicate pushdown. Unlisted partitions are returned in full."""
    start_offsets = offsets_table(log.sparkSession, positions, "_start")
    joined = lookup_join(
        log.where(unread_offsets_filter(positions)), start_offsets, PARTITION, "left"
    )
    return joined.where(F.col("msg_offset") >= F.zeroifnull("_start")).select(
        *log.columns
    )


def assign_offsets(
    messages: DataFrame,
    order_by: Sequence[str],
    log_end_offsets: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive offsets per partition, sorted by ``order_by``, starting from its end offset or 0.

    Each partition's rows are output in that order, both within and across tasks.
    """
    if log_end_offsets is None:
        return with_row_number(messages, PARTITION, order_by, "msg_offset")
    numbered = with_row_number(
        lookup_join(messages, log_end_offsets, PARTITION, "left"),
        PARTITION,
        order_by,
        "msg_offset",
    )
    return numbered.withColumn(
        "msg_offset", F.col("msg_offset") + F.zeroifnull("end_offset")
    ).drop("end_offset")


def mark_older_half(log: DataFrame) -> DataFrame:
    """Add ``in_older_half``: whether the offset is at or below the midpoint of its partition's offset range."""
    midpoints = log.groupBy(*PARTITION).agg(
        midpoint(F.min("msg_offset"), F.max("msg_offset")).alias("middle")
    )
    return lookup_join(log, midpoints, PARTITION).select(
        *log.columns, (F.col("msg_offset") <= F.col("middle")).alias("in_older_half")
    )


def with_messages_below(
    probes: DataFrame, log: DataFrame, offset_column: str
) -> DataFrame:
    """Add ``messages_below``: the number of messages in each probe row's partition below its ``offset_column``.

    Offset blocks that contain no probe offset are pre-aggregated to a single count before the shuffle.
    """
    probed_blocks = probes.select(
        *PARTITION, offset_block(_COUNT_BLOCK_BITS, offset_column).alias("block")
    ).distinct()
    message_blocks = log.select(
        *PARTITION, "msg_offset", offset_block(_COUNT_BLOCK_BITS).alias("block")
    )
    counts = (
        lookup_join(
            message_blocks,
            probed_blocks.withColumn("probed", F.lit(True)),
            [*PARTITION, "block"],
            "left",
        )
        .groupBy(
            *PARTITION,
            F.when(F.col("probed"), F.col("msg_offset"))
            .otherwise(F.col("block"))
            .alias(offset_column),
        )
        .agg(F.count("*").alias("_messages"))
    )
    with_counts = as_of_join(
        probes,
        materialize(counts),
        PARTITION,
        offset_column,
        inclusive=False,
        messages_below=total("_messages"),
    )
    return with_counts.fillna(0, "messages_below")


def offsets_for_days(log: DataFrame) -> DataFrame:
    """Return the offset to seek to in each partition to replay all messages since each UTC midnight.

    Timestamps can be out of order, so a replay from ``start_offset`` may also include ``older_messages``.
    """
    daily_stats = materialize(
        log.groupBy(*PARTITION, period_index("created_at", DAY).alias("day")).agg(
            F.min("msg_offset").alias("lowest"), F.count("*").alias("created")
        )
    )
    distinct_days = daily_stats.agg(F.collect_set("day")).scalar()
    partition_days = (
        daily_stats.groupBy(*PARTITION)
        .agg(F.sum("created").alias("stored"))
        .withColumn("days", distinct_days)
    )
    # Each window partition has one row per day, regardless of message volume.
    since_day_window = Window.partitionBy(*PARTITION).orderBy(F.desc("day"))
    start_offsets = (
        partition_days.select(*PARTITION, "stored", F.explode("days").alias("day"))
        .join(daily_stats, [*PARTITION, "day"], "left")
        .withColumns(
            {
                "start_offset": F.min("lowest").over(since_day_window),
                "wanted": F.sum("created").over(since_day_window),
            }
        )
    )
    replay_count = F.when(
        F.col("start_offset").isNotNull(), F.col("stored") - F.col("messages_below")
    )
    return with_messages_below(materialize(start_offsets), log, "start_offset").select(
        *PARTITION,
        period_start(F.col("day"), DAY).alias("target_at"),
        "start_offset",
        F.coalesce(replay_count, F.lit(0)).alias("replay_messages"),
        F.coalesce(replay_count - F.col("wanted"), F.lit(0)).alias("older_messages"),
    )
