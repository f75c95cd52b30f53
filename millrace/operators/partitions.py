"""Analyze key and load distribution across topics and partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.envelope import message_size_bytes
from millrace.functions.partitioners import (
    crc32_partition,
    murmur2,
    murmur2_hash_partition,
)
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import offset_bit, offset_block
from millrace.operators.ordered import running_max, with_running_aggregates
from millrace.schemas import PARTITION
from millrace.sources.storage import materialize


def configured_partitions(topic_configs: DataFrame) -> DataFrame:
    partition_numbers = F.sequence(F.lit(0), F.col("partition_count") - 1)
    return topic_configs.select(
        "topic", F.explode(partition_numbers).alias("partition_no")
    )


def crc32_placement(log: DataFrame, topic_configs: DataFrame) -> DataFrame:
    """Return each key's expected partition under CRC-32 partitioning and count its messages in other partitions."""
    key = F.col("msg_key")
    expected = crc32_partition(key, F.col("partition_count"))
    counts = (
        _keyed_messages(log, topic_configs)
        .groupBy("topic", key, expected.alias("routed_partition"), "partition_no")
        .count()
    )
    is_misplaced = F.col("partition_no") != F.col("routed_partition")
    return counts.groupBy(
        "topic",
        F.hex(key).alias("key_hex"),
        F.crc32(key).alias("key_hash"),
        "routed_partition",
    ).agg(
        F.sum("count").alias("messages"),
        F.sum(F.when(is_misplaced, F.col("count")).otherwise(0)).alias("misplaced"),
        F.count("*").cast("int").alias("partitions_used"),
    )


def compare_partitioners(log: DataFrame, topic_configs: DataFrame) -> DataFrame:
    """Compare each key's partition under murmur2 and CRC-32 clients. Mixing the two breaks per-key ordering."""
    key = F.col("msg_key")
    partition_count = F.col("partition_count")
    keys = (
        _keyed_messages(log, topic_configs)
        .select("topic", key, partition_count)
        .distinct()
    )
    assignments = keys.withColumn("key_hash", murmur2(key)).select(
        "topic",
        F.hex(key).alias("key_hex"),
        "key_hash",
        murmur2_hash_partition(F.col("key_hash"), partition_count).alias(
            "murmur2_partition"
        ),
        crc32_partition(key, partition_count).alias("crc32_partition"),
    )
    return assignments.withColumn(
        "clients_differ", F.col("murmur2_partition") != F.col("crc32_partition")
    )


def top_keys(log: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` keys of each topic by message count."""
    key_stats = (
        log.where(is_non_empty("msg_key"))
        .groupBy("topic", "msg_key")
        .agg(
            F.count("*").alias("messages"),
            F.sum(message_size_bytes()).alias("total_bytes"),
        )
    )
    # Spark applies the rank limit within each task before it shuffles by topic.
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("messages"), "msg_key")
    )
    top_ranked = key_stats.withColumn("key_rank", rank).where(F.col("key_rank") <= top)
    return top_ranked.join(log.groupBy("topic").count(), "topic").select(
        "topic",
        "key_rank",
        F.hex("msg_key").alias("key_hex"),
        "messages",
        "total_bytes",
        (F.col("messages") / F.col("count")).alias("topic_share"),
    )


def summarize_partitions(log: DataFrame, topic_configs: DataFrame) -> DataFrame:
    """Report each partition's size, offset range, gaps and share of its topic, including empty partitions."""
    blocks = with_running_aggregates(
        materialize(_offset_bitmaps(log)),
        PARTITION,
        ["first_offset"],
        before=running_max("last_offset"),
    )
    gap_before = F.col("first_offset") - F.col("before") - 1
    partition_stats = blocks.groupBy(*PARTITION).agg(
        F.sum("messages").alias("messages"),
        F.sum("total_bytes").alias("total_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("gaps") + F.count_if(gap_before > 0)).alias("gaps"),
        F.max(F.greatest("largest_gap", gap_before)).alias("largest_gap"),
    )
    return (
        partition_stats.join(
            configured_partitions(topic_configs), list(PARTITION), "full"
        )
        .fillna(0, ["messages", "total_bytes", "gaps", "largest_gap"])
        .withColumn(
            "topic_share",
            F.try_divide(
                "messages", F.sum("messages").over(Window.partitionBy("topic"))
            ),
        )
    )


def _offset_bitmaps(log: DataFrame) -> DataFrame:
    """Summarize each block of 64 offsets. Gaps are the interior runs of zeros in a bitmap of the offsets present."""
    blocks = log.groupBy(*PARTITION, offset_block(6).alias("block")).agg(
        F.count("*").alias("messages"),
        F.sum(message_size_bytes()).alias("total_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.regexp_extract_all(F.bin(F.bit_or(offset_bit())), F.lit("(0++)1")).alias(
            "zero_runs"
        ),
    )
    gap_cols = {
        "gaps": F.array_size("zero_runs"),
        "largest_gap": F.length(F.array_max("zero_runs")),
    }
    return blocks.withColumns(gap_cols).drop("block", "zero_runs")


def _keyed_messages(log: DataFrame, topic_configs: DataFrame) -> DataFrame:
    return lookup_join(
        log.where(is_non_empty("msg_key")),
        topic_configs.select("topic", "partition_count"),
        ["topic"],
    )
