"""Mirror, repartition or sample a log, preserving keys, values, headers and timestamps."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.envelope import position_label
from millrace.functions.partitioners import choose_partition
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import assign_offsets
from millrace.schemas import GROUP_PARTITION, PARTITION


def renumber(log: DataFrame) -> DataFrame:
    """Assign contiguous offsets from 0 in each partition, keeping the original as ``source_offset``."""
    return assign_offsets(
        log.withColumnRenamed("msg_offset", "source_offset"), ["source_offset"]
    )


def translate_positions(positions: DataFrame, mirror: DataFrame) -> DataFrame:
    """Translate each group's committed offsets to their equivalents in a mirror built by :func:`renumber`."""
    counts = (
        lookup_join(mirror, positions, PARTITION)
        .groupBy(*GROUP_PARTITION)
        .agg(
            F.count_if(F.col("source_offset") < F.col("committed")).alias("read"),
            F.count("*").alias("mirror_end"),
        )
    )
    return (
        positions.join(counts, list(GROUP_PARTITION), "left")
        .fillna(0, ["read", "mirror_end"])
        .select(
            *GROUP_PARTITION,
            F.col("committed").alias("old_position"),
            F.when(F.col("committed").isNotNull(), F.col("read")).alias("new_position"),
            "mirror_end",
        )
    )


def repartition_topics(log: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition every topic into ``num_partitions``, preserving order among messages that still share a partition.

    The original position is kept as ``source_partition`` and ``source_offset``.
    """
    source = log.withColumnsRenamed(
        {"partition_no": "source_partition", "msg_offset": "source_offset"}
    )
    target_partition = choose_partition(
        F.col("msg_key"), F.col("source_partition"), F.lit(num_partitions)
    )
    return assign_offsets(
        source.withColumn("partition_no", target_partition),
        ["source_offset", "source_partition"],
    )


def sample_by_key(log: DataFrame, rate: float) -> DataFrame:
    """Sample deterministically by key, keeping either all or none of a key's messages across topics."""
    sampling_key = F.when(is_non_empty("msg_key"), F.col("msg_key")).otherwise(
        position_label().cast("binary")
    )
    return log.where(F.crc32(sampling_key) < math.ceil(rate * 2**32))
