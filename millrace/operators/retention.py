"""Log retention and compaction policies. Each operator returns the retained messages with their original offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.envelope import message_size_bytes
from millrace.functions.times import micros_between
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import offset_block
from millrace.operators.ordered import last_per_key, with_running_aggregates, total
from millrace.schemas import PARTITION
from millrace.sources.settings_tables import is_configured_topic
from millrace.sources.storage import materialize

_SIZE_BLOCK_BITS = 12


def latest_per_key(log: DataFrame) -> DataFrame:
    """Return each key's latest message per partition, including tombstones, with its number of ``updates``."""
    keyed = log.where(F.col("msg_key").isNotNull())
    return last_per_key(
        keyed, [*PARTITION, "msg_key"], ["msg_offset"], F.count("*").alias("updates")
    )


def compact(log: DataFrame) -> DataFrame:
    """Like :func:`latest_per_key`, but drop keys whose latest message is a tombstone."""
    return latest_per_key(log).where(F.col("msg_value").isNotNull())


def has_compacted_topic(topic_configs: DataFrame) -> Column:
    return is_configured_topic(
        topic_configs.where(F.col("cleanup_policy") == "compact")
    )


def retention_limits(topic_configs: DataFrame) -> DataFrame:
    """Return each topic's time and size limits, which are null if unset or if the policy is not ``delete``."""
    is_delete_policy = F.col("cleanup_policy") == "delete"
    limits = [
        F.when(is_delete_policy, F.col(name)).alias(name)
        for name in ("retention_ms", "retention_bytes")
    ]
    return topic_configs.select("topic", *limits)


def is_expired(
    retention_ms: Column, log: DataFrame, now: Column | None = None
) -> Column:
    """Check whether a message is more than ``retention_ms`` older than ``now``. The result is never null.

    ``now`` defaults to the latest message timestamp in ``log``.
    """
    age_micros = micros_between(
        "created_at", log.agg(F.max("created_at")).scalar() if now is None else now
    )
    return F.coalesce(
        age_micros > F.try_multiply(retention_ms.cast("long"), F.lit(1000)),
        F.lit(False),
    )


def retain_by_time(
    log: DataFrame, retention_ms: int, now: Column | None = None
) -> DataFrame:
    """Drop messages more than ``retention_ms`` older than ``now``. The filter is pushed down to the scan.

    ``now`` defaults to the latest message timestamp and is required for streaming input.
    """

    def compute_cutoff(reference_time: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(reference_time) - retention_ms * 1000)

    cutoff = (
        log.agg(compute_cutoff(F.max("created_at"))).scalar()
        if now is None
        else compute_cutoff(now)
    )
    return log.where(F.col("created_at") >= cutoff)


def retain_by_size(log: DataFrame, size_limits: DataFrame) -> DataFrame:
    """Keep the latest messages in each partition that fit within its topic's ``retention_bytes``.

    Adds ``message_bytes`` and ``tail_bytes``, the cumulative size of the message and all newer ones. Sizes are
    pre-aggregated per offset block, so blocks beyond the limit are dropped before their messages are shuffled.
    """
    block_key = [*PARTITION, "block"]
    with_sizes = log.withColumns(
        {"message_bytes": message_size_bytes(), "block": offset_block(_SIZE_BLOCK_BITS)}
    )
    blocks = materialize(
        with_sizes.groupBy(*block_key).agg(F.sum("message_bytes").alias("block_bytes"))
    )
    cumulative = with_running_aggregates(
        blocks, PARTITION, ["block"], descending=True, newer_bytes=total("block_bytes")
    )

    def is_within_limit(size_col: str) -> Column:
        return F.col("retention_bytes").isNull() | (
            F.col(size_col) <= F.col("retention_bytes")
        )

    retained_blocks = (
        lookup_join(
            cumulative.fillna(0, "newer_bytes"),
            size_limits.select("topic", "retention_bytes"),
            ["topic"],
            "left",
        )
        .where(is_within_limit("newer_bytes"))
        .drop("block_bytes")
    )
    newest_first = Window.partitionBy(*block_key).orderBy(F.desc("msg_offset"))
    return (
        lookup_join(
            with_sizes,
            retained_blocks.groupBy(*PARTITION).agg(
                F.min("block").alias("oldest_block")
            ),
            PARTITION,
        )
        .where(F.col("block") >= F.col("oldest_block"))
        .join(retained_blocks, block_key)
        .withColumn(
            "tail_bytes",
            F.col("newer_bytes") + F.sum("message_bytes").over(newest_first),
        )
        .where(is_within_limit("tail_bytes"))
        .select(*log.columns, "message_bytes", "tail_bytes")
    )


def clean_up(
    log: DataFrame, topic_configs: DataFrame, now: Column | None = None
) -> DataFrame:
    """Apply each topic's cleanup policy as of ``now`` or the latest message. Topics without a policy are unchanged.

    Only compacted topics shuffle their values; the others are filtered by a minimum offset per partition.
    """
    is_compacted = has_compacted_topic(topic_configs)
    limits = retention_limits(topic_configs)
    size_limits = limits.where(F.col("retention_bytes").isNotNull())
    retained_by_size = retain_by_size(
        log.where(is_configured_topic(size_limits)), size_limits
    )
    min_offsets = retained_by_size.groupBy(*PARTITION).agg(
        F.min("msg_offset").alias("lowest_fitting")
    )
    non_compacted = lookup_join(log.where(~is_compacted), limits, ["topic"], "left")
    retained = (
        lookup_join(non_compacted, min_offsets, PARTITION, "left")
        .where(
            F.col("retention_bytes").isNull()
            | (F.col("msg_offset") >= F.col("lowest_fitting"))
        )
        .where(~is_expired(F.col("retention_ms"), log, now))
    )
    return retained.select(*log.columns).unionByName(
        compact(log.where(is_compacted)).select(*log.columns)
    )


def cleanup_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report each partition's message and byte counts before and after cleanup, and its retained offset range."""

    def build_size_aggs(suffix: str) -> list[Column]:
        return [
            F.count("*").alias(f"messages_{suffix}"),
            F.sum(message_size_bytes()).alias(f"bytes_{suffix}"),
        ]

    after_stats = after.groupBy(*PARTITION).agg(
        *build_size_aggs("after"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    report = (
        before.groupBy(*PARTITION)
        .agg(*build_size_aggs("before"))
        .join(after_stats, list(PARTITION), "left")
    )
    return report.fillna(0, ["messages_after", "bytes_after"])
