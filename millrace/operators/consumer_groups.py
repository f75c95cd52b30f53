"""Consumer group analysis: committed offsets, lag and read history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import message_size_bytes
from millrace.functions.offsets import (
    unread_offsets_filter,
    offset_range_filter,
    partition_name,
)
from millrace.functions.times import millis_between, period_index, period_start
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import with_messages_below
from millrace.operators.ordered import (
    as_of_join,
    running_max,
    with_row_number,
    last_non_null,
    with_running_aggregates,
    total,
)
from millrace.operators.partitions import configured_partitions
from millrace.operators.retention import is_expired, retention_limits
from millrace.schemas import GROUP_PARTITION, PARTITION, POSITION
from millrace.sources.storage import materialize

_LAG_PERIOD = timedelta(minutes=10)


def subscriptions(commits: DataFrame) -> DataFrame:
    """Return each group's subscriptions, defined as every topic it has ever committed to."""
    return commits.select("group_id", "topic").distinct()


def positions(commits: DataFrame) -> DataFrame:
    """Return each group's latest ``committed`` offset per partition. Null means the offset was deleted."""
    return commits.groupBy(*GROUP_PARTITION).agg(
        F.max_by("next_offset", "commit_seq").alias("committed")
    )


def positions_from_reads(reads: DataFrame) -> DataFrame:
    """Derive the next offset to read per group and partition from its reads. Rereads never lower it."""
    return reads.groupBy(*GROUP_PARTITION).agg(
        (F.max("msg_offset") + 1).alias("committed"),
        F.max("read_at").alias("last_read_at"),
    )


def fill_missing_partitions(
    known_positions: DataFrame, topic_configs: DataFrame
) -> DataFrame:
    """Add a null-filled row for each configured partition of a group's topics that has no position."""
    expected_partitions = lookup_join(
        subscriptions(known_positions), configured_partitions(topic_configs), ["topic"]
    )
    return known_positions.join(expected_partitions, list(GROUP_PARTITION), "full")


def group_view(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per message and subscribed group, with the ``committed`` offset and an ``unread`` flag."""
    group_messages = lookup_join(log, subscriptions(commits), ["topic"])
    is_unread = F.col("committed").isNull() | (
        F.col("msg_offset") >= F.col("committed")
    )
    return lookup_join(
        group_messages, positions(commits), GROUP_PARTITION, "left"
    ).withColumn("unread", is_unread)


def unread_messages(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the unread rows of :func:`group_view`. The scan skips unsubscribed topics and fully consumed offsets."""
    group_counts = (
        subscriptions(commits).groupBy("topic").agg(F.count("*").alias("groups"))
    )
    min_committed = F.when(
        F.count("committed") == F.first("groups"), F.min("committed")
    ).alias("passed")
    partition_rows = (
        positions(commits)
        .join(group_counts, "topic")
        .groupBy("topic", partition_name())
        .agg(min_committed)
        .collect()
    )
    is_subscribed = F.col("topic").isin(sorted({row.topic for row in partition_rows}))
    min_offsets = {
        partition: offset
        for _, partition, offset in partition_rows
        if offset is not None
    }
    return (
        group_view(
            log.where(is_subscribed & unread_offsets_filter(min_offsets)), commits
        )
        .where("unread")
        .drop("unread")
    )


def compute_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition: messages, bytes and oldest unread timestamp."""
    is_unread = F.col("unread")
    return (
        group_view(log, commits)
        .groupBy(*GROUP_PARTITION, "committed")
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.count_if(is_unread).alias("lag_messages"),
            F.sum(F.when(is_unread, message_size_bytes()).otherwise(0)).alias(
                "lag_bytes"
            ),
            F.min(F.when(is_unread, F.col("created_at"))).alias("oldest_unread_at"),
        )
    )


def compute_lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the log end offset and the group's offset lag at the time of each commit.

    Periods in which a partition has no commit are pre-aggregated to their highest offset before the shuffle.
    """
    offset_commits = commits.where(F.col("next_offset").isNotNull())
    commit_periods = offset_commits.select(
        *PARTITION,
        period_index("committed_at", _LAG_PERIOD).alias("period"),
        F.lit(1).alias("probed")
    )
    message_periods = log.select(
        *POSITION, "created_at", period_index("created_at", _LAG_PERIOD).alias("period")
    )
    effective_time = F.when(F.col("probed") == 1, F.col("created_at")).otherwise(
        period_start(F.col("period"), _LAG_PERIOD)
    )
    end_offsets = (
        lookup_join(
            message_periods, commit_periods.distinct(), [*PARTITION, "period"], "left"
        )
        .groupBy(*PARTITION, effective_time.alias("committed_at"))
        .agg((F.max("msg_offset") + 1).alias("reached"))
    )
    matched = as_of_join(
        offset_commits,
        materialize(end_offsets),
        PARTITION,
        "committed_at",
        end_offset=running_max("reached"),
    )
    offset_lag = F.col("end_offset") - F.least("next_offset", "end_offset")
    return matched.select(
        "commit_seq",
        *GROUP_PARTITION,
        "committed_at",
        "end_offset",
        offset_lag.alias("offset_lag")
    )


def find_rewinds(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewound a group's offset and count the stored messages each causes it to reprocess."""
    # Wrap the offset in a struct so a deleted offset counts as the previous commit; a plain null would be skipped.
    with_previous = with_running_aggregates(
        commits,
        GROUP_PARTITION,
        ["commit_seq"],
        before=last_non_null(F.struct("next_offset")),
    )
    columns = [
        "commit_seq",
        *GROUP_PARTITION,
        "committed_at",
        "previous_offset",
        "next_offset",
    ]
    bounds = (
        with_previous.withColumn("previous_offset", F.col("before.next_offset"))
        .where(F.col("next_offset") < F.col("previous_offset"))
        .select(
            *columns,
            F.explode(F.array("next_offset", "previous_offset")).alias("bound")
        )
    )
    return (
        with_messages_below(materialize(bounds), log, "bound")
        .groupBy(*columns)
        .agg(
            (F.max("messages_below") - F.min("messages_below")).alias("messages_again")
        )
    )


def unread_at_risk(
    log: DataFrame, commits: DataFrame, topic_configs: DataFrame
) -> DataFrame:
    """Count unread messages per group and topic, and how many of them time-based retention is about to delete."""
    with_retention = lookup_join(log, retention_limits(topic_configs), ["topic"])
    per_partition = (
        group_view(
            with_retention.withColumn(
                "expired", is_expired(F.col("retention_ms"), log)
            ),
            commits,
        )
        .where("unread")
        .groupBy(*GROUP_PARTITION)
        .agg(F.count("*").alias("waiting"), F.count_if("expired").alias("lost"))
    )
    per_topic = per_partition.groupBy("group_id", "topic").agg(
        F.sum("waiting").alias("unread"),
        F.sum("lost").alias("unread_expired"),
        F.count_if(F.col("lost") > 0).cast("int").alias("partitions_hit"),
    )
    valid_subscriptions = subscriptions(commits).join(topic_configs, "topic", "semi")
    return valid_subscriptions.join(per_topic, ["group_id", "topic"], "left").fillna(0)


def audit_reads(log: DataFrame, reads: DataFrame) -> DataFrame:
    """Count redelivered messages, out-of-order reads and skipped messages per group and partition."""
    distinct_reads = materialize(
        reads.distinct().select(*GROUP_PARTITION, "msg_offset", "read_at")
    )
    with_previous = with_running_aggregates(
        distinct_reads,
        GROUP_PARTITION,
        ["read_at", "msg_offset"],
        before=last_non_null("msg_offset"),
    )
    per_offset = (
        with_previous.groupBy("group_id", *POSITION)
        .agg(
            F.count("*").alias("times"),
            F.count_if(F.col("msg_offset") < F.col("before")).alias("backward"),
        )
        .join(
            log.select(*POSITION, F.lit(True).alias("stored")), list(POSITION), "left"
        )
    )
    summary = materialize(
        per_offset.groupBy(*GROUP_PARTITION).agg(
            F.sum("times").alias("reads"),
            F.count("*").alias("offsets_read"),
            F.count_if(F.col("times") > 1).alias("redelivered"),
            F.sum("backward").alias("backward_steps"),
            F.count("stored").alias("stored_and_read"),
            F.min("msg_offset").alias("from_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
        )
    )
    in_range_counts = (
        filter_by_offset_ranges(log, summary)
        .groupBy(*GROUP_PARTITION)
        .agg(F.count("*").alias("passed"))
    )
    skipped = F.coalesce("passed", F.lit(0)) - F.col("stored_and_read")
    return summary.join(in_range_counts, list(GROUP_PARTITION), "left").select(
        *GROUP_PARTITION,
        "reads",
        "offsets_read",
        "redelivered",
        "backward_steps",
        skipped.alias("skipped")
    )


def find_handovers(reads: DataFrame) -> DataFrame:
    """Find partition reassignments between group members, with the pause duration and number of reread offsets.

    A *session* is a run of consecutive reads by one member. An offset counts as reread if an earlier session read it.
    """
    order_by = ["read_at", "msg_offset", "member_id"]
    session_keys = [*GROUP_PARTITION, "handover_no"]
    distinct_reads = materialize(reads.where(F.col("member_id").isNotNull()).distinct())
    with_previous = with_running_aggregates(
        distinct_reads,
        GROUP_PARTITION,
        order_by,
        before=last_non_null(F.struct("member_id", "read_at")),
    )
    member_changed = F.col("before.member_id") != F.col("member_id")
    flagged_reads = materialize(
        with_previous.withColumn("before", F.when(member_changed, F.col("before")))
    )

    is_handover = F.col("before").isNotNull()
    with_handover_count = with_running_aggregates(
        flagged_reads, GROUP_PARTITION, order_by, earlier=total(is_handover.cast("int"))
    )
    handover_details = F.struct(
        F.col("before.member_id").alias("from_member"),
        F.col("member_id").alias("to_member"),
        F.col("read_at").alias("taken_at"),
        F.col("msg_offset").alias("first_offset"),
        millis_between("before.read_at", "read_at").alias("pause_ms"),
    )
    per_offset = materialize(
        with_handover_count.withColumn(
            "handover_no", F.zeroifnull("earlier") + is_handover.cast("int")
        )
        .groupBy(*session_keys, "msg_offset")
        .agg(
            F.count("*").alias("reads"),
            F.max(F.when(is_handover, handover_details)).alias("opening"),
        )
    )
    first_sessions = per_offset.groupBy("group_id", *POSITION).agg(
        F.min("handover_no").alias("handover_no")
    )
    reread_count = F.count("reads") - F.count_if(F.col("reads").isNull())
    return (
        per_offset.unionByName(first_sessions, allowMissingColumns=True)
        .where(F.col("handover_no") > 0)
        .groupBy(*session_keys)
        .agg(
            F.max("opening").alias("opening"),
            F.sum("reads").alias("reads"),
            reread_count.alias("offsets_again"),
        )
        .select(*session_keys, "opening.*", "reads", "offsets_again")
    )


def read_delays(log: DataFrame, reads: DataFrame) -> DataFrame:
    """Compute the latency from creation to first read, in milliseconds, per group and message."""
    first_reads = reads.groupBy("group_id", *POSITION).agg(
        F.min("read_at").alias("read_at")
    )
    return first_reads.join(log, list(POSITION)).select(
        "group_id", *POSITION, millis_between("created_at", "read_at").alias("delay_ms")
    )


def committed_ranges(commits: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the offset range spanned by commits in ``[start, end)``, per group and partition."""
    commits_in_window = commits.where(
        (F.col("committed_at") >= start) & (F.col("committed_at") < end)
    )
    return commits_in_window.groupBy(*GROUP_PARTITION).agg(
        F.min("next_offset").alias("from_offset"),
        F.max("next_offset").alias("until_offset"),
    )


def filter_by_offset_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each message once per group whose range ``[from_offset, until_offset)`` contains it.

    Each partition's overall bounds are pushed down to the scan, which skips the row groups outside them.
    """
    offset = F.col("msg_offset")
    ranges = ranges.select(*GROUP_PARTITION, "from_offset", "until_offset").where(
        "from_offset < until_offset"
    )
    partition_bounds = (
        ranges.groupBy(partition_name())
        .agg(F.min("from_offset"), F.max("until_offset"))
        .collect()
    )
    pruned_log = log.where(
        offset_range_filter(
            {partition: (start, stop) for partition, start, stop in partition_bounds}
        )
    )
    return (
        lookup_join(pruned_log, ranges, PARTITION)
        .where((offset >= F.col("from_offset")) & (offset < F.col("until_offset")))
        .select("group_id", *log.columns)
    )


def replay(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages in each range in offset order, with a 1-based ``replay_no``."""
    numbered = with_row_number(
        filter_by_offset_ranges(log, ranges),
        GROUP_PARTITION,
        ["msg_offset"],
        "replay_no",
        start=1,
    )
    return numbered.sortWithinPartitions(*GROUP_PARTITION, "msg_offset")
