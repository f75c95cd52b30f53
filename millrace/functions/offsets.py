"""Per-partition offsets, and offset filters that can be pushed down to a Parquet scan."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offsets keyed by partition name, as formatted by :func:`partition_name`.
Offsets = dict[str, int]

# A half-open offset range [start, stop). None leaves that side unbounded.
Bounds = tuple[int | None, int | None]

# Filters are evaluated per row, so a coarser filter is used above this many partitions or topics.
_MOST_TERMS = 256


def partition_name() -> Column:
    """Format the row's partition as ``topic:partition_no``."""
    return F.concat("topic", F.lit(":"), F.col("partition_no").cast("string"))


def parse_partition_name(partition: str) -> tuple[str, int]:
    topic, _, partition_no = partition.rpartition(":")
    return topic, int(partition_no)


def offset_range_filter(bounds: Mapping[str, Bounds]) -> Column:
    """Build a filter that matches every message within its partition's ``bounds``, possibly with false positives.

    It only compares columns with literals, so predicate pushdown can skip row groups. It is exact for up to
    256 partitions. Above that it falls back to one covering range per topic, or a single range for all topics.
    """
    bounds_by_topic = defaultdict(dict)
    for partition, offset_range in bounds.items():
        topic, partition_no = parse_partition_name(partition)
        bounds_by_topic[topic][partition_no] = offset_range
    if len(bounds_by_topic) > _MOST_TERMS:
        return _covering_range_filter(list(bounds.values()))

    def build_topic_filter(partitions: dict[int, Bounds]) -> Column:
        if len(bounds) > _MOST_TERMS:
            return _covering_range_filter(list(partitions.values()))
        return _balanced_or(
            [
                (F.col("partition_no") == partition_no)
                & _covering_range_filter([offset_range])
                for partition_no, offset_range in partitions.items()
            ]
        )

    return _balanced_or(
        [
            (F.col("topic") == topic) & build_topic_filter(partitions)
            for topic, partitions in bounds_by_topic.items()
        ]
    )


def unread_offsets_filter(positions: Offsets) -> Column:
    """Like :func:`offset_range_filter`, but match messages at or after ``positions`` and those in unlisted partitions.

    Only the ``_MOST_TERMS`` highest positions are applied; the remaining partitions are not filtered.
    """
    top_partitions = sorted(positions, key=positions.get, reverse=True)[:_MOST_TERMS]
    return ~offset_range_filter(
        {partition: (None, positions[partition]) for partition in top_partitions}
    )


def _covering_range_filter(bounds: Sequence[Bounds]) -> Column:
    starts, stops = zip(*bounds, strict=True)
    start_filter = F.lit(True) if None in starts else F.col("msg_offset") >= min(starts)
    return (
        start_filter
        if None in stops
        else start_filter & (F.col("msg_offset") < max(stops))
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since a chain of hundreds of terms can overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _balanced_or(conditions[::2]) | _balanced_or(conditions[1::2])
