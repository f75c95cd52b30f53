"""Indexes that map log offsets to Parquet files, so that a stream can seek to an offset without a scan.

Spark computes an index from the position columns alone. It has one entry per file and partition, plus a few per
micro-batch to be read, and is stored as JSON in a numbered directory.
"""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.offsets import Offsets, partition_name
from millrace.operators.offsets import offset_block
from millrace.operators.ordered import with_running_aggregates, total
from millrace.schemas import PARTITION
from millrace.sources.batch_table import BatchFolder
from millrace.sources.storage import materialize, scratch_scope

# Parquet readers ignore files whose names start with an underscore.
INDEX_FILE = "_index.json"


class FileSpan(NamedTuple):
    """The offset range of one partition within one file. ``size`` is its share of the file's bytes."""

    file: str
    partition: str
    first_offset: int
    end_offset: int
    messages: int
    lowest_seq: int | None
    size: int


class BatchBoundary(NamedTuple):
    """A candidate batch end offset, with the message count and bytes since the partition's previous boundary."""

    partition: str
    end_offset: int
    messages: int
    size: int


class LogIndex(NamedTuple):
    """One numbered index of a log. Indexes ``since`` through ``number`` together describe the whole log.

    ``ends`` holds the end offsets of the whole log, ``cuts`` holds the batch boundaries in read order, and ``note``
    holds writer-defined metadata.
    """

    number: int
    since: int
    ends: Offsets
    spans: Sequence[FileSpan]
    cuts: Sequence[BatchBoundary]
    note: dict

    def to_json(self) -> str:
        return json.dumps(self._asdict())

    @classmethod
    def from_json(cls, text: str | bytes) -> "LogIndex":
        index = cls(**json.loads(text))
        return index._replace(
            spans=[FileSpan(*span) for span in index.spans],
            cuts=[BatchBoundary(*boundary) for boundary in index.cuts],
        )


def load_index(indexes: BatchFolder, index_number: int) -> LogIndex:
    return LogIndex.from_json(indexes.batch_folder(index_number).read_text(INDEX_FILE))


def load_latest_index(indexes: BatchFolder) -> LogIndex | None:
    index_numbers = indexes.batch_ids()
    return load_index(indexes, index_numbers[-1]) if index_numbers else None


def compute_file_spans(log_df: DataFrame, file_col: Column) -> list[FileSpan]:
    """Compute the file spans of a Parquet scan. ``file_col`` is the name readers use to locate each row's file."""
    spans_df = log_df.groupBy(file_col, partition_name()).agg(
        F.min("msg_offset"),
        F.max("msg_offset") + 1,
        F.count("*"),
        F.min("send_seq"),
        F.max("_metadata.file_size"),
    )
    spans = sorted(FileSpan(*row) for row in spans_df.collect())
    messages_per_file = count_messages_per_file(spans)
    return [
        span._replace(
            size=1 + span.size * span.messages // messages_per_file[span.file]
        )
        for span in spans
    ]


def count_messages_per_file(spans: Iterable[FileSpan]) -> Counter:
    counts = Counter()
    for span in spans:
        counts[span.file] += span.messages
    return counts


def get_file_end_boundaries(spans: Iterable[FileSpan]) -> list[BatchBoundary]:
    """Return a boundary at the end of each span. Sizes assume non-overlapping offset ranges, as in sorted files."""
    return _interleave_boundaries(
        [
            BatchBoundary(span.partition, span.end_offset, span.messages, span.size)
            for span in spans
        ]
    )


def get_deleted_tail_boundaries(
    spans: Iterable[FileSpan], end_offsets: Offsets
) -> list[BatchBoundary]:
    """Return empty boundaries at the ``end_offsets`` of partitions whose last messages were deleted.

    Without them a reader would never reach the end offset, and would search every later index for the deleted
    messages on every batch.
    """
    span_ends = {(span.partition, span.end_offset) for span in spans}
    return [
        BatchBoundary(*end, messages=0, size=0)
        for end in sorted(end_offsets.items() - span_ends)
    ]


def compute_boundaries_by_count(
    log_df: DataFrame, interval: int, avg_message_bytes: float, limit: int
) -> list[BatchBoundary]:
    """Compute the first ``limit`` boundaries, about ``interval`` messages apart and always less than twice that.

    The input need not be sorted. Counts are pre-aggregated by offset block before the shuffle, and only the position
    columns are read.
    """
    block = offset_block(interval.bit_length() - 1).alias("block")
    blocks_df = log_df.groupBy(*PARTITION, block).agg(
        F.count("*").alias("messages"), F.max("msg_offset").alias("last")
    )
    with scratch_scope():
        cumulative_df = with_running_aggregates(
            materialize(blocks_df), PARTITION, ["block"], earlier=total("messages")
        )
        boundary_no = F.call_function(
            "div", F.zeroifnull("earlier"), F.lit(interval)
        ).alias("cut_no")
        boundaries_df = cumulative_df.groupBy(partition_name(), boundary_no).agg(
            F.max("last") + 1, F.sum("messages")
        )
        rows = boundaries_df.orderBy("cut_no").drop("cut_no").take(limit)
    return _interleave_boundaries(
        [
            BatchBoundary(partition, end, count, round(count * avg_message_bytes))
            for partition, end, count in rows
        ]
    )


def _interleave_boundaries(boundaries: Sequence[BatchBoundary]) -> list[BatchBoundary]:
    """Order boundaries so that all partitions advance in proportion to their message counts."""
    totals, preceding_counts = Counter(), {}
    for boundary in sorted(boundaries):
        preceding_counts[boundary] = totals[boundary.partition]
        totals[boundary.partition] += boundary.messages
    return sorted(
        boundaries,
        key=lambda boundary: (
            preceding_counts[boundary] / totals[boundary.partition],
            boundary,
        ),
    )
