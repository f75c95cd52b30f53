"""Read any Parquet table of messages as an offset-ordered log, even though its rows are unordered."""

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.offsets import Offsets, unread_offsets_filter
from millrace.limits import TRIGGER_BYTES
from millrace.operators.offsets import filter_from_positions
from millrace.schemas import MESSAGE, STORED_MESSAGE
from millrace.sources.batch_table import BatchFolder
from millrace.sources.log_index import (
    INDEX_FILE,
    BatchBoundary,
    LogIndex,
    FileSpan,
    compute_boundaries_by_count,
    get_file_end_boundaries,
    load_latest_index,
    compute_file_spans,
)
from millrace.sources.log_stream import stream_from_offsets
from millrace.sources.storage import Folder

# Batches must end on a boundary. This many boundaries keeps each batch at least 7/8 full.
_BOUNDARIES_PER_BATCH = 16
_MOST_CUTS = 200_000


class LogTable:
    """Log view of a table, optionally filtered to ``topics``. Stores indexes in ``index_folder`` and copies no data.

    Each batch reads the row groups that overlap its offset ranges. If the table was written in arrival order, few
    row groups match. If every row group spans the whole log, each batch does a full table scan.

    The table may be partitioned by topic, by partition, or by columns outside the message schema.
    """

    def __init__(
        self, table: Folder, index_folder: Folder, topics: Sequence[str] | None = None
    ):
        self._table = table
        self._topics = None if topics is None else sorted(topics)
        self.indexes = BatchFolder(index_folder)

    def read(self) -> DataFrame:
        messages = self._table.read_parquet(STORED_MESSAGE)
        return (
            messages
            if self._topics is None
            else messages.where(F.col("topic").isin(self._topics))
        )

    def subscribe(
        self,
        positions: Offsets | None = None,
        columns: Sequence[str] = tuple(MESSAGE.names),
    ) -> DataFrame:
        """Stream the table's current messages via :func:`stream_from_offsets`. Resubscribe to pick up new ones."""
        self.index(positions or {})
        return stream_from_offsets(self.indexes, positions=positions, columns=columns)

    def index(self, positions: Offsets, max_messages: int | None = None) -> LogIndex:
        """Return an index of the messages starting at ``positions``, for batches of at most ``max_messages``.

        The saved index is reused while the files and limits are unchanged. The number of boundaries is capped, so
        they may stop before the index's end offsets. Call again from that point to get the next boundaries.
        """
        messages_df = self.read()
        max_bytes = TRIGGER_BYTES.of(self._table.spark)
        files = sorted(messages_df.inputFiles())
        inputs = json.dumps(
            [files, self._table.size(), self._topics, max_messages, max_bytes]
        )
        metadata = {
            "inputs": hashlib.sha256(inputs.encode()).hexdigest(),
            "starts": positions,
        }
        saved_index = load_latest_index(self.indexes)
        if (
            saved_index
            and saved_index.note["inputs"] == metadata["inputs"]
            and _index_covers_positions(saved_index, positions)
        ):
            return saved_index

        unread_df = messages_df.where(unread_offsets_filter(positions))
        spans = (
            compute_file_spans(unread_df, F.col("_metadata.file_path")) if files else []
        )
        end_offsets = {
            span.partition: span.end_offset
            for span in sorted(spans, key=lambda span: span.end_offset)
        }
        index_id = saved_index.number + 1 if saved_index else 0
        boundaries = _compute_boundaries(
            unread_df, positions, spans, max_messages, max_bytes
        )
        index = LogIndex(index_id, index_id, end_offsets, spans, boundaries, metadata)
        self.indexes.commit(
            lambda staging_folder: staging_folder.write_text(
                INDEX_FILE, index.to_json()
            ),
            index_id,
        )
        return index


def is_behind(positions: Offsets, end_offsets: Offsets) -> bool:
    return any(
        positions.get(partition, 0) < end for partition, end in end_offsets.items()
    )


def _index_covers_positions(index: LogIndex, positions: Offsets) -> bool:
    """Return whether the index starts at or before ``positions`` and has boundaries left if messages are unread."""
    has_unread_boundaries = any(
        boundary.end_offset > positions.get(boundary.partition, 0)
        for boundary in index.cuts
    )
    return not is_behind(positions, index.note["starts"]) and (
        has_unread_boundaries or not is_behind(positions, index.ends)
    )


def _compute_boundaries(
    df: DataFrame,
    positions: Offsets,
    spans: Sequence[FileSpan],
    max_messages: int | None,
    max_bytes: int,
) -> list[BatchBoundary]:
    message_count = sum(span.messages for span in spans)
    total_bytes = sum(span.size for span in spans)
    max_messages = max_messages or message_count
    if message_count <= max_messages and total_bytes <= max_bytes:
        return get_file_end_boundaries(spans)
    size_based_interval = max(
        max_bytes * message_count // total_bytes // _BOUNDARIES_PER_BATCH,
        1 + message_count // _MOST_CUTS,
    )
    interval = max(1, min(size_based_interval, max_messages // _BOUNDARIES_PER_BATCH))
    return compute_boundaries_by_count(
        filter_from_positions(df, positions),
        interval,
        total_bytes / message_count,
        _MOST_CUTS + len(spans),
    )
