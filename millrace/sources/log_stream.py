"""Streaming source for a Parquet-backed message log that tracks an offset per partition.

Spark's file source tracks files and processes them by age. This source tracks offsets, like a message broker consumer:

* Each partition is delivered in offset order across batches, regardless of file timestamps or row order.
* A reader can start at any offset and skips files that contain only earlier offsets.
* Files may be rewritten or deleted between batches. The reader resumes at the next available message.

Tasks read only the required columns, as Arrow batches. Row groups are pruned using Parquet's min/max statistics for
the position columns.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.offsets import Offsets, parse_partition_name
from millrace.limits import TRIGGER_BYTES
from millrace.schemas import (
    LONG,
    LOW_WATERMARK,
    PARTITION,
    POSITION,
    STORED_MESSAGE,
    struct_of,
)
from millrace.sources.batch_table import BATCH, BatchFolder
from millrace.sources.log_index import INDEX_FILE, LogIndex
from millrace.sources.python_sources import (
    list_entries,
    resolve_uri,
    open_stream,
    get_source_settings,
)

_STREAM_SCHEMA = struct_of(STORED_MESSAGE, **{LOW_WATERMARK: LONG})
_POSITION_ARROW_SCHEMA = to_arrow_schema(
    StructType([_STREAM_SCHEMA[name] for name in POSITION])
)
_BYTES_PER_TASK = 128 << 20
_ROWS_PER_ARROW_BATCH = 4096
_POSITIONS_PER_ARROW_BATCH = 1 << 18


def stream_from_offsets(
    indexes: BatchFolder,
    topics: Sequence[str] = (),
    positions: Offsets | None = None,
    columns: Sequence[str] = tuple(STORED_MESSAGE.names),
    max_messages: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Stream the messages covered by current and future ``indexes``, optionally filtered to ``topics``.

    A new query starts at ``positions``, defaulting to each partition's earliest message. A restarted query resumes
    from its checkpoint. Each batch ends at the last boundary within ``TRIGGER_BYTES`` and ``max_messages``, and a
    query receives at most ``max_batches`` batches.

    ``columns`` may include ``low_watermark``: the lowest unread ``send_seq`` of an append that the batch only
    partially consumed. It is null if the batch ends on an append boundary.
    """
    spark = indexes.folder.spark
    return open_stream(
        spark,
        _LogSource,
        StructType([_STREAM_SCHEMA[name] for name in columns]),
        root=indexes.folder.uri(),
        topics=list(topics),
        positions=positions or {},
        max_bytes=TRIGGER_BYTES.of(spark),
        max_messages=max_messages or math.inf,
        batches_left=math.inf if max_batches is None else max_batches,
    )


class _LogSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "millrace_log"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _LogReader(schema, **get_source_settings(self))


@dataclass
class _RowGroupSplit(InputPartition):
    """Input split covering every ``step``-th row group of a file from ``first``, with per-partition offset ranges."""

    uri: str
    first: int
    step: int
    ranges: dict[str, tuple[int, int]]
    low_watermark: int | None


@dataclass
class _LogReader(DataSourceStreamReader):
    """Stream reader that advances ``positions`` each time it offers a batch to Spark."""

    schema: StructType
    root: str
    topics: list[str]
    positions: Offsets
    max_bytes: int
    max_messages: float
    batches_left: float

    def __post_init__(self):
        self._initial = dict(self.positions)
        self._last_loaded: LogIndex | None = None

    def initialOffset(self) -> Offsets:
        return self._initial

    def latestOffset(self) -> Offsets:
        end_offsets, message_count, total_bytes = {}, 0, 0
        unread_indexes = self._indexes_from(self.positions) if self.batches_left else []
        for boundary in (
            boundary for index in unread_indexes for boundary in index.cuts
        ):
            if self._is_unread(boundary.partition, boundary.end_offset, self.positions):
                message_count = message_count + boundary.messages
                total_bytes = total_bytes + boundary.size
                if end_offsets and (
                    message_count > self.max_messages or total_bytes > self.max_bytes
                ):
                    break
                end_offsets[boundary.partition] = boundary.end_offset
        self.batches_left -= bool(end_offsets)
        self.positions = dict(sorted((self.positions | end_offsets).items()))
        return self.positions

    def partitions(self, start: Offsets, end: Offsets) -> list[_RowGroupSplit]:
        # A restarted query requests its last batch first, which lets a new reader recover its offsets.
        self.positions = end
        batch_ranges = {
            name: (start.get(name, 0), offset)
            for name, offset in end.items()
            if offset > start.get(name, 0)
        }
        ranges, file_sizes, unread_seqs = defaultdict(dict), defaultdict(int), []
        for index in self._indexes_from(start):
            spans = [
                span
                for span in index.spans
                if self._is_unread(span.partition, span.end_offset, start)
            ]
            batch_spans = [
                span
                for span in spans
                if span.partition in batch_ranges
                and span.first_offset < end[span.partition]
            ]
            for span in batch_spans:
                ranges[span.file][span.partition] = batch_ranges[span.partition]
                file_sizes[span.file] += span.size
            if batch_spans:
                unread_seqs += [
                    span.lowest_seq
                    for span in spans
                    if span.end_offset > end.get(span.partition, 0)
                ]
            if all(
                index.ends.get(partition, 0) >= end[partition]
                for partition in batch_ranges
            ):
                break
        low_watermark = min(
            (seq for seq in unread_seqs if seq is not None), default=None
        )
        num_tasks = {
            file: math.ceil(size / _BYTES_PER_TASK) for file, size in file_sizes.items()
        }
        return [
            _RowGroupSplit(
                file if ":" in file else f"{self.root}/{file}",
                first,
                num_tasks[file],
                ranges[file],
                low_watermark,
            )
            for file in ranges
            for first in range(num_tasks[file])
        ]

    def read(self, split: _RowGroupSplit) -> Iterator[pa.RecordBatch]:
        schema, (file_system, path) = to_arrow_schema(self.schema), resolve_uri(
            split.uri
        )
        # Tables partitioned by topic or partition omit that column from their files, so supply it as a constant.
        constants = dict(
            zip(PARTITION, parse_partition_name(min(split.ranges)), strict=True)
        )
        constants[LOW_WATERMARK] = split.low_watermark
        with pq.ParquetFile(
            path, filesystem=file_system, coerce_int96_timestamp_unit="us"
        ) as file:
            stored_columns = [
                name for name in schema.names if name in file.schema_arrow.names
            ]
            for row_group in range(split.first, file.num_row_groups, split.step):
                if not _may_overlap_ranges(
                    file.metadata.row_group(row_group), split.ranges
                ):
                    continue
                position_batches = file.iter_batches(
                    _POSITIONS_PER_ARROW_BATCH, [row_group], POSITION, use_threads=False
                )
                masks = [
                    _build_range_mask(
                        _conform_to_schema(
                            positions, _POSITION_ARROW_SCHEMA, constants
                        ),
                        split.ranges,
                    )
                    for positions in position_batches
                ]
                mask = np.concatenate(masks)
                batches = file.iter_batches(
                    _ROWS_PER_ARROW_BATCH,
                    [row_group],
                    stored_columns,
                    use_threads=False,
                )
                while mask.any():
                    batch = next(batches)
                    messages, mask = (
                        batch.filter(mask[: len(batch)]),
                        mask[len(batch) :],
                    )
                    if len(messages):
                        yield _conform_to_schema(messages, schema, constants)

    def _is_unread(self, partition: str, end_offset: int, positions: Offsets) -> bool:
        is_subscribed = (
            not self.topics or parse_partition_name(partition)[0] in self.topics
        )
        return is_subscribed and end_offset > positions.get(partition, 0)

    def _indexes_from(self, positions: Offsets) -> Iterator[LogIndex]:
        """Yield indexes from the first that ends past ``positions``. Monotonic end offsets allow a binary search."""

        def has_unread(index_id: int) -> bool:
            return any(
                self._is_unread(*end, positions)
                for end in self._index(index_id).ends.items()
            )

        names = [entry.base_name for entry in list_entries(*resolve_uri(self.root))]
        latest_id = max(
            (
                int(name.partition("=")[2])
                for name in names
                if name.startswith(f"{BATCH}=")
            ),
            default=None,
        )
        if latest_id is not None and has_unread(latest_id):
            index_ids = range(self._index(latest_id).since, latest_id + 1)
            yield from map(
                self._index, index_ids[bisect_left(index_ids, True, key=has_unread) :]
            )

    def _index(self, index_id: int) -> LogIndex:
        if not self._last_loaded or self._last_loaded.number != index_id:
            file_system, path = resolve_uri(self.root)
            with file_system.open_input_stream(
                f"{path}/{BATCH}={index_id}/{INDEX_FILE}"
            ) as file:
                self._last_loaded = LogIndex.from_json(file.readall())
        return self._last_loaded


def _may_overlap_ranges(
    row_group: pq.RowGroupMetaData, ranges: dict[str, tuple[int, int]]
) -> bool:
    """Return whether a row group's statistics overlap any offset range. Columns without statistics always match."""
    column_stats = {
        column.path_in_schema: column.statistics
        for column in map(row_group.column, range(row_group.num_columns))
    }

    def overlaps(name: str, lower_bound: int | bytes, upper_bound: int | bytes) -> bool:
        stats = column_stats.get(name)
        return (
            stats is None
            or not stats.has_min_max
            or (stats.min_raw <= upper_bound and lower_bound <= stats.max_raw)
        )

    def may_match(topic: str, partition_no: int, start: int, stop: int) -> bool:
        return all(
            map(
                overlaps,
                POSITION,
                (topic.encode(), partition_no, start),
                (topic.encode(), partition_no, stop - 1),
            )
        )

    return row_group.num_rows > 0 and any(
        may_match(*parse_partition_name(name), *offsets)
        for name, offsets in ranges.items()
    )


def _build_range_mask(
    positions: pa.RecordBatch, ranges: dict[str, tuple[int, int]]
) -> np.ndarray:
    """Return a mask of rows within their partition's offset range. Ranges are looked up per partition, not per row."""
    topics = positions["topic"].dictionary_encode()
    topic_names = topics.dictionary.to_pylist()
    offsets = positions["msg_offset"].to_numpy()
    partition_keys = (
        topics.indices.to_numpy().astype(np.int64) << 32
        | positions["partition_no"].to_numpy()
    )
    unique_keys, inverse_indices = np.unique(partition_keys, return_inverse=True)
    bounds = [
        ranges.get(f"{topic_names[key >> 32]}:{key & 0xFFFFFFFF}", (0, 0))
        for key in unique_keys.tolist()
    ]
    starts, stops = np.array(bounds, np.int64).reshape(-1, 2)[inverse_indices].T
    return (starts <= offsets) & (offsets < stops)


def _conform_to_schema(
    messages: pa.RecordBatch, schema: pa.Schema, constants: dict
) -> pa.RecordBatch:
    """Cast ``messages`` to ``schema``, filling missing columns from ``constants`` or with null."""

    def build_column(field: pa.Field) -> pa.Array:
        if field.name in messages.schema.names:
            return messages[field.name].cast(field.type)
        return pa.repeat(
            pa.scalar(constants.get(field.name), field.type), len(messages)
        )

    return pa.record_batch(list(map(build_column, schema)), schema=schema)
