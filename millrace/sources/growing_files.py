"""Tail append-only text files from byte offsets, which Spark's text source does not support.

Only a line feed terminates a line, and a line belongs to the byte range that contains its line feed. A file can therefore
be split across tasks or batches at any offset, and a partially written line is not read until it is complete.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from millrace.errors import OutOfOrderError
from millrace.limits import TRIGGER_BYTES, get_shuffle_partitions
from millrace.schemas import BINARY, LONG, STRING, struct_of
from millrace.sources.python_sources import (
    list_entries,
    resolve_uri,
    open_stream,
    get_source_settings,
)
from millrace.sources.settings_tables import create_literal_table
from millrace.sources.storage import Folder

SPLIT_BYTES = 16 << 20

_FILES_SCHEMA = struct_of(file_name=STRING, length=LONG)
_LINES_SCHEMA = struct_of(file_name=STRING, byte_offset=LONG, line_text=BINARY)
_READ_BACK_BYTES = 1 << 16
# Cap the splits per task because opening a file has a fixed cost, however few bytes are read.
_SPLITS_PER_TASK = 256


def stream_lines(folder: Folder, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Stream the complete lines of all files under a directory, which need not exist yet.

    Each row has the relative ``file_name``, the ``byte_offset`` at which the line starts, and the ``line_text`` without
    its line feed. A running query picks up new files and appended lines, reads each file in order, and checkpoints a
    byte offset per file. Names that start with a dot or an underscore are ignored. A file may be deleted once it has
    been read, but truncating one fails the query.

    Each task reads up to ``split_bytes`` of new data, either from one file or from the tails of several.
    """
    limits = {"piece_bytes": split_bytes, "max_bytes": TRIGGER_BYTES.of(folder.spark)}
    return _as_text(
        open_stream(
            folder.spark, _LinesSource, _LINES_SCHEMA, root=folder.uri(), **limits
        )
    )


def list_file_lengths(folder: Folder) -> DataFrame:
    """Return the URI (``file_name``) and ``length`` of each file under a directory, or no rows if it is missing."""
    if not folder.exists():
        return create_literal_table(folder.spark, [], _FILES_SCHEMA)
    files_df = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.path)
    )
    return files_df.select(F.col("_metadata.file_path").alias("file_name"), "length")


def read_lines_from_positions(
    files_df: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the complete lines between each file's ``position`` and ``length``, with line feeds and ``byte_offset``."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, length, start in zip(*batch.to_pydict().values(), strict=True):
                file_system, path = resolve_uri(uri)
                with file_system.open_input_file(path) as file:
                    yield _read_lines_ending_in_range(
                        file, uri, start, min(start + split_bytes, length)
                    )

    split_starts = F.explode(
        F.sequence("position", F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits_df = files_df.where(F.col("position") < F.col("length")).select(
        "file_name", "length", split_starts
    )
    repartitioned_df = splits_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_name", "start"
    )
    return _as_text(repartitioned_df.mapInArrow(read_splits, _LINES_SCHEMA))


class _LinesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "millrace_lines"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _LinesReader(**get_source_settings(self))


@dataclass
class _FileSplit:
    file_name: str
    start: int
    stop: int


@dataclass
class _SplitGroup(InputPartition):
    """The file splits assigned to one task."""

    pieces: list[_FileSplit]


@dataclass
class _LinesReader(DataSourceStreamReader):
    """A stream reader that plans each micro-batch from a single directory listing. Only tasks open files."""

    root: str
    piece_bytes: int
    max_bytes: int
    positions: dict[str, int] = field(default_factory=dict)

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        end_offsets, remaining_bytes = {}, self.max_bytes
        for name, length in sorted(self._lengths()):
            position = self.positions.get(name, 0)
            if length < position:
                raise OutOfOrderError(
                    f"{name} has shrunk to {length} bytes after {position} were read"
                )
            end_offsets[name] = min(length, position + remaining_bytes)
            remaining_bytes -= end_offsets[name] - position
        self.positions = end_offsets
        return end_offsets

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_SplitGroup]:
        # A restarted query requests its last batch first, which lets a new reader restore its offsets.
        self.positions = end
        splits = (
            _FileSplit(name, split_start, min(split_start + self.piece_bytes, stop))
            for name, stop in end.items()
            for split_start in range(start.get(name, 0), stop, self.piece_bytes)
        )
        return _pack_splits(splits, self.piece_bytes)

    def read(self, partition: _SplitGroup) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_uri(self.root)
        for split in partition.pieces:
            with file_system.open_input_file(f"{root}/{split.file_name}") as file:
                lines = _read_lines_ending_in_range(
                    file, split.file_name, split.start, split.stop
                )
            if len(lines):
                yield lines.set_column(
                    2, "line_text", pc.binary_slice(lines["line_text"], 0, -1)
                )

    def _lengths(self) -> Iterator[tuple[str, int]]:
        file_system, root = resolve_uri(self.root)
        for entry in list_entries(file_system, root, recursive=True):
            relative_path = entry.path.removeprefix(root).lstrip("/")
            if entry.is_file and not any(
                part.startswith((".", "_")) for part in relative_path.split("/")
            ):
                yield relative_path, entry.size


def _pack_splits(splits: Iterable[_FileSplit], max_bytes: int) -> list[_SplitGroup]:
    """Bin-pack small splits into tasks, since each task adds scheduling and metrics overhead per pass over a batch."""
    groups, remaining_bytes = [], 0
    for split in splits:
        size = split.stop - split.start
        if size > remaining_bytes or len(groups[-1].pieces) == _SPLITS_PER_TASK:
            groups.append(_SplitGroup([]))
            remaining_bytes = max_bytes
        groups[-1].pieces.append(split)
        remaining_bytes -= size
    return groups


def _read_lines_ending_in_range(
    file: pa.NativeFile, file_name: str, start: int, stop: int
) -> pa.RecordBatch:
    """Read the lines that end in ``[start, stop)``, scanning backwards only to the beginning of the first one."""
    chunks = [file.read_at(stop - start, start)]
    needs_read_back = b"\n" in chunks[0]
    while needs_read_back and start:
        size = min(start, _READ_BACK_BYTES)
        chunks.append(file.read_at(size, start - size).rpartition(b"\n")[2])
        start = start - len(chunks[-1])
        needs_read_back = len(chunks[-1]) == size
    data = b"".join(reversed(chunks))
    line_offsets = np.append(
        0, 1 + np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    )
    buffers = [None, pa.py_buffer(line_offsets.astype(np.int32)), pa.py_buffer(data)]
    lines = pa.Array.from_buffers(pa.binary(), len(line_offsets) - 1, buffers)
    return pa.record_batch(
        [pa.repeat(file_name, len(lines)), start + line_offsets[:-1], lines],
        _LINES_SCHEMA.names,
    )


def _as_text(lines_df: DataFrame) -> DataFrame:
    """Cast ``line_text`` to string in Spark, which unlike Arrow allows invalid UTF-8 in strings."""
    return lines_df.withColumn("line_text", F.col("line_text").cast("string"))
