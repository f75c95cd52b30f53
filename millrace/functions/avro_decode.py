"""Avro binary decoding, the one codec step that needs Python.

Where a field starts depends on the fields before it, which column expressions cannot follow through
arrays. An Arrow UDF walks the schema instead and moves the cursors of a whole batch of bodies at once
with NumPy, so the interpreter works per field and not per row.

Writers may use every Avro type. Readers are built from records, arrays, primitives and nullable types.
"""

from collections.abc import Callable, Iterator, Mapping
from copy import copy
from dataclasses import replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from millrace.errors import SchemaError
from millrace.functions.avro_schema import AvroField, AvroType, record_of
from millrace.functions.avro_walk import Walk

# One step of the whole batch costs as much as walking over this many values one by one.
_ROWS_WORTH_A_STEP = 64
# Steps of the whole batch use the interpreter's stack, so below this depth every body is walked on its own.
_DEEPEST_STEP = 64
# A few bytes can claim any number of items that take none. Any number is skipped, but no more than this is returned.
_MOST_EMPTY_ITEMS = 1 << 20

_ARROW_PRIMITIVES = {
    "null": pa.null(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}


def decode_avro(
    body: Column, writer_id: Column, writers: Mapping[int, AvroType], reader: AvroType
) -> Column:
    """Reads each body, written under ``writers[writer_id]``, in the shape of ``reader``.

    The reader must be able to read all of ``writers``. The result is null for a null or damaged body and
    for any other writer id. Bytes after a whole record are ignored.
    """

    @F.arrow_udf(column_type(reader))
    def avro_record(bodies: pa.Array, writer_ids: pa.Array) -> pa.Array:
        batch = _Bodies(bodies)
        parts = [
            (rows, batch.read(rows, writer, reader))
            for rows, writer in _rows_by_writer(writer_ids, writers)
        ]
        return _interleave(parts, batch.bad, _arrow_type(reader))

    return avro_record(body, writer_id)


def is_decodable_avro(
    body: Column, pair_id: Column, pairs: Mapping[int, tuple[AvroType, AvroType]]
) -> Column:
    """Whether each body is undamaged, as :func:`decode_avro` sees it for the writer and reader in ``pairs[pair_id]``.

    No record is built and only a flag returns to the JVM, so one call serves bodies of any number of readers.
    """
    writers = {
        known: _as_read(writer, reader) for known, (writer, reader) in pairs.items()
    }

    @F.arrow_udf("boolean")
    def avro_is_valid(bodies: pa.Array, pair_ids: pa.Array) -> pa.Array:
        batch = _Bodies(bodies)
        is_valid = np.zeros(len(bodies), bool)
        for rows, writer in _rows_by_writer(pair_ids, writers):
            batch.skip(rows, writer)
            is_valid[rows] = ~batch.bad[rows]
        return pa.array(is_valid)

    return avro_is_valid(body, pair_id)


def column_type(reader: AvroType) -> DataType:
    return from_arrow_type(_arrow_type(reader))


class _Bodies:
    """A batch of Avro bodies with one cursor each. ``rows`` always names the bodies to advance.

    A damaged body is marked in ``bad`` and yields placeholders from then on.
    """

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            bodies.offset : bodies.offset + len(bodies) + 1
        ]
        # The padding lets an exhausted cursor read a fixed-width placeholder.
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.bad = np.array(bodies.is_null())

    def read(self, rows: np.ndarray, writer: AvroType, reader: AvroType) -> pa.Array:
        """The next value of each row, written as ``writer``, in the type of ``reader``.

        Beyond schema resolution, an enum can be read as a string, and any value as the bytes that encode it.
        """
        reader = reader.non_null
        if not len(rows):
            return pa.nulls(0, _arrow_type(reader))
        match writer.kind:
            case "union":
                return self._branches(rows, writer, reader)
            case "null":
                return pa.nulls(len(rows), _arrow_type(reader))
            case "string" | "bytes":
                blobs = self._bytes_since(
                    rows, self._advance(rows, self._varints(rows))
                )
                return self._as_text(rows, blobs) if reader.kind == "string" else blobs
            case _ if reader.kind == "bytes":
                starts = self.position[rows]
                self.skip(rows, writer)
                return self._bytes_since(rows, starts)
            case "record":
                return self._records(rows, writer, reader)
            case "array":
                return self._lists(rows, writer.items, reader.items)
            case "enum":
                return pa.array([*writer.symbols, ""]).take(
                    self._choices(rows, len(writer.symbols)) * ~self.bad[rows]
                )
        return pa.array(
            self._numbers(rows, writer).astype(_arrow_type(reader).to_pandas_dtype())
        )

    def skip(self, rows: np.ndarray, writer: AvroType, depth: int = 0) -> None:
        """Steps over the next value of each row, which is checked as if it were read."""
        rows = rows[~self.bad[rows]]
        match writer.kind:
            case _ if writer.width is not None:
                self._advance(rows, writer.width)
            case _ if len(rows) < _ROWS_WORTH_A_STEP or depth > _DEEPEST_STEP:
                for row in rows:
                    self._walk(row, Walk.step_over, writer)
            case "record":
                for field in writer.fields:
                    self.skip(rows, field.type, depth + 1)
            case "array" | "map":
                self._skip_lists(rows, writer, depth + 1)
            case "union":
                chosen = self._choices(rows, len(writer.branches))
                for index, branch in enumerate(writer.branches):
                    self.skip(rows[chosen == index], branch, depth + 1)
            case "enum":
                self._choices(rows, len(writer.symbols))
            case "bytes":
                self._advance(rows, self._varints(rows))
            case "string":
                starts = self._advance(rows, self._varints(rows))
                first, last = np.searchsorted(
                    self._beyond_ascii, [starts, self.position[rows]]
                )
                self._as_text(
                    rows[first < last],
                    self._bytes_since(rows[first < last], starts[first < last]),
                )
            case _:
                self._numbers(rows, writer)

    @cached_property
    def _beyond_ascii(self) -> np.ndarray:
        """The places of the bytes that are not ASCII. Only texts that hold one can fail to be UTF-8."""
        return np.flatnonzero(self.data > 0x7F)

    def _skip_lists(self, rows: np.ndarray, writer: AvroType, depth: int) -> None:
        """Items of a constant width are passed a block at a time, and others one of each list at a time."""
        entry = writer.entry
        left_in_block = self._block_counts(rows, entry)
        while (
            unfinished := (left_in_block > 0) & ~self.bad[rows]
        ).sum() >= _ROWS_WORTH_A_STEP:
            rows = rows[unfinished]
            left_in_block = left_in_block[unfinished]
            if entry.width is None:
                self.skip(rows, entry, depth)
                left_in_block -= 1
            else:
                self._advance(rows, left_in_block * entry.width)
                left_in_block[:] = 0
            left_in_block[left_in_block == 0] = self._block_counts(
                rows[left_in_block == 0], entry
            )
        for row, left in zip(
            rows[unfinished], left_in_block[unfinished].tolist(), strict=True
        ):
            self._walk(row, Walk.step_over, writer, left)

    def _walk(self, row: int, move: Callable, *arguments):
        """Makes one of :class:`Walk`'s moves in one body. The result is None if the body is damaged."""
        walk = Walk(memoryview(self.data)[: self.end[row]], int(self.position[row]))
        try:
            result = move(walk, *arguments)
        except ValueError:
            self.bad[row] = True
            return None
        self.position[row] = walk.position
        return result

    def _numbers(self, rows: np.ndarray, writer: AvroType) -> np.ndarray:
        match writer.kind:
            case "boolean":
                values = self._fixed(rows, np.dtype(np.uint8))
                self._reject(rows[values > 1])
            case "float" | "double":
                values = self._fixed(
                    rows, np.dtype("<f4" if writer.kind == "float" else "<f8")
                )
            case _:
                values = self._varints(rows)
                if writer.kind == "int":
                    self._reject(rows[values != values.astype(np.int32)])
        return values

    def _reject(self, rows: np.ndarray) -> None:
        self.bad[rows] = True

    def _advance(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Moves past ``sizes`` bytes and returns where they start."""
        starts = self.position[rows]
        possible = (sizes >= 0) & (sizes <= self.end[rows] - starts)
        self._reject(rows[~possible])
        self.position[rows] = starts + sizes * possible
        return starts

    def _fixed(self, rows: np.ndarray, dtype: np.dtype) -> np.ndarray:
        starts = self._advance(rows, dtype.itemsize)
        return (
            self.data[starts[:, None] + np.arange(dtype.itemsize)].view(dtype).ravel()
        )

    def _varints(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        unfinished = np.arange(len(rows))
        for shift in range(0, 64, 7):
            active = rows[unfinished]
            byte = self.data[self._advance(active, 1)]
            if shift == 63:
                self._reject(active[byte > 1])
            zigzag[unfinished] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            unfinished = unfinished[byte > 0x7F]
            if not len(unfinished):
                break
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)

    def _bytes_since(self, rows: np.ndarray, starts: np.ndarray) -> pa.Array:
        sizes = self.position[rows] - starts
        offsets = _offsets(sizes)
        content = self.data[
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        )

    def _as_text(self, rows: np.ndarray, blobs: pa.Array) -> pa.Array:
        """Arrow validates UTF-8 for a whole array only, so offenders are found by halving."""
        try:
            return blobs.cast(pa.string())
        except pa.ArrowInvalid:
            if len(rows) == 1:
                self._reject(rows)
                return pa.array([""])
        halves = slice(len(rows) // 2), slice(len(rows) // 2, None)
        return pa.concat_arrays(
            [self._as_text(rows[half], blobs[half]) for half in halves]
        )

    def _records(
        self, rows: np.ndarray, writer: AvroType, reader: AvroType
    ) -> pa.Array:
        wanted = {
            source.name: field
            for field in reader.fields
            if (source := field.source_in(writer))
        }
        columns = {}
        for written in writer.fields:
            if field := wanted.get(written.name):
                columns[field.name] = self.read(rows, written.type, field.type)
            else:
                self.skip(rows, written.type)
        children = [
            (
                columns[f.name]
                if f.name in columns
                else pa.repeat(pa.scalar(f.default, _arrow_type(f.type)), len(rows))
            )
            for f in reader.fields
        ]
        return pa.Array.from_buffers(
            _arrow_type(reader), len(rows), [None], children=children
        )

    def _choices(self, rows: np.ndarray, options: int) -> np.ndarray:
        chosen = self._varints(rows)
        self._reject(rows[(chosen < 0) | (chosen >= options)])
        return chosen

    def _branches(
        self, rows: np.ndarray, writer: AvroType, reader: AvroType
    ) -> pa.Array:
        chosen = self._choices(rows, len(writer.branches))
        parts = []
        for index, branch in enumerate(writer.branches):
            places = np.flatnonzero(chosen == index)
            parts.append((places, self.read(rows[places], branch, reader)))
        return _interleave(parts, self.bad[rows], _arrow_type(reader))

    def _lists(self, rows: np.ndarray, writer: AvroType, reader: AvroType) -> pa.Array:
        if writer.width == 0:
            counts = [
                self._walk(row, Walk.count_empty_items, writer, _MOST_EMPTY_ITEMS) or 0
                for row in rows
            ]
            return pa.ListArray.from_arrays(
                _offsets(counts), self.read(np.repeat(rows, counts), writer, reader)
            )
        parts = [
            (lists, bodies.read(items, writer, reader))
            for bodies, items, lists in self._items(rows, writer)
        ]
        owners = np.concatenate([lists for lists, _ in parts])
        in_list_order = pa.concat_arrays([values for _, values in parts]).take(
            np.argsort(owners, kind="stable")
        )
        return pa.ListArray.from_arrays(
            _offsets(np.bincount(owners, minlength=len(rows))), in_list_order
        )

    def _items(
        self, rows: np.ndarray, item: AvroType
    ) -> Iterator[tuple["_Bodies", np.ndarray, np.ndarray]]:
        """Yields cursors that stand at list items, which the caller must move past, and the list of each.

        First comes the first item of every list, then the second, and so on. When few lists are left, the starts
        of all their remaining items are found in one cheap walk, and those items are yielded together.
        """
        left_in_block = self._block_counts(rows, item)
        unfinished = np.flatnonzero((left_in_block > 0) & ~self.bad[rows])
        while len(unfinished) >= _ROWS_WORTH_A_STEP:
            yield self, rows[unfinished], unfinished
            left_in_block[unfinished] -= 1
            between_blocks = unfinished[left_in_block[unfinished] == 0]
            left_in_block[between_blocks] = self._block_counts(
                rows[between_blocks], item
            )
            unfinished = unfinished[
                (left_in_block[unfinished] > 0) & ~self.bad[rows[unfinished]]
            ]

        starts = [
            self._walk(rows[at], Walk.item_starts, item, int(left_in_block[at])) or []
            for at in unfinished
        ]
        owners = np.repeat(unfinished, [len(found) for found in starts])
        items = copy(self)
        items.position = np.array(
            [start for found in starts for start in found], np.int64
        )
        items.end, items.bad = self.end[rows[owners]], np.zeros(len(owners), bool)
        yield items, np.arange(len(owners)), owners
        self._reject(rows[owners[items.bad]])

    def _block_counts(self, rows: np.ndarray, item: AvroType) -> np.ndarray:
        """A negative count is followed by the block's size in bytes. The items must have room in the body."""
        signed = self._varints(rows)
        sized = rows[signed < 0]
        self._reject(sized[self._varints(sized) < 0])
        counts = np.abs(signed)
        self._reject(rows[counts < 0])
        if item.least_bytes:
            self._reject(
                rows[
                    counts > (self.end[rows] - self.position[rows]) // item.least_bytes
                ]
            )
        return counts


def _rows_by_writer(
    ids: pa.Array, writers: Mapping[int, AvroType]
) -> Iterator[tuple[np.ndarray, AvroType]]:
    numbers = ids.to_numpy(zero_copy_only=False)
    for known in writers.keys() & ids.unique().to_pylist():
        yield np.flatnonzero(numbers == known), writers[known]


def _as_read(writer: AvroType, reader: AvroType) -> AvroType:
    """``writer`` with a string wherever ``reader`` takes its bytes for one. No other value is valid by its reader."""
    reader = reader.non_null
    match writer.kind:
        case "record":
            read = {
                source.name: field.type
                for field in reader.fields
                if (source := field.source_in(writer))
            }
            fields = [
                (
                    AvroField(f.name, _as_read(f.type, read[f.name]))
                    if f.name in read
                    else f
                )
                for f in writer.fields
            ]
            return record_of(*fields)
        case "array":
            return replace(writer, items=_as_read(writer.items, reader.items))
        case "union":
            return replace(
                writer,
                branches=tuple(_as_read(branch, reader) for branch in writer.branches),
            )
        case "bytes":
            return reader
    return writer


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _interleave(
    parts: list[tuple[np.ndarray, pa.Array]], null: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """One array from values and the places they go to; null where ``null`` is set or no value goes."""
    source = np.zeros(len(null), np.int64)
    taken = 1
    for places, _ in parts:
        source[places] = np.arange(taken, taken + len(places))
        taken += len(places)
    source[null] = 0
    return pa.concat_arrays([pa.nulls(1, kind), *(values for _, values in parts)]).take(
        source
    )


def _arrow_type(schema: AvroType) -> pa.DataType:
    schema = schema.non_null
    if schema.kind == "record":
        return pa.struct(
            [(field.name, _arrow_type(field.type)) for field in schema.fields]
        )
    if schema.kind == "array":
        return pa.list_(_arrow_type(schema.items))
    if schema.kind not in _ARROW_PRIMITIVES:
        raise SchemaError(f"a reader cannot return the Avro type {schema.kind}")
    return _ARROW_PRIMITIVES[schema.kind]
