"""Column expressions for the message envelope: position, size and headers.

They reference the columns of :data:`millrace.schemas.MESSAGE` by name.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import byte_count
from millrace.functions.text import decode_utf8
from millrace.schemas import HEADERS


def position_label() -> Column:
    """Format the message position as ``topic[partition]@offset``."""
    partition = F.col("partition_no").cast("string")
    offset = F.col("msg_offset").cast("string")
    return F.concat("topic", F.lit("["), partition, F.lit("]@"), offset)


def message_size_bytes() -> Column:
    """Return the combined key and value size in bytes, excluding headers."""
    return byte_count("msg_key").cast("long") + byte_count("msg_value")


def header_count() -> Column:
    return F.coalesce(F.array_size("headers"), F.lit(0))


def header_text(name: Column | str) -> Column:
    """Return the value of the last header called ``name`` as a string.

    A null header value becomes "". The result is null if the header is missing or is not valid UTF-8.
    """
    index_from_end = F.array_position(
        F.reverse("headers.header_key"), F.lit(name)
    ).cast("int")
    value = F.element_at("headers.header_value", -index_from_end)
    return F.when(index_from_end > 0, decode_utf8(F.coalesce(value, F.lit(b""))))


def header_map() -> Column:
    """Return all headers as a map from name to :func:`header_text`, dropping headers with a null name."""
    names = F.array_distinct(F.array_compact("headers.header_key"))
    return F.map_from_arrays(names, F.transform(names, header_text))


def message_id() -> Column:
    """Return the producer-assigned message ID, which is stable across retries."""
    return header_text("message-id")


def build_headers(values: Mapping[str, Column | str]) -> Column:
    """Build a header array from a mapping of names to values. Plain strings are treated as literals."""
    entries = [
        F.struct(F.lit(name), F.lit(value).cast("binary"))
        for name, value in values.items()
    ]
    return F.array(*entries).cast(HEADERS)


def with_message_id(value: Column) -> Column:
    """Return the headers, appending a ``message-id`` header unless :func:`message_id` already equals ``value``."""
    updated_headers = F.concat(
        F.coalesce("headers", build_headers({})), build_headers({"message-id": value})
    )
    return F.when(message_id() == value, F.col("headers")).otherwise(updated_headers)
