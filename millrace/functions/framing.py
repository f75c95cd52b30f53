"""Schema registry wire format: magic byte 0, a signed big-endian 4-byte schema ID, then the Avro payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"\0"
FRAME_HEADER_BYTES = 5


def framed(payload: Column, schema_id: int) -> Column:
    """Prefix a payload with the magic byte and writer schema ID. A null payload (tombstone) stays null."""
    return F.concat(F.lit(MAGIC + (schema_id & 0xFFFFFFFF).to_bytes(4, "big")), payload)


def frame_schema_id(value: Column) -> Column:
    """Extract the schema ID, or return null if the value does not start with a complete, valid frame header."""
    has_header = (F.octet_length(value) >= FRAME_HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(MAGIC)
    )
    unsigned_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when(has_header, F.shiftright(F.shiftleft(unsigned_id, 32), 32))


def frame_body(value: Column) -> Column:
    return F.substr(value, F.lit(FRAME_HEADER_BYTES + 1))
