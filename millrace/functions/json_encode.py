"""JSON serialization of records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Short escape sequences. The backslash must come first to avoid double-escaping the others.
_SHORT_ESCAPES = {
    "\\": r"\\",
    '"': r"\"",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}

# Control characters, and characters that are unsafe inside HTML or JavaScript source.
_UNSAFE_CHARS = [*map(chr, range(0x20)), "<", ">", "&", "\u2028", "\u2029"]

_ESCAPES = _SHORT_ESCAPES | {
    char: rf"\u{ord(char):04x}" for char in _UNSAFE_CHARS if char not in _SHORT_ESCAPES
}
_NEEDS_ESCAPE = "[" + "".join(rf"\x{{{ord(char):x}}}" for char in _ESCAPES) + "]"


def encode_json(record: Column) -> Column:
    """Serialize a record as a UTF-8 JSON message value, with fields in schema order."""
    return F.to_json(record).cast("binary")


def to_canonical_json(record: Column, schema: StructType) -> Column:
    """Serialize a flat record of strings and integers as compact JSON with sorted keys.

    The output is deterministic and safe to embed in a web page.
    """
    members = []
    for name in sorted(schema.names):
        is_string = isinstance(schema[name].dataType, StringType)
        value = json_string(record[name]) if is_string else record[name].cast("string")
        members.append(F.concat(F.lit(f'"{name}":'), value))
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def json_string(text: Column) -> Column:
    """Escape and quote ``text`` as a JSON string."""
    escaped = text
    for char, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(escape))
    return F.concat(
        F.lit('"'),
        F.when(text.rlike(_NEEDS_ESCAPE), escaped).otherwise(text),
        F.lit('"'),
    )
