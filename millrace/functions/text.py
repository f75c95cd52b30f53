"""Parsing and formatting of IDs and user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDED_WORD = r"\A\p{IsWhite_Space}*+(\P{IsWhite_Space}++)\p{IsWhite_Space}*+\z"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def extract_single_word(text: Column | str) -> Column:
    """Trim Unicode whitespace, returning null unless exactly one word remains."""
    return F.nullif(F.regexp_extract(text, _PADDED_WORD, 1), F.lit(""))


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("long"))


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad an integer to at least ``width`` characters without truncating. Null becomes an empty string."""
    digits = number.cast("string")
    return (
        F.when(number >= 10**width, digits)
        .when(number >= 0, F.lpad(digits, width, "0"))
        .when(number < 0, F.format_string(f"%0{width}d", number))
        .otherwise("")
    )
