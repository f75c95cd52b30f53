"""Strict JSON decoding with built-in functions only.

``from_json`` alone is too forgiving for message payloads: it turns numbers into strings, ignores text
after the document and matches names in one case only. Decoding therefore has two routes:

* A *plain* document (compact, without escapes, known fields in their declared spelling and type) is
  recognised by a regular expression and handed to ``from_json``. Nearly all traffic goes this way.
* Any other document gets a tag put in front of each of its strings and is parsed into a map of texts.
  The tag tells the string ``"12"`` from the number ``12``, and the map keeps repeated names in order.

On both routes a value that cannot be read is null, while a missing one is its type's zero value.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from millrace.functions.common import let
from millrace.functions.records import fill_nulls_with_zero_values, zero_value
from millrace.functions.text import parse_long, decode_utf8

MALFORMED = "malformed"

_STRING_TAG = "~"
_MEMBERS_TYPE = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Java turns a class of single characters into a bit set, which is faster than a range.
_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(0x20))
_SHORT_INTEGER = r"-?+(?!0\d)\d{1,18}+"
_SIMPLE_SCALAR_PATTERNS = {
    StringType(): rf'"[^"\\{_CONTROL_CHARACTERS}]*+"',
    LongType(): _SHORT_INTEGER,
    DoubleType(): _SHORT_INTEGER + r"(?:\.\d{1,30}+(?:E-?\d{1,2}+)?+)?+",
}

_STRING_BODY = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)


def decode_json(value: Column, schema: StructType, keep: Sequence[str] = ()) -> Column:
    """Reads a record whose fields are all optional; the result is null if the value is bad.

    Names match whatever their ASCII case, the last of a repeated name counts, and unknown names are
    ignored. No type is converted. Fields may be strings, longs, doubles and arrays of such records.

    Naming the fields to ``keep`` saves building the others. Those are still checked.
    """
    kept = StructType([schema[name] for name in keep or schema.names])

    def pruned(record: Column) -> Column:
        return F.when(
            record.isNotNull(),
            F.struct(*[record[name].alias(name) for name in kept.names]),
        )

    def read(text: Column) -> Column:
        parsed = F.from_json(text, kept)
        return (
            F.when(_full_match(text, _complete_value_pattern(schema)), parsed)
            .when(
                _full_match(text, _simple_value_pattern(schema)),
                let(parsed, lambda record: fill_nulls_with_zero_values(record, kept)),
            )
            .otherwise(let(_decode_fallback(text, schema), pruned))
        )

    return let(decode_utf8(value), read)


def is_decodable_json(value: Column, schema: StructType) -> Column:
    """Whether :func:`decode_json` gives a record. A plain document need not be parsed to tell."""

    def check(text: Column) -> Column:
        return F.when(_full_match(text, _simple_value_pattern(schema)), True).otherwise(
            _decode_fallback(text, schema).isNotNull()
        )

    return let(decode_utf8(value), check)


def decode_required_json(value: Column, schema: StructType) -> Column:
    """Reads a record whose fields must all be present under their exact names.

    Gives a struct of ``record`` and ``fault``. The fault is "malformed", or names the first field in
    declared order that is absent or of another type. A JSON null counts as present.
    """

    def outcome(record: Column, fault: Column) -> Column:
        return F.struct(
            F.when(fault.isNull(), record).alias("record"), fault.alias("fault")
        )

    def check(members: Column, record: Column) -> Column:
        fault = F.when(members.isNull(), MALFORMED)
        for name in schema.names:
            fault = fault.when(
                ~F.map_contains_key(members, _STRING_TAG + name),
                f"no value specified for {name}",
            )
            fault = fault.when(record[name].isNull(), f"wrong type for {name}")
        return outcome(record, fault)

    def read_unusual(members: Column) -> Column:
        return let(
            _fields(members, schema, any_case=False),
            lambda record: check(members, record),
        )

    def read(text: Column) -> Column:
        plain = outcome(F.from_json(text, schema), F.lit(None).cast("string"))
        return F.when(
            _full_match(text, _complete_value_pattern(schema)), plain
        ).otherwise(let(_parse_document(text), read_unusual))

    return let(decode_utf8(value), read)


def is_blank(text: Column) -> Column:
    """True for text that holds nothing but JSON white space."""
    return _full_match(text, r"[ \t\r\n]*+")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _simple_value_pattern(kind: DataType) -> str:
    """Pattern for those JSON values of a type that ``from_json`` is sure to read correctly."""
    if isinstance(kind, StructType):
        members = "|".join(
            f'{re.escape(field.name)}":(?:{_simple_value_pattern(field.dataType)}|null)'
            for field in kind
        )
        return _listed(r"\{", f'"(?:{members})', r"\}")
    if isinstance(kind, ArrayType):
        return _listed(r"\[", _simple_value_pattern(kind.elementType), r"\]")
    return _SIMPLE_SCALAR_PATTERNS[kind]


def _complete_value_pattern(kind: DataType) -> str:
    """Pattern for the plain values that have every field, in declared order, and so need no zero values."""
    if isinstance(kind, StructType):
        members = ",".join(
            f'"{re.escape(field.name)}":{_complete_value_pattern(field.dataType)}'
            for field in kind
        )
        return rf"\{{{members}\}}"
    if isinstance(kind, ArrayType):
        return _listed(r"\[", _complete_value_pattern(kind.elementType), r"\]")
    return _SIMPLE_SCALAR_PATTERNS[kind]


def _listed(opening: str, entry: str, closing: str) -> str:
    """Pattern for a comma-separated list. It is possessive, so a long list needs no stack."""
    return f"{opening}(?:{entry}(?:,(?!{closing})|(?={closing})))*+{closing}"


def _decode_fallback(text: Column, schema: StructType) -> Column:
    return let(
        _parse_document(text),
        lambda members: F.when(members.isNotNull(), _build_record(members, schema)),
    )


def _parse_document(text: Column) -> Column:
    """Members of the one JSON object in ``text``, with all strings tagged; null if there is no such object.

    The text is parsed as the first of two array elements. The second has an untagged name, which the text
    cannot imitate, so finding it in place proves that nothing follows the document.
    """
    encodable = F.regexp_replace(text, _UP_TO_LONE_SURROGATE, r"$1\\ufffd")
    tagged = F.regexp_replace(encodable, _STRING_BODY, f'"{_STRING_TAG}$1')
    pair = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(',{"end":0}]')),
        f"array<{_MEMBERS_TYPE}>",
        _STRICT_JSON_OPTIONS,
    )

    def first(parsed: Column) -> Column:
        complete = (F.array_size(parsed) == 2) & F.map_contains_key(
            F.get(parsed, 1), "end"
        )
        return F.when(
            complete, F.coalesce(F.get(parsed, 0), F.create_map().cast(_MEMBERS_TYPE))
        )

    return let(pair, first)


def _build_record(members: Column, schema: StructType) -> Column:
    def whole(record: Column) -> Column:
        return F.when(
            reduce(and_, [record[name].isNotNull() for name in schema.names]), record
        )

    return let(_fields(members, schema, any_case=True), whole)


def _fields(members: Column, schema: StructType, any_case: bool) -> Column:
    def field(name: str, kind: DataType) -> Column:
        pattern = ("(?i)" if any_case else "") + rf"\A{_STRING_TAG}{re.escape(name)}\z"
        texts = F.map_values(F.map_filter(members, lambda key, _: key.rlike(pattern)))
        last = F.try_element_at(texts, F.lit(-1))
        return let(
            last,
            lambda text: F.when(text.isNull(), zero_value(kind)).otherwise(
                _cast_member(text, kind)
            ),
        )

    return F.struct(*[field(f.name, f.dataType).alias(f.name) for f in schema])


def _cast_member(text: Column, kind: DataType) -> Column:
    """A member's text as a value of ``kind``, or null if it has another JSON type or does not fit."""
    if isinstance(kind, StringType):
        return F.when(text.startswith(_STRING_TAG), F.substr(text, F.lit(2)))
    if isinstance(kind, LongType):
        return parse_long(text)
    if isinstance(kind, DoubleType):
        number = text.try_cast("double")
        return F.when(F.abs(number) < float("inf"), number)
    objects = F.when(text.startswith("["), F.from_json(text, f"array<{_MEMBERS_TYPE}>"))
    records = F.transform(
        objects, lambda members: _build_record(members, kind.elementType)
    )
    return let(records, lambda found: F.when(F.forall(found, F.isnotnull), found))
