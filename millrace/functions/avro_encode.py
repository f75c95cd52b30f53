"""Avro binary encoding as column expressions generated from the schema. Runs entirely in the JVM."""

import struct
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.errors import SchemaError
from millrace.functions.avro_schema import AvroField, AvroType
from millrace.functions.common import let, to_little_endian

_ALL_BYTES = bytes(range(256))

# IEEE 754 layouts as (exponent bits, fraction bits).
_FLOAT_LAYOUTS = {"float": (8, 23), "double": (11, 52)}


def encode_avro(
    value: Column, schema: AvroType, source_schema: AvroType | None = None
) -> Column:
    """Encode ``value`` as Avro binary, or return null if it does not conform to ``schema``.

    If ``value`` has a different ``source_schema``, fields are matched by name and missing fields use their defaults.
    The result is null if a required field is null or missing, or if a value does not fit its type.
    Unions are encoded with the first matching branch.
    """
    source_schema = (source_schema or schema).non_null
    if source_schema.kind in ("union", "map", "fixed"):
        raise SchemaError(f"a column cannot hold the Avro type {source_schema.kind}")
    match schema.kind, source_schema.kind:
        case "union", _:
            branches = enumerate(schema.branches)
            return F.coalesce(
                *[
                    F.concat(
                        F.lit(_number(i)), encode_avro(value, branch, source_schema)
                    )
                    for i, branch in branches
                ]
            )
        case "null", _:
            return F.when(value.isNull(), F.lit(b""))
        case "boolean", "boolean":
            return _encode_byte(value.cast("int"))
        case "int" | "long", "int" | "long":
            return _encode_varint(value.try_cast(schema.kind).cast("long"))
        case "float" | "double", "int" | "long" | "float" | "double":
            return _encode_ieee754(
                value.cast(schema.kind).cast("double"), *_FLOAT_LAYOUTS[schema.kind]
            )
        case ("string", "string" | "enum") | ("bytes", "string" | "bytes"):
            return F.concat(
                _encode_varint(F.octet_length(value).cast("long")), value.cast("binary")
            )
        case "enum", "string" | "enum":
            return _encode_varint(
                F.nullifzero(F.array_position(F.lit(list(schema.symbols)), value)) - 1
            )
        case "array", "array":
            items = _concat_bytes(
                F.transform(
                    value,
                    lambda item: encode_avro(item, schema.items, source_schema.items),
                )
            )
            block = F.concat(_encode_varint(F.array_size(value).cast("long")), items)
            return F.concat(
                F.when(F.array_size(value) == 0, F.lit(b"")).otherwise(block),
                F.lit(b"\0"),
            )
        case "record", "record":
            return F.concat(
                F.lit(b""),
                *[
                    _encode_field(value, field, source_schema)
                    for field in schema.fields
                ],
            )
    return F.lit(None).cast("binary")


def _encode_field(record: Column, field: AvroField, source_schema: AvroType) -> Column:
    if source_field := source_schema.fields_by_name.get(field.name):
        return encode_avro(record[field.name], field.type, source_field.type)
    return F.lit(
        _encode_default(field.default, field.type) if field.has_default else None
    ).cast("binary")


def _encode_default(value: Any, schema: AvroType) -> bytes:
    """Encode a field's JSON default value as Avro binary."""
    match schema.kind:
        case "union":
            index = next(
                i for i, branch in enumerate(schema.branches) if branch.admits(value)
            )
            return _number(index) + _encode_default(value, schema.branches[index])
        case "record":
            return b"".join(
                _encode_default(value.get(field.name, field.default), field.type)
                for field in schema.fields
            )
        case "array" if value:
            return (
                _number(len(value))
                + b"".join(_encode_default(item, schema.items) for item in value)
                + b"\0"
            )
        case "map" if value:
            entries = (
                _length_prefixed(key.encode()) + _encode_default(item, schema.items)
                for key, item in value.items()
            )
            return _number(len(value)) + b"".join(entries) + b"\0"
        case "array" | "map":
            return b"\0"
        case "string" | "bytes":
            return _length_prefixed(
                value.encode("utf-8" if schema.kind == "string" else "latin-1")
            )
        case "fixed":
            return value.encode("latin-1")
        case "enum":
            return _number(schema.symbols.index(value))
        case "int" | "long":
            return _number(value)
        case "null":
            return b""
    return struct.pack(
        {"boolean": "?", "float": "<f", "double": "<d"}[schema.kind], value
    )


def _number(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    groups = [
        zigzag >> shift & 0x7F for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([*(group | 0x80 for group in groups[:-1]), groups[-1]])


def _length_prefixed(data: bytes) -> bytes:
    return _number(len(data)) + data


def _encode_byte(number: Column) -> Column:
    return F.substring(F.lit(_ALL_BYTES), number.cast("int") + 1, 1)


def _concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time. Return null if any element is null."""

    def join_chunks(strings: Column) -> Column:
        return F.when(
            F.forall(strings, F.isnotnull), F.array_join(strings, "").cast("binary")
        )

    return let(chunks.cast("array<string>"), join_chunks)


def _encode_varint(number: Column) -> Column:
    """Encode a minimal-length zigzag varint. Most lengths and quantities take the single-byte fast path."""

    def encode_7bit_groups(zigzag: Column) -> Column:
        def append_group(acc: Column, shift: Column) -> Column:
            remaining = F.call_function("shiftrightunsigned", zigzag, shift)
            group = F.when(remaining.between(0, 0x7F), remaining).otherwise(
                remaining.bitwiseAND(0x7F) + 0x80
            )
            return F.when(remaining == 0, acc).otherwise(
                F.concat(acc, _encode_byte(group))
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(63), F.lit(7)), F.lit(b""), append_group
        )

    multi_byte = let(
        F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63)), encode_7bit_groups
    )
    return F.when(number.between(0, 63), _encode_byte(number * 2)).otherwise(multi_byte)


def _encode_ieee754(number: Column, exponent_bits: int, fraction_bits: int) -> Column:
    """Encode a number as little-endian IEEE 754. Spark has no bit cast, but scaling by powers of two is exact."""
    bias = (1 << (exponent_bits - 1)) - 1
    sign_bit = exponent_bits + fraction_bits
    infinity_bits = (2 * bias + 1) << fraction_bits
    abs_value = F.abs(number)

    def encode_finite(exponent: Column) -> Column:
        # The significand's leading 1 carries into the exponent field; subnormal numbers have no leading 1.
        significand = (
            abs_value / F.pow(2.0, exponent) * float(1 << fraction_bits)
        ).cast("long")
        return F.shiftleft(exponent + (bias - 1), fraction_bits) + significand

    def floor_exponent(rounded_log2: Column) -> Column:
        return F.greatest(
            rounded_log2 - (abs_value < F.pow(2.0, rounded_log2)).cast("long"),
            F.lit(1 - bias),
        )

    magnitude = (
        F.when(F.isnan(number), infinity_bits | 1 << (fraction_bits - 1))
        .when(abs_value == float("inf"), infinity_bits)
        .otherwise(
            let(
                let(F.rint(F.log2(abs_value)).cast("long"), floor_exponent),
                encode_finite,
            )
        )
    )
    is_negative = F.when(number == 0, F.pow(number, -1.0)).otherwise(number) < 0
    return to_little_endian(
        magnitude.bitwiseOR(F.shiftleft(is_negative.cast("long"), sign_bit)),
        (sign_bit + 1) // 8,
    )
