"""Avro schema parsing, validation, fingerprinting and reader/writer compatibility checks."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from millrace.errors import SchemaError

_NAME_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
_BYTE_WIDTHS = {"null": 0, "float": 4, "double": 8}
# Sentinel size in bytes, larger than any real payload.
_UNBOUNDED_SIZE = 1 << 40

# From the Avro specification: the allowed writer-to-reader type promotions, the attributes retained in
# Parsing Canonical Form (in canonical order), and the CRC-64-AVRO polynomial.
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}
_CANONICAL_ATTRIBUTES = ("name", "type", "fields", "symbols", "items", "values", "size")
_CRC64_POLYNOMIAL = 0xC15D213AA4D7A795


@dataclass(frozen=True)
class AvroField:
    name: str
    type: AvroType
    has_default: bool = False
    default: Any = None
    aliases: tuple[str, ...] = ()

    def source_in(self, writer: AvroType) -> AvroField | None:
        """Return the writer field that matches this reader field by name or alias, if any."""
        return next(
            (
                writer.fields_by_name[n]
                for n in (self.name, *self.aliases)
                if n in writer.fields_by_name
            ),
            None,
        )


@dataclass(eq=False, repr=False)
class AvroType:
    """A node in a parsed schema. For maps, ``items`` holds the value type. Records may be recursive."""

    kind: str
    full_name: str = ""
    aliases: tuple[str, ...] = ()
    fields_by_name: dict[str, AvroField] | None = None
    items: AvroType | None = None
    branches: tuple[AvroType, ...] = ()
    symbols: tuple[str, ...] = ()
    default_symbol: str | None = None
    size: int = 0

    @property
    def fields(self) -> tuple[AvroField, ...]:
        return tuple((self.fields_by_name or {}).values())

    @property
    def non_null(self) -> AvroType:
        """The union's non-null branch if it has exactly one, otherwise this type."""
        non_null_branches = [
            branch for branch in self.branches if branch.kind != "null"
        ]
        return non_null_branches[0] if len(non_null_branches) == 1 else self

    @cached_property
    def entry(self) -> AvroType:
        """The element type of an array or map. Maps are encoded as arrays of key-value records."""
        if self.kind == "array":
            return self.items
        return make_record_type(
            AvroField("key", AvroType("string")), AvroField("value", self.items)
        )

    @cached_property
    def width(self) -> int | None:
        """The encoded size in bytes if the type is fixed-width and every bit pattern is valid, otherwise None."""
        if self.kind != "record":
            return (
                min(self.size, _UNBOUNDED_SIZE)
                if self.kind == "fixed"
                else _BYTE_WIDTHS.get(self.kind)
            )
        # Seed the cache: a record that contains itself with no union, array or map in between has no finite encoding.
        self.__dict__["width"] = _UNBOUNDED_SIZE
        widths = [field.type.width for field in self.fields]
        if _UNBOUNDED_SIZE in widths:
            return _UNBOUNDED_SIZE
        return None if None in widths else min(sum(widths), _UNBOUNDED_SIZE)

    @property
    def least_bytes(self) -> int:
        return 1 if self.width is None else self.width

    def reads(self, writer: AvroType, visited: frozenset = frozenset()) -> bool:
        """Return whether this schema can read all data written with ``writer`` under Avro schema resolution.

        ``visited`` holds the (reader, writer) record pairs already being compared, to prevent infinite recursion.
        """
        if writer.kind == "union":
            return all(self.reads(branch, visited) for branch in writer.branches)
        if self.kind == "union":
            return any(branch.reads(writer, visited) for branch in self.branches)
        if self.kind != writer.kind:
            return self.kind in _PROMOTIONS.get(writer.kind, ())
        if self.kind in ("array", "map"):
            return self.items.reads(writer.items, visited)
        if _short_name(writer.full_name) not in map(
            _short_name, (self.full_name, *self.aliases)
        ):
            return False
        if self.kind == "enum":
            return self.default_symbol is not None or set(writer.symbols) <= set(
                self.symbols
            )
        if self.kind != "record" or (self, writer) in visited:
            return self.size == writer.size
        writer_fields, visited = [
            field.source_in(writer) for field in self.fields
        ], visited | {(self, writer)}
        return all(
            (
                field.type.reads(writer_field.type, visited)
                if writer_field
                else field.has_default
            )
            for field, writer_field in zip(self.fields, writer_fields, strict=True)
        )

    def admits(self, value: Any) -> bool:
        """Return whether a JSON value is a valid default for this type."""
        match self.kind, value:
            case "union", _:
                return any(branch.admits(value) for branch in self.branches)
            case _, None | bool():
                return self.kind == ("null" if value is None else "boolean")
            case "int" | "long", int():
                return max(value, ~value).bit_length() < (
                    32 if self.kind == "int" else 64
                )
            case ("float" | "double", int() | float()) | ("string", str()):
                return True
            case "bytes" | "fixed", str():
                return max(value, default="") <= "\xff" and (
                    self.kind == "bytes" or len(value) == self.size
                )
            case "enum", str():
                return value in self.symbols
            case ("array", list()) | ("map", dict()):
                return all(
                    map(
                        self.items.admits,
                        value.values() if self.kind == "map" else value,
                    )
                )
            case "record", dict():
                return all(
                    f.type.admits(value[f.name]) if f.name in value else f.has_default
                    for f in self.fields
                )
        return False


def make_record_type(*fields: AvroField) -> AvroType:
    """Build an anonymous record type."""
    return AvroType("record", fields_by_name={field.name: field for field in fields})


def parse_schema(schema_json: str) -> AvroType:
    """Parse an Avro schema from JSON. Raise :class:`SchemaError` if it is invalid."""
    named_types: dict[str, AvroType] = {}

    def register_type(node: dict, namespace: str, **attributes) -> AvroType:
        name = _resolve_name(node, namespace)[0]
        _require(name not in named_types, f"type {name} is defined twice")
        named_types[name] = AvroType(
            node["type"], name, tuple(node.get("aliases", ())), **attributes
        )
        return named_types[name]

    def parse_field(node: Any, namespace: str) -> AvroField:
        match node:
            case {"name": str(name), "type": field_type} if _NAME_PATTERN.fullmatch(
                name
            ):
                aliases = tuple(node.get("aliases", ()))
                return AvroField(
                    name,
                    parse(field_type, namespace),
                    "default" in node,
                    node.get("default"),
                    aliases,
                )
        raise SchemaError(f"not a valid field: {json.dumps(node)}")

    def parse(node: Any, namespace: str) -> AvroType:
        match node:
            case str() if node in _PRIMITIVES:
                return AvroType(node)
            case str() if _qualify_name(node, namespace) in named_types:
                return named_types[_qualify_name(node, namespace)]
            case list():
                branches = tuple(parse(branch, namespace) for branch in node)
                distinct_types = {
                    (branch.kind, branch.full_name)
                    for branch in branches
                    if branch.kind != "union"
                }
                _require(
                    len(distinct_types) == len(branches),
                    "a union holds a type twice, or another union",
                )
                return AvroType("union", branches=branches)
            case {"type": "array", "items": items} | {"type": "map", "values": items}:
                return AvroType(node["type"], items=parse(items, namespace))
            case {"type": "enum", "name": str(), "symbols": list(symbols)}:
                return register_type(
                    node,
                    namespace,
                    symbols=tuple(map(str, symbols)),
                    default_symbol=node.get("default"),
                )
            case {"type": "fixed", "name": str(), "size": int(size)} if size >= 0:
                return register_type(node, namespace, size=size)
            case {"type": "record", "name": str(), "fields": list(fields)}:
                record = register_type(node, namespace)
                inner_namespace = _resolve_name(node, namespace)[1]
                record.fields_by_name = {
                    field.name: field
                    for field in (parse_field(f, inner_namespace) for f in fields)
                }
                _require(
                    len(record.fields) == len(fields),
                    f"record {record.full_name} has a field name twice",
                )
                return record
            case {"type": wrapped_type}:
                return parse(wrapped_type, namespace)
        raise SchemaError(f"not a valid type: {json.dumps(node)}")

    try:
        schema = parse(
            json.loads(
                schema_json,
                parse_constant=lambda token: _require(False, f"{token} is not JSON"),
            ),
            "",
        )
    except (ValueError, TypeError, RecursionError) as error:
        raise SchemaError(f"not a valid schema: {error}") from error
    for field in (
        field
        for record in named_types.values()
        for field in record.fields
        if field.has_default
    ):
        _require(
            field.type.admits(field.default),
            f"the default of field {field.name} does not fit its type",
        )
    return schema


def canonical_form(schema_json: str) -> str:
    """Return the schema's Parsing Canonical Form: normalized JSON with only the attributes that affect encoding."""

    def normalize(node: Any, namespace: str) -> Any:
        if isinstance(node, str):
            return node if node in _PRIMITIVES else _qualify_name(node, namespace)
        if isinstance(node, list):
            return [normalize(branch, namespace) for branch in node]
        if node["type"] not in ("record", "enum", "fixed", "array", "map"):
            return normalize(node["type"], namespace)
        attributes = {key: node[key] for key in _CANONICAL_ATTRIBUTES if key in node}
        if "name" in attributes:
            attributes["name"], namespace = _resolve_name(node, namespace)
        if "fields" in attributes:
            attributes["fields"] = [
                {"name": f["name"], "type": normalize(f["type"], namespace)}
                for f in node["fields"]
            ]
        return attributes | {
            key: normalize(node[key], namespace)
            for key in ("items", "values")
            if key in node
        }

    return json.dumps(
        normalize(json.loads(schema_json), ""),
        separators=(",", ":"),
        ensure_ascii=False,
    )


def fingerprint(schema_json: str) -> str:
    """Return the CRC-64-AVRO of the canonical form as eight little-endian bytes in uppercase hex."""
    crc = _CRC64_POLYNOMIAL
    for byte in canonical_form(schema_json).encode():
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (_CRC64_POLYNOMIAL if crc & 1 else 0)
    return crc.to_bytes(8, "little").hex().upper()


def full_name(schema_json: str) -> str | None:
    """Return the schema's fully qualified name, or None for an unnamed type."""
    node = json.loads(schema_json)
    return (
        _resolve_name(node, "")[0]
        if isinstance(node, dict) and "name" in node
        else None
    )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SchemaError(f"not a valid schema: {message}")


def _short_name(name: str) -> str:
    return name.rpartition(".")[2]


def _qualify_name(name: str, namespace: str | None) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"


def _resolve_name(node: dict, enclosing_namespace: str) -> tuple[str, str]:
    """Return a named type's fully qualified name and the namespace its nested types inherit."""
    name = _qualify_name(node["name"], node.get("namespace", enclosing_namespace))
    return name, name.rpartition(".")[0]
