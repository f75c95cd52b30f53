"""Row-at-a-time reference codecs in pure Python, independent of the library code they are used to verify."""

import io
import json
import math
import re
import struct

ITEM_SHAPE = {"product_id": str, "quantity": int, "price": float}
ORDER_SHAPE = {
    "order_id": str,
    "user_id": str,
    "items": [ITEM_SHAPE],
    "total_price": float,
}
EVENT_SHAPE = ORDER_SHAPE | {"status": str}
LEGACY_SHAPE = {
    "orderId": str,
    "userId": str,
    "items": [{"productId": str, "quantity": int, "price": float}],
    "totalPrice": float,
}
USER_SHAPE = {"name": str, "favorite_number": int, "favorite_color": str}


class DecodeError(ValueError):
    pass


def parse_json(value: bytes):
    def reject_constant(constant):
        raise DecodeError(constant)

    def deduplicate_keys(pairs):
        return dict(reversed(dict(reversed(pairs)).items())) | dict(pairs)

    return json.loads(
        value.decode(),
        parse_constant=reject_constant,
        object_pairs_hook=deduplicate_keys,
    )


def coerce_to_shape(node, shape):
    """Coerce a parsed JSON value to the given shape, filling missing fields with zero values."""
    if isinstance(shape, dict) and isinstance(node, dict | None):
        members = {
            key.encode(errors="replace").lower(): value
            for key, value in (node or {}).items()
        }
        return {
            name: coerce_to_shape(members.get(name.lower().encode()), dtype)
            for name, dtype in shape.items()
        }
    if isinstance(shape, list) and isinstance(node, list | None):
        return [coerce_to_shape(element, shape[0]) for element in node or []]
    if node is None:
        return shape()
    if shape is str and type(node) is str:
        return re.sub("[\ud800-\udfff]", "\ufffd", node)
    if shape is int and type(node) is int and -(2**63) <= node < 2**63:
        return node
    if (
        shape is float
        and type(node) in (int, float)
        and math.isfinite(float(str(node)))
    ):
        return float(node)
    raise DecodeError(node)


def read_json(value: bytes | None, shape) -> dict | None:
    try:
        return None if value is None else coerce_to_shape(parse_json(value), shape)
    except ValueError:
        return None


def read_json_user(value: bytes | None) -> tuple[dict | None, str | None]:
    if value is None:
        return None, None
    try:
        document = parse_json(value)
    except ValueError:
        return None, "malformed"
    if not isinstance(document, dict | None):
        return None, "malformed"
    user = {}
    for name, dtype in USER_SHAPE.items():
        if name not in (document or {}):
            return None, f"no value specified for {name}"
        try:
            user[name] = coerce_to_shape(document[name], dtype)
        except DecodeError:
            return None, f"wrong type for {name}"
    return user, None


def varint(number: int) -> bytes:
    remaining = (number << 1) ^ (number >> 63)
    encoded = []
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def get_avro_type(schema) -> str:
    if isinstance(schema, list):
        return "union"
    return schema if isinstance(schema, str) else schema["type"]


def write_avro(value, schema) -> bytes:
    match get_avro_type(schema):
        case "record":
            return b"".join(
                write_avro(value[field["name"]], field["type"])
                for field in schema["fields"]
            )
        case "array":
            items = b"".join(write_avro(item, schema["items"]) for item in value)
            return (varint(len(value)) + items if value else b"") + b"\0"
        case "map":
            return write_avro(
                [{"key": key, "value": item} for key, item in value.items()],
                entries_schema(schema),
            )
        case "enum":
            return varint(schema["symbols"].index(value))
        case "fixed":
            return value
        case "union":
            dtype = {type(None): "null", int: "long"}.get(type(value))
            index = next(
                i
                for i, branch in enumerate(schema)
                if (branch == dtype if dtype else branch != "null")
            )
            return varint(index) + write_avro(value, schema[index])
        case "string":
            return write_avro(value.encode(), "bytes")
        case "bytes":
            return varint(len(value)) + value
        case "double" | "float":
            return struct.pack(f"<{get_avro_type(schema)[0]}", value)
        case "boolean":
            return bytes([value])
        case "null":
            return b""
    return varint(value)


def frame(schema_id: int, body: bytes) -> bytes:
    return struct.pack(">bi", 0, schema_id) + body


def read_schema_id(value: bytes | None) -> int | None:
    return (
        struct.unpack(">i", value[1:5])[0]
        if value and len(value) >= 5 and value[0] == 0
        else None
    )


def _take(stream: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(data := stream.read(size)) < size:
        raise DecodeError("cut off")
    return data


def _read(stream: io.BytesIO, schema):
    match get_avro_type(schema):
        case "record":
            return {
                field["name"]: _read(stream, field["type"])
                for field in schema["fields"]
            }
        case "array":
            items = []
            while count := _read(stream, "long"):
                if count < 0 and _read(stream, "long") < 0:
                    raise DecodeError("block size")
                items += (_read(stream, schema["items"]) for _ in range(abs(count)))
            return items
        case "map":
            return {
                entry["key"]: entry["value"]
                for entry in _read(stream, entries_schema(schema))
            }
        case "enum":
            if not 0 <= (index := _read(stream, "long")) < len(schema["symbols"]):
                raise DecodeError("symbol")
            return schema["symbols"][index]
        case "fixed":
            return _take(stream, schema["size"])
        case "union":
            if not 0 <= (index := _read(stream, "long")) < len(schema):
                raise DecodeError("branch")
            return _read(stream, schema[index])
        case "string":
            return _read(stream, "bytes").decode()
        case "bytes":
            return _take(stream, _read(stream, "long"))
        case "double" | "float":
            fmt = f"<{get_avro_type(schema)[0]}"
            return struct.unpack(fmt, _take(stream, struct.calcsize(fmt)))[0]
        case "boolean":
            if (byte := _take(stream, 1)[0]) > 1:
                raise DecodeError("boolean")
            return bool(byte)
        case "null":
            return None
    zigzag = 0
    for shift in range(0, 70, 7):
        byte = _take(stream, 1)[0]
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            break
    if byte >= 0x80 or zigzag >> (32 if get_avro_type(schema) == "int" else 64):
        raise DecodeError("number")
    return (zigzag >> 1) ^ -(zigzag & 1)


def resolves(reader, writer) -> bool:
    avro_types = get_avro_type(reader), get_avro_type(writer)
    if avro_types[1] == "union":
        return all(resolves(reader, branch) for branch in writer)
    if avro_types[0] == "union":
        return any(resolves(branch, writer) for branch in reader)
    if avro_types == ("array", "array"):
        return resolves(reader["items"], writer["items"])
    if avro_types == ("map", "map"):
        return resolves(reader["values"], writer["values"])
    if avro_types in (("enum", "enum"), ("fixed", "fixed")):
        has_symbols = "default" in reader or set(writer.get("symbols", ())) <= set(
            reader.get("symbols", ())
        )
        same_name = reader["name"].split(".")[-1] == writer["name"].split(".")[-1]
        return same_name and has_symbols and reader.get("size") == writer.get("size")
    if avro_types == ("record", "record"):
        field_types = {field["name"]: field["type"] for field in writer["fields"]}
        return reader["name"].split(".")[-1] == writer["name"].split(".")[-1] and all(
            (
                resolves(field["type"], field_types[field["name"]])
                if field["name"] in field_types
                else "default" in field
            )
            for field in reader["fields"]
        )
    promotion_order = ["int", "long", "float", "double"]
    if set(avro_types) <= set(promotion_order):
        return promotion_order.index(avro_types[0]) >= promotion_order.index(
            avro_types[1]
        )
    return avro_types[0] == avro_types[1] or set(avro_types) == {"string", "bytes"}


def read_avro(body: bytes | None, writer, reader) -> tuple[dict | None, str | None]:
    if body is None:
        return None, None
    try:
        record = _read(io.BytesIO(body), writer)
    except ValueError:
        return None, "bad_body"
    return {
        field["name"]: record.get(field["name"], field.get("default"))
        for field in reader["fields"]
    }, None


def read_with_writer_schema(value: bytes | None, schemas: dict) -> dict | None:
    writer = schemas.get(read_schema_id(value))
    return writer and read_avro(value[5:], writer, writer)[0]


def read_framed(
    value: bytes | None, schemas: dict, reader
) -> tuple[dict | None, str | None]:
    if value is None:
        return None, None
    if read_schema_id(value) is None:
        return None, "short_frame" if len(value) < 5 else "bad_magic"
    if read_schema_id(value) not in schemas:
        return None, "unknown_schema"
    if not resolves(reader, schemas[read_schema_id(value)]):
        return None, "incompatible"
    return read_avro(value[5:], schemas[read_schema_id(value)], reader)


def record_schema(record_name: str, /, **fields) -> dict:
    """Build an Avro record schema. Each field is specified as a type or a (type, default) tuple."""

    def build_field(name, spec):
        return {"name": name} | (
            {"type": spec[0], "default": spec[1]}
            if isinstance(spec, tuple)
            else {"type": spec}
        )

    return {
        "type": "record",
        "name": record_name,
        "fields": [build_field(*field) for field in fields.items()],
    }


def array_schema(items) -> dict:
    return {"type": "array", "items": items}


def entries_schema(map_schema: dict) -> dict:
    return array_schema(
        record_schema("Entry", key="string", value=map_schema["values"])
    )


USER_AVRO = record_schema(
    "shop.model.User", name="string", favorite_number="long", favorite_color="string"
)
PROFILE_AVRO = record_schema(
    "shop.model.User",
    name="string",
    favorite_number="long",
    favorite_color=("string", "unknown"),
    email=(["null", "string"], None),
    tags=(array_schema("string"), []),
    subscribed=("boolean", False),
)
WIDE_USER_AVRO = record_schema(
    "User",
    tier=({"type": "enum", "name": "Tier", "symbols": ["FREE", "GOLD"]}, "GOLD"),
    name="string",
    scores=({"type": "map", "values": array_schema("int")}, {"a": [1, -70], "é": []}),
    favorite_number="int",
    token=({"type": "fixed", "name": "Token", "size": 3}, "\xff\0z"),
    note=(["null", "string", "long"], None),
    favorite_color="string",
)
ORDER_AVRO = record_schema(
    "shop.model.Order",
    order_id="string",
    user_id="string",
    items=array_schema(
        record_schema("Item", product_id="string", quantity="long", price="double")
    ),
    total_price="double",
)


def murmur2(data: bytes) -> int:
    multiplier = 0x5BD1E995
    word_count = len(data) // 4
    state = 0x9747B28C ^ len(data)
    for word in struct.unpack_from(f"<{word_count}I", data):
        word = word * multiplier % 2**32
        state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
    if tail := data[4 * word_count :]:
        state = (state ^ int.from_bytes(tail, "little")) * multiplier % 2**32
    state = (state ^ state >> 13) * multiplier % 2**32
    return struct.unpack("i", struct.pack("I", state ^ state >> 15))[0]
