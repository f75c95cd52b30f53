"""Avro reader schemas used for schema resolution in this library."""

from importlib.resources import files

from millrace.functions.avro_schema import parse_schema


def read_schema_json(name: str) -> str:
    return files(__name__).joinpath(f"{name}.avsc").read_text(encoding="utf-8")


USER = parse_schema(read_schema_json("user"))
USER_PROFILE = parse_schema(read_schema_json("user_profile"))
ORDER = parse_schema(read_schema_json("order"))
