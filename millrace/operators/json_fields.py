"""Profile the fields and types present in JSON messages at any depth, regardless of the expected schema.

Messages differ in their values but rarely in their *shape*: the JSON text with every string value emptied
and every number replaced by 0. Shapes are computed and counted in the JVM, and only distinct shapes are parsed.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millrace.functions.text import decode_utf8
from millrace.operators.joins import lookup_join
from millrace.operators.sizing import ensure_parallelism
from millrace.sources.storage import materialize

JSON_FORMATS = ("order_json", "event_json", "user_json")
ROOT = "$"

# Each pattern resumes from its previous match, token by token, and stops matching at the first invalid JSON token.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}(?=\s*+:))*+){_STRING}'
_NEXT_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING})*+)-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+'
)

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELDS = pa.list_(pa.struct([("field_path", pa.string()), ("json_type", pa.string())]))


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Compute the message count, first and last timestamps, and topic share per topic, field path and JSON type.

    Paths look like ``$.items[].price``. For duplicate keys, the last value is used. Values that are not exactly one
    UTF-8 JSON document are excluded.
    """
    time_aggs = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    values = ensure_parallelism(messages.select("topic", "msg_value", "created_at"))
    shapes = (
        values.withColumns(
            {"first_at": F.col("created_at"), "last_at": F.col("created_at")}
        )
        .groupBy(
            "topic", _mask_json_values(decode_utf8(F.col("msg_value"))).alias("shape")
        )
        .agg(F.count("*").alias("messages"), *time_aggs)
    )

    @F.arrow_udf(from_arrow_type(_FIELDS))
    def extract_fields(json_strings: pa.Array) -> pa.Array:
        return pa.array(map(_fields, json_strings.to_pylist()), _FIELDS)

    grouped_fields = shapes.select(
        "*", F.inline_outer(extract_fields("shape"))
    ).groupBy("topic", "field_path", "json_type")
    fields = materialize(
        grouped_fields.agg(F.sum("messages").alias("messages"), *time_aggs)
    ).dropna(subset="field_path")
    topic_totals = (
        fields.where(F.col("field_path") == ROOT)
        .groupBy("topic")
        .agg(F.sum("messages").alias("taken"))
    )
    return (
        lookup_join(fields, topic_totals, ["topic"])
        .withColumn("topic_share", F.col("messages") / F.col("taken"))
        .drop("taken")
    )


def _mask_json_values(text: Column) -> Column:
    """Mask strings and numbers without changing JSON validity. A space after each 0 keeps malformed numbers apart."""
    return F.regexp_replace(
        F.regexp_replace(text, _NEXT_STRING_VALUE, '$1""'), _NEXT_NUMBER, r"$1\0 "
    )


def _fields(shape: str | None) -> list[tuple[str, str]]:
    try:
        stack = [(ROOT, json.loads(shape or "", parse_constant=int))]
    except (ValueError, RecursionError):
        return []
    fields = set()
    while stack:
        path, value = stack.pop()
        fields.add((re.sub("[\ud800-\udfff]", "�", path), _TYPE_NAMES[type(value)]))
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return sorted(fields)
