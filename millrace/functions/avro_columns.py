"""Merge any number of Avro schemas into one typed column layout that evolves as schemas are added.

A column is identified by field name and type. Records share columns for matching fields at any nesting level. If a name
collides with a field of another type, a name that differs only in case, or a reserved table column, it gets a type
suffix, as in ``favorite_number_int``. Adding a schema therefore never changes a column that stored rows already use.

An enum is stored as its symbol, a map as an array of key-value pairs, and a multi-type union as a record with one field
per type. Types that Parquet cannot represent (recursive records and zero-width values) are stored as raw Avro bytes.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.avro_schema import AvroField, AvroType, make_record_type
from millrace.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct_of

FIELD_VALUE_SCHEMA = struct_of(
    field_path=STRING,
    long_value=LONG,
    double_value=DOUBLE,
    boolean_value=BOOLEAN,
    text_value=STRING,
)

# When a column's type differs from the writer type, its ``full_name`` records what it represents.
_ENCODED, _MAP, _UNION = "avro", "map", "union"
_VALUE_COLUMNS = {
    "int": "long_value",
    "long": "long_value",
    "float": "double_value",
    "double": "double_value",
    "boolean": "boolean_value",
    "string": "text_value",
    "bytes": "text_value",
}


@dataclass(frozen=True)
class _ColumnSpec(AvroField):
    """Maps writer fields named ``written_as`` with the type signature ``shape`` to the column ``name``."""

    written_as: str = ""
    shape: str = ""


class ColumnLayout:
    """Holds the merged schema in ``record`` and each writer schema, aligned to it for decoding, in ``writers``.

    The layout is deterministic for the same schemas added in the same order. Columns never use a ``reserved`` name.
    """

    def __init__(self, reserved: Iterable[str] = ()):
        self.record = make_record_type()
        self.writers: dict[int, AvroType] = {}
        self._reserved = list(reserved)

    def add(self, schema_id: int, writer: AvroType) -> None:
        """Merge a writer schema into the layout, wrapping a non-record or zero-width schema in a ``value`` field."""
        has_fields = writer.kind == "record" and writer.width != 0
        record_type = (
            writer if has_fields else make_record_type(AvroField("value", writer))
        )
        self.writers[schema_id] = self._fitted(record_type, self.record, frozenset())

    def values(self) -> Column:
        """Flatten a row into an array of :data:`FIELD_VALUE_SCHEMA` structs, one per non-null primitive with its path.

        Paths join field names and map keys with dots and use 1-based array indices.
        """
        field_values = [
            _flatten_values(F.col(field.name), field.type, F.lit(field.written_as))
            for field in self.record.fields
        ]
        return F.array_compact(F.concat(_empty_values_array(), *field_values))

    def _fitted(
        self, writer: AvroType, column_type: AvroType, ancestors: frozenset
    ) -> AvroType:
        """Return a type binary-compatible with ``writer`` whose fields use column names, adding any missing columns."""

        def align_branch(branch: AvroType) -> AvroType:
            if branch.kind == "null":
                return branch
            if branch is writer.non_null:
                return self._fitted(branch, column_type, ancestors)
            name = branch.full_name.rpartition(".")[2] or branch.kind
            return make_record_type(
                self._fitted_field(AvroField(name, branch), column_type, ancestors)
            )

        match _ENCODED if column_type.full_name == _ENCODED else writer.kind:
            case "record":
                return make_record_type(
                    *[
                        self._fitted_field(field, column_type, ancestors | {writer})
                        for field in writer.fields
                    ]
                )
            case "array" | "map":
                return AvroType(
                    "array",
                    items=self._fitted(writer.entry, column_type.items, ancestors),
                )
            case "union":
                return AvroType(
                    "union", branches=tuple(map(align_branch, writer.branches))
                )
        return writer

    def _fitted_field(
        self, field: AvroField, parent: AvroType, ancestors: frozenset
    ) -> AvroField:
        signature, empty_type = _describe_type(field.type, ancestors)
        column = next(
            (
                spec
                for spec in parent.fields
                if (spec.written_as, spec.shape) == (field.name, signature)
            ),
            None,
        )
        if column is None:
            used_names = [
                *parent.fields_by_name,
                *(self._reserved if parent is self.record else []),
            ]
            name = field.name
            while name.lower() in map(str.lower, used_names):
                name += f"_{signature}"
            column = parent.fields_by_name[name] = _ColumnSpec(
                name, empty_type, written_as=field.name, shape=signature
            )
        return AvroField(column.name, self._fitted(field.type, column.type, ancestors))


def _describe_type(schema: AvroType, ancestors: frozenset) -> tuple[str, AvroType]:
    """Return the type signature of ``schema`` and a new column type whose records have no fields yet."""
    schema = schema.non_null
    has_content = schema.width != 0 and (
        schema.kind != "union" or len(schema.branches) > 1
    )
    if (
        schema in ancestors
        or not has_content
        or (schema.kind == "array" and schema.items.width == 0)
    ):
        return _ENCODED, AvroType("bytes", full_name=_ENCODED)
    match schema.kind:
        case "array" | "map":
            item_signature, item_type = _describe_type(schema.items, ancestors)
            entry_type = make_record_type() if schema.kind == _MAP else item_type
            return f"{schema.kind}_of_{item_signature}", AvroType(
                "array", full_name=schema.kind, items=entry_type
            )
        case "record" | "union":
            return schema.kind, AvroType(
                "record", full_name=schema.kind, fields_by_name={}
            )
        case "enum" | "fixed":
            return schema.kind, AvroType("string" if schema.kind == "enum" else "bytes")
    return schema.kind, AvroType(schema.kind)


def _flatten_values(value: Column, column_type: AvroType, path: Column) -> Column:
    """Flatten ``value`` into an array of :data:`FIELD_VALUE_SCHEMA` structs, with a null for each null primitive."""
    if column_type.full_name == _ENCODED:
        return _empty_values_array()
    if column_type.kind == "record":
        paths = [
            (
                path
                if column_type.full_name == _UNION
                else _child_path(path, field.written_as)
            )
            for field in column_type.fields
        ]
        return F.concat(
            *[
                _flatten_values(value[f.name], f.type, field_path)
                for f, field_path in zip(column_type.fields, paths, strict=True)
            ]
        )
    if column_type.kind == "array":

        def flatten_item(item: Column, index: Column) -> Column:
            if column_type.full_name == _MAP:
                return _flatten_values(
                    item["value"],
                    column_type.items.fields[1].type,
                    _child_path(path, item["key"]),
                )
            return _flatten_values(
                item,
                column_type.items,
                F.concat(path, F.lit("["), (index + 1).cast("string"), F.lit("]")),
            )

        return F.coalesce(
            F.flatten(F.transform(value, flatten_item)), _empty_values_array()
        )
    entry_values = {
        "field_path": path,
        _VALUE_COLUMNS[column_type.kind]: (
            F.hex(value) if column_type.kind == "bytes" else value
        ),
    }
    entry = F.struct(
        *[
            F.lit(entry_values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in FIELD_VALUE_SCHEMA
        ]
    )
    return F.array(F.when(value.isNotNull(), entry))


def _child_path(path: Column, name: Column | str) -> Column:
    return F.concat(path, F.lit("."), F.lit(name))


def _empty_values_array() -> Column:
    return F.array().cast(f"array<{FIELD_VALUE_SCHEMA.simpleString()}>")
