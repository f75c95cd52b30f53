"""Schema registry that maps IDs to schemas and tracks the versions of each subject."""

import logging
from collections.abc import Callable, Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.errors import SchemaError
from millrace.functions.avro_schema import AvroType, canonical_form, parse_schema
from millrace.schemas import TABLES
from millrace.sources.settings_tables import create_literal_table, load_settings_rows
from millrace.sources.storage import Folder

logger = logging.getLogger(__name__)

VALUE_SUFFIX = "-value"

_REGISTRY_SCHEMA = TABLES["schema_versions"]


class SchemaVersion(NamedTuple):
    schema_id: int
    subject: str
    schema_version: int
    schema_json: str

    @property
    def schema(self) -> AvroType:
        return parse_schema(self.schema_json)


class SchemaRegistry:
    """Point-in-time snapshot of the registry. Reload it to pick up newly registered schemas."""

    def __init__(self, versions: Iterable[SchemaVersion]):
        self.versions = sorted(versions)

    @classmethod
    def from_table(cls, schema_versions: DataFrame) -> "SchemaRegistry":
        rows = load_settings_rows(
            schema_versions.select(*SchemaVersion._fields), "schemas"
        )
        return cls(SchemaVersion(*row) for row in rows)

    @classmethod
    def from_path(cls, table: Folder) -> "SchemaRegistry":
        """Load a stored ``schema_versions`` table. A missing table gives an empty registry."""
        return cls.from_table(table.read_parquet(_REGISTRY_SCHEMA))

    def ids(self) -> list[int]:
        return [entry.schema_id for entry in self.versions]

    def for_topic(self, topic: str, version: int | None = None) -> SchemaVersion:
        """Return the given version of the value schema for ``topic``, defaulting to the latest (highest) version."""
        subject = get_value_subject(topic)
        matches = [
            entry
            for entry in self.by_subject().get(subject, [])
            if version in (None, entry.schema_version)
        ]
        if not matches:
            raise SchemaError(
                f"version {version or 1} of subject {subject!r} is not registered"
            )
        return max(matches, key=lambda entry: entry.schema_version)

    def only(self, predicate: Callable[[SchemaVersion], bool]) -> "SchemaRegistry":
        """Return a registry containing only the versions that match ``predicate``."""
        return SchemaRegistry(filter(predicate, self.versions))

    def by_subject(self) -> dict[str, list[SchemaVersion]]:
        subjects: dict[str, list[SchemaVersion]] = {}
        for entry in self.versions:
            subjects.setdefault(entry.subject, []).append(entry)
        return subjects

    @cached_property
    def schemas(self) -> dict[int, AvroType]:
        """Parsed schemas by ID. Invalid schemas are logged and skipped without affecting the others."""
        schemas = {}
        for entry in self.versions:
            try:
                schemas[entry.schema_id] = entry.schema
            except SchemaError as error:
                logger.warning(
                    "schema %d counts as incompatible: %s", entry.schema_id, error
                )
        return schemas

    def readable_by(self, reader: AvroType) -> dict[int, AvroType]:
        return {
            schema_id: writer
            for schema_id, writer in self.schemas.items()
            if reader.reads(writer)
        }


def get_value_subject(topic: str) -> str:
    """Return the subject name for a topic's value schemas."""
    return topic + VALUE_SUFFIX


def register_schema(table: Folder, subject: str, schema_json: str) -> SchemaVersion:
    """Register a schema as the next version of ``subject``, or return its existing version if already registered.

    A new version must be backward compatible with the previous one. Concurrent writers are not supported.
    """
    registry = SchemaRegistry.from_path(table)
    versions = sorted(
        registry.by_subject().get(subject, []), key=lambda entry: entry.schema_version
    )
    for entry in versions:
        if canonical_form(entry.schema_json) == canonical_form(schema_json):
            return entry
    schema = parse_schema(schema_json)
    if versions and not schema.reads(versions[-1].schema):
        raise SchemaError(
            f"the new schema cannot read version {versions[-1].schema_version} of {subject!r}"
        )
    schema_id = max((entry.schema_id for entry in registry.versions), default=0) + 1
    new_version = SchemaVersion(
        schema_id,
        subject,
        versions[-1].schema_version + 1 if versions else 1,
        schema_json,
    )
    create_literal_table(table.spark, [new_version], _REGISTRY_SCHEMA).write.mode(
        "append"
    ).parquet(table.path)
    return new_version
