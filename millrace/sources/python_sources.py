"""Shared helpers for the library's streaming sources, which run in Python processes without a Spark session."""

import json
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

_registered: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def open_stream(
    spark: SparkSession, source: type[DataSource], schema: StructType, **settings
) -> DataFrame:
    """Open a stream from ``source``, which can retrieve ``settings`` with :func:`get_source_settings`."""
    registered_names = _registered.setdefault(spark, set())
    if source.name() not in registered_names:
        spark.dataSource.register(source)
        registered_names.add(source.name())
    return (
        spark.readStream.format(source.name())
        .schema(schema)
        .option("settings", json.dumps(settings))
        .load()
    )


def get_source_settings(source: DataSource) -> dict:
    return json.loads(source.options["settings"])


def has_python_source(stream: DataFrame) -> bool:
    """Return whether a stream reads from a registered Python source. These appear in the query plan by name only."""
    plan_leaves = (
        stream._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .mkString("\n")
        .splitlines()
    )
    return not _registered.get(stream.sparkSession, set()).isdisjoint(plan_leaves)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop leaves non-ASCII characters unescaped."""
    return FileSystem.from_uri(quote(uri, safe="%/:@"))


def list_entries(
    file_system: FileSystem, path: str, recursive: bool = False
) -> list[FileInfo]:
    """List a folder, or return [] if it is missing. Arrow's ``allow_not_found`` fails if it is created mid-listing."""
    if file_system.get_file_info(path).type == FileType.NotFound:
        return []
    return file_system.get_file_info(
        FileSelector(path, allow_not_found=True, recursive=recursive)
    )
