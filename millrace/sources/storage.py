"""Shared file system access. Uses the Hadoop API to support any URI scheme that Spark can write to."""

import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.errors import CommitError, SettingsError
from millrace.limits import TRIGGER_BYTES
from millrace.sources.settings_tables import create_literal_table

# Folders named and created by this run. Only these are ever deleted.
_own_paths: set[str] = set()
_scoped_scratch: ContextVar[list["Folder"]] = ContextVar("scoped_scratch")


class Folder:
    """A folder on the shared file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def named(self, name: str) -> "Folder":
        """Return the subfolder for an arbitrary external name, escaping special characters."""
        return self / (
            re.sub(r"[^A-Za-z0-9-]", lambda match: f"+{ord(match[0]):x}+", name) or "+"
        )

    def exists(self) -> bool:
        file_system, path = self._hadoop
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, for Spark APIs that treat a path without a scheme as local."""
        file_system, path = self._hadoop
        return file_system.makeQualified(path).toUri().toString()

    def is_local(self) -> bool:
        return self._hadoop[0].getUri().getScheme() == "file"

    def create(self) -> "Folder":
        file_system, path = self._hadoop
        file_system.mkdirs(path)
        return self

    def names(self) -> list[str]:
        file_system, path = self._hadoop
        if not file_system.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid a Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        file_system, path = self._hadoop
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def staging(self) -> "Folder":
        """Return a new staging folder that readers of this folder ignore. Commit it with :meth:`publish_as`."""
        return _create_unique_folder(self / "_staging", "write")

    def unpublished(self) -> list["Folder"]:
        """List the :meth:`staging` folders of in-progress or interrupted writes."""
        return [self / "_staging" / name for name in (self / "_staging").names()]

    def publish_as(self, target: "Folder") -> None:
        """Atomically rename this folder to ``target``. Raise ``CommitError`` if ``target`` already exists."""
        file_system, path = self._hadoop
        if not target.exists() and file_system.rename(path, target._hadoop[1]):
            # If a concurrent writer has just created the target, the rename nests the source inside it.
            nested = target / path.getName()
            if not nested.exists():
                if self.path in _own_paths:
                    _own_paths.remove(self.path)
                    _own_paths.add(target.path)
                return
            file_system.rename(nested._hadoop[1], path)
        raise CommitError(f"could not publish {target.path}; is another writer active?")

    def remove_if_own(self, keep: Collection[str] = ()) -> bool:
        """Delete this folder, except for entries in ``keep``, if this run created it. Otherwise return False."""
        if self.path not in _own_paths:
            return False
        for target in (
            [self / name for name in self.names() if name not in keep]
            if keep
            else [self]
        ):
            file_system, path = target._hadoop
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)
            _own_paths.discard(target.path)
        return True

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read this folder as Parquet, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, data: bytes) -> None:
        file_system, path = (self / name)._hadoop
        stream = file_system.create(path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._hadoop
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop(self):
        """The Hadoop file system and path."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )


def create_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create an oldest-first file reader with no age cutoff. Batches are capped by ``max_files`` or ``TRIGGER_BYTES``."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": TRIGGER_BYTES.of(spark)}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def create_work_folder(spark: SparkSession, purpose: str) -> Folder:
    """A fresh folder under ``spark.checkpoint.dir``, which all executors can reach."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        root = context.getCheckpointDir()
    return _create_unique_folder(Folder(spark, root), f"millrace-{purpose}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Like :func:`create_work_folder`, but the folder is deleted when its :func:`scratch_scope` ends or Spark exits."""
    folder = create_work_folder(spark, purpose).create()
    file_system, path = folder._hadoop
    file_system.deleteOnExit(path)
    _scoped_scratch.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[list[Folder]]:
    """Yield a list tracking the block's scratch folders and materialized tables, and delete them on exit."""
    folders: list[Folder] = []
    token = _scoped_scratch.set(folders)
    try:
        yield folders
    finally:
        _scoped_scratch.reset(token)
        for folder in folders:
            folder.remove_if_own()


def frees_its_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as folders:
            result = materialize(operator(*args, **kwargs))
            result_folder = folders.pop()
        _scoped_scratch.get([]).append(result_folder)
        return result

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage via :func:`create_scratch_folder` and read it back, to avoid recomputation.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, the result supports
    column pruning and gives the planner size statistics.
    """
    folder = create_scratch_folder(df.sparkSession, "interim")
    df.write.mode("append").parquet(folder.path)
    return folder.read_parquet(df.schema)


def _create_unique_folder(parent: Folder, prefix: str) -> Folder:
    folder = parent / f"{prefix}-{uuid.uuid4().hex}"
    _own_paths.add(folder.path)
    return folder
