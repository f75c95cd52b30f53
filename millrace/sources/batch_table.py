"""Parquet tables with exactly-once writes, keyed by batch ID.

``foreachBatch`` may replay a batch after a failure, and plain appends expose partial writes to readers.
Here each batch is written to a hidden staging directory and then renamed to ``batch=<id>``, which makes
commits atomic and idempotent. This requires a single writer per table and a file system with atomic
directory renames.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.errors import CommitError
from millrace.schemas import LONG, struct_of
from millrace.sources.settings_tables import create_literal_table
from millrace.sources.storage import Folder, create_stream_reader

BATCH = "batch"

_ENTRY_FILE = "entry.json"


class BatchFolder:
    """A directory of numbered batches in any file format."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        prefix = f"{BATCH}="
        committed_ids = (
            int(name.removeprefix(prefix))
            for name in self.folder.names()
            if name.startswith(prefix)
        )
        return sorted(
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        )

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH}={batch_id}"

    def commit(
        self, write_fn: Callable[[Folder], None], batch_id: int | None = None
    ) -> int:
        """Call ``write_fn`` on a staging directory and publish it, unless the batch is already committed.

        A batch may depend on earlier batches, so a new ID must be greater than all committed IDs.
        """
        committed_ids = self.batch_ids()
        if batch_id is None:
            batch_id = max(committed_ids, default=-1) + 1
        if batch_id in committed_ids:
            return batch_id
        if committed_ids and batch_id < committed_ids[-1]:
            raise CommitError(
                f"batch {batch_id} cannot follow batch {committed_ids[-1]} in {self.folder.path}"
            )
        staging_dir = self.folder.staging()
        write_fn(staging_dir)
        staging_dir.publish_as(self.batch_folder(batch_id))
        return batch_id

    def forget(self, batch_ids: Iterable[int]) -> None:
        """Delete batches that are no longer needed. Only batches written by this run are removed."""
        for batch_id in batch_ids:
            self.batch_folder(batch_id).remove_if_own()

    def keep_newest(self, count: int) -> None:
        """Prune superseded batches, keeping the latest ``count``. Jobs that may replay a batch should keep two."""
        self.forget(self.batch_ids()[:-count])


class Journal(BatchFolder):
    """A log with one small JSON entry per batch, such as job progress. Writes do not trigger a Spark job."""

    def write(self, entry: dict, batch_id: int | None = None) -> None:
        self.commit(
            lambda staging_dir: staging_dir.write_text(_ENTRY_FILE, json.dumps(entry)),
            batch_id,
        )

    def latest(self, before: int | None = None) -> dict | None:
        latest_ids = self.batch_ids(before)[-1:]
        return (
            json.loads(self.batch_folder(*latest_ids).read_text(_ENTRY_FILE))
            if latest_ids
            else None
        )

    def read(self, schema: StructType) -> DataFrame:
        """Return all entries as a DataFrame."""
        if not self.batch_ids():
            return create_literal_table(self.folder.spark, [], schema)
        return self.folder.spark.read.schema(schema).json(self.folder.path).drop(BATCH)


class BatchTable(BatchFolder):
    """An append-only table in which each batch is partitioned by the ``partition_by`` columns."""

    def __init__(
        self, folder: Folder, schema: StructType, partition_by: Sequence[str] = ()
    ):
        super().__init__(folder)
        self.schema = schema
        self.partition_by = list(partition_by)
        self._listed: dict[int, frozenset[str]] = {}

    def write(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write one batch and return its ID, which defaults to the next in sequence."""
        writer = df.to(self.schema).write.partitionBy(self.partition_by)
        return self.commit(
            lambda staging_dir: writer.parquet(staging_dir.path), batch_id
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write one batch with :meth:`write` and read it back from storage."""
        return self.read([self.write(df, batch_id)])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        return self.read_with_batch(batch_ids).drop(BATCH)

    def read_with_batch(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return self._scan(
            [
                self.batch_folder(i)
                for i in (self.batch_ids() if batch_ids is None else batch_ids)
            ]
        )

    def read_parts(self, partitions_by_batch: Mapping[int, Iterable[int]]) -> DataFrame:
        """Like :meth:`read_with_batch`, but pruned to the given values of the first ``partition_by`` column.

        Files in other partitions are not listed. Batches are immutable, so their directory listings are cached.
        """
        folders = []
        for batch_id, partition_values in partitions_by_batch.items():
            batch_dir = self.batch_folder(batch_id)
            if batch_id not in self._listed:
                self._listed[batch_id] = frozenset(batch_dir.names())
            partition_names = {
                f"{self.partition_by[0]}={value}" for value in partition_values
            }
            folders += [
                batch_dir / name
                for name in sorted(partition_names & self._listed[batch_id])
            ]
        return self._scan(folders)

    def forget(self, batch_ids: Iterable[int]) -> None:
        for batch_id in batch_ids:
            self._listed.pop(batch_id, None)
            super().forget([batch_id])

    def latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables in which each batch supersedes the previous one."""
        return self.read(self.batch_ids(before)[-1:])

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read an unpartitioned table as a stream, starting from its first batch."""
        reader = (
            create_stream_reader(self.folder.spark, max_files)
            .schema(self.schema)
            .option("recursiveFileLookup", "true")
        )
        return reader.parquet(self.folder.create().path)

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        schema = struct_of(self.schema, **{BATCH: LONG})
        if not folders:
            return create_literal_table(self.folder.spark, [], schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[folder.path for folder in folders]).select(
            *schema.names
        )


def write_next_batch(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the next batch in ``folder`` and read it back from storage."""
    return BatchTable(folder, df.schema, partition_by).append(df)
