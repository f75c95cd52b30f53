"""Base classes for restartable streaming jobs.

Each job stores its checkpoint and tables under its ``home`` directory. Restarting a job with the same directory
resumes from the checkpoint, and every sink commits each batch exactly once.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.sources.batch_table import BatchTable
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.python_sources import has_python_source
from millrace.sources.storage import Folder, scratch_scope

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Most state has one row per key and never expires, so store it on disk (RocksDB) rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PLAIN_CHECKPOINT_MANAGER = (
    f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
)


class StreamJob(ABC):
    def __init__(self, stream: DataFrame, base_dir: Folder):
        self.stream = stream
        self.home = base_dir

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``.

        Prefer :meth:`catch_up` to ``availableNow``, under which Spark runs only one batch for a Python source.
        """
        writer = self._writer().option(
            "checkpointLocation", (self.home / "checkpoint").path
        )
        with _session_defaults(self.stream.sparkSession, self._default_settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        catch_up_concurrently(self)

    def _default_settings(self) -> dict[str, str]:
        settings = dict(_STATE_DEFAULTS)
        if self.home.is_local():
            # On a local file system, the default manager spawns several processes for every rename.
            settings["spark.sql.streaming.checkpointFileManagerClass"] = (
                _PLAIN_CHECKPOINT_MANAGER
            )
        sc = self.home.spark.sparkContext
        if sc.master.startswith("local"):
            # State partitions are never coalesced, and the default of 200 is sized for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        return settings


class AppendJob(StreamJob):
    """Appends the stream's rows to a Parquet table, optionally partitioned by ``partition_by``."""

    def __init__(
        self, stream: DataFrame, base_dir: Folder, partition_by: Sequence[str] = ()
    ):
        super().__init__(stream, base_dir)
        self._output = base_dir / "output"
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        return self._output.read_parquet(self.stream.schema)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.format("parquet").option(
            "path", self._output.path
        )
        return writer.partitionBy(self._partition_by) if self._partition_by else writer


class UpsertJob(StreamJob):
    """Materializes a streaming aggregate by upserting each batch's updated rows on ``keys``."""

    def __init__(self, agg_df: DataFrame, base_dir: Folder, keys: Sequence[str]):
        super().__init__(agg_df, base_dir)
        self.table = KeyedTable(base_dir / "table", agg_df.schema, keys)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._merge)

    def _merge(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.changes.batch_ids():
            # The batch is already committed, but it must still be evaluated to update the state store.
            updates.write.format("noop").mode("append").save()
        self.table.merge(updates, batch_id)


class ForeachBatchJob(StreamJob):
    """Base class for jobs that process each micro-batch with batch operators and may write to several tables."""

    output_mode = "append"
    # Disable in jobs that read each batch only once.
    caches_batches = True

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one batch. Must be idempotent, as the batch may be retried after a failure at any point."""

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Preprocess a batch. Only the result is cached and passed to :meth:`process`."""
        return batch

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._handle
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), (cached if self.caches_batches else nullcontext)(
            self.reduce(batch)
        ) as reduced:
            if self.output_mode != "append":
                # Force evaluation so the state store is updated even when a retry skips every write.
                reduced.count()
            self.process(reduced, batch_id)


class SnapshotJob(ForeachBatchJob):
    """Writes a full snapshot of a small streaming aggregate after every batch."""

    output_mode = "complete"
    # Readers have this many batches to finish with a snapshot before it is deleted.
    snapshots_kept = 20

    def __init__(self, agg_df: DataFrame, base_dir: Folder):
        super().__init__(agg_df, base_dir)
        self._snapshots = BatchTable(base_dir / "snapshots", agg_df.schema)

    def read(self) -> DataFrame:
        return self._snapshots.latest()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._snapshots.write(batch, batch_id)
        self._snapshots.keep_newest(self.snapshots_kept)


def catch_up_concurrently(*jobs: StreamJob) -> None:
    """Run jobs concurrently until each has processed all available data.

    Python sources do not support ``availableNow``, so jobs that use one poll until there is no new data. Jobs are
    awaited in the order given, so a topic's subscriber also receives everything published by the jobs before it.
    """
    queries = []
    try:
        for job in jobs:
            needs_polling = has_python_source(job.stream)
            queries.append(
                (
                    job.start() if needs_polling else job.start(availableNow=True),
                    needs_polling,
                )
            )
        for query, needs_polling in queries:
            if needs_polling:
                query.processAllAvailable()
            else:
                query.awaitTermination()
    finally:
        for query, _ in queries:
            query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
