"""A partitioned, Parquet-backed message log that producers publish to and streams subscribe to."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import CommitError, TopicError
from millrace.functions.offsets import Offsets
from millrace.functions.partitioners import (
    Partitioner,
    choose_partition,
    crc32_partition,
    cyclic_partition,
)
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import (
    assign_offsets,
    end_offsets,
    collect_offsets,
    offsets_table,
)
from millrace.operators.retention import clean_up, has_compacted_topic
from millrace.schemas import INT, POSITION, STORED_MESSAGE, STRING, struct_of
from millrace.sources.batch_table import BATCH, BatchFolder, Journal
from millrace.sources.log_index import (
    INDEX_FILE,
    LogIndex,
    FileSpan,
    get_file_end_boundaries,
    get_deleted_tail_boundaries,
    count_messages_per_file,
    load_latest_index,
    load_index,
    compute_file_spans,
)
from millrace.sources.log_stream import stream_from_offsets
from millrace.sources.settings_tables import create_literal_table, load_settings_rows
from millrace.sources.storage import Folder, materialize, scratch_scope
from millrace.sources.tables import filter_by_topics

_TOPICS_SCHEMA = struct_of(topic=STRING, partition_count=INT)
_SMALL_FILE_BYTES = 8 << 20


class CleanupResult(NamedTuple):
    """Log size before and after a cleanup. ``leftovers`` lists obsolete paths that were not deleted."""

    bytes_before: int
    bytes_after: int
    leftovers: list[str]


class TopicLog:
    """A single-writer, multi-reader message log.

    Each write creates a folder of data files and an index of their offset ranges and the log's end offsets. Appends
    therefore never scan existing messages, and a partition emptied by cleanup resumes from its previous end offset.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.groups = folder / "groups"
        self._catalog = Journal(folder / "catalog")
        self._writes = BatchFolder(folder / "messages")

    @classmethod
    def create(
        cls, folder: Folder, topics: Mapping[str, int], after: DataFrame | None = None
    ) -> "TopicLog":
        """Open the log and create any missing ``topics`` (a mapping of name to partition count).

        To continue an older log, pass it as ``after``. Each partition then starts at that log's end offset.
        """
        log = cls(folder)
        catalog = log._catalog.latest() or {"topics": {}, "starts": {}}
        partition_counts = catalog["topics"]
        for topic, count in topics.items():
            if count < 1 or partition_counts.get(topic, count) != count:
                raise TopicError(f"topic {topic!r} cannot have {count} partitions")
        if topics.keys() - partition_counts.keys():
            if after is not None and not partition_counts:
                catalog["starts"] = collect_offsets(end_offsets(after), "end_offset")
            log._catalog.write(catalog | {"topics": {**partition_counts, **topics}})
        return log

    def topics(self) -> DataFrame:
        """Return the ``topic`` and ``partition_count`` of every topic."""
        return create_literal_table(
            self.folder.spark, self._cataloged("topics").items(), _TOPICS_SCHEMA
        )

    def require(self, *topics: str) -> None:
        missing = sorted(set(topics) - self._cataloged("topics").keys())
        if missing:
            raise TopicError(
                f"no such topic in {self.folder.path}: {', '.join(missing)}"
            )

    def end_offsets(self) -> DataFrame:
        """Return the ``end_offset`` (next offset to assign) of each partition that has ever held a message."""
        return offsets_table(self.folder.spark, self._newest().ends, "end_offset")

    def read(self, *topics: str) -> DataFrame:
        latest = self._newest()
        base = (
            load_index(self._writes, latest.since)
            if latest.since < latest.number
            else latest
        )
        appended_folders = [
            f"{BATCH}={write_id}"
            for write_id in range(base.number + 1, latest.number + 1)
        ]
        return filter_by_topics(
            self._scan([*count_messages_per_file(base.spans), *appended_folders]),
            *topics,
        )

    def subscribe(
        self,
        *topics: str,
        positions: Offsets | None = None,
        columns: Sequence[str] = tuple(STORED_MESSAGE.names),
    ) -> DataFrame:
        """Stream ``topics`` from ``positions``, in offset order per partition. See :func:`stream_from_offsets`."""
        self.require(*topics)
        return stream_from_offsets(self._writes, topics, positions, columns)

    def publish(
        self,
        messages: DataFrame,
        batch_id: int | None = None,
        keyed: Partitioner = crc32_partition,
        keyless: Partitioner = cyclic_partition,
        order: Sequence[str] = ("send_seq",),
    ) -> DataFrame:
        """Append messages and return the stored rows with their assigned partitions and offsets.

        ``messages`` must have ``topic``, ``send_seq`` and the content columns. Offsets are assigned by the
        ``order`` columns, which must uniquely identify each message. The append is atomic and fails entirely if
        any topic does not exist. Replaying a ``batch_id`` writes nothing and returns the previously stored rows,
        or no rows if the log has since been cleaned up.
        """
        latest = self._newest()
        if batch_id is not None and batch_id <= latest.note.get(
            "batch_id", batch_id - 1
        ):
            return self._deliveries(batch_id, latest)
        partition = choose_partition(
            F.col("msg_key"),
            F.col("send_seq"),
            F.col("partition_count"),
            keyed,
            keyless,
        )
        partitioned = self._checked(messages).withColumn("partition_no", partition)
        with_offsets = assign_offsets(
            partitioned,
            order,
            offsets_table(self.folder.spark, latest.ends, "end_offset"),
        )
        return self._scan(
            [f"{BATCH}={self._write(with_offsets, latest, batch_id).number}"]
        )

    def load(self, messages: DataFrame) -> None:
        """Import another log's messages at their original offsets, which must not precede the current end offsets."""
        self._write(
            _sort_by_position(
                messages.withColumn("send_seq", F.lit(None).cast("long"))
            ),
            self._newest(),
        )

    def clean_up(self, topic_configs: DataFrame, now: datetime) -> CleanupResult:
        """Apply each topic's cleanup policy as of ``now``, reclaiming storage in place via :meth:`keep_only`."""

        def apply_cleanup_policy(log: DataFrame) -> DataFrame:
            # Compaction only checks whether a value is null, so truncate values to avoid shuffling them.
            truncated_value = F.when(
                has_compacted_topic(topic_configs), F.substring("msg_value", 1, 0)
            )
            pruned = log.drop("headers").withColumn(
                "msg_value", truncated_value.otherwise(F.col("msg_value"))
            )
            return clean_up(pruned, topic_configs, F.lit(now))

        return self.keep_only(apply_cleanup_policy)

    def keep_only(self, filter_fn: Callable[[DataFrame], DataFrame]) -> CleanupResult:
        """Retain only the messages returned by ``filter_fn``, which must preserve its input's extra ``file`` column.

        Fully retained files are untouched, fully filtered files are dropped, and the rest are rewritten. Readers switch
        to the cleaned log atomically before anything is deleted, so an interruption always leaves a consistent log.

        Only files written by the current run are deleted, whether for this cleanup or a failed one. Obsolete files from
        earlier runs are reported as ``leftovers`` by every cleanup until a storage administrator removes them.
        """
        return self._reorganize(
            lambda spans, latest: self._thin_out(spans, filter_fn, latest)
        )

    def merge_small_files(self, below_bytes: int = _SMALL_FILE_BYTES) -> CleanupResult:
        """Merge small files into a few large, sorted files. Run this periodically on logs with frequent appends.

        Offsets are preserved, so reader positions stay valid. Files are replaced as in :meth:`keep_only`.
        """

        def merge(spans: list[FileSpan], latest: LogIndex) -> LogIndex:
            file_sizes = Counter()
            for span in spans:
                file_sizes[span.file] += span.size
            small_files = {
                file for file, size in file_sizes.items() if size < below_bytes
            }
            # Files from a single write are already sorted, so merging them would be a no-op.
            if len({file.partition("/")[0] for file in small_files}) < 2:
                return latest
            merged = _sort_by_position(self._scan(sorted(small_files)))
            return self._write(
                merged,
                latest,
                untouched=[span for span in spans if span.file not in small_files],
            )

        return self._reorganize(merge)

    def _reorganize(
        self, rewrite_fn: Callable[[list[FileSpan], LogIndex], LogIndex]
    ) -> CleanupResult:
        """Rewrite the log with ``rewrite_fn``, which maps all spans and the latest index to the resulting index."""
        latest, bytes_before = self._newest(), self._writes.folder.size()
        indexes = (
            load_index(self._writes, write_id)
            for write_id in range(latest.since, latest.number + 1)
        )
        spans = [span for index in indexes for span in index.spans]
        if spans:
            with scratch_scope():
                latest = rewrite_fn(spans, latest)
        undeleted_paths = self._remove_superseded(latest)
        return CleanupResult(bytes_before, self._writes.folder.size(), undeleted_paths)

    def _thin_out(
        self,
        spans: list[FileSpan],
        filter_fn: Callable[[DataFrame], DataFrame],
        latest: LogIndex,
    ) -> LogIndex:
        old_counts = count_messages_per_file(spans)
        file = F.substring_index("_metadata.file_path", "/", -2)
        retained = materialize(
            filter_fn(self._scan(old_counts).withColumn("file", file)).select(
                "file", *POSITION
            )
        )
        new_counts = dict(retained.groupBy("file").count().collect())
        if new_counts == old_counts:
            return latest
        files_to_rewrite = [
            file for file in new_counts if new_counts[file] < old_counts[file]
        ]
        rewritten = _sort_by_position(
            self._scan(files_to_rewrite).join(retained, list(POSITION), "semi")
        )
        return self._write(
            rewritten,
            latest,
            untouched=[
                s for s in spans if new_counts.get(s.file) == old_counts[s.file]
            ],
        )

    def _write(
        self,
        messages: DataFrame,
        latest: LogIndex,
        batch_id: int | None = None,
        untouched: list[FileSpan] | None = None,
    ) -> LogIndex:
        """Append messages or, if ``untouched`` is given, replace the log with the messages plus those spans.

        Fails if another write was committed after the ``latest`` index.
        """
        write_id = latest.number + 1
        staging = self._writes.folder.staging()
        messages.to(STORED_MESSAGE).write.parquet(staging.path)
        file = F.concat(F.lit(f"{BATCH}={write_id}/"), "_metadata.file_name")
        spans = compute_file_spans(staging.read_parquet(STORED_MESSAGE), file) + (
            untouched or []
        )
        ends = dict(latest.ends)
        for span in spans:
            if untouched is None and span.first_offset < latest.ends.get(
                span.partition, 0
            ):
                raise CommitError(
                    f"offset {span.first_offset} of {span.partition} lies before the partition's end"
                )
            ends[span.partition] = max(span.end_offset, ends.get(span.partition, 0))
        base_id = latest.since if untouched is None else write_id
        metadata = (
            latest.note
            if batch_id is None
            else {"batch_id": batch_id, "written_as": write_id}
        )
        boundaries = get_file_end_boundaries(spans) + (
            get_deleted_tail_boundaries(spans, ends) if base_id == write_id else []
        )
        index = LogIndex(write_id, base_id, ends, spans, boundaries, metadata)
        staging.write_text(INDEX_FILE, index.to_json())
        staging.publish_as(self._writes.batch_folder(write_id))
        return index

    def _remove_superseded(self, latest: LogIndex) -> list[str]:
        """Delete superseded and unpublished files, and return the paths that could not be deleted."""
        live_files_by_folder = defaultdict(set)
        undeleted_paths = []
        for span in (
            load_index(self._writes, latest.since).spans if latest.since else []
        ):
            folder_name, _, file_name = span.file.partition("/")
            live_files_by_folder[(self._writes.folder / folder_name).path].add(
                file_name
            )
        superseded = map(
            self._writes.batch_folder, self._writes.batch_ids(before=latest.since)
        )
        for folder in [*superseded, *self._writes.folder.unpublished()]:
            live_files = live_files_by_folder[folder.path]
            if not folder.remove_if_own(live_files):
                stale_files = [
                    name
                    for name in folder.names()
                    if name not in live_files and not name.startswith("_")
                ]
                undeleted_paths += (
                    [(folder / name).path for name in stale_files]
                    if live_files
                    else [folder.path]
                )
        return undeleted_paths

    def _deliveries(self, batch_id: int, index: LogIndex) -> DataFrame:
        """Return the rows a producer batch wrote, walking back through each index's link to the latest such batch."""
        base_id = index.since
        while (
            index.note.get("batch_id", batch_id) > batch_id
            and index.note["written_as"] > base_id
        ):
            index = load_index(self._writes, index.note["written_as"] - 1)
        if index.note.get("written_as", base_id) < base_id:
            return self._scan([])
        if index.note.get("batch_id") != batch_id:
            raise CommitError(
                f"batch {batch_id} cannot follow a later one in {self.folder.path}"
            )
        return self._scan([f"{BATCH}={index.note['written_as']}"])

    def _checked(self, messages: DataFrame) -> DataFrame:
        """Add ``partition_count``, failing the job on a null ``send_seq`` or an unknown topic."""
        seq_error = F.raise_error("a message has no send_seq")
        topic_error = F.raise_error(F.concat_ws(" ", F.lit("no such topic:"), "topic"))
        validated = messages.withColumn(
            "topic",
            F.when(F.col("send_seq").isNull(), seq_error).otherwise(F.col("topic")),
        )
        joined = lookup_join(validated, self.topics(), ["topic"], "left")
        return joined.withColumn(
            "partition_count", F.coalesce("partition_count", topic_error)
        )

    def _cataloged(self, section: str) -> dict[str, int]:
        return (self._catalog.latest() or {}).get(section, {})

    def _newest(self) -> LogIndex:
        """Return the latest index, or the log's initial state if nothing has been written yet."""
        return load_latest_index(self._writes) or LogIndex(
            -1, 0, self._cataloged("starts"), [], [], {}
        )

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = [
            (self._writes.folder / relative_path).path
            for relative_path in relative_paths
        ]
        if not paths:
            return create_literal_table(self.folder.spark, [], STORED_MESSAGE)
        return self.folder.spark.read.schema(STORED_MESSAGE).parquet(*paths)


def get_partition_counts(topic_configs: DataFrame) -> dict[str, int]:
    """Return each configured topic's partition count, for use as ``topics`` in :meth:`TopicLog.create`."""
    return dict(
        load_settings_rows(topic_configs.select(*_TOPICS_SCHEMA.names), "topics")
    )


def _sort_by_position(messages: DataFrame) -> DataFrame:
    return messages.repartitionByRange(*POSITION).sortWithinPartitions(*POSITION)
