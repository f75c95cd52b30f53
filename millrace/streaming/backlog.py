"""Consumer groups over a stored log table, with bounded backlog processing and offset resets for replay."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from millrace.errors import SettingsError
from millrace.functions.offsets import Offsets, partition_name
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import (
    end_offsets,
    first_offsets_since,
    collect_offsets,
    offsets_table,
)
from millrace.schemas import BOOLEAN, INT, LONG, MESSAGE, STRING, struct_of
from millrace.sources.batch_table import BATCH, BatchTable, Journal
from millrace.sources.log_stream import stream_from_offsets
from millrace.sources.log_table import LogTable, is_behind
from millrace.sources.storage import Folder, create_scratch_folder, scratch_scope
from millrace.streaming.job import ForeachBatchJob

_COMMITS_SCHEMA = struct_of(
    run_no=INT, step_no=INT, is_delivery=BOOLEAN, positions=MapType(STRING, LONG)
)
_NO_COMMIT = {
    "run_no": 1,
    "step_no": 0,
    "is_delivery": False,
    "positions": {},
    "last_reset": None,
}


class BacklogConsumer:
    """Copies messages unchanged from a stored log table to the output table of consumer group ``group_id``.

    Streams ``topics`` (all by default) directly from the table's files, in offset order per partition, with at most
    ``max_messages`` per *step* (micro-batch). Offsets are committed after a step's output is written and before the
    next step. A restart needs only these offsets, so the limit may change and the table may grow between restarts.

    Resetting the offsets starts the group's next *run*. Output from earlier runs is retained.
    """

    def __init__(
        self,
        table_folder: Folder,
        groups_folder: Folder,
        group_id: str,
        topics: Sequence[str] | None = None,
        max_messages: int | None = None,
    ):
        if max_messages is not None and max_messages < 1:
            raise SettingsError("a step must be allowed at least one message")
        job_folder = groups_folder.named(group_id)
        self._spark = table_folder.spark
        self._max_messages = max_messages
        self.log = LogTable(table_folder, job_folder / "indexes", topics)
        self._output = BatchTable(job_folder / "messages", MESSAGE)
        self._commits = Journal(job_folder / "commits")

    def start_at(self, offsets: DataFrame) -> None:
        """Initialize a new group from existing ``committed`` offsets. Subsequent calls are no-ops."""
        if not self._commits.batch_ids() and not self._output.batch_ids():
            self._commits.write(
                _NO_COMMIT | {"positions": collect_offsets(offsets, "committed")}
            )

    def reset(self, target: datetime | Offsets, request_id: str = "") -> None:
        """Reset partitions to the given offsets, or to their earliest offsets created at or after a timestamp.

        Other partitions are unchanged. Repeating the latest reset is a no-op, so a job that resets and then reads
        is safe to restart. To replay from the same target again, pass a new ``request_id``.
        """
        commit = self._recovered()
        by_time = isinstance(target, datetime)
        reset_key = [request_id, target.timestamp() if by_time else target]
        if commit["last_reset"] != reset_key:
            offsets = (
                collect_offsets(
                    first_offsets_since(self.log.read(), target), "msg_offset"
                )
                if by_time
                else target
            )
            updates = {
                "run_no": commit["run_no"] + 1,
                "positions": commit["positions"] | offsets,
                "last_reset": reset_key,
            }
            self._commits.write(commit | updates | {"is_delivery": False})

    def catch_up(
        self, reset_to: datetime | Offsets | None = None, max_steps: int | None = None
    ) -> None:
        """Deliver all messages from the committed offsets onward, after a :meth:`reset` if ``reset_to`` is given.

        If ``max_steps`` is set, stop after that many steps. The next call resumes from there.
        """
        if reset_to is not None:
            self.reset(reset_to)
        commit = self._recovered()
        last_step = None if max_steps is None else commit["step_no"] + max_steps
        while commit["step_no"] != last_step:
            offsets = commit["positions"]
            if not is_behind(offsets, self.log.index(offsets, self._max_messages).ends):
                return
            steps_left = None if last_step is None else last_step - commit["step_no"]
            unread = stream_from_offsets(
                self.log.indexes,
                (),
                offsets,
                MESSAGE.names,
                self._max_messages,
                steps_left,
            )
            with scratch_scope():
                _DeliveryJob(
                    unread,
                    create_scratch_folder(self._spark, "steps"),
                    self,
                    commit["step_no"] + 1,
                ).catch_up()
            commit = self._recovered()

    def deliver(self, messages: DataFrame, step_no: int) -> None:
        self._output.write(messages, step_no)
        self._commit(step_no)

    def positions(self) -> DataFrame:
        """Return the ``committed`` offset of each partition that has one."""
        return offsets_table(self._spark, self._latest()["positions"], "committed")

    def read(self) -> DataFrame:
        """Return delivered messages with 1-based ``run_no`` and ``step_no``, and that step's ``committed`` offset."""
        steps = self._commits.read(_COMMITS_SCHEMA).where("is_delivery")
        commits = steps.select(
            "run_no", "step_no", F.explode("positions").alias("partition", "committed")
        )
        delivered = self._output.read_with_batch().withColumns(
            {"step_no": F.col(BATCH).cast("int"), "partition": partition_name()}
        )
        joined = lookup_join(delivered, commits, ["step_no", "partition"])
        return joined.select(*MESSAGE.names, "run_no", "step_no", "committed")

    def _latest(self) -> dict:
        return self._commits.latest() or _NO_COMMIT

    def _recovered(self) -> dict:
        """Return the latest commit, first writing it if the consumer crashed between a step's output and commit."""
        last_step = max(self._output.batch_ids(), default=0)
        if last_step > self._latest()["step_no"]:
            self._commit(last_step)
        return self._latest()

    def _commit(self, step_no: int) -> None:
        commit = self._latest()
        next_offsets = collect_offsets(
            end_offsets(self._output.read([step_no])), "end_offset"
        )
        updates = {
            "step_no": step_no,
            "is_delivery": True,
            "positions": commit["positions"] | next_offsets,
        }
        self._commits.write(commit | updates)


class _DeliveryJob(ForeachBatchJob):
    caches_batches = False

    def __init__(
        self,
        unread: DataFrame,
        job_folder: Folder,
        consumer: BacklogConsumer,
        first_step: int,
    ):
        super().__init__(unread, job_folder)
        self._consumer = consumer
        self._first_step = first_step

    def read(self) -> DataFrame:
        return self._consumer.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._consumer.deliver(batch, self._first_step + batch_id)
