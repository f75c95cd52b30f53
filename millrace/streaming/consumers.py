"""Consumer groups that decode a topic into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType

from millrace import avro
from millrace.functions.envelope import header_map, position_label
from millrace.operators.decoding import (
    PASSED,
    QUARANTINED,
    UNKNOWN_SCHEMA,
    decode_framed_avro,
    decode_json_values,
    decode_status,
)
from millrace.operators.joins import lookup_join
from millrace.schemas import (
    BINARY,
    BOOLEAN,
    HEADERS,
    INT,
    LONG,
    MESSAGE,
    ORDER,
    PARTITION,
    POSITION,
    STRING,
    USER,
    struct_of,
)
from millrace.sources.batch_table import BatchFolder, BatchTable
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.registry import SchemaRegistry
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder, materialize
from millrace.sources.tables import filter_by_topics
from millrace.streaming.job import AppendJob, ForeachBatchJob, cached

PARKED = "parked"
FATAL = "fatal"
SKIPPED = "skipped"

_PARTITION_SCHEMA = struct_of(topic=STRING, partition_no=INT)
_POSITIONS_SCHEMA = struct_of(
    _PARTITION_SCHEMA, committed=LONG, halted_at=LONG, started_at=LONG
)
_REPORT_SCHEMA = struct_of(
    status=STRING,
    record=USER,
    headers=MapType(STRING, STRING),
    fault=STRING,
    run_no=INT,
)
_RAW_PAYLOAD_SCHEMA = struct_of(msg_value=BINARY, headers=HEADERS)
_STEP_SCHEMA = struct_of(
    _PARTITION_SCHEMA,
    msg_offset=LONG,
    report=_REPORT_SCHEMA,
    unread=_RAW_PAYLOAD_SCHEMA,
    waiting=BOOLEAN,
)

# Step numbers are spaced out so that each batch can be followed by retries from this many runs.
_STEPS_PER_BATCH = 1_000_000


class OrderConsumer(AppendJob):
    """Consumes JSON orders from ``topics`` as group ``group_id``, skipping messages that cannot be decoded."""

    def __init__(
        self,
        messages: DataFrame,
        groups_folder: Folder,
        group_id: str,
        topics: Sequence[str],
    ):
        decoded = decode_json_values(filter_by_topics(messages, *topics), ORDER)
        rows = decoded.select(*POSITION, "created_at", "headers", "record", "fault")
        super().__init__(
            rows.withColumn("skipped", F.col("record").isNull()),
            groups_folder.named(group_id),
            ["skipped"],
        )

    def read(self) -> DataFrame:
        return super().read().where("NOT skipped").drop("skipped", "fault")

    def skipped(self) -> DataFrame:
        """Return each skipped message's position and ``fault``, which is null for tombstones."""
        return super().read().where("skipped").select(*POSITION, "fault")


class UserConsumer(ForeachBatchJob):
    """Consumes schema-tagged user records as group ``group_id``. An invalid value halts only its own partition.

    Each new instance is the group's next *run*. The fatal message and those after it are buffered in the group's
    folder, and each run first retries them with its own ``registry``. With ``skip_bad``, invalid values are reported
    and skipped instead. Each partition must arrive in offset order: a message below the current position fails the
    job, unless it precedes the ``start_at`` offsets.
    """

    def __init__(
        self,
        messages: DataFrame,
        groups_folder: Folder,
        group_id: str,
        registry: SchemaRegistry,
        start_at: DataFrame | None = None,
        skip_bad: bool = False,
    ):
        super().__init__(
            messages.select(*POSITION, *_RAW_PAYLOAD_SCHEMA.names),
            groups_folder.named(group_id),
        )
        self._registry = registry
        self._bad_status = SKIPPED if skip_bad else FATAL
        self._runs = BatchFolder(self.home / "runs")
        self.run_no = max(self._runs.batch_ids(), default=0) + 1
        self._steps = RollingTable(
            self.home / "users", _STEP_SCHEMA, ["waiting"], sort_by=POSITION
        )
        aggregations = dict.fromkeys(_POSITIONS_SCHEMA.names[len(PARTITION) :], F.max)
        self._positions = KeyedTable(
            self.home / "positions", _POSITIONS_SCHEMA, PARTITION, aggregations
        )
        if start_at is not None:
            initial_columns = {
                "halted_at": F.lit(None).cast("long"),
                "started_at": F.col("committed"),
            }
            self._positions.merge(start_at.withColumns(initial_columns), -1)

    def start(self, **trigger) -> StreamingQuery:
        if self.run_no not in self._runs.batch_ids():
            self._runs.commit(Folder.create, self.run_no)
            self._retry_waiting()
        return super().start(**trigger)

    def read(self) -> DataFrame:
        """Return consumed messages ("read", "deleted" or "skipped"), plus a "fatal" row for each halt in each run."""
        return self._steps.read().where("NOT waiting").select(*POSITION, "report.*")

    def positions(self) -> DataFrame:
        """Return each partition's next offset to read and, if it is halted, the offset of the fatal message."""
        is_halted = F.col("halted_at") >= F.zeroifnull("committed")
        return (
            self._positions.read()
            .withColumn("halted_at", F.when(is_halted, F.col("halted_at")))
            .drop("started_at")
        )

    def with_committed(self, df: DataFrame) -> DataFrame:
        """Add a snapshot of each partition's ``committed`` offset (null if unset) that stays valid after later runs."""
        return lookup_join(
            df, materialize(self.positions().drop("halted_at")), PARTITION, "left"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step_no = batch_id * _STEPS_PER_BATCH
        offset = F.col("msg_offset")
        if step_no < max(self._steps.batches.batch_ids(), default=step_no):
            # Skip this replayed batch: a retry has already committed its step and written a later one.
            return
        is_out_of_order = offset < F.greatest("committed", "halted_at")
        order_error = F.raise_error(
            F.concat(position_label(), F.lit(" arrived after later offsets"))
        )
        is_eligible = (
            F.when(offset < F.col("started_at"), False)
            .when(is_out_of_order, order_error)
            .otherwise(True)
        )
        eligible = lookup_join(
            batch, self._positions.read(before=step_no), PARTITION, "left"
        ).where(is_eligible)
        self._take_step(eligible, step_no, are_stored=False)

    def _retry_waiting(self) -> None:
        if not (steps := self._steps.batches.batch_ids()):
            return
        # The previous run may have crashed after writing a step's output but before committing it.
        self._commit(steps[-1])
        halted = self.positions().where(F.col("halted_at").isNotNull())
        if not halted.isEmpty():
            buffered = self._steps.read().where("waiting").select(*POSITION, "unread.*")
            pending = lookup_join(buffered, halted, PARTITION).where(
                F.col("msg_offset") >= F.col("halted_at")
            )
            self._take_step(
                pending.withColumn("halted_at", F.lit(None).cast("long")),
                steps[-1] + 1,
                are_stored=True,
            )

    def _take_step(self, messages: DataFrame, step_no: int, are_stored: bool) -> None:
        """Persist processed and buffered messages in a single write, then commit the offsets."""
        offset = F.col("msg_offset")
        # Values from halted partitions are buffered without being decoded.
        value_to_decode = F.when(F.col("halted_at").isNull(), F.col("msg_value"))
        prepared = messages.withColumns(
            {
                "unread": F.struct(*_RAW_PAYLOAD_SCHEMA.names),
                "msg_value": value_to_decode,
            }
        )
        with cached(
            decode_framed_avro(prepared, self._registry, avro.USER).drop("msg_value")
        ) as decoded:
            classified = decoded.withColumn(
                "status", decode_status(valid="read", bad=self._bad_status)
            )
            fatal_offsets = (
                classified.where(F.col("status") == FATAL)
                .groupBy(*PARTITION)
                .agg(F.min(offset).alias("halt"))
            )
            halt_offset = F.coalesce("halted_at", "halt", offset + 1)
            # A fatal message produces two rows: one to report it and one to buffer it for retry.
            is_buffered = F.explode(
                F.array_distinct(F.array(offset > halt_offset, offset >= halt_offset))
            )
            report = F.struct(
                "status", "record", header_map(), "fault", F.lit(self.run_no)
            ).cast(_REPORT_SCHEMA)
            rows = lookup_join(classified, fatal_offsets, PARTITION, "left").withColumn(
                "waiting", is_buffered
            )
            rows = rows.withColumn("report", F.when(~rows.waiting, report))
            rows = rows.withColumn("unread", F.when(rows.waiting, rows.unread))
            self._steps.write(
                rows.where("NOT waiting") if are_stored else rows, step_no
            )
        self._commit(step_no)

    def _commit(self, step_no: int) -> None:
        offset = F.col("msg_offset")
        is_fatal = F.col("report.status") == FATAL
        updates = {
            "committed": F.when(~is_fatal, offset + 1),
            "halted_at": F.when(is_fatal, offset),
            "started_at": F.lit(None).cast("long"),
        }
        self._positions.merge(
            self._steps.batches.read([step_no])
            .where("NOT waiting")
            .withColumns(updates),
            step_no,
        )


class ParkingUserConsumer(AppendJob):
    """Consumes schema-tagged user records without halting on errors.

    Messages with an unknown schema are parked for retry and other invalid messages are quarantined, both with
    their raw bytes. Create a new instance for each run, with the current registry and the next ``run_no``.
    """

    def __init__(
        self,
        messages: DataFrame,
        job_folder: Folder,
        registry: SchemaRegistry,
        run_no: int,
    ):
        self._registry = registry
        self._run_no = run_no
        super().__init__(
            self._sorted_out(messages.where(F.col("msg_value").isNotNull())),
            job_folder,
            ["outcome"],
        )
        self._retries = BatchTable(
            job_folder / "retries", self.stream.schema, ["outcome"]
        )

    def start(self, **trigger):
        """Retry messages parked by earlier runs, then resume the stream."""
        parked = self.read().where(
            (F.col("outcome") == PARKED) & (F.col("run_no") < self._run_no)
        )
        if not parked.isEmpty():
            self._retries.write(self._sorted_out(parked), self._run_no)
        return super().start(**trigger)

    def read(self) -> DataFrame:
        """Return one row per message, with its latest ``outcome`` and the ``run_no`` that last processed it."""
        last_retry_run = max(self._retries.batch_ids(), default=0)
        is_superseded = (F.col("outcome") == PARKED) & (
            F.col("run_no") < last_retry_run
        )
        return super().read().unionByName(self._retries.read()).where(~is_superseded)

    def _sorted_out(self, messages: DataFrame) -> DataFrame:
        fault = F.col("fault")
        return decode_framed_avro(
            messages.select(*MESSAGE.names), self._registry, avro.USER
        ).withColumns(
            {
                "msg_value": F.when(fault.isNotNull(), F.col("msg_value")),
                "run_no": F.lit(self._run_no),
                "outcome": F.when(fault.isNull(), PASSED)
                .when(fault == UNKNOWN_SCHEMA, PARKED)
                .otherwise(QUARANTINED),
            }
        )
