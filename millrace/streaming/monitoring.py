"""Streaming jobs that monitor log traffic and consumer group activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.common import is_non_empty
from millrace.functions.envelope import message_size_bytes
from millrace.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    millis_between,
    period_index,
    period_start,
)
from millrace.operators.joins import lookup_join, prefilter_by_keys
from millrace.operators.ordered import running_max, with_running_aggregates
from millrace.schemas import (
    GROUP_PARTITION,
    INT,
    LONG,
    PARTITION,
    POSITION,
    STRING,
    TIMESTAMP,
    struct_of,
)
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder
from millrace.streaming.job import ForeachBatchJob, UpsertJob

_PARTITION_SCHEMA = struct_of(topic=STRING, partition_no=INT)
_CLOCKS_SCHEMA = struct_of(_PARTITION_SCHEMA, clock=TIMESTAMP)
_LATE_MESSAGES_SCHEMA = struct_of(
    _PARTITION_SCHEMA,
    msg_offset=LONG,
    created_at=TIMESTAMP,
    seen_until=TIMESTAMP,
    late_ms=LONG,
)
_SESSIONS_SCHEMA = struct_of(
    struct_of(group_id=STRING),
    _PARTITION_SCHEMA,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    trace_rows=LONG,
    min_offset=LONG,
    max_offset=LONG,
)


def select_message_sizes(messages: DataFrame) -> DataFrame:
    """Select the per-message columns required by :class:`HourlyThroughput`."""
    return messages.select(
        "topic",
        "created_at",
        message_size_bytes().alias("size"),
        is_non_empty("msg_key").alias("has_key"),
        F.col("msg_value").isNull().alias("is_delete"),
    )


class HourlyThroughput(UpsertJob):
    """Counts messages and bytes per topic and hour from :func:`select_message_sizes`. Late data is never dropped."""

    def __init__(self, sizes: DataFrame, base_dir: Folder):
        hour = period_start(period_index("created_at", HOUR), HOUR)
        hourly_stats = sizes.groupBy("topic", hour.alias("window_start")).agg(
            F.count("*").alias("messages"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            F.count_if(~F.col("has_key")).alias("keyless"),
            F.count_if("is_delete").alias("delete_markers"),
        )
        super().__init__(hourly_stats, base_dir, ["topic", "window_start"])


class LateMessageDetector(ForeachBatchJob):
    """Detects messages more than ``tolerance`` behind the maximum event time seen so far in their partition.

    Each partition must arrive in offset order. Its maximum event time is tracked across batches in a table rather
    than in keyed state, which would route an entire partition through a single task.
    """

    def __init__(self, messages: DataFrame, base_dir: Folder, tolerance: timedelta):
        super().__init__(messages.select(*POSITION, "created_at"), base_dir)
        self._tolerance = tolerance
        self._late = RollingTable(base_dir / "late", _LATE_MESSAGES_SCHEMA)
        self._clocks = KeyedTable(
            base_dir / "clocks", _CLOCKS_SCHEMA, PARTITION, {"clock": F.max}
        )

    def read(self) -> DataFrame:
        return self._late.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with_max_time = with_running_aggregates(
            batch, PARTITION, ["msg_offset"], seen_in_batch=running_max("created_at")
        )
        late_messages = (
            lookup_join(
                with_max_time, self._clocks.read(before=batch_id), PARTITION, "left"
            )
            .withColumn("seen_until", F.greatest("seen_in_batch", "clock"))
            .where(
                micros_between("created_at", "seen_until") > to_micros(self._tolerance)
            )
            .withColumn("late_ms", millis_between("created_at", "seen_until"))
        )
        self._late.write(late_messages, batch_id)
        self._clocks.merge(batch.withColumnRenamed("created_at", "clock"), batch_id)


class ConsumerSessions(ForeachBatchJob):
    """Sessionizes reads per consumer group and partition. Inactivity longer than ``gap`` ends a session.

    Reads in the same tumbling window of length ``gap`` always share a session, so each batch is pre-aggregated to one
    row per window. These rows are merged with the stored sessions, so a late read can bridge two sessions. Only changed
    sessions are written; a session merged into another gets a tombstone row with null ``trace_rows``.
    """

    def __init__(self, reads: DataFrame, base_dir: Folder, gap: timedelta):
        super().__init__(
            reads.select(*GROUP_PARTITION, "msg_offset", "read_at"), base_dir
        )
        self._gap = gap
        self.sessions = KeyedTable(
            base_dir / "sessions", _SESSIONS_SCHEMA, [*GROUP_PARTITION, "session_start"]
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self.sessions.read(before).where(F.col("trace_rows").isNotNull())

    def reduce(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            *GROUP_PARTITION, period_index("read_at", self._gap).alias("period")
        ).agg(
            F.min("read_at").alias("session_start"),
            F.max("read_at").alias("session_end"),
            F.count("*").alias("trace_rows"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        intervals = batch.unionByName(
            prefilter_by_keys(self.read(batch_id), batch, GROUP_PARTITION),
            allowMissingColumns=True,
        )
        window_spec = Window.partitionBy(*GROUP_PARTITION).orderBy(
            "session_start", "period"
        )
        prev_max_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.coalesce(
            micros_between(prev_max_end, "session_start") > to_micros(self._gap),
            F.lit(True),
        )
        sessionized = intervals.withColumn("opens", is_new_session).withColumn(
            "session_no", F.count_if("opens").over(window_spec)
        )

        agg_funcs = {
            "session_end": F.max,
            "trace_rows": F.sum,
            "min_offset": F.min,
            "max_offset": F.max,
        }
        sessions = sessionized.groupBy(*GROUP_PARTITION, "session_no").agg(
            F.min("session_start").alias("start"),
            F.collect_list(
                F.when(F.col("period").isNull(), F.col("session_start"))
            ).alias("stored_starts"),
            F.count("period").alias("new_parts"),
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
        )
        session_starts = F.explode(F.array_union("stored_starts", F.array("start")))
        updates = sessions.where(F.col("new_parts") > 0).withColumn(
            "session_start", session_starts
        )
        is_current = F.col("session_start") == F.col("start")
        self.sessions.merge(
            updates.withColumn("trace_rows", F.when(is_current, F.col("trace_rows"))),
            batch_id,
        )
