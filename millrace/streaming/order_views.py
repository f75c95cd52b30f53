"""Materialized views over the ``orders`` and ``order_events`` topics. Results are independent of arrival order."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import among
from millrace.functions.times import (
    DAY,
    HOUR,
    is_older,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from millrace.operators.decoding import decode_json_values
from millrace.operators.joins import lookup_join, salted_join
from millrace.operators.ordered import as_of_join, first_per_key, running_min
from millrace.operators.orders import (
    COMPLETED,
    REJECTED,
    STAGES,
    STATUS_FIELDS,
    stage_index,
    valid_events,
    valid_orders,
)
from millrace.operators.users import preferred_contacts, with_contact
from millrace.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MESSAGE,
    ORDER,
    ORDER_EVENT,
    PARTITION,
    POSITION,
    STRING,
    TIMESTAMP,
    TOPIC_SORT_COLUMNS,
    struct_of,
)
from millrace.sources.batch_table import BatchTable
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder, materialize, create_scratch_folder
from millrace.streaming.job import ForeachBatchJob

_SKIPPED_SCHEMA = struct_of(MESSAGE[: len(POSITION)], fault=STRING)
_VERSION_SCHEMA = struct_of(
    created_at=TIMESTAMP,
    partition_no=INT,
    msg_offset=LONG,
    user_id=STRING,
    total_price=DOUBLE,
    item_count=INT,
)
_ORDERS_SCHEMA = struct_of(
    order_id=STRING, version=_VERSION_SCHEMA, messages=LONG, stage=INT
)
_NOTIFICATIONS_SCHEMA = struct_of(
    order_id=STRING,
    user_id=STRING,
    completed_at=TIMESTAMP,
    channel=STRING,
    address=STRING,
)
_NOTIFICATION_RECORDS_SCHEMA = struct_of(
    _NOTIFICATIONS_SCHEMA,
    partition_no=INT,
    msg_offset=LONG,
    is_new=BOOLEAN,
    noted_at=TIMESTAMP,
)
_CONTACTS_SCHEMA = struct_of(user_id=STRING, channel=STRING, address=STRING)
_PLACEMENT_SCHEMA = struct_of(
    partition_no=INT, msg_offset=LONG, order_id=STRING, created_at=TIMESTAMP
)
_RESPONSES_SCHEMA = struct_of(
    _PLACEMENT_SCHEMA, first_answer=struct_of(created_at=TIMESTAMP, status=STRING)
)
_CUTOVER_OFFSETS_SCHEMA = struct_of(topic=STRING, partition_no=INT, committed=LONG)
_EVENT_COUNTS_SCHEMA = struct_of(
    event_date=DATE, status=STRING, backfilled=LONG, streamed=LONG
)
_MAX_LISTED_HOURS = 20_000


class OrderStore(ForeachBatchJob):
    """Tracks each order's latest version and most advanced status. An event may arrive before its order."""

    def __init__(
        self, order_messages: DataFrame, event_messages: DataFrame, base_dir: Folder
    ):
        common_cols = [*POSITION, "fault", "record.order_id"]
        item_count = F.array_size("record.items").alias("item_count")
        version = F.struct(
            *TOPIC_SORT_COLUMNS, "record.user_id", "record.total_price", item_count
        )
        orders = decode_json_values(order_messages, ORDER).select(
            *common_cols,
            version.alias("version"),
            F.lit(1).alias("messages"),
            F.lit(0).alias("stage"),
        )
        events = decode_json_values(
            event_messages, ORDER_EVENT, keep=STATUS_FIELDS
        ).select(*common_cols, stage_index(F.col("record.status")).alias("stage"))
        super().__init__(orders.unionByName(events, allowMissingColumns=True), base_dir)
        self.skipped = RollingTable(base_dir / "skipped", _SKIPPED_SCHEMA)
        agg_funcs = {"version": F.max, "messages": F.sum, "stage": F.max}
        self._table = KeyedTable(
            base_dir / "orders", _ORDERS_SCHEMA, ["order_id"], agg_funcs
        )

    def read(self) -> DataFrame:
        status = F.lit(list(STAGES))[F.col("stage")].alias("status")
        orders = self._table.read().where(F.col("version").isNotNull())
        return orders.select("order_id", "version.*", "messages", status).drop(
            *TOPIC_SORT_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.skipped.write(batch.where(F.col("fault").isNotNull()), batch_id)
        self._table.merge(batch.where(F.col("order_id") != ""), batch_id)


class OrderNotifications(ForeachBatchJob):
    """Emits one notification per completed order, based on its earliest "completed" event.

    A sender consumes ``outbox``, which receives exactly one row per order. A late event with an earlier timestamp
    updates only the record returned by :meth:`read`. Contacts are loaded once, when the job is created.

    The stream is stateless. Each batch is decoded once and joined to the stored records and contacts, reading only the
    buckets for its keys. Records are retained indefinitely, or for at least ``retention`` if set. An order that gets
    another "completed" event after its record has expired is treated as new.
    """

    def __init__(
        self,
        event_messages: DataFrame,
        user_contacts: DataFrame,
        base_dir: Folder,
        retention: timedelta | None = None,
    ):
        completions = valid_events(event_messages, STATUS_FIELDS).where(
            F.col("status") == COMPLETED
        )
        super().__init__(
            completions.select("order_id", "user_id", *TOPIC_SORT_COLUMNS), base_dir
        )
        self._contacts = KeyedTable(
            create_scratch_folder(base_dir.spark, "contacts"),
            _CONTACTS_SCHEMA,
            ["user_id"],
            looked_up=True,
        )
        self._contacts.merge(preferred_contacts(user_contacts), 0)
        self.outbox = BatchTable(base_dir / "outbox", _NOTIFICATIONS_SCHEMA)
        is_expired = is_older("noted_at", retention)
        self.notices = KeyedTable(
            base_dir / "notices",
            _NOTIFICATION_RECORDS_SCHEMA,
            ["order_id"],
            looked_up=True,
            expired=is_expired,
        )

    def read(self) -> DataFrame:
        return self.notices.read().select(*_NOTIFICATIONS_SCHEMA.names)

    def reduce(self, batch: DataFrame) -> DataFrame:
        return first_per_key(batch, ["order_id"], TOPIC_SORT_COLUMNS).withColumnRenamed(
            "created_at", "completed_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sort_key = F.struct("completed_at", "partition_no", "msg_offset")
        existing = self.notices.read_for(batch, before=batch_id).select(
            "order_id", sort_key.alias("known_place")
        )
        joined = batch.join(existing, "order_id", "left").withColumn(
            "is_new", F.col("known_place").isNull()
        )
        updates = joined.where(F.col("is_new") | (sort_key < F.col("known_place")))
        enriched = with_contact(updates, self._contacts.read_for(batch))
        self.notices.merge(
            enriched.withColumn("noted_at", F.current_timestamp()), batch_id
        )
        self.outbox.write(
            self.notices.changes.read([batch_id]).where("is_new"), batch_id
        )
        self.notices.forget_history(before=batch_id)


class OrderTimeouts(ForeachBatchJob):
    """Matches each order message to its first terminal event, or "timed_out" if none occurs within ``patience``.

    A stream-stream join would pair every message for an order ID with every response, and would require a watermark
    that drops late rows. Instead, both sides are stored in a table partitioned by day and sorted by hour. Each batch is
    matched by an as-of join with the stored rows for its order IDs, from the same or nearby hours.
    """

    def __init__(
        self,
        order_messages: DataFrame,
        event_messages: DataFrame,
        base_dir: Folder,
        patience: timedelta,
    ):
        placements = valid_orders(order_messages, ["order_id"]).select(
            *_PLACEMENT_SCHEMA.names
        )
        terminal_events = valid_events(event_messages, STATUS_FIELDS).where(
            F.col("status").isin(COMPLETED, REJECTED)
        )
        # "completed" sorts before "rejected", so it takes precedence when timestamps are equal.
        responses = terminal_events.select(
            "order_id", "created_at", F.struct("created_at", "status").alias("answer")
        )
        combined = placements.unionByName(responses, allowMissingColumns=True)
        super().__init__(
            combined.withColumn("hour", period_index("created_at", HOUR)), base_dir
        )
        self._patience = patience
        self._seen = RollingTable(
            base_dir / "seen",
            struct_of(self.stream.schema, day=LONG),
            ["day"],
            sort_by=["hour"],
        )
        self._outcomes = KeyedTable(
            base_dir / "outcomes",
            _RESPONSES_SCHEMA,
            _PLACEMENT_SCHEMA.names,
            {"first_answer": F.min},
        )

    def read(self) -> DataFrame:
        within_timeout = micros_between(
            "created_at", "first_answer.created_at"
        ) <= to_micros(self._patience)
        return self._outcomes.read().select(
            "partition_no",
            "msg_offset",
            "order_id",
            F.col("created_at").alias("placed_at"),
            F.when(within_timeout, F.col("first_answer.status"))
            .otherwise("timed_out")
            .alias("outcome"),
            F.when(within_timeout, F.col("first_answer.created_at")).alias(
                "answered_at"
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Rebalancing writes one file for a typical day and splits a skewed day across tasks.
        rebalanced = batch.withColumn("day", period_index("created_at", DAY)).hint(
            "rebalance", "day"
        )
        self._seen.write(rebalanced.sortWithinPartitions("day", "hour"), batch_id)
        is_first_batch = not self._seen.has_batches(before=batch_id)
        candidates = (
            batch
            if is_first_batch
            else batch.unionByName(materialize(self.related(batch, batch_id)))
        )
        is_response = F.col("answer").isNotNull()
        matched = as_of_join(
            candidates.where(~is_response).drop("answer"),
            candidates.where(is_response),
            ["order_id"],
            "created_at",
            descending=True,
            first_answer=running_min("answer"),
        )
        self._outcomes.merge(matched, batch_id)

    def related(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier rows that could match the batch, using a full scan if it has too many distinct hours."""
        timeout_hours = math.ceil(self._patience / HOUR)
        batch_hours = batch.select("hour").distinct().take(_MAX_LISTED_HOURS + 1)
        if len(batch_hours) > _MAX_LISTED_HOURS:
            candidates = self._seen.read(before=batch_id)
        else:
            hours = {
                row.hour + delta
                for row in batch_hours
                for delta in range(-timeout_hours, timeout_hours + 1)
            }
            days = {hour // (DAY // HOUR) for hour in hours}
            candidates = self._seen.read_parts(days, before=batch_id).where(
                among("hour", hours)
            )
        return salted_join(
            candidates.drop("day"),
            batch.select("order_id").distinct(),
            ["order_id"],
            "semi",
        )


class DailyEventCounts(ForeachBatchJob):
    """Counts events per day and status, combining a batch backfill and a stream with no gap or overlap.

    The ``committed`` column of ``cutover_offsets`` gives the first offset to stream for each partition. It is persisted
    on first use, so a restart uses the same cutover even if the source offsets have since advanced.
    """

    def __init__(
        self, event_messages: DataFrame, cutover_offsets: DataFrame, base_dir: Folder
    ):
        self._handover = BatchTable(
            base_dir / "handover", _CUTOVER_OFFSETS_SCHEMA
        ).append(cutover_offsets, 0)
        super().__init__(self._tallies(event_messages, streamed=True), base_dir)
        agg_funcs = {"backfilled": F.sum, "streamed": F.sum}
        self._view = KeyedTable(
            base_dir / "view", _EVENT_COUNTS_SCHEMA, ["event_date", "status"], agg_funcs
        )

    def backfill(self, stored_messages: DataFrame) -> None:
        """Load historical events. Call before the job first starts; subsequent calls are no-ops."""
        self._view.merge(self._tallies(stored_messages, streamed=False), -1)

    def read(self) -> DataFrame:
        return self._view.read().withColumn(
            "events", F.col("backfilled") + F.col("streamed")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._view.merge(batch, batch_id)

    def _tallies(self, messages: DataFrame, streamed: bool) -> DataFrame:
        is_streamed = F.col("committed").isNull() | (
            F.col("msg_offset") >= F.col("committed")
        )
        phase_messages = lookup_join(messages, self._handover, PARTITION, "left").where(
            is_streamed == streamed
        )
        events = decode_json_values(
            phase_messages, ORDER_EVENT, keep=STATUS_FIELDS
        ).where(F.col("record").isNotNull())
        return events.select(
            utc_date("created_at").alias("event_date"),
            "record.status",
            F.lit(int(not streamed)).alias("backfilled"),
            F.lit(int(streamed)).alias("streamed"),
        )
