"""Stream deduplication that handles arbitrarily late duplicates.

``dropDuplicates`` would keep every ID in the state store indefinitely, or drop late rows if given a watermark. It
also keeps an arbitrary row per ID, after shuffling all of that ID's rows to one task. Instead, each batch is reduced
to one row per ID and then anti-joined against a persisted ID table, so the streams themselves are stateless.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.envelope import message_id
from millrace.functions.times import is_older
from millrace.operators.ordered import first_per_key
from millrace.schemas import LOW_WATERMARK, POSITION, STRING, TIMESTAMP, struct_of
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder
from millrace.streaming.job import ForeachBatchJob, cached
from millrace.streaming.sequence import SequenceMerge


def dedup_id() -> Column:
    """Return the message ID, falling back to its position so messages without an ID never count as duplicates."""
    position_key = F.format_string("at:%d@%d", "partition_no", "msg_offset")
    return F.coalesce(
        F.concat(F.lit("id:"), F.nullif(message_id(), F.lit(""))), position_key
    )


class SeenIdStore:
    """Stores the IDs seen in a job's batches, either indefinitely or for at least ``ttl``.

    Recent IDs are stored in a small folder per batch and later compacted into :class:`KeyedTable` hash buckets. A batch
    reads only the buckets it needs. The TTL is measured from arrival time, so event timestamps cannot expire an ID.
    """

    def __init__(self, folder: Folder, ids: StructType, ttl: timedelta | None = None):
        self._ids = ids.names
        is_expired = is_older("seen_at", ttl)
        self.table = KeyedTable(
            folder,
            struct_of(ids, seen_at=TIMESTAMP),
            ids.names,
            looked_up=True,
            expired=is_expired,
        )

    def before(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Return IDs from earlier batches, including at least those that also appear in ``df``."""
        return self.table.read_for(df, before=batch_id).select(*self._ids)

    def add(self, new_rows: DataFrame, batch_id: int) -> None:
        self.table.merge(
            new_rows.withColumn("seen_at", F.current_timestamp()), batch_id
        )
        self.table.forget_history(before=batch_id)


class NewOrderJob(ForeachBatchJob):
    """Processes the first submission of each order ID, in ``order_seq`` order across batches.

    Orders must arrive in sequence or include a ``low_watermark`` that :class:`SequenceMerge` can use to reorder them.
    The job fails if an order arrives after later ones have been processed.
    """

    def __init__(self, orders: DataFrame, job_folder: Folder):
        super().__init__(orders, job_folder)
        self._sequence = SequenceMerge(
            job_folder / "sequence", orders.schema, "order_seq"
        )
        self._seen = SeenIdStore(job_folder / "order-ids", struct_of(order_id=STRING))

    @abstractmethod
    def process_new(self, orders: DataFrame, batch_id: int) -> None:
        """Process new orders that are next in sequence. May be called again with the same orders after a failure."""

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Preprocess new orders once, after deduplication and before :meth:`process_new`."""
        return orders

    def reduce(self, batch: DataFrame) -> DataFrame:
        return first_per_key(batch, ["order_id"], ["order_seq"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if (released := self._sequence.release(batch, batch_id)) is None:
            return
        # Drop rows without an ID after sequencing, because a batch of only such rows still advances the watermark.
        valid_orders = released.drop(LOW_WATERMARK).where(F.col("order_id") != "")
        new_orders = self.reduce(valid_orders).join(
            self._seen.before(batch_id, valid_orders), "order_id", "anti"
        )
        with cached(self.prepare(new_orders)) as orders:
            self.process_new(orders, batch_id)
            self._seen.add(orders, batch_id)


class MessageDeduplicator(ForeachBatchJob):
    """Stores one unmodified message per topic and :func:`dedup_id`. See :class:`SeenIdStore` for ``ttl``."""

    caches_batches = False

    def __init__(
        self, messages: DataFrame, job_folder: Folder, ttl: timedelta | None = None
    ):
        super().__init__(messages.withColumn("id", dedup_id()), job_folder)
        self._passed = RollingTable(
            job_folder / "output", messages.schema, sort_by=POSITION
        )
        self.seen = SeenIdStore(
            job_folder / "ids", struct_of(topic=STRING, id=STRING), ttl
        )

    def read(self) -> DataFrame:
        return self._passed.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduped = first_per_key(batch, ["topic", "id"], ["partition_no", "msg_offset"])
        appended = self._passed.append(
            deduped.join(self.seen.before(batch_id, batch), ["topic", "id"], "anti"),
            batch_id,
        )
        self.seen.add(appended.withColumn("id", dedup_id()), batch_id)
