"""Streaming job that maintains the table of current user profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import avro
from millrace.operators.decoding import decode_framed_avro
from millrace.operators.ordered import last_per_key
from millrace.operators.users import profile_changes
from millrace.schemas import (
    BINARY,
    INT,
    LONG,
    QUARANTINED_MESSAGE,
    TIMESTAMP,
    USER,
    struct_of,
)
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.registry import SchemaRegistry
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder
from millrace.streaming.job import ForeachBatchJob

_CHANGE_SCHEMA = struct_of(msg_offset=LONG, created_at=TIMESTAMP, record=USER)
_LATEST_CHANGES_SCHEMA = struct_of(
    msg_key=BINARY, partition_no=INT, change=_CHANGE_SCHEMA
)


class UserTable(ForeachBatchJob):
    """Upsert a users topic into a table with one profile per key, regardless of arrival order.

    Offsets only order a key's changes within a partition, so the table stores the latest change per key and
    partition, including tombstones. Conflicts between partitions are resolved by timestamp on read.
    """

    def __init__(self, messages: DataFrame, job_dir: Folder, registry: SchemaRegistry):
        super().__init__(decode_framed_avro(messages, registry, avro.USER), job_dir)
        self.quarantine = RollingTable(job_dir / "quarantine", QUARANTINED_MESSAGE)
        self._table = KeyedTable(
            job_dir / "profiles",
            _LATEST_CHANGES_SCHEMA,
            ["msg_key", "partition_no"],
            {"change": F.max},
        )

    def read(self) -> DataFrame:
        """Return the latest ``record`` for each non-deleted key, with its source partition and offset."""
        changes = self._table.read().select("msg_key", "partition_no", "change.*")
        return last_per_key(changes, ["msg_key"], ["created_at", "partition_no"]).where(
            F.col("record").isNotNull()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch.where(F.col("fault").isNotNull()), batch_id)
        self._table.merge(
            profile_changes(batch).withColumn(
                "change", F.struct(*_CHANGE_SCHEMA.names)
            ),
            batch_id,
        )
