"""Long-term log storage, partitioned by topic and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import utc_date
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import offset_bit, offset_block
from millrace.schemas import DATE, MESSAGE, PARTITION, struct_of
from millrace.sources.batch_table import BATCH, BatchTable
from millrace.sources.storage import Folder

_PARTITION_COLUMNS = ("topic", "log_date")


class Archive:
    """An append-only message archive that deduplicates across overlapping loads."""

    def __init__(self, folder: Folder):
        self._table = BatchTable(
            folder, struct_of(MESSAGE, log_date=DATE), _PARTITION_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return all messages with their ``log_date`` and the 1-based ``load_no`` of the load that added them."""
        archived_df = self._table.read_with_batch()
        topic = F.coalesce(F.url_decode("topic"), F.lit(""))
        return archived_df.withColumns(
            {"topic": topic, "load_no": F.col(BATCH) + 1}
        ).drop(BATCH)

    def load(self, messages_df: DataFrame) -> None:
        """Atomically append the messages that are not already archived."""
        incoming_df = messages_df.select(
            *MESSAGE.names, utc_date("created_at").alias("log_date")
        )
        new_df = (
            self._not_stored(incoming_df) if self._table.batch_ids() else incoming_df
        )
        self._table.append(
            new_df.withColumn("topic", F.url_encode("topic")).hint(
                "rebalance", *_PARTITION_COLUMNS
            )
        )

    def _not_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Filter out archived messages using 64-bit offset bitmaps, scanning only the incoming date range."""
        min_date, max_date = incoming_df.agg(
            F.min("log_date"), F.max("log_date")
        ).first()
        bitmaps_df = (
            self.read()
            .where(F.col("log_date").between(min_date, max_date))
            .groupBy(*PARTITION, offset_block(6).alias("block"))
            .agg(F.bit_or(offset_bit()).alias("stored_bits"))
        )
        joined_df = lookup_join(
            incoming_df.withColumn("block", offset_block(6)),
            bitmaps_df,
            [*PARTITION, "block"],
            "left",
        )
        return joined_df.where(
            F.coalesce("stored_bits", F.lit(0)).bitwiseAND(offset_bit()) == 0
        )
