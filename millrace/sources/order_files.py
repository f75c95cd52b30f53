"""File-based order log: a folder of JSON Lines files with one order per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import fill_nulls_with_zero_values
from millrace.operators.order_lines import decode_lines
from millrace.operators.ordered import with_row_number
from millrace.schemas import ORDER, TABLES
from millrace.sources.batch_table import BatchFolder
from millrace.sources.settings_tables import create_literal_table
from millrace.sources.storage import Folder, materialize, create_stream_reader

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


class OrderFileLog(BatchFolder):
    """Order log that appends new files atomically, so readers never see a partially written line."""

    def append(self, orders: DataFrame, batch_id: int | None = None) -> None:
        """Append rows with the Order fields, creating the folder if it does not exist."""
        lines = orders.select(
            fill_nulls_with_zero_values(F.struct(*ORDER.names), ORDER).alias("order")
        ).select("order.*")
        self.commit(
            lambda staging_folder: lines.write.json(staging_folder.path), batch_id
        )

    def read(self) -> DataFrame:
        """Read all orders using the same JSON rules as topics. A missing log is empty; invalid lines fail the job."""
        if not self.folder.exists():
            return create_literal_table(self.folder.spark, [], ORDER)
        return _parse_orders(
            self.folder.spark.read.text(self.folder.path, **_READ_OPTIONS)
        )

    def stream(self) -> DataFrame:
        return _parse_orders(
            create_stream_reader(self.folder.spark).text(
                self.folder.create().path, **_READ_OPTIONS
            )
        )


def _parse_orders(text_df: DataFrame) -> DataFrame:
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )
    parse_error = F.raise_error(
        F.concat(F.lit("a line that is not an order in "), "file_name")
    )
    return (
        decode_lines(lines)
        .where(F.when(F.col("fault").isNull(), True).otherwise(parse_error))
        .select("record.*")
    )


def read_lines(folder: Folder) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from all text files under a folder, which need not exist.

    Large files are read in parallel splits. Line numbers are derived from each split's byte offset and
    the row order within the split.
    """
    if not folder.exists():
        return create_literal_table(folder.spark, [], TABLES["order_file_lines"])
    text_df = folder.spark.read.text(folder.path, **_READ_OPTIONS)
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_row_number(
        materialize(lines), ["file_name"], ["split_start", "place"], "line_no", start=1
    )
    return numbered_df.select("file_name", "line_no", "line_text")
