"""Jobs that write streams to a file log, and tail or publish externally written files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.functions.json_decode import is_blank
from millrace.operators.delivery import build_envelopes
from millrace.operators.order_lines import FATAL, decode_lines, truncate_after_fatal
from millrace.schemas import BOOLEAN, INT, LONG, ORDER, STRING, struct_of
from millrace.sources.growing_files import (
    SPLIT_BYTES,
    list_file_lengths,
    read_lines_from_positions,
)
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.order_files import OrderFileLog
from millrace.sources.rolling_table import RollingTable
from millrace.sources.storage import Folder
from millrace.sources.topic_log import TopicLog
from millrace.streaming.job import ForeachBatchJob, StreamJob

BYTE_OFFSET_HEADER = "byte-offset"

_CONSUMED_LINES_SCHEMA = struct_of(
    file_name=STRING,
    byte_offset=LONG,
    line_bytes=LONG,
    run_no=INT,
    status=STRING,
    record=ORDER,
)
_POSITIONS_SCHEMA = struct_of(file_name=STRING, position=LONG, has_ended=BOOLEAN)


class OrderFileWriter(StreamJob):
    """Appends each micro-batch of orders to a JSON Lines log. Must be the log's only writer."""

    def __init__(self, orders: DataFrame, log: OrderFileLog, base_dir: Folder):
        super().__init__(orders, base_dir)
        self._log = log

    def read(self) -> DataFrame:
        return self._log.read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._log.append)


class LinePublisher(ForeachBatchJob):
    """Publishes raw lines from ``sources.growing_files.stream_lines`` to a topic. Must be the log's only writer.

    Messages are keyed by file name to preserve line order within each file, and the ``byte-offset`` header holds the
    line's offset in the file. Lines containing only JSON whitespace are skipped.
    """

    def __init__(self, lines: DataFrame, log: TopicLog, topic: str, base_dir: Folder):
        log.require(topic)
        super().__init__(
            lines.where(~is_blank(F.col("line_text"))).withColumn(
                "read_at", F.current_timestamp()
            ),
            base_dir,
        )
        self._log, self._topic = log, topic

    def read(self) -> DataFrame:
        return self._log.read(self._topic)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = build_envelopes(
            batch,
            self._topic,
            key=F.col("file_name"),
            value=F.col("line_text"),
            headers={BYTE_OFFSET_HEADER: F.col("byte_offset").cast("string")},
            seq="byte_offset",
            created_at="read_at",
        )
        self._log.publish(messages, batch_id, order=["file_name", "byte_offset"])


class OrderFileTailer:
    """Tails the JSON Lines order files under ``input_dir``, resuming each from its saved byte offset.

    An offset must never advance past a malformed line, which a streaming source cannot detect, so this is a batch job.
    Call :meth:`catch_up` as often as needed. To stream all lines, use ``sources.growing_files.stream_lines``.
    """

    def __init__(
        self, input_dir: Folder, base_dir: Folder, piece_bytes: int = SPLIT_BYTES
    ):
        self._files = input_dir
        self._piece_bytes = piece_bytes
        self._output = RollingTable(base_dir / "orders", _CONSUMED_LINES_SCHEMA)
        agg_funcs = {"position": F.max, "has_ended": F.bool_or}
        self.positions = KeyedTable(
            base_dir / "positions", _POSITIONS_SCHEMA, ["file_name"], agg_funcs
        )

    def read(self) -> DataFrame:
        """Return all ingested orders, plus any malformed line (status "fatal") that permanently halted its file."""
        return self._output.read()

    def catch_up(self) -> None:
        if last_run := max(self._output.batches.batch_ids(), default=0):
            # The previous run may have failed after writing its output but before saving its offsets.
            self._save_positions(last_run)
        files = list_file_lengths(self._files).join(
            self.positions.read(), "file_name", "left"
        )
        active_files = files.fillna({"position": 0, "has_ended": False}).where(
            "NOT has_ended"
        )
        lines = decode_lines(read_lines_from_positions(active_files, self._piece_bytes))
        with_sizes = lines.withColumn("line_bytes", F.octet_length("line_text")).drop(
            "line_text"
        )
        self._output.write(
            truncate_after_fatal(with_sizes, "byte_offset").withColumn(
                "run_no", F.lit(last_run + 1)
            ),
            last_run + 1,
        )
        self._save_positions(last_run + 1)

    def _save_positions(self, run_no: int) -> None:
        is_fatal = F.col("status") == FATAL
        next_offset = F.col("byte_offset") + F.when(is_fatal, 0).otherwise(
            F.col("line_bytes")
        )
        updates = self._output.batches.read([run_no]).withColumns(
            {"position": next_offset, "has_ended": is_fatal}
        )
        self.positions.merge(updates, run_no)
