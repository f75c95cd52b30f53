"""Restore message send order when partitions are consumed at different rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import OutOfOrderError
from millrace.schemas import LOW_WATERMARK
from millrace.sources.batch_table import BatchTable, Journal
from millrace.sources.storage import Folder


class SequenceMerge:
    """Resequences batches so that every ``seq`` in an output batch is greater than all those in earlier batches.

    A batch's ``low_watermark`` column gives the lowest ``seq`` yet to arrive. Rows below it are emitted. The rest are
    written once to a buffer table, where they stay until the watermark passes them. A batch without a watermark
    guarantees that no earlier rows will arrive, and flushes all rows.

    A row arriving behind the watermark raises :class:`OutOfOrderError`, because later rows have already been processed.
    """

    def __init__(self, base_dir: Folder, schema: StructType, seq: str):
        self._seq = seq
        self._held = BatchTable(base_dir / "held", schema)
        self._progress = Journal(base_dir / "progress")

    def release(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the rows that are ready to emit, or None if the batch is empty. Retries return the same rows."""
        seq = F.col(self._seq)
        # ``passed`` is the highest seq emitted; ``holding`` lists [batch ID, highest buffered seq] pairs.
        prev_state = self._progress.latest(before=batch_id) or {
            "passed": None,
            "holding": [],
        }
        watermark = (
            F.min(LOW_WATERMARK) if LOW_WATERMARK in batch.columns else F.lit(None)
        )
        min_seq, max_seq, watermark = batch.agg(
            F.min(seq), F.max(seq), watermark
        ).first()
        if min_seq is None:
            return None
        if prev_state["passed"] is not None and min_seq <= prev_state["passed"]:
            raise OutOfOrderError(
                f"{self._seq} {min_seq} arrived after all up to {prev_state['passed']} were processed"
            )

        batch_max_seqs = [*prev_state["holding"], [batch_id, max_seq]]
        cutoff_seq = (
            max(last_seq for _, last_seq in batch_max_seqs)
            if watermark is None
            else watermark - 1
        )
        if prev_state["passed"] is not None:
            cutoff_seq = max(cutoff_seq, prev_state["passed"])
        if max_seq > cutoff_seq:
            self._held.write(batch.where(seq > cutoff_seq), batch_id)
        self._progress.write(
            {
                "passed": cutoff_seq,
                "holding": [entry for entry in batch_max_seqs if entry[1] > cutoff_seq],
            },
            batch_id,
        )
        self._progress.keep_newest(2)

        buffered_ids = [buffered_id for buffered_id, _ in prev_state["holding"]]
        self._held.forget(
            set(self._held.batch_ids(before=batch_id)).difference(buffered_ids)
        )
        if buffered_ids:
            batch = batch.unionByName(
                self._held.read(buffered_ids).where(seq > prev_state["passed"])
            )
        return batch.where(seq <= cutoff_seq)
