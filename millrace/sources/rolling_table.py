"""Append-only tables for long-running jobs. Compaction makes the folder count scale with data size, not batch count."""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.limits import ROLL_BATCHES, ROLL_BYTES
from millrace.sources.batch_table import BATCH, BatchTable
from millrace.sources.storage import Folder

_MANIFEST_FILE = "_contents.json"


class _Manifest(NamedTuple):
    """The ``large`` batches and ``rolls`` holding all rows up to ``last_batch``. Rolls are (ID, size), oldest first."""

    last_batch: int
    large: list[int]
    rolls: list[tuple[int, int]]


class RollingTable:
    """Table that writes batches (numbered from 0) exactly once and compacts small ones into a few *rolls*.

    Every ``ROLL_BATCHES`` batches, those smaller than ``ROLL_BYTES`` are compacted into one roll of large files sorted
    by ``sort_by``. Preceding rolls that are not much larger are merged in, so each row is written about log n times.
    A batch or roll that has reached ``ROLL_BYTES`` is never rewritten.

    Data superseded by a roll is not cleaned up until the next compaction. In the meantime, a batch can be replayed
    and readers that started before the roll was written can finish.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.batches = BatchTable(folder / "batches", schema, partition_by)
        self._rolls = BatchTable(folder / "rolls", schema, partition_by)
        self._order = [*partition_by, *sort_by]
        self._spark = folder.spark

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. IDs must increase. The latest batch can always be read alone from ``batches``."""
        self.batches.write(df, batch_id)
        manifest = self._contents()
        pending_ids = self._batches_after(manifest)
        if len(pending_ids) >= max(1, ROLL_BATCHES.of(self._spark)):
            self._roll_up(manifest, pending_ids)
            self._forget_superseded_by(manifest)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`write`, but return the stored batch."""
        self.write(df, batch_id)
        return self.batches.read([batch_id])

    def has_batches(self, before: int | None = None) -> bool:
        return any(self._pieces(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those preceding batch ``before``, whose history must not have been cleaned up yet."""
        return self._rows(*self._pieces(before))

    def read_parts(
        self, partition_values: Collection[int], before: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but list and read only the given partitions of the first ``partition_by`` column."""
        roll_ids, batch_ids = self._pieces(before)
        df = self.batches.read_parts(dict.fromkeys(batch_ids, partition_values))
        if roll_ids:
            df = df.unionByName(
                self._rolls.read_parts(dict.fromkeys(roll_ids, partition_values))
            )
        return df.drop(BATCH)

    def _contents(self, before: int | None = None) -> _Manifest:
        """Load the latest roll's manifest, or return an empty manifest if there are no rolls."""
        if not (latest_roll := self._rolls.batch_ids(before)[-1:]):
            return _Manifest(-1, [], [])
        return _Manifest(
            *json.loads(
                self._rolls.batch_folder(*latest_roll).read_text(_MANIFEST_FILE)
            )
        )

    def _batches_after(
        self, manifest: _Manifest, before: int | None = None
    ) -> list[int]:
        return [
            batch_id
            for batch_id in self.batches.batch_ids(before)
            if batch_id > manifest.last_batch
        ]

    def _pieces(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the rolls and batches that together contain each row exactly once."""
        manifest = self._contents(before)
        return [
            roll_id for roll_id, _ in manifest.rolls
        ], manifest.large + self._batches_after(manifest, before)

    def _rows(self, roll_ids: Sequence[int], batch_ids: Sequence[int]) -> DataFrame:
        df = self.batches.read(batch_ids)
        return df.unionByName(self._rolls.read(roll_ids)) if roll_ids else df

    def _roll_up(self, manifest: _Manifest, pending_ids: Sequence[int]) -> None:
        target_size = ROLL_BYTES.of(self._spark)
        sizes = {
            batch_id: self.batches.batch_folder(batch_id).size()
            for batch_id in pending_ids
        }
        small_ids = [
            batch_id for batch_id in pending_ids if sizes[batch_id] < target_size
        ]
        large_ids = manifest.large + [
            batch_id for batch_id in pending_ids if sizes[batch_id] >= target_size
        ]

        retained_rolls = list(manifest.rolls)
        merged_size = sum(sizes[batch_id] for batch_id in small_ids)
        while (
            retained_rolls
            and retained_rolls[-1][1] < target_size
            and retained_rolls[-1][1] <= 2 * merged_size
        ):
            merged_size += retained_rolls.pop()[1]
        merged_roll_ids = [
            roll_id for roll_id, _ in manifest.rolls[len(retained_rolls) :]
        ]
        merged_df = self._rows(merged_roll_ids, small_ids).hint(
            "rebalance", *self._rolls.partition_by
        )
        sorted_df = (
            merged_df.sortWithinPartitions(*self._order) if self._order else merged_df
        )

        def write_roll(staging_folder: Folder) -> None:
            if small_ids:
                sorted_df.write.partitionBy(self._rolls.partition_by).parquet(
                    staging_folder.path
                )
            new_rolls = [(pending_ids[-1], staging_folder.size())] if small_ids else []
            staging_folder.write_text(
                _MANIFEST_FILE,
                json.dumps(
                    _Manifest(pending_ids[-1], large_ids, retained_rolls + new_rolls)
                ),
            )

        self._rolls.commit(write_roll, pending_ids[-1])

    def _forget_superseded_by(self, manifest: _Manifest) -> None:
        self.batches.forget(
            set(self.batches.batch_ids(manifest.last_batch + 1)).difference(
                manifest.large
            )
        )
        self._rolls.forget(
            set(self._rolls.batch_ids(manifest.last_batch))
            - {roll_id for roll_id, _ in manifest.rolls}
        )
