"""Tables with one row per key, used by streaming jobs for upserts and lookup joins."""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.limits import BUCKET_BYTES
from millrace.operators.joins import prefilter_by_keys
from millrace.schemas import INT, struct_of
from millrace.sources.batch_table import BATCH, BatchTable
from millrace.sources.storage import Folder

_BUCKET = "bucket"
_MAX_BUCKETS = 1 << 16
_CHAIN_FILE = "_chain.json"


class _Snapshot(NamedTuple):
    """The compacted changes of a range of batches ending at ``batch_id``. ``buckets`` is a power of two."""

    batch_id: int
    size: int
    buckets: int


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserting batches of changes.

    ``aggregations`` maps columns to associative aggregate functions such as ``F.sum``. If it is omitted, the
    latest row for each key replaces earlier ones.

    A merge writes a delta containing only the changed keys. Every ``snapshot_every`` batches, the deltas are
    compacted into a *snapshot* partitioned by key hash bucket. Compaction also merges in preceding snapshots that
    are not much larger, so a table of n batches has about log n snapshots and writes each row about log n times.
    Rows matching the ``expired`` predicate are dropped during compaction. Set ``looked_up`` for tables queried
    with :meth:`read_for` to also compact as soon as the deltas exceed the size of one bucket.

    Data superseded by a snapshot is deleted at the next compaction. Until then a batch can be replayed, and readers
    that started before the snapshot can finish.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]] | None = None,
        snapshot_every: int = 20,
        looked_up: bool = False,
        expired: Column | None = None,
    ):
        self.changes = BatchTable(folder / "changes", schema)
        self._snapshots = BatchTable(
            folder / "snapshots", struct_of(schema, **{_BUCKET: INT}), [_BUCKET]
        )
        self._keys = list(keys)
        self._combine = aggregations
        self._snapshot_every = snapshot_every
        self._looked_up = looked_up
        self._expired = expired

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. IDs must increase; without ``aggregations``, keys must be unique per batch."""
        snapshots = self._chain()
        if snapshots and batch_id <= snapshots[-1].batch_id:
            return
        self.changes.write(
            self._one_per_key(updates_df) if self._combine else updates_df, batch_id
        )
        delta_ids = self._changes_after(snapshots, batch_id + 1)
        if len(delta_ids) >= self._snapshot_every or (
            self._looked_up and self._size_of(delta_ids) > self._bucket_bytes()
        ):
            self._take_snapshot(snapshots, delta_ids)
            self.forget_history(before=batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state ``before`` a given batch if that history is still retained."""
        snapshots = self._chain(before)
        return self._combined(snapshots, self._changes_after(snapshots, before))

    def read_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but scan only the buckets needed for a join with ``keys_df``.

        Keys not in ``keys_df`` may be missing from the result or reflect only their latest changes.
        """
        snapshots = self._chain(before)
        max_buckets = max((snapshot.buckets for snapshot in snapshots), default=1)
        bucket_ids = (
            keys_df.select(self._bucket(max_buckets))
            .distinct()
            .toArrow()[0]
            .to_pylist()
            if max_buckets > 1
            else None
        )
        return self._combined(
            snapshots, self._changes_after(snapshots, before), bucket_ids, keys_df
        )

    def forget_history(self, before: int) -> None:
        """Delete data needed only by reads with an earlier ``before``. Only data written by this run is removed."""
        retained_ids = {snapshot.batch_id for snapshot in self._chain(before)}
        if retained_ids:
            self.changes.forget(self.changes.batch_ids(max(retained_ids) + 1))
            self._snapshots.forget(
                set(self._snapshots.batch_ids(max(retained_ids))) - retained_ids
            )

    def _chain(self, before: int | None = None) -> list[_Snapshot]:
        """Return the active snapshots, oldest first, as listed in the latest snapshot's manifest."""
        latest_ids = self._snapshots.batch_ids(before)[-1:]
        manifest = (
            json.loads(self._snapshots.batch_folder(*latest_ids).read_text(_CHAIN_FILE))
            if latest_ids
            else []
        )
        return [_Snapshot(*entry) for entry in manifest]

    def _changes_after(
        self, snapshots: Sequence[_Snapshot], before: int | None
    ) -> list[int]:
        return [
            i
            for i in self.changes.batch_ids(before)
            if not snapshots or i > snapshots[-1].batch_id
        ]

    def _combined(
        self,
        snapshots: Sequence[_Snapshot],
        delta_ids: Sequence[int],
        bucket_ids: Iterable[int] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        def select_buckets(snapshot: _Snapshot) -> Iterable[int]:
            return (
                range(snapshot.buckets)
                if bucket_ids is None
                else {bucket % snapshot.buckets for bucket in bucket_ids}
            )

        df = self.changes.read_with_batch(delta_ids)
        if snapshots:
            snapshots_df = self._snapshots.read_parts(
                {snapshot.batch_id: select_buckets(snapshot) for snapshot in snapshots}
            )
            df = df.unionByName(snapshots_df.drop(_BUCKET))
        if keys_df is not None and (snapshots or delta_ids):
            df = prefilter_by_keys(df, keys_df, self._keys)
        if len(snapshots) + len(delta_ids) > 1:
            df = self._one_per_key(df)
        return df.select(*self.changes.schema.names)

    def _take_snapshot(
        self, snapshots: Sequence[_Snapshot], delta_ids: Sequence[int]
    ) -> None:
        retained_snapshots, input_bytes = list(snapshots), self._size_of(delta_ids)
        while retained_snapshots and retained_snapshots[-1].size <= 2 * input_bytes:
            input_bytes += retained_snapshots.pop().size
        num_buckets = min(
            1 << (math.ceil(input_bytes / self._bucket_bytes()) - 1).bit_length(),
            _MAX_BUCKETS,
        )
        df = self._combined(snapshots[len(retained_snapshots) :], delta_ids).withColumn(
            _BUCKET, self._bucket(num_buckets)
        )
        unexpired_df = df if self._expired is None else df.where(~self._expired)

        def write_snapshot(staging_dir: Folder) -> None:
            unexpired_df.to(self._snapshots.schema).repartitionById(
                num_buckets, _BUCKET
            ).write.parquet(staging_dir.path, partitionBy=_BUCKET)
            new_snapshot = _Snapshot(
                delta_ids[-1], min(input_bytes, staging_dir.size()), num_buckets
            )
            staging_dir.write_text(
                _CHAIN_FILE, json.dumps([*retained_snapshots, new_snapshot])
            )

        self._snapshots.commit(write_snapshot, delta_ids[-1])

    def _bucket(self, num_buckets: int) -> Column:
        # Hash values depend on the data type, so cast the keys to the table's types first.
        key_cols = [
            F.col(name).cast(self.changes.schema[name].dataType) for name in self._keys
        ]
        return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).cast("int")

    def _bucket_bytes(self) -> int:
        return BUCKET_BYTES.of(self.changes.folder.spark)

    def _size_of(self, batch_ids: Iterable[int]) -> int:
        return sum(self.changes.batch_folder(batch_id).size() for batch_id in batch_ids)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*self._keys)
        if self._combine:
            return grouped.agg(
                *[agg_fn(name).alias(name) for name, agg_fn in self._combine.items()]
            )
        value_cols = [
            name for name in self.changes.schema.names if name not in self._keys
        ]
        return grouped.agg(F.max_by(F.struct(*value_cols), BATCH).alias("row")).select(
            *self._keys, "row.*"
        )
