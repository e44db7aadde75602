"""State stores that persist data between micro-batches in a bounded number of tables.

A batch never overwrites the directories that hold its input state, so it is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, shiftright

from balancete.sources.filesystem import path_exists
from balancete.sources.tables import (
    STATE_FOLDER,
    Warehouse,
    empty_table,
    overwrite_path,
)

ROWS_PER_BUCKET = 100_000
_MAX_BUCKET_BITS = 16


@dataclass(frozen=True)
class _SlotStore:
    warehouse: Warehouse
    name: str
    schema: str

    def _path(self, slot: int | str) -> str:
        return f"{self.warehouse.folder}/{STATE_FOLDER}/{self.name}/{slot}"

    def _read(self, slot: int | str) -> DataFrame:
        return self.warehouse.spark.read.schema(self.schema).parquet(self._path(slot))

    def _empty(self) -> DataFrame:
        return empty_table(self.warehouse.spark, self.schema)


class BatchState(_SlotStore):
    """A small state table written by each batch and read by the next."""

    def before(self, batch_id: int) -> DataFrame:
        """Return the state written by the previous batch."""
        return self._read((batch_id - 1) % 2) if batch_id else self._empty()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Save the state for the next batch."""
        overwrite_path(df, self._path(batch_id % 2))


class SnapshotTable(BatchState):
    """A small table that each batch fully overwrites. Readers see only the latest snapshot."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Save the state for the next batch and publish it."""
        super().write(df, batch_id)
        self.publish(self.before(batch_id + 1))

    def publish(self, df: DataFrame) -> None:
        """Overwrite the published table."""
        self.warehouse.overwrite(self.name, df)

    def current(self) -> DataFrame:
        """Return the published snapshot, or an empty DataFrame if there is none."""
        is_published = self.warehouse.has(self.name)
        return (
            self.warehouse.read(self.name, self.schema)
            if is_published
            else self._empty()
        )


@dataclass(frozen=True)
class BatchHistory(_SlotStore):
    """An append-only store of the rows from all previous batches, with LSM-style compaction.

    Rows are stored in runs of 1, 2, 4, ... batches, one per set bit in the batch count. A new
    batch merges the runs whose bits carry when the count is incremented. After `n` batches,
    `log2(n) + 1` bounds both the number of runs to read and the number of rewrites per row.
    """

    sort_by: Sequence[str]
    partition_by: str | None = None

    def _write(self, df: DataFrame, slot: int | str) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        compacted = df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, *self.sort_by
        )
        overwrite_path(compacted, self._path(slot), self.partition_by)

    def _runs(self, run_mask: int) -> list[DataFrame]:
        return [
            self._read(bit)
            for bit in range(run_mask.bit_length())
            if run_mask >> bit & 1
        ]

    def _has_start(self) -> bool:
        return path_exists(self.warehouse.spark, f"{self._path('start')}/_SUCCESS")

    def start_with(self, df: DataFrame) -> None:
        """Write the initial state that precedes the first batch, unless it already exists."""
        if not self._has_start():
            self._write(df, "start")

    def before(self, batch_id: int) -> DataFrame:
        """Return the initial state and the rows of all batches before `batch_id`."""
        initial = self._read("start") if self._has_start() else self._empty()
        return reduce(DataFrame.unionByName, self._runs(batch_id), initial)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one batch. Must be called for every batch, including empty ones."""
        runs_to_merge = self._runs(batch_id & ~(batch_id + 1))
        self._write(
            reduce(DataFrame.unionByName, runs_to_merge, df), len(runs_to_merge)
        )


class KeyIndex(BatchHistory):
    """A hash-partitioned `BatchHistory` that supports key lookups without a full scan.

    Each run is bucketed by key hash, doubling the bucket count until buckets average fewer than
    `ROWS_PER_BUCKET` rows. Buckets are numbered like the nodes of a binary heap, so regardless of
    run size, a key can only be in a bucket on the path from its leaf to the root.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str, key: str) -> None:
        super().__init__(warehouse, name, f"{schema}, bucket int", [key], "bucket")

    def _leaf(self) -> Column:
        num_leaves = 1 << _MAX_BUCKET_BITS
        return pmod(F.hash(*self.sort_by), lit(num_leaves)) + num_leaves

    def _write(self, df: DataFrame, slot: int | str) -> None:
        shift_bits = max(
            _MAX_BUCKET_BITS - (df.count() // ROWS_PER_BUCKET).bit_length(), 0
        )
        super()._write(
            df.withColumn("bucket", shiftright(self._leaf(), shift_bits)), slot
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one batch. Must be called for every batch, including empty ones."""
        super().add(df.withColumn("bucket", self._leaf()), batch_id)

    def find(self, lookup_keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows from previous batches whose key is in `lookup_keys`."""
        leaves = lookup_keys.agg(collect_set(self._leaf())).first()[0]
        if not leaves:
            return self._empty().drop("bucket")
        buckets = {
            str(leaf >> bits) for leaf in leaves for bits in range(_MAX_BUCKET_BITS + 1)
        }
        candidates = self.before(batch_id).filter(f"bucket IN ({', '.join(buckets)})")
        return candidates.drop("bucket").join(
            lookup_keys, list(self.sort_by), "left_semi"
        )
