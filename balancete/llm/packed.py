"""Shuffle fixed-size numeric records in bundles, for tables with one record per token.

Spark's per-row overhead far exceeds the dozen or so bytes in such a record. Tasks therefore exchange
bundles: rows that each hold a numpy array slice with records for one `shard` (a range of 64-bit hash
keys). Spark still partitions, shuffles and stores the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit

from balancete.llm.hashing import distinct_keys
from balancete.session import session_settings

BUNDLE_SCHEMA = "shard long, sender long, position long, records binary"

# Bundles tagged by record kind, so that a single pass over a shard can emit several kinds.
TAGGED_BUNDLE_SCHEMA = f"{BUNDLE_SCHEMA}, kind string"

_BUNDLE_COLUMNS = ["shard", "sender", "position", "records"]
_RECORDS_PER_BUNDLE = 2048


def reduce_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd for stored bundles and shuffle file cleanup after each action."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard ID by range partitioning, so sorted keys yield sorted shard IDs."""
    return ((keys >> 33) + (1 << 30)) * num_shards >> 31


def make_records(
    dtype: np.dtype, size: int, **fields: np.ndarray | float
) -> np.ndarray:
    """Create a structured array with the given field values and all other fields set to zero."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _to_binary_array(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack(records: np.ndarray, shard: np.ndarray | int, sender: int = 0) -> pa.Table:
    """Serialize records into bundles. The records must already be sorted by `shard`."""
    shard = np.broadcast_to(np.asarray(shard, np.int64), len(records))
    starts = np.union1d(
        np.flatnonzero(shard[1:] != shard[:-1]) + 1,
        np.arange(0, len(records), _RECORDS_PER_BUNDLE),
    )
    bundles = _to_binary_array(records, np.append(starts, len(records)))
    return pa.table(
        [shard[starts], np.full(len(starts), sender), starts, bundles],
        names=_BUNDLE_COLUMNS,
    )


def unpack(bundles: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize bundles in sender order, preserving the record order of each `pack` call."""
    payloads = bundles["records"].to_pylist()
    order = np.lexsort([bundles[name].to_numpy() for name in ("position", "sender")])
    return np.frombuffer(bytearray().join(payloads[index] for index in order), dtype)


def tag_bundles(**bundles_by_kind: pa.Table) -> pa.Table:
    """Tag bundles with their kind and concatenate them into one `TAGGED_BUNDLE_SCHEMA` table."""
    return pa.concat_tables(
        table.append_column("kind", pa.repeat(kind, len(table)))
        for kind, table in bundles_by_kind.items()
    )


def filter_by_kind(bundles: DataFrame, kind: str) -> DataFrame:
    """Return the bundles that `tag_bundles` tagged with `kind`, dropping the tag column."""
    return bundles.filter(col("kind") == kind).drop("kind")


def filter_table_by_kind(bundles: pa.Table, kind: str) -> pa.Table:
    """Filter an Arrow table within a task. Like `filter_by_kind`, but keeps the tag column."""
    return bundles.filter(pc.equal(bundles["kind"], kind))


def group_by_shard(
    bundles: DataFrame, num_shards: int, per_task: int = 1
) -> GroupedData:
    """Group bundles by shard, assigning shards to partitions round-robin.

    Hash partitioning on so few keys would cause skew. Task startup overhead dominates for small
    shards, so `per_task` of them may share a task as long as no core is left idle.
    """
    spark = bundles.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    target_partitions = num_cores * math.ceil(num_shards / (num_cores * per_task))
    num_partitions = min(
        num_shards,
        target_partitions,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    keyed_bundles = bundles.withColumn("number", col("shard").cast("int"))
    return keyed_bundles.repartitionById(num_partitions, "number").groupBy("number")


def apply_per_shard(
    bundles: DataFrame,
    num_shards: int,
    dtype: np.dtype,
    func: Callable[[int, np.ndarray], pa.Table],
    schema: str = BUNDLE_SCHEMA,
    per_task: int = 1,
) -> DataFrame:
    """Group bundles by shard and apply `func(shard, records)` to each shard's unpacked records."""

    def apply(key, group):
        return func(key[0].as_py(), unpack(group, dtype))

    return group_by_shard(bundles, num_shards, per_task).applyInArrow(apply, schema)


def cogroup_by_shard(
    left: DataFrame,
    right: DataFrame,
    num_shards: int,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str = BUNDLE_SCHEMA,
    per_task: int = 1,
) -> DataFrame:
    """Cogroup two DataFrames by shard and apply `func(shard, left, right)` to each shard's bundles."""

    def apply(key, left_group, right_group):
        return func(key[0].as_py(), left_group, right_group)

    groups = group_by_shard(left, num_shards, per_task).cogroup(
        group_by_shard(right, num_shards, per_task)
    )
    return groups.applyInArrow(apply, schema)


def reply(
    requests: pa.Table, dtype: np.dtype, handler: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Map each request record to a response with `handler` and route bundles back to their senders."""
    payloads = requests["records"].to_pylist()
    bounds = np.cumsum([0, *map(len, payloads)]) // np.dtype(dtype).itemsize
    responses = _to_binary_array(
        handler(np.frombuffer(b"".join(payloads), dtype)), bounds
    )
    return pa.table(
        [requests["sender"], requests["shard"], requests["position"], responses],
        names=_BUNDLE_COLUMNS,
    )


def value_dtype(dtype: np.dtype) -> np.dtype:
    """Return `dtype` without its `key` field, which is the dtype of `lookup_keys` responses."""
    return np.dtype([(name, dtype[name]) for name in dtype.names if name != "key"])


def _lookup_values(stored: np.ndarray, keys: np.ndarray) -> np.ndarray:
    values = np.zeros(len(stored) + 1, value_dtype(stored.dtype))
    for name in values.dtype.names:
        values[name][:-1] = stored[name]
    order = np.argsort(stored["key"], kind="stable")
    sorted_keys = stored["key"][order]
    query_keys, inverse_idx = distinct_keys(keys)
    pos = np.searchsorted(sorted_keys, query_keys)
    row_idx = np.where(
        np.append(sorted_keys, 0)[pos] == query_keys, np.append(order, -1)[pos], -1
    )
    return values.take(row_idx).take(inverse_idx)


def lookup_keys(
    requests: DataFrame,
    tables: Mapping[str, tuple[DataFrame, np.dtype]],
    num_shards: int,
) -> DataFrame:
    """Look up tagged bundles of keys in the table for their kind, routing results to the `sender`.

    Each response is the matching record without its key (see `value_dtype`), or all zeros if the
    key is not found.
    """
    dtypes = {kind: dtype for kind, (_, dtype) in tables.items()}

    def lookup_shard(
        shard: int, shard_requests: pa.Table, shard_bundles: pa.Table
    ) -> pa.Table:
        responses = {}
        for kind, dtype in dtypes.items():
            lookup = partial(
                _lookup_values, unpack(filter_table_by_kind(shard_bundles, kind), dtype)
            )
            responses[kind] = reply(
                filter_table_by_kind(shard_requests, kind), np.int64, lookup
            )
        return tag_bundles(**responses)

    tagged_tables = [
        table.withColumn("kind", lit(kind)) for kind, (table, _) in tables.items()
    ]
    lookup_table = reduce(DataFrame.unionByName, tagged_tables)
    return cogroup_by_shard(
        requests, lookup_table, num_shards, lookup_shard, TAGGED_BUNDLE_SCHEMA
    )
