"""DataFrame size estimates based on query plan statistics.

Operators use these only to choose between equivalent plans. PySpark has no API for the
statistics, so they are read from the JVM plan, and only in this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_MIN_BYTES_PER_TASK = 64 << 10


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_broadcast_threshold(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the broadcast threshold."""
    return _estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def repartition_if_small(
    df: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive per-row work.

    Spark already splits larger scans, so they are returned unchanged, without a shuffle. Spark
    has no size estimate for a streaming micro-batch, so pass its size in bytes as `size`.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size = _estimate_input_bytes(df) if size is None else size
    min_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesOpenCostInBytes() or 1
    )
    num_partitions = min(num_cores, size // _MIN_BYTES_PER_TASK)
    num_splits = size // min_split_bytes + 1
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions >= 2 * num_splits
        else df
    )
