"""Row numbers and running totals that avoid moving a table or a hot key into a single partition.

Rows are range-partitioned by sort key into slices. Each slice is aggregated independently, and its
total becomes an offset for the slices after it. The slices are materialized so that losing an
executor cannot reassign rows to a different slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from balancete.functions.columns import ColumnOrName
from balancete.operators.skew import Salting
from balancete.session import materialize, materialize_observed

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION_ID = 1 << 33

# The largest offset that `paginate_by_key` handles by sorting. Larger offsets are first narrowed
# down with key histograms of about 2^_RANGE_BITS buckets per pass.
MAX_SORTED_SKIP = 10_000
_RANGE_BITS = 12


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `first` as column `name`. `order_by` must be unique."""
    sliced, metrics = materialize_observed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumn("_index", monotonically_increasing_id() % _ROWS_PER_PARTITION_ID),
        last_slice=F.max("_slice"),
    )
    offsets = [first]
    if metrics["last_slice"]:
        # Collects only one count per shuffle partition, regardless of table size.
        sizes = dict(sliced.groupBy("_slice").count().collect())
        for slice_id in range(metrics["last_slice"]):
            offsets.append(offsets[-1] + sizes.get(slice_id, 0))
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_slice")
    ]
    return sliced.withColumn(name, offset + col("_index")).drop("_slice", "_index")


def paginate_by_key(df: DataFrame, key: str, offset: int, limit: int) -> DataFrame:
    """Return up to `limit` rows starting at `offset`, ordered by a unique bigint `key`.

    For large offsets, the skipped rows are counted in progressively finer key ranges to avoid
    sorting them.
    """
    if offset > MAX_SORTED_SKIP:
        low, high, total = df.agg(F.min(key), F.max(key), count(key)).first()
        if offset >= total:
            return df.limit(0)
        end_key = high
        while offset > MAX_SORTED_SKIP:
            shift = max((high - low).bit_length() - _RANGE_BITS, 0)
            in_range = df.filter(col(key).between(low, high))
            rows_before, start = 0, offset
            for bucket, size in sorted(
                in_range.groupBy(shiftright(key, shift)).count().collect()
            ):
                bucket_end = ((bucket + 1) << shift) - 1
                if rows_before <= start < rows_before + size:
                    low = max(low, bucket << shift)
                    high = bucket_end
                    offset = start - rows_before
                rows_before += size
                if rows_before >= start + limit:
                    end_key = bucket_end
                    break
        df = df.filter(col(key).between(low, end_key))
    return df.orderBy(key).offset(offset).limit(limit)


def highest_id(table: DataFrame) -> int:
    """Return the maximum `id` in a table, or 0 if it is empty."""
    return table.agg(F.max("id")).first()[0] or 0


def assign_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], last_id: int
) -> DataFrame:
    """Assign consecutive `id` values to new rows, starting at `last_id + 1`."""
    return with_row_number(df, order_by, "id", first=last_id + 1)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add running totals of non-null `measures`. `order_by` must be unique within each key.

    Each measure adds two columns: `<name>`, the cumulative sum including the current row, and
    `<name>_overall`, the total for the key. If `keys` is empty, the whole table is one group. Only
    hot keys are range-partitioned; other keys use a regular window.
    """
    measure_columns = {f"_{name}": measure for name, measure in measures.items()}
    df = df.withColumns(measure_columns)
    names = list(measures)
    if not keys:
        return _with_sliced_totals(df, keys, order_by, names).drop(*measure_columns)

    salting = Salting.of(df, keys)
    totals = df.filter(~salting.is_hot()).withColumns(
        _build_window_totals(keys, order_by, names)
    )
    if salting.hot_keys:
        hot_rows = df.filter(salting.is_hot())
        totals = totals.unionByName(
            _with_sliced_totals(hot_rows, keys, order_by, names)
        )
    return totals.drop(*measure_columns)


def _build_window_totals(
    keys: Sequence[str], order_by: Sequence[ColumnOrName], names: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "_overall": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        name + suffix: F.sum(f"_{name}").over(frame)
        for name in names
        for suffix, frame in frames.items()
    }


def _with_sliced_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    names: Sequence[str],
) -> DataFrame:
    partitioned = df.repartitionByRange(*keys, *order_by)
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    totals = _build_window_totals(["_slice", *keys], order_by, names)
    for name in names:
        totals[name] += coalesce(f"_carried.{name}_before", lit(0))
        totals[f"{name}_overall"] += coalesce(f"_carried.{name}_elsewhere", lit(0))

    # Safe to broadcast: at most two keys cross each slice's boundaries, so there are at most two
    # offset rows per slice.
    offsets = broadcast(_compute_slice_offsets(sliced, keys, names))
    joined = sliced.join(offsets, struct("_slice", *keys) == col("_part"), "left")
    return joined.withColumns(totals).drop("_slice", "_part", "_carried")


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """For each slice of a multi-slice key, sum the key's preceding slices and all its other slices."""
    subtotals = sliced.groupBy(*keys, "_slice").agg(
        *[F.sum(f"_{name}").alias(name) for name in names]
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = struct(
        *[F.sum(name).over(preceding_frame).alias(f"{name}_before") for name in names],
        *[
            (F.sum(name).over(full_frame) - col(name)).alias(f"{name}_elsewhere")
            for name in names
        ],
    )
    return (
        subtotals.select(
            struct("_slice", *keys).alias("_part"),
            offsets.alias("_carried"),
            count("*").over(full_frame).alias("_parts"),
        )
        .filter(col("_parts") > 1)
        .drop("_parts")
    )
