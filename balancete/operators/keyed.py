"""Deduplicate, select and upsert rows by key. Each operator reduces groups before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from balancete.functions.columns import ColumnOrName
from balancete.session import materialize_observed

# Broadcast threshold for the `select_by_id` bitmap. Each word takes 16 bytes for up to 64 ids.
MAX_BITMAP_WORDS = 1 << 21


def _build_sort_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a struct that sorts by `order_by`, breaking ties on the other non-key columns."""
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    return struct(*order_by, *tie_breakers)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, with nulls first and deterministic ties."""
    deduped = df.groupBy(*keys).agg(
        F.min(_build_sort_struct(df, keys, order_by)).alias("_row")
    )
    return deduped.select(*keys, "_row.*").select(*df.columns)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, plus any `aggregates` over the key's rows."""
    deduped = df.groupBy(*keys).agg(
        F.max(_build_sort_struct(df, keys, order_by)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return deduped.select(*keys, "_row.*", *aggregates).select(*df.columns, *aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so a hot key stays cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `target`, replacing rows that match on `keys` and inserting the rest."""
    return (
        target.join(updates, list(keys), "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )


def select_by_id(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Select one row of `df` per bigint `key` in `ids`, avoiding a full shuffle of large rows.

    Each key in `ids` must occur as many times as it does in `df`. The keys are broadcast as a
    bitmap, and only rows with duplicate keys are shuffled for deduplication. A bitmap larger than
    `MAX_BITMAP_WORDS` falls back to a regular join.
    """
    word_index = shiftright(key, 6)
    mask = expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitmap, metrics = materialize_observed(
        ids.groupBy(key)
        .count()
        .groupBy(word_index.alias("_word"))
        .agg(
            bit_or(mask).alias("_any"),
            bit_or(when(col("count") > 1, mask)).alias("_many"),
        ),
        words=count("*"),
        with_repeats=count("_many"),
    )
    if metrics["words"] <= MAX_BITMAP_WORDS:
        bitmap = broadcast(bitmap)
    matched = df.join(
        bitmap, (word_index == col("_word")) & (col("_any").bitwiseAND(mask) != 0)
    )
    if metrics["with_repeats"]:
        is_duplicate = coalesce("_many", lit(0)).bitwiseAND(mask) != 0
        matched = matched.filter(~is_duplicate).union(
            matched.filter(is_duplicate).dropDuplicates([key])
        )
    return matched.select(*df.columns)
