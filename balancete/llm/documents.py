"""Shared helpers for corpus operators: tokenization, document keys and held-out folds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    size,
    split,
    struct,
    xxhash64,
)

from balancete.functions.columns import ColumnOrName, as_column

NUM_FOLDS = 5


def doc_id() -> Column:
    """Return `doc_id` cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: ColumnOrName = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(as_column(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace, matching `bytes.split`."""
    return array_remove(split(text, r"\s"), "")


def has_word(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(r"\S")


def word_count(text: Column) -> Column:
    """Count the tokens returned by `words`."""
    return size(words(text)).cast("long")


def document_key(text_hash: Column | None = None) -> Column:
    """Build a compact, non-null struct that identifies a document and sorts by id, nulls last.

    The key is cast to the exact type it has when read back. Otherwise a join would add an implicit
    cast and reshuffle rows that are already partitioned by the key.
    """
    text_hash = xxhash64(text_or_empty()) if text_hash is None else text_hash
    key = struct(isnull("doc_id"), doc_id(), text_hash)
    return key.cast("struct<no_id: boolean, doc_id: long, text_hash: long>")


def nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Add `document_key` as `key` and nest all input columns in `row` to avoid name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def unnest_rows_with_text(df: DataFrame, text: str) -> DataFrame:
    """Flatten the `row` struct, replacing its text field with the column named by `text`."""
    return df.select(col("row").withField("text", col(text)).alias("row")).select(
        "row.*"
    )


def in_fold(fold: int) -> Column:
    """Check whether the document is in `fold`, based on the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def sample_by_lowest_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest values of the 64-bit hash column `draw`.

    Hashes far above the expected cutoff are filtered out first. Otherwise every partition would
    send `max_rows` rows to the single task that applies the global limit.
    """
    fraction = min(2 * (max_rows + 50) / max(df.count(), 1), 1.0)
    return (
        df.filter(col("draw") <= (fraction - 0.5) * 2**64)
        .orderBy("draw")
        .limit(max_rows)
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Lazily yield UTF-8 bytes to avoid copying the whole batch. Texts must be non-null."""
    return (value.as_py() for value in texts.cast(pa.large_binary()))
