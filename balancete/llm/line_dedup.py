"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window is selected as a fingerprint. Documents that share a whole
window select the same fingerprint, so only fingerprints that occur more than once are candidates.
Each candidate position is joined to one earlier position rather than all of them, which keeps the
cost linear however often a line is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from balancete.functions.columns import let
from balancete.llm.documents import (
    doc_id,
    document_key,
    has_word,
    nest_rows_with_key,
    text_or_empty,
    iter_utf8_bytes,
    unnest_rows_with_text,
)
from balancete.operators.skew import SALT_COLUMN, salted_lookup_join, with_salt
from balancete.session import materialize
from balancete.sizes import repartition_if_small

# A selected line and its context: their hashes, their line numbers, and the windows in which the
# selected hash is the minimum (each as a 0-based offset into the context and a size).
_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "numbers": pa.list_(pa.int32()),
        "windows": pa.list_(pa.struct({"offset": pa.int32(), "size": pa.int32()})),
    }
)


@dataclass(frozen=True)
class MinRunLength:
    """Thresholds for removing a repeated run. Reaching either `lines` or `words` is enough."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("a run has at least one line and one word")


def iter_windows(word_counts: Sequence[int], least: MinRunLength) -> Iterator[range]:
    """Yield the shortest window starting at each line that meets the minimum run length."""
    for start in range(len(word_counts)):
        total_words = 0
        for size, count in enumerate(word_counts[start : start + least.lines], 1):
            total_words += count
            if size == least.lines or total_words >= least.words:
                yield range(start, start + size)
                break


def winnow(text: bytes, least: MinRunLength) -> list[dict]:
    """Select each window's minimum line hash as a fingerprint, taking the rightmost on ties."""
    line_numbers, hashes, word_counts = [], [], []
    for line_number, line in enumerate(text.split(b"\n")):
        if tokens := line.split():
            line_numbers.append(line_number)
            hashes.append(xxh3_64_intdigest(b" ".join(tokens)) - (1 << 63))
            word_counts.append(len(tokens))

    windows_by_line: dict[int, list[range]] = {}
    for window in iter_windows(word_counts, least):
        windows_by_line.setdefault(
            min(reversed(window), key=hashes.__getitem__), []
        ).append(window)

    fingerprints = []
    for position, windows in windows_by_line.items():
        context_start = max(windows[0].start - least.lines + 1, 0)
        context = slice(context_start, windows[-1].stop + least.lines - 1)
        fingerprints.append(
            {
                "fingerprint": hashes[position],
                "hashes": hashes[context],
                "numbers": line_numbers[context],
                "windows": [
                    (window.start - context_start, len(window)) for window in windows
                ],
            }
        )
    return fingerprints


def _find_shared_positions(docs: DataFrame, least: MinRunLength) -> DataFrame:
    """Return one row per window for each fingerprint that occurs more than once."""

    @arrow_udf(from_arrow_type(pa.list_(_FINGERPRINT_TYPE)))
    def winnow_udf(texts: pa.Array) -> pa.Array:
        results = [winnow(text, least) for text in iter_utf8_bytes(texts)]
        return pa.array(results, pa.list_(_FINGERPRINT_TYPE))

    texts = repartition_if_small(docs.select("doc_id", "text"))
    fingerprints = texts.select(
        document_key().alias("key"), inline(winnow_udf(text_or_empty()))
    )
    positions = materialize(with_salt(fingerprints))
    duplicates = positions.groupBy("fingerprint").count().where(col("count") > 1)
    window_hash = xxhash64(F.slice("hashes", col("offset") + 1, col("size")))
    first_line = col("numbers")[col("offset")].alias("first_line")
    position = struct("key", first_line, "offset", "size", "hashes", "numbers")
    return materialize(
        salted_lookup_join(positions, duplicates, ["fingerprint"], "left_semi")
        .select("*", inline("windows"))
        .select(
            "fingerprint",
            window_hash.alias("window"),
            position.alias("place"),
            SALT_COLUMN,
        )
    )


def _extend_matches(positions: DataFrame, least: MinRunLength) -> DataFrame:
    """Join each position to its first occurrence and extend the match in both directions.

    The join key includes the window hash because a common line can be the fingerprint of many
    unrelated runs. Extension is limited to one window, since the next match covers the rest.
    """
    join_keys = ["fingerprint", "window"]
    first_occurrences = positions.groupBy(*join_keys).agg(
        F.min("place").alias("origin")
    )
    current, origin = col("place"), col("origin")

    def line_number(position: Column, offset: Column) -> Column:
        return position["numbers"][position["offset"] + offset]

    def count_matching_lines(boundary: Column, direction: int) -> Column:
        match_length = lit(0)
        for distance in range(least.lines - 1, 0, -1):
            current_hash, origin_hash = (
                get(
                    position["hashes"],
                    position["offset"] + boundary + direction * distance,
                )
                for position in (current, origin)
            )
            match_length = when(
                current_hash == origin_hash, match_length + 1
            ).otherwise(0)
        return match_length

    last = current["size"] - 1
    # Within a document, preserve the first window even if its duplicates overlap it.
    min_start = when(
        current["key"] == origin["key"], line_number(origin, last) + 1
    ).otherwise(0)
    start = greatest(line_number(current, -count_matching_lines(lit(0), -1)), min_start)
    end = line_number(current, last + count_matching_lines(last, 1)) + 1
    return (
        salted_lookup_join(positions, first_occurrences, join_keys)
        .where(current["first_line"] >= min_start)
        .select("place.key", start.alias("start"), end.alias("end"))
    )


def _find_repeated_runs(docs: DataFrame, least: MinRunLength) -> DataFrame:
    """Merge overlapping or adjacent matches into sorted `runs` for each document `key`."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        _extend_matches(_find_shared_positions(docs, least), least)
        .distinct()
        .withColumn("opens_run", when(col("start") <= previous_max_end, 0).otherwise(1))
        .withColumn("run", F.sum("opens_run").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
    )


def _remove_repeated_runs(docs: DataFrame, least: MinRunLength) -> DataFrame:
    runs = col("runs")

    def drop_runs(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], F.size(lines))
        gaps = zip_with(starts, ends, lambda start, end: sequence(start, end))
        line_numbers = flatten(
            transform(gaps, lambda gap: F.slice(gap, 1, F.size(gap) - 1))
        )
        return concat_ws(
            "\n", transform(line_numbers, lambda line_number: lines[line_number])
        )

    text = col("row.text").cast("string")
    deduplicated_text = when(runs.isNull(), text).otherwise(
        let(split(text, "\n"), drop_runs)
    )
    return (
        nest_rows_with_key(docs)
        .join(_find_repeated_runs(docs, least).hint("merge"), "key", "left")
        .select("row", "runs", deduplicated_text.alias("text"))
    )


def dedup_lines(docs: DataFrame, least: MinRunLength = MinRunLength()) -> DataFrame:
    """Deduplicate runs of lines, returning each row's remaining `text` and its `removed_runs`.

    A run is removed if it meets the minimum length `least` and also occurs earlier in the text or
    in a document with a smaller id; the text hash breaks ties between equal ids. Lines are compared
    after whitespace normalization. Blank lines neither count toward nor interrupt a run, and are
    removed only inside one. Runs are ranges of 0-based line numbers with an exclusive `end`.

    Null and empty texts are unchanged, and texts are searched in full regardless of length.
    Duplicate rows count as one document, so they get identical results and are not deduplicated
    against each other. Other columns are ignored, and empty input produces empty output.
    """
    runs = coalesce("runs", array())
    num_removed = aggregate(
        runs, lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return _remove_repeated_runs(docs.select(doc_id(), "text"), least).select(
        "row.doc_id",
        "text",
        num_removed.alias("n_removed_lines"),
        runs.alias("removed_runs"),
    )


def drop_repeated_lines(
    docs: DataFrame, least: MinRunLength = MinRunLength()
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, dropping rows that become blank as a result."""
    should_keep = isnull("runs") | has_word(col("text"))
    return unnest_rows_with_text(
        _remove_repeated_runs(docs, least).where(should_keep), "text"
    )
