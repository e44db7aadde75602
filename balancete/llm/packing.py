"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

Packing operates on sizes only. Document pieces are hash-partitioned into shards of bounded size.
Each shard has the same length distribution as the corpus and is packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from balancete.functions.columns import let
from balancete.llm.documents import document_key, text_or_empty, word_count
from balancete.operators.skew import skew_join
from balancete.session import materialize, materialize_observed
from balancete.sizes import repartition_if_small

# Training cost of one sequence of each allowed length, including padding: a fixed overhead, a
# per-token cost, and an attention cost that is quadratic in the length.
SEQUENCE_COSTS = {
    length: 8 + length + length**2 / 24_576 for length in (512, 1024, 2048, 4096)
}
PIECES_PER_SHARD = 20_000

_PLACEMENT_SCHEMA = (
    "sequence_id long, capacity int, offset int, doc_id long, text_hash long, copy long, "
    "start long, length int"
)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return `(bin_id, capacity, offset)` for each item. `lengths` must be sorted descending.

    Each item goes into the open bin with the tightest fit. If none fits, a new bin is opened with
    the lowest cost per usable token, given the tokens left to pack. Finally, each bin is downsized
    to the cheapest capacity that holds its contents.
    """
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    loads: list[int] = []
    placements = []
    remaining_tokens = sum(lengths)

    def select_capacity(min_capacity: int, available_tokens: int) -> int:
        candidates = (size for size in costs if size >= min_capacity)
        return min(
            candidates,
            key=lambda size: (costs[size] / max(min(size, available_tokens), 1), size),
        )

    for length in lengths:
        index = bisect_left(free_spaces, length)
        if index < len(free_spaces):
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        else:
            free_space, bin_id = select_capacity(length, remaining_tokens), len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += length
        remaining_tokens -= length
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)

    capacities = [select_capacity(load, load) for load in loads]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]


def _nonempty_range(start: Column, stop: Column, step: int) -> Column:
    return sequence(start, greatest(stop - 1, start), lit(step))


def _pieces(sizes: DataFrame, max_length: int, shard_pieces: int) -> DataFrame:
    """Explode to one row per piece per copy, spreading heavily duplicated documents across tasks."""
    first_copy = col("first")
    zero = lit(0).cast("long")
    copy_ids = _nonempty_range(first_copy, least(first_copy + shard_pieces, "count"), 1)
    length = least(col("size") - col("start"), lit(max_length)).cast("int")
    return (
        sizes.withColumn(
            "first", explode(_nonempty_range(zero, col("count"), shard_pieces))
        )
        .repartition("key", "first")
        .withColumn("copy", explode(copy_ids))
        .withColumn("start", explode(_nonempty_range(zero, col("size"), max_length)))
        .select("key.doc_id", "key.text_hash", "copy", "start", length.alias("length"))
    )


def _compute_placements(
    docs: DataFrame, size: Column, costs: Mapping[int, float], shard_pieces: int
) -> DataFrame:
    if not costs or min(*costs, *costs.values(), shard_pieces) <= 0:
        raise ValueError("lengths, costs and the shard size must be positive")
    max_length, costs = max(costs), dict(costs)
    sizes, metrics = materialize_observed(
        repartition_if_small(docs)
        .groupBy(
            document_key().alias("key"),
            greatest(size.cast("long"), lit(0)).alias("size"),
        )
        .count(),
        pieces=F.sum(col("count") * greatest(ceil(col("size") / max_length), lit(1))),
    )
    num_shards = (metrics["pieces"] or 0) // shard_pieces + 1
    key_cols = ["doc_id", "text_hash", "copy", "start"]

    def pack_shard(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [("length", "descending"), *[(name, "ascending") for name in key_cols]]
        )
        bin_ids, capacities, offsets = np.array(
            pack_best_fit(pieces["length"].to_pylist(), costs)
        ).T
        placements = {
            "sequence_id": bin_ids * num_shards + pieces["shard"][0].as_py(),
            "capacity": capacities.astype(np.int32),
            "offset": offsets.astype(np.int32),
        }
        return pa.table(
            placements | {name: pieces[name] for name in (*key_cols, "length")}
        )

    return (
        _pieces(sizes, max_length, shard_pieces)
        .withColumn("shard", pmod(xxhash64(*key_cols), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )


def plan_packing(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    size: Column | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Return one row per document piece, with its token range and its position in a sequence.

    `costs` maps each allowed sequence length to its cost. `size` is a document's token count and
    defaults to its word count. Only documents that exceed the maximum length are split, into
    maximum-length pieces plus a remainder. A piece covers `length` tokens from token `start` and is
    placed at `offset` in sequence `sequence_id`, which holds up to `capacity` tokens.

    Null and empty texts become zero-length pieces. Duplicate rows are all packed and distinguished
    by `copy`. Equal-length pieces are placed in ID order, so the result is deterministic. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    size = word_count(text_or_empty()) if size is None else size
    return _compute_placements(docs, size, costs, shard_pieces).drop("text_hash")


def _split_text(text: Column, max_length: int) -> Column:
    """Split text into pieces of up to `max_length` words that concatenate to the exact original."""

    def split_tokens(tokens: Column) -> Column:
        def build_piece(start: Column) -> Column:
            indices = _nonempty_range(
                start, least(start + max_length, F.size(tokens)), 1
            )
            return concat_ws("", transform(indices, lambda index: tokens[index]))

        pieces = transform(
            _nonempty_range(lit(0), F.size(tokens), max_length), build_piece
        )
        return when(F.size(tokens) > max_length, pieces).otherwise(array(text))

    words_with_whitespace = regexp_extract_all(text, lit(r"\G\s*\S+\s*"), 0)
    may_need_split = octet_length(text) > 2 * max_length
    return when(may_need_split, let(words_with_whitespace, split_tokens)).otherwise(
        array(text)
    )


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Return one row per sequence planned by `plan_packing`, using words as tokens.

    Each row has the sequence's `capacity`, the `n_tokens` used, and the `doc_ids`, `starts`,
    `lengths` and `texts` of its pieces in offset order.
    """
    max_length = max(costs, default=0)
    texts = docs.select("doc_id", "text")
    placements = materialize(
        _compute_placements(texts, word_count(text_or_empty()), costs, shard_pieces)
    )
    join_key = document_key(col("text_hash"))
    exploded_pieces = posexplode(_split_text(text_or_empty(), max_length)).alias(
        "number", "text"
    )
    pieces = (
        texts.select(document_key().alias("key"), exploded_pieces)
        .select("key", (col("number").cast("long") * max_length).alias("start"), "text")
        .dropDuplicates(["key", "start"])
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "text"))
    )
    fields = ("doc_id", "start", "length", "text")
    array_cols = [col("pieces")[name].alias(f"{name}s") for name in fields]
    return (
        skew_join(placements.withColumn("key", join_key), pieces, ["key", "start"])
        .repartition("sequence_id")
        .groupBy("sequence_id", "capacity")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select("sequence_id", "capacity", "n_tokens", *array_cols)
    )
