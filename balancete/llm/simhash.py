"""Near-duplicate detection using SimHash fingerprints and an anchor-point covering code.

The anchors are the codewords of the Hamming(31, 26) code. Every 31-bit value is within one bit of
a codeword, its home anchor. Each fingerprint probes every anchor within the covering radius plus
the distance threshold, which includes the home anchors of all its neighbours (Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distance", 2014).

A code over all 64 bits would need over 10,000 copies of each fingerprint, so each half is covered
separately. Fingerprints within three bits differ by at most one bit in one of the halves, so 32
copies over 134 million anchors are enough to find every pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from balancete.llm.documents import (
    document_key,
    nest_rows_with_key,
    text_or_empty,
    iter_utf8_bytes,
)
from balancete.operators.graph import connected_components, to_star_edges
from balancete.operators.skew import skew_join
from balancete.session import materialize
from balancete.sizes import repartition_if_small

HASH_SEED = 42
CODE_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# Anchors with more probes than this are split into tiles of roughly this size for comparison.
PROBES_PER_TILE = 4096

_SAMPLING_FACTOR = 32
_PROBES_PER_GROUP = 200_000
_CHUNK_SIZE = 1 << 19


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = map(
        b" ".join, zip(*[tokens[i:] for i in range(min(shingle_words, len(tokens)))])
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], ">u8"
    )
    bit_counts = sum(
        np.unpackbits(hashes[i : i + _CHUNK_SIZE].view(np.uint8))
        .reshape(-1, 64)
        .sum(0, np.int32)
        for i in range(0, len(hashes), _CHUNK_SIZE)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _syndrome(word: Column) -> Column:
    """Return the 1-based position of the bit where `word` differs from a codeword, or 0 if none."""

    def compute_parity(check_bit: int) -> Column:
        mask = sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check_bit & 1)
        return bit_count(word.bitwiseAND(mask)) % 2 * (1 << check_bit)

    return reduce(add, map(compute_parity, range(CODE_BITS.bit_length())))


def _flips_by_syndrome(radius: int) -> Column:
    """Return, for each syndrome, all XOR masks of at most `radius` bits that yield a codeword."""
    flip_masks: list[list[str]] = [[] for _ in range(CODE_BITS + 1)]
    for num_bits in range(radius + 1):
        for bits in combinations(range(CODE_BITS), num_bits):
            syndrome = reduce(xor, (bit + 1 for bit in bits), 0)
            flip_masks[syndrome].append(f"{sum(1 << bit for bit in bits)}L")
    return array(*[expr(f"array({', '.join(masks)})") for masks in flip_masks])


def generate_anchor_probes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `fingerprint` and probed `anchor`, with `home` flagging home anchors."""
    shifted = call_function("shiftrightunsigned", col("fingerprint"), col("half") * 32)
    word = shifted.bitwiseAND((1 << CODE_BITS) - 1)
    flip_masks = _flips_by_syndrome(COVERING_RADIUS + max_distance // 2)[
        _syndrome(word)
    ]
    return (
        fingerprints.select("fingerprint", explode(lit([0, 1])).alias("half"))
        .select("*", explode(flip_masks).alias("flip"))
        .select(
            "fingerprint",
            (word.bitwiseXOR(col("flip")) * 2 + col("half")).alias("anchor"),
            (bit_count("flip") <= COVERING_RADIUS).alias("home"),
        )
    )


def _generate_tiled_probes(
    fingerprints: DataFrame, max_distance: int, tile_visitors: int
) -> DataFrame:
    """Split hot anchors into grid cells, each pairing a home-fingerprint bucket with a probe bucket.

    Probe counts are estimated from a sample, which only affects how finely an anchor is split.
    """
    sample = fingerprints.filter(xxhash64("fingerprint") % _SAMPLING_FACTOR == 0)
    hot_anchors = materialize(
        generate_anchor_probes(sample, max_distance)
        .groupBy("anchor")
        .agg(ceil(count("*") * _SAMPLING_FACTOR / tile_visitors).alias("parts"))
        .filter(col("parts") > 1)
    )
    probes = generate_anchor_probes(fingerprints, max_distance)
    num_buckets = coalesce("parts", lit(1))
    other_bucket = col("other")
    bucket = pmod(F.hash("fingerprint"), num_buckets)

    def assign_cell(row: Column, column: Column, is_build_side: Column) -> Column:
        return struct(
            xxhash64("anchor", row, column).alias("cell"), is_build_side.alias("hosts")
        )

    probe_cell = assign_cell(
        other_bucket, bucket, col("home") & (bucket == other_bucket)
    )
    build_cell = assign_cell(bucket, other_bucket, lit(True))
    cells = when(col("home") & (bucket != other_bucket), array(probe_cell, build_cell))
    return (
        skew_join(probes, hot_anchors, ["anchor"], "left")
        .select("*", explode(sequence(lit(0), num_buckets - 1)).alias("other"))
        .select("fingerprint", inline(cells.otherwise(array(probe_cell))))
    )


def _link_within_cells(probes: pa.Table, max_distance: int) -> pa.Table:
    """Compare build-side rows with all rows in their cell, in chunks, keeping a spanning forest."""
    probes = probes.sort_by("cell")
    cells = probes["cell"].to_numpy()
    fingerprints = probes["fingerprint"].to_numpy()
    build_rows = np.flatnonzero(probes["hosts"].to_numpy())
    starts = np.searchsorted(cells, cells[build_rows], "left")
    sizes = np.searchsorted(cells, cells[build_rows], "right") - starts
    ends = np.cumsum(sizes)
    num_pairs = int(sizes.sum())

    forest = np.empty((2, 0), np.int64)
    for offset in range(0, num_pairs, _CHUNK_SIZE):
        pair_idx = np.arange(offset, min(offset + _CHUNK_SIZE, num_pairs))
        build_idx = np.searchsorted(ends, pair_idx, "right")
        pairs = fingerprints[
            np.stack(
                [
                    build_rows[build_idx],
                    starts[build_idx] + pair_idx - (ends - sizes)[build_idx],
                ]
            )
        ]
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        edges = pairs[:, (distances > 0) & (distances <= max_distance)]
        forest = to_star_edges(np.hstack([forest, edges]))
    return pa.table({"source": forest[0], "target": forest[1]})


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_visitors: int = PROBES_PER_TILE
) -> DataFrame:
    """Return edges with the same connectivity as all distinct pairs within `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    hamming_ball_size = sum(
        comb(CODE_BITS, bits) for bits in range(COVERING_RADIUS + max_distance // 2 + 1)
    )
    num_probes = fingerprints.count() * 2 * hamming_ball_size // (CODE_BITS + 1)
    num_groups = max(parallelism, num_probes // _PROBES_PER_GROUP)

    def find_edges(group: pa.Table) -> pa.Table:
        return _link_within_cells(group, max_distance)

    return (
        _generate_tiled_probes(fingerprints, max_distance, tile_visitors)
        .withColumn("group", pmod("cell", lit(num_groups)))
        .groupBy("group")
        .applyInArrow(find_edges, "source long, target long")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("long")
    def compute_simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    texts = repartition_if_small(docs.select("doc_id", "text"))
    return materialize(
        texts.select(
            document_key().alias("key"),
            compute_simhash(text_or_empty()).alias("fingerprint"),
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to the smallest document key in its group, as `leader`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = link_fingerprints(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    representatives = members.groupBy("component").agg(F.min("key").alias("leader"))
    return materialize(
        skew_join(members, representatives, ["component"]).drop("component")
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's hex `fingerprint` and the smallest ID in its group as `component_id`.

    Shingles are ASCII-lowercased word n-grams hashed with XXH64; a text shorter than
    `shingle_words` forms a single shingle. Tied bits are set to 0. Groups are the connected
    components formed by linking fingerprints within a Hamming distance of `max_distance`.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Long text
    is never truncated. Duplicate rows get identical results, and fingerprints are deduplicated
    before the search. `component_id` is null only if no document in the group has an ID. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance).drop(
        "key"
    )
    return skew_join(fingerprints, representatives, ["fingerprint"]).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` group: the one with the smallest ID."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    keys_to_keep = representatives.filter(col("key") == col("leader")).select("key")
    return (
        nest_rows_with_key(docs)
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key")
        .select("row.*")
    )
