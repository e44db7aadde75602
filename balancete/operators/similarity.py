"""Set similarity join that finds near-duplicate word sets without an all-pairs comparison.

MinHash LSH banding assigns likely matches to the same bucket. Two lossless filters (prefix and
bitmap) then prune candidates caused by shared boilerplate, and the exact Jaccard similarity is
computed only for the remaining pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from balancete.operators.pairs import GroupSizes, generate_tiled_pairs
from balancete.operators.skew import many_to_many_join, skew_join
from balancete.session import materialize, materialize_observed

# False negative probability for a pair exactly at the threshold. It drops sharply above it.
MISS_PROBABILITY = 0.002
MAX_BUCKET_SIZE = 2000

# Wider bands produce fewer false positives, but more bands are needed.
BAND_WIDTH = 6

_ROUNDING_MARGIN = 1e-9
_WORDS_PER_STEP = 1024
_BITMAP_FIELDS = ("bits_0", "bits_1", "bits_2", "bits_3")


def compute_band_count(threshold: float, width: int) -> int:
    """Return the number of bands needed to keep false negatives within `MISS_PROBABILITY`."""
    collision_probability = min(threshold**width, 1 - MISS_PROBABILITY)
    return math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-collision_probability))


def _build_minhash_sketch(words: Column, num_bands: int, band_width: int) -> Column:
    """Build a struct of MinHash band hashes and a `bitmap` in which each word toggles one bit."""
    multipliers = np.random.default_rng(0).integers(
        2**63, size=num_bands * band_width, dtype=np.uint64
    )
    multipliers = multipliers * np.uint64(2) + np.uint64(1)
    num_bits = 64 * len(_BITMAP_FIELDS)

    def sketch_batch(hashed_words: pa.Array) -> pa.Array:
        band_hashes, bitmaps = [], []
        for row in hashed_words:
            hashes = row.values.to_numpy()
            signature = np.full_like(multipliers, 2**64 - 1)
            for start in range(0, len(hashes), _WORDS_PER_STEP):
                chunk = hashes[start : start + _WORDS_PER_STEP].view(np.uint64)
                signature = np.minimum(
                    signature, np.outer(chunk, multipliers).min(axis=0)
                )
            band_hashes.append(
                signature.reshape(num_bands, band_width).sum(axis=1).view(np.int64)
            )
            flip_counts = np.bincount(hashes % num_bits, minlength=num_bits)
            bitmaps.append(np.packbits(flip_counts % 2).view(np.int64))
        arrays = [
            pa.array(values, pa.list_(pa.int64())) for values in (band_hashes, bitmaps)
        ]
        return pa.StructArray.from_arrays(arrays, ["bands", "bitmap"])

    hashed_words = transform(words, lambda word: xxhash64(word))
    return arrow_udf(sketch_batch, "bands array<bigint>, bitmap array<bigint>")(
        hashed_words
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check whether a pair can still reach `threshold`, based on its bitmaps.

    Their Hamming distance is a lower bound on the size of the sets' symmetric difference.
    See Sandes et al., "Bitmap filter: Speeding up exact set similarity joins with bitwise
    operations" (2020).
    """
    hamming_distance = expr(
        " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP_FIELDS)
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold) + _ROUNDING_MARGIN
    return hamming_distance <= (col("a.size") + col("b.size")) * max_diff_ratio


def _select_prefix_tokens(sets: DataFrame, threshold: float) -> DataFrame:
    """Select just enough of each set's rarest words that any similar set shares at least one.

    This is the prefix filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007).
    """
    size = F.size("words")
    prefix_length = size - ceil(size * threshold - _ROUNDING_MARGIN) + 1
    tokens = sets.select(
        "set_no", prefix_length.alias("needed"), explode("words").alias("word")
    )
    rarity_rank = row_number().over(
        Window.partitionBy("set_no").orderBy("count", "word")
    )
    return (
        skew_join(tokens, tokens.groupBy("word").count(), ["word"])
        .withColumn("rarity", rarity_rank)
        .filter(col("rarity") <= col("needed"))
        .select("set_no", "word")
    )


def _count_comparisons(size: Column) -> Column:
    return size.cast("double") * (size - 1) / 2


def _split_oversized_buckets(
    buckets: DataFrame, oversized: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets inflated by shared boilerplate on prefix tokens, losing no similar pairs.

    A bucket is left intact if splitting would not reduce comparisons, which means its members
    really are similar.
    """
    oversized_members = materialize(
        skew_join(buckets, oversized, ["group"], "left_semi")
    )
    oversized_members = oversized_members.withColumn("set_no", col("member.set_no"))
    prefix_tokens = _select_prefix_tokens(
        sets.join(oversized_members, "set_no", "left_semi"), threshold
    )
    sub_buckets = materialize(oversized_members.join(prefix_tokens, "set_no"))
    buckets_to_split = materialize(
        sub_buckets.groupBy("group", "word")
        .count()
        .groupBy("group")
        .agg(F.sum(_count_comparisons(col("count"))).alias("if_split"))
        .join(oversized, "group")
        .filter(col("if_split") < _count_comparisons(col("size")))
    )
    split = skew_join(sub_buckets, buckets_to_split, ["group"], "left_semi")
    unsplit = skew_join(buckets, buckets_to_split, ["group"], "left_anti").select(
        "group", "member"
    )
    return materialize(unsplit.union(split.select(xxhash64("group", "word"), "member")))


def _deduplicate_buckets(buckets: DataFrame) -> GroupSizes:
    """Return the sizes of buckets with more than one member, deduplicated by membership.

    Near-duplicates collide in many bands but only need to be compared in one.
    """
    membership_hash = bit_xor(xxhash64("member.set_no")).alias("members")
    bucket_sizes, metrics = materialize_observed(
        buckets.groupBy("group")
        .agg(count("*").alias("size"), membership_hash)
        .filter(col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select("group", "size"),
        largest=F.max("size"),
    )
    return GroupSizes(bucket_sizes, metrics["largest"] or 0)


def _generate_candidate_pairs(
    sets: DataFrame, threshold: float, band_width: int, crowded_size: int
) -> DataFrame:
    """Return the `set_no` pairs (`a`, `b`) that share a bucket and pass both filters."""
    sketch = _build_minhash_sketch(
        col("words"), compute_band_count(threshold, band_width), band_width
    )
    sketched = sets.withColumn("sketch", sketch)
    bitmap_columns = [
        col("sketch.bitmap")[i].alias(name) for i, name in enumerate(_BITMAP_FIELDS)
    ]
    member = struct("set_no", F.size("words").alias("size"), *bitmap_columns)
    sketches = materialize(sketched.select("sketch.bands", member.alias("member")))
    buckets = sketches.select(explode("bands").alias("group"), "member")
    sizes = _deduplicate_buckets(buckets)
    candidate_buckets = skew_join(buckets, sizes.table, ["group"], "left_semi")
    if sizes.largest > crowded_size:
        candidate_buckets = _split_oversized_buckets(
            materialize(candidate_buckets), sizes.above(crowded_size), sets, threshold
        )
        sizes = GroupSizes.of(candidate_buckets)
    pairs = generate_tiled_pairs(
        candidate_buckets, sizes, keep=_passes_bitmap_filter(threshold)
    )
    return materialize(pairs.selectExpr("a.set_no AS a", "b.set_no AS b").distinct())


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    word_lists = sets.select("set_no", "set_key", "words")
    with_words_a = skew_join(
        candidates, word_lists.toDF("a", "set_a", "words_a"), ["a"]
    )
    pairs = skew_join(
        with_words_a,
        word_lists.toDF("b", "set_b", "words_b"),
        ["b"],
        keys_like=candidates,
    )
    intersection_size = F.size(array_intersect("words_a", "words_b"))
    similarity = intersection_size / (
        F.size("words_a") + F.size("words_b") - intersection_size
    )
    scored = pairs.select("set_a", "set_b", similarity.alias("similarity"))
    return materialize(scored.filter(col("similarity") >= threshold))


def find_similar_pairs(
    documents: DataFrame,
    threshold: float,
    band_width: int = BAND_WIDTH,
    crowded_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return pairs (`id_a`, `id_b`) with an exact Jaccard `similarity` of at least `threshold`.

    `documents` must have a unique `id` and an array of distinct `words`. Identical word sets are
    deduplicated before comparison and always match. Other candidates come from MinHash bands, so
    a pair near the threshold is missed with `MISS_PROBABILITY`, regardless of the other documents.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    set_key = unhex(sha2(to_json(sort_array("words")), 256))
    keyed = materialize(documents.select("id", "words", set_key.alias("set_key")))
    keyed = keyed.filter(F.size("words") > 0)
    sets, metrics = materialize_observed(
        keyed.groupBy("set_key")
        .agg(first("words").alias("words"), count("*").alias("size"))
        .withColumn("set_no", monotonically_increasing_id()),
        most_copies=F.max("size"),
    )

    ids = keyed.select("set_key", "id")
    candidates = _generate_candidate_pairs(sets, threshold, band_width, crowded_size)
    similar_sets = _verify_candidate_pairs(candidates, sets, threshold)
    near_duplicates = many_to_many_join(ids.toDF("set_a", "a"), similar_sets, ["set_a"])
    near_duplicates = many_to_many_join(
        near_duplicates, ids.toDF("set_b", "b"), ["set_b"]
    )
    group_sizes = GroupSizes(
        sets.selectExpr("set_key AS group", "size"), metrics["most_copies"] or 0
    )
    exact_duplicates = generate_tiled_pairs(
        ids.toDF("group", "member"), group_sizes
    ).withColumn("similarity", lit(1.0))
    return (
        near_duplicates.select(least("a", "b"), greatest("a", "b"), "similarity")
        .union(exact_duplicates)
        .toDF("id_a", "id_b", "similarity")
    )
