from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, count_distinct, count_if
from xxhash import xxh64_intdigest

from balancete.llm.simhash import (
    generate_anchor_probes,
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    generate_prose,
)
from tests.support.compare import assert_same_rows, collect_rows


def compute_reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_brute_force(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


def create_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


def flip_random_bits(rng, value, num_bits, among=range(64)):
    return (
        value ^ sum(1 << bit for bit in rng.sample(among, num_bits)) ^ 2**63
    ) % 2**64 - 2**63


def test_fingerprint_has_one_home_anchor_per_half(spark):
    rng = Random(0)
    fingerprints = {0, -1, *(flip_random_bits(rng, 0, 32) for _ in range(300))}
    probes = generate_anchor_probes(
        create_fingerprint_df(spark, fingerprints), 3
    ).groupBy("fingerprint", col("anchor") % 2)
    counts_df = probes.agg(
        count_if("home").alias("homes"), count_distinct("anchor").alias("all")
    )
    assert set(collect_rows(counts_df, "homes", "all")) == {(1, 1), (1, 16)}


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng = Random(distance)
    centers = [0, -1, *(flip_random_bits(rng, 0, 32) for _ in range(300))]
    flip_counts = (0, distance, distance + 1)
    fingerprints = {
        flip_random_bits(rng, center, num_bits)
        for center in centers
        for num_bits in flip_counts
    }
    edges = link_fingerprints(
        create_fingerprint_df(spark, fingerprints), distance
    ).collect()
    assert find_connected_components(fingerprints, edges) == cluster_brute_force(
        fingerprints, distance
    )


def test_tiling_skewed_anchor_preserves_connectivity(spark, as_if_large):
    rng = Random(4)
    fingerprints = {
        flip_random_bits(rng, 5, 6, among=range(38, 64)) for _ in range(1200)
    }
    edges = link_fingerprints(
        create_fingerprint_df(spark, fingerprints), 3, tile_visitors=200
    ).collect()
    expected = cluster_brute_force(fingerprints, 3)
    assert find_connected_components(fingerprints, edges) == expected and 1 < len(
        set(expected.values())
    ) < len(fingerprints)


def test_groups_match_brute_force(spark, as_if_large):
    original = generate_prose(20, words=900)
    near_duplicates = [
        (30, original),
        (31, original.upper().replace("É", "é")),
        (29, original + " more"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *((doc_id, "much copied text") for doc_id in range(100, 400)),
    ]
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    groups = cluster_brute_force(set(fingerprints), 3)

    def get_canonical_id(fingerprint):
        ids = [
            row[0]
            for row, candidate in zip(rows, fingerprints)
            if candidate in groups[fingerprint]
        ]
        return min(set(ids) - {None}, default=None)

    expected = [
        (row[0], f"{value:016x}", get_canonical_id(value))
        for row, value in zip(rows, fingerprints)
    ]
    assert {row[2] for row in expected if row[0] in (29, 30, 31)} == {29}
    assert_same_rows(simhash_groups(documents(spark, rows)), expected)
    canonical_ids = [(get_canonical_id(min(group)),) for group in set(groups.values())]
    assert_same_rows(
        collect_rows(drop_near_duplicates(documents(spark, rows)), "doc_id"),
        canonical_ids,
    )
