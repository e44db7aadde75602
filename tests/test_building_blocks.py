"""Test generic operators against brute-force results, covering skew and large-table code paths."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from balancete.operators import graph, keyed, ordering, similarity
from balancete.operators.baskets import find_frequent_pairs
from balancete.operators.classifier import SMOOTHING, NaiveBayes, fit_predict
from balancete.operators.clustering import assign_segments
from balancete.operators.pairs import GroupSizes, generate_tiled_pairs
from balancete.operators.skew import (
    Salting,
    many_to_many_join,
    salted_lookup_join,
    skew_join,
    with_salt,
)
from balancete.session import materialize, session_settings
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_df


def create_skewed_df(spark):
    key = when(col("id") % 3 > 0, 0).when(col("id") % 30 > 0, col("id"))
    return spark.range(0, 30_000, 1, 6).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, as_if_large, how):
    right = create_df(
        spark, "key bigint, note string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    left = create_skewed_df(spark)
    assert_same_rows(
        skew_join(left, right, ["key"], how), left.join(right, "key", how).collect()
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = create_skewed_df(spark)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        joined = skew_join(df, df.groupBy("key").count(), ["key"])
        rows = collect_rows(joined.select("key", spark_partition_id()))
    hot_key_counts = Counter(partition_id for key, partition_id in rows if key == 0)
    assert max(hot_key_counts.values()) <= hot_key_counts.total() / 2


def test_salting_splits_single_partition_hot_key_deterministically(spark, as_if_large):
    df = spark.range(0, 9000, 1, 1).withColumn("key", lit(7))
    first, second = (
        collect_rows(Salting.of(df, ["key"]).split(df, "salt")) for _ in range(2)
    )
    assert first == second
    assert max(Counter(salt for *_, salt in first).values()) < 3300


def test_salting_detects_more_than_1000_hot_keys(spark, as_if_large):
    df = spark.range(1_500_000).select((col("id") % 1200).alias("key"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "150"}):
        assert len(Salting.of(df, ["key"]).hot_keys) > 1190


def test_salted_lookup_join_matches_plain_join_and_distributes_hot_key(
    spark, as_if_large
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        salted_df = materialize(with_salt(create_skewed_df(spark)))
        counts = salted_df.groupBy("key").count()
        joined = salted_lookup_join(salted_df, counts, ["key"], "left")
        rows = collect_rows(joined, "id", "count", "key", spark_partition_id())
    expected = collect_rows(salted_df.join(counts, "key", "left"), "id", "count")
    assert_same_rows([row[:2] for row in rows], expected)
    hot_key_counts = Counter(partition_id for *_, key, partition_id in rows if key == 0)
    assert max(hot_key_counts.values()) <= hot_key_counts.total() / 2


def test_many_to_many_join_handles_skew_on_one_or_both_sides(spark, as_if_large):
    left = spark.range(0, 1500, 1, 4).selectExpr(
        "if(id < 1400, id % 2, id - 1400) AS key", "id AS a"
    )
    right = spark.range(0, 1500, 1, 5).selectExpr(
        "if(id < 1400, id % 2 + 1, id - 1400) AS key", "id"
    )
    checksum = [F.count("*"), F.sum(F.hash("key", "a", "id"))]
    joined = many_to_many_join(left, right, ["key"])
    assert joined.columns == ["key", "a", "id"]
    assert (
        joined.agg(*checksum).first() == left.join(right, "key").agg(*checksum).first()
    )


def test_small_tables_are_not_sampled_or_salted(spark):
    assert not Salting.of(create_skewed_df(spark), ["key"]).hot_keys


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_first_and_last_per_key_return_whole_rows(spark):
    df = create_df(
        spark,
        "key int, time int, note string",
        [(1, None, "z"), (1, 2, None), (1, 2, "a")],
    )
    assert collect_rows(keyed.first_per_key(df, ["key"], ["time"])) == [(1, None, "z")]
    assert collect_rows(keyed.last_per_key(df, ["key"], ["time"], n=F.count("*"))) == [
        (1, 2, "a", 3)
    ]


def test_top_n_per_key_limits_before_shuffle(spark, capsys):
    keyed.top_n_per_key(create_skewed_df(spark), ["key"], ["id"], 3).explain()
    assert "Partial" in capsys.readouterr().out


def test_upsert_rows(spark):
    target = create_df(spark, "id int, note string", [(1, "a"), (2, "b")])
    changes = create_df(spark, "note string, id int", [(None, 2), ("c", 3)])
    assert_same_rows(
        keyed.upsert_rows(target, changes, ["id"]), [(1, "a"), (2, None), (3, "c")]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    keys = random.Random(1).sample(range(-(10**12), 10**12), 500)
    numbered = ordering.with_row_number(
        create_df(spark, "key bigint", zip(keys)), ["key"], "n", first=2**40
    )
    assert_same_rows(numbered, [(key, n) for n, key in enumerate(sorted(keys), 2**40)])
    assert ordering.assign_ids(create_df(spark, "key bigint", []), ["key"], 0).isEmpty()


def test_running_totals_handle_hot_and_null_keys_across_partitions(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, None, 1, 1, 1, n]), n, rng.randint(-5, 9))
        for n in range(3000)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        prefix_sums = list(accumulate(row[2] for row in key_rows))
        expected += [
            (*row, total, prefix_sums[-1]) for row, total in zip(key_rows, prefix_sums)
        ]
    df = create_df(spark, "key int, time int, amount int", rows)
    assert len(Salting.of(df, ["key"]).hot_keys) >= 2
    totals = ordering.with_running_totals(df, ["key"], ["time"], total=col("amount"))
    assert_same_rows(totals, expected)


def test_tiled_pairs_are_generated_once_per_group(spark):
    groups = {"large": range(40), "small": range(3), "single": [7]}
    rows = [(group, member) for group, ids in groups.items() for member in ids]
    members_df = create_df(spark, "group string, member int", rows)
    pairs = generate_tiled_pairs(members_df, GroupSizes.of(members_df), tile_side=6)
    assert_same_rows(
        pairs, [pair for ids in groups.values() for pair in combinations(ids, 2)]
    )


@pytest.mark.parametrize("min_together", [1, 3])
def test_frequent_pairs_are_exact_with_large_baskets(spark, min_together):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), size) for size in [40, 30, 30, 20, 9, 9] + [3] * 40
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in pair_support.items()
        if count >= min_together
    ]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    baskets_df = create_df(spark, "basket int, item int", rows)
    assert_same_rows(
        find_frequent_pairs(baskets_df, min_together, large_basket=5), expected
    )


def test_connected_components_with_long_chain_hub_and_cycle(spark, as_if_large):
    chain = random.Random(4).sample(range(1000), 300)
    edges = list(zip(chain, chain[1:])) + [(5000, leaf) for leaf in range(4000, 4200)]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (9000, 9000)]
    labels = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        [5000, *range(4000, 4200)], 4000
    )
    expected = [pair for pair in labels.items() if pair[0] != pair[1]] + [
        (-1, -3),
        (-2, -3),
    ]
    components = graph.connected_components(
        create_df(spark, "source bigint, target bigint", edges)
    )
    assert_same_rows(components, expected)


def test_page_rank_with_hub_and_dangling_nodes(spark, as_if_large):
    weights = {("hub", f"n{n}"): n + 1 for n in range(400)} | {
        ("n1", "hub"): 2,
        ("x", "n1"): 1,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = create_df(spark, "source string, target string, weight int", rows)
    assert_same_rows(
        graph.page_rank(edges, 3, 0.7), by_hand.page_rank(weights, 3, 0.7).items()
    )


@pytest.mark.parametrize("per_bucket", [2, graph.EDGES_PER_BUCKET])
def test_breadth_first_search_handles_deep_paths_and_cycles(spark, per_bucket):
    edges = [(n, n + 1) for n in range(12)] + [(12, 0), (0, -1), (-1, 2), (99, 0)]
    visited = graph.breadth_first_search(
        create_df(spark, "source int, target int", edges),
        create_df(spark, "node int", [(0,)]),
        per_bucket,
    )
    expected = [(0, 0, None), (-1, 1, 0), (1, 1, 0), (2, 2, -1)]
    assert_same_rows(visited, expected + [(n, n, n - 1) for n in range(3, 13)])


@pytest.mark.parametrize("width", [1, 4, similarity.BAND_WIDTH])
@pytest.mark.parametrize("threshold", [0.3, 0.75, 1.0])
def test_lsh_band_count_bounds_miss_probability(width, threshold):
    band_count = similarity.compute_band_count(threshold, width)
    assert (1 - threshold**width) ** band_count <= similarity.MISS_PROBABILITY


def test_splitting_oversized_buckets_preserves_similar_pairs(spark):
    rng = random.Random(5)
    boilerplate = [f"common{n}" for n in range(16)]
    docs = [
        boilerplate + [f"own{doc_id}-{n}" for n in range(5)] for doc_id in range(150)
    ]
    docs += [rng.sample(docs[doc_id], 20) for doc_id in range(30)] + [
        docs[0],
        docs[0][::-1],
        [],
        [],
    ]
    expected = [
        (id_a, id_b, len(words_a & words_b) / len(words_a | words_b))
        for (id_a, words_a), (id_b, words_b) in combinations(
            enumerate(map(set, docs)), 2
        )
        if words_a and len(words_a & words_b) >= 0.75 * len(words_a | words_b)
    ]
    docs_df = create_df(spark, "id int, words array<string>", enumerate(docs))
    assert_same_rows(
        similarity.find_similar_pairs(docs_df, 0.75, crowded_size=5), expected
    )


def test_naive_bayes_matches_reference_when_term_has_many_labels(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(12)]
    examples = [
        (["all", *rng.sample(vocabulary, 4)], f"{n % 80:03}") for n in range(160)
    ]
    examples += [(["all"], "999")] + [(["own"], "999")] * 300
    test_docs = [
        ["all"],
        ["w1"],
        ["all", "own"],
        *(rng.sample(vocabulary, 3) for _ in range(30)),
    ]

    def score(label, terms):
        label_docs = [doc for doc, doc_label in examples if doc_label == label]
        counts = Counter(term for doc in label_docs for term in doc)
        likelihoods = [
            (counts[term] + SMOOTHING) / (counts.total() + 14 * SMOOTHING)
            for term in terms
        ]
        return len(label_docs) * math.prod(likelihoods)

    model = NaiveBayes.fit(
        create_df(spark, "terms array<string>, label string", examples)
    )
    test_df = create_df(spark, "id int, terms array<string>", enumerate(test_docs))
    for terms, predicted in collect_rows(
        model.predict(test_df, "id"), "terms", "predicted"
    ):
        best_score = max(
            score(label, terms) for label in {doc_label for _, doc_label in examples}
        )
        assert score(predicted, terms) == pytest.approx(best_score, rel=1e-5)


def test_classifier_learns_from_training_rows_only(spark):
    rows = [
        ("gasolina comum", "01", "train"),
        ("gasolina aditivada", "01", "train"),
        ("papel sulfite", "02", "train"),
        ("PAPEL timbrado", "99", "test"),
        ("Gaso. 10 l", None, "unlabelled"),
        ("123 ???", None, "unlabelled"),
    ]
    schema = "text string, label string, subset string"
    predictions = dict(
        collect_rows(
            fit_predict(create_df(spark, schema, rows), "text"), "text", "predicted"
        )
    )
    assert [predictions[row[0]] for row in rows] == ["01", "01", "02", "02", "01", "01"]
    untrained_predictions = fit_predict(create_df(spark, schema, rows[3:]), "text")
    assert collect_rows(untrained_predictions, "predicted") == [(None,)] * 3


@pytest.mark.parametrize(
    ("values", "segments"), [([], 0), ([0.1] * 7, 1), ([1.0, 1.0, 9.0], 2)]
)
def test_clustering_with_fewer_points_than_segments(spark, values, segments):
    result = assign_segments(create_df(spark, "x double", zip(values)), [col("x")], 5)
    assert len(set(collect_rows(result, "segment"))) == segments
    assert result.count() == len(values)
