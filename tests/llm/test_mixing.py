from collections import Counter, defaultdict
from random import Random

import pytest

from balancete.llm.mixing import (
    Mixture,
    mix_documents,
    named_weights,
    plan_mixture,
    cyclic_weights,
)
from tests.llm.corpora import documents, split_words
from tests.support.compare import assert_same_rows, collect_rows

SOURCE_SIZES = {
    "big": 6000,
    "B": 400,
    "a": 3,
    "": 40,
    "é": 700,
    "😀": 9,
    "Ａ": 300,
    None: 150,
}


def water_fill(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name
            for name in uncapped
            if weights[name] * level > max_epochs * sizes[name]
        }
        if not over_cap:
            return targets | {name: weights[name] * level for name in uncapped}
        targets |= {name: max_epochs * sizes[name] for name in over_cap}
        uncapped -= over_cap
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    names = [name for name, count in SOURCE_SIZES.items() for _ in range(count)]
    synthetic_rows = [
        (doc_id, "w " * rng.randrange(30), name) for doc_id, name in enumerate(names)
    ]
    return [*synthetic_rows, (-1, None, "no words")]


def test_targets_match_water_filling_and_are_met(spark, rows, as_if_large):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sorted_sources)}
    targets = water_fill(sizes, weights, sizes.total(), 3)

    mixture = Mixture(cyclic_weights((5, 2, 1)))
    plan_by_source = defaultdict(list)
    for row in plan_mixture(documents(spark, rows), mixture).collect():
        plan_by_source[row.source].append(row)
    assert plan_by_source.keys() == sizes.keys()
    for source, source_rows in plan_by_source.items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 15
        assert all(
            abs(row.copies - row.epochs) < 1 and row.copies <= 3 for row in source_rows
        )


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, rows):
    mixture = Mixture(
        named_weights({"big": 1, None: 1, "B": 0}, default=0.5), budget=0.5
    )
    docs = documents(spark, rows)
    planned = collect_rows(
        plan_mixture(docs, mixture).filter("copies > 0"), "doc_id", "source", "copies"
    )
    counts_df = (
        mix_documents(docs.repartition(3), mixture).groupBy("doc_id", "source").count()
    )
    assert_same_rows(counts_df, planned)
    assert {source for _, source, _ in planned} == set(SOURCE_SIZES) - {"B"}


def test_short_documents_fill_budget_when_long_document_does_not_fit(spark):
    texts = ["w " * (1000 if i % 4 == 0 else 10) for i in range(80)]
    plan_df = plan_mixture(
        documents(spark, texts), Mixture(cyclic_weights([1]), budget=0.01)
    )
    assert (plan_df.first().target, sum(row.taken for row in plan_df.collect())) == (
        206,
        210,
    )


def test_different_seeds_produce_different_samples(spark, rows):
    docs = documents(spark, rows[:200])
    mixtures = [Mixture(cyclic_weights([1]), budget=0.5, seed=seed) for seed in (1, 2)]
    first_sample, second_sample = (
        set(collect_rows(mix_documents(docs, mixture))) for mixture in mixtures
    )
    assert first_sample != second_sample


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = documents(spark, [(1, "a b", "x"), (1, "a b", "x"), (2, "c", "y")])
    plan_df = plan_mixture(
        docs, Mixture(cyclic_weights([9, 1]), budget=100, max_epochs=2)
    )
    assert_same_rows(
        collect_rows(plan_df, "target", "taken"), [(8.0, 4), (8.0, 4), (2.0, 2)]
    )
