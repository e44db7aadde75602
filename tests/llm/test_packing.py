from collections import Counter, defaultdict
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from balancete.llm import jobs
from balancete.llm.packing import pack_best_fit, pack_sequences, plan_packing
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from tests.support.compare import assert_same_rows, collect_rows

COSTS = {8: 10.0, 16: 18.0, 32: 34.0}


def best_fit_reference(lengths, costs):
    bins, placements = [], []
    for i, length in enumerate(lengths):
        candidates = [bin_ for bin_ in bins if bin_["size"] - bin_["load"] >= length]
        if not candidates:
            remaining = max(sum(lengths[i:]), 1)
            sizes = [size for size in sorted(costs) if size >= length]
            size = min(sizes, key=lambda size: costs[size] / min(size, remaining))
            bins.append({"number": len(bins), "size": size, "load": 0, "used": i})
        best = min(
            candidates or bins[-1:],
            key=lambda bin_: (bin_["size"] - bin_["load"], -bin_["used"]),
        )
        placements.append((best, best["load"]))
        best.update(load=best["load"] + length, used=i)
    for bin_ in bins:
        bin_["size"] = min(
            (size for size in sorted(costs) if size >= bin_["load"]), key=costs.get
        )
    return [(bin_["number"], bin_["size"], offset) for bin_, offset in placements]


@given(
    st.lists(st.integers(0, 32)),
    st.fixed_dictionaries({n: st.integers(1, 60) for n in COSTS}),
)
def test_best_fit_matches_linear_scan(lengths, costs):
    lengths.sort(reverse=True)
    assert pack_best_fit(lengths, costs) == best_fit_reference(lengths, costs)


def test_opens_cheapest_bin_size_and_downsizes_bins():
    assert pack_best_fit([20, 13, 12], COSTS) == [(0, 32, 0), (1, 16, 0), (0, 32, 20)]
    assert pack_best_fit([8, 8], {8: 8, 16: 30}) == [(0, 8, 0), (1, 8, 0)]
    assert pack_best_fit([7, 7], {8: 10, 12: 12}) == [(0, 8, 0), (1, 8, 0)]


def test_every_token_is_placed_exactly_once(spark):
    rng = Random(2)
    rows = [(doc_id, "w " * rng.randrange(80)) for doc_id in range(300)] + [
        (7, "a b c")
    ] * 250
    docs = documents(spark, rows)
    placements = plan_packing(docs, COSTS, shard_pieces=100).collect()

    tokens = Counter(
        (row.doc_id, row.start + i) for row in placements for i in range(row.length)
    )
    assert tokens == Counter(
        (doc_id, i) for doc_id, text in rows for i in range(len(split_words(text)))
    )
    slots = [
        (row.sequence_id, row.offset + i)
        for row in placements
        for i in range(row.length)
    ]
    assert len(slots) == len(set(slots))
    assert all(row.offset + row.length <= row.capacity for row in placements)
    assert_same_rows(
        plan_packing(docs.repartition(5), COSTS, shard_pieces=100), placements
    )


def test_accepts_custom_token_count_column(spark):
    docs = documents(spark, ["a"]).withColumn("size", lit(40))
    placements = collect_rows(
        plan_packing(docs, COSTS, col("size")), "start", "length", "capacity"
    )
    assert_same_rows(placements, [(0, 32, 32), (32, 8, 8)])


def test_texts_round_trip_through_packed_sequences(spark, as_if_large):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [" x" * 64 + " ", " " * 200, "y" * 200]
    chunks = defaultdict(list)
    for row in pack_sequences(documents(spark, texts), COSTS).collect():
        assert [len(split_words(text)) for text in row.texts] == row.lengths
        assert sum(row.lengths) == row.n_tokens <= row.capacity
        for doc_id, start, text in zip(row.doc_ids, row.starts, row.texts):
            chunks[doc_id].append((start, text))
    restored = [
        "".join(text for _, text in sorted(chunks[doc_id]))
        for doc_id in range(len(texts))
    ]
    assert restored == [text or "" for text in texts]


def test_sample_padding_is_below_one_percent(spark, sample_dir):
    sequences = jobs.sequence_placements(spark, sample_dir).groupBy(
        "sequence_id", "capacity"
    )
    utilization_df = sequences.agg(F.sum("length").alias("used")).agg(
        F.sum("used") / F.sum("capacity")
    )
    assert utilization_df.first()[0] > 0.99
