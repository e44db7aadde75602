import math
from collections import Counter
from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from balancete.llm import jobs
from balancete.llm.hashing import distinct_keys
from balancete.llm.packed import unpack
from balancete.llm.perplexity import score_documents
from balancete.llm.pitman_yor import (
    BIGRAM_MASS_DTYPE,
    SamplerConfig,
    train_pitman_yor,
    word_record_dtype,
)
from balancete.llm.seating import (
    MAX_PRECOMPUTED_CUSTOMERS,
    sample_table_counts,
    log_stirling,
)
from balancete.llm.token_blocks import TokenBlock, bigram_keys
from balancete.session import session_settings
from balancete.statements import load_statement
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_lowercase_words
from tests.support.compare import assert_matches_sql

SAMPLER = SamplerConfig(
    burn_in=1, samples=2, concentration=2.0, text_bytes_per_shard=1500
)


def sample_tables_reference(customers, weight, discount, sweeps):
    """Yield the table count after each sweep of a Gibbs sampler reseating one customer at a time."""
    rng, assignments = Random(0), [0] * customers
    for sweep in range(sweeps):
        for customer in range(customers):
            table_sizes = Counter(assignments[:customer] + assignments[customer + 1 :])
            weights = [size - discount for size in table_sizes.values()]
            assignments[customer] = rng.choices(
                [*table_sizes, (sweep, customer)], [*weights, weight]
            )[0]
        yield len(set(assignments))


def draw_table_counts(customers, weight, discount, size=20_000):
    rng = np.random.default_rng(0)
    return sample_table_counts(
        np.full(size, customers), np.full(size, weight), discount, rng
    )


@pytest.mark.parametrize(
    ("customers", "weight", "discount"), [(2, 0.1, 0.75), (7, 1.5, 0.3)]
)
def test_blocked_sampler_matches_reference_gibbs_sampler(customers, weight, discount):
    reference_samples = list(
        sample_tables_reference(customers, weight, discount, 20_000)
    )
    blocked_samples = draw_table_counts(customers, weight, discount)
    frequencies = [
        np.bincount(samples, minlength=8) / 20_000
        for samples in (reference_samples, blocked_samples)
    ]
    assert np.abs(frequencies[0] - frequencies[1]).max() < 0.02


@pytest.mark.parametrize("weight", [1e-9, 0.3, 5.0, 100.0, 1e4])
@pytest.mark.parametrize("customers", [129, MAX_PRECOMPUTED_CUSTOMERS + 1, 1500])
def test_table_counts_match_stirling_distribution_for_many_customers(customers, weight):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.75)[customers] + table_counts * np.log(
        weight
    )
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    expected_mean = probabilities @ table_counts
    samples = draw_table_counts(customers, weight, 0.75)
    assert samples.mean() == pytest.approx(expected_mean, rel=0.02)
    expected_std = math.sqrt(probabilities @ (table_counts - expected_mean) ** 2)
    assert samples.std() == pytest.approx(expected_std, rel=0.06, abs=0.4)


@pytest.fixture(scope="module")
def training_rows():
    rng = Random(3)
    words = ["the"] * 8 + ["The", "cat", "sat", "on", "mat", "Été", "été"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(60)]
    return [*enumerate(texts, 100), *(row[:2] for row in EDGE_CASE_ROWS[:8])]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_pitman_yor(documents(spark, training_rows), SAMPLER)


def build_reference_predictor(model):
    """Return a function that computes a word's mean predictive probability from the model tables."""
    word_records = {
        row["key"]: row for row in unpack(model.words.toArrow(), word_record_dtype(2))
    }
    masses = dict(unpack(model.bigrams.toArrow(), BIGRAM_MASS_DTYPE).tolist())
    oov_record = {
        "count": 0,
        "new_table": [2.0, 2.0],
        "parent": model.unknown_probabilities,
    }

    def get_word_key(word):
        block = TokenBlock.of(pa.array([word]))
        return block.words[block.tokens[:1]]

    def predict(context, word):
        context_record, word_record = (
            word_records.get(get_word_key(token)[0], oov_record)
            for token in (context, word)
        )
        backoff = np.mean(
            np.multiply(context_record["new_table"], word_record["parent"], dtype=float)
        )
        mass = masses.get(bigram_keys(get_word_key(context), get_word_key(word))[0], 0)
        return (mass + backoff) / (2.0 + context_record["count"])

    return predict


@pytest.mark.parametrize("context", ["", "the", "one", "never-seen"])
def test_probabilities_sum_to_one_for_each_context(model, training_rows, context):
    vocabulary = {
        word for _, text in training_rows for word in split_lowercase_words(text)
    } | {""}
    assert model.shards > 1 and model.vocabulary == len(vocabulary)
    predict = build_reference_predictor(model)
    total = sum(predict(context, word) for word in [*vocabulary, "never-seen"])
    assert total == pytest.approx(1, abs=1e-5)


def test_document_scores_sum_token_log_probabilities(spark, model, training_rows):
    counts = Counter(
        word for _, text in training_rows for word in [*split_lowercase_words(text), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [None, "", "THE cat sat", "a new cat ÉTÉ", "the " * 500]
    texts += [row[1] for row in EDGE_CASE_ROWS[2:7]]
    predict = build_reference_predictor(model)
    for row in score_documents(documents(spark, texts), model, waves=2).collect():
        tokens = [*split_lowercase_words(texts[row.doc_id]), ""]
        num_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            num_known,
            counts.total(),
        )
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        score = sum(
            math.log10(predict(*bigram)) for bigram in zip(["", *tokens], tokens)
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


def test_partitioning_does_not_change_the_model(
    spark, model, training_rows, as_if_large
):
    retrained = train_pitman_yor(
        documents(spark, training_rows[::-1]).repartition(5), SAMPLER
    )
    expected, actual = (
        np.sort(unpack(lm.bigrams.toArrow(), BIGRAM_MASS_DTYPE))
        for lm in (model, retrained)
    )
    assert (expected == actual).all()


def count_tasks_per_stage(spark, job_group, action):
    """Run the action and return the number of completed tasks for each executed stage."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo,
        {stage_id for job in job_infos for stage_id in job.stageIds},
    )
    return [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def test_extra_sweep_adds_bounded_stages_and_tasks(spark, training_rows):
    docs = documents(spark, training_rows)
    num_shards = 8 * spark.sparkContext.defaultParallelism
    total_bytes = sum(len((text or "").encode()) for _, text in training_rows)
    config = SamplerConfig(
        burn_in=0, samples=1, text_bytes_per_shard=total_bytes // num_shards + 1
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_shards)}):
        baseline_tasks = count_tasks_per_stage(
            spark, "short", lambda: train_pitman_yor(docs, config)
        )
        extra_sweep_tasks = count_tasks_per_stage(
            spark, "long", lambda: train_pitman_yor(docs, replace(config, burn_in=1))
        )
    assert 0 < sum(extra_sweep_tasks) - sum(baseline_tasks) < 2 * num_shards
    assert len(extra_sweep_tasks) - len(baseline_tasks) <= 7


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
@pytest.mark.parametrize("bits", [2, 16, 63])
def test_distinct_keys_distinguishes_low_order_bits(size, bits):
    rng = np.random.default_rng(0)
    keys = rng.choice(rng.integers(-(2**bits), 2**bits, 700), size)
    for actual, expected in zip(
        distinct_keys(keys), np.unique(keys, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("texts", [["no bigram comes twice"], ["each comes twice"] * 2])
def test_handles_shards_without_singleton_or_repeated_bigrams(spark, texts):
    model = train_pitman_yor(
        documents(spark, texts), replace(SAMPLER, text_bytes_per_shard=4)
    )
    vocabulary = [*texts[0].split(), ""]
    predict = build_reference_predictor(model)
    assert (model.vocabulary, model.tokens) == (
        len(vocabulary),
        len(vocabulary) * len(texts),
    )
    total = sum(predict("comes", word) for word in [*vocabulary, "never-seen"])
    assert total == pytest.approx(1, abs=1e-5)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir, corpus_db):
    ids = [
        doc_id for (doc_id,) in corpus_db.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [doc_id for doc_id in ids if crc32(str(doc_id).encode()) % 5 == 1]
    corpus_db.register("held_out_ids", pa.table({"doc_id": held_out}))
    scores = jobs.language_model_scores(spark, sample_dir)
    assert_matches_sql(
        scores.drop("score", "perplexity"), corpus_db, load_statement("unigram_scores")
    )
    gain_per_token = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert scores.filter("held_out").agg(gain_per_token).first()[0] > 0.1
