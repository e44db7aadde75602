import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from balancete.llm import jobs
from balancete.llm.boosted_trees import BoostingParams, fit_forest
from balancete.llm.documents import in_fold
from balancete.llm.quality_classifier import (
    STATISTICS,
    document_statistics,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import documents
from tests.support.compare import assert_same_rows, collect_rows


def predict_reference(forest, row):
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    rows[:, 3] = 1
    labels = (rows[:, 0] > 0.3) != (rows[:, 1] > -0.2)
    forest = fit_forest(
        rows[:2000], labels[:2000].astype(float), BoostingParams(trees=30)
    )
    scores = forest.predict(rows[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.97
    assert scores[:50] == pytest.approx(
        [predict_reference(forest, row) for row in rows[2000:2050]]
    )


def test_document_statistics_match_known_values(spark):
    docs = documents(spark, ["Go go go!!\nGo go go!!", None])
    stats_by_doc = dict(document_statistics(docs).collect())
    actual = dict(zip(STATISTICS, stats_by_doc[0]))
    expected = {
        "words": 6,
        "distinct_words": 0.5,
        "distinct_lines": 0.5,
        "exclamations": 4 / 21,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert stats_by_doc[1] == [0] * len(STATISTICS)


def test_scores_default_to_one_half_without_valid_labels(spark):
    stats_df = document_statistics(documents(spark, ["a", None]))
    invalid_labels = [(0, None), (1, 7), (9, 1), (None, 1)]
    labels_df = spark.createDataFrame(invalid_labels, "doc_id long, quality int")
    scores_df = score_quality(stats_df, train_quality_model(stats_df, labels_df))
    assert_same_rows(scores_df, [(0, 0.5), (1, 0.5)])


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = jobs.quality_scores(spark, sample_dir)
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    assert (
        scores_df.filter("held_out").join(labels_df, "doc_id").agg(accuracy).first()[0]
        > 0.95
    )

    flipped = when(in_fold(0), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), collect_rows(scores_df))
