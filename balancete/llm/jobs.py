"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from balancete.llm.documents import in_fold
from balancete.llm.licenses import scan_licenses
from balancete.llm.line_dedup import dedup_lines
from balancete.llm.mixing import Mixture, plan_mixture, cyclic_weights
from balancete.llm.packing import plan_packing
from balancete.llm.perplexity import score_documents
from balancete.llm.pitman_yor import train_pitman_yor
from balancete.llm.quality_classifier import (
    document_statistics,
    score_quality,
    train_quality_model,
)
from balancete.llm.quality_rules import apply_quality_rules
from balancete.llm.simhash import simhash_groups
from balancete.session import materialize
from balancete.sources.tables import read_table

MIXTURE = Mixture(cyclic_weights((5, 2, 1)), budget=1.0, max_epochs=3)
GOOD_QUALITY_SCORE = 0.3


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level quality rules to each document and flag whether enough text remains."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by SimHash fingerprints within Hamming distance 3."""
    return simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times each document is sampled in the weighted source mixture."""
    return plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE)


def sequence_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document into a training sequence of one of the allowed lengths."""
    return plan_packing(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all but the `held_out` fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1)
    scores = score_documents(docs, train_pitman_yor(docs.filter(~held_out)))
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scores.select("doc_id", held_out.alias("held_out"), *metric_columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without labels from the `held_out` fold."""
    statistics = materialize(
        document_statistics(read_table(spark, data_dir, "documents"))
    )
    held_out = in_fold(0)
    model = train_quality_model(
        statistics, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int")
    return score_quality(statistics, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
