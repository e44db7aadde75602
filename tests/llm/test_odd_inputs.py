"""Test every operator and stage with edge-case rows, column name collisions and empty input."""

import corpus_pipeline
import pytest
from pyspark.sql.functions import col, explode, lit

from balancete.llm.boosted_trees import BoostingParams
from balancete.llm.jobs import MIXTURE
from balancete.llm.licenses import scan_licenses
from balancete.llm.line_dedup import dedup_lines
from balancete.llm.lz_fingerprints import fingerprint_documents
from balancete.llm.mixing import plan_mixture
from balancete.llm.packing import plan_packing
from balancete.llm.perplexity import score_documents
from balancete.llm.pitman_yor import SamplerConfig, train_pitman_yor
from balancete.llm.quality_classifier import (
    document_statistics,
    score_quality,
    train_quality_model,
)
from balancete.llm.quality_rules import apply_quality_rules
from balancete.llm.simhash import simhash_groups
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows


def language_model(docs):
    return score_documents(
        docs, train_pitman_yor(docs, SamplerConfig(burn_in=0, samples=1)), waves=1
    )


def classifier(docs):
    labels_df = docs.select("doc_id", (col("doc_id") % 2).alias("quality"))
    stats_df = document_statistics(docs)
    return score_quality(
        stats_df, train_quality_model(stats_df, labels_df, BoostingParams(trees=2))
    )


REPORTS = {
    "language_model": language_model,
    "mixing": lambda docs: plan_mixture(docs, MIXTURE),
    "packing": lambda docs: plan_packing(docs).filter("start = 0"),
    "fingerprints": fingerprint_documents,
    "classifier": classifier,
    "simhash": simhash_groups,
    "licenses": scan_licenses,
    "line_dedup": dedup_lines,
    "quality_rules": apply_quality_rules,
}
FILTERS = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture
def clashing(spark):
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit(name) for name in CLASHING_NAMES}
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_input_row(spark, clashing, name):
    report_df = REPORTS[name](clashing)
    assert_same_rows(
        [(row.doc_id,) for row in report_df.collect()],
        [row[:1] for row in EDGE_CASE_ROWS],
    )
    empty_df = REPORTS[name](documents(spark, []))
    assert (empty_df.collect(), empty_df.dtypes) == ([], report_df.dtypes)


@pytest.mark.parametrize("name", FILTERS)
def test_stage_preserves_input_columns(spark, clashing, name):
    filtered_df = FILTERS[name](spark, clashing, "")
    assert filtered_df.dtypes == clashing.dtypes
    rows = filtered_df.collect()
    assert len(rows) == filtered_df.count() and {row[3:] for row in rows} == {
        tuple(CLASHING_NAMES)
    }
    assert set(rows) <= set(clashing.collect())
    assert FILTERS[name](spark, clashing.filter("false"), "").collect() == []


def test_final_stage_packs_every_row(spark, clashing):
    chunks_df = corpus_pipeline.pack(spark, clashing, "").select(
        explode("starts").alias("start")
    )
    assert chunks_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)
    assert corpus_pipeline.pack(spark, documents(spark, []), "").collect() == []
