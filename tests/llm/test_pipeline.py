import corpus_pipeline
import pytest
from pyspark.sql.functions import length

from balancete.llm import jobs
from balancete.session import materialize
from tests.llm.corpora import documents, generate_prose, split_words
from tests.support.compare import assert_same_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage = generate_prose(1)
    long_line = generate_prose(2, words=1500)
    scenario_rows = [
        (0, f"{generate_prose(3)}\n{passage}", "a"),
        (1, f"Home | News | Sport\n{passage}\n{generate_prose(4)}", "a"),
        (2, "spam " * 100, "a"),
        (3, passage, "b"),
        (4, long_line, "b"),
        (5, "Well, " + long_line, "b"),
    ]
    rows = [
        *scenario_rows,
        *(
            (doc_id, generate_prose(doc_id), "ab"[doc_id > 20])
            for doc_id in range(10, 60)
        ),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    cleaned, line_deduped, doc_deduped, mixed, sequences = results

    all_ids = {row[0] for row in rows}
    dropped_ids = [
        all_ids - {row.doc_id for row in output}
        for output in (cleaned, line_deduped, doc_deduped)
    ]
    assert dropped_ids == [{2}, {2, 3}, {2, 3, 5}]
    assert (1, generate_prose(4), "a", len(generate_prose(4))) in doc_deduped
    assert set(mixed) < set(doc_deduped)
    assert {mixed.count(row) for row in doc_deduped if row.source == "a"} == {3}
    chunks = [chunk for row in sequences for chunk in zip(row.doc_ids, row.texts)]
    assert_same_rows(chunks, [row[:2] for row in mixed])
    assert sum(row.n_tokens for row in sequences) == sum(
        len(split_words(row.text)) for row in mixed
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        sequences
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:3]])
def test_deduplication_recovers_from_lost_shuffle_output(spark, despite_losses, stage):
    docs = documents(spark, [generate_prose(i % 40) for i in range(100)])
    deduped = despite_losses(lambda: stage(spark, docs, "").collect())
    assert sorted(row.doc_id for row in deduped) == list(range(40))


@pytest.mark.parametrize(
    "job", [jobs.rule_verdicts, jobs.license_matches, jobs.source_mixture]
)
def test_native_job_plans_have_no_python_udfs_or_cartesian_products(
    spark, tiny_dir, capsys, job
):
    job(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
