from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from balancete.llm import jobs
from balancete.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    filter_clean_documents,
    first_line_violation,
)
from balancete.statements import load_statement
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows

LINES = {
    "A plain sentence ends here.": None,
    'She said: "Really?"': None,
    "It ended. And then it trailed off": None,
    "The items are:": None,
    "这是一个句子。": None,
    "Prices rose by 5% and cost $3 more, said Q&A staff at the office in the old town.": None,
    "  \t": None,
    "no sentence ends in version 1.2": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
    "win$$$ big### today.": "punctuation",
    "Home | News | Sport.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    "« Previous page": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Someone. All Rights Reserved.": "boilerplate",
    generate_prose(1) + " They wrote a privacy policy.": None,
}


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        dup_lines,
        len(repeated),
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a\n", "é# ", "\n", "\r\n"]
    synthetic_rows = [
        (i, "".join(rng.choices(fragments, k=i // 2))) for i in range(200)
    ]
    rows = [*synthetic_rows, *EDGE_CASE_ROWS]
    result_df = apply_quality_rules(documents(spark, rows))
    expected = [(row[0], *compute_reference_counts(row[1])) for row in rows]
    assert_same_rows(collect_rows(result_df, *result_df.columns[:7]), expected)


def test_reports_first_violation_per_line(spark):
    violations_df = documents(spark, list(LINES)).select(
        "text", first_line_violation(col("text"))
    )
    assert dict(violations_df.collect()) == LINES


def test_filters_lines_then_drops_heavily_filtered_documents(spark):
    menu = "Home | News | Sport"
    text = generate_prose(2, words=20)
    menus = "".join(f"\n{menu} {n}" for n in range(9))
    texts = [text, f"{menu}\n{text}\n\nLog in", text + menus]
    clean_df = filter_clean_documents(
        documents(spark, texts), QualityRules(max_repeat_percent=100)
    )
    assert_same_rows(clean_df, [(0, text, None), (1, text + "\n", None)])


@pytest.mark.parametrize(("others", "kept"), [(40, True), (39, False)])
def test_allows_up_to_20_percent_repeated_words(spark, others, kept):
    text = "a b c d e a b c d e " + generate_prose(3, words=others)
    assert collect_rows(apply_quality_rules(documents(spark, [text])), "kept") == [
        (kept,)
    ]


def test_sample_results_match_reference_sql_and_labels(spark, sample_dir, corpus_db):
    result_df = jobs.rule_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]),
        corpus_db,
        load_statement("text_counts"),
    )
    labeled_df = result_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    matches_label = (col("kept") == (col("quality") == 1)).cast("int")
    assert (
        labeled_df.filter("not base_failed").agg(avg(matches_label)).first()[0] > 0.98
    )
