"""License detection using the Dice coefficient over word bigrams, with built-in functions only.

If two sets have a Dice coefficient of at least `t`, their intersection covers at least
`t / (2 - t)` of each. This bound allows two lossless pruning steps: a template is a candidate only
if the document contains enough of its bigrams, and a candidate is compared only with passages of
compatible size. Templates are literals in the query plan, so matching needs no join or shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from balancete.functions.columns import let
from balancete.llm.documents import doc_id, text_or_empty
from balancete.llm.license_templates import ALL_RIGHTS_RESERVED, LICENSE_TEMPLATES
from balancete.sizes import repartition_if_small

# Patterns that split text into paragraphs (including inside comments), lines, sentences within a
# line, and sentences that span multiple lines.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")

# Prevents floating-point error from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9


def word_bigrams(text: Column) -> Column:
    """Return lowercase word bigrams, ignoring punctuation and treating 'licence' as 'license'."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))

    def to_bigrams(tokens: Column) -> Column:
        starts = array_repeat(lit(0), F.size(tokens) - 1)
        return transform(
            starts, lambda _, i: concat(tokens[i], lit(" "), tokens[i + 1])
        )

    return let(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0), to_bigrams)


def _normalize_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Compute each template's bigram set with the same expression used for documents."""
    records = [
        {"license": name, "text": text}
        for name in templates
        for text in templates[name]
    ]
    rows = from_json(
        lit(json.dumps(records)), "array<struct<license: string, text: string>>"
    )
    df = spark.range(0, 1, 1, 1).select(inline(rows))
    df = df.select(
        "license", array_distinct(word_bigrams(col("text"))).alias("bigrams")
    )
    return [row.asDict() for row in df.collect() if row.bigrams]


def _template_literal(license: str, bigrams: Sequence[str]) -> Column:
    """Build a template struct literal. Splitting a single string avoids one JVM call per bigram."""
    bigram_array = split(lit(",".join(bigrams)), ",")
    return struct(lit(license).alias("license"), bigram_array.alias("bigrams"))


def _rank_matches(matches: Column) -> Column:
    def to_sort_key(match: Column) -> Column:
        return struct(
            (-match["dice"]).alias("distance"), match["license"].alias("license")
        )

    def from_sort_key(key: Column) -> Column:
        return struct(key["license"].alias("license"), (-key["distance"]).alias("dice"))

    return transform(sort_array(transform(matches, to_sort_key)), from_sort_key)


def _match_licenses(
    text: Column, candidates: Column, threshold: float, min_overlap: float
) -> Column:
    """Find the best candidate for each passage, then keep the best match for each license."""

    def find_best_match(bigrams: Column) -> Column:
        size = F.size(bigrams)

        def has_compatible_size(template: Column) -> Column:
            return F.size(template["bigrams"]).between(
                size * min_overlap, size / min_overlap
            )

        def score_template(template: Column) -> Column:
            num_shared = F.size(array_intersect(bigrams, template["bigrams"]))
            dice = 2 * num_shared / (size + F.size(template["bigrams"]))
            return struct(template["license"].alias("license"), dice.alias("dice"))

        scored = transform(F.filter(candidates, has_compatible_size), score_template)
        return get(
            _rank_matches(F.filter(scored, lambda match: match["dice"] >= threshold)), 0
        )

    def deduplicate_by_license(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda match, i: array_position(ranked["license"], match["license"])
            == i + 1,
        )

    passages = concat(
        array(text), *[split(text, pattern) for pattern in _PASSAGE_DELIMITERS]
    )
    passage_matches = transform(
        array_distinct(passages),
        lambda passage: let(array_distinct(word_bigrams(passage)), find_best_match),
    )
    distinct_matches = array_distinct(
        F.filter(passage_matches, lambda match: match.isNotNull())
    )
    return let(_rank_matches(distinct_matches), deduplicate_by_license)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Return each row's closest `license`, its `dice` coefficient, and all `matches`, best first.

    The full text and each of its paragraphs, lines and sentences are compared with the templates,
    so notices are detected regardless of position or text length. A passage matches only its
    closest license, provided the score reaches `threshold`; ties resolve to the name that sorts
    first. "All rights reserved" is reported as `license` only if no other license matches.

    If nothing matches (e.g. for null or empty text), `license` and `dice` are null and `matches`
    is empty. Duplicate rows get identical results, other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_overlap = threshold / (2 - threshold) - _EPSILON
    bigram_sets = _normalize_templates(docs.sparkSession, templates)
    if not bigram_sets:
        raise ValueError("at least one template must have two words")
    vocab = sorted(
        {bigram for template in bigram_sets for bigram in template["bigrams"]}
    )
    template_array = array(*[_template_literal(**template) for template in bigram_sets])

    def find_candidates(doc_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            min_shared = F.size(template["bigrams"]) * min_overlap
            num_shared = F.size(array_intersect(template["bigrams"], doc_bigrams))
            return (F.size(doc_bigrams) >= min_shared) & (num_shared >= min_shared)

        return F.filter(template_array, is_candidate)

    def find_matches(candidates: Column) -> Column:
        license_matches = _match_licenses(text, candidates, threshold, min_overlap)
        return when(F.size(candidates) > 0, license_matches).otherwise(array())

    text = text_or_empty()
    doc_bigrams = array_distinct(
        F.filter(word_bigrams(text), lambda bigram: bigram.isin(vocab))
    )
    matches = explode(
        array(let(let(doc_bigrams, find_candidates), find_matches))
    ).alias("matches")
    grants = F.filter("matches", lambda match: match["license"] != ALL_RIGHTS_RESERVED)
    best = coalesce(get(grants, 0), get("matches", 0))
    return (
        repartition_if_small(docs.select(doc_id(), "text"))
        .select("doc_id", matches)
        .select(
            "doc_id",
            best["license"].alias("license"),
            best["dice"].alias("dice"),
            "matches",
        )
    )
