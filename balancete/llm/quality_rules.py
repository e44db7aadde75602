"""Rule-based cleaning: drop non-prose lines, then drop documents that lose too much text.

All rules are row-level built-in expressions, so they run as a scan without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from balancete.functions.columns import let
from balancete.llm.documents import (
    doc_id,
    has_word,
    text_or_empty,
    unnest_rows_with_text,
    words,
)
from balancete.sizes import repartition_if_small

REPEAT_WINDOW = 5
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# A line containing only one of these labels is treated as a site navigation link.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)

_SYMBOL = "[#*$%&|<>]"
# Each pattern starts with a plain character class so the regex engine can skip non-matches quickly.
_NOISE_MARK = "[#*$%&|<>{}~^!?](?<![^!?][!?])"
_SENTENCE_END = r"""[.!?:…。！？؟।](?:["'”’»)\]]*(?:\s|$)|(?<![.!?:…]))"""
_MENU_SEPARATOR = "[|·•>/»›](?:(?<=[|·•])|(?<= .) )"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level filters."""

    max_noise_share: float = 0.06
    max_menu_item_chars: int = 30
    max_notice_chars: int = 250
    menu_labels: Sequence[str] = MENU_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20


def _build_alternation_regex(phrases: Sequence[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line violates, or null. Lines with no words always pass.

    - `navigation`: a menu label, or three or more short delimited items.
    - `boilerplate`: a short line containing a boilerplate phrase.
    - `punctuation`: no sentence terminator, or too many symbols and repeated punctuation marks.
    """
    n_chars = F.length(line)
    is_short = n_chars <= rules.max_notice_chars
    is_label = is_short & line.rlike(
        rf"(?U)^\W*{_build_alternation_regex(rules.menu_labels)}\W*$"
    )
    n_menu_items = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    is_menu = n_menu_items >= greatest(lit(3), n_chars / rules.max_menu_item_chars)
    n_noise_chars = regexp_count(line, lit(_NOISE_MARK))
    is_noisy = n_noise_chars > greatest(lit(2), n_chars * rules.max_noise_share)
    return (
        when(~has_word(line), lit(None))
        .when(is_label | is_menu, "navigation")
        .when(
            is_short & line.rlike(_build_alternation_regex(rules.boilerplate_phrases)),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _repeated_window_coverage(window_hashes: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            previous = get(sorted_windows, index - 1)
            following = get(sorted_windows, index + 1)
            return (window["hash"] == previous["hash"]) | (
                window["hash"] == following["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    windows = transform(
        window_hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    return let(let(sort_array(windows), find_repeated_starts), count_covered_words)


def _count_repeated_words(tokens: Column) -> Column:
    n_windows = greatest(size(tokens) - (REPEAT_WINDOW - 1), lit(0))
    window_hashes = transform(
        array_repeat(lit(0), n_windows),
        lambda _, start: xxhash64(
            *[get(tokens, start + i) for i in range(REPEAT_WINDOW)]
        ),
    )
    return let(
        window_hashes,
        lambda hashes: when(size(array_distinct(hashes)) == n_windows, 0).otherwise(
            _repeated_window_coverage(hashes)
        ),
    )


def _compute_text_metrics(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), has_word)
    n_dup_lines = let(lines, lambda values: size(values) - size(array_distinct(values)))

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": F.length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(words(text), build_metrics)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def summarize(lines: Column) -> Column:
        def count_violations(rule: str) -> Column:
            violations = F.filter(lines, lambda line: line["fault"] == rule)
            return size(violations).cast("long").alias(f"n_{rule}_lines")

        valid_lines = F.filter(lines, lambda line: line["fault"].isNull())["text"]
        return struct(
            *map(count_violations, LINE_RULES),
            concat_ws("\n", valid_lines).alias("clean_text"),
        )

    checked_lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), first_line_violation(line, rules).alias("fault")
        ),
    )
    return let(checked_lines, summarize)


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Evaluate the rules, expanding structs with `inline` so later filters don't recompute them."""
    text = col("text")
    lost_share = coalesce(
        1 - try_divide(F.length("clean_text"), F.length(text)), lit(0.0)
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return (
        repartition_if_small(
            docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
        )
        .select("*", inline(array(_compute_text_metrics(text))))
        .select("*", inline(array(_clean_lines(text, rules))))
        .withColumns({"base_failed": base_failed, "lost_share": lost_share})
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's rule results and its text without lines flagged by `first_line_violation`.

    Metrics describe the original text: `word_chars` counts code points in words, `n_symbols`
    counts characters in `#*$%&|<>`, `n_dup_lines` counts lines that contain a word and duplicate
    an earlier line, and `n_repeat_words` counts words covered by repeated five-word windows.
    `base_failed` flags text that is too short or too repetitive. Other rows are `kept` unless
    cleaning removes more than `max_lost_share` of their characters. Values at a threshold pass.

    Null or empty text has zero counts and fails as too short. Duplicate rows get identical
    results, and long text is never truncated. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaning_cols = [
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
        "clean_text",
    ]
    results = _evaluate_rules(docs.select(doc_id(), "text"), rules)
    return results.select(
        "row.doc_id", *metric_cols, "base_failed", "kept", *cleaning_cols
    )


def filter_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with `text` replaced by the cleaned text."""
    return unnest_rows_with_text(
        _evaluate_rules(docs, rules).filter("kept"), "clean_text"
    )
