from random import Random

import pytest

from balancete.llm.line_dedup import (
    MinRunLength,
    dedup_lines,
    drop_repeated_lines,
    winnow,
)
from tests.llm.corpora import documents, generate_prose
from tests.support.compare import assert_same_rows, collect_rows


def get_deduplicated_texts(spark, rows, min_run=MinRunLength()):
    return [
        row.text
        for row in dedup_lines(documents(spark, rows), min_run).sort("doc_id").collect()
    ]


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    passage = generate_prose(1, words=50)
    short_passage = generate_prose(2, words=49)
    texts = [
        f"a\nb\nc\nd\ne\n{passage}\nf\n{short_passage}",
        "x\nb\n\n  c \r\nd\n\ny",
        "a\nb\nz\nd\ne",
        f"own\ne\n{passage}\nf\nend",
        f"{short_passage}\nmine",
        "p\nq\nr\nbetween\np\nq\nr",
        "s\n" * 9 + "t",
    ]
    expected = [texts[0], "x\n\ny", texts[2], "own\nend", texts[4]]
    expected += ["p\nq\nr\nbetween", "s\ns\ns\nt"]
    assert get_deduplicated_texts(spark, texts) == expected


def test_detects_duplicate_run_made_of_common_lines(spark):
    earlier_texts = ["a\n1\n2", "b\n3\n4", "c\n5\n6"]
    assert get_deduplicated_texts(spark, [*earlier_texts, "a\nb\nc", "a\nb\nc\nd"]) == [
        *earlier_texts,
        "a\nb\nc",
        "d",
    ]


@pytest.mark.parametrize("size", [1, 3, 4])
def test_removed_lines_match_brute_force(spark, as_if_large, size):
    rng = Random(size)
    docs = [rng.sample("abcdefg", rng.randrange(8)) for _ in range(150)]
    seen, expected = set(), []
    for lines in docs:
        windows = [
            tuple(lines[start : start + size]) for start in range(len(lines) - size + 1)
        ]
        removed = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(size)
        }
        expected.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
        seen.update(windows)
    assert (
        get_deduplicated_texts(
            spark, ["\n".join(lines) for lines in docs], MinRunLength(size)
        )
        == expected
    )


def test_winnowing_covers_every_window_at_expected_density():
    selected = winnow(
        generate_prose(3, words=3, lines=2000).encode(), MinRunLength(lines=9)
    )
    assert sum(len(line["windows"]) for line in selected) == 2000 - 8
    assert len(selected) == pytest.approx(2 * 2000 / (9 + 1), rel=0.15)


def test_filter_drops_only_documents_emptied_by_deduplication(spark):
    run = "a\nb\nc"
    rows = [
        (1, run),
        (1, run),
        (2, run + "\n"),
        (None, run + "\nd"),
        (3, None),
        (4, ""),
    ]
    actual = collect_rows(drop_repeated_lines(documents(spark, rows)), "doc_id", "text")
    assert_same_rows(actual, [(1, run), (1, run), (None, "d"), (3, None), (4, "")])


def test_long_duplicate_is_reported_as_single_run(spark):
    text = generate_prose(4, words=5, lines=5000)
    actual = (
        dedup_lines(documents(spark, [text, f"head\n{text}\ntail"]))
        .filter("doc_id = 1")
        .first()
    )
    assert actual == (1, "head\ntail", 5000, [(1, 5001)])
