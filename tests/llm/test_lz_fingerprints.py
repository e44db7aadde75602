import pytest

from balancete.llm.lz_fingerprints import lz_fingerprint, lz_phrases, lz_similarity
from tests.llm.corpora import generate_prose


def compute_similarities(spark, pairs, size):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = lz_similarity(
        lz_fingerprint("one", size), lz_fingerprint("other", size), size
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


def jaccard(left, right):
    left, right = lz_phrases(left), lz_phrases(right)
    return len(left & right) / len(left | right)


def test_each_phrase_extends_an_earlier_phrase():
    assert lz_phrases("aababcaba😀a") == {"a", "ab", "abc", "aba", "😀"}


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [
        (generate_prose(seed, 20), generate_prose(seed + 1, 20)) for seed in range(5)
    ]
    assert compute_similarities(spark, pairs, 256) == pytest.approx(
        [jaccard(*pair) for pair in pairs]
    )
    edge_cases = [(None, ""), ("", "a"), ("same", "same"), ("a", "b")]
    assert compute_similarities(spark, edge_cases, 256) == [1, 0, 1, 0]


def test_similarity_estimate_uses_full_length_of_long_texts(spark):
    text = generate_prose(1, 20_000)
    unrelated_text = generate_prose(2, 20_000).upper()
    pairs = [
        (text, text[:offset] + unrelated_text[offset:])
        for offset in (0, 30_000, 60_000, 100_000)
    ]
    estimates = compute_similarities(spark, pairs, 1024)
    assert estimates == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.05)
    assert estimates == sorted(estimates) and estimates[-1] < 0.9
