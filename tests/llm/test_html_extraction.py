from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from balancete.llm.block_features import extract_block_features
from balancete.llm.crf import ChainBatch, Crf
from balancete.llm.html_blocks import extract_leaf_blocks
from balancete.llm.html_extraction import extract_main_text, train_extractor
from tests.llm.corpora import generate_prose
from tests.support.compare import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string, text string, n_chars string"
HTML_FRAGMENTS = "<p> </p> <h1> <div </div> <a href> <svg> <! <![ &# > x é".split()
LABELLED_SCHEMA = "html string, main_text string"


def generate_page(seed, num_paragraphs=3):
    """Return (html, main_text) for a page whose ad and comment text resemble its article."""
    title = generate_prose(-seed, 4)
    lines = generate_prose(seed, 5 + seed % 30, num_paragraphs).split("\n")
    html = (
        f'<nav><a href="/">{generate_prose(seed + 1, 2)}</a></nav><div class="ad">{lines[-1]}</div>'
        f"<article><h1>{title}</h1><p>{'<p>'.join(lines)}</article>"
        f'<div id="userComments"><p>{generate_prose(seed + 2, 50)}</div><footer>&copy; Nobody</footer>'
    )
    return html, "\n".join([title, *lines])


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n <b>b</b>c &amp;amp; &#233;<p><i>d<br>e", ["a bc &amp; é", "d", "e"]),
        (
            '<head><title>t</title><script>x = "</p>"</script><body>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<div>a<style>p{}</style>b<div hidden><p>c</div>d</div>e", ["abd", "e"]),
        ("<ul><li>a<li>b</ul></div></p><table><tr><td>c<td>d<tr><td>e", list("abcde")),
        ("<![if x]>1 < 2 & 3", ["1 < 2 & 3"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            '<p>a<span style="display: none">b<span>c</span>d</span>e<a hidden>f</a>g',
            ["aeg"],
        ),
        ("<p>a<img hidden>b<span hidden>c<p>d", ["ab", "d"]),
        ("<p>a <acronym>b</acronym> <picture><source><img></picture>c", ["a b c"]),
    ],
    ids=[
        "inline",
        "head",
        "hidden",
        "implied",
        "stray",
        "deep",
        "spans",
        "unclosed",
        "picture",
    ],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)[0]] == texts


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extracts_features_for_each_block_of_arbitrary_markup(fragments):
    blocks, elements = extract_leaf_blocks(" ".join(fragments))
    assert len(extract_block_features(blocks, elements)) == len(blocks)


def test_viterbi_and_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    crf = Crf({"a": 0, "b": 1, "c": 2}, rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    chains = [
        [(list(rng.choice(list("abcd"), 2)), rng.integers(2)) for _ in range(size)]
        for size in (6, 0, 1, 9, 3)
    ]

    def score_path(chain, labels):
        unary_scores = [
            sum(crf.weights[crf.index[name]] for name in features if name != "d")
            for features, _ in chain
        ]
        transitions = zip(chain[1:], labels, labels[1:])
        return np.dot(unary_scores, labels) + sum(
            crf.transitions[edge, a, b] for (_, edge), a, b in transitions
        )

    expected_labels, expected_marginals = [], []
    for chain in filter(None, chains):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        path_weights = np.exp([score_path(chain, labels) for labels in paths])
        expected_labels.extend(paths[path_weights.argmax()])
        expected_marginals.extend(path_weights @ paths / path_weights.sum())
    batch = ChainBatch.of(chains, crf.index)
    assert crf.decode(batch).tolist() == expected_labels
    assert crf.marginals(batch)[0] == pytest.approx(expected_marginals)


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    labelled = [generate_page(seed, 1 + seed % 5) for seed in range(1, 40)]
    labelled += [(None, ""), ("<p>a", None)]
    model = train_extractor(spark.createDataFrame(labelled, LABELLED_SCHEMA))
    pages = [
        generate_page(100),
        generate_page(100),
        generate_page(101, 3000),
        (None, ""),
        ("", ""),
    ]
    df = spark.createDataFrame(
        [(None, None, html, "x", "y") for html, _ in pages], PAGE_SCHEMA
    )
    expected = [(None, None, text, len(text)) for _, text in pages]
    assert_same_rows(extract_main_text(df, model), expected)
    assert extract_main_text(df.filter("false"), model).collect() == []


def test_model_trained_on_empty_data_extracts_no_text(spark):
    model = train_extractor(spark.createDataFrame([], LABELLED_SCHEMA))
    df = spark.createDataFrame([(1, "u", generate_page(1)[0], None, None)], PAGE_SCHEMA)
    assert collect_rows(extract_main_text(df, model)) == [(1, "u", "", 0)]
