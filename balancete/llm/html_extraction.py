"""Main-text extraction using a conditional random field to label each page's leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, length, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from balancete.llm.block_features import NUM_EDGE_TYPES, extract_block_features
from balancete.llm.crf import ChainBatch, Crf, fit_crf
from balancete.llm.documents import sample_by_lowest_hash, text_or_empty
from balancete.llm.html_blocks import extract_leaf_blocks
from balancete.sizes import repartition_if_small

MAX_TRAINING_PAGES = 2_000

_PAGE_BATCH_SIZE = 256
_LABELLED_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {"features": pa.list_(pa.string()), "edge": pa.int32(), "label": pa.int32()}
    )
)


def _label_blocks(html: str, main_text: str) -> list[tuple]:
    """Label blocks by sequence alignment, since a menu may repeat a line of `main_text`."""
    blocks, elements = extract_leaf_blocks(html)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [0] * len(blocks)
    alignment = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    )
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = [1] * size
    return [
        (*position, label)
        for position, label in zip(extract_block_features(blocks, elements), labels)
    ]


def train_extractor(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Crf:
    """Train a CRF on pages with `html` and `main_text` (one block per line) columns.

    At most `max_pages` pages are sampled by hash and parsed, and their features are collected to
    the driver. Unlabelled pages (null `main_text`) and duplicates are dropped. With no training
    pages, the model extracts no text.
    """

    @arrow_udf(from_arrow_type(_LABELLED_BLOCKS_TYPE))
    def label_blocks_udf(htmls: pa.Array, texts: pa.Array) -> pa.Array:
        results = [
            _label_blocks(html.as_py(), text.as_py())
            for html, text in zip(htmls, texts)
        ]
        return pa.array(results, _LABELLED_BLOCKS_TYPE)

    labelled = pages.where(isnotnull("main_text"))
    labelled = labelled.select(
        text_or_empty("html").alias("html"), "main_text"
    ).distinct()
    sample = (
        sample_by_lowest_hash(
            labelled.withColumn("draw", xxhash64("html", "main_text")), max_pages
        )
        .repartition(pages.sparkSession.sparkContext.defaultParallelism)
        .select("draw", label_blocks_udf("html", "main_text").alias("blocks"))
    )
    chains, labels = [], []
    for page in sample.toArrow().sort_by("draw")["blocks"]:
        blocks = page.as_py()
        chains.append(
            [(list(map(intern, block["features"])), block["edge"]) for block in blocks]
        )
        labels += [block["label"] for block in blocks]
    return fit_crf(chains, np.array(labels, np.intp), NUM_EDGE_TYPES)


def _predict_main_texts(pages: Sequence[str], model: Crf) -> Iterator[str]:
    parsed = [extract_leaf_blocks(html) for html in pages]
    batch = ChainBatch.of(
        [extract_block_features(*page) for page in parsed], model.index
    )
    labels = iter(model.decode(batch).tolist())
    for blocks, _ in parsed:
        yield "\n".join([block.text for block in blocks if next(labels)])


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and length in code points (`n_chars`).

    The text contains the blocks predicted to be main content, in document order, one per line. It
    is empty if `html` is null or empty or the page has no article. Pages are parsed in full,
    regardless of size or malformed markup. Null ids and URLs pass through, and duplicate rows get
    identical results. Other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        chunks = (
            batch[i : i + _PAGE_BATCH_SIZE]
            for i in range(0, len(batch), _PAGE_BATCH_SIZE)
        )
        texts = [
            text
            for chunk in chunks
            for text in _predict_main_texts(chunk.to_pylist(), model)
        ]
        return pa.array(texts, pa.string())

    return (
        repartition_if_small(pages.select("page_id", "url", "html"))
        .select("page_id", "url", main_text_udf(text_or_empty("html")).alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )
