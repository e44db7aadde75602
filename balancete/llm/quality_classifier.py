"""Score document quality with gradient-boosted trees trained on full-text statistics."""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from balancete.llm.boosted_trees import BoostingParams, Forest, fit_forest
from balancete.llm.documents import (
    doc_id,
    sample_by_lowest_hash,
    text_or_empty,
    iter_utf8_bytes,
)
from balancete.session import materialize
from balancete.sizes import repartition_if_small

MAX_EXAMPLES = 50_000

# The first features are the fractions of a text's bytes that fall in each of these classes.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": string.punctuation.encode(),
    "symbols": b"#*$%&<>{}[]~^=_\\",
    "bars": b"|",
    "exclamations": b"!?",
    "full_stops": b".",
    "commas": b",;:",
}


def _word_and_line_statistics(text: bytes) -> dict[str, float]:
    tokens = text.split()
    counts = Counter(tokens)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(tokens), 1)
    n_lines = max(len(lines), 1)
    return {
        "words": len(tokens),
        "bytes_per_word": len(text) / n_words,
        "longest_word": max(map(len, counts), default=0),
        "distinct_words": len(counts) / n_words,
        "commonest_word": max(counts.values(), default=0) / n_words,
        "stuttered_words": sum(map(eq, tokens, tokens[1:])) / n_words,
        "distinct_trigrams": len(set(zip(tokens, tokens[1:], tokens[2:])))
        / max(n_words - 2, 1),
        "lines": len(lines),
        "words_per_line": len(tokens) / n_lines,
        "distinct_lines": len(set(lines)) / n_lines,
        "short_lines": sum(len(line) < 30 for line in lines) / n_lines,
        "finished_lines": sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    }


STATISTICS = (*BYTE_CLASSES, *_word_and_line_statistics(b""))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Compute each row's `statistics` feature vector from its text alone, in `STATISTICS` order.

    Features cover the full text without truncation and are all zero for null or empty text. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    class_masks = np.array(
        [np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES.values()]
    )

    def extract_features(text: bytes) -> list[float]:
        class_counts = class_masks @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        return [
            *(class_counts / max(len(text), 1)).tolist(),
            *_word_and_line_statistics(text).values(),
        ]

    @arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        features = [
            np.array(extract_features(text), np.float32)
            for text in iter_utf8_bytes(texts)
        ]
        return pa.array(features, pa.list_(pa.float32()))

    texts = repartition_if_small(docs.select(doc_id(), "text"))
    return texts.select(
        "doc_id", compute_statistics(text_or_empty()).alias("statistics")
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().astype(float).reshape(-1, len(STATISTICS))


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_examples: int = MAX_EXAMPLES,
) -> Forest:
    """Fit boosted trees on `document_statistics` output, using the binary `quality` in `labels`.

    At most `max_examples` labelled rows are sampled by hash and collected to the driver. Labels
    that are null, neither 0 nor 1, or have no matching document are ignored. Duplicate labels
    count once, and conflicting labels are both kept.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select(doc_id(), "quality").distinct()
    )
    sample_hash = xxhash64("doc_id", "statistics", "quality")
    labelled = materialize(
        statistics.join(valid_labels, "doc_id").withColumn("draw", sample_hash)
    )
    examples = sample_by_lowest_hash(labelled, max_examples).toArrow()
    features = _to_feature_matrix(examples["statistics"].combine_chunks())
    return fit_forest(features, examples["quality"].to_numpy().astype(float), params)


def score_quality(statistics: DataFrame, model: Forest) -> DataFrame:
    """Return P(label = 1) as `score` for each `document_statistics` row, including duplicates."""

    @arrow_udf("double")
    def predict_score(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(features)))

    return statistics.select("doc_id", predict_score("statistics").alias("score"))
