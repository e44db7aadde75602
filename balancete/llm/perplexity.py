"""Score documents with a Pitman-Yor model that is too large for a single machine.

Each block of documents looks up its distinct words and bigrams in the model's shards. The responses
are then cogrouped with the block for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from balancete.llm import packed
from balancete.llm.documents import doc_id, text_or_empty
from balancete.llm.hashing import distinct_keys
from balancete.llm.packed import (
    TAGGED_BUNDLE_SCHEMA,
    pack,
    assign_shards,
    reduce_disk_usage,
    unpack,
    value_dtype,
)
from balancete.llm.pitman_yor import (
    BIGRAM_MASS_DTYPE,
    PitmanYorModel,
    word_record_dtype,
)
from balancete.llm.token_blocks import BLOCK_SCHEMA, TokenBlock, iter_token_blocks
from balancete.session import Scratch, materialize

# Pseudocount added to every word in the unigram baseline (additive smoothing).
BASELINE_SMOOTHING = 0.5

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def _build_token_blocks(texts: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.to_row(doc_ids) for doc_ids, block in iter_token_blocks(batches))

    blocks = texts.mapInArrow(tokenize, BLOCK_SCHEMA)
    return blocks.withColumn("shard", monotonically_increasing_id())


def _build_lookup_requests(blocks: DataFrame, num_shards: int) -> DataFrame:
    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, sender in enumerate(batch["shard"].to_pylist()):
                block = TokenBlock.from_row(batch, index)
                bigrams = _distinct_bigrams(block)
                yield from packed.tag_bundles(
                    words=pack(
                        block.words, assign_shards(block.words, num_shards), sender
                    ),
                    bigrams=pack(bigrams, assign_shards(bigrams, num_shards), sender),
                ).to_batches()

    return blocks.mapInArrow(generate_requests, TAGGED_BUNDLE_SCHEMA)


def _distinct_bigrams(block: TokenBlock) -> np.ndarray:
    keys = block.token_bigrams()
    keys.sort()
    return keys.compress(np.append(True, keys[1:] != keys[:-1]))


def _score_blocks(blocks: DataFrame, model: PitmanYorModel) -> DataFrame:
    concentration = model.concentration
    oov_probs = model.unknown_probabilities
    baseline_total = model.tokens + BASELINE_SMOOTHING * (model.vocabulary + 1)
    word_dtype = word_record_dtype(len(oov_probs))

    def score_block(block_table, responses):
        block = TokenBlock.from_row(block_table, 0)
        words = unpack(
            packed.filter_table_by_kind(responses, "words"), value_dtype(word_dtype)
        )
        is_known = words["count"] > 0
        words["new_table"][~is_known], words["parent"][~is_known] = (
            concentration,
            oov_probs,
        )

        bigrams = unpack(
            packed.filter_table_by_kind(responses, "bigrams"),
            value_dtype(BIGRAM_MASS_DTYPE),
        )
        mass = bigrams["mass"][distinct_keys(block.token_bigrams())[1]].astype(float)
        word_idx = block.tokens.astype(np.intp)
        context_idx = np.roll(word_idx, 1)
        for backoff_mass, parent_probs in zip(words["new_table"].T, words["parent"].T):
            mass += (
                backoff_mass.astype(float)[context_idx]
                * parent_probs.astype(float)[word_idx]
                / len(oov_probs)
            )
        token_probs = mass / (concentration + words["count"])[context_idx]
        baseline_probs = (words["count"] + BASELINE_SMOOTHING) / baseline_total

        starts = np.append(0, block.ends[:-1])
        return pa.table(
            {
                "doc_id": block_table["doc_ids"][0].values,
                "n_tokens": block.ends - starts,
                "n_known": np.add.reduceat(is_known[word_idx], starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10(baseline_probs)[word_idx], starts
                ),
                "score": np.add.reduceat(np.log10(token_probs), starts),
            }
        )

    tables = {
        "words": (model.words, word_dtype),
        "bigrams": (model.bigrams, BIGRAM_MASS_DTYPE),
    }
    responses = packed.lookup_keys(
        _build_lookup_requests(blocks, model.shards), tables, model.shards
    )
    return (
        blocks.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def score_documents(
    docs: DataFrame, model: PitmanYorModel, waves: int = 3
) -> DataFrame:
    """Return the log10 probability (`score`) and `perplexity` of each row's full text.

    A token's probability is its mean predictive probability over the sampled seating arrangements.
    `base_score` comes from a smoothed unigram model fitted on the same `train_tokens`. `n_known` is
    how many of the `n_tokens` were seen in training. A null or empty text is scored as just the end
    token, and duplicate rows get identical scores. Other columns are ignored. Empty input returns
    an empty DataFrame.

    All rows are scored, split across `waves` sequential batches. More batches use less scratch
    space but read the model more often; the scores are unaffected.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    scores = []
    for wave in range(waves):
        with reduce_disk_usage(spark), Scratch(spark) as scratch:
            wave_texts = texts.filter(pmod(xxhash64("doc_id"), lit(waves)) == wave)
            scores.append(
                materialize(
                    _score_blocks(scratch.store(_build_token_blocks(wave_texts)), model)
                )
            )
    return reduce(DataFrame.unionByName, scores).withColumns(
        {
            "train_tokens": lit(model.tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )
