"""Train a hierarchical Pitman-Yor bigram model with Gibbs sampling (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each of its tables is a customer in a parent restaurant shared by all
contexts, whose base distribution is uniform over the vocabulary plus one unknown word.

Each Gibbs sweep resamples the table counts of all contexts in parallel, conditioned on the previous
sweep's table totals and parent, and then resamples the parent. Bigrams are sharded by bigram hash,
so even the most frequent context is spread across tasks. Nothing is pruned, and only a few totals
are collected to the driver.

A sweep takes two passes. Each bigram shard emits partial counts for the words it references, and
the word shards reply with the aggregated totals for the next sweep. Bigrams are indexed once, when
they are counted, and never rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from balancete.llm import packed
from balancete.llm.documents import doc_id, text_or_empty
from balancete.llm.hashing import distinct_keys
from balancete.llm.packed import (
    TAGGED_BUNDLE_SCHEMA,
    filter_by_kind,
    pack,
    make_records,
    assign_shards,
    unpack,
)
from balancete.llm.seating import sample_table_counts
from balancete.llm.token_blocks import bigram_keys, iter_token_blocks
from balancete.session import Scratch, materialize

# A bigram and its partial count from one token block.
_BIGRAM_DTYPE = np.dtype([("context", "i8"), ("word", "i8"), ("count", "i4")])

# A repeated bigram (a dish in a context restaurant). Its words are stored as shard-local indices.
_DISH_DTYPE = np.dtype([("context", "i4"), ("word", "i4"), ("count", "i8")])

# The hash key and count of a repeated bigram.
_REPEATED_BIGRAM_DTYPE = np.dtype([("key", "i8"), ("count", "i8")])

# Per-word counts: tokens, tables in its own restaurant, and customers and tables in the parent.
_COUNT_FIELDS = ("count", "tables", "customers", "parent_tables")
_WORD_DTYPE = np.dtype([(name, "i8") for name in ("key", *_COUNT_FIELDS)])

# A shard's per-word counts that are constant across sweeps: tokens and singleton bigram tables.
_FIXED_COUNTS_DTYPE = np.dtype(
    [("key", "i8"), ("count", "i8"), ("tables", "i4"), ("customers", "i4")]
)

# Per-word partial counts from a shard's repeated bigrams in one sweep, and the totals sent back.
_COUNTS_DTYPE = np.dtype([(name, "i8") for name in ("key", "tables", "customers")])
_REPLY_DTYPE = np.dtype(
    [(name, "i8") for name in (*_COUNTS_DTYPE.names, "parent_tables")]
)

# A bigram's discounted count (count - discount * tables), averaged over the samples.
BIGRAM_MASS_DTYPE = np.dtype([("key", "i8"), ("mass", "f4")])

# A shard's words and repeated bigrams are a small fraction of its input, so shards can share tasks.
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class SamplerConfig:
    """Prior hyperparameters shared by all restaurants, and the burn-in and sample sweep counts."""

    discount: float = 0.75
    concentration: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    text_bytes_per_shard: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.concentration <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, the concentration above 0"
            )
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("at least one sample is needed")


@dataclass(frozen=True)
class PitmanYorModel:
    """Materialized `BIGRAM_MASS_DTYPE` and `word_record_dtype` records, plus model-level totals."""

    bigrams: DataFrame
    words: DataFrame
    shards: int
    concentration: float
    tokens: int
    vocabulary: int
    unknown_probabilities: Sequence[float]


def word_record_dtype(num_samples: int) -> np.dtype:
    """Return the dtype for a word's count and per-sample new-table weight and parent probability."""
    per_sample_fields = [
        (name, "f4", (num_samples,)) for name in ("new_table", "parent")
    ]
    return np.dtype([("key", "i8"), ("count", "i8"), *per_sample_fields])


@dataclass(frozen=True)
class _ParentRestaurant:
    """Aggregate counts for the parent restaurant shared by all contexts."""

    sampler: SamplerConfig
    vocabulary: int = 0
    tokens: int = 0
    customers: int = 0
    tables: int = 0

    def new_table_weight(self) -> float:
        weight = self.sampler.concentration + self.sampler.discount * self.tables
        return weight / (self.vocabulary + 1)

    def predict(self, words: np.ndarray) -> np.ndarray:
        discounted = words["customers"] - self.sampler.discount * words["parent_tables"]
        return (discounted + self.new_table_weight()) / (
            self.sampler.concentration + self.customers
        )


def _index_words(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word keys and each bigram's context and word index into them."""
    keys, index = distinct_keys(np.append(bigrams["context"], bigrams["word"]))
    return keys, index[: len(bigrams)], index[len(bigrams) :]


def _pack_fixed_counts(
    bigrams: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    keys, context_idx, word_idx = _index_words(bigrams)
    fixed_counts = make_records(
        _FIXED_COUNTS_DTYPE,
        len(keys),
        key=keys,
        count=np.bincount(word_idx, counts, len(keys)),
        tables=np.bincount(context_idx, counts == 1, len(keys)),
        customers=np.bincount(word_idx, counts == 1, len(keys)),
    )
    return pack(fixed_counts, assign_shards(keys, num_shards))


def _pack_table_counts(
    bigrams: np.ndarray,
    tables: np.ndarray,
    keys: np.ndarray,
    num_shards: int,
    sender: int,
) -> pa.Table:
    partial_counts = make_records(
        _COUNTS_DTYPE,
        len(keys),
        key=keys,
        tables=np.bincount(bigrams["context"], tables, len(keys)),
        customers=np.bincount(bigrams["word"], tables, len(keys)),
    )
    return pack(partial_counts, assign_shards(keys, num_shards), sender)


def _aggregate_word_counts(shard: int, tallies: np.ndarray) -> pa.Table:
    keys, index = distinct_keys(tallies["key"])
    sums = {name: np.bincount(index, tallies[name]) for name in tallies.dtype.names[1:]}
    return pack(make_records(_WORD_DTYPE, len(keys), key=keys, **sums), shard)


def _count_bigrams(
    texts: DataFrame, config: SamplerConfig, num_shards: int
) -> DataFrame:
    """Count all bigrams. Singletons always have one table, so they are excluded from sampling."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in iter_token_blocks(batches):
            codes, counts = np.unique(block.bigram_codes(), return_counts=True)
            context, word = block.split(codes)
            bigrams = make_records(
                _BIGRAM_DTYPE, len(codes), context=context, word=word, count=counts
            )
            shard = assign_shards(bigram_keys(context, word), num_shards)
            order = np.argsort(
                shard.astype(np.min_scalar_type(num_shards)), kind="stable"
            )
            yield from pack(bigrams.take(order), shard[order]).to_batches()

    def merge_counts(shard: int, partial: np.ndarray) -> pa.Table:
        keys, index = distinct_keys(
            bigram_keys(partial["context"].copy(), partial["word"])
        )
        counts = np.bincount(index, partial["count"])
        row_idx = np.empty(len(keys), np.intp)
        row_idx[index] = np.arange(len(index))
        bigrams = partial.take(row_idx)
        is_singleton = counts == 1
        repeat_idx = np.flatnonzero(counts > 1)
        singletons = make_records(
            BIGRAM_MASS_DTYPE,
            is_singleton.sum(),
            key=keys[is_singleton],
            mass=1 - config.discount,
        )
        repeated = make_records(
            _REPEATED_BIGRAM_DTYPE,
            len(repeat_idx),
            key=keys[repeat_idx],
            count=counts[repeat_idx],
        )
        word_keys, context, word = _index_words(bigrams.take(repeat_idx))
        indexed = make_records(
            _DISH_DTYPE,
            len(repeat_idx),
            context=context,
            word=word,
            count=counts[repeat_idx],
        )
        return packed.tag_bundles(
            singles=pack(singletons, shard),
            repeated=pack(repeated, shard),
            dishes=pack(indexed, shard),
            fixed=_pack_fixed_counts(bigrams, counts, num_shards),
            tallies=_pack_table_counts(
                indexed, np.ones(len(indexed)), word_keys, num_shards, shard
            ),
        )

    partial_counts = texts.mapInArrow(count_per_block, packed.BUNDLE_SCHEMA)
    return packed.apply_per_shard(
        partial_counts, num_shards, _BIGRAM_DTYPE, merge_counts, TAGGED_BUNDLE_SCHEMA
    )


def _sample_parent_tables(
    fixed_counts: DataFrame,
    tallies: DataFrame,
    parent: _ParentRestaurant,
    num_shards: int,
    sweep: int,
) -> DataFrame:
    """Resample the parent, with one customer per context table. Return `words` and `replies`."""
    config = parent.sampler
    weight = parent.new_table_weight()

    def sample_shard(
        shard: int, word_bundles: pa.Table, count_bundles: pa.Table
    ) -> pa.Table:
        words = unpack(word_bundles, _WORD_DTYPE)

        def sample_and_reply(partial_counts: np.ndarray) -> np.ndarray:
            keys, index = distinct_keys(partial_counts["key"])
            index = np.searchsorted(words["key"], keys)[index]
            for name in ("tables", "customers"):
                words[name] += np.bincount(
                    index, partial_counts[name], len(words)
                ).astype(np.int64)
            rng = np.random.default_rng([config.seed, sweep, shard, 0])
            customers = words["customers"]
            weights = np.full(len(words), weight)
            words["parent_tables"] = sample_table_counts(
                customers, weights, config.discount, rng
            )
            return words[list(_REPLY_DTYPE.names)].astype(_REPLY_DTYPE).take(index)

        replies = packed.reply(count_bundles, _COUNTS_DTYPE, sample_and_reply)
        return packed.tag_bundles(
            replies=replies, words=pack(words, shard, sender=sweep)
        )

    return packed.cogroup_by_shard(
        fixed_counts,
        tallies,
        num_shards,
        sample_shard,
        TAGGED_BUNDLE_SCHEMA,
        _SHARDS_PER_TASK,
    )


def _compute_parent_totals(
    words: DataFrame, config: SamplerConfig
) -> _ParentRestaurant:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = unpack(batch, _WORD_DTYPE)
            vocab_size = np.count_nonzero(records["tables"] + records["customers"])
            sums = [
                records[name].sum() for name in ("count", "customers", "parent_tables")
            ]
            yield pa.record_batch(
                [[total] for total in (vocab_size, *sums)], names=columns
            )

    columns = ["vocabulary", "tokens", "customers", "tables"]
    subtotals = words.mapInArrow(
        sum_batches, ", ".join(f"{name} long" for name in columns)
    )
    return _ParentRestaurant(
        config, *[total or 0 for total in subtotals.agg(*map(F.sum, columns)).first()]
    )


def _sample_context_tables(
    indexed_bigrams: DataFrame,
    replies: DataFrame,
    parent: _ParentRestaurant,
    num_shards: int,
    sweep: int,
) -> DataFrame:
    """Resample the contexts. Return `tables` per repeated bigram and `tallies` per word."""
    config = parent.sampler

    def sample_shard(
        shard: int, bigram_bundles: pa.Table, reply_bundles: pa.Table
    ) -> pa.Table:
        bigrams = unpack(bigram_bundles, _DISH_DTYPE)
        words = unpack(reply_bundles, _REPLY_DTYPE)
        context_weights = config.concentration + config.discount * words["tables"]
        weights = (
            context_weights[bigrams["context"]] * parent.predict(words)[bigrams["word"]]
        )
        rng = np.random.default_rng([config.seed, sweep, shard, 1])
        table_counts = sample_table_counts(
            bigrams["count"], weights, config.discount, rng
        )
        return packed.tag_bundles(
            tables=pack(table_counts, shard, sender=sweep),
            tallies=_pack_table_counts(
                bigrams, table_counts, words["key"], num_shards, shard
            ),
        )

    return packed.cogroup_by_shard(
        indexed_bigrams,
        replies,
        num_shards,
        sample_shard,
        TAGGED_BUNDLE_SCHEMA,
        _SHARDS_PER_TASK,
    )


def _compute_bigram_masses(
    bigram_counts: DataFrame,
    samples: Sequence[DataFrame],
    config: SamplerConfig,
    num_shards: int,
) -> DataFrame:
    def compute_masses(
        shard: int, bigram_bundles: pa.Table, tables: pa.Table
    ) -> pa.Table:
        bigrams = unpack(bigram_bundles, _REPEATED_BIGRAM_DTYPE)
        table_sum = unpack(tables, np.int64).reshape(config.samples, -1).sum(axis=0)
        mass = bigrams["count"] - config.discount * table_sum / config.samples
        # Use a separate sender ID so these unpack as one sorted run, after the singletons.
        return pack(
            make_records(
                BIGRAM_MASS_DTYPE, len(bigrams), key=bigrams["key"], mass=mass
            ),
            shard,
            sender=1,
        )

    repeated = filter_by_kind(bigram_counts, "repeated")
    all_samples = reduce(DataFrame.unionByName, samples)
    averaged = packed.cogroup_by_shard(
        repeated, all_samples, num_shards, compute_masses, per_task=_SHARDS_PER_TASK
    )
    return filter_by_kind(bigram_counts, "singles").union(averaged)


def _merge_word_samples(
    samples: Sequence[tuple[DataFrame, _ParentRestaurant]], num_shards: int
) -> DataFrame:
    word_dfs, parents = zip(*samples)
    dtype = word_record_dtype(len(samples))
    config = parents[0].sampler

    def pivot_samples(shard: int, records: np.ndarray) -> pa.Table:
        records = records.reshape(len(parents), -1)
        words = make_records(
            dtype, records.shape[1], key=records["key"][0], count=records["count"][0]
        )
        words["new_table"] = (
            config.concentration + config.discount * records["tables"].T
        )
        for sample_idx, parent in enumerate(parents):
            words["parent"][:, sample_idx] = parent.predict(records[sample_idx])
        return pack(words, shard)

    all_samples = reduce(DataFrame.unionByName, word_dfs)
    return packed.apply_per_shard(
        all_samples, num_shards, _WORD_DTYPE, pivot_samples, per_task=_SHARDS_PER_TASK
    )


def train_pitman_yor(
    docs: DataFrame, config: SamplerConfig = SamplerConfig()
) -> PitmanYorModel:
    """Train the model on every token of every row, without deduplicating rows.

    Tokens are ASCII-lowercased words plus one end token per text; a null or empty text has only
    the end token. Words and bigrams are identified by 64-bit hashes. The result is deterministic
    for the same rows and `config`, regardless of partitioning. Empty input produces a model that
    contains only the unknown word.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = total_bytes // config.text_bytes_per_shard + 1

    with packed.reduce_disk_usage(spark), Scratch(spark) as scratch:
        bigram_counts = scratch.store(
            _count_bigrams(texts, config, num_shards), partition_by="kind"
        )
        bigrams, fixed_counts, tallies = (
            filter_by_kind(bigram_counts, kind)
            for kind in ("dishes", "fixed", "tallies")
        )
        fixed_counts = scratch.store(
            packed.apply_per_shard(
                fixed_counts, num_shards, _FIXED_COUNTS_DTYPE, _aggregate_word_counts
            )
        )
        parent = _compute_parent_totals(fixed_counts, config)
        parent = replace(parent, tables=parent.vocabulary)
        state, word_samples, table_samples = None, [], []
        for sweep in range(config.burn_in + config.samples + 1):
            is_sample = sweep > config.burn_in
            if sweep:
                context_sample = _sample_context_tables(
                    bigrams, filter_by_kind(state, "replies"), parent, num_shards, sweep
                )
                if is_sample:
                    context_sample = scratch.store(context_sample, partition_by="kind")
                    table_samples.append(filter_by_kind(context_sample, "tables"))
                tallies = filter_by_kind(context_sample, "tallies")
            next_state = _sample_parent_tables(
                fixed_counts, tallies, parent, num_shards, sweep
            )
            state = scratch.store(
                next_state, "kind", replacing=None if word_samples else state
            )
            parent = _compute_parent_totals(filter_by_kind(state, "words"), config)
            if is_sample:
                word_samples.append((filter_by_kind(state, "words"), parent))

        return PitmanYorModel(
            bigrams=materialize(
                _compute_bigram_masses(bigram_counts, table_samples, config, num_shards)
            ),
            words=materialize(_merge_word_samples(word_samples, num_shards)),
            shards=num_shards,
            concentration=config.concentration,
            tokens=parent.tokens,
            vocabulary=parent.vocabulary,
            unknown_probabilities=[
                sampled_parent.predict(np.zeros(1, _WORD_DTYPE))[0]
                for _, sampled_parent in word_samples
            ],
        )
