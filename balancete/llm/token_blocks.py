"""Group documents into size-bounded blocks and dictionary-encode the tokens of each block.

A block emits each distinct word and bigram once, regardless of frequency. This is the map-side
aggregation before every language model shuffle, and it keeps common words from becoming hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from balancete.llm.hashing import distinct_keys, splitmix64_finalize

BLOCK_SCHEMA = "doc_ids array<long>, ends binary, words binary, tokens binary"

_BLOCK_BYTES = 8 << 20


def bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each pair of context and word keys into a 64-bit bigram key."""
    return splitmix64_finalize(
        splitmix64_finalize(contexts.view(np.uint64)) + words.view(np.uint64)
    ).view(np.int64)


@dataclass(frozen=True)
class TokenBlock:
    """Encoded documents: `tokens` index the sorted keys in `words`; `ends` holds end offsets."""

    ends: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBlock:
        """Tokenize each text into ASCII-lowercased words, followed by an empty-string end token."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        flat_tokens = token_lists.flatten().cast(pa.binary())
        encoded = pc.dictionary_encode(flat_tokens)
        vocabulary = [*encoded.dictionary.to_numpy(zero_copy_only=False), b""]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        word_keys, token_ids = distinct_keys(hashes.view(np.int64))
        token_ids = token_ids.astype(np.int32)

        tokens = token_ids[encoded.indices.to_numpy()]
        end_token = token_ids[-1]
        end_offsets = token_lists.offsets.to_numpy()[1:].astype(np.int64)
        end_offsets -= np.searchsorted(np.flatnonzero(tokens == end_token), end_offsets)
        tokens = np.insert(tokens[tokens != end_token], end_offsets, end_token)
        return cls(end_offsets + np.arange(1, len(end_offsets) + 1), word_keys, tokens)

    @classmethod
    def from_row(cls, rows: pa.Table | pa.RecordBatch, index: int) -> TokenBlock:
        """Deserialize a block written by `to_row`."""
        dtypes = {"ends": np.int64, "words": np.int64, "tokens": np.int32}
        return cls(
            *[
                np.frombuffer(rows[name][index].as_buffer(), dtypes[name])
                for name in dtypes
            ]
        )

    def to_row(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Serialize the block as a single `BLOCK_SCHEMA` row."""
        arrays = {name: [values.tobytes()] for name, values in vars(self).items()}
        doc_id_list = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
        return pa.record_batch({"doc_ids": doc_id_list, **arrays})

    def bigram_codes(self) -> np.ndarray:
        """Pack each token's context ID (high 32 bits) and its own ID (low 32 bits) into an int64.

        The context of a document's first word is the end token.
        """
        return np.roll(self.tokens, 1).astype(np.int64) << 32 | self.tokens

    def token_bigrams(self) -> np.ndarray:
        """Return the key of the bigram ending at each token."""
        word_keys = self.words.take(self.tokens)
        return bigram_keys(np.roll(word_keys, 1), word_keys)

    def split(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode `bigram_codes` output into context keys and word keys."""
        return self.words[codes >> 32], self.words[codes & 0xFFFFFFFF]


def iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, TokenBlock]]:
    """Yield IDs and token blocks of whole documents from batches of `doc_id` and non-null `text`."""
    for batch in batches:
        block_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _BLOCK_BYTES
        )
        for start, size in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)[1:]
        ):
            block_rows = batch.slice(start, size)
            yield block_rows["doc_id"], TokenBlock.of(block_rows["text"])
