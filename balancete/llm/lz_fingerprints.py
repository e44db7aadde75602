"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, "An Alternative to NCD", 2017).

Texts that compress well together share many phrases in their compression dictionaries. A
fingerprint is a bottom-k MinHash sketch of those phrases, so the Jaccard similarity of two
dictionaries can be estimated without the original texts.
"""

from __future__ import annotations

from collections.abc import KeysView

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from balancete.functions.columns import ColumnOrName
from balancete.llm.documents import doc_id, text_or_empty
from balancete.llm.hashing import splitmix64_finalize
from balancete.sizes import repartition_if_small

SIGNATURE_SIZE = 256


def lz_phrases(text: str) -> KeysView[str]:
    """Return the LZ78 phrases in text order, each the shortest unseen prefix of the remaining text."""
    phrases: dict[str, None] = {}
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return phrases.keys()


def _compute_signature(text: str, size: int) -> str:
    """Return the `size` smallest distinct phrase hashes as a hex string.

    Phrases are contiguous, so all are hashed in one vectorized pass by summing character hashes.
    """
    lengths = np.fromiter(map(len, lz_phrases(text)), np.int64)
    starts = lengths.cumsum() - lengths
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4", lengths.sum())
    char_keys = (
        np.arange(1, len(code_points) + 1) - starts.repeat(lengths)
    ) << 21 | code_points
    hashes = np.sort(
        np.add.reduceat(splitmix64_finalize(char_keys.view(np.uint64)), starts).astype(
            np.uint32
        )
    )
    distinct_hashes = np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
    return distinct_hashes[:size].astype(">u4").tobytes().hex()


def _estimate_jaccard(left: str, right: str, size: int) -> float:
    """Return the fraction of the union's `size` smallest hashes that appear in both signatures."""
    hashes = np.sort(
        np.frombuffer(bytes.fromhex(left + right), ">u4").astype(np.uint32)
    )
    shared_idx = np.flatnonzero(hashes[1:] == hashes[:-1])
    ranks = shared_idx - np.arange(len(shared_idx))
    union_size = min(len(hashes) - len(shared_idx), size)
    return int(ranks.searchsorted(size)) / union_size if union_size else 1.0


def lz_fingerprint(text: ColumnOrName, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest 32-bit phrase hashes of the full text, ascending and hex-encoded.

    A text with fewer phrases has a shorter fingerprint; a null or empty text has an empty one.
    """

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_signature(value.as_py(), size) for value in texts], pa.string()
        )

    return fingerprint(text_or_empty(text))


def lz_similarity(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two fingerprints built with the given `size`.

    Null is treated as empty. Two empty fingerprints are equal, so their similarity is 1.
    """

    @arrow_udf("double")
    def similarity(left_signatures: pa.Array, right_signatures: pa.Array) -> pa.Array:
        pairs = zip(left_signatures, right_signatures)
        return pa.array(
            [_estimate_jaccard(a.as_py(), b.as_py(), size) for a, b in pairs],
            pa.float64(),
        )

    return similarity(text_or_empty(left), text_or_empty(right))


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return each row's length in code points (`n_chars`) and its LZ `fingerprint`.

    Duplicate rows are kept and other columns are ignored. Empty input returns an empty DataFrame.
    """
    return repartition_if_small(docs.select(doc_id(), "text")).select(
        "doc_id",
        length(text_or_empty()).cast("long").alias("n_chars"),
        lz_fingerprint("text", size).alias("fingerprint"),
    )
