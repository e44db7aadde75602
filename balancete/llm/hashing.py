"""Vectorized hashing utilities."""

from __future__ import annotations

import numpy as np


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct int64 keys and the inverse index of each input key.

    Sorting values is several times faster than `argsort`, so each key's low bits are replaced with
    its position. Hashes rarely differ only in those bits; a second sort handles any that do.
    """
    position_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~position_mask
    index = np.arange(len(keys))
    order |= index
    order.sort()
    order &= position_mask
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        fallback_order = np.argsort(keys, kind="stable")
        keys = keys[fallback_order]
        order = order[fallback_order]
    is_new = np.zeros(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    index[order] = np.cumsum(is_new)
    is_new[:1] = True
    return keys.compress(is_new), index
