"""Minimal perfect hashing of 64-bit keys: each key gets its own number below their count."""

from __future__ import annotations

import numpy as np

from aerofeed.llm.blocks import spread


def key_hash(keys: np.ndarray, seed: int) -> np.ndarray:
    return spread(keys.astype(np.int64).view(np.uint64) ^ spread(np.array([seed + 1], np.uint64))[0])


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level sizes (in words), bits and running bit counts for distinct ``keys``.

    At each level, keys that hash to a bit of their own take it; the others go to the next.
    """
    sizes, bits = [], []
    while len(keys):
        words = len(keys) // 32 + 1
        at = key_hash(keys, len(sizes)) % np.uint64(64 * words)
        alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
        sizes.append(words)
        bits.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[at.astype(np.int64)]]
    words = np.concatenate(bits) if bits else np.empty(0, "<u8")
    counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
    return np.array(sizes, "<i8"), words, np.concatenate(([0], counts))[:-1].astype("<i8") if len(words) else counts


def find(index: tuple[np.ndarray, np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key; for a key that was not there when building, any number or -1."""
    sizes, words, before = index
    found = np.full(len(keys), -1, np.int64)
    todo, base = np.arange(len(keys)), 0
    for level, size in enumerate(sizes.tolist()):
        at = key_hash(keys[todo], level) % np.uint64(64 * size)
        word, bit = base + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        hit = (words[word] >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        found[todo[hit]] = (before[word] + below)[hit]
        todo, base = todo[~hit], base + size
    return found
