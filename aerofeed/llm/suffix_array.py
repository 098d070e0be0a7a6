"""Suffix arrays of byte strings by two-stage sorting, and adjacent common prefixes."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, at: np.ndarray, big_endian: bool = False) -> np.ndarray:
    """The 8 bytes from each position as one integer; ``text`` must reach 8 bytes beyond."""
    view = np.ndarray((len(text) - 7,), ">u8" if big_endian else "<u8", text, 0, (1,))
    return view[at].astype(np.uint64)


def suffix_array(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions where ``wanted`` holds, ordered by the ``depth`` bytes that follow them.

    A suffix smaller than its successor is sorted directly.  Every other suffix is induced:
    the buckets of first bytes are scanned in ascending order, and the position before each
    entry joins the front part of its own bucket, in the order of the scan.  Suffixes that no
    wanted one leads to are left out.  ``text`` is uint8; ``wanted`` must not hold within
    ``depth`` bytes of its end.
    """
    n = len(text)
    if not wanted.any():
        return np.empty(0, np.int64)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[ends[:-1] + 1] > text[ends[:-1]], False)
    smaller = np.repeat(rises, np.diff(ends, prepend=-1))  # than its successor

    # A position matters if it is wanted, or if only induced positions lie between it and a wanted one before it.
    count = np.concatenate(([0], np.cumsum(wanted, dtype=np.int32)))
    last = np.maximum.accumulate(np.where(smaller, np.arange(1, n + 1, dtype=np.int32), 0))
    matters = count[1:] > count[np.concatenate(([0], last[:-1]))]
    induced = matters & ~smaller
    del count, last

    direct = np.flatnonzero(matters & smaller)
    padded = np.concatenate((text, np.zeros(depth + 32, np.uint8)))
    direct = _sorted(padded, direct, depth)
    first = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if induced[n - 1]:
        waiting[text[n - 1]].append(np.array([n - 1]))
    found = []
    for c in range(256):
        front = np.concatenate(waiting[c]) if waiting[c] else np.empty(0, np.int64)
        whole = []
        while len(front):  # a run of one byte: each round induces the suffixes that are one byte longer
            whole.append(front)
            front = front[front > 0] - 1
            front = front[induced[front] & (text[front] == c)]
        whole.append(direct[first[c]:first[c + 1]])
        bucket = np.concatenate(whole)
        found.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (text[before] != c)]
        if len(before):
            byte = text[before]
            order = np.argsort(byte, kind="stable")
            before, byte = before[order], byte[order]
            cuts = np.flatnonzero(np.diff(byte)) + 1
            for part in np.split(before, cuts):
                waiting[text[part[0]]].append(part)
    order = np.concatenate(found)
    return order[wanted[order]]


def _sorted(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions by the ``depth`` bytes that follow them: a few at a time, for as long as they are equal."""
    at = at.copy()
    tied, group = np.arange(len(at)), np.zeros(len(at), np.uint64)
    done = 0
    while done < depth and len(tied):
        own = at[tied]
        key = words_at(text, own + done, True)
        size = 8
        if done:  # one number holds the group and as many of the next bytes as fit beside it
            size = (64 - max(int(group[-1]).bit_length(), 1)) // 8
            key = key >> np.uint64(64 - 8 * size) | group << np.uint64(8 * size)
        order = np.argsort(key)
        key = key[order]
        at[tied] = own[order]
        new = np.append(True, key[1:] != key[:-1])
        several = ~(new & np.append(new[1:], True))
        tied, group = tied[several], np.cumsum(new[several], dtype=np.uint64) - np.uint64(1)
        done += size
    return at


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, counted up to ``most``."""
    padded = np.concatenate((text, np.zeros(most + 16, np.uint8)))
    shared = np.zeros(len(order), np.int32)
    same = np.arange(1, len(order))
    for o in range(0, most, 8):
        differ = words_at(padded, order[same] + o) ^ words_at(padded, order[same - 1] + o)
        lowest = differ & (~differ + np.uint64(1))
        shared[same] = o + np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int32) // 8)
        same = same[differ == 0]
    return np.minimum(shared, most)
