"""Name runs and pairs of tokens so that equal passages get equal symbols inside.

Each round first replaces a run of one symbol by one symbol, then joins neighbours of which
the left one is a "left" symbol and the right one a "right" symbol.  A new symbol's name is a
hash of what it stands for, and its side is a bit of that name.  Every task therefore names
equal passages alike without a shared table of names.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def mix(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """A name for two names in this order."""
    h = (left ^ np.uint64(seed)) * _A
    h = (h ^ (h >> np.uint64(32))) * _C + right * _B
    h = (h ^ (h >> np.uint64(29))) * _A
    return h ^ (h >> np.uint64(32))


@dataclass
class Symbols:
    """Symbols over tokens ``start:end``; their names follow from the tokens ``low:high`` alone."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, heads: np.ndarray, lasts: np.ndarray, name: np.ndarray) -> Symbols:
        return Symbols(name, self.start[heads], self.end[lasts], self.low[heads], self.high[lasts])


def recompress(tokens: np.ndarray, barrier: np.ndarray, rounds: int) -> Symbols:
    """Symbols of ``tokens`` (64-bit names) after some rounds; none reaches over a token where ``barrier`` holds."""
    at = np.arange(len(tokens))
    s = Symbols(tokens, at, at + 1, at, at + 1)
    for level in range(rounds):
        if len(s.name) > 1:
            s = _join_pairs(_join_runs(s, tokens, barrier), barrier, level)
    return s


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """What names of the symbols before and after depend on, from the left and to the right."""
    return np.concatenate(([-1], s.low[:-1])), np.append(s.high[1:], s.end[-1] + 1)


def _join_runs(s: Symbols, tokens: np.ndarray, barrier: np.ndarray) -> Symbols:
    joined = (s.name[1:] == s.name[:-1]) & ~barrier[s.start[1:]] & ~barrier[s.start[:-1]]
    heads = np.flatnonzero(np.concatenate(([True], ~joined)))
    lasts = np.append(heads[1:], len(s.name)) - 1
    size = lasts - heads + 1
    base = s.name[heads]
    first, last = tokens[s.start[heads]], tokens[s.end[heads] - 1]
    s = s.take(heads, lasts, np.where(size > 1, mix(base, size.astype(np.uint64), 1), base))
    # A run ends where the next token differs from its own there; else at the whole next symbol.
    before, after = _neighbours(s)
    padded = np.append(tokens, np.uint64(0))
    left_differs = padded[s.start - 1] != last
    right_differs = padded[s.end] != first
    s.low = np.minimum(s.low, np.where(left_differs, s.start - 1, before))
    s.high = np.maximum(s.high, np.where(right_differs, s.end + 1, after))
    return s


def _join_pairs(s: Symbols, barrier: np.ndarray, level: int) -> Symbols:
    left = (mix(s.name, s.name, 2 + level) & np.uint64(1)).astype(bool)
    free = ~barrier[s.start]
    pair = np.append(left[:-1] & ~left[1:] & free[:-1] & free[1:], False)
    second = np.concatenate(([False], pair[:-1]))
    before, after = _neighbours(s)
    # An unjoined symbol also depends on the side of the neighbour that it could have joined.
    s.low = np.where(~left & ~second, np.minimum(s.low, before), s.low)
    s.high = np.where(left & ~pair, np.maximum(s.high, after), s.high)
    heads = np.flatnonzero(~second)
    paired = pair[heads]
    lasts = heads + paired
    return s.take(heads, lasts, np.where(paired, mix(s.name[heads], s.name[lasts], 3), s.name[heads]))


def window_names(tokens: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A name for each ``size`` consecutive tokens, by joining windows of doubled length."""
    if len(tokens) < size:
        return np.empty(0, np.uint64)
    part, width, done, covered = tokens, 1, None, 0
    while True:
        if size & width:
            if done is None:
                done = part
            else:
                n = len(tokens) - covered - width + 1
                done = mix(done[:n], part[covered:covered + n], seed + width)
            covered += width
        if covered == size:
            return done
        part = mix(part[:-width], part[width:], seed)
        width *= 2
