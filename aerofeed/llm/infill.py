"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two drawn places between units (words, and single other characters) into prefix,
middle and suffix, and written with the middle last.  A Fenwick tree over fixed blocks of the text
holds how many units and code points each block starts; descending it finds the block of a cut, and
only that block is searched.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.columns import append_columns

RESULTS = "units long, form string, prefix_chars long, middle_chars long, output string"

#: Bytes in a block.
BLOCK = 4096

#: What stands before prefix, suffix and middle.
MARKS = "<P>", "<S>", "<M>"


class UnitIndex:
    """Where the units of a text start: runs of A-Z and a-z, and every other character on its own."""

    def __init__(self, text: str):
        data = np.frombuffer(text.encode(), np.uint8)
        letter = ((data | 32) - 97) < 26
        self._chars = (data & 0xC0) != 0x80
        self._units = self._chars.copy()
        self._units[1:] &= ~(letter[1:] & letter[:-1])
        starts = np.arange(0, len(data), BLOCK)
        self._tree = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            self._tree[1:] = np.stack([np.add.reduceat(m, starts, dtype=np.int64) for m in (self._units, self._chars)], 1)
        step = 1
        while 2 * step < len(self._tree):
            self._tree[2 * step::2 * step] += self._tree[step:-step:2 * step]
            step *= 2
        self.units = int(np.count_nonzero(self._units))

    def offset(self, units: int) -> int:
        """The code points that the first ``units`` units take."""
        block = chars = 0
        step = 1 << (len(self._tree) - 1).bit_length()
        while step := step // 2:
            if block + step < len(self._tree) and self._tree[block + step, 0] <= units:
                block += step
                units -= int(self._tree[block, 0])
                chars += int(self._tree[block, 1])
        here = slice(block * BLOCK, (block + 1) * BLOCK)
        starts = np.flatnonzero(self._units[here])
        if not len(starts):
            return chars  # the end of the text
        return chars + int(np.count_nonzero(self._chars[here][:starts[units]]))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Add to each document its number of ``units``, the ``form`` drawn for it and the ``output``.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain`` (the
    text as it is), which texts get that are empty or hold one of ``MARKS``.  ``prefix_chars`` and
    ``middle_chars`` are code points, null if plain.  The draws depend on ``seed`` and the id alone,
    so rows that share an id are drawn alike.  A null id counts as an empty one and a null text as an
    empty text.  Other columns stay; those named like a result are replaced.
    """

    def one(text: str, doc_id: object) -> tuple:
        digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
        index = UnitIndex(text)
        if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= 100 - plain_percent:
            return index.units, "plain", None, None, text
        first, second = (index.offset(cut) for cut in sorted(draw % (index.units + 1) for draw in draws[:2]))
        prefix, middle, suffix = (mark + part for mark, part in zip(
            (MARKS[0], MARKS[2], MARKS[1]), (text[:first], text[first:second], text[second:])))
        if draws[3] % 100 < suffix_first_percent:
            return index.units, "spm", first, second - first, suffix + prefix + middle
        return index.units, "psm", first, second - first, prefix + suffix + middle

    def run(texts: list[str | None], ids: list) -> list:
        return list(map(list, zip(*(one(text or "", doc_id) for text, doc_id in zip(texts, ids)))))

    return append_columns(docs, text_col, RESULTS, lambda: run, also=[id_col])


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an ``output`` from."""
    parts = F.split(output, "|".join(MARKS), -1)
    joined = {"psm": F.concat(parts[1], parts[3], parts[2]), "spm": F.concat(parts[2], parts[3], parts[1])}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)
