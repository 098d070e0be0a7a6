"""Remove long byte strings that an earlier document holds too.

A string of ``min_bytes`` is removed where it also starts in a document with a smaller id.
All strings of that length are compared, in three supersteps over blocks of documents (see
``blocks``):

1. Each string has an anchor: the smallest hash of the short grams inside it.  Equal strings
   have equal anchors, and neighbours mostly share one.  Buckets find the anchors that more
   than one document holds; a string with any other anchor is unique.
2. Blocks send the stretches of text under shared anchors, each once with its smallest
   document id.  Buckets build a suffix array of them by two-stage sorting; neighbours with a
   common prefix of ``min_bytes`` form a group, and its smallest id goes back to the blocks.
3. Blocks cut what a smaller id holds from their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerofeed.llm import blocks as B
from aerofeed.llm.columns import result_schema, without_results
from aerofeed.llm.suffix_array import common_prefixes, suffix_array

RESULTS = "spans array<struct<start:bigint,end:bigint>>, kept binary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_GRAM = 16
_PIECE = 1 << 20
_STEP = 1 << 15  # strings hashed at once, so that they fit a processor's cache


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50,
                   whole_characters: bool = False) -> DataFrame:
    """Add ``spans`` (removed byte ranges, maximal and ascending) and ``kept`` (the other bytes).

    Texts count as UTF-8 bytes, a null text as empty.  Documents with equal ids, and those
    with null ids, remove nothing from each other; a null id counts as smaller than any
    other.  All rows with one id are handled by one task.  Columns named ``spans`` or
    ``kept`` are replaced.  A span may start or end inside a character, and ``kept`` then holds the
    other part; with ``whole_characters``, spans take in the characters that they cut.
    """
    if min_bytes < 2 * _GRAM:
        raise ValueError(f"min_bytes must be at least {2 * _GRAM}")
    docs = without_results(docs, RESULTS)
    texts, n = B.id_blocks(docs, id_col, text_col)
    schema = result_schema(texts.select("row", "data"), RESULTS)

    def anchors(group: pa.Table) -> pa.Table:
        block = group.column("block")[0].as_py()
        starts, _, keys, doc = anchor_runs(*_joined(B.texts(group)), min_bytes)
        keys &= ~np.uint64(1)
        order = np.argsort(keys)
        keys, doc = keys[order], doc[order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        if not len(heads):
            return B.table([])
        several = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
        return B.table(B.pack(keys[heads] | several, block, n))

    def shared(group: pa.Table) -> pa.Table:
        return B.table(B.answer_shared(group))

    def stretches(group: pa.Table, answers: pa.Table) -> pa.Table:
        if not group.num_rows or not answers.num_rows:
            return B.table([])
        _, ids, datas = B.ordered(group)
        return B.table(_Stretches(datas, ids, answers, min_bytes, n).rows(answers.column("block")[0].as_py()))

    def smallest_ids(group: pa.Table) -> pa.Table:
        return B.table(_compare(group, min_bytes))

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        group, ids, datas = B.ordered(group)
        first = answers.filter(pc.less(answers.column("bucket"), 0))
        removed = _Stretches(datas, ids, first, min_bytes, n).removed(answers) if answers.num_rows else {}
        spans, kept = [], []
        for i, data in enumerate(datas):
            if i in removed:
                gone = _whole_characters(data, removed[i]) if whole_characters else removed[i]
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            else:
                spans.append([])
            kept.append(data)
        return (group.select(["row", "data"]).append_column("spans", pa.array(spans, _SPANS))
                .append_column("kept", pa.array(kept, pa.binary())))

    known = texts.groupBy("block").applyInArrow(anchors, B.PACKED).groupBy("bucket").applyInArrow(shared, B.PACKED)
    sent = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(stretches, B.PACKED)
    answers = sent.groupBy("bucket").applyInArrow(smallest_ids, B.PACKED)
    done = texts.groupBy("block").cogroup(known.union(answers).groupBy("block")).applyInArrow(cut, schema)
    return B.original(done, docs.columns, text_col, "spans", "kept")


def _whole_characters(data: bytes, chosen: np.ndarray) -> np.ndarray:
    """The bytes of all characters of which a byte is chosen."""
    starts = np.union1d([0], np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
    return np.repeat(np.logical_or.reduceat(chosen, starts), np.diff(starts, append=len(data)))


def _joined(datas: list[bytes]) -> tuple[bytes, np.ndarray]:
    """All texts of a block as one, and where each starts; the last number is the end."""
    return b"".join(datas), np.cumsum([0, *map(len, datas)])


def anchor_runs(text: bytes, bounds: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths, anchors and document numbers of runs of string starts that have one anchor.

    ``bounds`` says where documents start in ``text``.  No string reaches into the next document.
    """
    windows = np.maximum(np.diff(bounds) - min_bytes + 1, 0)
    # A long document is cut into parts, so that no run is longer than one of them.
    parts = -(-windows // _PIECE)
    doc = np.repeat(np.arange(len(windows)), parts)
    first = bounds[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * _PIECE
    last = np.minimum(first + _PIECE, bounds[doc] + windows[doc])
    starts, anchors = [np.empty(0, np.int64)], [np.empty(0, "u8")]
    for base in range(0, len(text) - min_bytes + 1, _STEP):
        h = _anchors(text, base, min(_STEP, len(text) - min_bytes + 1 - base), min_bytes - _GRAM + 1)
        new = np.append(True, h[1:] != h[:-1])
        a, b = np.searchsorted(first, (base, base + len(h)))
        new[first[a:b] - base] = True
        a, b = np.searchsorted(last, (base, base + len(h)))
        new[last[a:b] - base] = True
        at = np.flatnonzero(new)
        starts.append(at + base)
        anchors.append(h[at])
    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    part = np.searchsorted(first, starts, side="right") - 1
    inside = (part >= 0) & (starts < last[part]) if len(first) else np.zeros(len(starts), bool)
    lengths = np.diff(starts, append=max(len(text) - min_bytes + 1, 0))
    starts, lengths, anchors, part = starts[inside], lengths[inside], anchors[inside], part[inside]
    # Steps end anywhere: what they cut apart is one run.
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (part[1:] != part[:-1]))[:len(starts)]
    heads = np.flatnonzero(new)
    lengths = np.add.reduceat(lengths, heads) if len(heads) else lengths
    return starts[heads], lengths, B.spread(anchors[heads]), doc[part[heads]]


def _anchors(text: bytes, base: int, count: int, grams: int) -> np.ndarray:
    """For ``count`` string starts from ``base`` on, the smallest hash of the ``grams`` short grams from there."""
    words = np.ndarray((count + grams + 7,), "<u8", text, base, (1,)).copy()
    h = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x165667B19E3779F9)
    h += words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    step = 1
    while step * 2 <= grams:
        h = np.minimum(h[:-step], h[step:])
        step *= 2
    return np.minimum(h[:step - grams], h[grams - step:]) if step < grams else h


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _numbered(texts: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each text; new ones get the next numbers."""
    return np.array([numbers.setdefault(x, len(numbers)) for x in texts], np.int64)


class _Stretches:
    """The distinct texts under shared anchors in one block, and where they lie."""

    def __init__(self, datas: list[bytes], ids: np.ndarray, answers: pa.Table, min_bytes: int, buckets: int):
        known = np.unique(np.concatenate([np.empty(0, "u8"), *map(B.array, answers.column("keys").to_pylist())]))
        self.ids, self.min_bytes = ids, min_bytes
        text, self.bounds = _joined(datas if len(known) else [])
        starts, lengths, keys, doc = anchor_runs(text, self.bounds, min_bytes)
        keys &= ~np.uint64(1)
        order = np.argsort(keys)  # sorted keys are looked up much faster
        hit = np.zeros(len(keys), bool)
        if len(known):
            hit[order] = known[np.minimum(np.searchsorted(known, keys[order]), len(known) - 1)] == keys[order]
        self.at, self.doc, keys = starts[hit], doc[hit], keys[hit]
        ends = self.at + lengths[hit] + (min_bytes - 1)
        numbers: dict[bytes, int] = {}
        self.number = _numbered([text[a:b] for a, b in zip(self.at.tolist(), ends.tolist())], numbers)
        self.texts = list(numbers)
        # Documents come by id, so that the first place of a text has its smallest.
        new = np.flatnonzero(np.diff(np.maximum.accumulate(self.number), prepend=-1)) if len(self.number) else self.number
        self.smallest, self.windows = ids[self.doc[new]], lengths[hit][new]
        owners = B.bucket_of(keys[new], buckets)
        self.order = np.argsort(owners, kind="stable")
        self.owners = owners[self.order]

    def _by_owner(self):
        cuts = [0, *(np.flatnonzero(np.diff(self.owners)) + 1).tolist(), len(self.owners)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield int(self.owners[a]), self.order[a:b]

    def rows(self, block: int):
        for owner, own in self._by_owner():
            head = np.stack((self.windows[own] + self.min_bytes - 1, self.smallest[own]), axis=1).astype("<i8")
            yield {"bucket": owner, "block": block, "keys": head.tobytes(),
                   "extra": b"".join([self.texts[k] for k in own.tolist()])}

    def removed(self, answers: pa.Table) -> dict[int, np.ndarray]:
        """By document, which of its bytes lie in a string that a smaller id holds."""
        told = {}
        for bucket, lengths, values in zip(*(answers.column(c).to_pylist() for c in ("bucket", "keys", "extra"))):
            if bucket >= 0:
                told[bucket] = np.repeat(B.array(values, "<i8"), B.array(lengths, "<i8"))
        if not told:
            return {}
        values = np.concatenate([told.pop(owner) for owner, _ in self._by_owner()])
        windows = self.windows[self.order]
        starts = np.cumsum(windows) - windows
        first, low, high = (np.empty(len(windows), np.int64) for _ in range(3))
        first[self.order] = starts
        low[self.order], high[self.order] = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)

        # Where removed strings begin and end; a byte is removed while more have begun than ended.
        change = np.zeros(self.bounds[-1] + 1, np.int32)
        own, k = self.ids[self.doc], self.number
        whole = high[k] < own
        np.add.at(change, self.at[whole], 1)
        np.add.at(change, self.at[whole] + self.windows[k[whole]] + self.min_bytes - 1, -1)
        partly = np.flatnonzero((low[k] < own) & ~whole)
        for some in np.array_split(partly, self.windows[k[partly]].sum() // _PIECE + 1):
            many = self.windows[k[some]]
            begun = _ranges(self.at[some], many)[values[_ranges(first[k[some]], many)] < np.repeat(own[some], many)]
            np.add.at(change, begun, 1)
            np.add.at(change, begun + self.min_bytes, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        return {i: gone[self.bounds[i]:self.bounds[i + 1]] for i in np.unique(self.doc[low[k] < own]).tolist()}


def _compare(group: pa.Table, min_bytes: int):
    """For each string start that blocks sent, the smallest id of a document that holds the string."""
    numbers: dict[bytes, int] = {}
    sent, docs = [], []
    for block, head, text in zip(*(group.column(c).to_pylist() for c in ("block", "keys", "extra"))):
        size, doc = B.array(head, "<i8").reshape(-1, 2).T
        ends = np.cumsum(size)
        sent.append((block, _numbered([text[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())], numbers)))
        docs.append(doc)
    least = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(least, np.concatenate([own for _, own in sent]), np.concatenate(docs))
    sizes = np.array([len(x) for x in numbers], np.int64)
    text = np.frombuffer(b"".join(numbers), np.uint8)
    del numbers
    windows = sizes - min_bytes + 1
    ends = np.cumsum(sizes)
    edges = np.zeros(len(text) + 1, np.int8)
    edges[ends - sizes] += 1
    edges[ends - sizes + windows] -= 1
    wanted = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    order = suffix_array(text, wanted, min_bytes)
    heads = np.flatnonzero(common_prefixes(text, order, min_bytes) < min_bytes)
    smallest = np.minimum.reduceat(np.repeat(least, sizes)[order], heads)
    value = np.zeros(len(text), np.int64)
    value[order] = np.repeat(smallest, np.diff(heads, append=len(order)))
    bucket = group.column("bucket")[0].as_py()
    for block, own in sent:
        values = value[_ranges((ends - sizes)[own], windows[own])]
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(values)) + 1))
        yield {"bucket": bucket, "block": block, "extra": values[cuts].astype("<i8").tobytes(),
               "keys": np.diff(cuts, append=len(values)).astype("<i8").tobytes()}
