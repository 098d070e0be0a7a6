"""Remove passages of words that occur earlier in the corpus.

A window of ``window`` words goes where the same words also start earlier: in a document with
a smaller id, or before it in the same document.  Three supersteps over blocks of documents
(see ``blocks``) compare all windows:

1. Recompression names runs and pairs of words for some rounds, so that equal passages hold
   equal symbols.  Buckets find the symbols that occur more than once.
2. A window that determines a symbol occurring only once is itself unique.  Blocks send the
   128-bit names of all other windows, each once; buckets tell each block which of them an
   earlier block holds.
3. Blocks cut these windows, and those that repeat inside the block, from their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from aerofeed.llm import blocks as B
from aerofeed.llm.columns import result_schema, without_results
from aerofeed.llm.recompression import recompress, window_names

RESULTS = "n_words bigint, n_removed bigint, kept string"
_ROUNDS = 4
_ONE = np.uint64(1)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one space).

    Words are separated by ASCII white space and compared as they are; a null text has none.
    A null id counts as smaller than any other; documents with equal ids come in the order of
    their texts.  All rows with one id are handled by one task.  Columns named like a result
    are replaced.
    """
    docs = without_results(docs, RESULTS)
    texts, n = B.id_blocks(docs, id_col, text_col)
    schema = result_schema(texts.select("row", "data"), RESULTS)

    def symbols(group: pa.Table) -> pa.Table:
        _, _, datas = B.ordered(group)
        names, count = np.unique(B.spread(_Words(datas).symbols().name) & ~_ONE, return_counts=True)
        return B.table(B.pack(names | (count > 1), group.column("block")[0].as_py(), n))

    def shared(group: pa.Table) -> pa.Table:
        return B.table(B.answer_shared(group))

    def windows(group: pa.Table, answers: pa.Table) -> pa.Table:
        if not group.num_rows or not answers.num_rows:
            return B.table([])
        _, _, datas = B.ordered(group)
        first, second, _, heads = _Words(datas).repeated(answers, window)
        return B.table(B.pack(first[heads], answers.column("block")[0].as_py(), n, second[heads]))

    def earlier(group: pa.Table) -> pa.Table:
        return B.table(_held_earlier(group))

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        group, _, datas = B.ordered(group)
        words = _Words(datas)
        gone = np.zeros(len(words.names) + 1, np.int32)
        told = {bucket: np.unpackbits(np.frombuffer(bits, np.uint8)) for bucket, bits
                in zip(answers.column("bucket").to_pylist(), answers.column("extra").to_pylist()) if bucket >= 0}
        if answers.num_rows:
            first, _, at, heads = words.repeated(answers.filter(pc.less(answers.column("bucket"), 0)), window)
            again = np.ones(len(at), bool)
            again[heads] = False
            owner = B.bucket_of(first[heads], n)
            before = np.zeros(len(heads), bool)
            for bucket, bits in told.items():
                a, b = np.searchsorted(owner, [bucket, bucket + 1])
                before[a:b] = bits[:b - a]
            again |= np.repeat(before, np.diff(heads, append=len(at)))
            np.add.at(gone, at[again], 1)
            np.add.at(gone, at[again] + window, -1)
        gone = np.cumsum(gone[:-1]) > 0
        counts, removed, kept = [], [], []
        for own, end in zip(words.words, words.ends.tolist()):
            mask = gone[end - len(own):end]
            lost = int(mask.sum())
            counts.append(len(own))
            removed.append(lost)
            kept.append(b" ".join([w for w, g in zip(own, mask.tolist()) if not g] if lost else own))
        out = group.select(["row", "data"])
        for name, values, kind in (("n_words", counts, pa.int64()), ("n_removed", removed, pa.int64()),
                                   ("kept", kept, pa.binary())):
            out = out.append_column(name, pa.array(values, kind))
        return out.set_column(4, "kept", out.column("kept").cast(pa.string()))

    known = texts.groupBy("block").applyInArrow(symbols, B.PACKED).groupBy("bucket").applyInArrow(shared, B.PACKED)
    sent = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(windows, B.PACKED)
    answers = sent.groupBy("bucket").applyInArrow(earlier, B.PACKED)
    done = texts.groupBy("block").cogroup(known.union(answers).groupBy("block")).applyInArrow(cut, schema)
    return B.original(done, docs.columns, text_col, "n_words", "n_removed", "kept")


class _Words:
    """The words of a block's documents in one row, with a barrier behind each document."""

    def __init__(self, datas: list[bytes]):
        self.words = [data.split() for data in datas]
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(sizes + 1) - 1
        self.barrier = np.zeros(int(sizes.sum()) + len(sizes), bool)
        self.barrier[self.ends] = True
        self.names = np.zeros(len(self.barrier), np.uint64)
        self.names[~self.barrier] = np.fromiter((xxh3_64_intdigest(w) for own in self.words for w in own), np.uint64,
                                                int(sizes.sum()))

    def symbols(self):
        return recompress(self.names, self.barrier, _ROUNDS)

    def repeated(self, answers: pa.Table, window: int):
        """Both names and starts of the windows that may repeat, in the names' order, and where each name begins."""
        known = np.unique(np.concatenate([np.empty(0, "u8"), *map(B.array, answers.column("keys").to_pylist())]))
        s = self.symbols()
        name = B.spread(s.name) & ~_ONE
        once = ~np.isin(name, known) & (s.high - s.low <= window) & ~self.barrier[s.start]
        n = len(self.names) - window + 1
        if n <= 0:
            return np.empty(0, "u8"), np.empty(0, "u8"), np.empty(0, np.int64), np.empty(0, np.int64)
        unique = np.zeros(len(self.names) + 2, np.int32)
        np.add.at(unique, np.maximum(s.high[once] - window, 0), 1)
        np.add.at(unique, s.low[once] + 1, -1)
        behind = np.concatenate(([0], np.cumsum(self.barrier)))
        at = np.flatnonzero((np.cumsum(unique)[:n] == 0) & (behind[window:] == behind[:n]))
        first, second = (window_names(self.names, window, seed)[at] for seed in (11, 12))
        first = B.spread(first)
        order = np.lexsort((at, second, first))
        first, second, at = first[order], second[order], at[order]
        new = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        heads = np.flatnonzero(np.concatenate(([True], new))) if len(at) else np.empty(0, np.int64)
        return first, second, at, heads


def _held_earlier(group: pa.Table):
    """For each window name that a block sent, one bit: whether an earlier block sent it too."""
    sent = [(block, B.array(a), B.array(b)) for block, a, b
            in zip(*(group.column(c).to_pylist() for c in ("block", "keys", "extra")))]
    sizes = [len(a) for _, a, _ in sent]
    first, second = np.concatenate([a for _, a, _ in sent]), np.concatenate([b for _, _, b in sent])
    block = np.repeat(np.array([b for b, _, _ in sent], np.int64), sizes)
    order = np.lexsort((block, second, first))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (first[order[1:]] == first[order[:-1]]) & (second[order[1:]] == second[order[:-1]])
    bucket, at = group.column("bucket")[0].as_py(), 0
    for (own, _, _), size in zip(sent, sizes):
        bits = again[at:at + size]
        at += size
        if bits.any():
            yield {"bucket": bucket, "block": own, "keys": b"", "extra": np.packbits(bits).tobytes()}
