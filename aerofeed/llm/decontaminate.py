"""Find passages of benchmark items in documents.

A set join with prefix filtering: a document holds an item's window only if it holds all its
words, so one word per window suffices to find the places to look at.  That is the window's
rarest word in the documents.  Its position in the window and the lengths of both texts bound
where the window can start; there the words are compared.

Items are not limited in number: their windows stay in a Spark table.  Tasks that read documents
only hold a bit filter of bounded size, which says where a window may start.  The few documents with
such places are stored, and their windows are joined with those of the items word by word.
Documents are read three times, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from xxhash import xxh64_intdigest

from aerofeed.llm.columns import append_columns, return_memory, slices
from aerofeed.session import cut_lineage

SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
RESULTS = f"n_words bigint, hits {SPANS.simpleString()}, items array<string>"

#: Bits of the filter for each window of an item, and bits at most (64 MB).  A fuller filter names
#: more places to compare, but misses none.
BITS, MOST_BITS = 64, 1 << 29

#: Bits that a whole window sets in the filter.
_PROBES = 6

#: Words are counted by the first 16 bits of their hashes.
_COUNTERS = 16

#: Text of documents that a task splits into words at a time.
_TEXT_BYTES = 1 << 20

#: Windows in a batch of rows.
_ROWS = 20_000

#: Odd multipliers that spread hashes.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

#: Lower-cases A-Z and blanks ASCII that is neither a letter nor a digit.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), ASCII digits and any non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to each document.

    ``hits`` are the ranges of words that lie in some ``window`` consecutive words of an item,
    ``items`` the sorted ids (as text, null as empty) of these items.  An item with fewer words
    counts as one window; an item or document without words matches nothing.  Columns named like
    a result are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).alias("text"))
    windows = cut_lineage(_item_windows(items, _word_counts(docs, text_col), window))
    marked = _mark_places(docs, text_col, windows)
    names = marked.columns
    clean = marked.filter(F.size("hits") == 0)
    # Row numbers are read back from storage, so they stay the same for both uses.
    marked = cut_lineage(marked.filter(F.size("hits") > 0).select(F.monotonically_increasing_id().alias("id"),
                                                                  F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")))
    places = _passages(marked.select("id", F.col(f"row.`{text_col}`").alias("text"), "row.hits"))
    held = places.join(windows.select("passage", "item"), "passage").groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    held = held.select("id", _merged("spans.start", "spans.end").alias("hits"), "items")
    new = {"hits": F.coalesce("hits", F.array().cast(SPANS)), "items": F.coalesce("items", F.array().cast("array<string>"))}
    found = marked.join(held, "id", "left").select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in names])
    return clean.union(found)


def _hashes(texts: list[list[bytes]]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, chain.from_iterable(texts)), "<u8", sum(map(len, texts)))


def _word_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How many words of all documents have a hash that starts with each 16 bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << _COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text", _TEXT_BYTES):
                h = _hashes([words(t) for t in part.column("text").to_pylist()])
                found += np.bincount((h >> np.uint64(64 - _COUNTERS)).view(np.int64), minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(found[used])], names=["slot", "n"])
        return_memory()

    counted = docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "slot bigint, n bigint")
    return _array(counted.groupBy("slot").agg(F.sum("n").alias("n")), 1 << _COUNTERS)


def _array(values: DataFrame, size: int) -> np.ndarray:
    """An array of ``size`` from rows of position and value."""
    rows, out = values.toArrow(), np.zeros(size, np.int64)
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out


def _item_windows(items: DataFrame, counts: np.ndarray, window: int) -> DataFrame:
    """Distinct windows of each item: their words (``passage``), how many (``size``), their hash
    (``sign``), and the hash and position of the rarest word (``word``, ``at``).

    Windows with a word that no document has are left out.
    """
    spread = items.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text")):
                own = words(text.as_py())
                if not own:
                    continue
                size, h = min(window, len(own)), _hashes([own])
                often = spread.value[h >> np.uint64(64 - _COUNTERS)]
                rank = np.empty(len(h), np.int64)
                rank[np.lexsort((h, often))] = np.arange(len(h))
                for first in range(0, len(own) - size + 1, _ROWS):
                    part = rank[first:first + _ROWS + size - 1]
                    at = np.lib.stride_tricks.sliding_window_view(part, size).argmin(axis=1)
                    starts = first + np.arange(len(at))
                    kept = often[starts + at] > 0
                    starts, at = starts[kept], at[kept]
                    yield pa.RecordBatch.from_pydict({
                        "item": pa.array([item] * len(at), pa.string()),
                        "passage": pa.array([b" ".join(own[k:k + size]) for k in starts.tolist()], pa.binary()),
                        "size": np.full(len(at), size, np.int32), "sign": _sign(h, starts, size).view(np.int64),
                        "word": h[starts + at].view(np.int64), "at": at.astype(np.int32)})
        return_memory()

    made = items.mapInArrow(cut, "item string, passage binary, size int, sign bigint, word bigint, at int")
    return made.dropDuplicates(["passage", "item"])


def _sign(h: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``size`` words that begin at ``starts``."""
    sign = np.full(len(starts), size, np.uint64)
    for k in range(size):
        sign = (sign ^ (sign >> np.uint64(29))) * _MIX[0] + h[starts + k]
    return sign


def _salt(values: np.ndarray) -> np.ndarray:
    return (values + np.uint64(1)) * _MIX[1]


def _bits(keys: np.ndarray, bits: int, *salt: int) -> np.ndarray:
    """Places of hashes in a filter of 2 ** ``bits`` bits."""
    for value in salt:
        keys = keys ^ _salt(np.array([value], np.uint64))
    return (keys ^ (keys >> np.uint64(32))) * _MIX[0] >> np.uint64(64 - bits)


def _filter(windows: DataFrame, bits: int) -> np.ndarray:
    """The filter: bits for the rarest words, for these at their positions, and for whole windows."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << bits - 6, np.uint64)
        for batch in batches:
            sign, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("sign", "word"))
            at, size = (batch.column(c).to_numpy().astype(np.uint64) for c in ("at", "size"))
            whole = (_bits(sign, bits, k) for k in range(_PROBES))
            for place in (_bits(word, bits), _bits(word ^ _salt(at) ^ _salt(size), bits), *whole):
                np.bitwise_or.at(found, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(found[used].view(np.int64))], names=["slot", "n"])
        return_memory()

    filled = windows.select("sign", "word", "at", "size").mapInArrow(fill, "slot bigint, n bigint")
    return _array(filled.groupBy("slot").agg(F.bit_or("n").alias("n")), 1 << bits - 6).view(np.uint64)


def _mark_places(docs: DataFrame, text_col: str, windows: DataFrame) -> DataFrame:
    """Add ``n_words``, the places where a window of an item may lie as ``hits``, and empty ``items``."""
    bits = int(min(MOST_BITS, max(1 << 16, 2 * BITS * windows.count()))).bit_length() - 1
    spread = docs.sparkSession.sparkContext.broadcast(_filter(windows, bits))
    shapes = [(r["at"], r["size"]) for r in windows.select("at", "size").distinct().collect()]  # at most window ** 2

    def start():
        known = spread.value

        def has(places: np.ndarray) -> np.ndarray:
            return (known[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)

        def run(texts: list[str | None]) -> list[list]:
            split = [words(t) for t in texts]
            h, n = _hashes(split), np.array([len(own) for own in split], np.int64)
            after = np.cumsum(n)
            rare = np.flatnonzero(has(_bits(h, bits)))
            h_rare = h[rare]
            hits: list[list[dict[str, int]]] = [[] for _ in texts]
            for at, size in shapes:
                begin = rare[has(_bits(h_rare, bits, at, size))] - at
                doc = np.searchsorted(after, begin + at, side="right")
                begin, doc = (x[(begin >= (after - n)[doc]) & (begin + size <= after[doc])] for x in (begin, doc))
                sign = _sign(h, begin, size)
                for k in range(_PROBES):
                    same = has(_bits(sign, bits, k))
                    begin, doc, sign = begin[same], doc[same], sign[same]
                for k, a in zip(doc.tolist(), (begin - (after - n)[doc]).tolist()):
                    hits[k].append({"start": a, "end": a + size})
            return [n.tolist(), hits, [[] for _ in texts]]
        return run

    return append_columns(docs, text_col, RESULTS, start, most_bytes=_TEXT_BYTES)


def _passages(marked: DataFrame) -> DataFrame:
    """The words at each marked place of a document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, hits in zip(*(batch.column(c) for c in ("id", "text", "hits"))):
                own, spans = words(text.as_py()), [(s["start"], s["end"]) for s in hits.as_py()]
                for k in range(0, len(spans), _ROWS):
                    part = spans[k:k + _ROWS]
                    yield pa.RecordBatch.from_pydict({
                        "id": [row.as_py()] * len(part), "start": pa.array([a for a, _ in part], pa.int32()),
                        "end": pa.array([b for _, b in part], pa.int32()), "passage": [b" ".join(own[a:b]) for a, b in part]})
        return_memory()

    return marked.mapInArrow(cut, "id bigint, start int, end int, passage binary")


@F.pandas_udf(SPANS)
def _merged(starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Join ranges that overlap or touch; they come in ascending order."""
    def one(spans: Iterator[tuple[int, int]]) -> list[dict[str, int]]:
        merged: list[dict[str, int]] = []
        for a, b in spans:
            if merged and a <= merged[-1]["end"]:
                merged[-1]["end"] = max(int(b), merged[-1]["end"])
            else:
                merged.append({"start": int(a), "end": int(b)})
        return merged
    return pd.Series([one(zip(a, b)) for a, b in zip(starts, ends)])
