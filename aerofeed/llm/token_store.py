"""Token ids on disk: raw payloads in shards, with constant-time access by document id.

A shard holds the documents of a range of ids, in order: their ids back to back as unsigned
integers, and an index.  A minimal perfect hash maps a document's key to its row; a stored
fingerprint tells keys that the shard does not hold.  ``shards`` beside the files is a Parquet
table with each shard's name, key range, and numbers of documents and ids.

    payload | arrays of the index | JSON: type of the ids, place and type of each array | its length (8 bytes)
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerofeed.llm import key_index
from aerofeed.llm.blocks import NO_ID
from aerofeed.llm.columns import slices
from aerofeed.llm.files import new_file, open_file

#: Text in a shard, about.
SHARD_BYTES = 64 << 20
#: Distinct words whose ids a Python worker remembers, from one task to the next.
REMEMBERED = 1_000_000

_SHARDS = "shard int, file string, first_key bigint, last_key bigint, n_docs bigint, n_ids bigint"


class _WordIds(dict):
    """The ids of words as bytes, each encoded by the ``tokenizers`` library when first asked for."""

    def __init__(self, library: Tokenizer, dtype: str):
        super().__init__()
        self._library, self._dtype = library, np.dtype(dtype)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encoded(word)
        return ids

    def encoded(self, text: str) -> bytes:
        # Of a batch, unlike of a single text, the library works out no offsets.
        ids = self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, self._dtype).tobytes()


class TextEncoder:
    """The ids that a byte-level tokenizer file gives a text, looked up word by word.

    Words are encoded once and remembered.  A text is cut only where the tokenizer always cuts: at
    single blanks and line ends, and around lone marks.
    """

    _spaces = re.compile(r"\s\s|[^\S \n]|\0")
    _marks = re.compile(r"[.,](?:[^\w\s]|_)|(?:[^\w\n]|_)[.,]")
    _plain_pairs = ("  ", " \n", "\n ", "\n\n", "..", ".,", ",.", ",,", " .", " ,")

    def __init__(self, path: str, dtype: str | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        library = Tokenizer.from_file(path)
        self.dtype = dtype or ("<u2" if max(library.get_vocab().values()) < 1 << 16 else "<u4")
        self._ids = _WordIds(library, self.dtype)

    def encode(self, text: str) -> bytes:
        # Texts of letters, digits, blanks, full stops and commas need no search by pattern.
        plain = (all(c.isalnum() or c in " \n.," for c in set(text))
                 and not any(pair in text for pair in self._plain_pairs))
        if not plain and self._spaces.search(text):
            return self._ids.encoded(text)
        if plain or not self._marks.search(text):
            text = text.replace(".", "\0.\0").replace(",", "\0,\0")
        return b"".join(map(self._ids.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode all texts into a new store in ``folder``, each followed by ``end_id``.

    Documents are in ascending order of their ids; null ids come first, equal ids in the order
    of a hash of their texts.  A null text counts as empty.  Other columns are not stored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES + 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        keys, sizes, name = [np.empty(0, np.int64)], [0], f"part-{number:06d}.ids"
        with new_file(f"{folder}/{name}") as out:
            for batch in batches:
                for part in slices(batch, "text"):
                    keys.append(part.column("key").to_numpy())
                    for text in part.column("text").to_pylist():
                        data = encoder.encode(text) + end
                        out.write(data)
                        sizes.append(len(data) // len(end))
            keys = np.concatenate(keys)
            _write_index(out, keys, np.cumsum(sizes, dtype=np.int64), encoder.dtype)
        if len(keys):
            yield pa.RecordBatch.from_pylist([{"shard": number, "file": name, "first_key": int(keys[0]), "last_key":
                                               int(keys[-1]), "n_docs": len(keys), "n_ids": sum(sizes)}], schema=pa.schema(
                [("shard", pa.int32()), ("file", pa.string()), ("first_key", pa.int64()), ("last_key", pa.int64()),
                 ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    shards = docs.repartitionByRange(n, "key", "tie").sortWithinPartitions("key", "tie").mapInArrow(write, _SHARDS)
    shards.write.parquet(f"{folder}/shards")


def _write_index(out: pa.NativeFile, keys: np.ndarray, ends: np.ndarray, dtype: str) -> None:
    distinct, rows = np.unique(keys, return_index=True)
    levels, bits, before = key_index.build(distinct)
    slot = key_index.find((levels, bits, before), distinct)
    row, prints = np.empty(len(distinct), "<u4"), np.empty(len(distinct), "<u4")
    row[slot], prints[slot] = rows, _fingerprint(distinct)
    places = {}
    for name, values in {"keys": keys, "ends": ends, "levels": levels, "bits": bits, "before": before, "row": row,
                         "prints": prints}.items():
        places[name] = [out.tell(), values.dtype.str, len(values)]
        out.write(values.tobytes())
    head = json.dumps({"ids": dtype, "arrays": places}).encode()
    out.write(head + len(head).to_bytes(8, "little"))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return key_index.key_hash(keys, 1 << 20).astype("<u4")


class Shard:
    """An open shard."""

    def __init__(self, uri: str):
        self._file = open_file(uri)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "little")
        head = json.loads(self._file.read_at(length, size - 8 - length))
        self._dtype = np.dtype(head["ids"])
        arrays = {name: np.frombuffer(self._file.read_at(n * np.dtype(kind).itemsize, at), kind)
                  for name, (at, kind, n) in head["arrays"].items()}
        self.keys, self._ends, self._row, self._prints = (arrays[k] for k in ("keys", "ends", "row", "prints"))
        self._index = arrays["levels"], arrays["bits"], arrays["before"]

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The first row of each key, -1 where the shard has none."""
        slot = key_index.find(self._index, keys)
        held = slot >= 0
        held[held] = self._prints[slot[held]] == _fingerprint(keys[held])
        rows = np.full(len(keys), -1, np.int64)
        rows[held] = self._row[slot[held]]
        return rows

    def span(self, row: int) -> tuple[int, int]:
        return int(self._ends[row]), int(self._ends[row + 1])

    def ids(self, row: int) -> bytes:
        """A document's ids as little-endian unsigned 32-bit integers."""
        a, b = self.span(row)
        size = self._dtype.itemsize
        return np.frombuffer(self._file.read_at((b - a) * size, a * size), self._dtype).astype("<u4").tobytes()


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 64
        if size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a store: ``doc_id``, ``start`` (ids before it in the store) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards")
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", "file", F.coalesce(before, F.lit(0)).alias("before"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(f"{folder}/{row['file']}")
                _, first, number = np.unique(shard.keys, return_index=True, return_inverse=True)
                repeat = np.arange(len(shard.keys)) - first[number]
                for key, at in zip(shard.keys.tolist(), (shard.rows(shard.keys) + repeat).tolist()):
                    yield None if key == NO_ID else key, row["before"] + shard.span(at)[0], shard.ids(at)

    n = max(1, shards.count())
    return shards.repartition(n, "shard").mapInArrow(lambda b: _batches(documents(b), schema),
                                                     "doc_id bigint, start bigint, ids binary")


def find_tokens(keys: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The ids of some documents: ``doc_id`` and ``ids``, one row per distinct id that the store holds.

    Of documents with equal ids it gives the first.
    """
    spark = keys.sparkSession
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards").orderBy("shard").toPandas()
    last, files = shards["last_key"].to_numpy(np.int64), shards["file"].tolist()
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    @F.pandas_udf("int")
    def shard_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(last, key.to_numpy()).astype(np.int32))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number, shard = -1, None
        for batch in batches:
            for own in np.unique(batch.column("shard").to_numpy()).tolist():
                if own != number:
                    number, shard = own, Shard(f"{folder}/{files[own]}")
                wanted = batch.column("key").to_numpy()[batch.column("shard").to_numpy() == own]
                for key, row in zip(wanted.tolist(), shard.rows(wanted).tolist()):
                    if row >= 0:
                        yield key, shard.ids(row)

    keys = keys.select(F.col(id_col).cast("long").alias("key")).filter("key is not null").distinct()
    keys = keys.withColumn("shard", shard_of("key")).filter(F.col("shard") < len(files))
    return (keys.repartition("shard").sortWithinPartitions("shard", "key")
            .mapInArrow(lambda b: _batches(found(b), schema), "doc_id bigint, ids binary"))
