"""Exchange packed arrays between blocks of documents and buckets of content keys.

Searches for repeated content run in supersteps.  Documents are cut into blocks of
consecutive ids.  Each block sends its content keys, as packed arrays, to the buckets that
own them; a bucket compares what all blocks sent and answers each block.  One exchange of
the texts serves every superstep, and a shuffled row holds thousands of keys.  A key is sent
once per block however often it occurs there, so frequent content stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.columns import return_memory

#: Bytes of text in a block; a task holds one block at a time.
BLOCK_BYTES = 8 << 20

#: Stands for a null id; sorts before every other.
NO_ID = -(1 << 63)

#: Rows exchanged between blocks and buckets: sorted keys and what goes with them.
PACKED = "bucket int, block int, keys binary, extra binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("block", pa.int32()),
                    ("keys", pa.binary()), ("extra", pa.binary())])


def id_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Documents as ``block``, ``id``, ``data`` (UTF-8) and ``row`` (the other columns); and the number of blocks.

    A lower id never lies in a later block.  Bounds are quantiles of the ids by size, so that a block
    holds at most about twice the mean number of bytes, or one text of any length with its
    neighbours.  Rows with one id lie in one block.  A null id becomes ``NO_ID``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"),
                       F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(f"`{text_col}`").cast("binary").alias("data"))
    found = docs.agg(F.sum(F.octet_length("data")).alias("size"), F.count("*").alias("rows")).first()
    size = found["size"] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES + 1)
    # An id counts once, and again for each mean text size that its text is long.
    more = F.floor(F.coalesce(F.octet_length("data"), F.lit(0)) / max(1, size // max(1, found["rows"])))
    sizes = docs.select("id", F.explode(F.sequence(F.lit(0).cast("long"), more)))
    cuts = sizes.agg(F.percentile_approx("id", [i / n for i in range(1, n)] or [0.5], max(10_000, 10 * n))).first()[0]
    bounds = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right").astype(np.int32))

    return docs.withColumn("block", block("id")), n


def original(df: DataFrame, names: list[str], text_col: str, *results: str) -> DataFrame:
    """The columns ``names`` that ``id_blocks`` took apart, followed by ``results``."""
    return df.select(*[F.col("data").cast("string").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in names],
                     *results)


def pack(keys: np.ndarray, block: int, buckets: int, extra: np.ndarray | None = None) -> Iterator[dict]:
    """Split ascending 64-bit ``keys`` (and equally long ``extra``) by the bucket that owns them."""
    owner = bucket_of(keys, buckets)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(owner)) + 1, [len(keys)]))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b > a:
            yield {"bucket": int(owner[a]), "block": block, "keys": keys[a:b].tobytes(),
                   "extra": b"" if extra is None else extra[a:b].tobytes()}


def answer_shared(group: pa.Table) -> Iterator[dict]:
    """Tell each block which of the keys it sent occur elsewhere too, or more than once in it.

    The lowest bit of a key says that it occurs more than once in its block.  Answers have
    bucket -1.
    """
    one = np.uint64(1)
    sent = [array(x) for x in group.column("keys").to_pylist()]
    keys = np.concatenate(sent)
    known, count = np.unique(keys & ~one, return_counts=True)
    known = np.union1d(known[count > 1], keys[(keys & one) == one] & ~one)
    for block, own in zip(group.column("block").to_pylist(), sent):
        own = np.intersect1d(own & ~one, known, assume_unique=True)
        if len(own):
            yield {"bucket": -1, "block": block, "keys": own.tobytes(), "extra": b""}


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Owners of evenly spread 64-bit keys; ascending with the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def table(rows: Iterator[dict] | list[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=_ARROW)


def array(value: bytes, dtype: str = "<u8") -> np.ndarray:
    return np.frombuffer(value, dtype)


def spread(hashes: np.ndarray) -> np.ndarray:
    """A bijective mix that makes all 64 bits of a hash, or of a minimum of hashes, even."""
    h = hashes.astype(np.uint64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h


def ordered(group: pa.Table) -> tuple[pa.Table, np.ndarray, list[bytes]]:
    """A block by id, then text, with its ids and texts: the same order at every superstep."""
    group = group.sort_by([("id", "ascending"), ("data", "ascending")])
    return group, group.column("id").to_numpy(), texts(group)


def texts(group: pa.Table) -> list[bytes]:
    """The texts of a block, after the memory of the block before is given back."""
    return_memory()
    return [x or b"" for x in group.column("data").to_pylist()]
