"""Centroid clustering of vectors that are stored as codes into dictionaries of subvectors.

Vectors become integers, so every sum is exact and no result depends on how the rows are spread.
Each segment of vectors is dictionary-encoded without loss: its dimensions are cut into blocks,
each distinct subvector of a block is stored once, and a vector becomes a row of codes.  A round
measures each stored subvector against every centroid once and adds up the distances by code;
new centroids come from counting codes.  A round exchanges one row per cluster and segment, and
the driver sees one row per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerofeed.session import run_dir

#: Vectors in a segment, at most; a code therefore fits in 16 bits.
SEGMENT = 1 << 16

#: Dimensions in a block; a wider block has more distinct subvectors.
WIDTH = 2

CLUSTERS = "cluster int, centroid array<bigint>, vectors bigint, inertia bigint"


class Clustering(NamedTuple):
    vectors: DataFrame  #: each vector's id, ``cluster`` and squared ``distance`` to its centroid
    clusters: DataFrame  #: one row per cluster, with the columns of ``CLUSTERS``


def cluster_vectors(df: DataFrame, id_col: str, vector_col: str, size: int, clusters: int = 16, rounds: int = 3,
                    scale: float = 64, seed: int = 1) -> Clustering:
    """Cluster vectors of ``size`` components around centroids, by squared Euclidean distance.

    A component x counts as the integer floor(scale * x).  Vectors of another size are left out,
    as are those with a component that is null, not finite, or too large for exact distances
    (over 2**30 / sqrt(size) once scaled).  The vectors whose hashed ids come first are the first
    centroids; a null id comes last, ties go by the vector.  With fewer vectors than ``clusters``
    there are fewer clusters.  A vector equally near to several centroids goes to the smallest
    number, and a cluster that loses all its vectors keeps its centroid.  Rows that repeat an id
    are vectors of their own; an empty table has no clusters.
    """
    scaled = F.transform(F.col(f"`{vector_col}`").cast("array<double>"), lambda x: x * scale)
    largest = 2 ** 30 / size ** 0.5
    kept = df.select(F.col(f"`{id_col}`").alias("id"), scaled.alias("scaled")).filter(
        (F.size("scaled") == size) & F.forall("scaled", lambda x: F.abs(x) <= largest)
    ).select("id", F.transform("scaled", lambda x: F.floor(x)).alias("vector"))

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(key.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)

    folder = run_dir(df.sparkSession, "vectors")
    _encoded(kept).write.parquet(folder)
    segments = df.sparkSession.read.parquet(folder)
    for _ in range(rounds):
        for c in _totals(segments, centroids):
            centroids[c.cluster] = [total // c.vectors for total in c.totals]
    found = {c.cluster: c for c in _totals(segments, centroids)}
    rows = [(k, centroid.tolist(), found[k].vectors if k in found else 0, found[k].inertia if k in found else 0)
            for k, centroid in enumerate(centroids)]
    return Clustering(_assigned(segments, centroids, id_col), df.sparkSession.createDataFrame(rows, CLUSTERS))


def _encoded(vectors: DataFrame) -> DataFrame:
    """Segments of ``id`` and ``vector``: the ids, and per block of dimensions its subvectors and codes."""
    schema = T.StructType([T.StructField("ids", T.ArrayType(vectors.schema["id"].dataType)),
                           *T.StructType.fromDDL("subvectors array<binary>, codes array<binary>").fields])
    arrow = to_arrow_schema(schema)

    def segment(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, lists = (table.column(k).chunk(0) for k in (0, 1))
        made = [_dictionary(block) for block in _blocks(lists.flatten().to_numpy().reshape(len(lists), -1))]
        columns = [[[array.tobytes() for array in arrays]] for arrays in zip(*made)]
        ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids).cast(arrow.field("ids").type)
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(c, arrow.field(k + 1).type) for k, c in enumerate(columns))], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, SEGMENT):
                batch = whole.slice(at, SEGMENT)
                if rows + batch.num_rows > SEGMENT:
                    yield segment(waiting)
                    waiting, rows = [], 0
                waiting.append(batch)
                rows += batch.num_rows
        if rows:
            yield segment(waiting)

    return vectors.mapInArrow(run, schema)


def _blocks(vectors: np.ndarray) -> list[np.ndarray]:
    """Cut the last axis into blocks of dimensions."""
    return [vectors[..., at:at + WIDTH] for at in range(0, vectors.shape[-1], WIDTH)]


def _dictionary(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a block, and each row's code among them."""
    codes = np.zeros(len(block), np.int64)
    for column in block.T:
        values, places = np.unique(column, return_inverse=True)
        _, first, codes = np.unique(codes * len(values) + places, return_index=True, return_inverse=True)
    return np.ascontiguousarray(block[first]), codes.astype(np.uint16)


def _nearest(subvectors: list[np.ndarray], codes: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance."""
    distances = np.zeros((len(codes[0]), len(centroids)), np.int64)
    for known, code, centre in zip(subvectors, codes, _blocks(centroids)):
        distances += ((known[:, None] - centre) ** 2).sum(axis=2)[code]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def _read(segments: pa.RecordBatch, dimensions: int) -> Iterator[tuple[pa.Array, list[np.ndarray], list[np.ndarray]]]:
    widths = [block.size for block in _blocks(np.zeros(dimensions))]
    for k in range(segments.num_rows):
        ids, subvectors, codes = (segments.column(name)[k].values for name in ("ids", "subvectors", "codes"))
        yield (ids, [np.frombuffer(s.as_buffer(), np.int64).reshape(-1, width) for s, width in zip(subvectors, widths)],
               [np.frombuffer(c.as_buffer(), np.uint16) for c in codes])


def _totals(segments: DataFrame, centroids: np.ndarray) -> list:
    """Per cluster that has vectors: their number, their componentwise sums and the sum of their distances."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, subvectors, codes in _read(batch, dimensions):
                nearest, distance = _nearest(subvectors, codes, centroids)
                counts = [np.bincount(nearest * len(known) + code, minlength=k * len(known)).reshape(k, -1)
                          for known, code in zip(subvectors, codes)]
                totals = np.hstack([count @ known for count, known in zip(counts, subvectors)])
                inertia = np.zeros(k, np.int64)
                np.add.at(inertia, nearest, distance)
                used = np.flatnonzero(counts[0].sum(axis=1))
                yield pa.RecordBatch.from_pydict({
                    "cluster": pa.array(used, pa.int32()), "vectors": counts[0].sum(axis=1)[used],
                    "inertia": inertia[used], "totals": pa.array(totals[used].tolist(), pa.list_(pa.int64()))})

    parts = segments.mapInArrow(run, "cluster int, vectors bigint, inertia bigint, totals array<bigint>")
    return parts.groupBy("cluster").agg(
        F.sum("vectors").alias("vectors"), F.sum("inertia").alias("inertia"),
        F.array(*[F.sum(F.col("totals")[d]) for d in range(dimensions)]).alias("totals")).collect()


def _assigned(segments: DataFrame, centroids: np.ndarray, id_col: str) -> DataFrame:
    schema = T.StructType([T.StructField(id_col, segments.schema["ids"].dataType.elementType),
                           *T.StructType.fromDDL("cluster int, distance bigint").fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, *encoded in _read(batch, centroids.shape[1]):
                nearest, distance = _nearest(*encoded, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], names=names)

    return segments.mapInArrow(run, schema)
