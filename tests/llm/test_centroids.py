"""Clustering against plain integer arithmetic on made-up vectors."""

import hashlib
import math

import numpy as np

from aerofeed.llm import centroids
from aerofeed.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, size, k, rounds):
    def usable(v):
        return v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)

    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in rows if usable(v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vs in groups.items():
            centres[n] = [sum(column) // len(vs) for column in zip(*vs)]
    return sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), key=str), centres


def made_up_rows(count, size, seed=3):
    draw = np.random.default_rng(seed)
    rows = [(k, draw.normal(0, 0.2, size).tolist(), "x") for k in range(count)]
    common = draw.normal(0, 0.2, size).tolist()
    rows += [(count + k, common, "x") for k in range(count)]
    odd = [None, [], [0.1] * (size - 1), [None, *[0.1] * (size - 1)], [math.nan] * size, [math.inf] * size, [0.0] * size]
    return rows + [(k - 3, v, None) for k, v in enumerate(odd)] + [(0, common, None), (None, common, None), (5, rows[5][1], "y")]


def test_clusters_equal_plain_arithmetic(spark, monkeypatch):
    for size, k in (5, 4), (64, 16):
        rows = made_up_rows(60, size)
        done = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "embedding", size, k)
        assert done.vectors.columns == ["vec_id", "cluster", "distance"]
        want, centres = plain_clusters(rows, size, k, 3)
        assert sorted(map(tuple, done.vectors.collect()), key=str) == want
        clusters = {r.cluster: r for r in done.clusters.collect()}
        assert [clusters[n].centroid for n in range(k)] == centres
        assert [clusters[n].inertia for n in range(k)] == [sum(d for _, c, d in want if c == n) for n in range(k)]
        assert sum(r.vectors for r in clusters.values()) == len(want)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 0.5], None), (2, [0.0, 1e30], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    done = cluster_vectors(df, "vec_id", "embedding", 2)
    assert [tuple(r) for r in done.vectors.collect()] == [(1, 0, 0)]
    none = cluster_vectors(df.limit(0), "vec_id", "embedding", 2)
    assert none.vectors.count() == none.clusters.count() == 0


def test_dictionaries_are_lossless():
    block = np.random.default_rng(1).integers(-4, 4, (500, 3))
    known, codes = centroids._dictionary(block)
    assert (known[codes] == block).all()
    assert len(known) == len(np.unique(block, axis=0))
