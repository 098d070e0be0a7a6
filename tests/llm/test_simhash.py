"""SimHash fingerprints and components against brute force.  All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerofeed.llm import simhash
from aerofeed.llm.simhash import fingerprint, near_duplicates, position_groups, similar_fingerprints
from aerofeed.operators.graph import connected_components


def components(nodes, linked):
    """The smallest member reachable from each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_fingerprint_by_definition():
    for text in ["One two  THREE four five é", "one", "One two", "a b a b a b a b", "", None, "  "]:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == want


@pytest.mark.parametrize("max_bits,paired", [(0, 64), (1, 64), (2, 64), (1, 2), (2, 2), (3, 2)])
def test_links_match_brute_force(spark, monkeypatch, max_bits, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(max_bits)
    fps = {0, (1 << 64) - 1}
    for _ in range(12):
        near = {rng.getrandbits(64)}
        for _ in range(12):
            near.add(rng.choice(sorted(near)) ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}))
        fps |= near
    fps = sorted(f - (1 << 64) if f >> 63 else f for f in fps)
    links = similar_fingerprints(spark.createDataFrame([(f,) for f in fps], "fp long"), max_bits)
    got = {r.node: r.component for r in connected_components(links).collect()}
    mask = (1 << 64) - 1
    want = components(fps, lambda a, b: ((a ^ b) & mask).bit_count() <= max_bits)
    assert {f: got.get(f, f) for f in fps} == want


def test_position_groups_avoid_any_positions():
    assert len(position_groups(2)) <= 7


def test_documents(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base.upper()), (9, base), (9, base), (7, "quite another text"), (8, None), (2, ""),
            (None, base), (None, "alone here"), (11, base.replace(" w150 ", " other "))]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("clash"))
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(df).collect()}
    prints = [(i, f"{fingerprint(t):016x}") for i, t in rows]
    ids = sorted({p for _, p in prints})
    comp = components(ids, lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count() <= 2)
    first = {}
    for i, p in prints:
        if i is not None:
            first[comp[p]] = min(i, first.get(comp[p], i))
    assert got == {(i, p, first.get(comp[p])) for i, p in prints}
    assert near_duplicates(df.limit(0)).count() == 0
