"""Repeated passages against brute force.  All texts are made up for the test."""

import random

import numpy as np

from aerofeed.llm.passage_dedup import remove_repeated_passages
from aerofeed.llm.recompression import recompress, window_names

LOW = -(1 << 63)


def test_equal_contexts_give_equal_symbols():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 5, 3000).astype(np.uint64)
    tokens[500:560] = 2
    copy = tokens[480:900].copy()
    tokens[2000:2420] = copy
    barrier = np.zeros(3000, bool)
    barrier[[1000, 1001, 2999]] = True
    s = recompress(tokens, barrier, 4)
    assert s.start[0] == 0 and s.end[-1] == 3000 and (s.start[1:] == s.end[:-1]).all()
    found = {(a, b): n for a, b, n in zip(s.start.tolist(), s.end.tolist(), s.name.tolist())}
    inside = [(a, b, n) for a, b, n, lo, hi in zip(*(x.tolist() for x in (s.start, s.end, s.name, s.low, s.high)))
              if lo >= 480 and hi <= 900]
    assert len(inside) > 50
    assert all(found[a + 1520, b + 1520] == n for a, b, n in inside)


def test_window_names_follow_content():
    tokens = np.array([1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5, 9], np.uint64)
    names = window_names(tokens, 5, 1)
    assert len(names) == 9 and names[0] == names[7] and len(set(names.tolist())) == 8


def brute(rows, size):
    docs = sorted((LOW if i is None else i, (t or "").encode().split(), t) for i, t in rows)
    seen, out = set(), []
    docs.sort(key=lambda d: (d[0], (d[2] or "").encode()))
    for i, words, _ in docs:
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            w = tuple(words[k:k + size])
            if w in seen:
                gone[k:k + size] = [True] * size
            seen.add(w)
        out.append((i, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return sorted(out)


def test_removal_matches_brute_force(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choice(["na", "ne", "é", "no", "nu"]) for _ in range(n))
    shared = [text(n) for n in (19, 20, 21, 60, 200)]
    rows = [(i, f"{text(rng.randrange(60))} {rng.choice(shared)}\n {text(rng.randrange(30))} {rng.choice(shared)}")
            for i in range(80)]
    rows += [(100 + i, "na " * (15 + 3 * i)) for i in range(6)] + [(200, "na ne " * 40), (201, "x na ne " * 9)]
    rows += [(300 + i, rows[3][1]) for i in range(20)] + [(301, rows[4][1])] * 2
    rows += [(400, None), (401, ""), (None, shared[4]), (-5, shared[3]), (402, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted((LOW if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept)
                 for r in remove_repeated_passages(df).collect())
    assert got == brute(rows, 20)


def test_extra_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", "x", 7)], "doc_id long, text string, kept string, row int")
    assert [tuple(r) for r in remove_repeated_passages(df).collect()] == [(1, "a b", 7, 2, 0, "a b")]
    assert remove_repeated_passages(df.limit(0)).count() == 0
