"""Repeated byte strings against brute force.  All texts are made up for the test."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from aerofeed.llm.blocks import id_blocks
from aerofeed.llm.suffix_array import common_prefixes, suffix_array
from aerofeed.llm.suffix_dedup import anchor_runs, remove_repeats


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "a"])
def test_suffix_array_orders_suffixes(letters):
    rng = random.Random(len(letters))
    text = "".join(rng.choice(letters) for _ in range(400)).encode()
    data = np.frombuffer(text, np.uint8)
    wanted = np.arange(len(data)) < 350
    wanted[100:120] = False
    order = suffix_array(data, wanted, 40)
    assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist()
    cut = [text[i:i + 40] for i in order.tolist()]
    assert cut == sorted(cut)
    lengths = common_prefixes(data, order, 40)
    for a, b, n in zip(cut, cut[1:], lengths[1:].tolist()):
        assert a[:n] == b[:n] and (n == 40 or a[n] != b[n])


def brute(rows, size):
    """Per row: the bytes left after removing strings that start in a document with a smaller id."""
    low = -(1 << 63)
    first = {}
    datas = [(low if i is None else i, (t or "").encode()) for i, t in rows]
    for i, d in datas:
        for k in range(len(d) - size + 1):
            w = d[k:k + size]
            first[w] = min(i, first.get(w, i))
    out = []
    for i, d in datas:
        gone = [False] * len(d)
        for k in range(len(d) - size + 1):
            if first[d[k:k + size]] < i:
                gone[k:k + size] = [True] * size
        out.append((i, bytes(b for b, g in zip(d, gone) if not g), sum(gone)))
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (49, 50, 51, 80, 300)]
    rows = [(i, text(rng.randrange(200)) + rng.choice(shared) + text(rng.randrange(90)) + rng.choice(shared))
            for i in range(60)]
    rows += [(100 + i, "a" * (40 + 7 * i)) for i in range(6)]
    rows += [(200 + i, "no " * 40 + text(30)) for i in range(5)]
    rows += [(300 + i, rows[3][1]) for i in range(20)] + [(301, rows[4][1])] * 2
    return rows + [(400, None), (401, ""), (None, shared[4]), (None, shared[4] + "x"), (-5, shared[3]), (402, "short")]


def test_removal_matches_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeats(df).collect()
    assert sorted((-(1 << 63) if r.doc_id is None else r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.spans))
                  for r in got) == brute(rows, 50)


def test_extra_columns_and_empty_tables(spark):
    long = "one sentence that is longer than fifty bytes, made up for the test"
    df = spark.createDataFrame([(1, long, "x", None, 7), (2, long, "y", None, 8)],
                               "doc_id long, text string, kept string, data string, block int")
    rows = {r.doc_id: r for r in remove_repeats(df).collect()}
    assert bytes(rows[1].kept).decode() == long and rows[2].kept == b""
    assert [tuple(s) for s in rows[2].spans] == [(0, len(long))]
    assert remove_repeats(df.limit(0)).count() == 0


def test_whole_characters_go(spark):
    shared = "é" * 40
    rows = [(1, f"a{shared}b"), (2, "x�ê" + shared + "🎉�")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    # ê and é start with the same byte, so the repeat may begin inside a character.
    got = {r.doc_id: r for r in remove_repeats(df, whole_characters=True).collect()}
    assert bytes(got[2].kept).decode() == "x�ê🎉�" and [tuple(s) for s in got[2].spans] == [(6, 86)]
    df = spark.createDataFrame([(1, "é" * 40 + "ê"), (2, "è" + "é" * 39 + "ë")], "doc_id long, text string")
    parts, whole = (remove_repeats(df, whole_characters=w).filter("doc_id = 2").first() for w in (False, True))
    assert bytes(parts.kept) == "è".encode() + "ë".encode()[1:]
    assert bytes(whole.kept).decode() == "è"


def test_blocks_are_cut_by_bytes(spark):
    rows = [(k, "x" * (200_000 if 400 <= k < 420 else 100)) for k in range(1000)]
    texts, _ = id_blocks(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    sizes = [r[0] for r in texts.groupBy("block").agg(F.sum(F.octet_length("data"))).collect()]
    assert max(sizes) <= 2 * sum(sizes) / 8 + 200_000 and len(sizes) > 4
    order = texts.groupBy("block").agg(F.min("id"), F.max("id")).orderBy("block").collect()
    assert all(a[2] < b[1] for a, b in zip(order, order[1:]))


def test_texts_of_a_block_are_searched_at_once():
    texts = [(t or "").encode() for _, t in made_up_rows()] + [b"long " * 300_000]
    bounds = np.cumsum([0, *map(len, texts)])
    starts, lengths, anchors, doc = anchor_runs(b"".join(texts), bounds, 50)
    assert lengths.max() <= 1 << 20
    for i, text in enumerate(texts):
        alone = anchor_runs(text, np.array([0, len(text)]), 50)
        assert (starts[doc == i] - bounds[i]).tolist() == alone[0].tolist()
        assert lengths[doc == i].tolist() == alone[1].tolist() and anchors[doc == i].tolist() == alone[2].tolist()
        assert lengths[doc == i].sum() == max(len(text) - 49, 0)
