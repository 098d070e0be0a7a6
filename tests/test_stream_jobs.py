"""Streaming jobs: their final tables equal the same computation over the whole table."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from aerofeed import schemas as S
from aerofeed.operators import sequences as Q
from aerofeed.plans import pipeline
from aerofeed.sinks import index as I

from tests import brute
from tests.rows import diff, same


def accepted(data_dir):
    seen = {}
    for r in pq.read_table(os.path.join(data_dir, "flight_messages.parquet")).to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for m in seen.values():
        outcome, doc = brute.judge_bytes(m["value"])
        if outcome == S.ACCEPTED:
            out.append((m, doc, f"{m['topic']}-{m['partition']}-{m['offset']}"))
    return out


def norm(code):
    if code is None:
        return None
    c = code.strip().upper()
    return c or None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_topic_to_index_stream_equals_batch(spark, data):
    got = pipeline.topic_to_index(spark, data).collect()
    want = pipeline.topic_documents(spark, data).collect()
    assert same(got, want), diff(got, want)


def legs_of(points, gap=1800):
    by_hex = collections.defaultdict(list)
    for h, t in points:
        by_hex[h].append(t)
    out = []
    for h, ts in by_hex.items():
        ts.sort()
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev > gap:
                out.append((h, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((h, start, prev, n))
    return out


def test_sessions_across_buckets(spark):
    pts = [("a", t) for t in (0, 100, 1900, 3599, 3600, 5401, 7300, 7300, 20000)] + [("b", 5)]
    df = spark.createDataFrame(pts, "k string, t long")
    for width in (60, 600, 3600, 100000):
        got = Q.sessions(df, ["k"], "t", 1800, bucket_width=width).collect()
        want = [(k, s, e, n) for k, s, e, n in legs_of(pts)]
        assert same([(r.k, r.start, r.end, r.rows) for r in got], want)
        nos = sorted((r.k, r.session_no, r.start) for r in got)
        assert [n for k, n, _ in nos if k == "a"] == list(range(1, 5))


class Stop(RuntimeError):
    pass
