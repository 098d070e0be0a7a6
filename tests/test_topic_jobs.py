"""Topic jobs without an SQL statement, against plain-Python versions and their laws."""

import collections
import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed.operators import positions as P
from aerofeed.operators import sequences as Q
from aerofeed.operators import topic_health as H
from aerofeed.plans import pipeline

from tests import brute
from tests.rows import diff, same


def messages(data_dir):
    seen = {}
    for r in pq.read_table(os.path.join(data_dir, "flight_messages.parquet")).to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def judged(data_dir):
    out = []
    for m in messages(data_dir):
        outcome, doc = brute.judge_bytes(m["value"])
        out.append((m, outcome, doc))
    return out


def epoch(ts: dt.datetime) -> float:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.timestamp()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_reject_reason_counts(spark, data):
    want = collections.Counter()
    for m, outcome, _ in judged(data):
        hour = dt.datetime.fromtimestamp(math.floor(epoch(m["timestamp"]) / 3600) * 3600, dt.timezone.utc)
        want[(hour, outcome)] += 1
    got = pipeline.reject_reason_counts(spark, data).collect()
    assert same(got, [(h, o, n) for (h, o), n in want.items()])


def test_first_message_per_interval(spark, data):
    first = {}
    for m, outcome, doc in judged(data):
        b = math.floor(epoch(m["timestamp"]) / 30)
        if b not in first or (m["partition"], m["offset"]) < (first[b][0]["partition"], first[b][0]["offset"]):
            first[b] = (m, outcome, doc)
    want = [(dt.datetime.fromtimestamp(b * 30, dt.timezone.utc),
             f"{m['topic']}-{m['partition']}-{m['offset']}", *[doc[f] for f in S.RECORD_FIELDS])
            for b, (m, outcome, doc) in first.items() if outcome == S.ACCEPTED]
    got = pipeline.topic_to_index_first(spark, data).collect()
    assert same(got, want), diff(got, want)


def test_repeated_records(spark, data):
    groups = collections.defaultdict(list)
    for m, outcome, doc in judged(data):
        if outcome == S.ACCEPTED:
            key = tuple(doc[f] for f in S.RECORD_FIELDS)
            groups[key].append((epoch(m["timestamp"]), m["partition"], m["offset"],
                                f"{m['topic']}-{m['partition']}-{m['offset']}"))
    want = []
    for docs in groups.values():
        docs.sort()
        want += [(d[3], docs[0][3]) for d in docs[1:]]
    got = pipeline.repeated_records(spark, data).collect()
    assert same(got, want), diff(got, want)


def _objects(data):
    out = []
    for m in messages(data):
        try:
            obj = brute.loads(bytes(m["value"]).decode("utf-8")) if m["value"] else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        if isinstance(obj, dict):
            out.append(obj)
    return out


def test_unknown_keys_and_field_presence(spark, data):
    objs = _objects(data)
    counts, longest = collections.Counter(), {}
    for o in objs:
        for k, v in o.items():
            if k not in S.RECORD_FIELDS:
                counts[k] += 1
                longest[k] = max(longest.get(k, 0), len(json.dumps(v, separators=(",", ":"), ensure_ascii=False)))
    want = [(k, n, longest[k]) for k, n in counts.items()]
    got = pipeline.unknown_keys(spark, data).collect()
    assert same(got, want), diff(got, want)
    presence = [(f, len(objs), sum(f not in o for o in objs), sum(f in o and o[f] is None for o in objs))
                for f in S.RECORD_FIELDS]
    got_p = pipeline.field_presence(spark, data).collect()
    assert same(got_p, presence), diff(got_p, presence)


def test_ingest_lag_and_late_reports(spark, data):
    lags = collections.defaultdict(list)
    late = []
    for m, outcome, doc in judged(data):
        if outcome != S.ACCEPTED or doc["updated"] is None or not 0 <= doc["updated"] < 10**11:
            continue
        lag = epoch(m["timestamp"]) - doc["updated"]
        hour = dt.datetime.fromtimestamp(math.floor(epoch(m["timestamp"]) / 3600) * 3600, dt.timezone.utc)
        lags[hour].append(lag)
        if lag > 600:
            late.append((f"{m['topic']}-{m['partition']}-{m['offset']}", doc["hex"], doc["updated"],
                         m["timestamp"], lag))
    want = []
    for hour, v in lags.items():
        v.sort()
        want.append((hour, len(v), v[0], v[-1], sum(v) / len(v), v[math.ceil(len(v) / 2) - 1]))
    got = pipeline.ingest_lag(spark, data).collect()
    assert same(got, want), diff(got, want)
    got_late = pipeline.late_reports(spark, data).collect()
    assert same(got_late, late), diff(got_late, late)


def test_index_reconcile(spark, data):
    have = {r["doc_id"] for r in pq.read_table(os.path.join(data, "flight_index.parquet")).to_pylist()}
    acc = collections.Counter()
    idx = collections.Counter()
    for m, outcome, _ in judged(data):
        if outcome == S.ACCEPTED:
            acc[(m["topic"], m["partition"])] += 1
            idx[(m["topic"], m["partition"])] += f"{m['topic']}-{m['partition']}-{m['offset']}" in have
    want = [(t, p, acc[(t, p)], idx[(t, p)], acc[(t, p)] - idx[(t, p)]) for (t, p) in acc]
    assert same(pipeline.index_reconcile(spark, data).collect(), want)


def test_bulk_requests_are_valid_lines(spark, sf001):
    docs = {r.doc_id: r for r in pipeline.topic_documents(spark, sf001).collect()}
    lines = pipeline.index_bulk_requests(spark, sf001).collect()
    assert len(lines) == len(docs)
    for r in lines:
        assert "\n" not in r.action and "\n" not in r.source
        action = json.loads(r.action)
        assert action == {"index": {"_index": S.INDEX, "_id": r.doc_id}}
        source = json.loads(r.source)
        assert list(source) == list(S.RECORD_FIELDS)
        d = docs[r.doc_id]
        for f in S.RECORD_FIELDS:
            assert source[f] == d[f] or (isinstance(d[f], float) and source[f] == pytest.approx(d[f]))


def test_upsert_law(spark, sf001):
    existing = pipeline.index(spark, sf001)
    new = pipeline.topic_documents(spark, sf001)
    at = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    once = pipeline.upsert(existing, pipeline.changed_documents(existing, new, at))
    again = pipeline.changed_documents(once, new, dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc))
    assert again.isEmpty()
    a = once.collect()
    ids = {r.doc_id for r in a}
    assert len(ids) == len(a)
    assert ids == {r.doc_id for r in existing.collect()} | {r.doc_id for r in new.collect()}
    new_rows = {r.doc_id: r for r in new.collect()}
    for r in a:
        if r.doc_id in new_rows:
            assert all(getattr(r, f) == getattr(new_rows[r.doc_id], f) for f in S.RECORD_FIELDS)


def test_backfill_is_idempotent_and_bounded(spark, sf001, tmp_path):
    msgs = pipeline.messages(spark, sf001)
    index_path, quarantine_path = str(tmp_path / "index"), str(tmp_path / "quarantine")
    start, end = "2026-03-14 06:00:00+00:00", "2026-03-14 09:00:00+00:00"
    pipeline.backfill(spark, msgs, index_path, quarantine_path, start, end)
    first = pipeline.I.read_documents(spark, index_path).collect()
    pipeline.backfill(spark, msgs, index_path, quarantine_path, start, end)
    second = pipeline.I.read_documents(spark, index_path).collect()
    assert same(first, second) and len(first) > 0
    in_range = (msgs.filter((F.col("timestamp") >= F.lit(start).cast("timestamp"))
                            & (F.col("timestamp") < F.lit(end).cast("timestamp"))))
    want = H.accepted_documents(in_range).collect()
    assert same(first, want)


def test_dedup_copy_law(spark, sf001, tmp_path):
    path = str(tmp_path / "copy")
    copy = pipeline.topic_dedup_copy(spark, sf001, out_path=path)
    rows = copy.collect()
    assert len(rows) == len(messages(sf001))
    again = H.dedup_copy(copy.drop("hour")).collect()
    assert same(rows, again)
    pipeline.topic_dedup_copy(spark, sf001, out_path=path)
    assert spark.read.parquet(path).count() == len(rows)


def test_rows_at_positions(spark):
    df = spark.createDataFrame([(1, 0, i) for i in range(5)] + [(2, 0, 10)], "b int, partition int, offset long")
    got = P.rows_at(df, [2, 0, 2, -1, 99], ["b"], ["partition", "offset"]).collect()
    assert sorted((r.b, r.offset, r.position) for r in got) == [(1, 0, 0), (1, 2, 2), (2, 10, 0)]
    assert P.rows_at(df, [], ["b"], ["partition", "offset"]).count() == 0
    many = spark.range(2500).selectExpr("id % 2 b", "cast(id / 1000 as int) partition", "id offset")
    block = F.struct("partition", F.floor(F.col("offset") / 100).alias("block"))
    got = P.rows_at(many, [3, 1200, 5000], ["b"], ["partition", "offset"], bucket=block).collect()
    assert sorted((r.b, r.offset, r.position) for r in got) == [(0, 6, 3), (0, 2400, 1200), (1, 7, 3), (1, 2401, 1200)]


def test_row_index_blocks_and_order(spark, sf001):
    d = pipeline.messages(spark, sf001).select("topic", "partition", "offset").distinct()
    want = sorted((r.topic, r.partition, r.offset) for r in d.collect())
    for block in (7, 1000, 1_000_000):
        shuffled = d.repartition(5).orderBy(F.rand(3))
        got = sorted((r.row_index, r.topic, r.partition, r.offset)
                     for r in P.with_row_index(shuffled, ["topic", "partition"], "offset", block).collect())
        assert [g[0] for g in got] == list(range(len(want)))
        assert [g[1:] for g in got] == want


def test_offset_gaps_across_blocks(spark):
    offs = [0, 1, 2, 5, 6, 20, 21, 22, 23, 40]
    df = spark.createDataFrame([("t", 0, o) for o in offs] + [("t", 1, 3), ("t", 1, 3)], "topic string, p int, o long")
    for block in (1, 4, 7, 100):
        got = sorted((r.p, r.from_value, r.to_value) for r in Q.offset_gaps(df, ["topic", "p"], "o", block).collect())
        assert got == [(0, 3, 4), (0, 7, 19), (0, 24, 39)]
