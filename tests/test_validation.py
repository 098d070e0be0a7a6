"""Message and feed validation against a plain-Python version of the same rules."""

import itertools
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed.operators import records as R
from aerofeed.plans import pipeline

from tests import brute
from tests.rows import diff, same


def distinct_messages(data_dir):
    t = pq.read_table(os.path.join(data_dir, "flight_messages.parquet")).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def snapshot_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "feed_snapshots.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_message_outcomes_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = [(m["topic"], m["partition"], m["offset"], brute.judge_bytes(m["value"])[0])
            for m in distinct_messages(data_dir)]
    got = pipeline.message_outcomes(spark, data_dir).collect()
    assert same(got, want), diff(got, want)
    assert {r[3] for r in want} >= {S.ACCEPTED, S.MALFORMED, S.MISSING_FIELDS, S.TYPE_MISMATCH}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_and_quarantine_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs, rejects = [], []
    for m in distinct_messages(data_dir):
        outcome, doc = brute.judge_bytes(m["value"])
        if outcome == S.ACCEPTED:
            docs.append((f"{m['topic']}-{m['partition']}-{m['offset']}", *[doc[f] for f in S.RECORD_FIELDS]))
        else:
            rejects.append((m["topic"], m["partition"], m["offset"], m["timestamp"], outcome, m["value"]))
    got = pipeline.topic_documents(spark, data_dir).collect()
    assert same(got, docs), diff(got, docs)
    got_q = pipeline.quarantine_rows(spark, data_dir).collect()
    assert same(got_q, rejects), diff(got_q, rejects)
    # Every distinct message is either a document or a quarantine row.
    assert len(got) + len(got_q) == len(distinct_messages(data_dir))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_jobs_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    summary, messages, outcomes, docs = [], [], [], []
    for s in snapshot_rows(data_dir):
        resp = brute.envelope(s["body"])
        summary.append((s["snapshot_id"], s["polled_at"], "ok" if resp is not None else "bad_envelope",
                        len(resp) if resp is not None else 0))
        counts = {o: 0 for o in S.OUTCOMES}
        for pos, el in enumerate(resp or []):
            messages.append((s["snapshot_id"], pos, json.dumps(el, sort_keys=True)))
            outcome, doc = brute.judge_value(el)
            counts[outcome] += 1
            if doc is not None:
                docs.append((f"{s['snapshot_id']}#{pos}", *[doc[f] for f in S.RECORD_FIELDS]))
        if resp:
            outcomes.append((s["snapshot_id"], len(resp), counts[S.ACCEPTED], counts[S.MALFORMED],
                             counts[S.MISSING_FIELDS], counts[S.TYPE_MISMATCH]))
    assert same(pipeline.snapshot_summary(spark, data_dir).collect(), summary)
    got_msgs = [(r.snapshot_id, r.pos, json.dumps(brute.loads(bytes(r.value).decode("utf-8")), sort_keys=True))
                for r in pipeline.feed_to_topic(spark, data_dir).collect()]
    assert same(got_msgs, messages), diff(got_msgs, messages)
    got_out = pipeline.feed_outcomes(spark, data_dir).collect()
    assert same(got_out, outcomes), diff(got_out, outcomes)
    got_docs = pipeline.feed_to_index(spark, data_dir).collect()
    assert same(got_docs, docs), diff(got_docs, docs)
    rejected = pipeline.feed_quarantine(spark, data_dir).collect()
    assert len(rejected) + len(got_docs) == len(messages)
    assert {r.reason for r in rejected} <= {S.MALFORMED, S.MISSING_FIELDS, S.TYPE_MISMATCH}


# Hand-made payloads covering each rule; all made up for the test.
EDGE_CASES = [
    (None, S.MALFORMED),
    (b"", S.MALFORMED),
    (b"   ", S.MALFORMED),
    (b"\xff\xfe{}", S.MALFORMED),
    (b"1+1", S.MALFORMED),
    (b"[1, 2]", S.MALFORMED),
    (b"{'hex': '400001'}", S.MALFORMED),
    (b'{"hex": "40', S.MALFORMED),
    (b"null", S.MALFORMED),
]


def _record(**over):
    rec = {"hex": "400001", "reg_number": "N1001", "flag": "KR", "lat": 37.5, "lng": 126.375, "alt": 10668,
           "dir": 92, "speed": 870, "flight_number": "007", "flight_icao": "XBB007", "flight_iata": "XB007",
           "dep_icao": "RKSI", "dep_iata": "ICN", "arr_icao": "KJFK", "arr_iata": "JFK", "airline_icao": "XBB",
           "airline_iata": "XB", "aircraft_icao": "B738", "updated": 1704067207, "status": "en-route"}
    rec.update(over)
    return rec


def _enc(rec, drop=()):
    return json.dumps({k: v for k, v in rec.items() if k not in drop}).encode()


EDGE_CASES += [
    (_enc(_record()), S.ACCEPTED),
    (_enc(_record(flag=None)), S.ACCEPTED),
    (_enc(_record(extra="x" * 5000, squawk="7453")), S.ACCEPTED),
    (_enc(_record(flight_number=7)), S.ACCEPTED),
    (_enc(_record(reg_number="N‐1001 ", status="EN-ROUTE")), S.ACCEPTED),
    (_enc(_record(), drop=("dep_iata",)), S.MISSING_FIELDS),
    (_enc({("HEX" if k == "hex" else k): v for k, v in _record().items()}), S.MISSING_FIELDS),
    (_enc(_record(alt="high")), S.TYPE_MISMATCH),
    (_enc(_record(lat="2.5")), S.TYPE_MISMATCH),
    (_enc(_record(updated=1704067207.0)), S.TYPE_MISMATCH),
    (_enc(_record(updated="2024-01-01T00:00:00Z")), S.TYPE_MISMATCH),
    (_enc(_record(status=True)), S.TYPE_MISMATCH),
    (_enc(_record(flag={"code": "KR"})), S.TYPE_MISMATCH),
    (_enc(_record()) + b" trailing", S.MALFORMED),
    (_enc(_record()) + _enc(_record()), S.MALFORMED),
    # A repeated key is judged by its last value.
    (_enc(_record())[:-1] + b', "alt": "high"}', S.TYPE_MISMATCH),
    (_enc(_record(alt="high"))[:-1] + b', "alt": 11000}', S.ACCEPTED),
    (("  " + json.dumps(_record(), indent=2) + "\n").encode(), S.ACCEPTED),
]


def test_edge_cases(spark):
    rows = [(i, v) for i, (v, _) in enumerate(EDGE_CASES)]
    df = spark.createDataFrame(rows, "i int, value binary")
    got = {r.i: (r.outcome, r.alt, r.flight_number, r.updated)
           for r in R.classify_messages(df).select("i", "outcome", "alt", "flight_number", "updated").collect()}
    for i, (value, expected) in enumerate(EDGE_CASES):
        assert got[i][0] == expected, (value, got[i])
        assert got[i][0] == brute.judge_bytes(value)[0], value
    accepted = [i for i, (_, e) in enumerate(EDGE_CASES) if e == S.ACCEPTED]
    assert got[accepted[3]][2] == "7"
    assert got[accepted[-2]][1] == 11000.0
    assert all(got[i][3] == 1704067207 for i in accepted)


def test_envelope_edge_cases(spark):
    # Poll bodies made up for the test.
    bodies = [
        ('{"request": {}, "response": []}', "ok", 0),
        ('{"response": null}', "bad_envelope", 0),
        ('{"response": {"a": 1}}', "bad_envelope", 0),
        ('{"error": {"code": 104}}', "bad_envelope", 0),
        ('{"response": [{"hex": "1"}', "bad_envelope", 0),
        ("", "bad_envelope", 0),
        ('{"terms": "x",\n "response": [{"hex": "1"}, "{not json", 5, null]}', "ok", 4),
        ('{"response": [1]} {"response": [2]}', "bad_envelope", 0),
        ('{"response": [{"hex": "1", "hex": "2"}, {"a": [1, {"b": null}]}]}', "ok", 2),
    ]
    df = spark.createDataFrame([(f"s{i}", b) for i, (b, _, _) in enumerate(bodies)], "snapshot_id string, body string")
    df = df.withColumn("polled_at", F.current_timestamp())
    got = {r.snapshot_id: (r.status, r.records) for r in R.snapshot_summary(df).collect()}
    for i, (_, status, n) in enumerate(bodies):
        assert got[f"s{i}"] == (status, n)
    exploded = R.explode_records(df).filter("snapshot_id = 's6'").orderBy("pos").collect()
    assert [json.loads(r.record_json) for r in exploded] == [{"hex": "1"}, "{not json", 5, None]
    repeated = R.explode_records(df).filter("snapshot_id = 's8'").orderBy("pos").collect()
    assert [json.loads(r.record_json) for r in repeated] == [{"hex": "2"}, {"a": [1, {"b": None}]}]


#: Values that a record field may hold, some of them broken on purpose; all made up for the test.
VALUES = ["null", "7", "-1.50", "1e5", "1e400", '"x"', '""', "true", "[]", "[1]", "{}", '{"a": "STRING VOID"}',
          '{"VOID STRING": 1}', '"DOUBLE"', '"\\u0001n:5"', "12345678901234567890123"]


def test_any_value_in_any_field_matches_brute_force(spark):
    good = {f: '"a"' for f in S.STRING_FIELDS} | {f: "1.5" for f in S.NUMBER_FIELDS} | {f: "1" for f in S.INTEGER_FIELDS}
    records = [good | {f: v} for f in S.RECORD_FIELDS for v in VALUES]
    records += [{k: v for k, v in good.items() if k != f} for f in S.RECORD_FIELDS]
    payloads = [("{" + ", ".join(f'"{k}": {v}' for k, v in r.items()) + "}").encode() for r in records]
    payloads += [None, b"", b"{}", b"[]", b"null", b"\xff"]
    want = []
    for k, (payload, record) in enumerate(itertools.zip_longest(payloads, records, fillvalue={})):
        outcome, doc = brute.judge_bytes(payload)
        if doc and math.inf in [doc[f] for f in S.NUMBER_FIELDS]:
            outcome = S.TYPE_MISMATCH  # no double holds the number
        # Text fields keep the spelling of numbers.
        doc = (doc or {}) | {f: v for f, v in record.items() if f in S.STRING_FIELDS and re.match("[-0-9]", v)}
        want.append((k, outcome, *[doc[f] if outcome == S.ACCEPTED else None for f in S.RECORD_FIELDS]))
    df = spark.createDataFrame(list(enumerate(payloads)), "k int, value binary")
    got = R.classify_messages(df).drop("value").collect()
    assert same(got, want), diff(got, want)
    verdicts = R.classify_messages(df, with_fields=False).drop("value").collect()
    assert same(verdicts, [row[:2] for row in want])


@pytest.mark.parametrize("with_fields", [True, False])
def test_the_jvm_can_compile_the_judging_code(spark, sf0001, with_fields):
    """It runs methods of more than 8,000 bytes without compiling them."""
    judged = R.classify_messages(pipeline.landed(spark, sf0001), with_fields=with_fields)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", judged._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) <= 8000
