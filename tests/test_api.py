"""The building blocks used directly: publishing, index writing, validation modes, positions."""

import json
import os

import pytest
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed.operators import positions as P
from aerofeed.operators import records as R
from aerofeed.sinks import index as I
from aerofeed.sources import read_topic, read_topic_range
from aerofeed.streaming.pipeline import run_pipeline

from tests.rows import same


def test_write_index_formats(spark, sf001, tmp_path):
    docs = R.message_documents(R.classify_messages(R.distinct_messages(
        read_topic(spark, os.path.join(sf001, "flight_messages.parquet")))))
    I.write_index(docs, str(tmp_path / "idx"), batch_id=3)
    I.write_index(docs, str(tmp_path / "idx"), batch_id=3)
    assert I.read_documents(spark, str(tmp_path / "idx")).count() == docs.count()
    assert spark.read.parquet(str(tmp_path / "idx")).count() == docs.count()
    I.write_index(docs, str(tmp_path / "bulk"), fmt="bulk")
    lines = [r.value for r in spark.read.text(str(tmp_path / "bulk")).collect()]
    assert len(lines) == 2 * docs.count()
    actions = [json.loads(x) for x in lines[0::2]]
    assert all(list(a) == ["index"] for a in actions)


def test_validation_modes(spark):
    # Payloads made up for the test.
    good = json.dumps({f: None for f in S.RECORD_FIELDS} | {"hex": "400001"}).encode()
    df = spark.createDataFrame([(good,), (b"{",)], "value binary")
    assert R.validate_records(df, "drop").count() == 1
    assert R.validate_records(df).count() == 2
    with pytest.raises(Exception):
        R.validate_records(df, "fail").collect()
    assert R.validate_records(df.limit(1), "fail").count() == 1


def test_first_per_batch(spark):
    df = spark.createDataFrame([(1, 0, 5, "a"), (1, 0, 2, "b"), (2, 1, 9, "c"), (2, 0, 9, "d")],
                               "b int, partition int, offset long, v string")
    got = sorted((r.b, r.v) for r in P.first_per_batch(df, ["partition", "offset"], "b").collect())
    assert got == [(1, "b"), (2, "d")]
    assert P.first_per_batch(df, ["partition", "offset"]).first().v == "b"
    assert P.first_per_batch(df.limit(0), ["partition", "offset"], "b").count() == 0


def test_topic_ranges(spark, sf001):
    path = os.path.join(sf001, "flight_messages.parquet")
    all_msgs = read_topic(spark, path).distinct()
    lo = {r.partition: r.m for r in all_msgs.groupBy("partition").agg(F.min("offset").alias("m")).collect()}
    start = {p: o + 10 for p, o in lo.items()}
    end = {0: lo[0] + 20}
    got = read_topic_range(spark, path, start, end).distinct()
    want = all_msgs.filter(
        ((F.col("partition") == 0) & (F.col("offset") >= lo[0] + 10) & (F.col("offset") < lo[0] + 20))
        | ((F.col("partition") != 0) & (F.col("offset") >= F.create_map(
            *[x for p, o in start.items() for x in (F.lit(p), F.lit(o))])[F.col("partition")])))
    assert same(got.collect(), want.collect())


def test_run_pipeline_fail_mode(spark, sf001, tmp_path):
    stream = read_topic(spark, os.path.join(sf001, "flight_messages.parquet"), streaming=True)
    with pytest.raises(Exception):
        run_pipeline(stream, str(tmp_path / "out"), trigger={"availableNow": True}, on_error="fail")
    ok = run_pipeline(read_topic(spark, os.path.join(sf001, "flight_messages.parquet"), streaming=True),
                      str(tmp_path / "out2"), trigger={"availableNow": True})
    assert ok.lastProgress is not None


def test_decode_messages(spark):
    # Payload bytes made up for the test: valid text, invalid UTF-8 and a null.
    df = spark.createDataFrame([(b'{"hex": "1"}',), (b"\xff\xfe",), (None,)], "value binary")
    rows = R.decode_messages(df).collect()
    assert [(r.json is not None, r.utf8_ok) for r in rows] == [(True, True), (True, False), (False, None)]
    assert rows[0].json == '{"hex": "1"}'
