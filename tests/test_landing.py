"""Late files, URIs, documents written more than once, sinks of the caller's, and strict payload checks."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed.operators import topic_health as H
from aerofeed.operators.graph import pagerank
from aerofeed.operators.quality import code_format_violations
from aerofeed.plans import pipeline
from aerofeed.sinks import index as I
from aerofeed.sources.topic import kafka_offsets

# A made-up flight record.
RECORD = {**{f: None for f in S.RECORD_FIELDS}, "hex": "ABC123", "lat": 1.5, "lng": 2.5, "updated": 1773500000}


def landed(spark, rows):
    """Messages with made-up payloads: (offset, JSON text)."""
    return spark.createDataFrame([(o, v) for o, v in rows], "offset bigint, text string").select(
        F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.timestamp_seconds(F.lit(1773500000)).alias("timestamp"),
        F.lit(0).alias("timestampType"))


def test_strict_payloads(spark):
    text = json.dumps(RECORD)
    rows = [(0, text), (1, text + ',"~end-of-payload~"] anything'), (2, text.replace("1.5", "1e400")), (3, text + " x")]
    got = {r.offset: r.outcome for r in H.message_outcomes(landed(spark, rows)).collect()}
    assert got == {0: S.ACCEPTED, 1: S.MALFORMED, 2: S.TYPE_MISMATCH, 3: S.MALFORMED}


def test_a_code_with_a_line_end_is_badly_formed(spark):
    docs = spark.createDataFrame([("a", "ABCDEF\n"), ("b", "ABCDEF")], "doc_id string, hex string")
    docs = docs.select("*", *[F.lit(None).cast("string").alias(f) for f in S.STRING_FIELDS if f != "hex"])
    assert [r.doc_id for r in code_format_violations(docs).collect()] == ["a"]


def test_unfinished_ranks_raise(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0)],
                                  "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="rounds"):
        pagerank(edges, max_iter=5)


def test_ranks_while_one_node_no_longer_changes(spark):
    edges = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0), ("C", "A", 1.0)], "src string, dst string, weight double")
    ranks = {r.node: r.rank for r in pagerank(edges, tol=1e-4).collect()}
    assert ranks == pytest.approx({"A": 0.486486, "B": 0.463514, "C": 0.05}, abs=1e-3)


def test_live_offsets_name_every_partition():
    assert json.loads(kafka_offsets("t", {1: 7}, 3, -2)) == {"t": {"0": -2, "1": 7, "2": -2}}


def test_numbering_drops_repeated_messages(spark):
    rows = [(k, "x") for k in (5, 1, 9, 1, 5, 12)]
    got = H.with_row_index(landed(spark, rows), block_size=4)
    assert {(r.offset, r.row_index) for r in got.collect()} == {(1, 0), (5, 1), (9, 2), (12, 3)} and got.count() == 4


def test_delivery_reports_read_no_payload(spark, sf0001):
    for job in (pipeline.delivery_report, pipeline.delivery_summary):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "value" not in plan
