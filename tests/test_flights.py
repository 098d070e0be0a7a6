"""Flights, repaired messages, archives, request plans and the path from feed to index."""

import json

from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed.operators import quality as QA
from aerofeed.operators import records as R
from aerofeed.plans import model_jobs, pipeline
from aerofeed.sinks import index as I

from tests.rows import diff, same
from tests.test_landing import RECORD, landed


def test_repair_moves_messages_from_quarantine_to_index(spark, tmp_path):
    index, quarantine = str(tmp_path / "index"), str(tmp_path / "quarantine")
    judged = R.classify_messages(landed(spark, [(0, json.dumps([RECORD])), (1, "{}")]))
    I.write_part(I.stamped(R.quarantine(judged)), quarantine, "a")
    for _ in range(2):
        pipeline.repair_quarantine(spark, index, quarantine)
        assert [r.doc_id for r in I.read_documents(spark, index).collect()] == ["t-0-0"]
        assert [(r.offset, r.reason) for r in I.read_quarantine(spark, quarantine).collect()] == [(1, "missing_fields")]


def test_documents_are_in_the_archive_or_the_index(spark, odd, tmp_path):
    index, archive = str(tmp_path / "index"), str(tmp_path / "archive")
    stored = pipeline.index(spark, odd)
    I.write_part(I.stamped(stored), index, "stored")
    cutoff = pipeline.ARCHIVE_CUTOFF
    for at in (cutoff, cutoff, cutoff + 40000):
        pipeline.archive_documents(spark, index, archive, at)
        old = F.unix_micros("indexed_at") < at * 1_000_000
        kept = I.read_documents(spark, index, S.INDEX_SCHEMA).collect()
        moved = pipeline.read_archive(spark, archive).drop("day").collect()
        want = stored.select(S.INDEX_SCHEMA.names)
        assert same(moved, want.filter(old).collect()) and same(kept, want.filter(~old).collect())


def test_requests_are_filled_in_offset_order(spark):
    docs = R.message_documents(R.classify_messages(landed(spark, [
        (k, json.dumps({**RECORD, "reg_number": "x" * (5000 if k == 4 else 1)})) for k in range(12)])), keep=S.MESSAGE_KEY)
    size = [len(r.action) + len(r.source) + 2 for r in I.bulk_lines(docs).orderBy(F.length("doc_id"), "doc_id").collect()]
    got = I.plan_requests(docs, max_docs=5, max_bytes=size[0] * 3 + 5).orderBy("request_no").collect()
    assert [(r.request_no, r.first_offset, r.last_offset, r.documents) for r in got] == [
        (0, 0, 2, 3), (1, 3, 3, 1), (2, 4, 4, 1), (3, 5, 7, 3), (4, 8, 9, 2), (5, 10, 11, 2)]
    assert sum(r.bytes for r in got) == sum(size)


def test_silent_regions_have_rows_of_zeros(spark):
    rows = [("x/region=a/1", 0, "ok", 3), ("x/region=a/2", 7300, "ok", 0), ("x/region=b/1", 3700, "bad_envelope", 0),
            ("x/1", 99999, "ok", 5)]
    summary = spark.createDataFrame(rows, "snapshot_id string, t bigint, status string, records bigint").withColumn(
        "polled_at", F.timestamp_seconds("t"))
    got = QA.region_coverage(summary).withColumn("hour", F.unix_seconds("hour") / 3600).collect()
    assert same(got, [("a", 0, 1, 1, 0, 3), ("a", 1, 0, 0, 0, 0), ("a", 2, 1, 1, 1, 0),
                      ("b", 0, 0, 0, 0, 0), ("b", 1, 1, 0, 0, 0), ("b", 2, 0, 0, 0, 0)])


def test_landing_estimates_beat_a_constant(spark, sf001):
    got = model_jobs.arrival_time_model(spark, sf001).filter("actual is not null and updated >= 1773424800")
    median = got.selectExpr("median(actual) as m").first().m
    r = got.selectExpr("median(abs(actual - remaining)) as own", f"median(abs(actual - {median})) as constant").first()
    assert r.own < 0.7 * r.constant
