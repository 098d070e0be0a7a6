"""Batch-written tables: merging small files under readers, stops in between, and partial upserts."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from aerofeed import schemas as S
from aerofeed.plans import pipeline
from aerofeed.sinks.batches import BatchTable, read_newest

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "table"), SCHEMA, ["k"])


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA).repartition(2)


def content(table):
    """What a reader that starts now sees."""
    return sorted(map(tuple, read_newest(table.spark, table.path, SCHEMA, ["k"]).collect()))


def files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table.path) for f in names if f.endswith(".parquet")}


def test_compaction_under_readers(spark, table):
    assert content(table) == [] and table.compact() == []
    for k in range(5):
        table.write(rows(spark, (k, f"batch {k}"), (100, f"newest is {k}"), (k + 10, None)), f"b{k}")
    want = sorted([(k, f"batch {k}") for k in range(5)] + [(k + 10, None) for k in range(5)] + [(100, "newest is 4")], key=str)
    before = table.read()  # a reader that has listed its files, but not yet read them
    assert len(table.compact()) == 5
    assert sorted(map(tuple, before.collect()), key=str) == sorted(content(table), key=str) == want
    assert len(table.parts()) == 1
    done = files(table)
    assert table.compact() == [] and files(table) == done
    # Batches written since are seen, and merged the next time.
    table.write(rows(spark, (100, "later")), "b5")
    assert (100, "later") in content(table)
    table.compact()
    assert (100, "later") in content(table) and len(content(table)) == 11
    assert len(table.remove_replaced()) == 7
    assert len(files(table)) == 1 and len(content(table)) == 11


def test_a_stop_before_the_switch_changes_nothing(spark, table, monkeypatch):
    for k in range(3):
        table.write(rows(spark, (k, "x"), (9, str(k))), f"b{k}")
    want = content(table)
    with monkeypatch.context() as stopped:
        stopped.setattr(BatchTable, "_switch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.compact()
    assert content(table) == want and len(table.parts()) == 3
    assert len(table.compact()) == 3
    assert content(table) == want and len(table.parts()) == 1


def test_a_replaced_batch_that_is_written_again_counts(spark, table):
    table.write(rows(spark, (1, "old")), "b0")
    table.write(rows(spark, (2, "x")), "b1")
    table.compact()
    table.write(rows(spark, (1, "new")), "b0")
    assert content(table) == [(1, "new"), (2, "x")]


def test_another_process_removes_only_its_own(spark, table):
    for k in range(3):
        table.write(rows(spark, (k, "x")), f"b{k}")
    other = BatchTable(spark, table.path, SCHEMA, ["k"])
    other.compact()
    assert other.remove_replaced() == [] and len(content(table)) == 3
    assert len(table.remove_replaced()) == 3 and len(content(table)) == 3


def test_upserts_leave_stored_files_alone(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "index"), S.INDEX_SCHEMA, ["doc_id"])
    first, second = (dt.datetime(2030, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2))

    def docs(**status):
        values = [(k, *[None] * (len(S.RECORD_FIELDS) - 1), v) for k, v in status.items()]
        return spark.createDataFrame(values, S.DOCUMENT_SCHEMA)

    assert pipeline.upsert_documents(table, docs(a="landed", b=None), first) == 2
    stored = files(table)
    assert pipeline.upsert_documents(table, docs(a="landed", b=None), second) == 0
    assert files(table) == stored
    assert pipeline.upsert_documents(table, docs(b="en-route", c=None), second) == 2
    assert stored < files(table)
    got = {r.doc_id: (r.status, r.indexed_at.astimezone(dt.timezone.utc).day) for r in table.read().collect()}
    assert got == {"a": ("landed", 1), "b": ("en-route", 2), "c": (None, 2)}
