"""Stream modes and sinks: sampling one message per batch, feed restarts, bulk replies."""

import io
import json
import os

import pytest

from aerofeed import schemas as S
from aerofeed.operators import records as R
from aerofeed.plans import pipeline
from aerofeed.sinks import index as I
from aerofeed.sources import read_topic

from tests.rows import same


class _Reply(io.BytesIO):
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_bulk_reply_with_failed_items_is_an_error(monkeypatch):
    # A made-up search-server reply: HTTP 200 with one failed item.
    reply = {"errors": True, "items": [{"index": {"_id": "a", "status": 201}},
                                       {"index": {"_id": "b", "status": 400, "error": {"type": "mapper_parsing"}}}]}
    monkeypatch.setattr("urllib.request.urlopen", lambda req, timeout: _Reply(json.dumps(reply).encode()))
    with pytest.raises(I.BulkError):
        I._post_bulk("http://search.invalid/_bulk", b"{}\n{}\n", 5.0, {})
    ok = {"errors": False, "items": [{"index": {"_id": "a", "status": 201}}]}
    monkeypatch.setattr("urllib.request.urlopen", lambda req, timeout: _Reply(json.dumps(ok).encode()))
    I._post_bulk("http://search.invalid/_bulk", b"{}\n{}\n", 5.0, {})


def test_bulk_body_is_action_then_source(spark, sf001, tmp_path):
    docs = R.message_documents(R.classify_messages(R.distinct_messages(pipeline.messages(spark, sf001)))).limit(5)
    I.save_bulk_text(I.bulk_lines(docs), str(tmp_path / "bulk"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "bulk")).collect()]
    assert len(lines) == 10
    for action, source in zip(lines[0::2], lines[1::2]):
        a, s = json.loads(action), json.loads(source)
        assert a["index"]["_index"] == S.INDEX and set(s) == set(S.RECORD_FIELDS)


def test_stateful_views_survive_restarts(spark, sf001, tmp_path):
    from aerofeed.streaming import stateful as ST

    landing = str(tmp_path / "landing")
    msgs = spark.read.parquet(os.path.join(sf001, "flight_messages.parquet"))
    msgs.repartitionByRange(4, "partition", "offset").write.parquet(landing)
    views = {
        "counts": (ST.window_counts_updates, ST.window_counts_table),
        "latest": (ST.latest_position_updates, ST.latest_position_table),
        "legs": (ST.flight_leg_updates, ST.legs_table),
    }
    for name, (updates, table) in views.items():
        split, whole = str(tmp_path / f"{name}-split"), str(tmp_path / f"{name}-whole")
        for trigger in ({"once": True}, {"once": True}, {"availableNow": True}):
            stream = read_topic(spark, landing, streaming=True, options={"maxFilesPerTrigger": "1"})
            ST.start_upserts(updates(stream), split, trigger=trigger).awaitTermination()
        ST.start_upserts(updates(read_topic(spark, landing, streaming=True)), whole,
                         trigger={"availableNow": True}).awaitTermination()
        assert same(table(spark, split).collect(), table(spark, whole).collect()), name


def test_watermarked_views_match_on_ordered_input(spark, sf001, tmp_path):
    from aerofeed.streaming import stateful as ST

    path = os.path.join(sf001, "flight_messages.parquet")
    outs = {}
    for wm in (None, "3 hours"):
        out = str(tmp_path / f"wm-{wm is not None}")
        ST.start_upserts(ST.window_counts_updates(read_topic(spark, path, streaming=True), watermark=wm), out,
                         trigger={"availableNow": True}).awaitTermination()
        outs[wm] = ST.window_counts_table(spark, out).collect()
    assert outs[None] and same(outs[None], outs["3 hours"])
