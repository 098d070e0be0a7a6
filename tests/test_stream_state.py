"""Streams that remember: messages seen, legs closed and corrected, first reports; each across restarts.

All flights are made up for the test.
"""

import json
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from aerofeed import schemas as S
from aerofeed.sinks.index import read_documents
from aerofeed.sources import read_topic
from aerofeed.streaming import stateful as ST
from aerofeed.streaming.legs import joined
from aerofeed.streaming.seen import add_to_ranges

ONCE = {"availableNow": True}


@pytest.fixture
def topic(spark, tmp_path):
    """Lands messages of (offset, aircraft, report time) as one more file of a topic."""
    folder = str(tmp_path / "topic")

    def land(*reports):
        rows = []
        for offset, aircraft, updated in reports:
            record = dict.fromkeys(S.RECORD_FIELDS) | {"hex": aircraft, "updated": updated, "lat": float(offset)}
            rows.append((None, json.dumps(record).encode(), "t", 0, offset, None, 0))
        spark.createDataFrame(rows, S.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        return read_topic(spark, folder, streaming=True)
    return land


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_offset_ranges_equal_a_set():
    rng = random.Random(3)
    first = last = np.empty(0, np.int64)
    seen = set()
    for _ in range(200):
        offsets = np.unique([rng.randrange(300) for _ in range(rng.randrange(1, 9))])
        new, first, last = add_to_ranges(first, last, offsets)
        assert new.tolist() == [x not in seen for x in offsets.tolist()]
        seen |= set(offsets.tolist())
        assert {x for a, b in zip(first, last) for x in range(a, b + 1)} == seen
        assert (first[1:] > last[:-1] + 1).all()


def test_joined_legs():
    legs = [(100, 200, 3, True), (500, 500, 1, True)]
    assert joined(legs, 100) == legs
    assert joined([*legs, (290, 290, 2, False)], 100) == [(100, 290, 5, False), (500, 500, 1, True)]
    assert joined([*legs, (350, 350, 1, False)], 150) == [(100, 500, 5, False)]


def test_a_leg_is_written_once_closed_and_mended_by_late_reports(spark, topic, tmp_path):
    out = str(tmp_path / "legs")

    def catch_up(*reports):
        ST.start_upserts(ST.flight_leg_updates(topic(*reports), gap=1800, lateness="0 seconds"), out, ONCE).awaitTermination()
        return rows(ST.closed_legs_table(spark, out)), rows(ST.legs_table(spark, out))

    closed, every = catch_up((1, "a1 ", 1000), (2, "A1", 2000), (2, "A1", 2000), (3, "B2", 2100))
    assert closed == [] and every == [("A1", 1000, 2000, 2), ("B2", 2100, 2100, 1)]
    # Another aircraft moves the clock on; the two legs are silent for too long.  A copy counts once.
    closed, every = catch_up((4, "C3", 9000), (1, "a1 ", 1000))
    assert closed == [("A1", 1000, 2000, 2), ("B2", 2100, 2100, 1)]
    assert every == [*closed, ("C3", 9000, 9000, 1)]
    # Late reports: one starts the leg earlier, one is a leg of its own, one reopens a leg.
    closed, every = catch_up((5, "A1", 500), (6, "A1", 5000), (7, "B2", 3900), (8, "C3", 9100), (9, "B2", 5700), (10, "B2", 7400))
    assert closed == [("A1", 500, 2000, 3), ("A1", 5000, 5000, 1)]
    assert every == [*closed, ("B2", 2100, 7400, 4), ("C3", 9000, 9100, 2)]
    # Two closed legs become one.
    closed, _ = catch_up((11, "A1", 3500), (12, "C3", 20000))
    assert closed == [("A1", 500, 5000, 5), ("B2", 2100, 7400, 4), ("C3", 9000, 9100, 2)]


def test_an_aircraft_with_many_open_legs_has_one_timer(spark, topic, tmp_path):
    out = str(tmp_path / "timers")
    updates = ST.flight_leg_updates(topic(*[(i, "A1", 10_000 * i) for i in range(5)]), gap=1800, lateness="10 days")
    ST.start_upserts(updates, out, ONCE).awaitTermination()
    assert rows(ST.legs_table(spark, out)) == [("A1", 10_000 * i, 10_000 * i, 1) for i in range(5)]
    timers = spark.read.format("statestore").option("readRegisteredTimers", True).load(f"{out}/checkpoint")
    assert [t.expiration_timestamp_ms for t in timers.collect()] == [1_801_000]


def test_copies_count_once_across_restarts(spark, topic, tmp_path):
    out = str(tmp_path / "counts")
    for reports in [(5, "A", 10), (6, "A", 10), (5, "A", 10)], [(6, "A", 10), (4, "B", 10), (200_000, "A", 10)], [(4, "B", 10)]:
        ST.start_upserts(ST.window_counts_updates(topic(*reports)), out, ONCE).awaitTermination()
    assert [(r.reports, r.aircraft) for r in ST.window_counts_table(spark, out).collect()] == [(4, 2)]


def test_first_reports_are_documents_of_the_index(spark, topic, tmp_path):
    out = str(tmp_path / "reports")

    def catch_up(*reports):
        ST.start_report_index(topic(*reports), out, ONCE).awaitTermination()
        return sorted((r.doc_id, r.updated, r.lat) for r in read_documents(spark, f"{out}/index").collect())

    assert catch_up((5, "A", 10), (6, "a ", 10), (7, "A", 5000)) == [("t-0-5", 10, 5.0), ("t-0-7", 5000, 7.0)]
    assert catch_up((8, "A", 10), (3, "A", 10), (9, "B", 10)) == [("t-0-3", 10, 3.0), ("t-0-7", 5000, 7.0), ("t-0-9", 10, 9.0)]


def test_aircraft_share_the_state_of_first_reports(spark, topic, tmp_path):
    out = str(tmp_path / "shared")
    ST.start_report_index(topic(*[(i, f"A{i}", 10) for i in range(300)]), out, ONCE).awaitTermination()
    assert read_documents(spark, f"{out}/index").count() == 300
    state = spark.read.format("statestore").option("stateVarName", "seen").load(f"{out}/checkpoint")
    assert state.count() <= ST.AIRCRAFT_GROUPS < 300


def test_an_alert_starts_with_its_first_message(spark, tmp_path):
    out, folder = str(tmp_path / "alerts"), str(tmp_path / "topic")

    def catch_up(*reports):
        messages = [(None, json.dumps({"hex": "A1", "squawk": 7700, "updated": at}).encode(), "t", 0, offset, None, 0)
                    for offset, at in reports]
        spark.createDataFrame(messages, S.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        ST.start_upserts(ST.emergency_updates(read_topic(spark, folder, streaming=True)), out, ONCE).awaitTermination()
        return rows(ST.emergency_table(spark, out))

    assert catch_up((1, 5000)) == [("A1", "7700", 5000, 5000, 1)]
    assert catch_up((2, 9000), (1, 5000)) == [("A1", "7700", 5000, 5000, 1), ("A1", "7700", 9000, 9000, 1)]
    assert catch_up((3, 7200), (4, 4000)) == [("A1", "7700", 4000, 5000, 2), ("A1", "7700", 7200, 9000, 2)]


def test_views_of_an_empty_topic(spark, topic, tmp_path):
    stream = topic()
    for k, (updates, table) in enumerate([(ST.window_counts_updates, ST.window_counts_table), (ST.flight_leg_updates, ST.legs_table),
                                          (ST.latest_position_updates, ST.latest_position_table),
                                          (ST.reject_rate_updates, ST.reject_rate_table)]):
        ST.start_upserts(updates(stream), str(tmp_path / str(k)), ONCE).awaitTermination()
        assert table(spark, str(tmp_path / str(k))).collect() == []
