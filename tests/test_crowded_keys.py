"""One address with most of the reports, many of them in the same second.  All rows are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from aerofeed.operators import flights, sequences, tracks

MOST = 100


@pytest.fixture
def reports(spark):
    draw = random.Random(3)
    rows = []
    for k in range(3000):
        address = "000000" if k % 4 else f"a{k % 7}"
        updated = 1_773_400_000 + (5 if k % 3 else draw.randrange(9000))
        rows.append((address, f"d{draw.randrange(10**9)}-{k}", updated, float(k % 60), 1.0, None, f"R{draw.randrange(3)}", "B738", "NL"))
    return spark.createDataFrame(rows, "hex string, doc_id string, updated long, lat double, lng double, alt double, "
                                       "reg_number string, aircraft_icao string, flag string")


def test_no_part_is_crowded(reports):
    d = reports.withColumn("b", F.floor(F.col("updated") / 3600))
    parts = sequences.split_crowded(d, ["hex"], ["updated", "doc_id"], "b", most_rows=MOST)
    assert parts.count() == 3000
    held = parts.groupBy("hex", "b").agg(F.count("*").alias("n"), F.min(F.struct("updated", "doc_id")).alias("low"),
                                         F.max(F.struct("updated", "doc_id")).alias("high")).orderBy("hex", "b").collect()
    assert max(r.n for r in held) <= 1.5 * MOST < d.groupBy("hex", "b").count().agg(F.max("count")).first()[0]
    assert all(a.high < b.low for a, b in zip(held, held[1:]) if a.hex == b.hex)


@pytest.mark.parametrize("job", [tracks.aircraft_track, flights.identity_changes])
def test_results_do_not_depend_on_the_split(reports, monkeypatch, job):
    whole = sorted(map(tuple, job(reports).collect()), key=repr)
    monkeypatch.setattr(sequences, "BUCKET_ROWS", MOST)
    assert whole and sorted(map(tuple, job(reports).collect()), key=repr) == whole


def test_track_follows_time_then_document(reports, monkeypatch):
    monkeypatch.setattr(sequences, "BUCKET_ROWS", MOST)
    first = {}
    for r in reports.collect():
        key = r.hex.upper(), r.updated, r.lat
        first[key] = min(r.doc_id, first.get(key, r.doc_id))
    want, seq = [], {}
    for address, updated, doc_id in sorted((a, t, d) for (a, t, _), d in first.items()):
        seq[address] = seq.get(address, 0) + 1
        want.append((address, seq[address], doc_id))
    assert sorted(tuple(r) for r in tracks.aircraft_track(reports).select("hex", "seq", "doc_id").collect()) == want
