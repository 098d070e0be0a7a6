"""Index jobs whose results are checked by bounds, laws or a brute-force version."""

import collections
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerofeed.operators import graph as GR
from aerofeed.operators import models
from aerofeed.operators import tracks as TR
from aerofeed.plans import index_jobs, model_jobs

from tests import brute
from tests.rows import same


def index_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "flight_index.parquet")).to_pylist()


def norm(c):
    if c is None:
        return None
    c = c.strip().upper()
    return c or None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_airport_rank_matches_power_iteration(spark, data):
    w = collections.defaultdict(set)
    for r in index_rows(data):
        d, a, h = norm(r["dep_icao"]), norm(r["arr_icao"]), norm(r["hex"])
        if d and a and h and d != a:
            w[(d, a)].add(h)
    nodes = sorted({d for d, _ in w} | {a for _, a in w})
    n = len(nodes)
    out = collections.Counter()
    for (d, _), hs in w.items():
        out[d] += len(hs)
    rank = {v: 1 / n for v in nodes}
    for _ in range(1000):
        dang = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dang / n for v in nodes}
        for (d, a), hs in w.items():
            new[a] += 0.85 * rank[d] * len(hs) / out[d]
        rank = new
    got = {r.airport: r.rank for r in model_jobs.airport_rank(spark, data).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(abs(got[v] - rank[v]) for v in nodes) < 1e-9


def test_route_components_match_union_find(spark, data):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in index_rows(data):
        d, a = norm(r["dep_icao"]), norm(r["arr_icao"])
        if d and a:
            ra, rb = find(d), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = [(v, min(ms), len(ms)) for ms in members.values() for v in ms]
    assert same(model_jobs.route_components(spark, data).collect(), want)


def test_components_on_made_up_network(spark):
    # Two islands and a self-loop; codes made up for the test.
    edges = spark.createDataFrame([("B", "C"), ("C", "D"), ("A", "B"), ("X", "Y"), ("Z", "Z")], "src string, dst string")
    got = {r.node: r.component for r in GR.connected_components(edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "X": "X", "Y": "X", "Z": "Z"}


def test_approximate_summaries_within_bounds(spark, data):
    rows = index_rows(data)
    hours = collections.defaultdict(set)
    for r in rows:
        h, u = norm(r["hex"]), r["updated"]
        if h and u is not None and 0 <= u < 10**11:
            hours[u // 3600].add(h)
    est = {r.hour.timestamp() // 3600: r.aircraft_est for r in index_jobs.approx_distinct_aircraft(spark, data).collect()}
    for hr, hs in hours.items():
        assert abs(est[hr] - len(hs)) <= 0.05 * len(hs)
    speeds = collections.defaultdict(list)
    for r in rows:
        t = norm(r["aircraft_icao"])
        if t and r["speed"] is not None and (r["status"] or "").strip().lower() == "en-route":
            speeds[t].append(r["speed"])
    for q in index_jobs.approx_speed_quantiles(spark, data).collect():
        v = sorted(speeds[q.aircraft_type])
        n = len(v)
        assert q.reports == n
        for target, got in ((0.5, q.p50_speed), (0.95, q.p95_speed)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(rk - target * n) for rk in ranks) <= max(0.01 * n, 1)
    routes = collections.Counter((norm(r["dep_icao"]), norm(r["arr_icao"])) for r in rows
                                 if norm(r["dep_icao"]) and norm(r["arr_icao"]))
    n = sum(routes.values())
    got = {(r.dep, r.arr): r.reports_est for r in index_jobs.approx_top_routes(spark, data).collect()}
    for k, c in routes.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, e in got.items():
        assert abs(e - routes[k]) <= 0.005 * n


def test_sample_documents(spark, sf001):
    n = len(index_rows(sf001))
    a = index_jobs.sample_documents(spark, sf001, 0.01, 42).collect()
    b = index_jobs.sample_documents(spark, sf001, 0.01, 42).collect()
    c = index_jobs.sample_documents(spark, sf001, 0.01, 43).collect()
    assert same(a, b)
    assert {r.doc_id for r in a} != {r.doc_id for r in c}
    assert len({r.doc_id for r in a}) == len(a)
    big = index_jobs.sample_documents(spark, sf001, 0.3, 7).count()
    for size, f in ((len(a), 0.01), (big, 0.3)):
        assert abs(size - n * f) <= 4 * math.sqrt(n * f * (1 - f))


def test_status_classifier_quality(spark, sf001):
    labels = {r["doc_id"]: (r["status"] or "").strip().lower() for r in index_rows(sf001)}
    got = model_jobs.status_classifier(spark, sf001).collect()
    assert got and all(r.predicted in ("scheduled", "en-route", "landed") for r in got)
    acc = sum(r.predicted == labels[r.doc_id] for r in got) / len(got)
    er = [r for r in got if labels[r.doc_id] == "en-route"]
    assert acc >= 0.85
    assert sum(r.predicted == "en-route" for r in er) / len(er) >= 0.95
    test_ids = {r["doc_id"] for r in index_rows(sf001)
                if r["updated"] is not None and 1773424800 <= r["updated"] < 10**11
                and labels[r["doc_id"]] in ("scheduled", "en-route", "landed")
                and r["alt"] is not None and r["speed"] is not None}
    assert {r.doc_id for r in got} == test_ids


def test_models_cover_their_rows(spark, sf001):
    clusters = model_jobs.position_clusters(spark, sf001).collect()
    assert clusters and all(-90 <= r.center_lat <= 90 and -180 <= r.center_lng <= 180 for r in clusters)
    scores = model_jobs.position_anomaly_model(spark, sf001)
    assert scores.count() == len(index_rows(sf001))
    assert scores.filter(F.col("score") < 0).count() == 0


def test_arrivals_are_predicted_better_than_by_the_busiest_airport(spark, sf001):
    rows = model_jobs.arrival_airport_model(spark, sf001).collect()
    busiest = collections.Counter(r.actual for r in rows).most_common(1)[0][1]
    assert len({r.doc_id for r in rows}) == len(rows)
    assert sum(r.correct for r in rows) > 3 * busiest


def test_arrivals_among_thousands_of_airports(spark):
    # Reports made up for the test: each of 1,500 airports has one route, flown before and after the split.
    n = F.col("id") % 1500
    code = lambda k: F.concat(F.lit("K"), F.lpad(k.cast("string"), 4, "0"))
    reports = spark.range(3000).select(
        F.col("id").cast("string").alias("doc_id"), (F.col("id") * 10).alias("updated"), F.lit("en-route").alias("status"),
        code(n).alias("dep_icao"), code((n + 7) % 1500).alias("arr_icao"), F.lit(None).cast("string").alias("airline_icao"),
        F.lit(90.0).alias("dir"), F.lit(10.0).alias("lat"), F.lit(20.0).alias("lng"))
    got = models.arrival_airport_model(reports, split=15000)
    assert got.count() == 1500 and got.filter("not correct").count() == 0


def test_poll_gaps(spark, data):
    rows = pq.read_table(os.path.join(data, "feed_snapshots.parquet")).to_pylist()
    by_region = collections.defaultdict(list)
    import re

    for s in rows:
        resp = brute.envelope(s["body"])
        m = re.search(r"region=([^/]*)/", s["snapshot_id"])
        if resp and m:
            by_region[m.group(1)].append((s["polled_at"], s["snapshot_id"]))
    want = []
    for reg, polls in by_region.items():
        polls.sort()
        for (a, _), (b, _) in zip(polls, polls[1:]):
            gap = (b - a).total_seconds()
            if gap > 300:
                want.append((reg, a, b, gap))
    assert same(index_jobs.poll_gaps(spark, data).collect(), want)


def test_lookup_and_box_laws(spark, sf001):
    idx = spark.read.parquet(os.path.join(sf001, "flight_index.parquet"))
    code = index_jobs.busiest_flight_code(idx)
    a = TR.flight_lookup(idx, code).collect()
    b = TR.flight_lookup(idx, "  " + code.lower() + " ").collect()
    assert a and same(a, b) and len({r.doc_id for r in a}) == len(a)
    assert TR.flight_lookup(idx, "").count() == 0
    wrap = TR.bbox_search(idx, -90, 90, 170, -170, 0, 10**11).collect()
    assert all(r.lng >= 170 or r.lng <= -170 for r in wrap)
    want = [r for r in index_rows(sf001) if r["lat"] is not None and r["lng"] is not None
            and r["updated"] is not None and (r["lng"] >= 170 or r["lng"] <= -170)]
    assert len(wrap) == len(want)
