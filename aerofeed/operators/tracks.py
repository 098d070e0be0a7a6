"""Per-aircraft views of the index: latest positions, tracks, legs, jumps and proximity.

The aircraft key is the transponder address trimmed and upper-cased.  Latest-of-group
queries use ``max_by`` aggregates (map-side partial aggregation, so the shared
``000000`` address costs no more than any other key).  Consecutive-report logic pairs
each report with the previous one through block-wise windows
(:mod:`aerofeed.operators.sequences`), so one busy address never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofeed.functions import geo as G
from aerofeed.functions import text as X
from aerofeed.functions import time as TM
from aerofeed.operators import positions as P
from aerofeed.operators import sequences as Q

#: Address shared by unconfigured transponders; several aircraft report under it.
SHARED_HEX = "000000"


def with_aircraft(idx: DataFrame, skip_shared: bool = False) -> DataFrame:
    """Documents with normalised ``hex_n``; rows without an address are dropped."""
    d = idx.withColumn("hex_n", X.norm_code(F.col("hex"))).filter(F.col("hex_n").isNotNull())
    if skip_shared:
        d = d.filter(F.col("hex_n") != SHARED_HEX)
    return d


def _latest(d: DataFrame, fields: list[str], order: list[str]) -> DataFrame:
    pick = F.max_by(F.struct(*[F.col(c) for c in fields]), F.struct(*[F.col(c) for c in order]))
    return d.groupBy("hex_n").agg(pick.alias("_doc")).select(F.col("hex_n").alias("hex"), "_doc.*")


def latest_position(idx: DataFrame) -> DataFrame:
    """The latest report of every aircraft (greatest updated, then latest indexed, then doc id)."""
    d = with_aircraft(idx.filter(TM.plausible_epoch(F.col("updated"))))
    return _latest(d, ["doc_id", "updated", "lat", "lng", "alt", "speed", "status"],
                   ["updated", "indexed_at", "doc_id"])


def positions_as_of(idx: DataFrame, t: int) -> DataFrame:
    """Where every aircraft was at epoch ``t``: its last report in ``[t - 3600, t]``."""
    d = with_aircraft(idx.filter(F.col("updated").between(t - 3600, t)))
    return _latest(d, ["doc_id", "updated", "lat", "lng", "alt"], ["updated", "indexed_at", "doc_id"])


def stale_aircraft(idx: DataFrame, silence: int = 3600) -> DataFrame:
    """Aircraft whose last report was airborne and older than ``silence`` seconds at the end of the data."""
    plausible = idx.filter(TM.plausible_epoch(F.col("updated")))
    # The end of the data is the latest plausible report time in the table, whatever its address.
    as_of = plausible.agg(F.max("updated")).first()[0]
    d = with_aircraft(plausible)
    if as_of is None:
        return d.select(F.col("hex_n").alias("hex"), F.col("doc_id").alias("last_doc_id"),
                        F.col("updated").alias("last_updated"),
                        F.lit(None).cast("long").alias("silence_seconds")).limit(0)
    last = _latest(d, ["doc_id", "updated", "status"], ["updated", "indexed_at", "doc_id"])
    return (last.filter((X.norm_label(F.col("status")) == "en-route") & (F.col("updated") < F.lit(as_of - silence)))
            .select("hex", F.col("doc_id").alias("last_doc_id"), F.col("updated").alias("last_updated"),
                    (F.lit(as_of) - F.col("updated")).cast("long").alias("silence_seconds")))


def distinct_reports(idx: DataFrame) -> DataFrame:
    """One row per (aircraft, report time): copies and the kept (earliest indexed) document."""
    d = with_aircraft(idx.filter(F.col("updated").isNotNull()))
    keep = F.min_by(F.struct("doc_id", "lat", "lng"), F.struct("indexed_at", "doc_id"))
    return (d.groupBy("hex_n", "updated").agg(F.count(F.lit(1)).alias("copies"), keep.alias("_k"))
            .select(F.col("hex_n").alias("hex"), "updated", "_k.doc_id", "copies", "_k.lat", "_k.lng"))


def aircraft_track(idx: DataFrame) -> DataFrame:
    """Each aircraft's reports in time order, repeated reports collapsed, numbered from 1."""
    d = with_aircraft(idx.filter(TM.plausible_epoch(F.col("updated")) & F.col("lat").isNotNull()
                                 & F.col("lng").isNotNull()))
    reports = d.groupBy("hex_n", "updated", "lat", "lng", "alt").agg(F.min("doc_id").alias("doc_id"))
    hour = F.floor(F.col("updated") / 3600).cast("long").alias("_bucket")
    reports = Q.split_crowded(reports.select("*", hour), ["hex_n"], ["updated", "doc_id"], "_bucket",
                              counted=d.select("hex_n", hour))
    numbered = P.number_within(reports, ["hex_n"], ["updated", "doc_id"], "_bucket", out_col="seq")
    return numbered.select(F.col("hex_n").alias("hex"), "seq", "doc_id", "updated", "lat", "lng", "alt")


def flight_legs(idx: DataFrame, gap: int = 1800) -> DataFrame:
    """Legs of each aircraft: reports separated by more than ``gap`` seconds start a new leg."""
    d = with_aircraft(idx.filter(TM.plausible_epoch(F.col("updated"))), skip_shared=True)
    points = d.groupBy("hex_n", "updated").agg(F.count(F.lit(1)).alias("_c"))
    legs = Q.sessions(points, ["hex_n"], "updated", gap, bucket_width=3600, count_col="_c")
    return legs.select(F.col("hex_n").alias("hex"), F.col("session_no").cast("int").alias("leg_no"),
                       F.col("start").alias("start_updated"), F.col("end").alias("end_updated"),
                       F.col("rows").cast("long").alias("reports"))


def _positioned(idx: DataFrame) -> DataFrame:
    return with_aircraft(idx.filter(TM.plausible_epoch(F.col("updated"))
                                    & G.valid_position(F.col("lat"), F.col("lng"))), skip_shared=True)


def position_jumps(idx: DataFrame, max_kmh: float = 1500.0) -> DataFrame:
    """Consecutive reports of one aircraft implying more than ``max_kmh``."""
    d = _positioned(idx).select("hex_n", "doc_id", "updated", "lat", "lng") \
        .withColumn("_bucket", F.floor(F.col("updated") / 3600).cast("long"))
    paired = Q.with_previous(d, ["hex_n"], ["updated", "doc_id"], ["doc_id", "updated", "lat", "lng"], "_bucket")
    dist = G.haversine_km(F.col("prev_lat"), F.col("prev_lng"), F.col("lat"), F.col("lng"))
    out = (paired.filter(F.col("prev_doc_id").isNotNull())
           .select(F.col("hex_n").alias("hex"), "doc_id", "prev_doc_id",
                   (F.col("updated") - F.col("prev_updated")).alias("dt_seconds"), dist.alias("distance_km"))
           .filter(F.col("dt_seconds") > 0)
           .withColumn("implied_kmh", F.col("distance_km") / (F.col("dt_seconds") / F.lit(3600.0))))
    return out.filter(F.col("implied_kmh") > F.lit(max_kmh))


def aircraft_daily_distance(idx: DataFrame) -> DataFrame:
    """Per aircraft and UTC day: reports, first and last seen, highest altitude, distance flown."""
    d = with_aircraft(idx.filter(TM.plausible_epoch(F.col("updated"))), skip_shared=True) \
        .withColumn("day", TM.epoch_day(F.col("updated")))
    days = d.groupBy("hex_n", "day").agg(
        F.count(F.lit(1)).alias("reports"), F.min("updated").alias("first_seen"),
        F.max("updated").alias("last_seen"), F.max("alt").alias("max_alt"))
    pos = (d.filter(G.valid_position(F.col("lat"), F.col("lng")))
           .select("hex_n", "day", "doc_id", "updated", "lat", "lng")
           .withColumn("_bucket", F.floor(F.col("updated") / 3600).cast("long")))
    paired = Q.with_previous(pos, ["hex_n", "day"], ["updated", "doc_id"], ["lat", "lng"], "_bucket")
    legs = paired.filter(F.col("prev_lat").isNotNull()).select(
        "hex_n", "day", G.haversine_km(F.col("prev_lat"), F.col("prev_lng"), F.col("lat"), F.col("lng")).alias("_d"))
    dist = legs.groupBy("hex_n", "day").agg(F.sum("_d").alias("distance_km"))
    return (days.join(dist, ["hex_n", "day"], "left")
            .select(F.col("hex_n").alias("hex"), "day", "reports", "first_seen", "last_seen", "max_alt",
                    F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km")))


def nearest_aircraft(idx: DataFrame, lat0: float, lng0: float, t0: int, t1: int, k: int = 5) -> DataFrame:
    """The ``k`` aircraft nearest to a point, each at its latest position in ``[t0, t1)``."""
    d = with_aircraft(idx.filter((F.col("updated") >= t0) & (F.col("updated") < t1)
                                 & G.valid_position(F.col("lat"), F.col("lng"))))
    last = d.groupBy("hex_n").agg(F.max_by(F.struct("doc_id", "lat", "lng"), F.struct("updated", "doc_id")).alias("_p"))
    dist = last.select(F.col("hex_n").alias("hex"), F.col("_p.doc_id").alias("doc_id"),
                       G.haversine_km(F.lit(lat0), F.lit(lng0), F.col("_p.lat"), F.col("_p.lng")).alias("distance_km"))
    w = Window.orderBy(F.col("distance_km"), F.col("hex"))
    return (dist.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rank", "hex", "doc_id", "distance_km"))


def bbox_search(idx: DataFrame, lat_min: float, lat_max: float, lng_min: float, lng_max: float,
                t0: int, t1: int) -> DataFrame:
    """Reports inside a box (bounds inclusive) during ``[t0, t1)``; a box may cross the 180th meridian."""
    lng_ok = (F.col("lng").between(lng_min, lng_max) if lng_min <= lng_max
              else (F.col("lng") >= lng_min) | (F.col("lng") <= lng_max))
    cond = (F.col("lat").between(lat_min, lat_max) & lng_ok
            & (F.col("updated") >= t0) & (F.col("updated") < t1))
    return idx.filter(cond).select("doc_id", "hex", "lat", "lng", "alt", "updated")


def flight_lookup(idx: DataFrame, code: str) -> DataFrame:
    """Reports of a flight by code, matched against both code systems, ignoring case and spaces."""
    want = code.strip().upper() if code is not None else ""
    cols = ["doc_id", "flight_iata", "flight_icao", "hex", "updated", "lat", "lng", "status"]
    if not want:
        return idx.select(*cols).limit(0)
    cond = (X.norm_code(F.col("flight_iata")) == want) | (X.norm_code(F.col("flight_icao")) == want)
    return idx.filter(F.coalesce(cond, F.lit(False))).select(*cols)


def proximity_pairs(idx: DataFrame, max_km: float = 10.0, max_alt_diff: float = 300.0,
                    min_alt: float = 300.0, cell_km: float = 30.0) -> DataFrame:
    """Pairs of airborne aircraft within ``max_km`` and ``max_alt_diff`` of each other in one UTC minute.

    A spatial join, not a comparison of all pairs: positions go to cubes of ``cell_km``
    in Earth-centred coordinates (no trouble at the poles or the date line).  Each
    report is probed from its own cube; a report is also copied to a neighbouring cube
    only when it lies within ``max_km`` of that cube's face, so a close pair always meets
    in one cube while each report is copied a few times on average.
    """
    d = (_positioned(idx).filter(X.norm_label(F.col("status")) == "en-route")
         .filter(F.col("alt").isNotNull() & (F.col("alt") >= min_alt))
         .select("hex_n", "lat", "lng", "alt", TM.floor_epoch(F.col("updated"), 60).alias("minute")))
    x, y, z = G.to_xyz_km(F.col("lat"), F.col("lng"))
    d = d.select("*", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    cells = []
    offsets = []
    for axis in ("_x", "_y", "_z"):
        c = F.floor(F.col(axis) / cell_km)
        lo = F.col(axis) - c * cell_km
        cells.append(c.cast("long").alias(axis + "c"))
        offsets.append(F.array(F.lit(0), F.when(lo < max_km, F.lit(-1)),
                               F.when(F.lit(cell_km) - lo < max_km, F.lit(1))))
    d = d.select("*", *cells)
    home = d.select("hex_n", "lat", "lng", "alt", "minute", "_xc", "_yc", "_zc")
    ox, oy, oz = offsets
    copies = (d.select("*", F.explode(F.filter(ox, lambda v: v.isNotNull())).alias("_dx"))
              .select("*", F.explode(F.filter(oy, lambda v: v.isNotNull())).alias("_dy"))
              .select("*", F.explode(F.filter(oz, lambda v: v.isNotNull())).alias("_dz"))
              .select(F.col("hex_n").alias("hex_b"), F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"),
                      F.col("alt").alias("alt_b"), "minute",
                      (F.col("_xc") + F.col("_dx")).alias("_xc"), (F.col("_yc") + F.col("_dy")).alias("_yc"),
                      (F.col("_zc") + F.col("_dz")).alias("_zc")))
    j = home.join(copies, ["minute", "_xc", "_yc", "_zc"], "inner").filter(F.col("hex_n") < F.col("hex_b"))
    j = j.filter(F.abs(F.col("alt") - F.col("alt_b")) < max_alt_diff)
    j = j.withColumn("distance_km", G.haversine_km(F.col("lat"), F.col("lng"), F.col("lat_b"), F.col("lng_b")))
    close = j.filter(F.col("distance_km") < max_km)
    return close.groupBy(F.col("hex_n").alias("hex_a"), "hex_b", F.timestamp_seconds("minute").alias("minute")) \
        .agg(F.min("distance_km").alias("distance_km"))
