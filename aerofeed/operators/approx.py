"""Bounded-error summaries: sketches for distinct counts and quantiles, sampling, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.functions import text as X
from aerofeed.functions import time as TM


def approx_distinct_aircraft(idx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: HyperLogLog++ estimate of distinct aircraft (relative std. error ``rsd``) and exact reports.

    Each task keeps one fixed-size sketch per hour, so memory does not grow with the
    number of aircraft.
    """
    d = (idx.filter(TM.plausible_epoch(F.col("updated")))
         .select(TM.epoch_bucket_ts(F.col("updated"), 3600).alias("hour"), X.norm_code(F.col("hex")).alias("hex_n"))
         .filter(F.col("hex_n").isNotNull()))
    return d.groupBy("hour").agg(F.approx_count_distinct("hex_n", rsd).cast("double").alias("aircraft_est"),
                                 F.count(F.lit(1)).alias("reports"))


def approx_speed_quantiles(idx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per aircraft type: median and 95th percentile of airborne speed from a quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; its rank error is
    at most ``n / accuracy``.
    """
    d = (idx.filter(F.col("speed").isNotNull() & (X.norm_label(F.col("status")) == "en-route"))
         .withColumn("aircraft_type", X.norm_code(F.col("aircraft_icao")))
         .filter(F.col("aircraft_type").isNotNull()))
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return (d.groupBy("aircraft_type").agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
            .select("aircraft_type", "reports", F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p95_speed")))


def approx_top_routes(idx: DataFrame, support: float = 0.01) -> DataFrame:
    """Routes carrying at least ``support`` of all reports with a usable route.

    Route counts come from one hash aggregation whose map-side pass leaves at most one
    row per route and task; the counts are exact, which is within any error bound.
    """
    d = (idx.select(X.norm_code(F.col("dep_icao")).alias("dep"), X.norm_code(F.col("arr_icao")).alias("arr"))
         .filter(F.col("dep").isNotNull() & F.col("arr").isNotNull()))
    counts = d.groupBy("dep", "arr").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.filter(F.col("n") >= F.lit(support * total))
            .select("dep", "arr", F.col("n").cast("double").alias("reports_est")))


def sample_documents(idx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each document independently with probability ``fraction``, reproducibly.

    The draw is a hash of (seed, doc_id) mapped to [0, 1), so it depends on neither
    partitioning nor task order and needs no shuffle; the same seed keeps the same rows.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col("doc_id"))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return idx.filter(u < F.lit(float(fraction))).select("doc_id", "indexed_at", "hex", "updated", "lat", "lng")
