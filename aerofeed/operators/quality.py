"""Data-quality checks over the index and the landed snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed import session as SS
from aerofeed.functions import text as X
from aerofeed.functions import time as TM
from aerofeed.operators import sequences as Q

#: Plausibility rules on stored values: rule name -> (checked column, test on the value).
#: Each is evaluated only on non-null values; ``null_island`` also needs lng = 0.
IMPLAUSIBLE_RULES = (
    ("lat_range", "lat", lambda v: (v < -90) | (v > 90)),
    ("lng_range", "lng", lambda v: (v < -180) | (v > 180)),
    ("null_island", "lat", lambda v: (v == 0) & (F.col("lng") == 0)),
    ("alt_range", "alt", lambda v: (v < 0) | (v > 20000)),
    ("speed_range", "speed", lambda v: (v < 0) | (v > 1300)),
    ("dir_range", "dir", lambda v: (v < 0) | (v >= 360)),
    ("time_unit", "updated", lambda v: (v < 0) | (v >= TM.EPOCH_SECONDS_LIMIT)),
)


def implausible_values(idx: DataFrame) -> DataFrame:
    """One row per (document, broken rule) with the checked value."""
    checks = []
    for rule, col, test in IMPLAUSIBLE_RULES:
        v = F.col(col)
        hit = F.coalesce(v.isNotNull() & test(v), F.lit(False))
        checks.append(F.when(hit, F.struct(F.lit(rule).alias("rule"), v.cast("double").alias("value"))))
    broken = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return idx.select("doc_id", F.explode(broken).alias("_b")).select("doc_id", "_b.rule", "_b.value")


#: Expected forms of identifying codes (ASCII upper case, no surrounding space).
CODE_FORMATS = (
    ("hex", r"^[0-9A-F]{6}\z"),
    ("dep_icao", r"^[A-Z]{4}\z"),
    ("arr_icao", r"^[A-Z]{4}\z"),
    ("dep_iata", r"^[A-Z]{3}\z"),
    ("arr_iata", r"^[A-Z]{3}\z"),
    ("airline_icao", r"^[A-Z]{3}\z"),
    ("airline_iata", r"^[A-Z0-9]{2}\z"),
    ("flight_icao", r"^[A-Z]{3}[0-9]{1,4}\z"),
    ("flight_iata", r"^[A-Z0-9]{2}[0-9]{1,4}\z"),
)


def code_format_violations(idx: DataFrame) -> DataFrame:
    """One row per (document, code field) whose non-null value is badly formed."""
    checks = []
    for field, pattern in CODE_FORMATS:
        v = F.col(field)
        bad = v.isNotNull() & ~v.rlike(pattern)
        checks.append(F.when(bad, F.struct(F.lit(field).alias("field"), v.alias("value"))))
    broken = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return idx.select("doc_id", F.explode(broken).alias("_b")).select("doc_id", "_b.field", "_b.value")


def registration_conflicts(idx: DataFrame) -> DataFrame:
    """Addresses seen with two or more registrations (compared across case, space and dash variants)."""
    d = idx.select(X.norm_code(F.col("hex")).alias("hex"), X.norm_registration(F.col("reg_number")).alias("reg"))
    pairs = d.filter(F.col("hex").isNotNull() & F.col("reg").isNotNull()).distinct()
    g = pairs.groupBy("hex").agg(F.array_sort(F.collect_list("reg")).alias("regs"))
    return (g.withColumn("registrations", F.size("regs").cast("long")).filter(F.col("registrations") >= 2)
            .select("hex", "registrations", "regs"))


def first_of_copies(df: DataFrame, fields, order_cols, id_col: str = "doc_id") -> DataFrame:
    """For rows equal in ``fields`` (NULL equal to NULL), map each non-first row to the first one's id.

    The first row of each group (smallest ``order_cols``, then id) comes from a grouped
    ``min`` with a map-side partial pass, so a group repeated millions of times is
    reduced inside each task; only groups with copies are joined back, and the join on
    a hot group is the kind AQE splits.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_cols], F.col(id_col).alias("_id")))
    groups = (df.groupBy(*fields).agg(first.alias("_first"), F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select(*fields, F.col("_first._id").alias("_first_id")))
    cond = [F.col("d." + f).eqNullSafe(F.col("g." + f)) for f in fields]
    joined = df.alias("d").join(groups.alias("g"), cond, "inner")
    return (joined.filter(F.col("d." + id_col) != F.col("g._first_id"))
            .select(F.col("d." + id_col).alias(id_col), F.col("g._first_id").alias("first_" + id_col)))


def index_duplicates(idx: DataFrame) -> DataFrame:
    """Documents repeating another document's 20 fields, pointing to the earliest indexed copy."""
    return first_of_copies(idx, list(S.RECORD_FIELDS), ["indexed_at"])


def index_lag(idx: DataFrame, late_after: float = 600.0) -> DataFrame:
    """Per UTC hour of indexing: documents and the lag from report time to indexing."""
    d = idx.filter(TM.plausible_epoch(F.col("updated"))).select(
        TM.ts_hour(F.col("indexed_at")).alias("hour"),
        (TM.ts_seconds(F.col("indexed_at")) - F.col("updated")).alias("lag"))
    return d.groupBy("hour").agg(
        F.count(F.lit(1)).alias("documents"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"), F.sum((F.col("lag") > late_after).cast("long")).alias("late"))


def repeated_snapshots(snaps: DataFrame) -> DataFrame:
    """Poll files whose body repeats an earlier file exactly, pointing to the first one.

    Bodies are grouped by a SHA-256 digest and their length, so only a few dozen bytes
    per file are shuffled instead of the bodies themselves.
    """
    d = (snaps.filter(F.length("body") > 0)
         .select("snapshot_id", "polled_at", F.sha2(F.col("body"), 256).alias("_h"),
                 F.length("body").alias("_len")))
    return first_of_copies(d, ["_h", "_len"], ["polled_at"], "snapshot_id")


def feed_region() -> Column:
    """The feed region that a snapshot's id names, or null."""
    return F.when(F.col("snapshot_id").rlike("region=[^/]*/"), F.regexp_extract("snapshot_id", "region=([^/]*)/", 1))


def region_coverage(summary: DataFrame) -> DataFrame:
    """Polls, usable envelopes, empty ones and records per feed region and UTC hour.

    Every region has a row for every hour between the first and the last poll of any region, so that
    silence shows as zeros.  ``summary`` has one row per snapshot, with its status and records.
    """
    ok = F.col("status") == "ok"
    hours = summary.withColumn("region", feed_region()).filter("region is not null").groupBy(
        "region", TM.ts_hour(F.col("polled_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(ok).alias("usable"), F.count_if(ok & (F.col("records") == 0)).alias("empty"),
        F.sum("records").alias("records"))
    hours = SS.cut_lineage(hours)
    first, last = hours.agg(F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour"))).first()
    if first is None:
        return hours
    span = F.transform(F.sequence(F.lit(first), F.lit(last), F.lit(3600)), F.timestamp_seconds)
    every = hours.select("region").distinct().select("region", F.explode(span).alias("hour"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("polls", "usable", "empty", "records")]
    return every.join(hours, ["region", "hour"], "left").select("region", "hour", *counts)


def poll_gaps(summary: DataFrame, limit: float = 300.0) -> DataFrame:
    """Stretches longer than ``limit`` seconds between consecutive successful polls of one region.

    ``summary`` is the output of the snapshot summary (status and records per poll).
    """
    ok = (summary.filter((F.col("status") == "ok") & (F.col("records") > 0))
          .withColumn("region", feed_region()).filter("region is not null")
          .withColumn("_t", TM.ts_seconds(F.col("polled_at")))
          .withColumn("_bucket", F.floor(F.col("_t") / 86400).cast("long"))
          .select("region", "snapshot_id", "polled_at", "_t", "_bucket"))
    paired = Q.with_previous(ok, ["region"], ["polled_at", "snapshot_id"], ["polled_at", "_t"], "_bucket")
    return (paired.filter(F.col("prev_polled_at").isNotNull())
            .withColumn("gap_seconds", F.col("_t") - F.col("prev__t"))
            .filter(F.col("gap_seconds") > limit)
            .select("region", F.col("prev_polled_at").alias("gap_start"), F.col("polled_at").alias("gap_end"),
                    "gap_seconds"))
