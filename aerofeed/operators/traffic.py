"""Traffic reports over index documents: counts by route, airport, airline, status, area and time.

Every report here is a grouped aggregate.  Spark plans them as hash aggregates with a
map-side partial pass, so a hot key (the shared ``000000`` address, a hub airport) is
reduced inside each task before anything is shuffled.  Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.functions import geo as G
from aerofeed.functions import text as X
from aerofeed.functions import time as TM


def _hex(df: DataFrame) -> DataFrame:
    return df.withColumn("hex_n", X.norm_code(F.col("hex")))


def route_frame(idx: DataFrame) -> DataFrame:
    """Documents with a usable route: ``dep``/``arr`` normalised and both present."""
    return (idx.select(X.norm_code(F.col("dep_icao")).alias("dep"), X.norm_code(F.col("arr_icao")).alias("arr"),
                       X.norm_code(F.col("hex")).alias("hex_n"), X.norm_code(F.col("flight_icao")).alias("flight_n"))
            .filter(F.col("dep").isNotNull() & F.col("arr").isNotNull()))


def route_counts(idx: DataFrame) -> DataFrame:
    """Per (dep, arr): reports, distinct aircraft and distinct flight codes."""
    return route_frame(idx).groupBy("dep", "arr").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("hex_n").alias("aircraft"),
        F.countDistinct("flight_n").alias("flights"))


def top_routes(idx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes flown by the most distinct aircraft (then most reports, then codes)."""
    from pyspark.sql import Window

    counts = route_frame(idx).groupBy("dep", "arr").agg(
        F.countDistinct("hex_n").alias("aircraft"), F.count(F.lit(1)).alias("reports"))
    w = Window.orderBy(F.col("aircraft").desc(), F.col("reports").desc(), F.col("dep"), F.col("arr"))
    # ``row_number() <= k`` is planned as a per-task top-k before the single-partition window.
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rank", "dep", "arr", "aircraft", "reports"))


def airport_traffic(idx: DataFrame) -> DataFrame:
    """Per airport: distinct aircraft departing, arriving, and documents naming it."""
    d = idx.select(X.norm_code(F.col("dep_icao")).alias("dep"), X.norm_code(F.col("arr_icao")).alias("arr"),
                   X.norm_code(F.col("hex")).alias("hex_n"))
    named = F.array_distinct(F.filter(F.array("dep", "arr"), lambda x: x.isNotNull()))
    ex = d.select("dep", "arr", "hex_n", F.explode(named).alias("airport"))
    return ex.groupBy("airport").agg(
        F.countDistinct(F.when(F.col("airport") == F.col("dep"), F.col("hex_n"))).alias("departing"),
        F.countDistinct(F.when(F.col("airport") == F.col("arr"), F.col("hex_n"))).alias("arriving"),
        F.count(F.lit(1)).alias("reports"))


def airline_activity(idx: DataFrame) -> DataFrame:
    """Per airline and UTC hour: reports, distinct aircraft, distinct flight codes."""
    d = idx.filter(TM.plausible_epoch(F.col("updated"))).select(
        X.norm_code(F.col("airline_icao")).alias("airline"),
        TM.epoch_bucket_ts(F.col("updated"), 3600).alias("hour"),
        X.norm_code(F.col("hex")).alias("hex_n"), X.norm_code(F.col("flight_icao")).alias("flight_n"))
    return d.filter(F.col("airline").isNotNull()).groupBy("airline", "hour").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("hex_n").alias("aircraft"),
        F.countDistinct("flight_n").alias("flights"))


def status_counts(idx: DataFrame) -> DataFrame:
    """Reports per UTC hour and normalised status (blank status is its own NULL group)."""
    d = idx.filter(TM.plausible_epoch(F.col("updated")))
    return d.groupBy(TM.epoch_bucket_ts(F.col("updated"), 3600).alias("hour"),
                     X.norm_label(F.col("status")).alias("status")).agg(F.count(F.lit(1)).alias("reports"))


def type_mix(idx: DataFrame) -> DataFrame:
    """Per airline and aircraft type: distinct aircraft and reports."""
    d = idx.select(X.norm_code(F.col("airline_icao")).alias("airline"),
                   X.norm_code(F.col("aircraft_icao")).alias("aircraft_type"),
                   X.norm_code(F.col("hex")).alias("hex_n"))
    return (d.filter(F.col("airline").isNotNull() & F.col("aircraft_type").isNotNull())
            .groupBy("airline", "aircraft_type")
            .agg(F.countDistinct("hex_n").alias("aircraft"), F.count(F.lit(1)).alias("reports")))


def flag_counts(idx: DataFrame) -> DataFrame:
    """Per registration country code (blank codes form one NULL group): aircraft and reports."""
    d = idx.select(X.norm_code(F.col("flag")).alias("flag"), X.norm_code(F.col("hex")).alias("hex_n"))
    return d.groupBy("flag").agg(F.countDistinct("hex_n").alias("aircraft"), F.count(F.lit(1)).alias("reports"))


def en_route(c) -> F.Column:
    return X.norm_label(c) == "en-route"


def airborne_counts(idx: DataFrame, width: int = 600) -> DataFrame:
    """Distinct airborne aircraft and reports per ``width``-second interval."""
    d = (idx.filter(TM.plausible_epoch(F.col("updated")) & en_route(F.col("status")))
         .select(TM.epoch_bucket_ts(F.col("updated"), width).alias("bucket"),
                 X.norm_code(F.col("hex")).alias("hex_n"))
         .filter(F.col("hex_n").isNotNull()))
    return d.groupBy("bucket").agg(F.countDistinct("hex_n").alias("aircraft"), F.count(F.lit(1)).alias("reports"))


def grid_density(idx: DataFrame) -> DataFrame:
    """Reports and distinct aircraft per one-degree cell and UTC hour."""
    d = (idx.filter(TM.plausible_epoch(F.col("updated")) & G.valid_position(F.col("lat"), F.col("lng")))
         .select(TM.epoch_bucket_ts(F.col("updated"), 3600).alias("hour"),
                 F.floor("lat").cast("int").alias("lat_cell"), F.floor("lng").cast("int").alias("lng_cell"),
                 X.norm_code(F.col("hex")).alias("hex_n")))
    return d.groupBy("hour", "lat_cell", "lng_cell").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("hex_n").alias("aircraft"))


def speed_alt_profile(idx: DataFrame) -> DataFrame:
    """Speed and altitude summary of airborne reports per aircraft type."""
    d = (idx.filter(en_route(F.col("status")))
         .withColumn("aircraft_type", X.norm_code(F.col("aircraft_icao")))
         .filter(F.col("aircraft_type").isNotNull()))
    return d.groupBy("aircraft_type").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed"), F.avg("speed").alias("avg_speed"),
        F.min("alt").alias("min_alt"), F.max("alt").alias("max_alt"), F.avg("alt").alias("avg_alt"))


def route_changes(idx: DataFrame) -> DataFrame:
    """Flight codes reported with two or more routes on one UTC day."""
    d = (idx.filter(TM.plausible_epoch(F.col("updated")))
         .select(X.norm_code(F.col("flight_icao")).alias("flight_icao"),
                 TM.epoch_day(F.col("updated")).alias("day"),
                 F.concat_ws("-", X.norm_code(F.col("dep_icao")), X.norm_code(F.col("arr_icao"))).alias("route"),
                 X.norm_code(F.col("dep_icao")).alias("dep"), X.norm_code(F.col("arr_icao")).alias("arr"))
         .filter(F.col("flight_icao").isNotNull() & F.col("dep").isNotNull() & F.col("arr").isNotNull()))
    g = d.groupBy("flight_icao", "day").agg(F.array_sort(F.collect_set("route")).alias("route_list"))
    return (g.withColumn("routes", F.size("route_list").cast("long")).filter(F.col("routes") >= 2)
            .select("flight_icao", "day", "routes", "route_list"))
