"""Jobs over the document index (``flight_index``) and the landed snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeed.functions import text as X
from aerofeed.operators import approx as A
from aerofeed.operators import flights as FL
from aerofeed.operators import quality as QA
from aerofeed.operators import records as R
from aerofeed.operators import tracks as TR
from aerofeed.operators import traffic as TF
from aerofeed.plans.pipeline import index, snapshots


def _epoch(y: int, m: int, d: int, h: int = 0) -> int:
    return int(dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc).timestamp())


#: Default moments of the example queries (UTC).
AS_OF_DEFAULT = _epoch(2026, 3, 13, 12)
NEAREST_WINDOW_DEFAULT = (_epoch(2026, 3, 13, 11), _epoch(2026, 3, 13, 12))
BBOX_WINDOW_DEFAULT = (_epoch(2026, 3, 13, 6), _epoch(2026, 3, 13, 12))


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known report of every aircraft: the live-map query."""
    return TR.latest_position(index(spark, data_dir))


def positions_as_of(spark: SparkSession, data_dir: str, t: int = AS_OF_DEFAULT) -> DataFrame:
    """Where every aircraft was at a past moment."""
    return TR.positions_as_of(index(spark, data_dir), t)


def stale_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft last seen airborne and silent for over an hour at the end of the data."""
    return TR.stale_aircraft(index(spark, data_dir))


def distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated reports collapsed to one per aircraft and report time."""
    return TR.distinct_reports(index(spark, data_dir))


def aircraft_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered positions of each aircraft."""
    return TR.aircraft_track(index(spark, data_dir))


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs separated by more than thirty minutes of silence."""
    return TR.flight_legs(index(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive reports implying an impossible ground speed."""
    return TR.position_jumps(index(spark, data_dir))


def aircraft_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's day: reports, first and last seen, highest altitude, distance flown."""
    return TR.aircraft_daily_distance(index(spark, data_dir))


def nearest_aircraft(spark: SparkSession, data_dir: str, lat0: float = 50.0, lng0: float = 8.0,
                     window: tuple[int, int] = NEAREST_WINDOW_DEFAULT, k: int = 5) -> DataFrame:
    """The k aircraft closest to a point by their latest position in a time window."""
    return TR.nearest_aircraft(index(spark, data_dir), lat0, lng0, window[0], window[1], k)


def proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airborne aircraft reported close together in the same minute."""
    return TR.proximity_pairs(index(spark, data_dir))


def bbox_search(spark: SparkSession, data_dir: str, lat_min: float = 30.0, lat_max: float = 60.0,
                lng_min: float = -20.0, lng_max: float = 40.0,
                window: tuple[int, int] = BBOX_WINDOW_DEFAULT) -> DataFrame:
    """Indexed reports inside a box during a time window."""
    return TR.bbox_search(index(spark, data_dir), lat_min, lat_max, lng_min, lng_max, window[0], window[1])


def busiest_flight_code(idx: DataFrame) -> str | None:
    """The flight code (IATA form) with the most reports: the default subject of a lookup."""
    codes = idx.select(X.norm_code(F.col("flight_iata")).alias("code")).filter(F.col("code").isNotNull())
    top = codes.groupBy("code").count().orderBy(F.col("count").desc(), F.col("code")).first()
    return None if top is None else top["code"]


def flight_lookup(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """Every report of a flight by its code in either code system (the busiest flight by default)."""
    idx = index(spark, data_dir)
    if code is None:
        code = busiest_flight_code(idx) or ""
    return TR.flight_lookup(idx, code)


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, aircraft and flight codes per departure-arrival pair."""
    return TF.route_counts(index(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k routes flown by the most distinct aircraft."""
    return TF.top_routes(index(spark, data_dir), k)


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft departing from and arriving at each airport."""
    return TF.airport_traffic(index(spark, data_dir))


def airline_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's hourly reports, aircraft and flight codes."""
    return TF.airline_activity(index(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per hour by normalised flight status."""
    return TF.status_counts(index(spark, data_dir))


def type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft of each type per airline."""
    return TF.type_mix(index(spark, data_dir))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft and reports per registration country."""
    return TF.flag_counts(index(spark, data_dir))


def airborne_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct airborne aircraft per ten-minute interval."""
    return TF.airborne_counts(index(spark, data_dir))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and aircraft per one-degree cell and hour."""
    return TF.grid_density(index(spark, data_dir))


def speed_alt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and altitude of airborne reports per aircraft type."""
    return TF.speed_alt_profile(index(spark, data_dir))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight codes flown on more than one route in a day."""
    return TF.route_changes(index(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with impossible position, motion or time values, one row per broken rule."""
    return QA.implausible_values(index(spark, data_dir))


def code_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with badly formed identifying codes, one row per faulty field."""
    return QA.code_format_violations(index(spark, data_dir))


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses seen with more than one registration."""
    return QA.registration_conflicts(index(spark, data_dir))


def index_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeating another document's fields under a different id."""
    return QA.index_duplicates(index(spark, data_dir))


def index_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly lag from report time to indexing."""
    return QA.index_lag(index(spark, data_dir))


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll files repeating an earlier file's body."""
    return QA.repeated_snapshots(snapshots(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str, limit: float = 300.0) -> DataFrame:
    """Feed outages: long stretches between successful polls of one region."""
    return QA.poll_gaps(R.snapshot_summary(snapshots(spark, data_dir)), limit)


def feed_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls landed, usable envelopes and records carried per feed region and hour."""
    return QA.region_coverage(R.snapshot_summary(snapshots(spark, data_dir)))


def aircraft_identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that change the registration, type or flag known for their transponder address."""
    return FL.identity_changes(index(spark, data_dir))


def flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight flown, and whether its take-off and landing were seen."""
    return FL.flight_log(index(spark, data_dir))


def airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports with both codes and a location, derived from aircraft on the ground."""
    return FL.airport_directory(index(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per hour."""
    return A.approx_distinct_aircraft(index(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 95th-percentile airborne speed per aircraft type."""
    return A.approx_speed_quantiles(index(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least one percent of reports."""
    return A.approx_top_routes(index(spark, data_dir))


def sample_documents(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of index documents."""
    return A.sample_documents(index(spark, data_dir), fraction, seed)
