"""Flights and what they tell: the flight log, airports, changed identities, time to landing."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed import session as SS
from aerofeed.functions import geo as G
from aerofeed.functions import text as X
from aerofeed.functions import time as TM
from aerofeed.operators import sequences as Q
from aerofeed.operators import stats as ST
from aerofeed.operators.tracks import with_aircraft


def _hour(updated: str = "updated"):
    return F.floor(F.col(updated) / 3600).cast("long")


def numbered_flights(idx: DataFrame) -> DataFrame:
    """Reports of known aircraft and route, each with the number of the flight it belongs to or ends.

    A flight is a longest run of consecutive en-route reports of one aircraft on one route.  Its
    reports have ``airborne`` set; ``took_off`` marks a first report that follows a scheduled one on
    the same route, and ``landed`` a landed report that follows the flight's last one.
    """
    d = with_aircraft(idx.filter(TM.plausible_epoch(F.col("updated"))), skip_shared=True).select(
        "hex_n", "doc_id", "updated", "alt", "lat", "lng", X.norm_label(F.col("status")).alias("state"),
        X.norm_code(F.col("dep_icao")).alias("dep"), X.norm_code(F.col("arr_icao")).alias("arr"),
        _hour().alias("_bucket"))
    d = d.filter(F.col("state").isin("scheduled", "en-route", "landed") & F.col("dep").isNotNull()
                 & F.col("arr").isNotNull())
    order = ["updated", "doc_id"]
    d = Q.with_previous(d, ["hex_n"], order, ["state", "dep", "arr"], "_bucket")

    def after(state: str):
        same_route = (F.col("prev_dep") == F.col("dep")) & (F.col("prev_arr") == F.col("arr"))
        return F.coalesce((F.col("prev_state") == state) & same_route, F.lit(False))

    airborne = F.col("state") == "en-route"
    d = d.withColumns({"airborne": airborne, "_start": airborne & ~after("en-route"),
                       "took_off": airborne & after("scheduled"),
                       "landed": (F.col("state") == "landed") & after("en-route")})
    d = Q.running_count(d, ["hex_n"], order, "_start", "_bucket", "flight_no")
    return d.filter("airborne or landed").drop("_bucket", "_start", "prev_state", "prev_dep", "prev_arr", "state")


def flight_log(idx: DataFrame) -> DataFrame:
    """One row per flight: aircraft, route, first and last airborne report, take-off and landing seen or not."""
    up = F.col("airborne")
    flights = numbered_flights(idx).groupBy("hex_n", "flight_no").agg(
        F.min(F.when(up, F.struct("updated", "doc_id", "dep", "arr"))).alias("_first"),
        F.max(F.when(up, F.col("updated"))).alias("last_updated"), F.count_if(up).alias("reports"),
        F.max(F.when(up, F.col("alt"))).alias("max_alt"),
        F.bool_or("took_off").alias("took_off"), F.bool_or("landed").alias("landed"))
    return flights.select(F.col("_first.doc_id").alias("first_doc_id"), F.col("hex_n").alias("hex"), "_first.dep",
                          "_first.arr", F.col("_first.updated").alias("first_updated"), "last_updated", "reports",
                          "max_alt", "took_off", "landed")


def airport_directory(idx: DataFrame) -> DataFrame:
    """Airports seen in routes, with the code most often beside theirs and where aircraft stood there.

    Scheduled flights place their departure and landed ones their arrival; latitude and longitude are
    lower medians, which stray positions do not move.
    """
    state = X.norm_label(F.col("status"))

    def end(side: str, placed_by: str):
        return F.struct(X.norm_code(F.col(f"{side}_icao")).alias("airport"), X.norm_code(F.col(f"{side}_iata")).alias("iata"),
                        F.coalesce(state == placed_by, F.lit(False)).alias("placed"))

    ends = idx.select(F.inline(F.array(end("dep", "scheduled"), end("arr", "landed"))), "lat", "lng") \
        .filter("airport is not null")
    codes = ends.groupBy("airport", "iata").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by("iata", F.when(F.col("iata").isNotNull(), F.struct(-F.col("n"), "iata")))
    out = codes.groupBy("airport").agg(best.alias("iata"))
    placed = ends.filter(F.col("placed") & G.valid_position(F.col("lat"), F.col("lng")))
    for c in ("lat", "lng"):
        out = out.join(ST.lower_quantile(placed, ["airport"], c, 0.5, resolution=0.01, out_col=c), "airport", "left")
    out = out.join(placed.groupBy("airport").agg(F.count(F.lit(1)).alias("positions")), "airport", "left")
    return out.select("airport", "iata", "lat", "lng", F.coalesce("positions", F.lit(0)).alias("positions"))


#: Fields that identify an aircraft beside its transponder address.
IDENTITY_FIELDS = ("reg_number", "aircraft_icao", "flag")


def identity_changes(idx: DataFrame) -> DataFrame:
    """Reports whose registration, type or flag differs from the last one given for the same address."""
    d = with_aircraft(idx.filter(TM.plausible_epoch(F.col("updated")))).select(
        "hex_n", "doc_id", "updated", *IDENTITY_FIELDS, _hour().alias("_bucket"))
    d = Q.split_crowded(d, ["hex_n"], ["updated", "doc_id"], "_bucket")
    values = [F.struct(F.lit(f).alias("field"),
                       (X.norm_registration if f == "reg_number" else X.norm_code)(F.col(f)).alias("value"))
              for f in IDENTITY_FIELDS]
    d = d.select("hex_n", "doc_id", "updated", "_bucket", F.inline(F.array(*values))) \
        .filter("value is not null")
    d = Q.with_previous(d, ["hex_n", "field"], ["updated", "doc_id"], ["doc_id", "value"], "_bucket")
    return d.filter(F.col("value") != F.col("prev_value")).select(
        "doc_id", "field", F.col("hex_n").alias("hex"), "prev_doc_id", "updated", F.col("prev_value").alias("old_value"),
        F.col("value").alias("new_value"))


def time_to_landing(idx: DataFrame, split: int) -> DataFrame:
    """How many seconds each airborne report's aircraft still needs until it lands.

    A linear regression on the way left to the arrival airport and the altitude.  It learns from flights whose landing was reported before
    ``split``; airports lie where :func:`airport_directory` finds them by then.

    Returns ``doc_id``, ``updated``, ``arr``, ``remaining`` and ``lands_at`` (epoch seconds), and
    ``actual``, the seconds until the first landed report, where there is one.  Reports without a
    position or altitude, or to an airport of unknown place, are left out, as no estimate is possible;
    so is everything if no landing was reported before ``split``.
    """
    d = numbered_flights(idx)
    landings = d.filter("landed").select("hex_n", "flight_no", F.col("updated").alias("landed_at"))
    places = airport_directory(idx.filter(F.col("updated") < split)).filter("positions > 0").select(
        F.col("airport").alias("arr"), F.col("lat").alias("arr_lat"), F.col("lng").alias("arr_lng"))
    d = d.filter(F.col("airborne") & F.col("alt").isNotNull() & G.valid_position(F.col("lat"), F.col("lng")))
    d = d.join(landings, ["hex_n", "flight_no"], "left").join(places, "arr")
    km = G.haversine_km(F.col("lat"), F.col("lng"), F.col("arr_lat"), F.col("arr_lng"))
    d = SS.cut_lineage(d.select("doc_id", "updated", "arr", "alt", km.alias("km"), "landed_at",
                                (F.col("landed_at") - F.col("updated")).alias("actual")))
    seen = d.filter(F.col("landed_at") < split)
    if seen.isEmpty():
        return d.select("doc_id", "updated", "arr", F.lit(0.0).alias("remaining"), F.lit(0).cast("long").alias("lands_at"),
                        "actual").limit(0)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["km", "alt"], outputCol="features"),
        LinearRegression(labelCol="actual", predictionCol="estimate", loss="huber")]).fit(seen)
    remaining = F.greatest("estimate", F.lit(0.0))
    return model.transform(d).select("doc_id", "updated", "arr", remaining.alias("remaining"),
                                     (F.col("updated") + F.round(remaining)).cast("long").alias("lands_at"), "actual")
