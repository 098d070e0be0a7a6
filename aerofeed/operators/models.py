"""Learned and statistical models over index documents, trained and scored with Spark ML.

Training and scoring run as distributed Spark ML stages (tree ensembles, k-means,
grouped statistics); nothing is collected to the driver except fitted model
parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.functions import geo as G
from aerofeed.functions import text as X
from aerofeed.functions import time as TM

#: Flight states the status model predicts.
STATUS_LABELS = ("scheduled", "en-route", "landed")

#: 2026-03-13 18:00 UTC: reports before it train the status model, later ones test it.
STATUS_SPLIT = 1773424800


def status_examples(idx: DataFrame) -> DataFrame:
    """Documents usable for the status model: label among the three states, alt and speed present."""
    return (idx.withColumn("label_text", X.norm_label(F.col("status")))
            .filter(F.col("label_text").isin(*STATUS_LABELS) & F.col("alt").isNotNull() & F.col("speed").isNotNull())
            .withColumn("dir_f", F.coalesce(F.col("dir"), F.lit(-1.0))))


def status_classifier(idx: DataFrame, split: int = STATUS_SPLIT, seed: int = 7) -> DataFrame:
    """Train on reports before ``split`` and predict the status of later reports from alt, speed, heading.

    A random forest over the three motion features; the label index is fitted on the
    training rows.  Returns ``doc_id`` and ``predicted`` for every test report; without training
    rows, nothing is predicted.
    """
    ex = status_examples(idx)
    train = ex.filter(F.col("updated") < split)
    test = ex.filter((F.col("updated") >= split) & (F.col("updated") < TM.EPOCH_SECONDS_LIMIT))
    if train.isEmpty():
        return test.select("doc_id", F.lit(None).cast("string").alias("predicted"))
    labels = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    features = VectorAssembler(inputCols=["alt", "speed", "dir_f"], outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=8, seed=seed)
    model = Pipeline(stages=[labels, features, forest]).fit(train)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    return to_text.transform(model.transform(test)).select("doc_id", "predicted")


def position_clusters(idx: DataFrame, k: int = 12, seed: int = 11) -> DataFrame:
    """Traffic hot spots: k-means on positions, as points on the unit sphere (no date-line seam).

    Returns one row per cluster: centre latitude and longitude, reports and distinct
    aircraft assigned to it.
    """
    d = idx.filter(G.valid_position(F.col("lat"), F.col("lng")))
    x, y, z = G.to_xyz_km(F.col("lat"), F.col("lng"))
    pts = d.select("doc_id", X.norm_code(F.col("hex")).alias("hex_n"),
                   (x / G.EARTH_RADIUS_KM).alias("x"), (y / G.EARTH_RADIUS_KM).alias("y"),
                   (z / G.EARTH_RADIUS_KM).alias("z"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    if vec.isEmpty():
        assigned = vec.withColumn("cluster", F.lit(0))
    else:
        assigned = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec).transform(vec)
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("hex_n").alias("aircraft"),
        F.avg("x").alias("_x"), F.avg("y").alias("_y"), F.avg("z").alias("_z"))
    centre_lat = F.degrees(F.atan2(F.col("_z"), F.sqrt(F.col("_x") ** 2 + F.col("_y") ** 2)))
    centre_lng = F.degrees(F.atan2(F.col("_y"), F.col("_x")))
    return stats.select(F.col("cluster").cast("int").alias("cluster"), centre_lat.alias("center_lat"),
                        centre_lng.alias("center_lng"), "reports", "aircraft")


def arrival_examples(idx: DataFrame) -> DataFrame:
    """En-route reports with departure, arrival and a usable position and heading."""
    return (idx.filter(X.norm_label(F.col("status")) == "en-route")
            .select("doc_id", "updated",
                    X.norm_code(F.col("dep_icao")).alias("dep"), X.norm_code(F.col("arr_icao")).alias("arr"),
                    F.coalesce(X.norm_code(F.col("airline_icao")), F.lit("?")).alias("airline"),
                    "dir", "lat", "lng")
            .filter(F.col("dep").isNotNull() & F.col("arr").isNotNull() & F.col("dir").isNotNull()
                    & G.valid_position(F.col("lat"), F.col("lng"))))


#: What a flight has in common with earlier ones that tell where it goes, the most telling first.
ARRIVAL_LEVELS = (("dep", "airline", "sector", "cell"), ("dep", "airline", "sector"), ("dep", "sector", "cell"),
                  ("dep", "sector"), ("dep", "airline"), ("dep",))


def arrival_airport_model(idx: DataFrame, split: int = STATUS_SPLIT, sector: float = 15.0,
                          cell: float = 2.0) -> DataFrame:
    """Predict the arrival airport of en-route reports after ``split`` from departure, airline, heading, position.

    The prediction is the commonest arrival among the reports before ``split`` that share the most
    with the flight: departure, airline, heading (in sectors of ``sector`` degrees) and position (in
    cells of ``cell`` degrees), then less and less of these (``ARRIVAL_LEVELS``).  Counts grow with
    the routes flown, so any number of airports will do.  Equally common arrivals give the last in
    alphabetical order; a departure not seen before gives null.

    Returns ``doc_id``, ``dep``, ``actual``, ``predicted`` and ``correct`` for each test report.
    """
    ex = (arrival_examples(idx).withColumn("sector", F.floor(F.pmod("dir", F.lit(360.0)) / sector))
          .withColumn("cell", F.struct(F.floor(F.col("lat") / cell).alias("y"), F.floor(F.col("lng") / cell).alias("x"))))
    out = ex.filter(F.col("updated") >= split)
    seen = ex.filter(F.col("updated") < split).groupBy(*ARRIVAL_LEVELS[0], "arr").agg(F.count(F.lit(1)).alias("n"))
    for k, level in enumerate(ARRIVAL_LEVELS):
        counts = seen.groupBy(*level, "arr").agg(F.sum("n").alias("n"))
        out = out.join(counts.groupBy(*level).agg(F.max_by("arr", F.struct("n", "arr")).alias(f"_{k}")), list(level), "left")
    predicted = F.coalesce(*[F.col(f"_{k}") for k in range(len(ARRIVAL_LEVELS))])
    return out.select("doc_id", "dep", F.col("arr").alias("actual"), predicted.alias("predicted"),
                      F.coalesce(F.col("arr") == predicted, F.lit(False)).alias("correct"))


def position_anomaly_scores(idx: DataFrame, min_group: int = 5) -> DataFrame:
    """Score every report by how far its position, altitude and speed lie from its (type, route) peers.

    Per group of aircraft type and route, the mean and standard deviation of altitude,
    speed and position (as a unit vector) are computed with one grouped aggregate and
    joined back; ``score`` is the root sum of squared z-scores.  Groups with fewer than
    ``min_group`` reports, and missing values, score NULL for that part.
    """
    x, y, z = G.to_xyz_km(F.col("lat"), F.col("lng"))
    d = idx.select("doc_id", X.norm_code(F.col("aircraft_icao")).alias("aircraft_type"),
                   X.norm_code(F.col("dep_icao")).alias("dep"), X.norm_code(F.col("arr_icao")).alias("arr"),
                   "alt", "speed", F.when(G.valid_position(F.col("lat"), F.col("lng")), x).alias("_x"),
                   F.when(G.valid_position(F.col("lat"), F.col("lng")), y).alias("_y"),
                   F.when(G.valid_position(F.col("lat"), F.col("lng")), z).alias("_z"))
    keys = ["aircraft_type", "dep", "arr"]
    aggs = [F.count(F.lit(1)).alias("group_reports")]
    for c in ("alt", "speed", "_x", "_y", "_z"):
        aggs += [F.avg(c).alias(f"m{c}"), F.stddev_samp(c).alias(f"s{c}")]
    stats = d.groupBy(*keys).agg(*aggs)
    # Groups may have NULL keys (no type or route): join null-safe so they keep their peers.
    j = d.alias("a").join(stats.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left") \
        .select("a.*", *[F.col(f"b.{c}") for c in stats.columns if c not in keys])

    def z_of(c):
        return F.when((F.col("group_reports") >= min_group) & (F.col(f"s{c}") > 0),
                      (F.col(c) - F.col(f"m{c}")) / F.col(f"s{c}"))

    dist = F.sqrt((F.col("_x") - F.col("m_x")) ** 2 + (F.col("_y") - F.col("m_y")) ** 2
                  + (F.col("_z") - F.col("m_z")) ** 2)
    spread = F.sqrt(F.coalesce(F.col("s_x") ** 2, F.lit(0.0)) + F.coalesce(F.col("s_y") ** 2, F.lit(0.0))
                    + F.coalesce(F.col("s_z") ** 2, F.lit(0.0)))
    z_pos = F.when((F.col("group_reports") >= min_group) & (spread > 0), dist / spread)
    out = j.select("doc_id", *keys, "group_reports", z_of("alt").alias("z_alt"), z_of("speed").alias("z_speed"),
                   z_pos.alias("z_position"))
    parts = [F.coalesce(F.col(c) ** 2, F.lit(0.0)) for c in ("z_alt", "z_speed", "z_position")]
    any_part = F.col("z_alt").isNotNull() | F.col("z_speed").isNotNull() | F.col("z_position").isNotNull()
    return out.withColumn("score", F.when(any_part, F.sqrt(parts[0] + parts[1] + parts[2])))
