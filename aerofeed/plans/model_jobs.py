"""Graph and model jobs over the document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerofeed.operators import flights as FL
from aerofeed.operators import graph as GR
from aerofeed.operators import models as M
from aerofeed.plans.pipeline import index


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports over routes weighted by distinct aircraft."""
    return GR.airport_rank(index(spark, data_dir))


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the route network."""
    return GR.route_components(index(spark, data_dir))


def status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted flight status of held-out reports."""
    return M.status_classifier(index(spark, data_dir))


def position_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic hot spots from k-means on positions."""
    return M.position_clusters(index(spark, data_dir))


def arrival_airport_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival airport of held-out en-route reports."""
    return M.arrival_airport_model(index(spark, data_dir))


def position_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each report is against its aircraft type and route."""
    return M.position_anomaly_scores(index(spark, data_dir))


def arrival_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that each airborne report's aircraft still needs until it lands."""
    return FL.time_to_landing(index(spark, data_dir), M.STATUS_SPLIT)
