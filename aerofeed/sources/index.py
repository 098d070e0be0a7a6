"""The document index as a table: ``doc_id``, ``indexed_at`` and the 20 record fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read stored index documents (Parquet)."""
    return spark.read.parquet(path)
