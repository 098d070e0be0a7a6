"""Where jobs keep their own files: streaming checkpoints, written tables, lineage cuts.

All of it lives under the session's ``spark.checkpoint.dir``, which on a cluster names a
shared, durable folder (HDFS, object store); nothing is written to machine-local temp
folders.  Each run takes a fresh sub-folder, so runs never clobber one another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that keep state or write tables need a "
            "shared folder (set spark.checkpoint.dir or call SparkContext.setCheckpointDir)"
        )
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "aerofeed", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
