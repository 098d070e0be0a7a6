"""Locating tables inside a data folder, in any store that Spark reads."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: A file stream skips files that are older than this, seen from the newest one.  Files can land
#: late or keep their old times when copied, so by default none is too old.  A stream remembers
#: the names of the files it has read for as long (about 200 bytes each).
MAX_FILE_AGE = "36500d"

#: Bytes of landed data that one micro-batch takes on, so that catching up does not make one huge batch.
MAX_BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def _file(spark: SparkSession, path: str):
    """The file's status if ``path`` names a single file, else None."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark._jsc.hadoopConfiguration())
    status = store.getFileStatus(at) if store.exists(at) else None
    return status if status is not None and status.isFile() else None


def stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder: for a single landed file, its folder and a glob on its name."""
    file = _file(spark, path)
    return (path, None) if file is None else (file.getPath().getParent().toString(), file.getPath().getName())


def read_by_one_task(spark: SparkSession, path: str) -> bool:
    """Whether a table is one file so small that a single scan task takes all of it."""
    file = _file(spark, path)
    return file is not None and file.getLen() <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def stream_options(options: dict[str, str]) -> dict[str, str]:
    """Options of a file stream, with the defaults above where they name no limit of their own."""
    out = {"maxFileAge": MAX_FILE_AGE, **options}
    if not {"maxfilespertrigger", "maxbytespertrigger"} & {k.lower() for k in out}:
        out["maxBytesPerTrigger"] = str(MAX_BATCH_BYTES)
    return out
