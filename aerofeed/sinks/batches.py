"""Tables that are written batch by batch, and merging their many small files while readers go on.

A table is a folder of parts (``part=<name>``), one for each batch; of rows with one key, the one
written last counts.  Merging writes several parts as one new part and then switches readers over by
adding a version: a small file that says which parts are merged ones and which those replace, and
that appears under its name once it is complete.  Readers follow the newest version, and a merged
part that it does not name does not exist for them.  So a stop at any point loses and repeats
nothing, and batches written meanwhile stay.
"""

from __future__ import annotations

import datetime
import json
import math
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MERGED = "part=merged-"
_VERSIONS = "_versions"

#: What a batch adds to the columns of its table.
_MARKS = [T.StructField("written_at", T.TimestampType()), T.StructField("removed", T.BooleanType())]


def write_part(df: DataFrame, table_path: str, part: str) -> None:
    """Write ``df`` to ``table_path/part=<part>``, replacing that folder if it exists.

    Writing the same batch again after a failure therefore leaves no duplicates.
    """
    df.write.mode("overwrite").parquet(os.path.join(table_path, f"part={part}"))


def stamped(df: DataFrame) -> DataFrame:
    """Add ``written_at``: of rows with one key, the one written last counts."""
    return df.withColumn("written_at", F.lit(datetime.datetime.now(datetime.timezone.utc)))


def read_newest(spark: SparkSession, table_path: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """Read a table of batches with one row per ``key``: the one written last, unless it is marked ``removed``.

    Rows without a time of writing are older than all others.  A table without batches is empty.
    """
    return BatchTable(spark, table_path, schema, key).read()


class BatchTable:
    """A batch-written table with one row per ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]):
        self.spark, self.path, self.schema, self.key = spark, path, schema, list(key)
        self._files = spark._jvm.org.apache.hadoop.fs
        self._store = self._files.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()  # parts that this object wrote

    def write(self, rows: DataFrame, part: str) -> None:
        """Write a batch, replacing the one of that name."""
        write_part(stamped(rows), self.path, part)
        self._own.add(f"part={part}")

    def read(self) -> DataFrame:
        rest = [c for c in self.schema.names if c not in self.key]
        return self._newest(self._rows(self.parts())).filter("removed is not true").select(
            *self.key, *rest).select(self.schema.names)

    def _rows(self, parts: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, *_MARKS])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.path, part) for part in parts])

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*[c for c in rows.columns if c not in self.key])
        written = F.coalesce("written_at", F.timestamp_seconds(F.lit(0)))
        return rows.groupBy(*self.key).agg(F.max_by(values, written).alias("_newest")).select(*self.key, "_newest.*")

    def _at(self, *names: str):
        return self._files.Path(os.path.join(self.path, *names))

    def _listed(self, folder: str = "") -> list:
        at = self._at(folder) if folder else self._files.Path(self.path)
        return list(self._store.listStatus(at)) if self._store.exists(at) else []

    def _version(self) -> tuple[int, dict]:
        """The newest version's number and content."""
        names = sorted(f.getPath().getName() for f in self._listed(_VERSIONS) if f.getPath().getName().endswith(".json"))
        if not names:
            return 0, {"merged": [], "replaced": {}}
        text = self.spark.sparkContext.wholeTextFiles(os.path.join(self.path, _VERSIONS, names[-1])).first()[1]
        return int(names[-1].removesuffix(".json")), json.loads(text)

    def _written(self, part: str) -> int:
        done = self._at(part, "_SUCCESS")
        return self._store.getFileStatus(done).getModificationTime() if self._store.exists(done) else -1

    def parts(self) -> list[str]:
        """The parts that readers see.  A replaced part that was written anew since then counts again."""
        _, version = self._version()
        names = sorted(f.getPath().getName() for f in self._listed())
        return [p for p in names if p.startswith("part=") and (p in version["merged"] or not p.startswith(_MERGED))
                and (p not in version["replaced"] or self._written(p) > version["replaced"][p])]

    def compact(self, file_bytes: int = 128 << 20) -> list[str]:
        """Merge parts with small files into files near ``file_bytes``; returns the parts that were replaced.

        Parts with large files stay as they are, and so does everything if merging would not leave
        fewer files.  One process at a time may compact a table.
        """
        small: dict[str, int] = {}
        files = size = 0
        for part in self.parts():
            sizes = [f.getLen() for f in self._listed(part) if f.getPath().getName().endswith(".parquet")]
            if sum(sizes) <= len(sizes) * file_bytes / 2:
                small[part] = self._written(part)
                files, size = files + len(sizes), size + sum(sizes)
        wanted = max(1, math.ceil(size / file_bytes))
        if files <= wanted:
            return []
        number, version = self._version()
        merged = f"{_MERGED}{number + 1:09d}-{uuid.uuid4().hex[:8]}"
        rows = self._newest(self._rows(list(small)).repartition(wanted, *self.key))
        rows.write.parquet(os.path.join(self.path, merged))
        self._own.add(merged)
        self._switch(number + 1, {"merged": [*version["merged"], merged], "replaced": version["replaced"] | small})
        return list(small)

    def _switch(self, number: int, version: dict) -> None:
        draft, final = self._at(_VERSIONS, f"{uuid.uuid4().hex}.draft"), self._at(_VERSIONS, f"{number:012d}.json")
        out = self._store.create(draft)
        out.write(json.dumps(version).encode())
        out.close()
        if not self._store.rename(draft, final):
            raise RuntimeError(f"{self.path}: another process has added version {number}")

    def remove_replaced(self) -> list[str]:
        """Remove the replaced parts that this object wrote itself; call it once no reader uses them any more.

        What other processes wrote stays, for the storage's own retention rules; readers pass it over.
        """
        seen = self.parts()
        gone = sorted(part for part in self._own if part not in seen)
        for part in gone:
            self._store.delete(self._at(part), True)
            self._own.discard(part)
        return gone
