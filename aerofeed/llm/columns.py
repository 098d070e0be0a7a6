"""Row-wise operators over Arrow batches: append result columns to whatever a table holds."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def result_schema(df: DataFrame, results: str) -> StructType:
    """The columns of ``df`` followed by those of the DDL string ``results``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(results).fields])


def kept_columns(df: DataFrame, results: str) -> list[Column]:
    """The columns of ``df`` that no result column replaces; void ones become text."""
    taken = {name.lower() for name in StructType.fromDDL(results).names}
    return [F.col(f"`{f.name}`").cast("string").alias(f.name) if f.dataType.typeName() == "void" else F.col(f"`{f.name}`")
            for f in df.schema if f.name.lower() not in taken]


def without_results(df: DataFrame, results: str) -> DataFrame:
    return df.select(kept_columns(df, results))


def append_columns(df: DataFrame, text_col: str, results: str,
                   start: Callable[[], Callable[..., list]], also: Sequence[str] = (),
                   most_bytes: int = 8 << 20) -> DataFrame:
    """Add ``results`` (DDL) to each row of ``df``, computed from its text column.

    ``start()`` runs once per task and returns a function from a batch's texts, and its values
    of the columns ``also``, to one list per result column.  It gets about ``most_bytes`` of text at
    a time.  Input columns named like a result are replaced by it.
    """
    schema = StructType.fromDDL(results)
    if text_col.lower() in {name.lower() for name in schema.names}:
        raise ValueError(f"the text column {text_col!r} has the name of a result column")
    kept = kept_columns(df, results)
    out = result_schema(df.select(kept), results)
    df = df.select(*[F.col(f"`{c}`").alias(f"_also{k}") for k, c in enumerate(also)], *kept)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for part in slices(batch, text_col, most_bytes):
                made = step(part.column(text_col).to_pylist(), *(part.column(k).to_pylist() for k in range(len(also))))
                arrays = [values if isinstance(values, pa.Array) else pa.array(values, field.type)
                          for values, field in zip(made, arrow)]
                yield pa.RecordBatch.from_arrays([*part.columns[len(also):], *arrays],
                                                 names=[*part.schema.names[len(also):], *arrow.names])
        return_memory()

    return df.mapInArrow(run, out)


def slices(batch: pa.RecordBatch, text_col: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds about ``most_bytes`` of text; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text_col)), 0))
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def return_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps a Python worker for later tasks, next to the executor's JVM; what a task freed
    would otherwise stay with the worker.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)
