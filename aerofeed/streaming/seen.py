"""Let each topic message through once, with state that grows with gaps instead of messages.

Offsets rise, so what a stream has seen of a topic partition is a few ranges of offsets.  They are
kept per block of offsets, which bounds a state row and spreads one busy partition over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def use_state_variables(spark: SparkSession) -> None:
    """New streams of the session keep their state in RocksDB, the store that holds state variables."""
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def add_to_ranges(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the distinct ``offsets`` lie in no range yet, and the ranges once they are added."""
    at = np.searchsorted(first, offsets, side="right") - 1
    new = (at < 0) | (offsets > last[at]) if len(first) else np.ones(len(offsets), bool)
    first, last = (np.sort(np.concatenate([ends, offsets[new]])) for ends in (first, last))
    apart = first[1:] > last[:-1] + 1
    return new, first[np.append(True, apart)], last[np.append(apart, True)]


class SeenOffsets(StatefulProcessor):
    """Passes on the first row of each offset, with the columns ``names``."""

    def __init__(self, names: list[str]):
        self.names = names

    def init(self, handle) -> None:
        self.ranges = handle.getValueState("ranges", "first array<bigint>, last array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first, last = (np.array(ends, np.int64) for ends in self.ranges.get() or ([], []))
        for part in rows:
            part = part.set_axis([*self.names, "_block"], axis=1)  # computed columns arrive without a name
            part = part.drop_duplicates("offset").sort_values("offset")
            new, first, last = add_to_ranges(first, last, part["offset"].to_numpy())
            if new.any():
                yield part.loc[new, self.names]
        self.ranges.update((first.tolist(), last.tolist()))

    def close(self) -> None:
        pass


def first_seen(rows: DataFrame, block: int = 100_000) -> DataFrame:
    """Rows of a stream with the columns ``topic``, ``partition`` and ``offset``: one row per message.

    Copies are recognised in the same and in any later micro-batch, and after a restart.  Select the
    few columns that are needed first: all of them pass through Python.
    """
    use_state_variables(rows.sparkSession)
    blocks = rows.withColumn("_block", F.floor(F.col("offset") / block))
    return blocks.groupBy("topic", "partition", "_block").transformWithStateInPandas(
        SeenOffsets(rows.columns), outputStructType=rows.schema, outputMode="Update", timeMode="None")
