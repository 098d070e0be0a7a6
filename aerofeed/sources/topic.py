"""Topic messages in the seven-column layout of Spark's Kafka source.

``fmt="kafka"`` reads a live topic (``kafka.bootstrap.servers`` and ``subscribe`` go in
``options``); any other format reads a landed copy of the topic, by default Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed.sources.tables import stream_folder, stream_options


def read_topic(spark: SparkSession, path_or_topic: str, streaming: bool = False, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read messages of one topic, as a batch or as a stream.

    For a live topic, ``startingOffsets`` defaults to ``earliest`` so a first run with a
    fresh checkpoint reads what is already in the topic; later runs resume from the
    checkpoint whatever this option says.  A landed copy is read whatever the age of its files,
    in micro-batches of bounded size, unless ``options`` say otherwise.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", path_or_topic)
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load().select(*S.MESSAGE_COLUMNS)
    if streaming:
        opts = stream_options(opts)
        folder, glob = stream_folder(spark, path_or_topic)
        if glob:
            opts.setdefault("pathGlobFilter", glob)
        return spark.readStream.schema(S.MESSAGE_SCHEMA).options(**opts).format(fmt).load(folder)
    return spark.read.options(**opts).format(fmt).load(path_or_topic).select(*S.MESSAGE_COLUMNS)


def offset_range_filter(df: DataFrame, starting: Mapping[int, int] | None = None,
                        ending: Mapping[int, int] | None = None) -> DataFrame:
    """Keep messages with ``starting[p] <= offset < ending[p]`` in each partition ``p``.

    A partition missing from ``starting`` starts at its earliest offset and one missing
    from ``ending`` reads to its latest.  The bounds become a plain predicate, so a
    Parquet scan can skip row groups by offset statistics.
    """
    cond = F.lit(True)
    for p, lo in (starting or {}).items():
        cond = cond & ((F.col("partition") != F.lit(int(p))) | (F.col("offset") >= F.lit(int(lo))))
    for p, hi in (ending or {}).items():
        cond = cond & ((F.col("partition") != F.lit(int(p))) | (F.col("offset") < F.lit(int(hi))))
    return df.filter(cond)


def kafka_offsets(topic: str, bounds: Mapping[int, int], partitions: int, default: int) -> str:
    """Offsets for the Kafka source, which wants every partition named: the others get ``default``
    (-2 for the earliest offset, -1 for the latest)."""
    return json.dumps({topic: {str(p): int(bounds.get(p, default)) for p in range(partitions)}})


def read_topic_range(spark: SparkSession, path_or_topic: str, starting: Mapping[int, int] | None = None,
                     ending: Mapping[int, int] | None = None, fmt: str = "parquet",
                     options: Mapping[str, str] | None = None, topic: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Messages between per-partition start (inclusive) and end (exclusive) offsets.

    On a live topic the ranges become the Kafka source's ``startingOffsets`` and
    ``endingOffsets`` JSON, so only those offsets are fetched; ``partitions`` then says how many
    partitions the topic has.  On a landed copy the ranges are a pushed-down filter.
    """
    if fmt == "kafka":
        t = topic or path_or_topic
        if (starting or ending) and partitions is None:
            raise ValueError("offset ranges of a live topic need its number of partitions")
        opts = dict(options or {})
        if starting:
            opts["startingOffsets"] = kafka_offsets(t, starting, partitions, -2)
        if ending:
            opts["endingOffsets"] = kafka_offsets(t, ending, partitions, -1)
        return read_topic(spark, t, fmt="kafka", options=opts)
    return offset_range_filter(read_topic(spark, path_or_topic, fmt=fmt, options=options), starting, ending)
