"""Publish or index landed feed snapshots as they arrive.

The snapshot source is a file stream, and the default sink is Spark's file sink, which
records committed batches in its own log next to the output: together with the source
checkpoint, every landed file is published exactly once across stops and restarts.
With ``fmt="kafka"`` the messages go to a live topic instead (keyless; the Kafka sink
is at-least-once, so a crash between write and commit may send a batch twice).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerofeed import schemas as S
from aerofeed.plans.pipeline import feed_judged, feed_messages, judged_documents, judged_rejects
from aerofeed.sinks import index as I


def start_feed_stream(snapshots: DataFrame, out_dir: str, topic: str = S.TOPIC, fmt: str = "parquet",
                      options: Mapping[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Stream snapshot rows into topic messages (``out_dir/messages`` for the file sink)."""
    msgs = feed_messages(snapshots, topic)
    checkpoint = os.path.join(out_dir, "checkpoint")
    if fmt == "kafka":
        writer = (msgs.select("value").writeStream.option("checkpointLocation", checkpoint)
                  .format("kafka").option("topic", topic).options(**dict(options or {})))
    else:
        writer = (msgs.writeStream.option("checkpointLocation", checkpoint)
                  .format(fmt).option("path", os.path.join(out_dir, "messages")))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def start_feed_index_stream(snapshots: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Index the records of streamed snapshots without a topic.

    ``out_dir`` receives ``index/``, ``quarantine/`` and ``checkpoint/``.  A batch that runs again after a
    stop replaces what it wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = feed_judged(batch).persist()
        try:
            if not judged.isEmpty():
                part = I.batch_part(batch_id)
                I.write_part(I.stamped(judged_documents(judged)), os.path.join(out_dir, "index"), part)
                I.write_part(judged_rejects(judged), os.path.join(out_dir, "quarantine"), part)
        finally:
            judged.unpersist()

    return (snapshots.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
