"""The triggered micro-batch pipeline: topic stream in, documents and quarantine out.

:func:`run_pipeline` is the one-call form of the indexing job: it starts the stream
with a checkpoint and a processing-time trigger (30 seconds by default) and, unless
told otherwise, blocks until the query stops, like the original job did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerofeed import schemas as S
from aerofeed.operators import records as R
from aerofeed.streaming import indexer as X


def run_pipeline(stream: DataFrame, out_dir: str, trigger: dict | None = None, select: str = "all",
                 on_error: str = "quarantine", wait: bool = True, sink: X.Sink | None = None) -> StreamingQuery:
    """Index a topic stream into ``out_dir`` (``index/``, ``quarantine/``, ``checkpoint/``).

    ``select="first"`` keeps only the first message of each micro-batch (the sampling
    mode); ``on_error="fail"`` stops the query at the first rejected message instead of
    quarantining it.  ``sink(documents, batch_id)`` takes the documents instead of ``index/``:

        run_pipeline(stream, out, sink=lambda docs, batch: write_index(docs, url, batch, fmt="elasticsearch"))
    """
    index_path, quarantine_path = X.index_tables(out_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        if on_error == "fail":
            bad = R.classify_messages(R.distinct_messages(df)).filter(F.col("outcome") != S.ACCEPTED)
            if not bad.isEmpty():
                raise ValueError(f"batch {batch_id} holds rejected messages")
        X.index_batch(df, batch_id, index_path, quarantine_path, select=select, sink=sink)

    q = X.start_index_stream(stream, out_dir, trigger=trigger, select=select, sink=sink,
                             on_batch=batch if on_error == "fail" else None)
    if wait:
        q.awaitTermination()
    return q
