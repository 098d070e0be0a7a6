"""Jobs of the ingestion pipeline: feed -> topic -> index, and the reports around it."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeed import schemas as S
from aerofeed import session as SS
from aerofeed.functions import time as TM
from aerofeed.operators import records as R
from aerofeed.operators import repair as RP
from aerofeed.operators import topic_health as H
from aerofeed.sinks import index as I
from aerofeed.sinks.batches import BatchTable
from aerofeed.sinks.topic import publish
from aerofeed.sources import read_index, read_snapshots, read_topic
from aerofeed.sources.tables import path_exists, read_by_one_task, table_path
from aerofeed.sources.topic import offset_range_filter
from aerofeed.streaming import indexer as X


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic as it is, for jobs that parse no payload."""
    return read_topic(spark, table_path(data_dir, "flight_messages"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic; a copy that one task would read alone is spread by message position.

    Hashing on (topic, partition, offset) gives the parse one task per core, and every
    later de-duplication by message position finds the rows already clustered, so it
    adds no shuffle.
    """
    msgs = landed(spark, data_dir)
    if read_by_one_task(spark, table_path(data_dir, "flight_messages")):
        msgs = msgs.repartition(spark.sparkContext.defaultParallelism, *S.MESSAGE_KEY)
    return msgs


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshots; a table that one task would read alone is spread over the cores.

    Each poll body is tens of kilobytes and is parsed and unnested per row, so a
    one-task scan would do all of that work in one task.
    """
    path = table_path(data_dir, "feed_snapshots")
    snaps = read_snapshots(spark, path)
    if read_by_one_task(spark, path):
        snaps = snaps.repartition(spark.sparkContext.defaultParallelism, "snapshot_id")
    return snaps


def index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_index(spark, table_path(data_dir, "flight_index"))


# ------------------------------------------------------------------ feed -> topic


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed poll: whether the envelope was usable and how many records it carried."""
    return R.snapshot_summary(snapshots(spark, data_dir))


def feed_messages(snaps: DataFrame, topic: str = S.TOPIC) -> DataFrame:
    """Topic messages of snapshots: one per element of ``response``, in poll order."""
    recs = R.explode_records(snaps)
    return R.encode_messages(recs).select("snapshot_id", "pos", "polled_at", F.lit(topic).alias("topic"), "value")


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every landed snapshot's records to a new topic; returns the messages sent.

    They carry ``snapshot_id``, ``pos``, ``polled_at``, ``topic`` and ``value``.
    """
    out = SS.run_dir(spark, "feed-to-topic")
    sent = written(feed_messages(snapshots(spark, data_dir)), os.path.join(out, "sent"))
    publish(sent, fmt="parquet", path=os.path.join(out, "topic"))
    return sent


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that several steps use it but it is computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def feed_judged(snaps: DataFrame) -> DataFrame:
    """Feed elements judged by the message rules, with ``snapshot_id`` and ``pos``."""
    return R.classify_variants(R.explode_records(snaps), json_col="record_json")


def feed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot with records: how many elements each outcome received."""
    judged = feed_judged(snapshots(spark, data_dir))
    counts = [F.sum((F.col("outcome") == o).cast("long")).alias(o) for o in
              (S.ACCEPTED, S.MALFORMED, S.MISSING_FIELDS, S.TYPE_MISMATCH)]
    return judged.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("records"), *counts)


def judged_documents(judged: DataFrame) -> DataFrame:
    """Documents of the accepted feed elements, with ids ``snapshot_id#pos``."""
    doc_id = F.concat(F.col("snapshot_id"), F.lit("#"), F.col("pos").cast("string"))
    return R.project_documents(judged.filter(F.col("outcome") == S.ACCEPTED), doc_id)


def judged_rejects(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("outcome") != S.ACCEPTED).select(
        "snapshot_id", "pos", F.col("outcome").alias("reason"), F.col("record_json").alias("element"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected snapshot elements: snapshot_id, pos, reason and the element as JSON text.

    The side table of the feed indexing job; with its documents it accounts for every
    element of every usable envelope.
    """
    return judged_rejects(feed_judged(snapshots(spark, data_dir)))


def feed_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index snapshot elements without the topic (id ``snapshot_id#pos``); returns the index.

    Rejected elements go to the quarantine table beside it (see :func:`feed_quarantine`).
    """
    index_path, quarantine_path = X.index_tables(SS.run_dir(spark, "feed-to-index"))
    judged = feed_judged(snapshots(spark, data_dir))
    I.write_index(judged_documents(judged), index_path, "feed")
    I.write_part(judged_rejects(judged), quarantine_path, "feed")
    return I.read_documents(spark, index_path)


# ------------------------------------------------------------------ topic -> index


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every distinct topic message, the validation all indexing jobs share."""
    return H.message_outcomes(messages(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with their payload and reason."""
    return R.quarantine(R.classify_messages(R.distinct_messages(messages(spark, data_dir)), with_fields=False))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected messages to the quarantine table that lies next to an index; returns the table."""
    _, path = X.index_tables(SS.run_dir(spark, "quarantine"))
    I.write_part(I.stamped(rejected_messages(spark, data_dir)), path, "topic")
    return I.read_quarantine(spark, path)


def topic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of all accepted distinct messages, built as one bounded batch."""
    return H.accepted_documents(messages(spark, data_dir))


def run_indexer(spark: SparkSession, source_path: str, out_dir: str, select: str = "all",
                max_files_per_trigger: int | None = None) -> None:
    """Run the indexing stream over a landed topic folder until it has caught up."""
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else None
    stream = read_topic(spark, source_path, streaming=True, options=opts)
    q = X.start_index_stream(stream, out_dir, trigger={"availableNow": True}, select=select)
    q.awaitTermination()


def topic_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed topic into the index and return the final index contents."""
    out = SS.run_dir(spark, "topic-to-index")
    run_indexer(spark, table_path(data_dir, "flight_messages"), out)
    index_path, _ = X.index_tables(out)
    return I.read_documents(spark, index_path)


def backfill(spark: SparkSession, msgs: DataFrame, index_path: str, quarantine_path: str,
             start=None, end=None) -> None:
    """Rebuild the documents of messages with ``start <= timestamp < end`` as one batch.

    What the range's messages give now replaces what any earlier run stored for them, in the
    index and in the quarantine: the newest write of a document counts, and a document whose
    message is rejected now goes.
    """
    sel = msgs
    if start is not None:
        sel = sel.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        sel = sel.filter(F.col("timestamp") < F.lit(end).cast("timestamp"))
    judged = R.classify_messages(R.distinct_messages(sel)).persist()
    try:
        part = "backfill-" + "".join(ch for ch in f"{start}_{end}" if ch.isalnum() or ch in "_-")
        X.write_judged(judged, index_path, quarantine_path, part, replace=True)
    finally:
        judged.unpersist()


def index_backfill(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Documents of a time range rebuilt from the stored topic; the whole table by default."""
    out = SS.run_dir(spark, "index-backfill")
    index_path, quarantine_path = X.index_tables(out)
    msgs = messages(spark, data_dir)
    backfill(spark, msgs, index_path, quarantine_path, start, end)
    return I.read_documents(spark, index_path)


def index_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the body of a bulk load as text; returns its action and source lines, one pair per document."""
    out = SS.run_dir(spark, "bulk")
    lines = written(I.bulk_lines(topic_documents(spark, data_dir)), os.path.join(out, "lines"))
    I.save_bulk_text(lines, os.path.join(out, "body"))
    return lines


def index_write_plan(spark: SparkSession, data_dir: str, max_docs: int = 500, max_bytes: int = 5_000_000) -> DataFrame:
    """The bulk requests that a load of all documents would make, per topic partition, with their sizes."""
    docs = H.accepted_documents(messages(spark, data_dir), keep=S.MESSAGE_KEY)
    return I.plan_requests(docs, max_docs=max_docs, max_bytes=max_bytes)


def repair_quarantine(spark: SparkSession, index_path: str, quarantine_path: str) -> None:
    """Index the quarantined messages that can be mended, and take them out of the quarantine.

    Documents are written first, with the old ``reason``: after a stop in between, another run writes
    them again under the same ids.
    """
    mended = RP.repair_messages(I.read_quarantine(spark, quarantine_path)).filter(F.col("outcome") == S.ACCEPTED)
    mended = SS.cut_lineage(mended.drop("value"))
    part = f"repair-{uuid.uuid4().hex}"
    I.write_index(R.message_documents(mended, keep=("reason",)), index_path, part)
    I.write_part(I.stamped(mended.select(*S.MESSAGE_KEY, F.lit(True).alias("removed"))), quarantine_path, part)


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents recovered from rejected messages, with the reason they had been rejected for."""
    index_path, quarantine_path = X.index_tables(SS.run_dir(spark, "quarantine-repair"))
    I.write_part(I.stamped(quarantine_rows(spark, data_dir)), quarantine_path, "rejects")
    repair_quarantine(spark, index_path, quarantine_path)
    schema = T.StructType([S.DOCUMENT_SCHEMA["doc_id"], S.QUARANTINE_SCHEMA["reason"], *S.RECORD_SCHEMA.fields])
    return I.read_documents(spark, index_path, schema)


#: 2026-03-13 12:00 UTC, the default cut-off of the archive.
ARCHIVE_CUTOFF = 1773403200


def archive_documents(spark: SparkSession, index_path: str, archive_path: str, cutoff: int = ARCHIVE_CUTOFF) -> None:
    """Move documents indexed before ``cutoff`` (epoch seconds) from the index to the archive, by UTC day.

    They leave the index once the archive has them.  A run after a stop archives only what the
    archive lacks, so none is lost or there twice.
    """
    old = I.read_documents(spark, index_path, S.INDEX_SCHEMA).filter(
        F.col("indexed_at") < F.timestamp_seconds(F.lit(cutoff)))
    old = old.withColumn("day", TM.epoch_day(F.unix_seconds("indexed_at")))
    if path_exists(spark, archive_path):
        old = old.join(read_archive(spark, archive_path).select("doc_id"), "doc_id", "left_anti")
    old.repartition("day", F.pmod(F.xxhash64("doc_id"), F.lit(16))).write.mode("append").partitionBy("day").parquet(
        archive_path)
    gone = read_archive(spark, archive_path).select("doc_id", F.lit(True).alias("removed"))
    I.write_part(I.stamped(gone), index_path, "archived")


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    schema = T.StructType([*S.INDEX_SCHEMA.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(archive_path)


def index_archive(spark: SparkSession, data_dir: str, cutoff: int = ARCHIVE_CUTOFF) -> DataFrame:
    """Move old documents of a copy of the stored index into an archive by day; returns the archive."""
    out = SS.run_dir(spark, "index-archive")
    index_path, archive_path = os.path.join(out, "index"), os.path.join(out, "archive")
    I.write_part(I.stamped(index(spark, data_dir)), index_path, "stored")
    archive_documents(spark, index_path, archive_path, cutoff)
    return read_archive(spark, archive_path).select("doc_id", "day", "indexed_at", *S.RECORD_FIELDS)


def changed_documents(existing: DataFrame, new_docs: DataFrame, now=None) -> DataFrame:
    """The documents of ``new_docs`` that ``existing`` lacks or holds with other fields, with their write time."""
    now_c = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    known = existing.select("doc_id", F.struct(*S.RECORD_FIELDS).alias("_known"))
    new = new_docs.select("doc_id", *S.RECORD_FIELDS).join(known, "doc_id", "left")
    same = F.col("_known").isNotNull()
    for f in S.RECORD_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col("_known")[f])
    return new.filter(~same).select("doc_id", now_c.alias("indexed_at"), *S.RECORD_FIELDS)


def upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """``existing`` with ``changes`` in place of the documents that they replace."""
    kept = existing.select("doc_id", "indexed_at", *S.RECORD_FIELDS).join(changes, "doc_id", "left_anti")
    return kept.unionByName(changes)


def upsert_documents(table: BatchTable, new_docs: DataFrame, now=None) -> int:
    """Merge documents into an index table by ``doc_id``; returns how many were new or changed.

    Only these are written, as a part of their own: parts that exist stay untouched, and merging the
    same documents again writes nothing.  The new fields win entirely.
    """
    changes = changed_documents(table.read(), new_docs, now).persist()
    try:
        if count := changes.count():
            table.write(changes, f"upsert-{uuid.uuid4().hex[:12]}")
        return count
    finally:
        changes.unpersist()


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index with documents built from the topic merged in by ``doc_id``.

    The stored files stay as they are; new and changed documents are written next to them.
    """
    table = BatchTable(spark, os.path.join(SS.run_dir(spark, "index-upsert"), "changes"), S.INDEX_SCHEMA, ["doc_id"])
    table.write(changed_documents(index(spark, data_dir), topic_documents(spark, data_dir)), "topic")
    return upsert(index(spark, data_dir), table.read())


def index_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: accepted messages, how many of them the index holds, how many it lacks."""
    docs = H.accepted_positions(messages(spark, data_dir))
    have = index(spark, data_dir).select("doc_id").distinct().withColumn("_in", F.lit(1))
    j = docs.join(have, "doc_id", "left")
    out = j.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("accepted"), F.count("_in").alias("indexed"))
    return out.withColumn("missing", F.col("accepted") - F.col("indexed"))


def topic_range_read(spark: SparkSession, data_dir: str, starting: Mapping[int, int] | None = None,
                     ending: Mapping[int, int] | None = None) -> DataFrame:
    """Distinct messages inside per-partition offset ranges (whole partitions by default)."""
    msgs = offset_range_filter(landed(spark, data_dir), starting, ending)
    return R.distinct_messages(msgs).select(*S.MESSAGE_COLUMNS)


def topic_dedup_copy(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """A clean copy of the landed topic, each message once, as Parquet partitioned by partition and hour.

    Folders name the hour by its number since 1970, which no time zone changes; one with more than
    a million offsets is written by several tasks.  A rerun overwrites the copy.
    """
    copy = H.dedup_copy(landed(spark, data_dir)).withColumn(
        "epoch_hour", F.floor(F.unix_seconds("hour") / 3600)).withColumn("_block", F.floor(F.col("offset") / 1_000_000))
    path = out_path or os.path.join(SS.run_dir(spark, "topic-copy"), "flight_messages")
    copy.repartition("partition", "epoch_hour", "_block").drop("_block", "hour").write.mode("overwrite").partitionBy(
        "partition", "epoch_hour").parquet(path)
    hour = F.timestamp_seconds(F.col("epoch_hour") * 3600)
    schema = T.StructType([*S.MESSAGE_SCHEMA.fields, T.StructField("epoch_hour", T.LongType())])
    return spark.read.schema(schema).parquet(path).select(*S.MESSAGE_COLUMNS, hour.alias("hour"))


# ------------------------------------------------------------------ topic reports


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each distinct message landed."""
    return H.delivery_report(landed(spark, data_dir))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: count, offset range, time range and missing offsets."""
    return H.delivery_summary(landed(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing inside each partition's observed range."""
    return H.offset_gaps(landed(spark, data_dir))


def landed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the landing wrote more than once."""
    return H.landed_duplicates(landed(spark, data_dir))


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per partition and hour."""
    return H.hourly_throughput(landed(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message outcomes per hour."""
    return H.reject_reason_counts(messages(spark, data_dir))


def unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys beyond the record fields, with counts and longest value."""
    return H.unknown_keys(messages(spark, data_dir))


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each record field is missing or null."""
    return H.field_presence(messages(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly lag from report time to the topic."""
    return H.ingest_lag(messages(spark, data_dir))


def late_reports(spark: SparkSession, data_dir: str, threshold: float = 600.0) -> DataFrame:
    """Accepted reports that reached the topic late."""
    return H.late_reports(messages(spark, data_dir), threshold)


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reports published more than once, pointing to the first copy."""
    return H.repeated_records(messages(spark, data_dir))


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages numbered from zero in topic, partition, offset order."""
    return H.with_row_index(landed(spark, data_dir))


def rows_at(spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 2, 5)) -> DataFrame:
    """Messages at chosen positions of each hourly batch."""
    return H.rows_at(landed(spark, data_dir), positions)


def topic_to_index_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling mode over stored messages: indexes the first message of each 30-second batch, if valid.

    A first message that is rejected goes to the quarantine.  Returns the index, with ``batch_start``.
    """
    index_path, quarantine_path = X.index_tables(SS.run_dir(spark, "topic-to-index-first"))
    judged = SS.cut_lineage(H.first_per_interval(landed(spark, data_dir), 30))
    I.write_index(R.message_documents(judged, keep=("batch_start",)), index_path, "first")
    I.write_part(I.stamped(R.quarantine(judged)), quarantine_path, "first")
    schema = T.StructType([T.StructField("batch_start", T.TimestampType()), *S.DOCUMENT_SCHEMA.fields])
    return I.read_documents(spark, index_path, schema)
