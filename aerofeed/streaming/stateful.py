"""Stateful streaming views over the topic: windowed counts, latest positions, first reports, legs.

All of them run in *update* mode: each trigger emits what changed.  Changed rows go to an
upsert log (one folder per micro-batch, replaced as a whole if the batch is replayed) and a
reader resolves the current value per key; first reports go to an index table.  State lives
in the checkpoint, so a restart resumes where the last committed batch ended.

No watermark limits the state by default because reports may arrive hours late and must still
count; pass ``watermark`` (for example ``"1 day"``) on the message time to bound state
when very late reports may be dropped.

Copies of one message (a replayed landing) must count once.  Where rows are counted, the
stream first drops messages that it has seen (see ``seen``); latest-of and first-of
views are unaffected by copies in the first place.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerofeed import schemas as S
from aerofeed.functions import json as J
from aerofeed.functions import text as X
from aerofeed.functions import time as TM
from aerofeed.operators import records as R
from aerofeed.sinks import index as I
from aerofeed.sources.tables import path_exists
from aerofeed.streaming.legs import ALERTS, LEGS, EmergencyAlerts, FlightLegs
from aerofeed.streaming.reports import CHANGES, FirstReports
from aerofeed.streaming.seen import first_seen, use_state_variables

TRIGGER_INTERVAL = "30 seconds"

#: Groups of aircraft that share a state row for each hour of first reports.
AIRCRAFT_GROUPS = 256


def spread(messages: DataFrame, partitions: int | None) -> DataFrame:
    """Hash-distribute messages by position before parsing, when the source gives too few splits.

    A landed copy stored as one unsplittable file (or a topic with few partitions)
    would otherwise parse every message of a batch in one task.  Hashing on the message
    position is deterministic, so a replayed batch is split the same way.
    """
    if not partitions:
        return messages
    return messages.repartition(int(partitions), "topic", "partition", "offset")


def distinct_stream(messages: DataFrame, watermark: str | None) -> DataFrame:
    """With a ``watermark`` on the message time, each message once; copies that land later count again."""
    if not watermark:
        return messages
    return messages.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(list(S.MESSAGE_KEY))


def counted_once(rows: DataFrame, watermark: str | None) -> DataFrame:
    """Drop the message position; without a ``watermark``, copies of messages go as well."""
    return (rows if watermark else first_seen(rows)).drop(*S.MESSAGE_KEY)


def accepted_stream(messages: DataFrame) -> DataFrame:
    """Judged stream of accepted messages with their position columns and typed fields."""
    return R.classify_messages(messages).filter(F.col("outcome") == S.ACCEPTED).withColumn(
        "doc_id", R.message_doc_id()).withColumn("hex_n", X.norm_code(F.col("hex")))


def start_upserts(updates: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an update-mode aggregation, logging each batch's changed rows to ``out_dir/table``."""
    table = os.path.join(out_dir, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Persist first: a second action on the batch would run the stateful plan again.
        rows = batch.persist()
        try:
            if not rows.isEmpty():
                I.write_part(rows.withColumn("_batch", F.lit(int(batch_id)).cast("long")), table,
                             I.batch_part(batch_id))
        finally:
            rows.unpersist()

    return _start(updates, write, out_dir, trigger)


def _start(updates: DataFrame, write: Callable[[DataFrame, int], None], out_dir: str, trigger: dict | None) -> StreamingQuery:
    return (updates.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
            .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start())


def read_upserts(spark: SparkSession, out_dir: str, key: Sequence[str], schema: str) -> DataFrame:
    """Current value per key of an upsert log: the row of the latest batch that changed it.

    Rows marked ``removed`` are gone.  A stream that has written nothing yet has an empty table.
    """
    table = os.path.join(out_dir, "table")
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema).drop("removed")
    df = spark.read.schema(f"{schema}, _batch bigint").parquet(table).drop("part")
    latest = F.max_by(F.struct(*[F.col(c) for c in df.columns if c not in key and c != "_batch"]), F.col("_batch"))
    now = df.groupBy(*key).agg(latest.alias("_v")).select(*key, "_v.*")
    return now.filter("removed is not true").drop("removed") if "removed" in now.columns else now


# ----------------------------------------------------------------------- the views


WINDOW_COUNTS = "window_start timestamp, airline string, reports bigint, aircraft bigint"
LATEST = "hex string, doc_id string, updated bigint, lat double, lng double, alt double, status string"
REJECTS = "window_start timestamp, messages bigint, " + ", ".join(f"{r} bigint" for r in S.REJECT_REASONS)


def window_counts_updates(messages: DataFrame, width: int = 300, watermark: str | None = None) -> DataFrame:
    """Accepted reports and distinct aircraft per airline and ``width``-second window of report time."""
    acc = accepted_stream(distinct_stream(messages, watermark)).filter(TM.plausible_epoch(F.col("updated")))
    d = counted_once(acc.select(*S.MESSAGE_KEY, TM.epoch_bucket_ts(F.col("updated"), width).alias("window_start"),
                                X.norm_code(F.col("airline_icao")).alias("airline"), "hex_n"), watermark)
    g = d.groupBy("window_start", "airline").agg(F.count(F.lit(1)).alias("reports"),
                                                 F.collect_set("hex_n").alias("_h"))
    return g.select("window_start", "airline", "reports", F.size("_h").cast("long").alias("aircraft"))


def latest_position_updates(messages: DataFrame) -> DataFrame:
    """Latest report per aircraft by (updated, partition, offset); an older late report never wins."""
    acc = accepted_stream(messages).filter(TM.plausible_epoch(F.col("updated")) & F.col("hex_n").isNotNull())
    pick = F.max_by(F.struct("doc_id", "updated", "lat", "lng", "alt", "status"),
                    F.struct("updated", "partition", "offset"))
    return acc.groupBy(F.col("hex_n").alias("hex")).agg(pick.alias("_d")).select("hex", "_d.*")


def first_report_updates(messages: DataFrame) -> DataFrame:
    """One document per aircraft and report time, from the message with the smallest (partition, offset)."""
    use_state_variables(messages.sparkSession)
    acc = accepted_stream(messages).filter(F.col("updated").isNotNull() & F.col("hex_n").isNotNull())
    # Each group costs calls to the state store, so aircraft share groups.
    rows = acc.select("hex_n", F.floor(F.col("updated") / 3600).alias("_hour"),
                      F.pmod(F.xxhash64("hex_n"), F.lit(AIRCRAFT_GROUPS)).alias("_aircraft"), *S.DOCUMENT_SCHEMA.names)
    return rows.groupBy("_hour", "_aircraft").transformWithState(
        FirstReports(), outputStructType=CHANGES, outputMode="Update", timeMode="None")


def flight_leg_updates(messages: DataFrame, gap: int = 1800, lateness: str = "10 minutes") -> DataFrame:
    """Legs of each aircraft once they are closed, and corrections when late reports arrive.

    ``gap`` seconds without a report close a leg; ``lateness`` is how long to wait for reports
    that arrive out of order.
    """
    acc = accepted_stream(messages).filter(
        TM.plausible_epoch(F.col("updated")) & F.col("hex_n").isNotNull() & (F.col("hex_n") != "000000"))
    # The watermark only drives the clock: its column goes, so that late reports stay.
    timed = acc.withColumn("_at", F.timestamp_seconds("updated")).withWatermark("_at", lateness)
    points = counted_once(timed.select(*S.MESSAGE_KEY, "hex_n", "updated"), None)
    return points.groupBy("hex_n").transformWithState(
        FlightLegs(gap), outputStructType=LEGS, outputMode="Update", timeMode="EventTime")


#: Transponder codes for unlawful interference, lost radio contact and other emergencies.
EMERGENCY_CODES = "7500", "7600", "7700"


def emergency_messages(messages: DataFrame) -> DataFrame:
    """Messages that carry an emergency code, an aircraft and a report time, whatever else they lack."""
    text = F.col("value").cast("string")
    rows = J.with_single_json_value(J.prepare(messages), text, "_rec", F.is_valid_utf8(text) & J.starts_as_object(text))
    rows = rows.selectExpr(*S.MESSAGE_KEY, "value", *[f"{J.kind_sql('_rec', f)} AS _k_{f}" for f in ("hex", "squawk", "updated")],
                           *[f"try_variant_get(_rec, '$.{f}', 'string') AS {f}" for f in ("hex", "squawk")],
                           "try_variant_get(_rec, '$.updated', 'bigint') AS updated")
    # Only a whole number is spelled like a code.
    rows = rows.filter(F.trim("squawk").isin(*EMERGENCY_CODES) & F.col("_k_squawk").isin("STRING", "BIGINT")
                       & (F.col("_k_updated") == "BIGINT") & TM.plausible_epoch(F.col("updated")))
    spelled = J.untagged(F.from_json(J.with_tagged_numbers(text), "hex string")["hex"])
    aircraft = F.when(F.col("_k_hex") == "STRING", F.col("hex")).when(F.expr(J.number_kind_sql("_k_hex")), spelled)
    return rows.select(*S.MESSAGE_KEY, X.norm_code(aircraft).alias("hex_n"), F.trim("squawk").alias("squawk"),
                       "updated").filter("hex_n is not null")


def emergency_updates(messages: DataFrame, gap: int = 1800) -> DataFrame:
    """Alerts for emergency codes, from the first message on; ``gap`` seconds of silence end an alert."""
    found = counted_once(emergency_messages(messages), None)
    return found.groupBy("hex_n", "squawk").transformWithState(
        EmergencyAlerts(gap), outputStructType=ALERTS, outputMode="Update", timeMode="None")


def emergency_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserts(spark, out_dir, ["hex", "squawk", "first_updated"], ALERTS)


def reject_rate_updates(messages: DataFrame, width: int = 300, watermark: str | None = None) -> DataFrame:
    """Messages, and rejected ones by reason, per ``width``-second window of message time."""
    judged = R.classify_messages(distinct_stream(messages, watermark), with_fields=False)
    window = TM.ts_bucket(F.col("timestamp"), width).alias("window_start")
    return counted_once(judged.select(*S.MESSAGE_KEY, window, "outcome"), watermark).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("outcome") == r).alias(r) for r in S.REJECT_REASONS])


def reject_rate_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per window and reason: all messages, those rejected for it (possibly none) and their share."""
    t = read_upserts(spark, out_dir, ["window_start"], REJECTS)
    by_reason = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejected")) for r in S.REJECT_REASONS])
    return t.select("window_start", "messages", F.inline(by_reason)).select(
        "window_start", "reason", "messages", "rejected", (F.col("rejected") / F.col("messages")).alias("rate"))


def run_until_caught_up(updates: DataFrame, out_dir: str) -> None:
    start_upserts(updates, out_dir, trigger={"availableNow": True}).awaitTermination()


def window_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserts(spark, out_dir, ["window_start", "airline"], WINDOW_COUNTS)


def latest_position_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserts(spark, out_dir, ["hex"], LATEST)


def start_report_index(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``out_dir/index`` at one document per aircraft and report time."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            if not rows.isEmpty():
                I.write_part(I.stamped(rows), os.path.join(out_dir, "index"), I.batch_part(batch_id))
        finally:
            rows.unpersist()

    return _start(first_report_updates(messages), write, out_dir, trigger)


def closed_legs_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Legs that the stream has closed so far."""
    return read_upserts(spark, out_dir, ["hex", "start_updated"], LEGS)


def legs_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All legs: the closed ones, and those that the stream's state still holds open."""
    closed, checkpoint = closed_legs_table(spark, out_dir), os.path.join(out_dir, "checkpoint")
    if not path_exists(spark, os.path.join(checkpoint, "state")):
        return closed
    state = spark.read.format("statestore").option("stateVarName", "legs").load(checkpoint)
    legs = state.select(F.col("key.hex_n").alias("hex"), F.inline(F.arrays_zip(
        *[F.col(f"value.{c}").alias(c) for c in ("start", "end", "reports", "written")])))
    return closed.union(legs.filter("not written").select("hex", "start", "end", "reports"))
