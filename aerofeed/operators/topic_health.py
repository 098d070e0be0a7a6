"""Reports on the landed topic: where messages went, what is missing, repeated or late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed import session as SS
from aerofeed.functions import json as J
from aerofeed.functions import time as TM
from aerofeed.operators import records as R
from aerofeed.operators import sequences as Q
from aerofeed.operators import stats as ST


def delivery_report(msgs: DataFrame) -> DataFrame:
    """Where each distinct message landed: topic, partition, offset and message time."""
    return R.distinct_messages(msgs.select(*S.MESSAGE_KEY, "timestamp"))


def delivery_summary(msgs: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset range, time range and offsets missing inside it."""
    d = delivery_report(msgs)
    agg = d.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return agg.withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))


def offset_gaps(msgs: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Maximal runs of offsets missing inside each partition's observed offset range."""
    gaps = Q.offset_gaps(msgs.select("topic", "partition", "offset"), ["topic", "partition"], "offset", block_size)
    return gaps.select("topic", "partition", F.col("from_value").alias("from_offset"),
                       F.col("to_value").alias("to_offset"),
                       (F.col("to_value") - F.col("from_value") + 1).alias("size"))


def landed_duplicates(msgs: DataFrame) -> DataFrame:
    """Messages that the landing wrote more than once, with the number of copies."""
    return (msgs.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def hourly_throughput(msgs: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic partition and UTC hour."""
    d = msgs.select(*S.MESSAGE_KEY, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("size")).distinct()
    return d.groupBy("topic", "partition", TM.ts_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").cast("long").alias("bytes"))


def message_outcomes(msgs: DataFrame) -> DataFrame:
    """Outcome of each distinct message: accepted or the first reason to reject it.

    Payloads are judged where they are read and only (position, outcome) rows are
    de-duplicated: copies of a message are equal, so they get equal outcomes, and the
    shuffle carries a few dozen bytes per message instead of the payload.
    """
    judged = R.classify_messages(msgs.select(*S.MESSAGE_KEY, "value"), with_fields=False)
    return judged.select("topic", "partition", "offset", "outcome").distinct()


def accepted_positions(msgs: DataFrame) -> DataFrame:
    """``doc_id``, topic and partition of every distinct accepted message (judged before de-duplication)."""
    return (message_outcomes(msgs).filter(F.col("outcome") == S.ACCEPTED)
            .select(R.message_doc_id().alias("doc_id"), "topic", "partition"))


def reject_reason_counts(msgs: DataFrame) -> DataFrame:
    """Messages per UTC hour and outcome (judged before de-duplication, like :func:`message_outcomes`)."""
    judged = (R.classify_messages(msgs.select(*S.MESSAGE_KEY, "timestamp", "value"), with_fields=False)
              .select("topic", "partition", "offset", TM.ts_hour(F.col("timestamp")).alias("hour"), "outcome")
              .distinct())
    return judged.groupBy("hour", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def _objects(msgs: DataFrame) -> DataFrame:
    """Messages whose value is valid UTF-8 holding exactly one JSON object, as ``rec``, with their position.

    Copies are still present; callers project what they need and de-duplicate that.
    """
    d = J.prepare(msgs.select(*S.MESSAGE_KEY, "value"))
    text = F.col("value").cast("string")
    ok = F.is_valid_utf8(text) & J.starts_as_object(text)
    return (J.with_single_json_value(d, text, "rec", guard=ok)
            .select(*S.MESSAGE_KEY, "rec").filter(F.col("rec").isNotNull()))


def unknown_keys(msgs: DataFrame) -> DataFrame:
    """Top-level keys beyond the 20 record fields: messages carrying each and its longest JSON value."""
    objs = _objects(msgs)
    entries = objs.select(*S.MESSAGE_KEY,
                          F.explode(F.variant_get("rec", "$", "map<string,variant>")).alias("key_name", "v"))
    per_message = (entries.filter(~F.col("key_name").isin(*S.RECORD_FIELDS))
                   .select(*S.MESSAGE_KEY, "key_name", F.char_length(F.to_json("v")).alias("chars"))
                   .distinct())
    return per_message.groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"),
                                                F.max("chars").cast("long").alias("max_chars"))


def field_presence(msgs: DataFrame) -> DataFrame:
    """Per record field: how many JSON-object messages omit it and how many send it as null."""
    objs = _objects(msgs)
    aggs = [F.count(F.lit(1)).alias("objects")]
    kinds = objs.selectExpr(*S.MESSAGE_KEY, *[f"{J.kind_sql('rec', f)} AS _k_{f}" for f in S.RECORD_FIELDS]) \
        .distinct()
    for f in S.RECORD_FIELDS:
        k = F.col("_k_" + f)
        aggs.append(F.sum(k.isNull().cast("long")).alias(f"m_{f}"))
        aggs.append(F.sum(J.kind_is_null(k).cast("long")).alias(f"n_{f}"))
    wide = kinds.agg(*aggs)
    stack = ", ".join(f"'{f}', m_{f}, n_{f}" for f in S.RECORD_FIELDS)
    return wide.selectExpr("objects", f"stack({len(S.RECORD_FIELDS)}, {stack}) as (field, missing, nulls)").select(
        "field", F.col("objects").cast("long").alias("objects"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"))


def accepted_documents(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents of the accepted distinct messages (one per message, id from its position)."""
    return R.message_documents(R.classify_messages(R.distinct_messages(msgs)), keep=keep)


def ingest_lag(msgs: DataFrame) -> DataFrame:
    """Per UTC hour of message time: lag from report time to the topic (min, max, mean, lower median)."""
    docs = accepted_documents(msgs, keep=("timestamp",)).filter(TM.plausible_epoch(F.col("updated")))
    lag = docs.select(TM.ts_hour(F.col("timestamp")).alias("hour"),
                      (TM.ts_seconds(F.col("timestamp")) - F.col("updated")).alias("lag"))
    # Both the summary and the exact median read the lags; materialising these two small
    # columns once is far cheaper than parsing every message a second time.
    lag = SS.cut_lineage(lag)
    summary = lag.groupBy("hour").agg(
        F.count(F.lit(1)).alias("reports"), F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"), F.avg("lag").alias("avg_lag"))
    median = ST.lower_quantile(lag, ["hour"], "lag", 0.5, resolution=1.0, out_col="p50_lag")
    return summary.join(median, ["hour"], "left")


def late_reports(msgs: DataFrame, threshold: float = 600.0) -> DataFrame:
    """Accepted reports that reached the topic more than ``threshold`` seconds after their report time."""
    docs = accepted_documents(msgs, keep=("timestamp",)).filter(TM.plausible_epoch(F.col("updated")))
    lag = TM.ts_seconds(F.col("timestamp")) - F.col("updated")
    return (docs.select("doc_id", "hex", "updated", F.col("timestamp").alias("message_time"),
                        lag.alias("lag_seconds"))
            .filter(F.col("lag_seconds") > F.lit(float(threshold))))


def repeated_records(msgs: DataFrame) -> DataFrame:
    """Accepted reports published again at another offset, each pointing to the first copy.

    Copies have all 20 fields equal (NULL equals NULL); the first is the one with the
    smallest (message time, partition, offset).
    """
    from aerofeed.operators.quality import first_of_copies

    docs = accepted_documents(msgs, keep=("timestamp", "partition", "offset"))
    return first_of_copies(docs, list(S.RECORD_FIELDS), ["timestamp", "partition", "offset"])


def with_row_index(msgs: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Every distinct message numbered from 0 in (topic, partition, offset) order."""
    from aerofeed.operators.positions import with_row_index as number

    d = msgs.select("topic", "partition", "offset", "value")
    return number(d, ["topic", "partition"], "offset", block_size=block_size, repeats=True).select(
        "topic", "partition", "offset", "row_index", "value")


def rows_at(msgs: DataFrame, positions=(0, 2, 5)) -> DataFrame:
    """Messages at chosen zero-based positions of each hourly batch, in (partition, offset) order."""
    from aerofeed.operators.positions import rows_at as pick

    d = R.distinct_messages(msgs).withColumn("batch_start", TM.ts_hour(F.col("timestamp")))
    block = F.struct("partition", F.floor(F.col("offset") / 1_000_000).alias("block"))
    out = pick(d, positions, ["batch_start"], ["partition", "offset"], bucket=block)
    return out.select("batch_start", "position", "topic", "partition", "offset", "value")


def first_per_interval(msgs: DataFrame, seconds: int = 30) -> DataFrame:
    """The original sampling mode: per ``seconds``-long interval of message time (``batch_start``),
    only the message with the smallest (partition, offset) is judged."""
    d = R.distinct_messages(msgs)
    interval = TM.floor_epoch(F.unix_seconds(F.col("timestamp")), seconds)
    first = d.groupBy(interval.alias("_b")).agg(
        F.min(F.struct("partition", "offset", "topic", "timestamp", "value")).alias("m"))
    chosen = first.select(F.timestamp_seconds("_b").alias("batch_start"), "m.*")
    return R.classify_messages(chosen)


def dedup_copy(msgs: DataFrame) -> DataFrame:
    """The landed topic with each message once, plus its UTC ``hour``; nothing is parsed."""
    return R.distinct_messages(msgs).select(*S.MESSAGE_COLUMNS, TM.ts_hour(F.col("timestamp")).alias("hour"))
