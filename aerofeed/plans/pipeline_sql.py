"""Plain SQL (DuckDB dialect) stating what the topic reports that need no JSON parsing return.

Each constant states what one job returns over ``flight_messages``; the tests run it
with DuckDB on small data and compare the rows with the Spark job.
"""

_DISTINCT = "SELECT DISTINCT * FROM flight_messages"

DELIVERY_REPORT_SQL = f"""
SELECT topic, "partition", "offset", "timestamp" FROM ({_DISTINCT})
"""

DELIVERY_SUMMARY_SQL = f"""
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM ({_DISTINCT}) GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM flight_messages),
n AS (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset")
      AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS from_offset, nxt - 1 AS to_offset, nxt - "offset" - 1 AS size
FROM n WHERE nxt - "offset" > 1
"""

LANDED_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM flight_messages
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

HOURLY_THROUGHPUT_SQL = f"""
SELECT topic, "partition", to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS hour, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS bytes
FROM ({_DISTINCT}) GROUP BY 1, 2, 3
"""

WITH_ROW_INDEX_SQL = f"""
SELECT topic, "partition", "offset", row_number() OVER (ORDER BY topic, "partition", "offset") - 1 AS row_index, value
FROM ({_DISTINCT})
"""

ROWS_AT_SQL = f"""
SELECT batch_start, position, topic, "partition", "offset", value FROM (
  SELECT to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS batch_start, topic, "partition", "offset", value,
         row_number() OVER (PARTITION BY epoch_us("timestamp") // 3600000000 ORDER BY "partition", "offset") - 1
         AS position
  FROM ({_DISTINCT})) WHERE position IN (0, 2, 5)
"""

TOPIC_RANGE_READ_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM ({_DISTINCT})
"""

TOPIC_DEDUP_COPY_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS hour
FROM ({_DISTINCT})
"""

#: Job name -> SQL statement of its result.
PIPELINE_SQL = {
    "delivery_report": DELIVERY_REPORT_SQL,
    "delivery_summary": DELIVERY_SUMMARY_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "landed_duplicates": LANDED_DUPLICATES_SQL,
    "hourly_throughput": HOURLY_THROUGHPUT_SQL,
    "with_row_index": WITH_ROW_INDEX_SQL,
    "rows_at": ROWS_AT_SQL,
    "topic_range_read": TOPIC_RANGE_READ_SQL,
    "topic_dedup_copy": TOPIC_DEDUP_COPY_SQL,
}
