"""DuckDB SQL for the final results of ``wakeline.queries.streams``."""

from wakeline.queries.backfills_sql import BATCH_BACKFILL
from wakeline.queries.common_sql import (
    DECODED_BUS,
    DECODED_LINES,
    NEWEST_FIRST,
    RAW_COLUMNS,
    VALID_BUS,
    VALID_LINES,
    current_orders,
    daily_mart,
    day,
    floor_time,
    latest,
    strict_json,
)

STREAM_INGEST = (
    f"SELECT {RAW_COLUMNS} FROM {latest(VALID_BUS, 'publish_window, business_key')}"
)

STREAM_INGEST_RESTART = f"""
SELECT 'raw' AS sink, {day("event_timestamp")} AS event_date, source_table AS label, count(*) AS row_count
FROM ({STREAM_INGEST}) GROUP BY ALL
UNION ALL
SELECT 'dead_letter', NULL, reason, count(*) FROM {DECODED_BUS} WHERE reason IS NOT NULL GROUP BY reason"""

STREAM_EVENT_ID_DEDUP = f"""
WITH messages AS (
    SELECT message_id, publish_time, event_id, event_timestamp, business_key, count(*) AS deliveries
    FROM {VALID_BUS} GROUP BY ALL),
marked AS (
    SELECT *, coalesce(epoch_us(publish_time) - lag(epoch_us(publish_time))
        OVER (PARTITION BY event_id ORDER BY publish_time, message_id) > 600000000, true) AS kept
    FROM messages),
runs AS (SELECT *, count(*) FILTER (kept) OVER (PARTITION BY event_id ORDER BY publish_time, message_id) AS run
    FROM marked),
counted AS (SELECT *, CAST(sum(deliveries) OVER (PARTITION BY event_id, run) AS BIGINT) AS copies FROM runs)
SELECT message_id, publish_time, event_id, event_timestamp, business_key, copies FROM counted WHERE kept"""

_LATEST_ON_TIME_COLUMNS = ", ".join(
    f"first(e.{name} ORDER BY place) FILTER (on_time) AS {name}"
    for name in ("event_id", "event_timestamp", "operation")
)

STREAM_EVENT_TIME_WINDOWS = f"""
SELECT window_start, business_key, count(*) FILTER (on_time) AS on_time_count,
    count(*) FILTER (NOT on_time) AS late_count,
    {_LATEST_ON_TIME_COLUMNS}
FROM (
    SELECT *, {floor_time("event_timestamp", 600)} AS window_start,
        epoch_us(publish_time) < epoch_us(window_start) + 600000000 AS on_time,
        row_number() OVER (ORDER BY {NEWEST_FIRST}) AS place
    FROM {VALID_BUS}) e
GROUP BY window_start, business_key"""

STREAM_EXPORT_FOLDER = f"""
SELECT {day("event_timestamp")} AS event_date, source_table, operation, count(*) AS row_count,
    count(DISTINCT business_key) AS key_count, max(event_timestamp) AS last_event
FROM {VALID_LINES} GROUP BY ALL"""

STREAM_BRONZE_APPEND = f"""
SELECT {day("event_timestamp")} AS event_date, source_table, count(*) AS row_count,
    count(*) FILTER ({day("ingested_at")} > {day("event_timestamp")}) AS late_rows,
    count(*) - count({strict_json("payload_json")}) AS unparsed_payloads, max(ingested_at) AS last_ingested_at
FROM raw_events GROUP BY ALL"""

_RAW_AND_BUS = f"(SELECT {RAW_COLUMNS} FROM raw_events UNION ALL SELECT {RAW_COLUMNS} FROM {VALID_BUS})"

STREAM_SILVER_UPSERT = f"""
SELECT business_key, operation, event_timestamp AS effective_at, event_id, region, amount
FROM {current_orders(_RAW_AND_BUS)}"""

STREAM_GOLD_DAILY = f"SELECT * FROM {daily_mart()}"

STREAM_REJECT_RATE = f"""
SELECT {floor_time("publish_time", 600)} AS window_start, count(*) AS deliveries,
    CAST(sum(octet_length(body)) AS BIGINT) AS body_bytes, count(*) - count(DISTINCT message_id) AS redeliveries,
    count(reason) AS rejected, count(reason) / count(*) AS reject_rate
FROM {DECODED_BUS} GROUP BY ALL"""

INGEST_COUNTERS = f"""
SELECT job, ok AS envelopes_decoded_ok, failed AS envelopes_decoded_fail, kept AS events_dedup_kept,
    ok - kept AS events_dedup_dropped, CAST(0 AS BIGINT) AS events_invalid_timestamp
FROM (
    SELECT 'stream' AS job, count(*) - count(reason) AS ok, count(reason) AS failed,
        count(DISTINCT ({floor_time("publish_time", 600)}, business_key)) FILTER (reason IS NULL) AS kept
    FROM {DECODED_BUS}
    UNION ALL
    SELECT 'backfill', count(*) - count(reason), count(reason), count(DISTINCT business_key) FILTER (reason IS NULL)
    FROM {DECODED_LINES})"""

_ALL_LOADS = f"(SELECT {RAW_COLUMNS} FROM raw_events UNION ALL {BATCH_BACKFILL} UNION ALL {STREAM_INGEST})"

CHANGES_TO_GOLD = f"SELECT * FROM {daily_mart(_ALL_LOADS)}"

_IN_OUTAGE = f"{day('event_timestamp')} BETWEEN '2026-03-11' AND '2026-03-13'"

RELOAD_TO_GOLD = f"""
WITH repaired AS MATERIALIZED (
    SELECT {RAW_COLUMNS} FROM raw_events WHERE NOT ({_IN_OUTAGE})
    UNION ALL SELECT {RAW_COLUMNS} FROM {latest(VALID_LINES, f"{day('event_timestamp')}, business_key", _IN_OUTAGE)})
SELECT 'gold' AS layer, order_date AS table_day, region AS label, order_count AS row_count, total_amount
FROM {daily_mart("repaired")}
UNION ALL SELECT 'silver', {day("event_timestamp")}, operation, count(*), NULL
FROM {current_orders("repaired")} GROUP BY 2, 3
UNION ALL SELECT 'bronze', {day("event_timestamp")}, source_table, count(*), NULL FROM repaired GROUP BY 2, 3"""
