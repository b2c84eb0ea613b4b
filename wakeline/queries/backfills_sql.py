"""DuckDB SQL for the results of ``wakeline.queries.backfills``."""

from wakeline.queries.common_sql import (
    HEADER_COLUMNS,
    DECODED_LINES,
    NEWEST_FIRST,
    RAW_COLUMNS,
    VALID_LINES,
    current_orders,
    day,
    floor_time,
    latest,
)

BATCH_BACKFILL = f"SELECT {RAW_COLUMNS} FROM {latest(VALID_LINES, 'business_key')}"

BACKFILL_PER_TABLE_KEY = (
    f"SELECT {RAW_COLUMNS} FROM {latest(VALID_LINES, 'source_table, business_key')}"
)

BACKFILL_ERROR_FILES = f"SELECT line_text AS raw_text, reason FROM {DECODED_LINES} WHERE reason IS NOT NULL"

BACKFILL_FILE_AUDIT = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (reason IS NULL) AS valid_count,
    count(reason) AS rejected_count,
    count(DISTINCT event_id) FILTER (reason IS NULL) AS distinct_events,
    min(event_timestamp) FILTER (reason IS NULL) AS first_event,
    max(event_timestamp) FILTER (reason IS NULL) AS last_event
FROM {DECODED_LINES} GROUP BY file_name"""

BACKFILL_EVENT_WINDOWS = f"""
SELECT window_start, {HEADER_COLUMNS}, count(*) OVER (PARTITION BY window_start, business_key) - 1 AS dropped
FROM (SELECT *, {floor_time("event_timestamp", 600)} AS window_start FROM {VALID_LINES})
QUALIFY row_number() OVER (PARTITION BY window_start, business_key ORDER BY {NEWEST_FIRST}) = 1"""

_EVENT_DATE = day("event_timestamp")
_IS_RELOADED = f"{_EVENT_DATE} BETWEEN DATE '2026-03-11' AND DATE '2026-03-13'"

BACKFILL_PARTITION_RELOAD = f"""
SELECT {_EVENT_DATE} AS event_date, {HEADER_COLUMNS} FROM raw_events WHERE NOT ({_IS_RELOADED})
UNION ALL
SELECT {_EVENT_DATE}, {HEADER_COLUMNS} FROM {latest(VALID_LINES, f"{_EVENT_DATE}, business_key", _IS_RELOADED)}"""

RAW_MERGE_NEW_EVENTS = f"""
SELECT {RAW_COLUMNS} FROM {latest(VALID_LINES, "event_id", "event_id NOT IN (SELECT event_id FROM raw_events)")}"""

RECONCILE_ORDERS_SNAPSHOT = f"""
SELECT coalesce(s.order_key, c.business_key) AS order_key,
    CASE WHEN c.business_key IS NULL THEN 'missing' WHEN s.order_key IS NULL THEN 'unexpected'
        ELSE 'different' END AS finding,
    CASE WHEN finding = 'different' THEN concat_ws(',',
        CASE WHEN s.amount IS DISTINCT FROM c.amount THEN 'amount' END,
        CASE WHEN s.region IS DISTINCT FROM c.region THEN 'region' END,
        CASE WHEN s.status IS DISTINCT FROM c.status THEN 'status' END) END AS differing,
    CAST(s.amount AS DECIMAL(38, 9)) AS source_amount, c.amount AS silver_amount
FROM source_orders s FULL JOIN {current_orders()} c ON s.order_key = c.business_key
WHERE differing IS DISTINCT FROM ''"""
