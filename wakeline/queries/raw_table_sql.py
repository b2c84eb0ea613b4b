"""DuckDB SQL for the results of ``wakeline.queries.raw_table``."""

from wakeline.queries.common_sql import (
    ARRIVAL_ORDER,
    RAW_COLUMNS,
    day,
    latest,
    strict_json,
)

RAW_PARTITIONED_WRITE = f"""
SELECT {day("event_timestamp")} AS event_date, source_table, count(*) AS row_count,
    count(*) FILTER (operation = 'insert') AS inserts, count(*) FILTER (operation = 'update') AS updates,
    count(*) FILTER (operation = 'delete') AS deletes, count(DISTINCT business_key) AS key_count,
    min(business_key) AS min_key, max(business_key) AS max_key
FROM raw_events GROUP BY ALL"""

RAW_DROP_REDELIVERIES = f"""
WITH stored AS (SELECT *, {day("event_timestamp")} AS event_date FROM raw_events),
ids AS (
    SELECT event_date, event_id, count(*) AS changes
    FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM stored) GROUP BY ALL)
SELECT event_date, rows_before, CAST(sum(changes) AS BIGINT) AS rows_after, count(*) FILTER (changes > 1) AS reused_ids
FROM ids JOIN (SELECT event_date, count(*) AS rows_before FROM stored GROUP BY ALL) USING (event_date) GROUP BY ALL"""

EVENT_ID_DEDUP = f"""
SELECT {RAW_COLUMNS}, count(*) OVER (PARTITION BY event_id) AS copies
FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1"""

CONFLICTING_EVENT_IDS = """
SELECT event_id, count(*) AS row_count,
    count(DISTINCT (event_timestamp, source_table, business_key, operation, payload_json, payload_before_json,
        schema_version, partition_date)) AS variant_count,
    count(DISTINCT (source_table, business_key)) AS key_count,
    min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM raw_events GROUP BY event_id HAVING variant_count > 1"""

CROSS_TABLE_KEY_COLLISIONS = f"""
SELECT business_key, count(DISTINCT r.source_table) AS table_count, count(*) AS row_count,
    w.source_table AS winning_table,
    count(*) FILTER (r.source_table <> w.source_table) AS hidden_rows
FROM raw_events r JOIN {latest("raw_events", "business_key")} w USING (business_key)
GROUP BY business_key, w.source_table HAVING table_count > 1"""

PARTITION_DATE_AUDIT = f"""
SELECT event_date, partition_date, CAST(partition_date - event_date AS INTEGER) AS day_shift, row_count,
    row_count / sum(row_count) OVER (PARTITION BY event_date) AS share
FROM (SELECT {day("event_timestamp")} AS event_date, partition_date, count(*) AS row_count FROM raw_events
    GROUP BY ALL)"""

OPERATION_SEQUENCE_ANOMALIES = f"""
SELECT *, CASE WHEN previous_operation IS NULL AND operation <> 'insert' THEN 'no_insert'
    WHEN previous_operation <> 'delete' AND operation = 'insert' THEN 'insert_on_live'
    WHEN previous_operation = 'delete' AND operation <> 'insert' THEN 'change_after_delete' END AS anomaly
FROM (
    SELECT source_table, business_key, event_timestamp, event_id, operation,
        lag(operation)
            OVER (PARTITION BY source_table, business_key ORDER BY event_timestamp, event_id) AS previous_operation
    FROM {latest("raw_events", "source_table, business_key, event_timestamp, event_id")})
WHERE anomaly IS NOT NULL"""

OUT_OF_ORDER_ARRIVALS = f"""
SELECT {day("ingested_at")} AS ingest_date, source_table, count(*) AS row_count,
    count(*) FILTER (behind > 0) AS out_of_order,
    max(behind // 1000000) FILTER (behind > 0) AS max_behind_seconds
FROM (
    SELECT *, max(epoch_us(event_timestamp))
        OVER (PARTITION BY source_table, business_key ORDER BY epoch_us(ingested_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(event_timestamp) AS behind
    FROM raw_events)
GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH objects AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source_table, schema_version) AS total
    FROM (SELECT source_table, schema_version, event_timestamp, {strict_json("payload_json")} AS payload
        FROM raw_events)
    WHERE json_type(payload) = 'OBJECT'),
fields AS (SELECT *, unnest(json_keys(payload)) AS field, unnest(json_type(payload, '$.*')) AS kind FROM objects)
SELECT source_table, schema_version, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS row_count, count(*) / max(total) AS share, min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen
FROM fields GROUP BY ALL"""
