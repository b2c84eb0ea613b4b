"""DuckDB SQL for the results of ``wakeline.queries.models``."""

from wakeline.queries.common_sql import (
    ARRIVAL_ORDER,
    HEADER_COLUMNS,
    NEWEST_FIRST,
    RUN_TIME,
    current_orders,
    daily_mart,
    day,
    field_text,
    latest,
    latest_orders,
    numeric,
    strict_json,
    utc,
    with_order_fields,
)

_EVENT_DATE = day("event_timestamp")
_FIRST_RUN = utc("2026-03-21 00:00:00")
_IS_ORDER = "source_table = 'orders'"

_INCREMENTAL_BRONZE = f"""(
    SELECT *, 1 AS load_run FROM raw_events WHERE ingested_at < {_FIRST_RUN}
    UNION ALL
    SELECT *, 2 FROM raw_events WHERE event_timestamp > (
        SELECT coalesce(max(event_timestamp), {utc("1970-01-01 00:00:00")}) FROM raw_events
        WHERE ingested_at < {_FIRST_RUN}))"""

WAREHOUSE_BUILD = f"""
SELECT 'gold' AS layer, order_date AS table_day, count(*) AS row_count, sum(total_amount) AS total_amount
FROM {daily_mart()} GROUP BY ALL
UNION ALL SELECT 'silver', {_EVENT_DATE}, count(*), NULL FROM {current_orders()} GROUP BY 2
UNION ALL SELECT 'bronze', {_EVENT_DATE}, count(*), NULL FROM raw_events GROUP BY 2"""

WAREHOUSE_INCREMENTAL_RUN = f"SELECT * FROM {daily_mart(_INCREMENTAL_BRONZE)}"

BRONZE_EVENTS = f"""
SELECT {HEADER_COLUMNS}, {strict_json("payload_json")} AS payload, {strict_json("payload_before_json")} AS payload_before,
    schema_version, partition_date, {RUN_TIME} AS bronze_loaded_at, payload IS NOT NULL AS payload_parsed,
    payload_before IS NOT NULL AS before_parsed
FROM raw_events"""

BRONZE_INCREMENTAL = f"SELECT {HEADER_COLUMNS}, load_run FROM {_INCREMENTAL_BRONZE}"


def _lookback_run(run_number: int, ingest_filter: str) -> str:
    previous_cte = f"bronze_{run_number - 1}"
    return f"""bronze_{run_number} AS MATERIALIZED (
    SELECT * FROM {previous_cte}
    UNION ALL
    SELECT {HEADER_COLUMNS}, {run_number} FROM raw_events
    WHERE {ingest_filter} AND event_id NOT IN (SELECT event_id FROM {previous_cte})
        AND coalesce(event_timestamp > (SELECT max(event_timestamp) - INTERVAL 72 HOUR FROM {previous_cte}), true)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1)"""


BRONZE_LOOKBACK_MERGE = f"""
WITH bronze_0 AS (SELECT {HEADER_COLUMNS}, 0 AS load_run FROM raw_events WHERE false),
{_lookback_run(1, f"ingested_at < {utc('2026-03-09 00:00:00')}")},
{_lookback_run(2, f"ingested_at < {utc('2026-03-16 00:00:00')}")},
{_lookback_run(3, f"ingested_at < {utc('2026-03-23 00:00:00')}")},
{_lookback_run(4, "true")}
SELECT * FROM bronze_4"""

_DAILY_RUNS = f"""arrivals AS (SELECT *, {day("ingested_at")} AS run_day FROM raw_events),
runs AS (
    SELECT run_day, (SELECT max(event_timestamp) FROM arrivals a WHERE a.run_day < d.run_day) AS mark_before
    FROM (SELECT DISTINCT run_day FROM arrivals) d)"""

BRONZE_SKIPPED_EVENTS = f"""
WITH {_DAILY_RUNS}
SELECT run_day, mark_before, count(*) AS rows_arrived,
    count(*) FILTER (mark_before IS NULL OR event_timestamp > mark_before) AS rows_loaded,
    count(*) FILTER (event_timestamp <= mark_before) AS rows_skipped,
    count(*) FILTER (event_timestamp <= mark_before AND operation = 'delete') AS deletes_skipped,
    greatest(mark_before, max(event_timestamp)) AS mark_after
FROM arrivals JOIN runs USING (run_day) GROUP BY run_day, mark_before"""

BRONZE_LOOKBACK_COVERAGE = f"""
WITH {_DAILY_RUNS},
delays AS (
    SELECT operation, epoch_us(mark_before) - epoch_us(event_timestamp) AS behind
    FROM arrivals JOIN runs USING (run_day))
SELECT *, rows_missed / nullif(row_count, 0) AS missed_share
FROM (
    SELECT length AS lookback_hours, (SELECT count(*) FROM delays) AS row_count,
        (SELECT count(*) FROM delays WHERE behind >= length * 3600000000) AS rows_missed,
        (SELECT count(*) FROM delays WHERE behind >= length * 3600000000 AND operation = 'delete') AS deletes_missed
    FROM (VALUES (0), (1), (6), (24), (72), (168), (336)) lookbacks (length))"""

BRONZE_CATCH_UP = f"""
SELECT event_date, coalesce(rows_before, 0) AS rows_before, rows_after,
    rows_before IS DISTINCT FROM rows_after AS reloaded
FROM (SELECT {_EVENT_DATE} AS event_date, count(*) AS rows_after FROM raw_events GROUP BY ALL)
LEFT JOIN (SELECT {_EVENT_DATE} AS event_date, count(*) AS rows_before FROM {_INCREMENTAL_BRONZE} GROUP BY ALL)
    USING (event_date)"""

SILVER_ORDERS_CURRENT = f"""
SELECT business_key, operation, event_timestamp AS effective_at, event_id, payload, {RUN_TIME} AS silver_loaded_at
FROM {current_orders()}"""

SILVER_ALL_TABLES_CURRENT = f"""
SELECT source_table, business_key, operation, event_timestamp AS effective_at, event_id, payload_json,
    min(event_timestamp) OVER (PARTITION BY source_table, business_key) AS first_seen_at
FROM raw_events
QUALIFY row_number() OVER (PARTITION BY source_table, business_key ORDER BY {NEWEST_FIRST}) = 1
    AND operation <> 'delete'"""

SILVER_MERGE_UPSERT = f"""
SELECT business_key,
    CASE WHEN earlier.event_id IS NULL THEN 'inserted' WHEN later.operation = 'delete' THEN 'deleted'
        WHEN earlier.event_timestamp <> later.event_timestamp OR earlier.event_id <> later.event_id THEN 'updated'
        ELSE 'unchanged' END AS merge_action,
    later.event_timestamp AS effective_at, later.event_id, later.amount
FROM {latest_orders()} later
LEFT JOIN {current_orders(where=f"ingested_at < {_FIRST_RUN}")} earlier USING (business_key)
WHERE earlier.event_id IS NOT NULL OR later.operation <> 'delete'"""

ORDER_PAYLOAD_FIELDS = f"""
SELECT event_id, event_timestamp, business_key, region, amount,
    CASE WHEN amount IS NOT NULL THEN 'ok' WHEN amount_text IS NULL THEN 'missing' ELSE 'bad' END AS amount_state
FROM {with_order_fields("raw_events")} WHERE {_IS_ORDER}"""

ORDERS_AS_OF = f"""
SELECT business_key, event_timestamp AS effective_at, event_id, region, amount,
    EXISTS (
        SELECT 1 FROM raw_events r
        WHERE r.{_IS_ORDER} AND r.business_key = o.business_key AND r.event_timestamp = o.event_timestamp
            AND r.event_id = o.event_id AND r.ingested_at <= {_FIRST_RUN}) AS known_then
FROM {current_orders(where=f"event_timestamp <= {_FIRST_RUN}")} o"""

ORDERS_VERSION_HISTORY = f"""
SELECT business_key, event_timestamp AS valid_from, lead(event_timestamp) OVER history AS valid_to,
    valid_to IS NULL AS is_current, coalesce(lead(operation) OVER history = 'delete', false) AS ended_by_delete,
    event_id, region, amount
FROM {with_order_fields(latest("raw_events", "business_key, event_timestamp", _IS_ORDER))}
WINDOW history AS (PARTITION BY business_key ORDER BY event_timestamp)
QUALIFY operation <> 'delete'"""

ORDERS_DAILY_BALANCE = f"""
WITH changes AS MATERIALIZED (
    SELECT business_key, operation, region, amount, {_EVENT_DATE} AS event_date,
        row_number() OVER (ORDER BY {NEWEST_FIRST}) AS place
    FROM {with_order_fields("raw_events")} WHERE {_IS_ORDER}),
days AS (
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS balance_date
    FROM changes),
states AS (
    SELECT * FROM days JOIN changes ON event_date <= balance_date
    QUALIFY row_number() OVER (PARTITION BY balance_date, business_key ORDER BY place) = 1)
SELECT balance_date, region, count(*) AS live_orders, sum(amount) AS total_amount
FROM states WHERE operation <> 'delete' GROUP BY ALL"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""
WITH versions AS MATERIALIZED {with_order_fields(latest("raw_events", "source_table, business_key, event_timestamp"))},
placed AS (
    SELECT *, {field_text("payload", "customer")} AS customer_key FROM versions WHERE {_IS_ORDER}
        AND operation <> 'delete'),
customers AS (SELECT *, {field_text("payload", "tier")} AS tier FROM versions WHERE source_table = 'customers')
SELECT o.business_key, o.event_timestamp, o.event_id, customer_key,
    CASE WHEN c.operation <> 'delete' THEN c.event_timestamp END AS customer_effective_at,
    CASE WHEN c.operation <> 'delete' THEN c.tier END AS tier
FROM placed o ASOF LEFT JOIN customers c ON o.customer_key = c.business_key
    AND o.event_timestamp >= c.event_timestamp"""

GOLD_ORDERS_DAILY = f"SELECT *, {RUN_TIME} AS gold_loaded_at FROM {daily_mart()}"

GOLD_AMOUNT_REJECTS = f"""
SELECT business_key, event_timestamp AS effective_at, event_id, amount_text
FROM {current_orders()} WHERE amount_text IS NOT NULL AND amount IS NULL"""

GOLD_REGION_TREND = f"""
SELECT order_date, region, order_count, order_count / sum(order_count) OVER (PARTITION BY order_date) AS day_share,
    CAST(sum(order_count) OVER week AS BIGINT) AS orders_7d, sum(total_amount) OVER week AS amount_7d
FROM {daily_mart()}
WINDOW week AS (PARTITION BY region ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

GOLD_INCREMENTAL_REFRESH = f"""
SELECT coalesce(a.order_date, b.order_date) AS order_date, coalesce(a.region, b.region) AS region,
    coalesce(a.order_count, 0) AS old_count, coalesce(b.order_count, 0) AS new_count,
    a.total_amount AS old_total, b.total_amount AS new_total
FROM {daily_mart(where=f"ingested_at < {utc('2026-03-28 00:00:00')}")} a
FULL JOIN {daily_mart()} b ON a.order_date = b.order_date AND a.region IS NOT DISTINCT FROM b.region
WHERE old_count <> new_count OR old_total IS DISTINCT FROM new_total"""

ASSERT_UNIQUE_KEYS = """
SELECT 'bronze' AS layer, event_id AS key_value, count(*) AS row_count FROM raw_events GROUP BY event_id
HAVING count(*) > 1"""

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count
    FROM {layer}"""
    for layer, columns in {
        "bronze": (
            "event_id",
            "event_timestamp",
            "source_table",
            "business_key",
            "operation",
        ),
        "silver": ("business_key", "effective_at"),
        "gold": ("order_date", "region", "order_count", "total_amount"),
    }.items()
    for column in columns
)

ASSERT_NOT_NULL = f"""
WITH bronze AS (SELECT * FROM raw_events), silver AS ({SILVER_ORDERS_CURRENT}), gold AS {daily_mart()}
SELECT *, null_count = 0 AS passed FROM ({_NULL_COUNTS})"""

ORDER_LINES_MART = f"""
WITH lines AS (
    SELECT business_key, unnest(json_extract(payload, '$.lines[*]')) AS line FROM {current_orders()}),
demand AS (
    SELECT {field_text("line", "sku")} AS sku, count(*) AS line_count, count(DISTINCT business_key) AS order_count,
        sum({numeric(field_text("line", "qty"))}) AS total_qty
    FROM lines GROUP BY 1),
stock AS (
    SELECT business_key, {strict_json("payload_json")} AS item
    FROM ({SILVER_ALL_TABLES_CURRENT}) WHERE source_table = 'inventory')
SELECT demand.*, business_key IS NOT NULL AS in_inventory, {numeric(field_text("item", "on_hand"))} AS on_hand
FROM demand LEFT JOIN stock ON sku = business_key"""
