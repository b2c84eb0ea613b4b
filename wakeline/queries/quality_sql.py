"""DuckDB SQL for the results of ``wakeline.queries.quality``."""

from wakeline.queries.common_sql import day, floor_time, lag, strict_json

_EVENTS = f"(SELECT *, {day('event_timestamp')} AS event_date, {lag()} AS lag FROM raw_events)"

_REQUESTS = rf"""(
    SELECT request_id, requested_at,
        CASE WHEN json_type(doc, '$.target_date') IS NULL THEN {day("requested_at")} - 1
            WHEN regexp_full_match(named, '\d{{4}}-\d\d-\d\d') AND named NOT LIKE '0000%' THEN TRY_CAST(named AS DATE)
        END AS target_date
    FROM (
        SELECT *, {strict_json("body")} AS doc, json_extract_string(doc, '$.target_date') AS named
        FROM validation_requests))"""

POST_LOAD_VALIDATION = f"""
WITH events AS MATERIALIZED (SELECT event_id, event_date, ingested_at, lag FROM {_EVENTS}),
requests AS {_REQUESTS},
seen AS (
    SELECT request_id, event_date, event_id, event_date = target_date AS is_target, count(*) AS copies
    FROM requests JOIN events ON ingested_at <= requested_at AND event_date BETWEEN target_date - 7 AND target_date
    GROUP BY ALL),
volumes AS (
    SELECT request_id, CAST(coalesce(sum(copies) FILTER (is_target), 0) AS BIGINT) AS n,
        sum(copies) FILTER (NOT is_target) AS earlier, count(DISTINCT event_date) FILTER (NOT is_target) AS days,
        count(*) FILTER (is_target AND copies > 1) AS duplicate_count
    FROM requests LEFT JOIN seen USING (request_id) WHERE target_date IS NOT NULL GROUP BY request_id),
lags AS (
    SELECT request_id, list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_minutes
    FROM requests JOIN events ON epoch_us(ingested_at) BETWEEN epoch_us(requested_at) - 3600000000
        AND epoch_us(requested_at)
    WHERE target_date IS NOT NULL GROUP BY request_id)
SELECT request_id, CASE WHEN target_date IS NULL THEN 'rejected' ELSE 'ok' END AS status, target_date, n,
    earlier / nullif(days, 0) AS avg_n, duplicate_count, p95_minutes,
    CASE WHEN status = 'ok' THEN coalesce(abs(n * days - earlier) * 10 > 3 * earlier, false) END AS row_count_alert,
    duplicate_count > 0 AS duplicate_alert,
    CASE WHEN status = 'ok' THEN coalesce(p95_minutes > 30, false) END AS stale_alert
FROM requests LEFT JOIN volumes USING (request_id) LEFT JOIN lags USING (request_id)"""

VALIDATION_BY_TABLE = f"""
SELECT request_id, target_date, source_table, n, earlier / nullif(days, 0) AS avg_n,
    abs(n * days - earlier) / nullif(earlier, 0) AS deviation, abs(n * days - earlier) * 10 > 4 * earlier AS alert
FROM (
    SELECT request_id, target_date, source_table, count(*) FILTER (event_date = target_date) AS n,
        count(*) FILTER (event_date < target_date) AS earlier,
        count(DISTINCT event_date) FILTER (event_date < target_date) AS days
    FROM {_REQUESTS}
    JOIN {_EVENTS} ON ingested_at <= requested_at AND event_date BETWEEN target_date - 7 AND target_date
    GROUP BY ALL)"""


def _count_check(group_expr: str, max_deviation_pct: int) -> str:
    return f"""(
    WITH counts AS (SELECT {group_expr} AS name, event_date, count(*) AS n FROM {_EVENTS} GROUP BY ALL),
    grid AS (
        SELECT name, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS event_date
        FROM (SELECT DISTINCT name, min(event_date) OVER () AS first_day, max(event_date) OVER () AS last_day
            FROM counts)),
    measured AS (
        SELECT g.name, g.event_date, coalesce(max(c.n) FILTER (c.event_date = g.event_date), 0) AS n,
            count(*) FILTER (c.event_date < g.event_date) AS baseline_days,
            sum(c.n) FILTER (c.event_date < g.event_date) AS earlier
        FROM grid g LEFT JOIN counts c ON c.name = g.name AND c.event_date BETWEEN g.event_date - 7 AND g.event_date
        GROUP BY g.name, g.event_date)
    SELECT name AS source_table, event_date, n, baseline_days, earlier / nullif(baseline_days, 0) AS avg_n,
        abs(n * baseline_days - earlier) / earlier AS deviation,
        coalesce(abs(n * baseline_days - earlier) * 100 > {max_deviation_pct} * earlier, false) AS alert
    FROM measured)"""


ROW_COUNT_CHECK = f"SELECT * EXCLUDE (source_table) FROM {_count_check('true', 30)}"

ROW_COUNT_BY_TABLE = f"SELECT * FROM {_count_check('source_table', 40)}"

DUPLICATE_EVENT_IDS = f"""
SELECT event_date, count(*) AS row_count, count(DISTINCT event_id) FILTER (copies > 1) AS duplicate_count,
    count(*) - count(DISTINCT event_id) AS surplus_rows, max(copies) > 1 AS alert
FROM (SELECT *, count(*) OVER (PARTITION BY event_date, event_id) AS copies FROM {_EVENTS}) GROUP BY event_date"""

CAPTURE_GAPS = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes
FROM (
    SELECT source_table, lag(event_timestamp) OVER (PARTITION BY source_table ORDER BY event_timestamp) AS gap_start,
        event_timestamp AS gap_end
    FROM raw_events)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1800000000"""

FRESHNESS_P95 = f"""
SELECT *, p95_minutes > 30 AS stale
FROM (
    SELECT {floor_time("ingested_at", 3600)} AS hour_start, count(*) AS row_count,
        list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_minutes
    FROM {_EVENTS} GROUP BY hour_start)"""

INGEST_LAG_PROFILE = f"""
SELECT {day("ingested_at")} AS ingest_date, source_table, count(*) AS row_count, min(lag) AS min_lag,
    max(lag) AS max_lag,
    avg(lag) AS avg_lag, count(*) FILTER (lag > 30) AS over_limit,
    count(*) FILTER (ingested_at < event_timestamp) AS early_rows
FROM {_EVENTS} GROUP BY ALL"""

LAG_QUANTILES_APPROX = f"""
SELECT source_table, CAST(pct AS INTEGER) AS pct, row_count,
    lags[greatest((pct * row_count + 99) // 100, 1)] AS lag_minutes
FROM (
    SELECT source_table, count(*) AS row_count, list(lag ORDER BY lag) AS lags, unnest(range(101)) AS pct
    FROM {_EVENTS} GROUP BY ROLLUP (source_table) HAVING count(*) > 0)"""
