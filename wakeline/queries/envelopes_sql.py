"""DuckDB SQL for the results of ``wakeline.queries.envelopes``."""

from wakeline.queries.common_sql import (
    DECODED_BUS,
    FIELD_NAMES,
    VALID_BUS,
    day,
    decoded,
)

ENVELOPE_DECODE = f"""
SELECT message_id, event_id, event_timestamp, sent_ingested_at AS ingested_at, source_table, business_key, operation,
    payload_json AS payload, payload_before_json AS payload_before, schema_version
FROM {VALID_BUS}"""

_FIELD_PROBLEMS = ", ".join(
    f"{{'test_name': '{name}', 'problem': {name}_problem}}" for name in FIELD_NAMES
)

ENVELOPE_FIELD_VIOLATIONS = f"""
WITH messages AS (
    SELECT CASE WHEN syntax_error IS NOT NULL THEN [{{'test_name': syntax_error, 'problem': 'bad'}}]
        ELSE [found FOR found IN [{_FIELD_PROBLEMS}] IF found.problem IS NOT NULL] END AS violations
    FROM {DECODED_BUS})
SELECT found.test_name, found.problem, count(*) AS row_count, count(*) FILTER (total = 1) AS sole_count
FROM (SELECT unnest(violations) AS found, len(violations) AS total FROM messages) GROUP BY ALL"""

EVENT_TIME_NORMALIZE = f"""
SELECT message_id,
    CASE WHEN event_timestamp IS NULL THEN 'invalid'
        WHEN event_timestamp_text NOT LIKE '____-%' THEN
            CASE WHEN abs(TRY_CAST(event_timestamp_text AS DECIMAL(28, 10))) <= 20000000000
                THEN 'epoch_seconds' ELSE 'epoch_millis' END
        WHEN length(event_timestamp_text) = 10 THEN 'date'
        WHEN regexp_matches(event_timestamp_text[11:], '[Zz+-]') THEN 'zoned'
        ELSE 'plain' END AS form,
    event_timestamp, partition_date, {day("event_timestamp")} AS event_date
FROM {DECODED_BUS} WHERE syntax_error IS NULL"""

BUSINESS_KEY_NORMALIZE = f"""
SELECT business_key, count(*) AS row_count, count(*) FILTER (business_key_text <> business_key) AS padded_count,
    count(DISTINCT business_key_text) AS spelling_count
FROM {VALID_BUS} GROUP BY business_key HAVING padded_count > 0"""

SUPERSEDED_EVENTS = f"""
SELECT message_id, publish_window AS window_start, business_key, source_table, event_id, operation,
    first(event_id) OVER best AS winner_event_id,
    CASE WHEN event_timestamp = first(event_timestamp) OVER best THEN 'tie' ELSE 'older' END AS cause
FROM (SELECT DISTINCT ON (message_id) * FROM {VALID_BUS})
WINDOW best AS (PARTITION BY publish_window, business_key ORDER BY event_timestamp DESC, event_id DESC)
QUALIFY cause = 'older' OR event_id <> winner_event_id"""

DEAD_LETTER_TRIAGE = f"""
SELECT {day("failed_at")} AS failed_date,
    regexp_replace(string_split(error_text, chr(10))[1], '[0-9]+', '#', 'g') AS signature,
    count(*) AS letter_count, count(DISTINCT raw_text) AS distinct_texts, min(failed_at) AS first_failed_at,
    max(failed_at) AS last_failed_at, first(letter_id ORDER BY failed_at, letter_id) AS first_letter_id
FROM (SELECT DISTINCT * FROM dead_letters) GROUP BY ALL"""

DEAD_LETTER_REPLAY = f"""
WITH letters AS {decoded("(SELECT DISTINCT * FROM dead_letters)", "raw_text")}
SELECT letter_id,
    CASE WHEN event_id IN (SELECT event_id FROM raw_events) THEN 'present'
        WHEN letter_id > min(letter_id) OVER (PARTITION BY event_id) THEN 'repeat' ELSE 'replayed' END AS outcome,
    reason, event_id, business_key, event_timestamp
FROM letters WHERE reason IS NULL
UNION ALL
SELECT letter_id, 'invalid', reason, NULL, NULL, NULL FROM letters WHERE reason IS NOT NULL"""
