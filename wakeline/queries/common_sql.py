"""SQL fragments and CTEs shared by the ``*_sql`` modules. They require DuckDB's time zone to be UTC."""

RUN_TIME = "TIMESTAMPTZ '2026-04-06 00:00:00+00'"

HEADER_COLUMNS = (
    "event_id, event_timestamp, ingested_at, source_table, business_key, operation"
)
RAW_COLUMNS = f"{HEADER_COLUMNS}, payload_json, payload_before_json, schema_version, partition_date"

NEWEST_FIRST = """event_timestamp DESC, event_id DESC, ingested_at DESC, source_table DESC, business_key DESC,
    operation DESC, payload_json DESC, payload_before_json DESC NULLS LAST, schema_version DESC, partition_date DESC"""

ARRIVAL_ORDER = """ingested_at, event_timestamp, source_table, business_key, operation, payload_json,
    payload_before_json NULLS FIRST, schema_version, partition_date"""

_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d)(?:[Tt_ ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?"
    r"(?:[Zz]|([+-])([01]\d|2[0-3]):?([0-5]\d))?)?"
)


def utc(text: str) -> str:
    """Build a UTC timestamp literal."""
    return f"TIMESTAMPTZ '{text}+00'"


def day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def floor_time(timestamp: str, window_seconds: int) -> str:
    """Round a timestamp down to the start of its epoch-aligned window."""
    window_us = window_seconds * 1_000_000
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {window_us} + {window_us}) % {window_us})"


def lag(arrival_time: str = "ingested_at") -> str:
    """Compute the lag from event time to arrival in whole minutes, truncated toward zero."""
    return f"((epoch_us({arrival_time}) - epoch_us(event_timestamp)) // 60000000)"


def strict_json(text: str) -> str:
    """Return the text if it is valid JSON, else null. DuckDB's ``json_valid`` alone accepts trailing commas and NaN."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')
        THEN {text} END"""


def field_text(document: str, key: str) -> str:
    """Extract a top-level JSON scalar as text, stripping trailing fractional zeros from numbers."""
    json_type = f"json_type({document}, '$.{key}')"
    text = f"json_extract_string({document}, '$.{key}')"
    return rf"""CASE WHEN {json_type} = 'DOUBLE' THEN regexp_replace({text}, '\.0$', '')
        WHEN {json_type} NOT IN ('OBJECT', 'ARRAY') THEN {text} END"""


def numeric(text: str) -> str:
    """Cast numeric text to a decimal amount, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(trim({text}) AS DECIMAL(38, 9)) END"""


def with_order_fields(relation: str) -> str:
    """Add the parsed payload and its order fields as columns."""
    return f"""(
    SELECT *, {numeric("amount_text")} AS amount
    FROM (
        SELECT *, {field_text("payload", "region")} AS region, {field_text("payload", "status")} AS status,
            {field_text("payload", "amount")} AS amount_text
        FROM (SELECT *, {strict_json("payload_json")} AS payload FROM {relation})))"""


def latest(relation: str, keys: str, where: str = "true") -> str:
    """Select the latest record for each key."""
    return f"""(
    SELECT * FROM {relation} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {NEWEST_FIRST}) = 1)"""


def latest_orders(relation: str = "raw_events", where: str = "true") -> str:
    """Select each order's latest change, including deletes, with its parsed order fields."""
    return with_order_fields(
        latest(relation, "business_key", f"source_table = 'orders' AND {where}")
    )


def current_orders(relation: str = "raw_events", where: str = "true") -> str:
    """Select the orders whose latest change is not a delete."""
    return (
        f"(SELECT * FROM {latest_orders(relation, where)} WHERE operation <> 'delete')"
    )


def daily_mart(relation: str = "raw_events", where: str = "true") -> str:
    """Aggregate current orders by day and region. The mean uses integers scaled by 1e9 so that rounding is exact."""
    return f"""(
    SELECT order_date, region, order_count, total_amount,
        CAST(mean // 1000000000 AS DECIMAL(38, 9))
            + CAST(mean % 1000000000 AS DECIMAL(9, 0)) * CAST(0.000000001 AS DECIMAL(9, 9)) AS avg_amount
    FROM (
        SELECT {day("event_timestamp")} AS order_date, region, count(*) AS order_count, sum(amount) AS total_amount,
            nullif(count(amount), 0) AS priced,
            CAST(replace(CAST(sum(amount) AS VARCHAR), '.', '') AS HUGEINT) AS billionths,
            sign(billionths) * ((2 * abs(billionths) + priced) // (2 * priced)) AS mean
        FROM {current_orders(relation, where)} GROUP BY ALL))"""


def _parse_epoch_micros(text: str) -> str:
    def extract_group(group: int) -> str:
        return f"regexp_extract({text}, '^{_TIMESTAMP_PATTERN}$', {group})"

    def extract_int(group: int) -> str:
        return f"coalesce(TRY_CAST({extract_group(group)} AS BIGINT), 0)"

    epoch = f"TRY_CAST({text} AS DECIMAL(28, 10))"
    offset_minutes = f"CASE {extract_group(6)} WHEN '-' THEN -1 ELSE 1 END * ({extract_int(7)} * 60 + {extract_int(8)})"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} NOT LIKE '0000%' THEN epoch_us(TRY_CAST({extract_group(1)} AS DATE))
            + (({extract_int(2)} * 60 + {extract_int(3)} - {offset_minutes}) * 60 + {extract_int(4)}) * 1000000
            + CAST(rpad({extract_group(5)}, 6, '0') AS BIGINT)
        WHEN regexp_full_match({text}, '[+-]?\d+(\.\d+)?')
            THEN TRY_CAST(round({epoch} * CASE WHEN abs({epoch}) <= 20000000000 THEN 1000000 ELSE 1000 END) AS BIGINT)
        END"""


def _micros_to_timestamp(micros: str) -> str:
    return f"CASE WHEN {micros} BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamptz({micros}) END"


# Maps each field to its validation predicate and the missing-value states (absent, null) that are also allowed.
_FIELD_RULES = {
    "event_id": ("event_id_type = 'VARCHAR'", ()),
    "event_timestamp": ("event_timestamp IS NOT NULL", ()),
    "ingested_at": ("sent_ingested_at IS NOT NULL", ("absent", "null")),
    "source_table": ("source_table_type = 'VARCHAR'", ()),
    "business_key": ("business_key_type = 'VARCHAR' AND business_key <> ''", ()),
    "operation": ("operation IN ('insert', 'update', 'delete')", ()),
    "payload": ("payload_type = 'OBJECT'", ("absent",)),
    "payload_before": ("payload_before_type = 'OBJECT'", ("absent", "null")),
    "schema_version": ("sent_schema_version IS NOT NULL", ("absent",)),
}
FIELD_NAMES = tuple(_FIELD_RULES)


def _problem(name: str) -> str:
    is_valid, allowed_states = _FIELD_RULES[name]
    when_absent, when_null = (
        "NULL" if state in allowed_states else f"'{state}'"
        for state in ("absent", "null")
    )
    return f"""CASE WHEN {is_valid} THEN NULL WHEN {name}_type IS NULL THEN {when_absent}
        WHEN {name}_type = 'NULL' THEN {when_null} ELSE 'bad' END AS {name}_problem"""


def decoded(relation: str, text: str) -> str:
    """Decode each envelope into raw event columns and a rejection ``reason``, preserving payload key order."""
    field_columns = ", ".join(
        f"json_type(doc, '$.{name}') AS {name}_type, {field_text('doc', name)} AS {name}_text"
        for name in FIELD_NAMES
    )
    first_failure = " ".join(
        f"WHEN {name}_problem IS NOT NULL THEN '{name}'" for name in FIELD_NAMES
    )
    return rf"""(
    WITH texts AS MATERIALIZED (SELECT *, {text} AS text FROM {relation}),
    documents AS MATERIALIZED (SELECT *, {strict_json("text")} AS doc FROM texts),
    sent AS MATERIALIZED (
        SELECT *, CASE WHEN text IS NULL THEN 'utf8' WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json' END
            AS syntax_error, {field_columns}
        FROM documents),
    times AS MATERIALIZED (
        SELECT *, {_parse_epoch_micros("event_timestamp_text")} AS event_micros, {_parse_epoch_micros("ingested_at_text")} AS arrival_micros
        FROM sent),
    typed AS MATERIALIZED (
        SELECT *, event_id_text AS event_id, source_table_text AS source_table, operation_text AS operation,
            {_micros_to_timestamp("event_micros")} AS event_timestamp, {_micros_to_timestamp("arrival_micros")} AS sent_ingested_at,
            regexp_replace(business_key_text, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS business_key,
            CASE WHEN schema_version_type = 'BOOLEAN' THEN CAST(schema_version_text = 'true' AS BIGINT)
                ELSE TRY_CAST(regexp_extract(
                    schema_version_text, '^{_WHITESPACE_PATTERN}*([+-]?\d+)(\.0+)?{_WHITESPACE_PATTERN}*$', 1) AS BIGINT)
            END AS sent_schema_version
        FROM times),
    tested AS (SELECT *, {", ".join(map(_problem, FIELD_NAMES))} FROM typed)
    SELECT *, CASE WHEN syntax_error IS NOT NULL THEN syntax_error {first_failure} END AS reason,
        coalesce(sent_ingested_at, {RUN_TIME}) AS ingested_at, coalesce(sent_schema_version, 1) AS schema_version,
        coalesce(CAST(json_extract(doc, '$.payload') AS VARCHAR), '{{}}') AS payload_json,
        nullif(CAST(json_extract(doc, '$.payload_before') AS VARCHAR), 'null') AS payload_before_json,
        CASE WHEN event_timestamp IS NOT NULL AND event_timestamp_text LIKE '____-%'
            THEN TRY_CAST(event_timestamp_text[1:10] AS DATE) ELSE {day("event_timestamp")} END AS partition_date
    FROM tested)"""


DECODED_BUS = decoded("bus_messages", "try(decode(body))")
DECODED_LINES = decoded("backfill_lines", "line_text")
VALID_BUS = f"(SELECT *, {floor_time('publish_time', 600)} AS publish_window FROM {DECODED_BUS} WHERE reason IS NULL)"
VALID_LINES = f"(SELECT * FROM {DECODED_LINES} WHERE reason IS NULL)"
