"""DuckDB reference SQL defining the expected results of this package's queries."""

from clickmill.functions.sql_parts import (
    PARSED_ARCHIVE,
    DECIMAL_NUMBER,
    PATH_PARTITION_COLUMNS,
    PARSED_LANDING,
    ONLY_STRING_PROPERTIES,
    PRICE,
    FORMATTED_PROPERTIES,
    SCALARS,
    hourly_partition_columns,
    json_type_name,
    epoch_millis,
    parse_messages_sql,
    format_price_sql,
    json_string_field,
    utc_date,
    utc_format,
)
from clickmill.schema import DOCUMENTED_PROPERTIES, EVENT_FIELDS, SCALAR_FIELDS

CONFORMED_EVENTS = f"""
SELECT event_id, 'USER' || user_id AS user_id, {epoch_millis("ts")} AS event_timestamp, kind AS event_type,
    CASE WHEN is_commerce AND json_type(props, '$.k') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN 'PROD' || (props ->> '$.k') END AS product_id,
    events.user_id || '-' || {utc_date(epoch_millis("ts"))} AS session_id,
    CASE WHEN is_commerce THEN {format_price_sql("value")} END AS price
FROM (
    SELECT *, CASE event_type WHEN 'view' THEN 'page_view' WHEN 'click' THEN 'add_to_cart'
        ELSE event_type END AS kind, kind IN ('purchase', 'add_to_cart') AS is_commerce
    FROM events) AS events"""

COMMERCE_FIELDS = f"""
SELECT action_id, event_type, product_id, CAST(price IS NOT NULL AS INT) AS n_properties, price
FROM (
    SELECT action_id, action_name AS event_type,
        action_name IN ('purchase', 'add_to_cart') AS is_commerce,
        CASE WHEN is_commerce THEN 'PROD' || product_no END AS product_id,
        CASE WHEN is_commerce THEN {format_price_sql("amount")} END AS price
    FROM app_actions)"""

EVENTS_WITH_DEFAULTS = f"""
SELECT {SCALARS}, {FORMATTED_PROPERTIES} AS properties FROM raw_events"""

PROPERTY_COLUMNS = f"""
SELECT session_id, event_timestamp, event_type,
    {", ".join(f"event_properties['{key}'] AS {key}" for key in DOCUMENTED_PROPERTIES)},
    CAST(coalesce(len(list_filter(map_keys(event_properties),
        lambda name: name NOT IN {DOCUMENTED_PROPERTIES})), 0) AS INT) AS n_other
FROM raw_events"""

ALL_INPUTS = f"""
SELECT 'catalog' AS origin, {SCALARS}, {epoch_millis("archived_at")} AS received_ms,
    CAST(NULL AS VARCHAR) AS app_version
FROM raw_events
UNION ALL
SELECT 'landing', {SCALARS}, {epoch_millis("arrived_at")}, {json_string_field("app_version")}
FROM {PARSED_LANDING} WHERE conforms
UNION ALL
SELECT 'topic', {SCALARS}, {epoch_millis("appended_at")}, {json_string_field("app_version")}
FROM {parse_messages_sql("json_messages")} WHERE conforms"""

DISTINCT_EVENTS = f"""
SELECT {SCALARS}, CAST(len(pairs) AS INT) AS n_properties, price, count(*) AS n_copies,
    min(archived_at) AS first_archived
FROM (
    SELECT *, coalesce(list_sort(map_entries(event_properties)), []) AS pairs, {PRICE} AS price
    FROM raw_events)
GROUP BY {SCALARS}, pairs, price"""

DECODED_JSON_MESSAGES = f"""
SELECT partition_id, message_offset, n_deliveries,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'not_utf8' WHEN doc IS NULL THEN 'not_json'
        WHEN NOT conforms THEN 'not_event' ELSE 'event' END AS status,
    {", ".join(
        f"CASE WHEN conforms THEN {name} END AS {name}"
        for name in (*SCALAR_FIELDS, "n_properties", "price")
    )}
FROM {parse_messages_sql("(SELECT *, count(*) AS n_deliveries FROM json_messages GROUP BY ALL)")}"""

FIRST_MESSAGES = """
SELECT CAST(row_number() OVER (ORDER BY appended_at, partition_id, message_offset) AS INT)
    AS message_no, partition_id, message_offset, hex(payload) AS payload_hex
FROM (SELECT DISTINCT * FROM json_messages)
QUALIFY message_no <= 10"""

LAST_LINES = """
SELECT stage, file_path, line_no,
    CAST(row_number() OVER (PARTITION BY stage, file_path ORDER BY line_no DESC) AS INT)
        AS from_end, line
FROM (
    SELECT 'landing' AS stage, file_path, line_no, line FROM landing_lines
    UNION ALL SELECT 'archive', file_path, line_no, line FROM archive_lines)
QUALIFY from_end <= 10"""

COUNT_BATCHES = """
SELECT file_path, line_no, n // 5 AS batch_no, CAST(n % 5 AS INT) AS batch_pos
FROM (
    SELECT *, row_number() OVER (ORDER BY arrived_at, file_path, line_no) - 1 AS n
    FROM landing_lines)"""

_PRODUCER_BATCHES = f"""(
    SELECT *, n // 5 AS batch_no,
        first(event_timestamp) OVER (PARTITION BY producer, n // 5 ORDER BY n) AS first_ms
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY producer ORDER BY arrived_at, file_path, line_no) - 1
                AS n
        FROM {PARSED_LANDING} WHERE timed))"""

FIRST_EVENT_ROUTES = f"""
SELECT file_path, line_no, producer, batch_no, event_timestamp, {hourly_partition_columns("first_ms")}
FROM {_PRODUCER_BATCHES}"""

BATCH_MANIFEST = f"""
SELECT *, count(*) OVER (PARTITION BY producer, archive_path) > 1 AS name_clash
FROM (
    SELECT producer, batch_no, CAST(count(*) AS INT) AS n_events,
        {utc_format("min(first_ms)", "event_date=%Y-%m-%d/hour=%H/events_%Y%m%d_%H%M%S_")}
            || {epoch_millis("max(arrived_at)")} // 1000 || '.json' AS archive_path,
        CAST(count(*) FILTER (event_timestamp // 3600000 != first_ms // 3600000) AS INT)
            AS n_misfiled
    FROM {_PRODUCER_BATCHES} GROUP BY producer, batch_no)"""

MISSING_KEYS = f"""
SELECT * FROM (
    SELECT file_path, line_no, unnest(list_filter(
        ['user_id', 'event_timestamp', 'event_type', 'session_id'],
        lambda name: NOT list_contains(json_keys(doc), name))) AS missing_key
    FROM {PARSED_LANDING} WHERE doc IS NOT NULL)"""

_MEMBERS = f"""(
    SELECT *, {json_type_name("value")} AS kind FROM (
        SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_extract(doc, '$.*')) AS value
        FROM {PARSED_LANDING} WHERE is_object))"""

TYPE_VIOLATIONS = f"""
SELECT file_path, line_no, field_name, kind AS found_type
FROM {_MEMBERS}
WHERE CASE WHEN field_name IN ('user_id', 'event_type', 'session_id') THEN kind != 'string'
    WHEN field_name = 'event_timestamp' THEN kind != 'integer'
    WHEN field_name = 'product_id' THEN kind NOT IN ('string', 'json_null')
    WHEN field_name = 'event_properties'
        THEN kind != 'object' OR NOT {ONLY_STRING_PROPERTIES} END"""

UNKNOWN_EVENT_TYPES = """
SELECT event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
    min(archived_at) AS first_archived, max(archived_at) AS last_archived
FROM raw_events
WHERE event_type IS NULL OR event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
GROUP BY event_type"""

BAD_PURCHASES = f"""
SELECT user_id, session_id, event_timestamp, {PRICE} AS price, product_id IS NULL AS no_product,
    CASE WHEN price IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(price, '{DECIMAL_NUMBER}') THEN 'not_numeric'
        WHEN TRY_CAST(price AS DOUBLE) NOT BETWEEN 10 AND 1000 THEN 'out_of_range'
    END AS price_problem
FROM raw_events
WHERE event_type = 'purchase' AND (no_product OR price_problem IS NOT NULL)"""

FILE_READABILITY = f"""
SELECT file_path, count(*) AS n_lines, min(first_bad) AS first_bad_line,
    count(*) FILTER (first_bad IS NULL OR line_no < first_bad) AS lines_read,
    min(first_bad) IS NULL AS readable
FROM (
    SELECT *, min(line_no) FILTER (doc IS NULL) OVER (PARTITION BY file_path) AS first_bad
    FROM {PARSED_LANDING})
GROUP BY file_path"""

LANDING_TOTALS = f"""
SELECT count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
    count(*) FILTER (timed) AS n_events
FROM {PARSED_LANDING}"""

ARCHIVE_TOTALS = """
SELECT count(DISTINCT file_path) AS n_batches, count(*) AS n_lines FROM archive_lines"""

LINES_PER_HOUR = f"SELECT {PATH_PARTITION_COLUMNS}, count(*) AS n_lines FROM archive_lines GROUP BY ALL"

BATCH_SIZES = """
SELECT file_path, count(*) AS n_lines,
    CASE WHEN n_lines < 5 THEN 'short' WHEN n_lines > 5 THEN 'oversized' ELSE 'full' END
        AS size_class,
    n_lines <= 5 AS passed
FROM archive_lines GROUP BY file_path"""

PARTITION_AUDIT = f"""
SELECT event_date, hour, count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
    count(*) FILTER (NOT timed) AS n_untimed,
    count(*) FILTER (own != event_date || ' ' || hour) AS n_misfiled
FROM (
    SELECT *, {PATH_PARTITION_COLUMNS},
        {utc_format("CASE WHEN timed THEN event_timestamp END", "%Y-%m-%d %H")} AS own
    FROM {PARSED_ARCHIVE})
GROUP BY event_date, hour"""

ARCHIVE_VERIFICATION = f"""
WITH landed AS (
    SELECT producer, count(DISTINCT file_path) AS files, count(*) AS lines
    FROM landing_lines GROUP BY producer
), archived AS (
    SELECT producer, count(*) AS files, CAST(sum(n) AS BIGINT) AS lines,
        count(DISTINCT event_date) AS dates, count(DISTINCT (event_date, hour)) AS hours,
        count(*) FILTER (n < 5) AS short, count(*) FILTER (n > 5) AS oversized
    FROM (
        SELECT split_part(file_path, '/', 1) AS producer, {PATH_PARTITION_COLUMNS}, count(*) AS n
        FROM archive_lines GROUP BY file_path)
    GROUP BY producer)
SELECT producer, coalesce(landed.files, 0) AS landing_files,
    coalesce(landed.lines, 0) AS landed_lines, coalesce(archived.files, 0) AS archive_files,
    coalesce(archived.lines, 0) AS archived_lines, coalesce(dates, 0) AS n_dates,
    coalesce(hours, 0) AS n_hours, coalesce(short, 0) AS short_files,
    coalesce(oversized, 0) AS oversized_files,
    archived_lines = landed_lines AND oversized_files = 0 AS passed
FROM landed FULL JOIN archived USING (producer)"""

_BOTH_STAGES = f"""(
    SELECT producer, {SCALARS}, true AS landed FROM {PARSED_LANDING} WHERE timed
    UNION ALL SELECT producer, {SCALARS}, false FROM {PARSED_ARCHIVE} WHERE timed)"""

_STAGE_COUNTS = (
    "count(*) FILTER (landed) AS n_landed, count(*) FILTER (NOT landed) AS n_archived"
)

RECONCILED_COUNTS = f"""
SELECT *, n_archived - n_landed AS difference,
    CASE WHEN difference < 0 THEN 'missing' WHEN difference > 0 THEN 'surplus' ELSE 'balanced' END
        AS status
FROM (
    SELECT producer, {hourly_partition_columns("event_timestamp")}, {_STAGE_COUNTS}
    FROM {_BOTH_STAGES} GROUP BY ALL)"""

LOST_EVENTS = f"""
SELECT *, CASE WHEN n_archived < n_landed THEN 'lost' ELSE 'surplus' END AS problem
FROM (SELECT producer, {SCALARS}, {_STAGE_COUNTS} FROM {_BOTH_STAGES} GROUP BY ALL)
WHERE n_landed != n_archived"""

LINES_TO_REPLAY = f"""
SELECT file_path, line_no, producer, arrived_at, line
FROM (
    SELECT producer, {SCALARS}, file_path, line_no, arrived_at, line FROM {PARSED_LANDING} WHERE timed
    UNION ALL BY NAME SELECT producer, {SCALARS} FROM {PARSED_ARCHIVE} WHERE timed)
WINDOW copies AS (PARTITION BY producer, {SCALARS})
QUALIFY line IS NOT NULL
    AND row_number() OVER (copies ORDER BY arrived_at NULLS LAST, file_path, line_no)
        > count(*) FILTER (line IS NULL) OVER copies"""

OFFSET_AUDIT = """
SELECT topic, partition_id, CAST(sum(n) AS BIGINT) AS n_deliveries, count(*) AS n_messages,
    min(message_offset) AS first_offset, max(message_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS n_gaps, CAST(sum(gap) AS BIGINT) AS n_skipped,
    max(gap) AS longest_gap
FROM (
    SELECT topic, partition_id, message_offset, count(*) AS n,
        coalesce(message_offset - 1 - lag(message_offset)
            OVER (PARTITION BY topic, partition_id ORDER BY message_offset), 0) AS gap
    FROM (
        SELECT 'activity_json' AS topic, * FROM json_messages
        UNION ALL SELECT 'activity_avro', * FROM avro_messages)
    GROUP BY topic, partition_id, message_offset)
GROUP BY topic, partition_id"""

LANDING_SILENCES = """
SELECT producer, silent_from, silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silence_ms, n_backlog
FROM (
    SELECT producer, arrived_at AS silent_until, count(*) AS n_backlog,
        lag(arrived_at) OVER (PARTITION BY producer ORDER BY arrived_at) AS silent_from
    FROM landing_lines GROUP BY producer, arrived_at)
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 300000000"""

SCHEMA_DRIFT = f"""
SELECT field_name, kind AS json_type, count(*) AS n_lines,
    count(DISTINCT producer) AS n_producers, min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen, field_name IN {EVENT_FIELDS} AS declared
FROM {_MEMBERS} GROUP BY field_name, kind"""

PROPERTY_PROFILE = """
SELECT event_type, property_key, CAST(sum(n) AS BIGINT) AS n_events,
    sum(n) / min(n_of_type) AS coverage,
    CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS n_null,
    count(value) AS n_distinct, CAST(max(length(value)) AS INT) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM (
    SELECT *, count(*) AS n FROM (
        SELECT event_type, n_of_type, unnest(map_keys(event_properties)) AS property_key,
            unnest(map_values(event_properties)) AS value
        FROM (SELECT *, count(*) OVER (PARTITION BY event_type) AS n_of_type FROM raw_events))
    GROUP BY ALL)
GROUP BY event_type, property_key"""

LATENESS_PROFILE = f"""
SELECT archive_date, count(*) AS n_events, count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay > 300000) AS n_over_5min,
    count(*) FILTER (delay > 86400000) AS n_over_day,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_ms, max(delay) AS max_ms
FROM (
    SELECT {utc_date(epoch_millis("archived_at"))} AS archive_date,
        {epoch_millis("archived_at")} - event_timestamp AS delay
    FROM raw_events WHERE event_timestamp IS NOT NULL)
GROUP BY archive_date"""

CLOCK_PROBLEMS = f"""
SELECT {utc_date("archived_ms")} AS archive_date,
    CASE WHEN event_timestamp IS NULL THEN 'missing'
        WHEN abs(event_timestamp * 1000 - archived_ms) <= 7 * 86400000 THEN 'in_seconds'
        WHEN event_timestamp < epoch_ms(TIMESTAMP '1971-01-01') THEN 'unset'
        WHEN event_timestamp - archived_ms > 300000 THEN 'ahead'
        WHEN archived_ms - event_timestamp > 86400000 THEN 'stale' END AS problem,
    count(*) AS n_events, count(DISTINCT user_id) AS n_users,
    count(DISTINCT event_timestamp // 3600000) AS n_partitions
FROM (SELECT *, {epoch_millis("archived_at")} AS archived_ms FROM raw_events)
WHERE problem IS NOT NULL GROUP BY archive_date, problem"""

EVENT_ORDER_AUDIT = f"""
SELECT partition_id, count(*) AS n_events, count(DISTINCT session_id) AS n_sessions,
    count(*) FILTER (behind_ms > 0) AS n_behind,
    count(DISTINCT session_id) FILTER (behind_ms > 0) AS n_disordered_sessions,
    max(behind_ms) AS max_behind_ms
FROM (
    SELECT *, max(event_timestamp) OVER (
        PARTITION BY partition_id, session_id ORDER BY message_offset
    ) - event_timestamp AS behind_ms
    FROM {parse_messages_sql("(SELECT DISTINCT * FROM json_messages)")}
    WHERE timed AND session_id IS NOT NULL)
GROUP BY partition_id"""
