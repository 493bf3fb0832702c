"""DuckDB reference SQL that defines the expected results of this package's queries."""

from clickmill.functions.sql_parts import (
    PARSED_ARCHIVE,
    DECIMAL_NUMBER,
    MATCHES_SCHEMA,
    PATH_PARTITION_COLUMNS,
    PARSED_LANDING,
    PRICE,
    FORMATTED_PROPERTIES,
    RUN_TIME,
    SCALARS,
    VALID_PRICE,
    hourly_partition_columns,
    epoch_millis,
    format_price_sql,
    processed,
    utc_date,
    utc_format,
)

PRODUCED_EVENTS = f"""
SELECT 'USER' || user_no AS user_id, {epoch_millis("occurred_at")} AS event_timestamp,
    action_name AS event_type, CASE WHEN is_commerce THEN 'PROD' || product_no END AS product_id,
    session_ref AS session_id, CASE WHEN is_commerce THEN {format_price_sql("amount")} END AS price,
    {utc_format(epoch_millis("occurred_at"), "events_%Y%m%d_%H%M%S.json")} AS landing_name
FROM (SELECT *, action_name IN ('purchase', 'add_to_cart') AS is_commerce FROM app_actions)
WHERE occurred_at IS NOT NULL AND user_no IS NOT NULL AND action_name IS NOT NULL
    AND session_ref IS NOT NULL"""

LINE_VERDICTS = f"""
SELECT file_path, line_no,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN NOT is_object THEN 'not_object'
        WHEN NOT list_has_all(json_keys(doc),
            ['user_id', 'event_timestamp', 'event_type', 'session_id']) THEN 'missing_field'
        WHEN NOT well_typed THEN 'wrong_type'
        WHEN event_type NOT IN ('page_view', 'add_to_cart', 'purchase') THEN 'unknown_type'
        WHEN event_type = 'purchase' AND NOT coalesce(product_id IS NOT NULL
            AND regexp_full_match(price, '{DECIMAL_NUMBER}')
            AND TRY_CAST(price AS DOUBLE) BETWEEN 10 AND 1000, false) THEN 'bad_purchase'
        ELSE 'ok' END AS verdict
FROM {PARSED_LANDING}"""

MALFORMED_LINES = rf"""
SELECT file_path, line_no,
    CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank' ELSE 'invalid' END AS reason, line
FROM {PARSED_LANDING} WHERE doc IS NULL"""

LINES_BY_EVENT_HOUR = f"""
SELECT file_path, line_no, CASE WHEN timed THEN 'archived' ELSE 'quarantined' END AS outcome,
    {hourly_partition_columns("CASE WHEN timed THEN event_timestamp END")}, line
FROM {PARSED_LANDING}"""

BATCHED_LINES = f"""
SELECT file_path, line_no, producer, n // 5 AS batch_no,
    {hourly_partition_columns("first(event_timestamp) OVER (PARTITION BY producer, n // 5 ORDER BY n)")}, line
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY producer ORDER BY arrived_at, file_path, line_no) - 1 AS n
    FROM {PARSED_LANDING} WHERE timed)"""

LINES_OF_ONE_HOUR = """
SELECT file_path, line_no, line FROM archive_lines
WHERE file_path LIKE '%/event_date=2025-03-08/hour=18/%'"""

CATALOG_EVENTS = f"""
SELECT {PATH_PARTITION_COLUMNS}, {SCALARS}, n_properties, price FROM {PARSED_ARCHIVE} WHERE conforms"""

AVRO_FILE_EVENTS = f"""
SELECT {SCALARS}, {FORMATTED_PROPERTIES} AS properties FROM raw_events WHERE {MATCHES_SCHEMA}"""

STAMPED_EVENTS = f"""
SELECT {SCALARS}, {RUN_TIME} AS processing_timestamp, DATE '2025-04-01' AS processing_date
FROM raw_events"""

PROCESSED_EVENTS = f"SELECT {processed(PRICE)} FROM raw_events"

PROCESSED_FITTING_EVENTS = f"{PROCESSED_EVENTS} WHERE {MATCHES_SCHEMA}"

_BACKFILL_TIME = f"""CASE WHEN run_date BETWEEN DATE '2025-03-08' AND DATE '2025-03-10'
    THEN TIMESTAMPTZ '2025-04-02 00:00:00+00' ELSE {RUN_TIME} END"""

BACKFILLED_EVENTS = f"""
SELECT {processed(PRICE, _BACKFILL_TIME, "run_date")}
FROM (SELECT *, {utc_date(epoch_millis("archived_at"))} AS run_date FROM raw_events)"""

MERGED_EVENTS = f"""
SELECT {SCALARS}, first(text ORDER BY archived_at DESC, text DESC NULLS LAST) AS price,
    count(*) AS n_copies, min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, {PRICE} AS text,
        CASE WHEN archived_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 1
            WHEN archived_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' THEN 2 ELSE 3 END AS load_no
    FROM raw_events)
GROUP BY {SCALARS}"""

PRICE_PERIODS = f"""
WITH points AS (
    SELECT product_id, event_timestamp AS at_ms, min({VALID_PRICE}) AS price, count(*) AS n_seen
    FROM raw_events
    WHERE event_type IN ('add_to_cart', 'purchase') AND product_id <> ''
        AND event_timestamp IS NOT NULL AND {VALID_PRICE} IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *,
        price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY at_ms) AS opens
    FROM points
), periods AS (
    SELECT product_id, min(at_ms) AS valid_from_ms, price, sum(n_seen) AS n_observations
    FROM (
        SELECT *, count_if(opens) OVER (PARTITION BY product_id ORDER BY at_ms) AS period_no
        FROM changes)
    GROUP BY product_id, period_no, price
)
SELECT product_id, valid_from_ms,
    lead(valid_from_ms) OVER (PARTITION BY product_id ORDER BY valid_from_ms) AS valid_to_ms,
    price, CAST(n_observations AS BIGINT) AS n_observations
FROM periods"""
