"""DuckDB reference SQL defining the expected results of this package's queries."""

from clickmill.functions.sql_parts import (
    PRICE,
    parse_price_sql,
    hourly_partition_columns,
    epoch_millis,
    format_price_sql,
    utc_format,
)

ACTION_TIMES = f"SELECT action_id, {epoch_millis('occurred_at')} AS event_timestamp FROM app_actions"

ACTION_IDS = """
SELECT action_id, 'USER' || user_no AS user_id, 'PROD' || product_no AS product_id
FROM app_actions"""

ACTION_PRICES = (
    f"SELECT action_id, {format_price_sql('amount')} AS price FROM app_actions"
)

READABLE_TIMES = f"""
SELECT event_timestamp, {utc_format("event_timestamp", "%Y-%m-%d %H:%M:%S")} AS event_time
FROM raw_events"""

EVENT_PARTITIONS = f"SELECT event_timestamp, {hourly_partition_columns('event_timestamp')} FROM raw_events"

FILE_NAMES = f"""
SELECT event_timestamp,
    {utc_format("event_timestamp", "events_%Y%m%d_%H%M%S.json")} AS landing_name,
    {utc_format("event_timestamp", "event_date=%Y-%m-%d/hour=%H/events_%Y%m%d_%H%M%S_")}
        || {epoch_millis("archived_at")} // 1000 || '.json' AS archive_name
FROM raw_events"""

PARSED_PRICES = (
    f"SELECT {PRICE} AS price_text, {parse_price_sql(PRICE)} AS price FROM raw_events"
)

PURCHASE_PRICES = f"""
SELECT session_id, event_timestamp, event_type,
    CASE WHEN event_type = 'purchase' THEN {parse_price_sql(PRICE)} END AS price
FROM raw_events"""
