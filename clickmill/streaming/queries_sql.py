"""DuckDB batch SQL equivalents of this package's streaming queries."""

from clickmill.functions.sql_parts import (
    REVENUE,
    hourly_partition_columns,
    parse_messages_sql,
    processed,
)

_ON_TIME = "abs(event_timestamp * 1000 - epoch_us(archived_at)) <= 3600000000"

PROCESSED_MESSAGES = f"""
SELECT partition_id, message_offset, {processed("price")}
FROM {parse_messages_sql("(SELECT DISTINCT * FROM json_messages)")} WHERE conforms"""

MESSAGE_BATCHES = """
SELECT *, CAST(count(*) OVER (PARTITION BY partition_id, batch_no) AS INT) AS batch_size,
    CASE WHEN batch_size = 5 THEN 'size' ELSE 'drain' END AS reason
FROM (
    SELECT *, (row_number() OVER (PARTITION BY partition_id ORDER BY message_offset) - 1) // 5
        AS batch_no
    FROM (SELECT DISTINCT partition_id, message_offset FROM json_messages))"""

DEDUPLICATED_MESSAGES = """
SELECT partition_id, message_offset, appended_at,
    CAST(octet_length(payload) AS INT) AS payload_bytes
FROM (SELECT DISTINCT * FROM json_messages WHERE octet_length(payload) > 0)
QUALIFY coalesce(epoch_us(appended_at) - lag(epoch_us(appended_at)) OVER (
    PARTITION BY payload ORDER BY appended_at, partition_id, message_offset) > 3600000000, true)"""

LATE_EVENTS_PER_HOUR = f"""
SELECT {hourly_partition_columns("event_timestamp")}, count(*) AS n_events,
    count(*) FILTER (
        epoch_us(archived_at) > (event_timestamp // 3600000 + 1) * 3600000000 + 300000000
    ) AS n_late,
    max(archived_at) AS last_archived
FROM raw_events WHERE event_timestamp IS NOT NULL GROUP BY ALL"""

HOURLY_COUNTS = f"""
SELECT {hourly_partition_columns("event_timestamp")}, event_type, count(*) AS n_events, {REVENUE} AS revenue
FROM raw_events WHERE event_timestamp IS NOT NULL GROUP BY ALL"""

USER_PROFILES = f"""
SELECT user_id, min(event_timestamp) AS first_ms, max(event_timestamp) AS last_ms,
    count(*) AS n_events, count(*) FILTER (event_type = 'purchase') AS n_purchases,
    {REVENUE} AS spend,
    first(product_id ORDER BY event_timestamp DESC, product_id DESC)
        FILTER (event_type = 'purchase' AND product_id IS NOT NULL) AS last_product
FROM raw_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY user_id"""

SLIDING_REVENUE = f"""
SELECT (event_timestamp // 900000 - quarters) * 900000 AS window_start_ms,
    count(*) AS n_purchases, {REVENUE} AS revenue
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM raw_events)
WHERE event_type = 'purchase' AND {_ON_TIME} GROUP BY ALL"""

LIVE_VISITS = f"""
SELECT user_id, min(event_timestamp) AS start_ms, max(event_timestamp) AS end_ms,
    count(*) AS n_events, count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM (
    SELECT *, count(*) FILTER (pause > 1800000)
        OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM (
        SELECT *, event_timestamp - lag(event_timestamp)
            OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
        FROM raw_events WHERE user_id IS NOT NULL AND {_ON_TIME}))
GROUP BY user_id, visit"""

CART_CONVERSIONS = f"""
WITH admitted AS (
    SELECT DISTINCT session_id, product_id, event_type, event_timestamp AS ms
    FROM raw_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND {_ON_TIME})
SELECT cart.session_id, cart.product_id, cart.ms AS cart_ms, purchase.ms AS purchase_ms
FROM admitted AS cart LEFT JOIN admitted AS purchase
    ON purchase.event_type = 'purchase' AND purchase.session_id = cart.session_id
    AND purchase.product_id = cart.product_id AND purchase.ms - cart.ms BETWEEN 0 AND 1800000
WHERE cart.event_type = 'add_to_cart'"""
