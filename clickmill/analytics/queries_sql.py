"""DuckDB reference SQL for the exact (non-approximate) queries in this package."""

from clickmill.functions.sql_parts import REVENUE, VALID_PRICE, utc_date

_DATE = utc_date("event_timestamp")

DAILY_REVENUE = f"""
SELECT *, CAST(sum(revenue) OVER (ORDER BY event_date) AS DECIMAL(20,2)) AS running_revenue
FROM (
    SELECT {_DATE} AS event_date, count(*) AS n_purchases, count({VALID_PRICE}) AS n_priced,
        count(DISTINCT user_id) AS n_buyers, {REVENUE} AS revenue
    FROM raw_events WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL GROUP BY ALL)"""

TOP_PRODUCTS = f"""
SELECT event_date,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY revenue DESC, product_id) AS INT)
        AS place, product_id, revenue, n_purchases, n_buyers
FROM (
    SELECT {_DATE} AS event_date, product_id, {REVENUE} AS revenue, count(*) AS n_purchases,
        count(DISTINCT user_id) AS n_buyers
    FROM raw_events
    WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL AND product_id IS NOT NULL
        AND {VALID_PRICE} IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 10"""

REFERRER_ATTRIBUTION = f"""
WITH touches AS (
    SELECT user_id, event_timestamp AS ms, min(event_properties['referrer']) AS source
    FROM raw_events WHERE event_type = 'page_view' AND event_properties['referrer'] != ''
    GROUP BY ALL)
SELECT CASE WHEN event_timestamp - ms <= 7 * 86400000 THEN source END AS referrer,
    count(*) AS n_purchases, {REVENUE} AS revenue
FROM (SELECT * FROM raw_events WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL) AS p
ASOF LEFT JOIN touches ON p.user_id = touches.user_id AND event_timestamp >= ms
GROUP BY ALL"""

_COMMERCE_CTE = f"""commerce AS (
    SELECT user_id, product_id, event_type, event_timestamp AS ms, {VALID_PRICE} AS price
    FROM raw_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL)"""

ABANDONED_CARTS = f"""
WITH {_COMMERCE_CTE}
SELECT cart.user_id, cart.product_id, cart.ms AS cart_ms, n_rows, purchase.ms AS next_purchase_ms
FROM (
    SELECT user_id, product_id, ms, count(*) AS n_rows
    FROM commerce WHERE event_type = 'add_to_cart' GROUP BY ALL) AS cart
ASOF LEFT JOIN (SELECT * FROM commerce WHERE event_type = 'purchase') AS purchase
    ON cart.user_id = purchase.user_id AND cart.product_id = purchase.product_id
    AND cart.ms <= purchase.ms
WHERE purchase.ms IS NULL OR purchase.ms - cart.ms > 86400000"""

CART_TO_PURCHASE = f"""
WITH {_COMMERCE_CTE}
SELECT purchase.user_id, purchase.product_id, purchase.ms AS purchase_ms,
    purchase.ms - cart.ms AS wait_ms, purchase.price AS paid_price, cart.price AS cart_price,
    CAST(purchase.price - cart.price AS DECIMAL(12,2)) AS price_change
FROM (SELECT * FROM commerce WHERE event_type = 'purchase') AS purchase
ASOF LEFT JOIN (
    SELECT user_id, product_id, ms, min(price) AS price
    FROM commerce WHERE event_type = 'add_to_cart' GROUP BY ALL) AS cart
    ON cart.user_id = purchase.user_id AND cart.product_id = purchase.product_id
    AND purchase.ms >= cart.ms"""

BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM (
        SELECT DISTINCT session_id, product_id FROM raw_events
        WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
    a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT session_id) FROM items) / (a.n * b.n) AS lift
FROM items AS a JOIN items AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 2"""

_SESSION_EVENTS = """(
    SELECT *, event_properties['page_url'] AS url FROM raw_events
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL)"""

_USER_EVENTS = "(SELECT * FROM raw_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL)"

SESSION_SUMMARY = f"""
SELECT session_id, min(event_timestamp) AS start_ms, max(event_timestamp) AS end_ms,
    count(*) AS n_events, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (event_type = 'page_view') AS n_views,
    count(*) FILTER (event_type = 'add_to_cart') AS n_carts,
    count(*) FILTER (event_type = 'purchase') AS n_purchases, {REVENUE} AS revenue,
    first(url ORDER BY event_timestamp, url)
        FILTER (event_type = 'page_view' AND url IS NOT NULL) AS entry_page,
    last(url ORDER BY event_timestamp, url)
        FILTER (event_type = 'page_view' AND url IS NOT NULL) AS exit_page
FROM {_SESSION_EVENTS} GROUP BY session_id"""

VISITS = f"""
SELECT user_id, visit_no, min(event_timestamp) AS start_ms, max(event_timestamp) AS end_ms,
    count(*) AS n_events, count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM (
    SELECT *, 1 + count(*) FILTER (pause > 1800000)
        OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit_no
    FROM (
        SELECT *, event_timestamp - lag(event_timestamp)
            OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
        FROM {_USER_EVENTS}))
GROUP BY user_id, visit_no"""

CONVERSION_FUNNEL = f"""
WITH viewed AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'page_view')
        OVER (PARTITION BY session_id) AS first_view
    FROM {_SESSION_EVENTS}
), carted AS (
    SELECT *, min(event_timestamp)
        FILTER (event_type = 'add_to_cart' AND event_timestamp >= first_view)
        OVER (PARTITION BY session_id) AS first_cart
    FROM viewed
), sessions AS (
    SELECT min(event_timestamp) AS start_ms, min(first_view) AS first_view,
        min(first_cart) AS first_cart,
        bool_or(event_type = 'purchase' AND event_timestamp >= first_cart) AS purchased
    FROM carted GROUP BY session_id)
SELECT {utc_date("start_ms")} AS start_date, count(*) AS n_sessions, count(first_view) AS n_viewed,
    count(first_cart) AS n_carted, count(*) FILTER (purchased) AS n_purchased,
    n_purchased / nullif(n_viewed, 0) AS conversion
FROM sessions GROUP BY start_date"""

ACTIVITY_CUBE = f"""
SELECT CAST(grouping(event_date, event_type, device_type) AS INT) AS rolled_up,
    event_date, event_type, device_type, count(*) AS n_events,
    count(DISTINCT user_id) AS n_users, count(DISTINCT session_id) AS n_sessions
FROM (
    SELECT *, {_DATE} AS event_date, event_properties['device_type'] AS device_type
    FROM raw_events)
GROUP BY CUBE (event_date, event_type, device_type) HAVING count(*) > 0"""

ACTIVE_USERS = f"""
WITH days AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, {_DATE} AS day FROM {_USER_EVENTS}))
SELECT event_date, count(*) FILTER (day = event_date) AS daily_users,
    count(DISTINCT user_id) AS weekly_users,
    count(*) FILTER (day = event_date AND day = first_day) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM days) JOIN days
    ON day BETWEEN event_date - 6 AND event_date
GROUP BY event_date"""

RETENTION_COHORTS = f"""
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (
        SELECT DISTINCT user_id, CAST(date_trunc('week', {_DATE}) AS DATE) AS week
        FROM {_USER_EVENTS})
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS week_no, cohort_size,
    count(*) AS n_active, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""

LINKED_USER_IDS = """
WITH RECURSIVE sightings AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id
    FROM raw_events WHERE user_id != ''
), links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b
    FROM sightings AS a JOIN sightings AS b USING (session_id)
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM sightings
    UNION SELECT user_id, b FROM reached JOIN links ON other = a)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id"""

PAGE_TRANSITIONS = f"""
SELECT from_page, url AS to_page, count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
    list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_ms
FROM (
    SELECT url, lag(url) OVER views AS from_page,
        event_timestamp - lag(event_timestamp) OVER views AS gap
    FROM (
        SELECT DISTINCT session_id, event_timestamp, url FROM {_SESSION_EVENTS}
        WHERE event_type = 'page_view' AND url IS NOT NULL)
    WINDOW views AS (PARTITION BY session_id ORDER BY event_timestamp, url))
WHERE from_page IS NOT NULL GROUP BY from_page, url"""
