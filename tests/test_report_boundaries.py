"""Boundary tests for each report, using small inputs and hand-computed expected rows.

Times are offsets from START, which is 23:00 UTC on Saturday, 8 March 2025.
"""

import re
from collections import Counter
from datetime import date

from clickmill.analytics import audience, journeys, sales
from clickmill.functions.columns import DAY_MS, HOUR_MS
from clickmill.operators.audits import audit_event_order
from tests.support import (
    MINUTE_MS,
    START_MS,
    collect_multiset,
    make_deliveries_df,
    make_event,
    events,
    make_event_line,
    get_executed_plan,
)

SATURDAY = date(2025, 3, 8)
SUNDAY = date(2025, 3, 9)


def make_purchase(ms, price="10", **fields):
    timestamp_ms = None if ms is None else START_MS + ms
    return make_event(
        **{
            "event_timestamp": timestamp_ms,
            "event_properties": {"price": price},
            **fields,
        }
    )


def make_add_to_cart(ms, price="10", **fields):
    return make_purchase(ms, price, event_type="add_to_cart", **fields)


def view(ms, properties=None, **fields):
    return make_purchase(
        ms, event_type="page_view", event_properties=properties, **fields
    )


def assert_rows(report_df, *expected):
    assert collect_multiset(report_df) == Counter(expected)


def test_daily_revenue_splits_at_midnight_and_excludes_invalid_prices(spark):
    rows = [
        make_purchase(0),
        make_purchase(0),
        make_purchase(HOUR_MS - 1, "1000", user_id=None),
        make_purchase(None),
        make_add_to_cart(0),
    ]
    rows += [
        make_purchase(HOUR_MS, "9.99"),
        make_purchase(HOUR_MS, "1000.01", user_id=""),
        make_purchase(HOUR_MS, "1e2"),
    ]
    assert_rows(
        sales.daily_revenue(events(spark, rows)),
        (SATURDAY, 3, 3, 1, 1020, 1020),
        (SUNDAY, 3, 0, 2, 0, 1020),
    )


def test_top_products_breaks_revenue_ties_by_product_id(spark):
    rows = [
        make_purchase(0, product_id=product_id)
        for product_id in ["", *"abcdefghij", "j", None]
    ]
    tied_rows = [
        (SATURDAY, rank, product_id, 10, 1, 1)
        for rank, product_id in enumerate(["", *"abcdefgh"], 2)
    ]
    assert_rows(
        sales.top_products(events(spark, rows)),
        (SATURDAY, 1, "j", 20, 2, 1),
        *tied_rows,
    )


def test_cart_is_abandoned_one_millisecond_after_24_hours(spark):
    rows = [
        make_add_to_cart(-1),
        make_add_to_cart(-1),
        make_add_to_cart(0),
        make_purchase(DAY_MS),
        make_add_to_cart(DAY_MS),
        make_add_to_cart(DAY_MS + 1),
    ]
    rows += [
        make_add_to_cart(0, user_id=None),
        make_purchase(DAY_MS + 1, product_id="other"),
    ]
    assert_rows(
        sales.abandoned_carts(events(spark, rows)),
        ("u1", "p1", START_MS - 1, 2, START_MS + DAY_MS),
        ("u1", "p1", START_MS + DAY_MS + 1, 1, None),
    )


def test_purchase_matches_latest_add_to_cart_and_breaks_ties_by_lowest_price(spark):
    rows = [
        make_purchase(-1),
        make_add_to_cart(0, "tbd"),
        make_add_to_cart(0, "30"),
        make_add_to_cart(0, "20"),
        make_purchase(0, "25"),
        make_purchase(0, "25"),
    ]
    rows += [
        make_purchase(9 * DAY_MS, "tbd"),
        make_add_to_cart(9 * DAY_MS + 1),
        make_purchase(0, product_id=None),
    ]
    assert_rows(
        sales.cart_to_purchase(events(spark, rows)),
        ("u1", "p1", START_MS - 1, None, 10, None, None),
        *[("u1", "p1", START_MS, 0, 25, 20, 5)] * 2,
        ("u1", "p1", START_MS + 9 * DAY_MS, 9 * DAY_MS, None, 20, None),
    )


def test_referrer_attribution_window_is_exactly_seven_days(spark):
    rows = [
        view(0, {"referrer": "b"}),
        view(0, {"referrer": "a"}),
        view(1, {"referrer": ""}),
    ]
    rows += [
        make_purchase(-1, "11"),
        make_purchase(0),
        make_purchase(7 * DAY_MS, "20"),
        make_purchase(7 * DAY_MS + 1, "tbd"),
    ]
    rows += [
        view(0, {"referrer": "c"}, user_id=None),
        make_purchase(1, "13", user_id=None),
    ]
    assert_rows(
        sales.referrer_attribution(events(spark, rows)), ("a", 2, 30), (None, 3, 24)
    )


def test_entry_and_exit_pages_break_timestamp_ties_by_url(spark):
    rows = [
        view(0),
        view(1, {"page_url": "/b"}),
        view(1, {"page_url": "/a"}, user_id="u2"),
    ]
    rows += [
        make_add_to_cart(2),
        make_purchase(3),
        make_purchase(3),
        make_purchase(None),
        make_purchase(5, "tbd", session_id="", user_id=None),
    ]
    assert_rows(
        journeys.session_summary(
            events(spark, [*rows, make_purchase(0, session_id=None)])
        ),
        ("s1", START_MS, START_MS + 3, 6, 2, 3, 1, 2, 20, "/a", "/b"),
        ("", START_MS + 5, START_MS + 5, 1, 0, 0, 0, 1, 0, None, None),
    )


def test_gap_of_exactly_30_minutes_does_not_end_session(spark):
    rows = [
        view(0),
        make_purchase(30 * MINUTE_MS),
        view(HOUR_MS + 1),
        view(HOUR_MS + 1),
        view(None),
    ]
    assert_rows(
        journeys.sessionize_by_gap(events(spark, [*rows, view(0, user_id=None)])),
        ("u1", 1, START_MS, START_MS + 30 * MINUTE_MS, 2, 1),
        ("u1", 2, START_MS + HOUR_MS + 1, START_MS + HOUR_MS + 1, 2, 0),
    )


def test_funnel_allows_tied_timestamps_but_not_out_of_order_steps(spark):
    sessions = {
        "tied": [view(0), make_add_to_cart(0), make_purchase(0)],
        "cart first": [make_add_to_cart(0), view(HOUR_MS), make_purchase(HOUR_MS)],
        "bought early": [
            make_add_to_cart(-1),
            view(0),
            make_purchase(1),
            make_add_to_cart(2),
        ],
        "no view": [make_add_to_cart(HOUR_MS), make_purchase(HOUR_MS)],
        None: [view(0)],
    }
    rows = [
        row | {"session_id": session_id}
        for session_id, session_rows in sessions.items()
        for row in session_rows
    ]
    assert_rows(
        journeys.conversion_funnel(events(spark, rows)),
        (SATURDAY, 3, 3, 2, 1, 0.3333333333),
        (SUNDAY, 1, 0, 0, 0, None),
    )


def test_cube_distinguishes_null_values_from_subtotals(spark):
    rows = [view(0, {"device_type": "tv"}), view(0, user_id=None, session_id="s2")]
    cells = [(0, SATURDAY, "page_view"), (2, SATURDAY, None), (4, None, "page_view")]
    cells += [(6, None, None)]
    assert_rows(
        audience.activity_cube(events(spark, rows)),
        *((*cell, "tv", 1, 1, 1) for cell in cells),
        *((*cell, None, 1, 0, 1) for cell in cells),
        *(
            (grouping_id + 1, *dimensions, None, 2, 1, 2)
            for grouping_id, *dimensions in cells
        ),
    )


def test_cube_partition_count_scales_with_event_count(spark):
    def get_partition_count(n_events):
        cube_df = audience.activity_cube(
            spark.range(n_events).crossJoin(events(spark, [view(0)]))
        )
        return int(
            re.search(r"hashpartitioning\(id#\d+, (\d+)\)", get_executed_plan(cube_df))[
                1
            ]
        )

    n_events = 200_000 * spark.sparkContext.defaultParallelism
    assert get_partition_count(10 * n_events) >= 7 * get_partition_count(n_events)


def test_weekly_active_window_is_exactly_seven_calendar_days(spark):
    rows = [
        view(0),
        view(0),
        view(6 * DAY_MS, user_id="u2"),
        view(7 * DAY_MS, user_id="u2"),
    ]
    assert_rows(
        audience.active_users(events(spark, [*rows, view(DAY_MS, user_id=None)])),
        (SATURDAY, 1, 1, 1),
        (date(2025, 3, 14), 1, 2, 1),
        (date(2025, 3, 15), 1, 1, 0),
    )


def test_cohort_starts_on_monday_at_midnight(spark):
    monday_ms = DAY_MS + HOUR_MS
    rows = [
        view(monday_ms - 1),
        view(monday_ms),
        view(0, user_id="u2"),
        view(monday_ms, user_id="u3"),
    ]
    assert_rows(
        audience.retention_cohorts(events(spark, [*rows, view(0, user_id=None)])),
        (date(2025, 3, 3), 0, 2, 2, 1.0),
        (date(2025, 3, 3), 1, 2, 1, 0.5),
        (date(2025, 3, 10), 0, 1, 1, 1.0),
    )


def test_event_is_out_of_order_only_after_strictly_newer_event_in_same_session_and_partition(
    spark,
):
    def make_message(partition, offset, ms, session_id="s1"):
        return (
            partition,
            offset,
            0,
            make_event_line(event_timestamp=ms, session_id=session_id).encode(),
        )

    rows = [
        make_message(0, 1, 50),
        make_message(0, 2, 50),
        make_message(0, 3, 49),
        make_message(0, 3, 49),
    ]
    rows += [
        make_message(0, 1 << 40, 20),
        make_message(0, 4, 1, "s2"),
        make_message(0, 5, 1, 7),
        make_message(1, 9, 1),
    ]
    assert_rows(
        audit_event_order(
            make_deliveries_df(spark, [*rows, (2, 1, 0, b"\xff"), (2, 2, 0, None)])
        ),
        (0, 5, 2, 2, 1, 30),
        (1, 1, 1, 0, 0, 0),
    )
