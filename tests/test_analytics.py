import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmill.analytics import audience, journeys, queries_sql, sales
from clickmill.operators import checks, conform
from clickmill.operators import queries_sql as operators_sql
from tests.support import (
    MINUTE_MS,
    START_MS,
    assert_matches_sql,
    at,
    collect_multiset,
    make_event,
    events,
    get_executed_plan,
    get_shuffle_write_bytes,
    collect_tuples,
)


def generate_edge_case_events(count):
    """Yield events with low-cardinality keys, many ties and nulls, and gaps at report thresholds."""
    rng = random.Random(11)
    minutes = [0, 30, 60, 61, 24 * 60, 7 * 24 * 60, 8 * 24 * 60, 20 * 24 * 60]
    timestamps = [
        START_MS + m * MINUTE_MS + jitter_ms for m in minutes for jitter_ms in (0, 0, 1)
    ] + [0, None]
    property_values = {
        "price": ["10", "12.50", "999.99", "9.99", "2.5e2", "NaN", None],
        "page_url": ["/", "/a", "/é", "/🎈", "/\uffff", "", None],
        "referrer": ["x", "y", "", None],
        "device_type": ["mobile", "", None],
    }
    for _ in range(count):
        keys = rng.sample(sorted(property_values), rng.randrange(5))
        row = make_event(
            user_id=rng.choice(
                ["guest"] * 6 + ["", None, *(f"u{n}" for n in range(12))]
            ),
            event_timestamp=rng.choice(timestamps),
            event_type=rng.choice(
                ["page_view", "add_to_cart", "purchase"] * 4 + ["", None, "Purchase"]
            ),
            product_id=rng.choice(["", None, *(f"p{n}" for n in range(5))]),
            session_id=rng.choice(
                ["hot"] * 40 + ["", None, *(f"s{n}" for n in range(90))]
            ),
            event_properties=rng.choice(
                [{key: rng.choice(property_values[key]) for key in keys}] * 9 + [None]
            ),
            archived_at=at(rng.choice([0, 300, 86_400])),
        )
        yield from [row] * rng.choice([1, 1, 1, 3])


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    pq.write_table(
        events(spark, list(generate_edge_case_events(500))).toArrow(),
        tables_dir / "raw_events.parquet",
    )
    return str(tables_dir)


REPORTS = [
    (sales.daily_revenue, queries_sql.DAILY_REVENUE),
    (sales.top_products, queries_sql.TOP_PRODUCTS),
    (sales.referrer_attribution, queries_sql.REFERRER_ATTRIBUTION),
    (sales.abandoned_carts, queries_sql.ABANDONED_CARTS),
    (sales.cart_to_purchase, queries_sql.CART_TO_PURCHASE),
    (sales.bought_together, queries_sql.BOUGHT_TOGETHER),
    (journeys.session_summary, queries_sql.SESSION_SUMMARY),
    (journeys.sessionize_by_gap, queries_sql.VISITS),
    (journeys.conversion_funnel, queries_sql.CONVERSION_FUNNEL),
    (audience.activity_cube, queries_sql.ACTIVITY_CUBE),
    (audience.active_users, queries_sql.ACTIVE_USERS),
    (audience.retention_cohorts, queries_sql.RETENTION_COHORTS),
    (audience.link_user_ids, queries_sql.LINKED_USER_IDS),
    (journeys.page_transitions, queries_sql.PAGE_TRANSITIONS),
    (checks.unknown_event_types, operators_sql.UNKNOWN_EVENT_TYPES),
    (checks.bad_purchases, operators_sql.BAD_PURCHASES),
    (checks.property_profile, operators_sql.PROPERTY_PROFILE),
    (checks.clock_problems, operators_sql.CLOCK_PROBLEMS),
    (checks.lateness_profile, operators_sql.LATENESS_PROFILE),
]


@pytest.mark.parametrize(
    "report, statement", REPORTS, ids=[report.__name__ for report, _ in REPORTS]
)
def test_reports_match_sql_on_edge_cases(spark, odd_tables, report, statement):
    result = report(spark.read.parquet(f"{odd_tables}/raw_events.parquet")).toArrow()
    assert result.num_rows
    assert_matches_sql(result, statement, odd_tables)


def test_deduplication_ignores_property_order(spark):
    property_maps = [{"a": "1", "b": None}, {"b": None, "a": "1"}, {"a": "1"}, {}, None]
    deduplicated_df = conform.drop_redelivered(
        events(spark, [make_event(event_properties=m) for m in property_maps])
    )
    assert collect_multiset(deduplicated_df, "event_properties", "n_copies") == {
        ((("a", "1"), ("b", None)), 2): 1,
        ((("a", "1"),), 1): 1,
        ((), 2): 1,
    }


def test_top_products_applies_limit_before_shuffle(spark, odd_tables):
    report_df = sales.top_products(
        spark.read.parquet(f"{odd_tables}/raw_events.parquet")
    )
    assert "row_number(), 10, Partial" in get_executed_plan(report_df)


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_bought_together_counts_are_exact_for_large_baskets(spark, min_baskets):
    rng = random.Random(min_baskets)
    baskets = [rng.sample(range(300), size) for size in (290, 280, 9, 5, 5, 1)]
    rows = [
        make_event(session_id=str(n), product_id=f"{p:03}")
        for n, basket in enumerate(baskets)
        for p in basket
    ]
    pair_counts = Counter(
        (f"{a:03}", f"{b:03}")
        for basket in baskets
        for a in basket
        for b in basket
        if a < b
    )
    actual = collect_tuples(
        sales.bought_together(events(spark, rows), min_baskets),
        "product_a",
        "product_b",
        "n_both",
    )
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_baskets
    )


def test_bought_together_avoids_self_join_of_oversized_basket(spark):
    products_df = spark.range(200_000).withColumn(
        "product_id", F.col("id").cast("string")
    )
    large_basket_df = products_df.select(
        F.lit("giant").alias("session_id"), "product_id"
    )
    small_baskets_df = products_df.select(
        F.floor(F.col("id") / 2).cast("string"), "product_id"
    )
    purchases_df = large_basket_df.union(small_baskets_df).withColumn(
        "event_type", F.lit("purchase")
    )
    assert collect_multiset(sales.bought_together(purchases_df), "n_both") == {
        (2,): 100_000
    }


def test_page_transitions_links_views_with_tied_timestamps_across_tasks(
    spark, many_slices
):
    urls = [f"/item/{n:03d}" for n in range(300)]
    rows = [
        make_event(event_type="page_view", event_properties={"page_url": url})
        for url in urls
    ]
    transitions_df = journeys.page_transitions(events(spark, rows * 2))
    assert collect_multiset(
        transitions_df, "from_page", "to_page", "n_moves", "median_gap_ms"
    ) == {(from_page, to_page, 1, 0): 1 for from_page, to_page in zip(urls, urls[1:])}


def page_view(session_id, timestamp_ms, url):
    fields = {
        "session_id": session_id,
        "event_timestamp": timestamp_ms,
        "event_type": "page_view",
    }
    return make_event(**fields, event_properties={"page_url": url})


def test_non_skewed_sessions_are_shuffled_once(spark, many_slices):
    sessions = [random.Random(n).randbytes(1000).hex() for n in range(1000)]
    rows = [page_view(session, ms, f"/{ms}") for ms in (1, 2) for session in sessions]
    bytes_before = get_shuffle_write_bytes(spark)
    assert collect_tuples(journeys.page_transitions(events(spark, rows))) == [
        ("/1", "/2", 1000, 1.0, 1)
    ]
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * 2 * len(
        "".join(sessions)
    )


def test_non_skewed_page_pairs_are_shuffled_once_for_median(spark, many_slices):
    urls = [random.Random(n).randbytes(1000).hex() for n in range(1000)]
    rows = [page_view(str(n), 0, "/") for n in range(1000)]
    rows += [page_view(str(n), 1, url) for n, url in enumerate(urls)]
    bytes_before = get_shuffle_write_bytes(spark)
    assert collect_multiset(
        journeys.page_transitions(events(spark, rows)), "n_moves"
    ) == {(1,): 1000}
    # Expect three shuffles: by session, by page pair, and to add the total per from_page.
    assert get_shuffle_write_bytes(spark) - bytes_before < 3.5 * len("".join(urls))


def test_page_transitions_matches_sql_for_skewed_and_non_skewed_keys(
    spark, many_slices, tmp_path
):
    rng = random.Random(5)
    sessions = ["hot"] * 100 + ["", None, *(f"s{n}" for n in range(300))]
    urls = ["/"] * 15 + [
        "",
        None,
        "/é",
        "/🎈",
        "/\uffff",
        *(f"/{n}" for n in range(15)),
    ]
    timestamps = [None, -5, 0, 0, 1, 2**21, 2**45 + 1, *range(START_MS, START_MS + 5)]
    rows = [
        page_view(*map(rng.choice, (sessions, timestamps, urls))) for _ in range(3000)
    ]
    events_df = events(
        spark, [row | {"archived_at": at(0)} for row in rows + rows[:500]]
    )
    pq.write_table(events_df.toArrow(), tmp_path / "raw_events.parquet")
    result = journeys.page_transitions(events_df).toArrow()
    assert_matches_sql(result, queries_sql.PAGE_TRANSITIONS, str(tmp_path))


@pytest.mark.parametrize(
    "views", [[], [(None, 1, "/"), ("s", 1, None)], [("s", 1, "/")] * 2]
)
def test_page_transitions_requires_two_distinct_valid_views(spark, views):
    assert not collect_tuples(
        journeys.page_transitions(events(spark, [page_view(*v) for v in views]))
    )


def test_page_rank_matches_linear_system_solution(spark):
    rng = random.Random(2)
    walks = [
        rng.choices(range(12), weights=range(12, 0, -1), k=rng.randrange(1, 7))
        for _ in range(60)
    ]
    walks += [[12], [3, 13]]
    rows = [
        make_event(
            event_type="page_view",
            session_id=str(n),
            event_timestamp=step * 50 * MINUTE_MS,
            event_properties={"page_url": str(page)},
        )
        for n, walk in enumerate(walks)
        for step, page in enumerate(walk)
    ]
    n_views = Counter(page for walk in walks for page in walk)
    pages = sorted(n_views)
    transitions = np.zeros((len(pages), len(pages)))
    for walk in walks:
        for source, target in zip(walk, walk[1:]):
            transitions[pages.index(source), pages.index(target)] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    damped_matrix = 0.85 * (transitions / transitions.sum(axis=1, keepdims=True)).T
    expected_scores = np.linalg.solve(
        np.eye(len(pages)) - damped_matrix, np.full(len(pages), 0.15 / len(pages))
    )
    actual = {
        int(url): metrics
        for url, *metrics in collect_tuples(
            journeys.page_rank(events(spark, rows + rows[:9]))
        )
    }
    assert actual == {
        page: [n_views[page], pytest.approx(s, rel=5e-4)]
        for page, s in zip(pages, expected_scores)
    }
    assert sum(score for _, score in actual.values()) == pytest.approx(1)


def test_stored_user_sketches_merge_and_ignore_duplicates(spark, tmp_path):
    day = F.floor(F.col("id") / 100_000)
    user_id = (F.col("id") % 50_000 + day * 25_000).cast("string")
    visits_df = spark.range(200_000).select(
        F.when(F.col("id") == 0, "").otherwise(user_id).alias("user_id"),
        (day * 86_400_000).alias("event_timestamp"),
    )
    estimates = []
    for batch_df in (visits_df, visits_df.where(F.hash("user_id") > 0)):
        audience.write_user_sketches(batch_df, str(tmp_path))
        estimates_df = audience.estimate_distinct_users(spark, str(tmp_path)).orderBy(
            "event_date"
        )
        estimates.append(collect_tuples(estimates_df, "daily_users", "users_to_date"))
    assert estimates[0] == estimates[1]
    assert np.array(estimates[0]) == pytest.approx(
        np.array([[50_001] * 2, [50_000, 75_001]]), rel=0.03
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark):
    rng = random.Random(3)
    cents = sorted(rng.randrange(1000, 100_001) for _ in range(5000))
    rows = [
        make_event(event_properties={"price": f"{c / 100:.2f}"})
        for c in rng.sample(cents, len(cents))
    ]
    rows += [
        make_event(event_properties={"price": "5"}),
        make_event(event_timestamp=None),
    ]
    ((n_prices, *quantiles),) = collect_tuples(
        sales.price_quantiles(events(spark, rows)), "n_prices", "p50", "p90", "p99"
    )
    assert n_prices == 5000
    for probability, price in zip((0.5, 0.9, 0.99), quantiles):
        assert abs(cents.index(price * 100) + 1 - probability * 5000) <= 10


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 3 == 0, "")
        .when(row_id % 300 < 5, "warm")
        .when(row_id % 300 == 5, "tepid")
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(300_000).select(
        user_id.alias("user_id"),
        F.when(row_id < 10, "only").alias("product_id"),
        F.create_map(F.lit("page_url"), row_id.cast("string")).alias(
            "event_properties"
        ),
    )
    actual = defaultdict(dict)
    for field, value, estimate, total in collect_tuples(audience.hot_keys(events_df)):
        actual[field, total][value] = estimate
    assert actual == {
        ("user_id", 300_000): {
            "": pytest.approx(100_000, abs=300),
            "warm": pytest.approx(3000, abs=300),
        },
        ("product_id", 10): {"only": 10},
    }
