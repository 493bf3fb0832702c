"""Tests for model quality on holdout data and for model invariants on small inputs."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.functions.columns import HOUR_MS, to_millis
from clickmill.models import shoppers, traffic
from clickmill.schema import HOLDOUT_START
from tests.support import (
    START,
    START_MS,
    at,
    collect_multiset,
    make_event,
    events,
    make_df,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.1"


def test_purchase_model_auc_and_calibration_on_holdout(spark, tables):
    scored_df = shoppers.run_predict_purchase(spark, tables)
    sessions = scored_df.toPandas()
    pos_scores = sessions.score[sessions.purchased]
    neg_scores = np.sort(sessions.score[~sessions.purchased])
    negatives_below = (
        np.searchsorted(neg_scores, pos_scores, "left")
        + np.searchsorted(neg_scores, pos_scores, "right")
    ) / 2
    auc = negatives_below.mean() / len(neg_scores)
    assert auc > 0.68 and abs(sessions.score.mean() - sessions.purchased.mean()) < 0.02
    assert sessions.start_ms.min() >= to_millis(HOLDOUT_START)
    assert shoppers.evaluate_predictions(scored_df)["area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )


def test_saved_model_scores_sessions_from_first_event_only(spark, tmp_path):
    training_rows = [
        make_event(session_id=str(n), event_timestamp=n, event_type="page_view")
        for n in range(9)
    ]
    shoppers.PurchaseModel.fit(events(spark, training_rows), before=START).save(
        str(tmp_path / "model")
    )
    null_fields = {"user_id": None, "event_type": None, "event_properties": None}
    test_rows = [
        make_event(session_id="a", **null_fields),
        make_event(session_id="b", **null_fields),
    ]
    test_rows.append(make_event(session_id="b", event_timestamp=START_MS + 1))
    model = shoppers.PurchaseModel.load(spark, str(tmp_path / "model"))
    predictions = sorted(
        collect_tuples(
            model.score(shoppers.build_session_features(events(spark, test_rows))),
            "purchased",
            "score",
        )
    )
    assert [purchased for purchased, _ in predictions] == [False, True]
    assert 0 < predictions[0][1] == predictions[1][1] < 1


def test_recommendations_beat_popularity_baseline_on_holdout(spark, tables):
    query = f"""
        SELECT DISTINCT user_id, product_id, event_timestamp < {to_millis(HOLDOUT_START)}
        FROM raw_events
        WHERE event_type IN ('add_to_cart', 'purchase') AND user_id IS NOT NULL
            AND product_id IS NOT NULL AND event_timestamp IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, in_training in collect_tuples(run_sql(query, tables)):
        (train if in_training else holdout)[user].add(product)
    for user, _, product, score in sorted(
        collect_tuples(shoppers.run_recommend_products(spark, tables))
    ):
        recommendations[user].append((product, score))
    n_users = Counter(product for products in train.values() for product in products)
    popular = sorted(n_users, key=lambda product: (-n_users[product], product))

    hits = baseline_hits = 0
    assert recommendations.keys() == train.keys()
    for user, seen_products in train.items():
        products, scores = zip(*recommendations[user])
        assert len(set(products) - seen_products) == 10 and list(scores) == sorted(
            scores, reverse=True
        )
        hits += bool(holdout[user] & set(products))
        baseline_hits += bool(
            holdout[user] & set([p for p in popular if p not in seen_products][:10])
        )
    assert hits > 1.5 * baseline_hits > 0


def test_recommends_all_unseen_products_when_few_remain(spark):
    products_by_user = {"all": "abc", "some": "a", "": "ab"}
    rows = [
        make_event(user_id=user, product_id=p)
        for user, products in products_by_user.items()
        for p in products
    ]
    model = shoppers.Recommender(shoppers.build_interactions(events(spark, rows)))
    recommendations_df = model.recommend()
    assert sorted(
        collect_tuples(recommendations_df, "user_id", "place", "product_id")
    ) == [("", 1, "c"), ("some", 1, "b"), ("some", 2, "c")]
    holdout_df = make_df(
        spark,
        "user_id string, product_id string",
        [("some", "c"), ("", "z"), ("all", "a"), ("new", "a")],
    )
    assert model.hit_report(recommendations_df, holdout_df) == {
        "test_users": 2,
        "hits": 1,
        "baseline_hits": 1,
    }


def test_recommendations_are_independent_of_block_size(spark):
    rng = np.random.default_rng(0)
    pairs = {(f"u{rng.integers(12)}", f"p{rng.integers(30):02d}") for _ in range(90)}
    interactions_df = make_df(spark, "user_id string, product_id string", sorted(pairs))
    n_users = Counter(product for _, product in pairs)
    popular = sorted(n_users, key=lambda product: (-n_users[product], product))
    assert collect_multiset(
        shoppers.Recommender(interactions_df, block_size=4).most_popular(5)
    ) == Counter(
        (user, rank, product, n_users[product])
        for user in {user for user, _ in pairs}
        for rank, product in enumerate(
            [p for p in popular if (user, p) not in pairs][:5], 1
        )
    )
    assert shoppers.Recommender(interactions_df.limit(0)).recommend().collect() == []


def test_recommender_prunes_candidates_that_cannot_reach_top_k(spark):
    pairs = [
        (f"u{user}", f"p{product:03d}")
        for user in range(40)
        for product in range(user // 4)
    ]
    pairs += [("collector", f"p{product:03d}") for product in range(100)]
    interactions_df = make_df(spark, "user_id string, product_id string", pairs)
    model = shoppers.Recommender(interactions_df, block_size=16)
    recommendations = collect_multiset(model.most_popular(2), "user_id", "product_id")
    assert (
        recommendations["u4", "p001"] == recommendations["u39", "p010"] == 1
        and len(recommendations) == 2 * 36
    )
    assert model.n_scored < 37 * 100 / 2


def test_crawler_flags_agree_with_manual_review(spark, tables):
    rows = collect_tuples(traffic.run_crawler_review_agreement(spark, tables))
    confusion_matrix = Counter({(flagged, label): n for flagged, label, n in rows})
    assert confusion_matrix[True, "crawler"] > 4 * (
        confusion_matrix[False, "crawler"] + confusion_matrix[True, "person"]
    )


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(spark, tables):
    users = shoppers.run_segment_users(spark, tables).toPandas()
    features = np.log1p(users[["n_views", "n_carts", "n_purchases"]].to_numpy())
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() > 0.995
    assert (
        squared_distances.min(axis=1).sum()
        < 0.25 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_four_distinct_feature_vectors_produce_four_segments(spark):
    view_counts = {
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 400,
        **{f"same{n}": 1 for n in range(500)},
    }
    rows = [
        make_event(user_id=user, event_type="page_view")
        for user, n in view_counts.items()
        for _ in range(n)
    ]
    segment_sizes = collect_tuples(
        shoppers.describe_segments(shoppers.segment_users(events(spark, rows))),
        "n_users",
    )
    assert sorted(segment_sizes) == [(1,), (1,), (1,), (501,)]


def test_forecast_beats_constant_baseline(spark, tables):
    raw_events_df = spark.read.parquet(f"{tables}/raw_events.parquet")
    forecast_df = traffic.forecast_hourly_volume(raw_events_df, HOLDOUT_START)
    assert forecast_df.count() == 3 * 168
    for _, error, baseline_error in collect_tuples(
        traffic.compute_forecast_errors(forecast_df)
    ):
        assert error < 0.6 * baseline_error


def test_forecast_uses_only_training_window(spark):
    def make_purchases(*hours):
        return [make_event(event_timestamp=START_MS + hour * HOUR_MS) for hour in hours]

    rows = make_purchases(-168 + 5, -336 + 5, -504 + 5) + make_purchases(
        -505, 7, 7, 168
    )
    forecast_df = traffic.forecast_hourly_volume(events(spark, rows), at(0))
    assert forecast_df.count() == 504
    nonzero_df = forecast_df.where(F.col("n_actual") + F.col("forecast") > 0)
    assert collect_multiset(nonzero_df, "hour_start_ms", "n_actual", "forecast") == {
        (START_MS + 5 * HOUR_MS, 0, 1.0): 1,
        (START_MS + 7 * HOUR_MS, 2, 0.0): 1,
    }


def test_alerts_on_outage_and_surge_but_not_on_noise(spark):
    counts = np.random.default_rng(1).poisson(np.tile([5] * 8 + [80] * 16, 28))
    counts[504 + 40 : 504 + 43], counts[504 + 100] = 0, 60
    hourly_counts_df = make_df(
        spark, "hour bigint, n int", list(enumerate(counts.tolist(), -504))
    )
    views_df = hourly_counts_df.select(
        F.explode(F.array_repeat(F.lit("page_view"), "n")).alias("event_type"),
        (START_MS + F.col("hour") * HOUR_MS).alias("event_timestamp"),
    )
    alerts_df = traffic.detect_volume_anomalies(
        traffic.forecast_hourly_volume(views_df, START)
    )
    alerts_by_hour = {
        (ms - START_MS) // HOUR_MS: alert
        for ms, alert in collect_tuples(alerts_df, "hour_start_ms", "alert")
    }
    assert alerts_by_hour == {40: "drop", 41: "drop", 42: "drop", 100: "surge"}


def test_flags_fast_sessions_but_not_long_sessions_or_retry_storms(spark):
    def make_session(session_id, count, gap_ms):
        return [
            make_event(session_id=session_id, event_timestamp=START_MS + n * gap_ms)
            for n in range(count)
        ]

    rows = [
        row
        for n in range(40)
        for row in make_session(f"person{n}", 12, 20_000 + 1000 * n)
    ]
    rows += make_session("crawler", 900, 1000) + make_session("patient", 400, 45_000)
    rows += make_session("retries", 500, 0) + make_session("double click", 3, 100)
    events_df = events(spark, rows)
    scored_df = traffic.detect_crawlers(events_df)
    assert collect_tuples(scored_df.where(F.col("is_crawler")), "session_id") == [
        ("crawler",)
    ]
    assert (
        traffic.exclude_crawler_sessions(events_df, scored_df).count()
        == len(rows) - 900
    )
