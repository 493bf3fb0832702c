import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

from clickmill.functions.columns import DAY_MS
from clickmill.plans.price_history import (
    load_prices,
    extract_price_observations,
    read_price_history,
)
from tests.support import collect_multiset, make_event, events, failing_rename


def make_price_event(product, timestamp_ms, price, **fields):
    fields["event_properties"] = {"price": price}
    return make_event(product_id=product, event_timestamp=timestamp_ms, **fields)


def reference_price_history(observations) -> Counter:
    prices, history = defaultdict(list), Counter()
    for product, timestamp_ms, price in observations:
        prices[product, timestamp_ms].append(Decimal(price))
    for product, keys in itertools.groupby(sorted(prices), lambda key: key[0]):
        periods = [
            list(group)
            for _, group in itertools.groupby(keys, lambda key: min(prices[key]))
        ]
        for period, next_period in itertools.zip_longest(periods, periods[1:]):
            n_observations = sum(len(prices[key]) for key in period)
            history[
                product,
                period[0][1],
                next_period and next_period[0][1],
                min(prices[period[0]]),
                n_observations,
            ] += 1
    return history


def test_late_arriving_data_splits_and_merges_periods_like_full_load(
    spark, tmp_path, many_slices
):
    rng, loaded_rows = random.Random(0), []
    timestamps = [day * 9 * DAY_MS + ms for day in range(8) for ms in (0, 1, 5_000_000)]
    for load_no in range(3):
        batch = [
            (rng.choice("abcdefgh"[: 4 + 2 * load_no]), rng.choice(timestamps), price)
            for price in rng.choices(["10", "10.00", "12.5", "1000"], k=70)
        ]
        assert load_prices(
            events(spark, [make_price_event(*row) for row in batch]),
            str(load_no),
            str(tmp_path),
        )
        loaded_rows += batch
        assert collect_multiset(
            read_price_history(spark, str(tmp_path))
        ) == reference_price_history(loaded_rows)


def test_load_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    history_path = str(tmp_path)
    batches = [[("a", 1, "10"), ("a", 3, "10")], [("a", 2, "20")]]
    first_df, second_df = (
        events(spark, [make_price_event(*row) for row in batch]) for batch in batches
    )
    assert load_prices(first_df, "first", history_path) and not load_prices(
        first_df, "first", history_path
    )
    with failing_rename(monkeypatch, "second"):
        load_prices(second_df, "second", history_path)
    assert collect_multiset(
        read_price_history(spark, history_path)
    ) == reference_price_history(batches[0])
    assert load_prices(second_df, "second", history_path)
    assert collect_multiset(
        read_price_history(spark, history_path)
    ) == reference_price_history(sum(batches, []))


def test_extracts_only_well_formed_prices_in_range(spark):
    prices = [
        "9.99",
        "1000.01",
        "12.345",
        " 12",
        "12\n",
        "1e2",
        "12.",
        None,
        "9" * 40,
        "0012.5",
    ]
    rows = [make_price_event("a", 1, price) for price in prices] + [
        make_price_event("", 1, "12"),
        make_price_event("a", None, "12"),
    ]
    rows += [
        make_price_event(None, 1, "12"),
        make_price_event("a", 1, "12", event_type="page_view"),
    ]
    assert collect_multiset(
        extract_price_observations(events(spark, rows)), "price"
    ) == {(Decimal("12.5"),): 1}
