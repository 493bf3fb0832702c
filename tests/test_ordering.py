import random
from collections import Counter, defaultdict

import pytest

from clickmill.analytics.audience import connected_components
from clickmill.analytics.sales import repeat_rows
from clickmill.operators.messages import first_messages
from clickmill.operators.ordering import (
    SLICE_COLUMN,
    broadcast_if_small,
    with_running_max,
    exact_percentiles,
    range_partition_and_sort,
    number_rows,
    materialize_and_detect_skew,
)
from tests.support import (
    collect_multiset,
    make_deliveries_df,
    make_df,
    get_executed_plan,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("many_slices")


def generate_skewed_keys(rng, count):
    return rng.choices(["hot", "a", "b", "", None], weights=[12, 2, 1, 1, 1], k=count)


def test_hot_key_is_spread_across_partitions(spark):
    df = make_df(
        spark,
        "key string, n int",
        list(zip(generate_skewed_keys(random.Random(0), 700), range(700))),
    )
    partition_sizes = collect_multiset(
        range_partition_and_sort(df, ["key", "n"]), SLICE_COLUMN
    )
    assert len(partition_sizes) == 7 and max(partition_sizes.values()) < 200


def test_detects_skewed_keys_with_few_false_positives(spark):
    keys = ["hot"] * 500 + [None] * 100 + [str(n) for n in range(1000)]
    input_df = make_df(spark, "key string", [(key,) for key in keys])
    df, is_skewed = materialize_and_detect_skew(input_df, ["key"])
    unskewed_counts = collect_multiset(df.where(~is_skewed))
    skewed_counts = collect_multiset(df.where(is_skewed))
    assert unskewed_counts + skewed_counts == collect_multiset(input_df)
    assert (skewed_counts["hot",], skewed_counts[None,]) == (500, 100) and len(
        unskewed_counts
    ) > 950


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_are_numbered_across_partitions(spark, keys):
    rng = random.Random(1)
    rows = list(zip(generate_skewed_keys(rng, 500), rng.sample(range(10**6), 500)))
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key if keys else None].append((key, value))
    expected = [
        (*row, n, len(group))
        for group in groups.values()
        for n, row in enumerate(group)
    ]
    numbered_df = number_rows(
        make_df(spark, "key string, value int", rows), keys, ["value"], "n", "total"
    )
    assert collect_multiset(numbered_df, "key", "value", "n", "total") == Counter(
        expected
    )


@pytest.mark.parametrize("include_own", [True, False])
def test_running_max_propagates_across_blocks(spark, include_own):
    rng = random.Random(2)
    rows = [
        (key, time, time if rng.random() < 0.1 else None)
        for key in "ab"
        for time in rng.sample(range(-500, 500), 200)
    ]
    expected = {
        (key, time): max(
            (
                v
                for k, t, v in rows
                if k == key and v is not None and t < time + include_own
            ),
            default=None,
        )
        for key, time, _ in rows
    }
    df = make_df(spark, "key string, time bigint, value bigint", rows)
    running_max_df = with_running_max(
        df,
        ["key"],
        ["time"],
        "value",
        "latest",
        include_own=include_own,
        block_width=16,
    )
    assert {
        (k, t): v for k, t, v in collect_tuples(running_max_df, "key", "time", "latest")
    } == expected


def test_percentiles_are_exact_across_buckets(spark):
    rng = random.Random(3)
    values = [
        rng.choice([0, 5, rng.randrange(-(10**7), 10**7), 10**12]) for _ in range(400)
    ]
    samples = [*zip(generate_skewed_keys(rng, 400), values), ("single", 7)]
    histogram = [(*sample, count) for sample, count in Counter(samples).items()]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = Counter()
    for key in {key for key, _ in samples}:
        group = sorted(value for k, value in samples if k == key)
        expected[
            key,
            len(group),
            *(group[-(-len(group) * p // 100) - 1] for p in percentiles.values()),
        ] = 1
    histogram_df = make_df(spark, "key string, value bigint, n bigint", histogram)
    assert (
        collect_multiset(
            exact_percentiles(histogram_df, ["key"], "value", "n", percentiles)
        )
        == expected
    )


def test_rows_are_repeated_in_chunks(spark):
    df = make_df(spark, "key string, n bigint", [("a", 1), ("b", 10), ("c", 25)])
    assert collect_multiset(repeat_rows(df, "n", chunk=10)) == {
        ("a",): 1,
        ("b",): 10,
        ("c",): 25,
    }


def test_broadcasts_only_within_row_limit(spark):
    def get_join_plan(max_rows):
        return get_executed_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
        )

    assert "Broadcast" in get_join_plan(10) and "Broadcast" not in get_join_plan(9)


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 299))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]
    expected = (
        {n: 100 for n in range(101, 160)}
        | {n: 200 for n in range(201, 300)}
        | {2: 1, 3: 1}
    )
    assert collect_multiset(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == Counter(expected.items())


def test_first_messages_deduplicates_redeliveries(spark):
    rows = [(n % 3, n, n // 4, b"x") for n in range(100)] + [(0, 0, 0, b"x")] * 300
    expected = sorted(
        {(time, partition, offset) for partition, offset, time, _ in rows}
    )[:6]
    result_df = first_messages(make_deliveries_df(spark, rows), 6)
    assert sorted(
        collect_tuples(result_df, "message_no", "partition_id", "message_offset")
    ) == [
        (n + 1, partition, offset) for n, (_, partition, offset) in enumerate(expected)
    ]
