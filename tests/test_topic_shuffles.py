"""Tests for how often topic data is shuffled, using synthetic payloads."""

import random

import pytest

from clickmill.schema import MESSAGE_SCHEMA
from clickmill.streaming import runtime
from tests.support import append, collect_multiset, make_deliveries_df

PAYLOAD_BYTES = 50_000


@pytest.mark.parametrize("max_rows", [0, 100])
def test_drops_only_exact_duplicates_regardless_of_broadcast_threshold(
    spark, monkeypatch, max_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", max_rows)
    duplicate_rows = [(0, 1, 0, b"a"), (None, 2, 0, None), (None, None, 0, b"c")] * 2
    deliveries_df = make_deliveries_df(
        spark, [*duplicate_rows, (0, 1, 0, b"other"), (0, 3, 0, b"a")]
    )
    assert collect_multiset(
        runtime._drop_duplicate_deliveries(deliveries_df, deliveries_df)
    ) == collect_multiset(deliveries_df.distinct())
