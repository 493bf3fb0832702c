"""All malformed lines in this module are synthetic test data."""

import json
from datetime import date, timedelta

from clickmill.operators import audits
from clickmill.schema import LANDED_LINE_SCHEMA, LINE_ORIGIN_SCHEMA
from tests.support import (
    START_MS,
    at,
    collect_multiset,
    make_event,
    make_df,
    make_landing_df,
    make_event_line,
    collect_tuples,
)

PARTITION_PATH = "event_date=2025-03-08/hour=23"


def make_archive_df(spark, files):
    rows = [
        (path, n + 1, line)
        for path, lines in files.items()
        for n, line in enumerate(lines)
    ]
    return make_df(spark, f"{LINE_ORIGIN_SCHEMA}, line string", rows)


def test_verify_archive_reports_zeros_for_producer_missing_from_one_side(spark):
    archive_df = make_archive_df(
        spark,
        {
            f"other/{PARTITION_PATH}/a.json": ["x"] * 6,
            f"other/{PARTITION_PATH}/b.json": [""],
        },
    )
    assert sorted(
        collect_tuples(audits.verify_archive(make_landing_df(spark, ["x"]), archive_df))
    ) == [
        ("other", 0, 0, 2, 7, 1, 1, 1, 1, False),
        ("shop", 1, 1, 0, 0, 0, 0, 0, 0, False),
    ]


def test_audit_partitions_detects_lines_in_wrong_date_or_hour(spark):
    timestamps = [START_MS, START_MS - 1, START_MS + 86_400_000, -1, 1.5]
    archive_df = make_archive_df(
        spark,
        {
            f"shop/{PARTITION_PATH}/a.json": [
                make_event_line(event_timestamp=t) for t in timestamps
            ]
        },
    )
    assert collect_tuples(audits.audit_partitions(archive_df)) == [
        (date(2025, 3, 8), "23", 1, 5, 2, 2)
    ]


def test_replaying_reported_lines_recovers_all_lost_events(spark):
    null_user_line = make_event_line(user_id=None)
    reformatted_json = json.dumps(
        dict(reversed(make_event(event_properties={}).items())), indent=0
    )
    landing_df = make_landing_df(
        spark,
        [
            make_event_line(),
            null_user_line,
            make_event_line(),
            make_event_line(),
            null_user_line,
            "{",
            make_event_line(user_id="u2"),
        ],
    )
    archived_lines = [
        reformatted_json.replace("\n", " "),
        make_event_line(user_id=7),
        make_event_line(user_id="u2"),
        make_event_line(user_id="u2"),
    ]
    archive_df = make_archive_df(
        spark, {f"shop/{PARTITION_PATH}/a.json": archived_lines}
    )
    assert collect_multiset(
        audits.find_lost_events(landing_df, archive_df), "user_id", "problem"
    ) == {
        ("u1", "lost"): 1,
        (None, "lost"): 1,
        ("u2", "surplus"): 1,
    }
    replay_df = audits.lines_to_replay(landing_df, archive_df)
    assert sorted(collect_tuples(replay_df, "line_no")) == [(3,), (4,), (5,)]
    repaired_df = archive_df.unionByName(replay_df.select(*archive_df.columns))
    assert collect_tuples(
        audits.find_lost_events(landing_df, repaired_df), "problem"
    ) == [("surplus",)]


def test_audit_offsets_detects_gaps_within_and_across_blocks(spark):
    block_size = 1 << 20
    offsets = [5, 5, 6, 9, block_size - 1, block_size, 2**32 + 1, 2**32 + 1]
    rows = [("t", 0, offset) for offset in offsets] + [("t", 1, 7)]
    deliveries_df = make_df(
        spark, "topic string, partition_id bigint, message_offset bigint", rows
    )
    assert sorted(collect_tuples(audits.audit_offsets(deliveries_df))) == [
        ("t", 0, 8, 6, 5, 2**32 + 1, 3, 2**32 - 9, 2**32 - block_size),
        ("t", 1, 1, 1, 7, 7, 0, 0, 0),
    ]


def test_landing_silences_ignores_gap_equal_to_threshold(spark):
    arrival_seconds = [0, 300, 600.0015, 600.0015, 601]
    rows = [
        ("shop/a.json", n, "shop", at(seconds), "")
        for n, seconds in enumerate(arrival_seconds)
    ]
    gaps_df = audits.landing_silences(
        make_df(spark, LANDED_LINE_SCHEMA, rows), timedelta(seconds=300)
    )
    assert collect_tuples(gaps_df) == [("shop", at(300), at(600.0015), 300_001, 2)]
