"""All malformed lines in this module are synthetic test data."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickmill.plans import end_to_end, transform
from clickmill.plans.landing import (
    produce_landing_files,
    publish_json,
    salvage_lines,
    split_landing,
)
from clickmill.plans.transform import process_events
from clickmill.schema import ACTION_SCHEMA
from clickmill.sources.folders import scratch_database
from tests import plain
from tests.support import (
    START_MS,
    append,
    at,
    collect_multiset,
    make_event,
    events,
    failing_rename,
    make_df,
    make_landing_df,
    make_event_line,
    get_executed_plan,
    read_processed,
    collect_tuples,
    list_visible_files,
    write_files,
)

RUN_TIME = datetime(2025, 4, 1, 2, tzinfo=UTC)
DAY_SECONDS = 86_400


def read_all_lines(directory):
    return [
        line
        for name in list_visible_files(directory)
        for line in (directory / name).read_text().splitlines()
    ]


def with_failing_column(df, column):
    return df.withColumn(column, F.raise_error(F.lit("disk full")).cast("string"))


def test_producer_appends_files_and_quarantines_incomplete_actions(spark, tmp_path):
    rows = [
        (1, at(0.0019), 7, "purchase", 3, "s", Decimal("20.005")),
        (2, at(1), 7, "page_view", 3, "s", Decimal("5")),
        (3, at(2), None, "purchase", 3, "s", None),
    ]
    landing_dir = tmp_path / "shop"
    quarantine_dir = str(tmp_path / "aside")
    for _ in range(2):
        files_before = list_visible_files(landing_dir)
        counts = produce_landing_files(
            make_df(spark, ACTION_SCHEMA, rows),
            str(landing_dir),
            quarantine_dir,
            "U",
            "P",
        )
        assert counts == {"produced": 2, "set_aside": 1}
        assert set(files_before) < set(list_visible_files(landing_dir))
    assert all(
        name.endswith(".json") and "/" not in name
        for name in list_visible_files(landing_dir)
    )
    common_fields = {"user_id": "U7", "session_id": "s"}
    assert [json.loads(line) for line in read_all_lines(landing_dir)] == 2 * [
        make_event(
            **common_fields,
            event_timestamp=START_MS + 1,
            product_id="P3",
            event_properties={"price": "20.0"},
        ),
        {
            **common_fields,
            "event_timestamp": START_MS + 1000,
            "event_type": "page_view",
            "event_properties": {},
        },
    ]


def test_publish_json_omits_null_fields_but_keeps_null_properties(spark, tmp_path):
    rows = [
        make_event(user_id=None, event_properties=None),
        make_event(event_properties={"a": None, "ü": " "}),
    ]
    assert publish_json(events(spark, rows), "clicks", str(tmp_path)) == {"sent": 2}
    published = [
        json.loads(value)
        for _, value in collect_tuples(spark.read.parquet(str(tmp_path)))
    ]
    event_without_user = {
        key: value
        for key, value in make_event(event_properties={}).items()
        if key != "user_id"
    }
    assert sorted(published, key=len) == [event_without_user, rows[1]]


def test_failed_publish_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        publish_json(
            with_failing_column(events(spark, [make_event()]), "user_id"),
            "clicks",
            str(tmp_path),
        )
    assert list_visible_files(tmp_path) == []


def test_validation_splits_lines_and_counts_by_status(spark, tmp_path):
    valid_line = f" {make_event_line(extra=1)}\t"
    landing_df = make_landing_df(
        spark, [valid_line, "", make_event_line(event_type="x"), valid_line]
    )
    counts = split_landing(landing_df, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert counts == {"ok": 2, "malformed": 1, "unknown_type": 1}
    assert read_all_lines(tmp_path / "good") == [valid_line, valid_line]
    assert sorted(
        collect_tuples(spark.read.json(str(tmp_path / "bad")), "line_no", "reason")
    ) == [(2, "malformed"), (3, "unknown_type")]


def test_salvage_recovers_only_complete_events_from_start_of_line(spark, tmp_path):
    valid_line = make_event_line(note="}]{", big=10**30)
    lines = [
        valid_line,
        f"{valid_line}{valid_line} ",
        f" [{valid_line} , 7,[{valid_line}],{valid_line}]{valid_line}",
        f"{valid_line}, {valid_line}",
        f"{valid_line}{valid_line[:-1]}",
        f"[{valid_line},]",
        f"x{valid_line}",
        f"[{valid_line}, NaN]",
        "",
    ]
    counts = salvage_lines(
        make_landing_df(spark, lines), str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert counts == {"examined": 8, "rescued": 7, "quarantined": 7}
    assert all(name.endswith(".json") for name in list_visible_files(tmp_path / "good"))
    recovered_events = [json.loads(line) for line in read_all_lines(tmp_path / "good")]
    origins = [tuple(event.pop("_origin").values())[1:] for event in recovered_events]
    assert sorted(origins) == [(2, 1), (2, 2), (3, 1), (3, 4), (3, 5), (4, 1), (5, 1)]
    assert recovered_events == [json.loads(valid_line)] * 7
    quarantined_lines = [
        json.loads(line)["line"] for line in read_all_lines(tmp_path / "bad")
    ]
    assert sorted(quarantined_lines) == sorted(lines[2:])


def test_transform_runs_in_single_jvm_stage_and_prunes_columns(spark, data_dir):
    plan = get_executed_plan(
        process_events(spark.read.parquet(f"{data_dir}/sf0.001/raw_events.parquet"))
    )
    assert not any(
        token in plan for token in ("Exchange", "Python", "session_id", "archived_at")
    )


def test_transform_appends_partitions_with_one_processing_timestamp_per_run(
    spark, tmp_path
):
    rows = [
        make_event(),
        make_event(event_type="video/play"),
        make_event(event_type="", event_timestamp=None),
    ]
    append(events(spark, rows), tmp_path / "raw")
    database = scratch_database(spark)
    output_dir = tmp_path / "processed"
    spark.catalog.createTable(f"{database}.raw", str(tmp_path / "raw"), "parquet")
    transform.transform_table(
        spark, "nightly", database, "raw", str(output_dir), RUN_TIME
    )
    assert (
        "event_type=purchase/processing_date=2025-04-01"
        in list_visible_files(output_dir)[1]
    )
    assert collect_multiset(read_processed(spark, str(output_dir))) == {
        (
            "u1",
            "2025-03-08 23:00:00",
            "purchase",
            "p1",
            RUN_TIME,
            12.5,
            RUN_TIME.date(),
        ): 1,
        (
            "u1",
            "2025-03-08 23:00:00",
            "video/play",
            "p1",
            RUN_TIME,
            None,
            RUN_TIME.date(),
        ): 1,
        ("u1", None, None, "p1", RUN_TIME, None, RUN_TIME.date()): 1,
    }
    started_at = datetime.now(UTC)
    transform.transform_table(spark, "nightly", database, "raw", str(output_dir))
    timestamp_counts = collect_multiset(
        read_processed(spark, str(output_dir)), "processing_timestamp"
    )
    assert (
        list(timestamp_counts.values()) == [3, 3]
        and max(timestamp_counts)[0] >= started_at
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    rows = [make_event(archived_at=at(day * DAY_SECONDS)) for day in range(3)]
    stale_event = make_event(archived_at=at(DAY_SECONDS), event_type="withdrawn")
    transform.backfill(
        events(spark, [*rows, stale_event]), str(tmp_path), run_time=RUN_TIME
    )
    unaffected_files = [
        name for name in list_visible_files(tmp_path) if "2025-03-09" not in name
    ]
    rerun_time = RUN_TIME.replace(day=2)
    day = date(2025, 3, 9)
    for _ in range(2):
        transform.backfill(events(spark, rows), str(tmp_path), day, day, rerun_time)
        processed_df = read_processed(spark, str(tmp_path))
        assert sorted(
            collect_tuples(processed_df, "processing_date", "processing_timestamp")
        ) == [
            (date(2025, 3, 8), RUN_TIME),
            (day, rerun_time),
            (date(2025, 3, 10), RUN_TIME),
        ]
    assert set(unaffected_files) < set(list_visible_files(tmp_path))


def test_partially_failed_backfill_preserves_existing_partitions(
    spark, tmp_path, monkeypatch
):
    events_df = events(
        spark, [make_event(archived_at=at(n * DAY_SECONDS)) for n in range(3)]
    )
    output_dir = str(tmp_path)
    transform.backfill(events_df, output_dir, run_time=RUN_TIME)
    files_before = list_visible_files(tmp_path)
    with failing_rename(
        monkeypatch, f"{output_dir}/event_type=purchase/processing_date=2025-03-09"
    ):
        transform.backfill(events_df, output_dir, run_time=RUN_TIME.replace(day=2))
    assert list_visible_files(tmp_path) == files_before
    assert collect_multiset(
        read_processed(spark, output_dir), "processing_timestamp"
    ) == {(RUN_TIME,): 3}


def test_upsert_is_idempotent_and_atomic(spark, tmp_path):
    def make_archived_event(seconds, price, **fields):
        return make_event(
            archived_at=at(seconds), event_properties={"price": price}, **fields
        )

    null_keys = {"user_id": None, "event_timestamp": None}
    first_load_df = events(
        spark,
        [
            make_archived_event(0, "1"),
            make_archived_event(0, "2"),
            make_archived_event(5, "9", **null_keys),
        ],
    )
    second_load_df = events(
        spark,
        [
            make_archived_event(9, None),
            make_archived_event(1, "3", **null_keys),
            make_archived_event(9, "4", event_timestamp=0),
        ],
    )
    table_dir = str(tmp_path)
    columns = "event_timestamp", "price", "n_copies", "first_load", "last_load"
    assert transform.upsert_events(first_load_df, 1, table_dir)
    with pytest.raises(Exception, match="disk full"):
        transform.upsert_events(
            with_failing_column(second_load_df, "session_id"), 2, table_dir
        )
    assert collect_multiset(
        transform.event_table(spark, table_dir).read(), *columns
    ) == {(START_MS, "2", 2, 1, 1): 1, (None, "9", 1, 1, 1): 1}
    assert transform.upsert_events(
        second_load_df, 2, table_dir
    ) and not transform.upsert_events(second_load_df, 2, table_dir)
    assert collect_multiset(
        transform.event_table(spark, table_dir).read(), *columns
    ) == {(START_MS, None, 3, 1, 2): 1, (None, "9", 2, 1, 2): 1, (0, "4", 1, 2, 2): 1}


def test_pipeline_rerun_processes_only_pending_data(spark, tmp_path, monkeypatch):
    duplicate_key_line = make_event_line().replace(
        '{"price"', '{"price": "99", "price"'
    )
    landing_dir = write_files(
        tmp_path / "landing",
        {"shop/a.json.tmp": f"{duplicate_key_line}\n{make_event_line(user_id=7)}\n"},
    )
    lake = end_to_end.LakePaths(str(tmp_path / "lake"))
    database = scratch_database(spark)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "register_archive", raise_interrupt)
        end_to_end.landing_to_processed(spark, landing_dir, lake, database)
    write_files(
        tmp_path / "landing", {"shop/b.json": make_event_line(event_timestamp=0)}
    )
    for _ in range(2):
        counts = end_to_end.landing_to_processed(spark, landing_dir, lake, database)
        assert counts == {"archived": 2, "quarantined": 1, "processed": 2}
    assert sorted(
        collect_tuples(
            read_processed(spark, lake.processed), "event_timestamp", "price"
        )
    ) == [("1970-01-01 00:00:00", 12.5), ("2025-03-08 23:00:00", 12.5)]
