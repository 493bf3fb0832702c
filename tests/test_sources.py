import gzip
import os
import tracemalloc
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from clickmill.session import ensure_checkpoint_dir, settings
from clickmill.sources import listing
from clickmill.sources.folders import (
    from_kafka,
    read_events,
    read_hour,
    read_lines,
    register_archive,
    scratch_database,
)
from clickmill.sources.listing import list_files
from clickmill.streaming.runtime import Replay
from tests.support import (
    at,
    collect_multiset,
    make_df,
    make_event_line,
    get_executed_plan,
    collect_tuples,
    list_visible_files,
    write_files,
)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    large_file_lines = [f"line {n}" if n % 7 else "" for n in range(3000)]
    files = {
        "shop 1/größe+%41.json": "a\n\nb",
        "shop/event_date=x/big.json": "\n".join(large_file_lines) + "\n",
    }
    root = write_files(tmp_path / "my landing", files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = collect_multiset(
            read_lines(spark, root), "file_path", "line_no", "producer", "line"
        )
    assert actual == Counter(
        (path, n + 1, path.split("/")[0], text)
        for path, content in files.items()
        for n, text in enumerate(content.splitlines())
    )


def test_read_events_enforces_declared_schema(spark, tmp_path):
    root = write_files(
        tmp_path, {"shop/a.json": '{"user_id": "u", "other": 1}\nnot json\n'}
    )
    events_df = read_events(spark, root)
    assert dict(events_df.dtypes)["event_properties"] == "map<string,string>"
    assert collect_tuples(
        events_df, "line_no", "user_id", "event_timestamp", "event_properties"
    ) == [(1, "u", None, ())]
    with pytest.raises(Exception, match="shop/a.json, line 2"):
        read_events(spark, root, strict=True).collect()


def test_listing_and_reading_include_hidden_files_and_skip_internal_files(
    spark, tmp_path
):
    data_paths = [
        "a/1.json",
        "a/_2.json",
        "a/.3.json",
        "_b/4.json",
        "_c=1/d/e/f/.5",
        ".6 [x].json",
    ]
    internal_paths = [
        "a/_SUCCESS",
        ".a.journal/_pending/x",
        "a/_temporary/0/x",
        "a/7._COPYING_",
    ]
    files = {path: f"{path}\n\n" for path in data_paths + internal_paths} | {
        "a/_empty": ""
    }
    root = write_files(tmp_path, files | {"a/_packed.gz": gzip.compress(b"packed")})
    os.utime(tmp_path / "a/.3.json", (at(5).timestamp(),) * 2)
    expected_paths = {*data_paths, "a/_empty", "a/_packed.gz"}
    assert collect_multiset(list_files(spark, root), "file_path") == {
        (path,): 1 for path in expected_paths
    }
    assert collect_multiset(list_files(spark, root, 1), "file_path", "size") == {
        (data_paths[-1], 13): 1
    }
    assert list_files(spark, f"{root}/absent").count() == 0

    lines_df = read_lines(spark, root)
    assert collect_multiset(lines_df, "file_path", "line_no", "line") == Counter(
        [
            *((path, 1, path) for path in data_paths),
            *((path, 2, "") for path in data_paths),
        ]
        + [("a/_packed.gz", 1, "packed")]
    )
    assert collect_multiset(
        lines_df.where(F.col("file_path") == "a/.3.json"), "arrived_at"
    ) == {(at(5),): 2}


def test_listing_memory_stays_bounded_as_file_count_grows(tmp_path):
    def measure_peak_bytes(n_files):
        for i in range(n_files):
            (tmp_path / f"{i:05d}.json").touch()
        tracemalloc.start()
        try:
            entries = listing._entries(LocalFileSystem(), str(tmp_path), "")
            assert sum(1 for _ in entries) == n_files
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.5 * measure_peak_bytes(15_000) > measure_peak_bytes(45_000)


def test_register_archive_discovers_new_partitions_and_supports_pruning(
    spark, tmp_path
):
    database = scratch_database(spark)
    for hour in ("05", "06"):
        root = write_files(
            tmp_path / "it's",
            {f"event_date=2025-03-08/hour={hour}/a.json": make_event_line()},
        )
        new_partitions = register_archive(spark, database, "events", root)
        assert new_partitions == [f"event_date=2025-03-08/hour={hour}"]
    assert register_archive(spark, database, "events", root) == []
    events_df = spark.table(f"{database}.events")
    assert collect_multiset(events_df, "hour", "user_id") == {
        ("05", "u1"): 1,
        ("06", "u1"): 1,
    }
    hour_df = events_df.where(
        (F.col("event_date") == date(2025, 3, 8)) & (F.col("hour") == "05")
    )
    assert "(1 paths)" in get_executed_plan(hour_df)


def test_read_hour_scans_only_requested_partition(spark, tmp_path):
    files = {
        f"event_date=2025-03-08/hour={hour}/a.json": f"{hour}\n\n"
        for hour in ("05", "06")
    }
    root = write_files(tmp_path, files)
    hour_df = read_hour(spark, root, date(2025, 3, 8), 5)
    assert len(hour_df.inputFiles()) == 1 and collect_tuples(hour_df) == [
        ("05",),
        ("",),
    ]
    assert read_hour(spark, root, date(2025, 3, 8), 7).count() == 0


def test_replay_delivers_all_rows_in_order(spark, tmp_path):
    replay = Replay(spark.range(90), F.floor(F.col("id") / 10), str(tmp_path), steps=5)
    step_stats = [
        spark.read.parquet(str(tmp_path / "arrived"))
        .agg(F.count("*"), F.max("id"))
        .first()
        for _ in replay
    ]
    assert len(step_stats) == 5 and step_stats[-1][0] == 90
    assert all(count == max_id + 1 and count % 10 == 0 for count, max_id in step_stats)


def test_from_kafka_converts_records_to_deliveries(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    assert collect_tuples(
        from_kafka(make_df(spark, schema, [(b"x", 1, 2, at(0))]))
    ) == [(1, 2, at(0), b"x")]


def test_checkpoints_use_configured_directory(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    ensure_checkpoint_dir(spark)
    assert spark.range(3).checkpoint().count() == 3
    assert list_visible_files(tmp_path) == []
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_configured_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)


def test_listing_of_unknown_size_is_not_broadcast(spark, tmp_path):
    root = write_files(tmp_path, {"shop/a.json": "a"})
    large_df = spark.range(10**9).select(F.col("id").cast("string").alias("file_path"))
    for depth in (None, 1, 2):
        listing_df = list_files(spark, root, depth)
        for files_df in (listing_df, listing_df.checkpoint().select("file_path")):
            assert "Broadcast" not in get_executed_plan(
                large_df.join(files_df, "file_path")
            )
