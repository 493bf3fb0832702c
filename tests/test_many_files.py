"""Tests for archives with many small files. The edge-case byte sequences are synthetic."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from clickmill.operators import ordering
from clickmill.sources.folders import (
    discover_files,
    read_file_lines,
    with_line_numbers,
    read_lines,
    scan_lines,
)
from tests.support import (
    at,
    collect_multiset,
    make_event_line,
    get_shuffle_write_bytes,
    write_files,
)

PARTITION_PATH = "shop/event_date=2025-03-08/hour=01"
LAPSED = make_event_line(user_id="gone", event_timestamp=5)
ACTIVE = make_event_line(user_id="active")


def test_only_large_or_compressed_files_use_file_index(spark, tmp_path):
    contents = [b"", b"a", b"\n", b"a\r\nb\rc\r\r\n", b"\xff\x85\x0b\x0c\xc3\xa9\n"]
    contents += [
        b"\xef\xbb\xbf" * n + line_ending
        for n in (1, 2)
        for line_ending in (b"", b"\n")
    ]
    small_files = {
        f"shop/{'_' * (n % 2)}{n}.json": content for n, content in enumerate(contents)
    }
    indexed_files = {
        "large.json": b"x" * (1 << 22) + b"\ny",
        "packed.json.gz": gzip.compress(b"a\nb"),
    }
    root = write_files(tmp_path, small_files | indexed_files)
    assert {
        path.rpartition("/")[2] for path in scan_lines(spark, root).inputFiles()
    } == set(indexed_files)
    columns = "file_path", "line_no", "producer", "arrived_at", F.md5("line")
    expected_df = with_line_numbers(read_file_lines(discover_files(spark, root)))
    assert collect_multiset(read_lines(spark, root), *columns) == collect_multiset(
        expected_df, *columns
    )


def test_small_file_lines_are_numbered_without_shuffle(
    spark, tmp_path, many_slices, monkeypatch
):
    # Simulate a directory whose file listing is too large to broadcast.
    monkeypatch.setattr(ordering, "broadcast_if_small", lambda df: df)
    files = {
        f"shop/{n}.json": random.Random(n).randbytes(10_000).hex() for n in range(50)
    }
    root = write_files(tmp_path, files | {"shop/other.log": "a\nb"})
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert collect_multiset(
        read_lines(spark, root), "file_path", "line_no", "line"
    ) == Counter(
        [(path, 1, text) for path, text in files.items()]
        + [("shop/other.log", 1, "a"), ("shop/other.log", 2, "b")]
    )
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < len("".join(files.values())) / 10
    )


@pytest.mark.parametrize("names", [["a.json"], ["b.log"], ["a.json", "b.log"]])
def test_duplicate_and_empty_lines_keep_line_numbers_after_append(
    spark, tmp_path, names
):
    lines = ["x", "", "x", "null", ""]
    files = {name: "\n".join(lines) + "\n" for name in names}
    lines_df = read_lines(
        spark, write_files(tmp_path, files | {f"empty-{names[0]}": ""})
    )
    write_files(tmp_path, {name: f"{text}later\n" for name, text in files.items()})
    assert lines_df.columns == [
        "file_path",
        "arrived_at",
        "line",
        "producer",
        "line_no",
    ]
    assert collect_multiset(lines_df, "file_path", "line_no", "line") == Counter(
        (name, line_no, line) for name in names for line_no, line in enumerate(lines, 1)
    )
