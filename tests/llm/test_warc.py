"""All crawl data in these tests is synthetic."""

import gzip
import io
import random
import tracemalloc
from collections import Counter

import pytest

from clickmill.llm import warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    at,
    collect_multiset,
    make_df,
    get_executed_plan,
    collect_tuples,
    write_files,
)

URL = "http://example.org/a"
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_id, seconds, status, *http_headers, body=b"", url=URL, fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *http_headers, "", ""]).encode("latin-1")
        + body
    )
    warc_headers = [
        "WARC/1.1",
        *(
            ["WARC-Type: revisit", NOT_MODIFIED]
            if status == 304
            else ["warc-type: response"]
        ),
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {'soon' if seconds is None else f'{at(seconds):%Y-%m-%dT%H:%M:%SZ}'}",
        f"Content-Length: {len(block)}",
        *fields,
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def resolve_revisit_records(spark, records):
    records_df = make_df(
        spark, "record binary", [(raw_record,) for raw_record in records]
    )
    return warc.resolve_revisits(with_conflicting_columns(records_df))


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "<https://example.org:443/A/./b/../c#top>": "https://example.org/A/c",
        "https://example.org:80/a/b/..": "https://example.org:80/a/",
        "http://example.org/%7euser/%c3%a9%2f%": "http://example.org/~user/%C3%A9%2F%",
        "http://example.org/../a//b?z=1&utm_source=x&&a=2": "http://example.org/a//b?a=2&z=1",
        "http://example.org?gclid=1": "http://example.org/",
        "not a url": None,
        None: None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected])
    assert (
        dict(collect_tuples(urls_df.select("url", warc.canonical_url(urls_df.url))))
        == expected
    )


def test_only_permitted_headers_are_refreshed(spark):
    body = b"\xff\x00\r\n\r\n" * 400_000
    stored_headers = [
        'ETag: "1"',
        "Content-Type: text/html;",
        " charset=é",
        "Vary: a",
        "vary: b",
        "Age: 1",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Vary: c",
        "Content-Length: 0",
        "Content-Type: x",
        "Connection: close",
    ]
    records = [
        record("full", 0, 200, *stored_headers, body=body),
        record("again", 9, 304, *revisit_headers, url="HTTP://example.org:80/a#x"),
    ]
    (row,) = resolve_revisit_records(spark, records * 2).collect()
    assert (row.outcome, row.response_id, row.body) == ("resolved", "full", body)
    assert list(map(tuple, row.headers)) == [
        ("content-type", "text/html; charset=é"),
        ("age", "1"),
        ("etag", 'W/"1"'),
        ("vary", "c"),
    ]


def test_revisit_outcomes_with_ties_and_malformed_records(spark):
    etag_1 = 'ETag: "1"'
    etag_2 = 'ETag: "2"'
    last_modified = "Last-Modified: Mon"
    records = [
        record("a", 10, 200, etag_1, last_modified, body=b"a"),
        record("b", 10, 200, etag_1, last_modified, body=b"b"),
        record("error", 11, 404, etag_2),
        record("truncated", 12, 200, etag_2, fields=["WARC-Truncated: length"]),
        record("cut", 13, 200, etag_2, body=b"0123456789")[:-9],
        record("empty", 30, 200, etag_2),
        record("same time", 10, 304, etag_1),
        record("by tag", 20, 304, etag_1, "Last-Modified: Tue"),
        record("by date", 20, 304, last_modified),
        record("changed", 20, 304, etag_2, last_modified),
        record("bare", 20, 304),
        record("no block", 20, 304, fields=['WARC-Etag: "1"']).split(b"HTTP/")[0]
        + b"\r\n\r\n",
        record("later", 31, 304, etag_2),
        record("elsewhere", 20, 304, etag_1, url=f"{URL}/"),
        record("no date", None, 304, etag_1),
        record("no url", 20, 304, etag_1, url=""),
        *(
            None,
            b"",
            b"\xff\xfe\r\n\r\n",
            b"WARC/1.1\r\nContent-Length: 2147483647\r\n\r\n",
        ),
    ]
    assert set(
        collect_tuples(
            resolve_revisit_records(spark, records),
            "record_id",
            "outcome",
            "response_id",
            "body",
        )
    ) == {
        ("same time", "no_earlier_response", None, None),
        ("by tag", "resolved", "b", b"b"),
        ("by date", "resolved", "b", b"b"),
        ("changed", "validator_mismatch", "b", None),
        ("bare", "no_validator", "b", None),
        ("no block", "resolved", "b", b"b"),
        ("later", "resolved", "empty", b""),
        ("elsewhere", "no_earlier_response", None, None),
        ("no date", "unreadable", None, None),
        ("no url", "unreadable", None, None),
    }


@pytest.mark.parametrize("share_full", [0.004, 0.3])
def test_hot_url_across_range_partitions_matches_brute_force(
    spark, no_broadcasts, share_full
):
    rng = random.Random(1)
    fetches = [
        (
            rng.randrange(200),
            f"r{n}",
            rng.choice("aabbbbbbbbc"),
            rng.random() < share_full,
        )
        for n in range(1000)
    ]
    records = [
        record(
            record_id,
            seconds,
            200 if is_response else 304,
            'ETag: "1"',
            body=record_id.encode(),
            url=URL + page,
        )
        for seconds, record_id, page, is_response in fetches
    ]
    expected = Counter()
    for seconds, record_id, page, is_response in fetches:
        prior_responses = [
            fetch
            for fetch in fetches
            if fetch[2:] == (page, True) and fetch[0] < seconds
        ]
        if not is_response:
            expected[
                record_id, max(prior_responses)[1].encode() if prior_responses else None
            ] += 1
    assert (
        collect_multiset(resolve_revisit_records(spark, records), "record_id", "body")
        == expected
    )


def test_plain_and_gzipped_files_are_split_into_records(spark, tmp_path):
    records = [record(f"r{n}", n, 200, body=b"WARC/1.1\r\n\r\n" * n) for n in range(4)]
    files = {
        "a.warc": b"".join(records[:2]),
        "b/c.warc.gz": b"".join(map(gzip.compress, records)),
    }
    records_df = warc.read_warc(spark, write_files(tmp_path, files))
    assert collect_multiset(records_df, "record") == Counter(
        (raw_record,) for raw_record in records + records[:2]
    )
    with pytest.raises(Exception, match="cut.warc is damaged"):
        warc.read_warc(
            spark, write_files(tmp_path, {"cut.warc": records[3][:-9]})
        ).collect()


def test_records_round_trip_and_empty_directory_returns_no_rows(spark, tmp_path):
    assert warc.read_warc(spark, str(tmp_path)).count() == 0
    records = [record(f"r{n}", n, 200, body=bytes([n]) * 10**n) for n in range(8)]
    records_df = make_df(
        spark, "record binary", [(raw_record,) for raw_record in [*records, None]]
    ).repartition(12)
    warc.write_warc(records_df, str(tmp_path))
    assert collect_multiset(warc.read_warc(spark, str(tmp_path)), "record") == Counter(
        (raw_record,) for raw_record in records
    )


def test_streams_file_with_bounded_memory(tmp_path):
    gzip_member = gzip.compress(
        record("r", 0, 200, body=random.Random(0).randbytes(100_000))
    )
    (tmp_path / "large.warc.gz").write_bytes(gzip_member * 500)
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "rb") as file:
        assert sum(1 for _ in warc._split_warc_records(file)) == 500
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5_000_000


def split(content):
    return list(warc._split_warc_records(io.BufferedReader(io.BytesIO(content))))


@pytest.mark.parametrize("read_bytes", [1, 7, 200, 1 << 20])
def test_splitting_is_independent_of_read_and_gzip_member_boundaries(
    monkeypatch, read_bytes
):
    monkeypatch.setattr(warc, "_READ_BYTES", read_bytes)
    body = b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    records = [
        record(f"r{n}", n, 200, "Content-Length: 3", body=body * n) for n in range(5)
    ]
    archive = b"".join(records)
    for members in ([archive], records, [b"", archive[:30], b"", archive[30:], b""]):
        assert split(b"".join(map(gzip.compress, members))) == records
    assert split(b"\n" + archive) == records and split(b"") == []


def test_truncated_or_corrupt_archives_raise():
    raw_record = record("r", 0, 200, body=b"text")
    gzip_member = gzip.compress(raw_record)
    corrupt_archives = [
        *(raw_record + raw_record[:end] for end in range(1, len(raw_record) - 4)),
        *(gzip_member + gzip_member[:end] for end in range(1, len(gzip_member))),
        gzip_member[:-8] + bytes(4) + gzip_member[-4:],
        raw_record + b"stray text" + raw_record,
        raw_record.replace(b"Content-Length", b"Length"),
    ]
    for content in corrupt_archives:
        with pytest.raises((OSError, ValueError)):
            split(content)


def test_low_file_count_does_not_trigger_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc.broadcast_if_small, "__defaults__", (-1,))
    warc_dir = write_files(
        tmp_path, {"a.warc": record("r", 0, 200) + record("again", 1, 304)}
    )
    assert "Broadcast" not in get_executed_plan(
        warc.resolve_revisits(warc.read_warc(spark, warc_dir))
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisit_records(spark, []).collect() == []
