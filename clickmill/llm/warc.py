"""Read web archives (WARC, ISO 28500) and reconstruct the content of not-modified revisits.

When a server returns 304, the crawler stores a revisit record without a body. The page is
reconstructed from the latest earlier full response for the same URL, provided the validators
match, and updated with the headers that a 304 may refresh (RFC 9110, 15.4.5; RFC 9111, 4.3.4).

The as-of join sorts only headers and uses equal-sized range partitions to handle skew: a URL with
a third of the records is spread over a third of the tasks. Only the bodies that a revisit needs
are shuffled.
"""

import io
import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.operators.ordering import broadcast_if_small
from clickmill.publishing import Storage
from clickmill.session import ensure_checkpoint_dir
from clickmill.sources.listing import list_files, resolve_arrow_filesystem

# Headers that a 304 may update. The others describe the stored body or are connection-specific.
REFRESHED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters that identify a campaign or a click, not a page.
TRACKING_PARAMETER = "(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|$)"

_BLANK_LINE = "\r\n\r\n"
_BATCH_BYTES = 1 << 22
_READ_BYTES = 1 << 20
_AS_GZIP = 16 + zlib.MAX_WBITS

_WARC_HEAD = re.compile(rb"\s*+(WARC/.*+\n(?:[ \t\r]*+\S.*+\n)*+[ \t\r]*+\n)")
_CONTENT_LENGTH = re.compile(rb"\n(?i:content-length):[ \t]*+([0-9]++)[ \t\r]*+\n")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plain or gzipped WARC files under `folder` as one (file, record) row per record.

    Executors list and stream the files, so memory usage scales with the largest record rather
    than the file size. A corrupt file fails the job with an error that names the file. An empty
    folder produces an empty DataFrame.
    """
    uri = Storage(spark, folder).uri(folder)

    def build_batch(path: str, records: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"file": [path] * len(records), "record": records})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_filesystem(uri)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as file:
                records, n_bytes = [], 0
                try:
                    for record in _split_warc_records(
                        io.BufferedReader(file, _READ_BYTES)
                    ):
                        records.append(record)
                        if (n_bytes := n_bytes + len(record)) >= _BATCH_BYTES:
                            yield build_batch(path, records)
                            records, n_bytes = [], 0
                except (OSError, ValueError) as error:
                    raise ValueError(
                        f"{path} is damaged or unreadable: {error}"
                    ) from error
                if records:
                    yield build_batch(path, records)

    files_df = list_files(spark, folder).where(
        F.col("file_path").rlike(r"\.warc(\.gz)?\z")
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    return (
        files_df.repartition(n_partitions)
        .checkpoint()
        .mapInArrow(read_partition, "file string, record binary")
    )


def write_warc(records_df: DataFrame, folder: str) -> None:
    """Write one WARC file per partition to a new `folder`, with one gzip member per `record`.

    Files are renamed into place once complete, and a retried task overwrites its own output.
    """
    storage = Storage(records_df.sparkSession, folder)
    if storage.names(folder):
        raise FileExistsError(f"{folder} already holds files")
    storage.make_folder(folder)
    uri = storage.uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), task_context = (
            resolve_arrow_filesystem(uri),
            TaskContext.get(),
        )
        path = f"{base_path}/part-{task_context.partitionId():05d}.warc.gz"
        temp_path = f"{path}.{task_context.taskAttemptId()}._COPYING_"
        with filesystem.open_output_stream(temp_path, None, _READ_BYTES) as file:
            for batch in batches:
                for record in batch["record"].drop_null():
                    file.write(zlib.compress(record.as_py(), 1, _AS_GZIP))
                yield pa.record_batch({"n_records": [batch.num_rows]})
        filesystem.move(temp_path, path)

    records_df.select("record").mapInArrow(
        write_partition, "n_records long"
    ).write.save(None, "noop", "append")


def _split_warc_records(stream: io.BufferedReader) -> Iterator[bytes]:
    # Each record is a separate gzip member, and Arrow opens members much faster than Python does.
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = pa.CompressedInputStream(stream, "gzip")
    buffer, terminator = b"", _BLANK_LINE.encode()
    while chunk := stream.read(_READ_BYTES):
        buffer, end = buffer + chunk, 0
        while header_match := _WARC_HEAD.match(buffer, end):
            if not (length_match := _CONTENT_LENGTH.search(header_match[1])):
                raise ValueError("a record has no length")
            if (end := header_match.end() + int(length_match[1])) > len(buffer):
                buffer += stream.read(end - len(buffer))
            if end > len(buffer):
                raise ValueError("a record has no end")
            yield buffer[header_match.start(1) : end] + terminator
        buffer = buffer[end:].lstrip()
        if not b"WARC/".startswith(buffer[:5]):
            break
    if buffer:
        raise ValueError("a record has no whole header")


def canonical_url(url: Column) -> Column:
    """Return the canonical form of `url`, or null if it is not an absolute URL.

    Lowercases the scheme and host, and normalizes percent-encoding and dot segments per RFC 3986.
    Removes the default port, fragment and tracking parameters, and sorts the remaining parameters.
    """
    url_pattern = r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*://[^/?#\s>]+)([^?#>]*)\??([^#>]*)"
    origin, path, query = (
        F.regexp_extract(F.rtrim(url), url_pattern, n) for n in (1, 2, 3)
    )

    def normalize_escapes(text: Column) -> Column:
        def normalize_chunk(chunk: Column) -> Column:
            escape = chunk.substr(1, 3)
            suffix = F.substr(chunk, F.lit(4))
            unreserved_pattern = "(?i)^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
            return (
                F.when(
                    chunk.rlike(unreserved_pattern),
                    F.concat(F.url_decode(escape), suffix),
                )
                .when(chunk.startswith("%"), F.concat(F.upper(escape), suffix))
                .otherwise(chunk)
            )

        chunks = F.regexp_extract_all(text, F.lit("%[^%]*|[^%]+"), 0)
        return F.array_join(F.transform(chunks, normalize_chunk), "")

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.array_append(acc, segment))
        )

    origin = F.regexp_replace(
        F.lower(origin), "^(http:.*):80$|^(https:.*):443$", "$1$2"
    )
    path = F.regexp_replace(normalize_escapes(path), r"^$|(?<=/\.|/\.\.)$", "/")
    segments = F.regexp_extract_all(path, F.lit("/[^/]*"), 0)
    path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), ""
    )
    query_params = F.filter(
        F.split(normalize_escapes(query), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(query_params), "&"), "^(?=.)", "?"
    )
    return F.when(url.rlike(url_pattern), F.concat(origin, path, query))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each `record` into WARC fields, HTTP status and headers, and body offset and length.

    `capture` is a digest of the entire record. Header names are lowercased. The validators, etag
    and last_modified, fall back to the WARC fields to support revisits stored without HTTP
    headers. Missing or malformed values are null.
    """
    record_text = F.col("record").cast("string")

    def get_warc_field(name: str) -> Column:
        pattern = rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\s])"
        return F.get(F.regexp_extract_all("warc_head", F.lit(pattern), 1), 0)

    def get_http_header(name: str) -> Column:
        return F.get(
            F.filter("headers", lambda header: header["name"] == name), 0
        ).value

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(F.lower(name).alias("name"), value.alias("value"))

    block_start = F.col("block_start")
    body_start = F.col("body_start")
    block_end = F.try_add(block_start, get_warc_field("Content-Length").try_cast("int"))
    warc_head = F.col("record").substr(F.lit(1), block_start - 4).cast("string")
    http_head = F.col("record").substr(block_start + 1, body_start - block_start - 4)
    unfolded_headers = F.regexp_replace("http_head", r"\r\n[ \t]+", " ")
    status = F.regexp_extract(
        "http_head", r"^HTTP/[0-9.]+ ([0-9]{3})\b[^\r\n]*(?:\r\n|\z)", 1
    )
    is_partial = get_warc_field("WARC-(?:Truncated|Segment-Number)").isNotNull()
    header_lines = F.regexp_extract_all(
        unfolded_headers, F.lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1
    )
    return (
        records_df.select(
            "record",
            (F.octet_length(F.substring_index(record_text, _BLANK_LINE, 1)) + 4).alias(
                "block_start"
            ),
            (F.octet_length(F.substring_index(record_text, _BLANK_LINE, 2)) + 4).alias(
                "body_start"
            ),
        )
        .withColumn("warc_head", F.make_valid_utf8(warc_head))
        .withColumn("http_head", F.decode(http_head, "ISO-8859-1"))
        .select(
            _capture_digest().alias("capture"),
            get_warc_field("WARC-Record-ID").alias("record_id"),
            F.lower(get_warc_field("WARC-Type")).alias("type"),
            get_warc_field("WARC-Target-URI").alias("url"),
            get_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
            get_warc_field("WARC-Profile").alias("profile"),
            get_warc_field("WARC-Etag").alias("etag"),
            get_warc_field("WARC-Last-Modified").alias("last_modified"),
            status.try_cast("int").alias("status"),
            F.transform(header_lines, parse_header).alias("headers"),
            body_start,
            (block_end - body_start).alias("body_length"),
            (~is_partial & block_end.between(body_start, F.length("record"))).alias(
                "is_whole"
            ),
        )
        .withColumn("etag", F.coalesce(get_http_header("etag"), "etag"))
        .withColumn(
            "last_modified",
            F.coalesce(get_http_header("last-modified"), "last_modified"),
        )
    )


def _capture_digest() -> Column:
    return F.unhex(F.sha2("record", 256)).substr(1, 16)


def resolve_revisits(
    records_df: DataFrame, refreshed_headers: Sequence[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Resolve the not-modified WARC revisits in the `record` column, returning one row for each.

    Each revisit is matched to the latest complete, strictly earlier 200 response with the same
    canonical URL. Ties are broken by the highest record ID. `outcome` is one of:

    - `resolved`: the ETags match under weak comparison or, if either is missing, the Last-Modified
      values match. Only these rows include the response's `body` and the merged `headers`.
    - `validator_mismatch`: the validators differ, so the version the crawler saw is not archived.
    - `no_validator`: neither validator is present on both records.
    - `no_earlier_response`: no eligible response precedes the revisit.
    - `unreadable`: the revisit's URL or date is missing or invalid.

    Records are deduplicated. Null and unrelated records are skipped, other columns are ignored,
    and empty input produces empty output.
    """
    ensure_checkpoint_dir(records_df.sparkSession)
    is_response = F.col("type") == "response"
    is_full_response = is_response & (F.col("status") == 200) & F.col("is_whole")
    is_not_modified = F.col("profile").endswith("/server-not-modified") | (
        F.col("status") == 304
    )
    has_join_keys = (
        F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    )

    # The first checkpoint avoids rescanning the archive when sampling range boundaries. The second
    # pins the partition assignment. On equal timestamps, revisits sort before responses.
    sort_keys = ["captured_at", is_response, "record_id", "capture"]
    timeline_df = (
        parse_records(records_df)
        .withColumn("canonical_url", canonical_url(F.col("url")))
        .checkpoint()
        .where(
            (is_full_response & has_join_keys)
            | ((F.col("type") == "revisit") & is_not_modified)
        )
        .drop("profile", "status", "is_whole")
        .dropDuplicates(["capture"])
        .repartitionByRange("canonical_url", *sort_keys)
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )

    # Only a partition's last response can match in a later partition, and only for that partition's
    # first URL. Two boundary rows per partition are therefore enough to join across partitions.
    content_cols = "etag", "last_modified", "headers", "body_start", "body_length"
    response = F.struct("captured_at", "record_id", "capture", *content_cols)
    last_response = F.max(
        F.when(is_response, F.struct("canonical_url", response.alias("leaving")))
    )
    first_url = F.min("canonical_url")
    boundaries_df = timeline_df.groupBy("range").agg(
        first_url.alias("first"), last_response.alias("last")
    )
    prior_partitions_window = (
        Window.partitionBy("canonical_url")
        .orderBy("range")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        boundaries_df.select("range", F.col("first").alias("canonical_url"))
        .unionByName(
            boundaries_df.dropna().select("range", "last.*"), allowMissingColumns=True
        )
        .withColumn("carried", F.max("leaving").over(prior_partitions_window))
        .where(F.col("leaving").isNull())
        .drop("leaving")
    )
    as_of_window = (
        Window.partitionBy("range", "canonical_url")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    revisit_etag, source_etag = (
        F.regexp_replace(col, "^W/", "") for col in ("etag", "source.etag")
    )
    validators_match = F.coalesce(
        revisit_etag == source_etag,
        F.col("last_modified") == F.col("source.last_modified"),
    )
    outcome = (
        F.when(~has_join_keys, "unreadable")
        .when(F.col("source").isNull(), "no_earlier_response")
        .when(F.col("agree").isNull(), "no_validator")
        .when(F.col("agree"), "resolved")
        .otherwise("validator_mismatch")
    )
    updated_headers = F.filter(
        "headers", lambda header: header["name"].isin(*refreshed_headers)
    )
    retained_headers = F.filter(
        "source.headers", lambda h: ~F.array_contains(F.col("fresh.name"), h["name"])
    )
    revisits_df = (
        timeline_df.withColumn(
            "source", F.last(F.when(is_response, response), True).over(as_of_window)
        )
        .where(~is_response)
        .join(carryover_df, ["range", "canonical_url"], "left")
        .withColumn("source", F.coalesce("source", "carried"))
        .withColumns({"agree": validators_match, "fresh": updated_headers})
        .select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            outcome.alias("outcome"),
            F.col("source.record_id").alias("response_id"),
            F.col("source.captured_at").alias("response_at"),
            F.when(F.col("agree"), F.concat(retained_headers, "fresh")).alias(
                "headers"
            ),
            F.when(F.col("agree"), F.col("source.capture")).alias("capture"),
            "range",
            "source.body_start",
            "source.body_length",
        )
        .checkpoint()
    )

    # Replicate each body once per range that needs it, so frequently revisited pages do not skew
    # the join.
    body_refs_df = broadcast_if_small(
        revisits_df.select("capture", "range", "body_start", "body_length")
        .dropna()
        .distinct()
    )
    body = F.col("record").substr(F.col("body_start") + 1, F.col("body_length"))
    bodies_df = (
        records_df.select("record", _capture_digest().alias("capture"))
        .join(body_refs_df, "capture")
        .select("capture", "range", body.alias("body"))
        .dropDuplicates(["capture", "range"])
    )
    return revisits_df.join(bodies_df, ["capture", "range"], "left").drop(
        "capture", "range", "body_start", "body_length"
    )
