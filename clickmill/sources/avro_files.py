"""Read possibly corrupt Avro container files, keeping all records before the first corrupt block.

Spark's reader decodes every record, split by split. With ignoreCorruptFiles it suppresses errors
silently: it keeps part of a corrupt block, reads the later splits, and treats storage errors as
corruption too. Its output is therefore validated against the files' block headers, which hold the
record count of each block:

1. Executors scan the block headers of each split, without decoding or decompressing any block.
2. Record counts leave two blocks per split unverified. The last block read may have trailing bytes,
   which the reader detects only when it advances. The next is corrupt, unless the storage failed.
   These blocks are copied to probe files, each followed by another block, and read again by Spark.
   They are probed in batches first, and individually only if that fails.
3. A file's records are kept up to its first corrupt block. A valid block that was not read fails
   the job, since that indicates a storage error rather than corruption.
"""

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.operators.ordering import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    broadcast_if_small,
    materialize_and_count,
)
from clickmill.publishing import AuditError, Storage
from clickmill.schema import AVRO_FORMAT, EVENT_SCHEMA, avro_schema
from clickmill.session import ensure_checkpoint_dir, settings
from clickmill.sources.listing import (
    SLICE_END_COLUMN,
    Files,
    resolve_arrow_filesystem,
    spread,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Avro container format constants.
_MAGIC = b"Obj\x01"
_SYNC_MARKER_BYTES = 16
_CODECS = (b"null", b"deflate", b"bzip2", b"snappy", b"xz", b"zstandard")

_READ_BYTES = 4096
_PROBE_BYTES = 1 << 22

# Probe files must not be split, or a split boundary would hide a block's trailing bytes again.
_NO_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "2g",
    "spark.sql.files.openCostInBytes": "128m",
}

_SPLIT_SCHEMA = (
    "file_path string, size long, start long, end long, n_read long, first long"
)
_BLOCK_SCAN_SCHEMA = (
    "stop string, writer_fields array<string>, n_whole long, whole_end long, "
    "n_last long, last_start long, last_trial string, next_trial string"
)


@dataclass(frozen=True)
class AvroReadResult:
    """The `records` of complete blocks before any corruption, with file_path, and the `verdicts`.

    `verdicts` has one row per file. `status` is empty, no_header, damaged or intact. `n_records` and
    `n_bytes` measure the valid prefix, and `writer_fields` are the writer schema's top-level names.
    `is_misread` is true if Spark's reader alone would return more than `n_records` records.
    """

    records: DataFrame
    verdicts: DataFrame


def avro_reader(
    spark: SparkSession, spark_schema: str, reader_schema: str
) -> DataFrameReader:
    options = {"avroSchema": reader_schema, "ignoreCorruptFiles": "true"}
    return spark.read.format(AVRO_FORMAT).schema(spark_schema).options(**options)


def read_valid_blocks(
    files: Files, spark_schema: str = EVENT_SCHEMA, reader_schema: str | None = None
) -> AvroReadResult:
    """Read the valid blocks of `files` with a reader schema, which defaults to the event schema.

    A block whose records do not resolve to that schema counts as corrupt. So does an empty block
    that is not the last, since Avro's own reader stops there. Records are checkpointed before
    validation, so that none can be lost by a later read.
    """
    spark = files.listed.sparkSession
    checkpoint_dir, reader_schema = (
        ensure_checkpoint_dir(spark),
        reader_schema or avro_schema(),
    )
    raw_records = (
        files.scan(avro_reader(spark, spark_schema, reader_schema))
        .withColumn(POSITION_COLUMN, F.monotonically_increasing_id())
        .drop("modified_at")
        .checkpoint()
    )

    def validate_ranges(ranges: DataFrame, together: bool) -> tuple[DataFrame, int]:
        """Return the ranges with header scan and probe results, and the number still unverified."""
        with Storage(spark, checkpoint_dir).workspace(
            f"{checkpoint_dir}/trials"
        ) as probe_dir:
            scanned = _scan_block_headers(
                ranges, files.root, Storage(spark, probe_dir).uri(probe_dir), together
            )
            with settings(spark, _NO_SPLIT_CONF):
                probe_records = avro_reader(spark, spark_schema, reader_schema).load(
                    probe_dir
                )
                return materialize_and_count(
                    _with_block_validity(scanned, probe_records), F.col("in_doubt")
                )

    ranges, n_unverified = validate_ranges(
        _compute_split_ranges(raw_records, files.listed), together=True
    )
    if n_unverified:
        revalidated, _ = validate_ranges(
            ranges.where(F.col("in_doubt")), together=False
        )
        ranges = ranges.where(~F.col("in_doubt")).union(revalidated)

    is_corrupt = ~F.col("last_is_sound") | (F.col("stop") != "end")
    first_corrupt_start = F.min(F.when(is_corrupt, F.col("start"))).over(
        Window.partitionBy("file_path")
    )
    is_included = F.coalesce(F.col("start") <= first_corrupt_start, F.lit(True))
    n_valid = F.col("n_whole") - F.when(F.col("last_is_sound"), 0).otherwise(
        F.col("n_last")
    )
    ranges = ranges.withColumns(
        {"is_bad": is_corrupt & is_included, "n_kept": F.when(is_included, n_valid)}
    )
    is_read_failure = F.col("is_bad") & F.col("last_is_sound") & F.col("next_is_sound")
    ranges, n_read_failures = materialize_and_count(ranges, is_read_failure)
    if n_read_failures:
        path = ranges.where(is_read_failure).first().file_path
        raise AuditError(
            f"{files.root}/{path} is sound, but the storage failed to deliver it."
        )

    n_kept = F.coalesce("n_kept", F.lit(0))
    cutoffs = ranges.where(n_kept < F.col("n_read")).select(
        "file_path",
        F.col("start").alias(SLICE_COLUMN),
        (F.col("first") + n_kept).alias("_cut"),
    )
    records = (
        raw_records.join(
            broadcast_if_small(cutoffs, 100_000), ["file_path", SLICE_COLUMN], "left"
        )
        .where(F.col("_cut").isNull() | (F.col(POSITION_COLUMN) < F.col("_cut")))
        .drop(SLICE_COLUMN, SLICE_END_COLUMN, POSITION_COLUMN, "_cut")
    )
    corruption_offset = F.when(F.col("last_is_sound"), F.col("whole_end")).otherwise(
        F.col("last_start")
    )
    status = F.when(F.col("stop").isin("empty", "no_header"), F.col("stop")).otherwise(
        "damaged"
    )
    listed_ranges = ranges.dropna(subset="size")
    verdicts = listed_ranges.groupBy("file_path").agg(
        F.coalesce(F.max(F.when(F.col("is_bad"), status)), F.lit("intact")).alias(
            "status"
        ),
        F.sum(n_kept).alias("n_records"),
        F.coalesce(
            F.max(F.when(F.col("is_bad"), corruption_offset)), F.max("size")
        ).alias("n_bytes"),
        F.first("writer_fields").alias("writer_fields"),
        (F.sum(n_kept) < F.sum("n_read")).alias("is_misread"),
    )
    return AvroReadResult(records, verdicts.checkpoint())


def _compute_split_ranges(raw_records: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the byte range of each Spark split, with its record count and `first` row position.

    Splits that returned no records are inferred from the gaps between the others. A file that
    arrived between the listing and the read has a null size, and is deferred to the next read.
    """
    splits = raw_records.groupBy("file_path", SLICE_COLUMN, SLICE_END_COLUMN).agg(
        F.count("*").alias("n_read"), F.min(POSITION_COLUMN).alias("first")
    )
    empty_stats = F.lit(0).cast("long"), F.lit(None).cast("long")
    boundaries = F.stack(
        F.lit(2), SLICE_COLUMN, "n_read", "first", SLICE_END_COLUMN, *empty_stats
    )
    file_window = Window.partitionBy("file_path")
    return (
        splits.select("file_path", boundaries.alias("start", "n_read", "first"))
        .unionByName(
            listing.select("file_path", "size", empty_stats[0].alias("start")), True
        )
        .repartition("file_path")
        .groupBy("file_path", "start")
        .agg(*(F.max(name).alias(name) for name in ("size", "n_read", "first")))
        .withColumn("size", F.max("size").over(file_window))
        .withColumn(
            "end",
            F.coalesce(F.lead("start").over(file_window.orderBy("start")), "size"),
        )
        .where(F.isnull("size") | (F.col("start") < F.greatest("size", F.lit(1))))
        .fillna(0, "n_read")
    )


def _scan_block_headers(
    ranges: DataFrame, root: str, probe_dir: str, together: bool
) -> DataFrame:
    """Scan the block headers of each range, and write its unverified blocks to probe files."""
    schema = StructType.fromDDL(f"{_SPLIT_SCHEMA}, {_BLOCK_SCAN_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_filesystem(root)
        probe_writer = ProbeFileWriter(probe_dir, together)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["size"] is None:
                    row |= {"stop": "unlisted", "n_whole": 0}
                    continue
                with filesystem.open_input_file(f"{base}/{row['file_path']}") as file:
                    row |= scan_split(FileCursor(file, row["size"]), row, probe_writer)
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
        probe_writer.close()

    splits = spread(ranges.select(*StructType.fromDDL(_SPLIT_SCHEMA).names))
    return splits.mapInArrow(scan_partition, schema).checkpoint()


def _with_block_validity(scanned: DataFrame, probe_records: DataFrame) -> DataFrame:
    """Flag whether the last and next blocks are valid, and whether the range is still unverified."""
    probe_id, n_expected = (
        F.split_part("name", F.lit("-"), F.lit(part)) for part in (1, 2)
    )
    passed_probes = (
        probe_records.groupBy(F.col("_metadata.file_name").alias("name"))
        .count()
        .where(F.col("count") == n_expected.cast("long"))
        .select(probe_id, F.lit(True))
    )
    last_is_valid = F.coalesce("last_is_sound", F.col("last_trial").isNull())
    return (
        scanned.join(
            passed_probes.toDF("last_trial", "last_is_sound"), "last_trial", "left"
        )
        .join(passed_probes.toDF("next_trial", "next_is_sound"), "next_trial", "left")
        .withColumn("last_is_sound", last_is_valid)
        .withColumn("next_is_sound", F.coalesce("next_is_sound", F.lit(False)))
        .withColumn(
            "in_doubt", ~F.col("last_is_sound") | (F.col("stop") == "undelivered")
        )
    )


class FileCursor:
    """A buffered cursor over the first `size` bytes of a file. Bytes are fetched on demand.

    Reading past `size` raises ValueError, while storage errors propagate as OSError.
    """

    def __init__(self, file: pa.NativeFile, size: int):
        self.size, self.place = size, 0
        self._file, self._start, self._held = file, 0, b""

    def take(self, n_bytes: int) -> bytes:
        if not 0 <= n_bytes <= self.size - self.place:
            raise ValueError("cut short")
        if not self._start <= self.place <= self._start + len(self._held) - n_bytes:
            self._start = self.place
            self._held = self._file.read_at(max(n_bytes, _READ_BYTES), self.place)
            if len(self._held) < n_bytes:
                raise OSError("The file has become shorter since it was listed.")
        self.place += n_bytes
        return self._held[self.place - n_bytes - self._start : self.place - self._start]

    def number(self) -> int:
        """Read a zigzag-encoded varint."""
        zigzag = 0
        for shift in range(0, 64, 7):
            (byte,) = self.take(1)
            zigzag |= (byte & 127) << shift
            if byte < 128:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("a number is too long")

    def between(self, start: int, end: int) -> bytes:
        self.place = start
        return self.take(end - start)

    def pass_mark(self, sync_marker: bytes, start: int, end: int) -> None:
        """Seek past the first `sync_marker` that begins between `start` and `end`, or to EOF."""
        for offset in range(start, end, _READ_BYTES):
            index = self.between(
                offset, min(offset + _READ_BYTES + len(sync_marker) - 1, self.size)
            ).find(sync_marker)
            if index >= 0:
                self.place = offset + index + len(sync_marker)
                return
        self.place = self.size


@dataclass(frozen=True)
class Header:
    """An Avro file header. Files of the same `kind` (schema and codec) have compatible blocks."""

    content: bytes
    mark: bytes
    kind: tuple[bytes, bytes]
    fields: list[str]

    @classmethod
    def read(cls, cursor: FileCursor) -> "Header":
        if cursor.take(len(_MAGIC)) != _MAGIC:
            raise ValueError("not Avro")
        metadata = {b"avro.codec": b"null"}
        while n_entries := cursor.number():
            # A negative count is followed by the size in bytes.
            if n_entries < 0:
                cursor.number()
            for _ in range(abs(n_entries)):
                key = cursor.take(cursor.number())
                metadata[key] = cursor.take(cursor.number())
        schema_and_codec = metadata[b"avro.schema"], metadata[b"avro.codec"]
        if schema_and_codec[1] not in _CODECS:
            raise ValueError("unknown codec")
        fields = [
            str(field["name"]) for field in json.loads(schema_and_codec[0])["fields"]
        ]
        return cls(
            cursor.between(0, cursor.place),
            cursor.take(_SYNC_MARKER_BYTES),
            schema_and_codec,
            fields,
        )


class ProbeFileWriter:
    """Writes unverified blocks to small Avro files whose names include the expected record count.

    The first block is repeated at the end, so that every probed block is followed by another.
    """

    def __init__(self, probe_dir: str, together: bool):
        self.together = together
        self._storage, self._folder = resolve_arrow_filesystem(probe_dir)
        self._open: dict[tuple, tuple[str, Header, list[tuple[int, bytes]]]] = {}
        self._n_bytes = 0

    def add(self, header: Header, n_records: int, block: bytes) -> str:
        probe_id, _, blocks = self._open.setdefault(
            header.kind, (uuid.uuid4().hex, header, [])
        )
        blocks.append((n_records, block))
        self._n_bytes += len(block)
        if not self.together or self._n_bytes > _PROBE_BYTES:
            self.close()
        return probe_id

    def close(self) -> None:
        for probe_id, header, blocks in self._open.values():
            counts, contents = zip(*blocks, blocks[0])
            path = f"{self._folder}/{probe_id}-{sum(counts)}-records.avro"
            with self._storage.open_output_stream(path, compression=None) as stream:
                stream.write(header.mark.join([header.content, *contents, b""]))
        self._open, self._n_bytes = {}, 0


def scan_split(cursor: FileCursor, split: dict, probe_writer: ProbeFileWriter) -> dict:
    """Scan the blocks whose leading sync marker begins in a split, as far as Spark read them.

    `stop` gives the reason the scan ended: end of split, bad framing, an unread block or a bad header.
    """
    result = {"stop": "end", "n_whole": 0, "whole_end": 0}
    try:
        header = Header.read(cursor)
    except (ValueError, LookupError, TypeError, RecursionError):
        return result | {"stop": "no_header" if cursor.size else "empty"}
    if split["start"] > cursor.place - _SYNC_MARKER_BYTES:
        cursor.pass_mark(header.mark, split["start"], split["end"])
    result |= {"writer_fields": header.fields, "whole_end": cursor.place}

    last_block = None
    while (start := cursor.place) < min(split["end"] + _SYNC_MARKER_BYTES, cursor.size):
        try:
            n_records, n_bytes = cursor.number(), cursor.number()
            end = cursor.place + n_bytes
            if (
                min(n_records, n_bytes) < 0
                or cursor.between(end, end + _SYNC_MARKER_BYTES) != header.mark
            ):
                raise ValueError("not a block")
            if not n_records and cursor.place < cursor.size:
                raise ValueError("no records")
        except ValueError:
            result["stop"] = "broken"
            break
        if result["n_whole"] + n_records > split["n_read"]:
            result["stop"] = "undelivered"
            if not probe_writer.together:
                result["next_trial"] = probe_writer.add(
                    header, n_records, cursor.between(start, end)
                )
            break
        result |= {"n_whole": result["n_whole"] + n_records, "whole_end": cursor.place}
        last_block = (n_records, start, end) if n_records else last_block
    if last_block:
        n_records, start, end = last_block
        probe_id = probe_writer.add(header, n_records, cursor.between(start, end))
        result |= {"n_last": n_records, "last_start": start, "last_trial": probe_id}
    return result
