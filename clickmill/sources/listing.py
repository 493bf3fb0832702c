"""List directories on the executors, and read the listed files regardless of their names.

Spark's own listing silently skips empty files and every name that starts with an underscore or
a dot. Here the executors list directories through Arrow filesystems, so that no input is missed
and no listing passes through the driver. The few files whose names Spark's readers reject are
staged as copies with safe names.
"""

import codecs
import itertools
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from clickmill.file_tasks import for_each_file, resolve_arrow_filesystem, spread
from clickmill.operators.ordering import SLICE_COLUMN, broadcast_if_small
from clickmill.publishing import Storage
from clickmill.session import ensure_checkpoint_dir, settings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_LISTING_SCHEMA = "file_path string, size bigint, modified_at timestamp"
SLICE_END_COLUMN = "_slice_end"

# Checksums, markers and temporary files that Hadoop, Spark and this library write next to the data.
_METADATA_FILE_PATTERN = re.compile(
    r"\..*\.crc|_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.journal|.*\._COPYING_"
)
# Spark skips hidden names, and parses special characters in a path as a glob or a URI scheme.
_HIDDEN_PATH_PATTERN = r"(^|/)[._]"
_UNSUPPORTED_PATH_PATTERN = rf"{_HIDDEN_PATH_PATTERN}|[\\*?\[\]{{}}:]"

_SCHEME_AND_HOST_PATTERN = "^[^:]+:(//[^/]*)?"
_COPY_BUFFER_BYTES = 1 << 20

# The top directory levels, such as producer and date, are each distributed across all tasks.
_PARALLEL_LISTING_LEVELS = 3

# Number of directory entries that a task holds in memory at a time.
_LISTING_BATCH_SIZE = 5000


def relative_path(
    spark: SparkSession, root: str, uri_column: str = "_metadata.file_path"
) -> Column:
    """Return the path in `uri_column`, by default the row's source file, relative to `root`."""
    depth = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", Storage(spark, root).uri(root))
        .rstrip("/")
        .count("/")
    )
    encoded_path = F.regexp_replace(
        uri_column, f"{_SCHEME_AND_HOST_PATTERN}(/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def is_hidden(path_column: str) -> Column:
    """Return whether Spark's listing would skip the file as hidden."""
    return F.col(path_column).rlike(_HIDDEN_PATH_PATTERN)


def list_files(spark: SparkSession, root: str, depth: int | None = None) -> DataFrame:
    """List file_path, size and modified_at for every file under `root`, even if hidden or empty.

    With `depth`, only files at exactly that depth are listed, and deeper levels are not visited.
    Checksum and marker files from Spark's writers are excluded. A missing directory is treated as
    empty. Spark broadcasts a listing only once it knows its actual size.
    """
    uri = Storage(spark, root).uri(root)

    def make_lister(
        recursive: bool,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base = resolve_arrow_filesystem(uri)
            for batch in batches:
                if depth is None:
                    yield batch.filter(batch["size"].is_valid())
                pending_dirs = batch.filter(batch["size"].is_null())[
                    "file_path"
                ].to_pylist()
                while pending_dirs:
                    children = _entries(filesystem, base, pending_dirs.pop())
                    for entries in itertools.batched(children, _LISTING_BATCH_SIZE):
                        if recursive:
                            pending_dirs += [
                                entry["file_path"]
                                for entry in entries
                                if "size" not in entry
                            ]
                        yield pa.RecordBatch.from_pylist(entries, batch.schema)

        return list_partition

    # A null size marks a directory.
    listing = spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path"),
        F.lit(None).cast("bigint").alias("size"),
        F.lit(None).cast("bigint").alias("modified_ms"),
    )
    # Spark would estimate the listing, and everything derived from it, from this one row and
    # broadcast it in any join. A union with a table without statistics defers to the runtime size.
    listing = listing.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), listing.schema)
    )
    for level in range(depth or _PARALLEL_LISTING_LEVELS):
        list_partition = make_lister(
            recursive=depth is None and level == _PARALLEL_LISTING_LEVELS - 1
        )
        listing = (spread(listing) if level else listing).mapInArrow(
            list_partition, listing.schema
        )
    return listing.dropna(subset="size").select(
        "file_path", "size", F.timestamp_millis("modified_ms").alias("modified_at")
    )


def _iter_directory(
    filesystem: arrow_fs.FileSystem, directory: str
) -> Iterator[arrow_fs.FileInfo]:
    """Yield directory entries. Arrow only lists eagerly, so local ones are streamed with scandir."""
    if filesystem.type_name != "local":
        yield from filesystem.get_file_info(
            arrow_fs.FileSelector(directory, allow_not_found=True)
        )
        return
    try:
        entries = os.scandir(directory)
    except FileNotFoundError:
        return
    with entries:
        for batch in itertools.batched(entries, _LISTING_BATCH_SIZE):
            infos = filesystem.get_file_info([entry.path for entry in batch])
            yield from (
                info for info in infos if info.type != arrow_fs.FileType.NotFound
            )


def _entries(
    filesystem: arrow_fs.FileSystem, base: str, directory: str
) -> Iterator[dict]:
    for info in _iter_directory(filesystem, f"{base}/{directory}".rstrip("/")):
        if not _METADATA_FILE_PATTERN.fullmatch(info.base_name):
            entry = {"file_path": posixpath.join(directory, info.base_name)}
            if info.type != arrow_fs.FileType.Directory:
                entry |= {
                    "size": info.size or 0,
                    "modified_ms": (info.mtime_ns or 0) // 10**6,
                }
            yield entry


def copy_files(files: DataFrame, root: str, target_dir: str) -> None:
    """Copy the first `size` bytes of each `file_path` under `root` to its `copy` in `target_dir`.

    Text files may have a `start` offset; bytes before it are skipped.
    """
    spark = files.sparkSession
    root, target_dir = Storage(spark, root).uri(root), Storage(spark, target_dir).uri(
        target_dir
    )

    def copy_file(file: dict) -> None:
        (source_fs, base), (target_fs, target) = resolve_arrow_filesystem(
            root
        ), resolve_arrow_filesystem(target_dir)
        target = f"{target}/{file['copy']}"
        if target_fs.get_file_info(target).is_file:
            return
        target_fs.create_dir(posixpath.dirname(target))
        temp_path = f"{target}.{uuid.uuid4().hex}._COPYING_"
        with (
            source_fs.open_input_file(f"{base}/{file['file_path']}") as source,
            target_fs.open_output_stream(temp_path, compression=None) as sink,
        ):
            if start := file.get("start", 0):
                # Readers strip one leading BOM, so prepend one to preserve any BOM in the range.
                sink.write(codecs.BOM_UTF8)
                source.seek(start)
            for offset in range(start, file["size"], _COPY_BUFFER_BYTES):
                sink.write(source.read(min(_COPY_BUFFER_BYTES, file["size"] - offset)))
        target_fs.move(temp_path, target)

    for_each_file(
        files.select(files.colRegex("`file_path|start|size|copy`")), copy_file
    )


@dataclass(frozen=True)
class Files:
    """A listing of files under `root` that can be scanned with any Spark reader.

    Spark reads `paths` in place. Files in `to_copy`, if any, are staged in `copies` on the first
    scan. `largest` is the maximum file size, known only for small, driver-side listings.
    """

    root: str
    listed: DataFrame
    paths: list[str]
    to_copy: DataFrame | None
    copies: str
    largest: int | None = None

    @classmethod
    def below(cls, spark: SparkSession, root: str, staging_dir: str) -> "Files":
        """List all files under `root`. `staging_dir` is a new directory shared by the executors."""
        ensure_checkpoint_dir(spark)
        listing = list_files(spark, root).checkpoint()
        hidden_files = listing.where(is_hidden("file_path"))
        to_copy = None if hidden_files.isEmpty() else hidden_files
        return cls(
            Storage(spark, root).uri(root), listing, [root], to_copy, staging_dir
        )

    @classmethod
    def among(
        cls, spark: SparkSession, root: str, listing: pa.Table, staging_dir: str
    ) -> "Files":
        """Build from a small, driver-side listing, without listing any directory again."""
        root, names = Storage(spark, root).uri(root), listing["file_path"].to_pylist()
        paths = [
            f"{root}/{name}"
            for name in names
            if not re.search(_UNSUPPORTED_PATH_PATTERN, name)
        ]
        files = spark.createDataFrame(listing, FILE_LISTING_SCHEMA)
        unsupported_files = files.where(
            F.col("file_path").rlike(_UNSUPPORTED_PATH_PATTERN)
        )
        to_copy = unsupported_files if len(paths) < len(names) else None
        return cls(
            root,
            files,
            paths,
            to_copy,
            staging_dir,
            max(listing["size"].to_pylist(), default=0),
        )

    @classmethod
    def ranges(
        cls, spark: SparkSession, root: str, listing: pa.Table, staging_dir: str
    ) -> "Files":
        """Build like `among`, but cover only the bytes from `start` to `size` of each text file."""
        root = Storage(spark, root).uri(root)
        files = spark.createDataFrame(listing)
        max_range_bytes = max(
            pc.subtract(listing["size"], listing["start"]).to_pylist(), default=0
        )
        return cls(root, files, [], files, staging_dir, max_range_bytes)

    @property
    def n_bytes(self) -> Column:
        """The number of bytes to read from each listed file."""
        return F.col("size") - (F.col("start") if "start" in self.listed.columns else 0)

    @cached_property
    def copied(self) -> DataFrame | None:
        """The files staged in `copies`, with the staged file name in the `copy` column."""
        return (
            None
            if self.to_copy is None
            else _copy_to_safe_names(self.to_copy, self.root, self.copies)
        )

    def where(self, condition: Column) -> "Files":
        """Return the files that match `condition` as a small, driver-side listing."""
        listing = self.listed.where(condition).toArrow()
        factory = Files.ranges if "start" in listing.column_names else Files.among
        return factory(self.listed.sparkSession, self.root, listing, self.copies)

    def scan(self, reader: DataFrameReader) -> DataFrame:
        """Load the files with `reader`, adding each row's file_path, modified_at and split.

        A split is the byte range from SLICE_COLUMN to SLICE_END_COLUMN that one task read, in order.
        """
        spark = self.listed.sparkSession
        start = F.col("_metadata.file_block_start")
        length = F.col("_metadata.file_block_length")
        split_columns = start.alias(SLICE_COLUMN), (start + length).alias(
            SLICE_END_COLUMN
        )
        # Cap the listing parallelism, or Spark would launch one task per path.
        n_tasks = str(spark.sparkContext.defaultParallelism)
        with settings(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
        ):
            # Disable partition inference, so event_date=... stays in the path and is not a column.
            rows = reader.option("recursiveFileLookup", True).load(self.paths)
        rows = rows.select(
            "*",
            *split_columns,
            relative_path(spark, self.root).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
        if self.copied is None:
            return rows
        staged_rows = reader.load(self.copies).select(
            "*", *split_columns, F.col("_metadata.file_name")
        )
        staged_rows = staged_rows.join(self.copied, F.col("file_name") == F.col("copy"))
        # Avoid duplicates: Spark does read a few hidden names, such as those with an equals sign.
        return rows.where(~is_hidden("file_path")).union(
            staged_rows.select(*rows.columns)
        )


def _copy_to_safe_names(files: DataFrame, root: str, staging_dir: str) -> DataFrame:
    """Copy files to safe names, keeping the extension so Spark can infer the compression codec."""
    safe_name = F.concat(
        F.sha1("file_path"), F.regexp_extract("file_path", r"\.[a-z0-9]{1,8}\z", 0)
    )
    staged_files = broadcast_if_small(files.withColumn("copy", safe_name), 100_000)
    copy_files(staged_files.where(F.col("size") > 0), root, staging_dir)
    Storage(files.sparkSession, staging_dir).make_folder(staging_dir)
    return staged_files
