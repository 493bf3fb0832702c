"""Tail files in a watched directory while they are still being appended to.

A producer that writes one file per second or per day appends lines after a job has first seen it.
The manifest therefore tracks byte ranges instead of whole files, and each step resumes after the
last range. Work is proportional to the new bytes, not the file size. A range ends at a newline,
which defers a partially written line to a later step, and is committed with the step's output.
"""

import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager
from datetime import timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.columns import to_millis
from clickmill.publishing import PendingCommit, CommitJournal
from clickmill.schema import MAX_WAIT
from clickmill.sources.folders import with_line_numbers
from clickmill.sources.inbox import Handler, Inbox
from clickmill.sources.listing import (
    FILE_LISTING_SCHEMA,
    Files,
    resolve_arrow_filesystem,
    spread,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANGE_SCHEMA = "start bigint, lines_before bigint"
_LINE_SCHEMA = (
    "file_path string, arrived_at timestamp, line string, producer string, line_no int"
)
_READ_BYTES = 4096


class TailingInbox(Inbox):
    """An inbox of uncompressed text files that ingests each appended line exactly once.

    Lines keep their line_no within the file. A final line without a newline is ingested once its
    file has been unmodified for `settles_after`; anything appended after that starts a new line.
    A truncated file is read again from the start, and its line numbering continues.
    Replacing a file with one at least as long is indistinguishable from appending to it.

    Each manifest row covers the bytes from `start` to `size`, which contain `n_lines` lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        depth: int | None = None,
        suffix: str = ".json",
        files_per_step: int | None = None,
        settles_after: timedelta = MAX_WAIT,
    ):
        super().__init__(
            spark,
            root,
            depth,
            suffix,
            files_per_step,
            f"{_RANGE_SCHEMA}, n_lines bigint",
        )
        self.settles_after = settles_after

    def lines(self, files: Files) -> DataFrame:
        """Return a step's new lines, numbered relative to the whole file."""
        lines = self._stored_lines(files)
        # Safe to broadcast: a step has at most `files_per_step` files.
        line_offsets = F.broadcast(files.listed.select("file_path", "lines_before"))
        line_no = (F.col("line_no") + F.col("lines_before")).cast("int")
        return (
            lines.join(line_offsets, "file_path")
            .withColumn("line_no", line_no)
            .select(*lines.columns)
        )

    def take(
        self,
        journal: CommitJournal,
        handler: Handler,
        lock: AbstractContextManager | None = None,
    ) -> None:
        """Run `Inbox.take` on the files that have new lines, recording their line counts."""

        def handle_and_count(files: Files, pending_commit: PendingCommit) -> DataFrame:
            handler(files, pending_commit)
            lines = self._stored_lines(files).select("file_path", "line_no")
            return (
                lines.unionByName(
                    files.listed.select("file_path"), allowMissingColumns=True
                )
                .groupBy("file_path")
                .agg(
                    F.lit("taken").alias("outcome"), F.count("line_no").alias("n_lines")
                )
            )

        super().take(journal, handle_and_count, lock)

    def _open(self, listing: pa.Table, staging_dir: str) -> Files:
        """Snapshot the ranges, so that the data cannot change between handling and counting."""
        files = Files.ranges(self.spark, self.root, listing, f"{staging_dir}/ranges")
        with_line_numbers(super().lines(files)).write.parquet(f"{files.copies}.parquet")
        return files

    def _stored_lines(self, files: Files) -> DataFrame:
        return self.spark.read.schema(_LINE_SCHEMA).parquet(f"{files.copies}.parquet")

    def _waiting(self, journal: CommitJournal) -> DataFrame:
        """Return each file's unprocessed byte range, if any, or the `error` from reading it."""
        root = self.root

        def find_range_ends(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base = resolve_arrow_filesystem(root)
            for batch in batches:
                rows = batch.select(["file_path", "start", "size"]).to_pylist()
                results = [_find_last_line_end(filesystem, base, **row) for row in rows]
                ends = pa.array([end for end, _ in results], pa.int64())
                errors = pa.array([error for _, error in results], pa.string())
                yield batch.append_column("end", ends).append_column("error", errors)

        size = F.col("size")
        read_succeeded = F.isnull("error")
        progress = (
            self.manifest(journal)
            .groupBy("file_path")
            .agg(
                F.max_by(size, F.when(read_succeeded, F.col("step"))).alias("done"),
                F.sum("n_lines").alias("lines_before"),
                F.max_by(~read_succeeded, "step").alias("is_reported"),
            )
        )
        changed_files = (
            self._listed()
            .join(progress, "file_path", "left")
            .fillna({"done": 0, "lines_before": 0, "is_reported": False})
            .where(size != F.col("done"))
            .withColumn(
                "start", F.when(size > F.col("done"), F.col("done")).otherwise(0)
            )
        )
        columns = "file_path", "size", "modified_at", "start", "lines_before"
        ranges = spread(
            changed_files.select(*columns, "done", "is_reported")
        ).mapInArrow(
            find_range_ends,
            f"{FILE_LISTING_SCHEMA}, {_RANGE_SCHEMA}, done bigint, is_reported boolean, end bigint, error string",
        )
        idle_ms = F.unix_millis(F.current_timestamp()) - F.unix_millis("modified_at")
        may_have_partial_line = read_succeeded & (
            idle_ms < to_millis(self.settles_after)
        )
        return (
            ranges.withColumn(
                "size", F.when(may_have_partial_line, F.col("end")).otherwise(size)
            )
            .where(
                F.when(read_succeeded, size != F.col("done")).otherwise(
                    ~F.col("is_reported")
                )
            )
            .select(*columns, "error")
        )


def _find_last_line_end(
    filesystem, base: str, file_path: str, start: int, size: int
) -> tuple[int, str | None]:
    """Return the offset after the last newline in [start, size), else `start`, and any error."""
    try:
        with filesystem.open_input_file(f"{base}/{file_path}") as file:
            for end in range(size, start, -_READ_BYTES):
                offset = max(end - _READ_BYTES, start)
                if (index := file.read_at(end - offset, offset).rfind(b"\n")) >= 0:
                    return offset + index + 1, None
    except OSError as error:
        return start, str(error)
    return start, None
