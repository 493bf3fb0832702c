"""Distributed file operations that run on the executors using Arrow filesystems."""

import codecs
import posixpath
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 1 << 21


def resolve_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def spread(df: DataFrame) -> DataFrame:
    """Repartition small but expensive-to-process rows, such as file paths, across all cores."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def for_each_file(files: DataFrame, action: Callable[[dict], None]) -> None:
    """Run `action` on each row on the executors. It must be idempotent, as tasks may be retried."""

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(row)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    spread(files).mapInArrow(apply_action, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()


def create_parent_dirs(files: DataFrame, root_uri: str) -> None:
    """Create the parent directory of each `file_path` under `root_uri`."""

    def create_dir(row: dict) -> None:
        fs, base_path = resolve_arrow_filesystem(root_uri)
        fs.create_dir(f"{base_path}/{row['folder']}".rstrip("/"))

    parent_dir = F.regexp_extract("file_path", "(?s)^(.*)/", 1)
    for_each_file(files.select(parent_dir.alias("folder")).distinct(), create_dir)


def move_files(
    files: DataFrame, source_uri: str, target_uri: str, missing_ok: bool = False
) -> None:
    """Move each `file_path` from `source_uri` to `target_uri`, skipping files already moved.

    Never creates directories or overwrites files. Local files move with their Hadoop checksums.
    """

    def move_file(row: dict) -> None:
        (fs, source_dir), (_, target_dir) = resolve_arrow_filesystem(
            source_uri
        ), resolve_arrow_filesystem(target_uri)
        parent_dir, file_name = posixpath.split(row["file_path"])
        optional_by_path = {row["file_path"]: missing_ok}
        if fs.type_name == "local":
            optional_by_path[posixpath.join(parent_dir, f".{file_name}.crc")] = True
        for path, is_optional in optional_by_path.items():
            source, target = fs.get_file_info(
                [f"{source_dir}/{path}", f"{target_dir}/{path}"]
            )
            if source.is_file and target.is_file:
                raise FileExistsError(target.path)
            if source.is_file:
                fs.move(source.path, target.path)
            elif not (target.is_file or is_optional):
                raise FileNotFoundError(source.path)

    for_each_file(files.select("file_path"), move_file)


def split_into_lines(files: DataFrame, root_uri: str) -> DataFrame:
    """Read small uncompressed files under `root_uri` and split them into lines.

    Returns `file_path`, `modified_at` and `lines` (as bytes) for each file. Line endings match
    Spark's text reader, and a byte order mark at the start of a file is stripped. If `files` has
    a `start` column, only the byte range from `start` to `size` is read.
    """
    range_cols = ["start", "size"] if "start" in files.columns else []

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_filesystem(root_uri)
        for batch in batches:
            lines_per_file, n_bytes = [], 0
            for n_read, row in enumerate(
                batch.drop_columns("modified_at").to_pylist(), 1
            ):
                start = row.get("start", 0)
                with fs.open_input_file(f"{base_path}/{row['file_path']}") as source:
                    data = (
                        source.read_at(row["size"] - start, start)
                        if range_cols
                        else source.read()
                    )
                lines_per_file.append(
                    (data if start else data.removeprefix(codecs.BOM_UTF8)).splitlines()
                )
                n_bytes += len(data)
                if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                    output_batch = batch[
                        n_read - len(lines_per_file) : n_read
                    ].drop_columns(range_cols)
                    yield output_batch.append_column(
                        "lines", pa.array(lines_per_file, pa.list_(pa.binary()))
                    )
                    lines_per_file, n_bytes = [], 0

    return files.select("file_path", "modified_at", *range_cols).mapInArrow(
        read_files, "file_path string, modified_at timestamp, lines array<binary>"
    )
