"""Write-audit-publish: all-or-nothing commits across multiple output directories.

A job writes to a staging directory hidden from readers and audits the result. It then records the
renames needed to publish the staged files and executes them; a new output needs only one. A final
rename commits the staging directory as the next journal entry. On any earlier failure the renames
are rolled back, either immediately or, after a crash, when the journal is next opened for writing.
A failed run is therefore safe to retry. Published files are never modified or deleted.

A journal supports one writer at a time and must be on the same file system as its outputs.
"""

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.file_tasks import create_parent_dirs, move_files

log = logging.getLogger(__name__)

# Spark's readers skip files and directories whose names start with one of these.
HIDDEN_PREFIXES = ("_", ".")

# Renames are I/O-bound, so large batches run in a thread pool.
_MOVES_PER_THREAD = 100
_MAX_THREADS = 32

# A (source, target) pair. Renames within a chain must run in order; chains are independent.
Rename = tuple[str, str]
RenameChain = list[Rename]

# Maps each partition to its versions as (journal entry, size in bytes), oldest first.
PartitionVersions = dict[str, list[tuple[str, int]]]


class Storage:
    """Wrapper around the Hadoop file system for `path`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(hadoop_conf)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, directory: str) -> int:
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")

    @contextmanager
    def workspace(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary directory and delete it on exit unless it was moved."""
        temp_dir = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in `directory`, or [] if it does not exist."""
        if not self.exists(directory):
            return []
        all_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(
            name for name in all_names if not name.startswith(HIDDEN_PREFIXES)
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not exist, but its parent must."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def matches(self, directory: str, pattern: str) -> Iterator[str]:
        """Yield the paths under `directory` that match a glob, including hidden ones."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
        for status in self._fs.globStatus(self._path(f"{escaped_dir}/{pattern}")) or ():
            yield status.getPath().toString()

    def plan_merge(
        self, source: str, target: str, replaced_paths: Container[str] = ()
    ) -> list[Rename]:
        """Return the renames that merge `source` into `target` without overwriting anything.

        A directory whose target is missing or in `replaced_paths` is moved in a single rename.
        """
        if target in replaced_paths or not self.exists(target):
            return [(source, target)]
        if not self._fs.isDirectory(self._path(target)):
            raise FileExistsError(target)
        return [
            rename
            for name in self.names(source)
            for rename in self.plan_merge(
                f"{source}/{name}", f"{target}/{name}", replaced_paths
            )
        ]

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class AuditError(RuntimeError):
    """Raised when a job's input and output row counts differ. Nothing is published."""


def require_equal_counts(**counts: int) -> None:
    if len(set(counts.values())) > 1:
        raise AuditError(f"Row counts disagree: {counts}")


class JournalEntry:
    """A completed commit, holding its metadata and any internal, unpublished tables."""

    def __init__(
        self, spark: SparkSession, storage: Storage, entry_dir: str, name: str
    ):
        self.name = name
        self.spark = spark
        self.storage = storage
        self.folder = entry_dir

    @cached_property
    def notes(self) -> dict:
        return json.loads(self.storage.read_text(self.path("notes")))

    @property
    def counts(self) -> dict[str, int]:
        """The counts recorded by this commit."""
        return self.notes["counts"]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.notes["schemas"][name]).parquet(
            self.path(name)
        )


class PendingCommit(JournalEntry):
    """An in-progress commit. Data staged at `path(name)` is published to the output `name`."""

    @cached_property
    def notes(self) -> dict:
        return {
            "counts": {},
            "schemas": {},
            "replaces": {},
            "retires": [],
            "lasting": {},
        }

    @property
    def lasting(self) -> dict:
        """Metadata that is carried forward until a later commit overrides it."""
        return self.notes["lasting"]

    def keep(self, name: str, df: DataFrame) -> None:
        """Store state with its schema, for a later commit or run to read with `table(name)`."""
        df.write.parquet(self.path(name))
        self.notes["schemas"][name] = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema
        )

    def replace(self, name: str, partitions: list[str]) -> None:
        """Mark output partitions to move to the entry's `replaced` directory before publishing."""
        self.notes["replaces"][name] = partitions

    def retire(self, name: str, files: DataFrame) -> None:
        """Like `replace`, for any number of distinct file_path rows. Executors move the files."""
        self.keep(f"retired/{name}", files.select("file_path"))
        create_parent_dirs(self.table(f"retired/{name}"), self.path(f"replaced/{name}"))
        self.notes["retires"].append(name)

    def split_off(self, subdir: str, name: str) -> None:
        """Stage a subdirectory of one output as a separate output, so one pass can write both."""
        if self.storage.exists(self.path(subdir)):
            self.storage.rename(self.path(subdir), self.path(name))
        else:
            self.storage.make_folder(self.path(name))


class CommitJournal:
    """A job's commit log and the output directories it publishes to."""

    def __init__(
        self,
        spark: SparkSession,
        journal_dir: str,
        outputs: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._storage = Storage(spark, journal_dir)
        self._folder = self._storage.uri(journal_dir)
        self._pending = f"{self._folder}/_pending"
        self.outputs = {
            name: self._storage.uri(path) for name, path in (outputs or {}).items()
        }
        self._storage.make_folder(journal_dir)
        self._entries: dict[str, JournalEntry] = {}
        self._next_number = 0
        for entry_name in self._storage.names(journal_dir):
            self._register(entry_name)
        if self.outputs:
            self._undo(f"{self._folder}/_failed-{uuid.uuid4().hex}")

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __getitem__(self, name: str) -> JournalEntry:
        return self._entries[name]

    @property
    def entries(self) -> list[JournalEntry]:
        return list(self._entries.values())

    @property
    def latest(self) -> JournalEntry | None:
        return next(reversed(self._entries.values()), None)

    @property
    def totals(self) -> Counter:
        """Cumulative counts across all commits."""
        return Counter(self.latest.notes["totals"] if self.latest else {})

    @property
    def lasting(self) -> dict:
        """The metadata carried forward from all commits."""
        return self.latest.notes.get("lasting", {}) if self.latest else {}

    def create_outputs(self) -> None:
        """Create the output directories so readers find them even if nothing was published."""
        for path in self.outputs.values():
            self._storage.make_folder(path)

    @contextmanager
    def commit(self, name: str) -> Iterator[PendingCommit]:
        """Yield a pending commit, then publish and record it unless the block raises."""
        if name in self:
            raise ValueError(f"{name} is already committed in {self._folder}")
        self._undo(f"{self._folder}/_failed-{uuid.uuid4().hex}")
        entry_name = f"{self._next_number:09d}-{name}"
        with self._storage.workspace(f"{self._folder}/_draft") as staging_dir:
            commit = PendingCommit(self._spark, self._storage, staging_dir, entry_name)
            yield commit
            totals = self.totals
            totals.update(commit.counts)
            chains = self._plan(commit)
            metadata = {
                **commit.notes,
                "totals": totals,
                "lasting": self.lasting | commit.lasting,
            }
            metadata["outputs"] = self.outputs
            self._storage.write_text(commit.path("notes"), json.dumps(metadata))
            self._storage.write_text(commit.path("renames"), json.dumps(chains))
            self._storage.rename(staging_dir, self._pending)
            try:
                self._retire()
                self._publish(chains)
                self._storage.rename(self._pending, f"{self._folder}/{entry_name}")
            except BaseException:
                self._undo(staging_dir)
                raise
        self._register(entry_name)
        log.info("Committed %s in %s: %s so far", name, self._folder, dict(totals))

    def _register(self, entry_name: str) -> None:
        sequence_no, _, name = entry_name.partition("-")
        entry_dir = f"{self._folder}/{entry_name}"
        self._entries[name] = JournalEntry(
            self._spark, self._storage, entry_dir, entry_name
        )
        self._next_number = int(sequence_no) + 1

    def _plan(self, commit: PendingCommit) -> list[RenameChain]:
        """Plan the renames. One chain moves an old partition out and then its replacement in."""
        chains: dict[str, RenameChain] = {}
        for name, output_path in self.outputs.items():
            self._storage.make_folder(output_path.rpartition("/")[0])
            for partition in commit.notes["replaces"].get(name, []):
                partition_path = f"{output_path}/{partition}"
                backup_path = f"replaced/{name}/{partition}"
                self._storage.make_folder(commit.path(backup_path).rpartition("/")[0])
                chains[partition_path] = [
                    (partition_path, f"{self._pending}/{backup_path}")
                ]
            if self._storage.exists(commit.path(name)):
                for source, target in self._storage.plan_merge(
                    commit.path(name), output_path, chains
                ):
                    pending_path = self._pending + source.removeprefix(commit.folder)
                    chains.setdefault(target, []).append((pending_path, target))
        return list(chains.values())

    def _retire(self) -> None:
        pending = JournalEntry(self._spark, self._storage, self._pending, "pending")
        for name in pending.notes["retires"]:
            files = pending.table(f"retired/{name}")
            move_files(files, self.outputs[name], pending.path(f"replaced/{name}"))

    def _reinstate(self) -> None:
        """Restore retired files, renaming their directory first to fence off straggler tasks."""
        pending = JournalEntry(self._spark, self._storage, self._pending, "pending")
        for name in pending.notes.get("retires", []):
            backup_dir = pending.path(f"replaced/{name}")
            restore_dir = pending.path(f"back-to-{name}")
            if self._storage.exists(backup_dir):
                self._storage.rename(backup_dir, restore_dir)
            files = pending.table(f"retired/{name}")
            move_files(
                files, restore_dir, pending.notes["outputs"][name], missing_ok=True
            )

    def _publish(self, chains: list[RenameChain]) -> None:
        def apply_renames(chain: RenameChain) -> None:
            for source, target in chain:
                self._storage.rename(source, target)

        n_threads = min(len(chains) // _MOVES_PER_THREAD, _MAX_THREADS)
        if n_threads < 2:
            for chain in chains:
                apply_renames(chain)
        else:
            with ThreadPoolExecutor(n_threads) as pool:
                list(pool.map(apply_renames, chains))
        self.create_outputs()

    def _undo(self, destination: str) -> None:
        """Roll back an incomplete commit, if there is one. Safe to retry."""
        if not self._storage.exists(self._pending):
            return
        for chain in json.loads(self._storage.read_text(f"{self._pending}/renames")):
            for source, target in reversed(chain):
                if not self._storage.exists(source):
                    self._storage.rename(target, source)
        self._reinstate()
        self._storage.rename(self._pending, destination)


def open_batch_journal(spark: SparkSession, **outputs: str) -> CommitJournal:
    """Open a batch job's journal, stored in a hidden directory next to its first output."""
    first_output = next(iter(outputs.values()))
    parent, _, name = Storage(spark, first_output).uri(first_output).rpartition("/")
    return CommitJournal(spark, f"{parent}/.{name}.journal", outputs)


@contextmanager
def publishing(spark: SparkSession, **outputs: str) -> Iterator[PendingCommit]:
    """Yield a pending commit for one batch job run. Each successful run appends its files."""
    with open_batch_journal(spark, **outputs).commit(uuid.uuid4().hex) as commit:
        yield commit


class KeyedTable:
    """A merge-on-read table that supports upserts by storing a few versions of each partition.

    An upsert writes only its own rows, and reads return the latest version of each key. When a
    partition has more than `fold_every` versions, the newest are compacted into one; a version
    much larger than those after it is skipped. The cost therefore scales with the changes, not
    the table size. Each upsert is atomic and does not affect concurrent readers.

    `partition` is a non-null integer expression derived from `key`. It defaults to one of
    `DEFAULT_BUCKETS` hash buckets.
    """

    DEFAULT_BUCKETS = 16

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        key: Sequence[str],
        partition: Column | None = None,
        fold_every: int = 16,
    ):
        self._spark = spark
        self._folder = table_path
        self._journal = CommitJournal(spark, table_path)
        self._key = list(key)
        bucket = F.pmod(F.xxhash64(*key), self.DEFAULT_BUCKETS)
        self._partition = bucket if partition is None else partition
        self._fold_every = fold_every

    def __contains__(self, name: str) -> bool:
        """Return whether an upsert with this name has been applied."""
        return name in self._journal

    @property
    def exists(self) -> bool:
        return self._journal.latest is not None

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        if not self.exists:
            raise FileNotFoundError("Nothing has been written to this table yet.")
        versions = self._versions()
        selected = [
            part for part in versions if partitions is None or int(part) in partitions
        ]
        return self._overlay({part: versions[part] for part in selected})

    def _overlay(self, versions: PartitionVersions) -> DataFrame:
        single_version_paths, multi_version_paths = [], []
        for partition, entries in versions.items():
            paths = [
                f"{self._folder}/{entry_name}/rows/part={partition}"
                for entry_name, _ in entries
            ]
            (multi_version_paths if len(paths) > 1 else single_version_paths).extend(
                paths
            )
        schema = StructType.fromJson(self._journal.latest.notes["schema"])
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        df = (
            reader.parquet(*single_version_paths)
            if single_version_paths
            else self._spark.createDataFrame([], schema)
        )
        if not multi_version_paths:
            return df
        entry_name = F.element_at(F.split("_metadata.file_path", "/"), -4)
        latest_row = F.max_by(F.struct(*schema.names), entry_name).alias("_row")
        return df.union(
            reader.parquet(*multi_version_paths)
            .groupBy(*self._key)
            .agg(latest_row)
            .select("_row.*")
        )

    def upsert(self, name: str, df: DataFrame) -> None:
        """Insert or replace rows by key. `df` must contain at most one row per key."""
        self._commit(name, df, self._versions())
        retained, to_compact = dict(self._versions()), {}
        for part, entries in self._versions().items():
            if len(entries) > self._fold_every:
                sizes = [size for _, size in entries]
                start = len(entries) - 2
                while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                    start -= 1
                retained[part], to_compact[part] = entries[:start], entries[start:]
        if to_compact:
            self._commit(f"fold-after-{name}", self._overlay(to_compact), retained)

    def obsolete_folders(self) -> list[str]:
        """Return data directories superseded by compaction. Expire them once no reader uses them."""
        live_entries = {
            entry for entries in self._versions().values() for entry, _ in entries
        }
        return [
            entry.path("rows")
            for entry in self._journal.entries
            if entry.name not in live_entries
        ]

    def _versions(self) -> PartitionVersions:
        return self._journal.latest.notes["versions"] if self.exists else {}

    def _commit(
        self, name: str, df: DataFrame, base_versions: PartitionVersions
    ) -> None:
        with self._journal.commit(name) as commit:
            partitioned = df.withColumn("part", self._partition).hint(
                "rebalance", "part"
            )
            partitioned.write.partitionBy("part").parquet(commit.path("rows"))
            versions = dict(base_versions)
            for partition_dir in commit.storage.names(commit.path("rows")):
                part = partition_dir.removeprefix("part=")
                size = commit.storage.size(commit.path(f"rows/{partition_dir}"))
                versions[part] = [*base_versions.get(part, []), (commit.name, size)]
            commit.notes.update(versions=versions, schema=df.schema.jsonValue())
