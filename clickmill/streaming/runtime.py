"""Shared streaming utilities: safe restarts, state store settings, query supervision, and replay.

A job starts its queries and returns them. With the default trigger they process all available
input and stop; with a processing-time trigger they keep running. A job that is restarted with the
same directories resumes where it stopped.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.columns import to_micros, to_millis
from clickmill.operators.ordering import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize_and_count,
)
from clickmill.publishing import PendingCommit, CommitJournal, Storage
from clickmill.schema import MESSAGE_KEY, MESSAGE_ORIGIN_SCHEMA
from clickmill.session import settings
from clickmill.sources.folders import read_parquet_stream
from clickmill.sources.inbox import Inbox

Trigger = Mapping[str, bool | str]
AVAILABLE_NOW = {"availableNow": True}

# A query copies the session config when it starts, and must not pick up another job's settings.
_query_start_lock = threading.Lock()

# State grows with users and traffic, so store it in RocksDB instead of on the executor heap,
# unless the session config overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

REPLAY_STEPS = 3

# How far a topic can be rewound without producing duplicates. Matches typical broker retention.
MAX_REWIND = timedelta(days=7)


def format_interval(duration: timedelta) -> str:
    return f"{to_millis(duration)} milliseconds"


def require_checkpoint(spark: SparkSession, state: str) -> None:
    """Raise if the checkpoint is missing for a job that has already written output.

    A new checkpoint restarts batch IDs at 0, and the sinks would skip those as already committed.
    """
    if not Storage(spark, state).exists(f"{state}/checkpoint"):
        raise RuntimeError(
            f"The job has written before, but {state}/checkpoint is gone."
        )


class StepJournal(CommitJournal):
    """Commit journal for a long-running job, stored in its `state` directory.

    Old entries move to the _expired subdirectory, so the cost of opening it stays constant. It
    retains only the latest entries and those whose `needed_until` note is at or after the
    persisted `horizon`. No job reads the contents of an expired entry.
    """

    KEPT_ENTRIES = 100

    def __init__(self, spark: SparkSession, state: str, **outputs: str):
        super().__init__(spark, f"{state}/journal", outputs)
        self._expired = f"{self._folder}/_expired"
        self.create_outputs()

    def __contains__(self, name: str) -> bool:
        return super().__contains__(name) or self._storage.exists(
            f"{self._expired}/{name}"
        )

    @property
    def horizon(self) -> int | None:
        """The retention cutoff before which entries may have expired, or None if none have."""
        is_complete = len(self._entries) == self._next_number
        return None if is_complete else self.lasting.get("horizon")

    @contextmanager
    def commit(self, name: str) -> Iterator[PendingCommit]:
        with super().commit(name) as pending_commit:
            yield pending_commit
        for entry_name, entry in list(self._entries.items())[: -self.KEPT_ENTRIES]:
            needed_until = entry.notes.get("needed_until")
            if needed_until is not None and needed_until >= self.lasting["horizon"]:
                return
            self._storage.make_folder(self._expired)
            self._storage.rename(entry.folder, f"{self._expired}/{entry_name}")
            del self._entries[entry_name]


def resume_journal(spark: SparkSession, state: str, **outputs: str) -> StepJournal:
    """Open a job's journal, roll back any partial commit, and require a checkpoint if resuming."""
    journal = StepJournal(spark, state, **outputs)
    if journal.latest:
        require_checkpoint(spark, state)
    return journal


def open_source_journal(
    source: DataFrame | Inbox, state: str, **outputs: str
) -> StepJournal:
    """Open the journal of a job that reads `source`. An inbox tracks progress in its manifest."""
    if isinstance(source, Inbox):
        return StepJournal(source.spark, state, manifest=f"{state}/manifest", **outputs)
    return resume_journal(source.sparkSession, state, **outputs)


def read_manifest(inbox: Inbox, state: str) -> DataFrame:
    """Read a job's committed manifest without affecting any batch that is still in progress."""
    parts = CommitJournal(inbox.spark, f"{state}/journal").lasting.get("manifest", [])
    return inbox.read_parts(f"{state}/manifest", parts)


def start_micro_batch_query(
    source: DataFrame | Inbox,
    journal: CommitJournal,
    state: str,
    handler: Callable[[DataFrame, PendingCommit], None],
    trigger: Trigger = AVAILABLE_NOW,
    lock: AbstractContextManager | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch of stream rows or inbox lines exactly once.

    An inbox is not a Spark source, so a rate source with one row per trigger drives the polling.
    """

    def process_stream_batch(rows: DataFrame, batch_id: int) -> None:
        if f"step-{batch_id}" not in journal:
            with lock or nullcontext(), journal.commit(f"step-{batch_id}") as commit:
                handler(rows, commit)

    def poll_inbox(heartbeat_df: DataFrame, batch_id: int) -> None:
        source.take(
            journal, lambda files, commit: handler(source.lines(files), commit), lock
        )

    stream = source
    process_batch = process_stream_batch
    if isinstance(source, Inbox):
        rate_reader = source.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        stream = rate_reader.load()
        process_batch = poll_inbox
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{state}/checkpoint/steps")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_settings(
    spark: SparkSession, partitions: int | None, conf: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Set the state store, shuffle `partitions`, and `conf` for queries started in this block."""
    with _query_start_lock:
        state_conf = {
            key: spark.conf.get(key, value) for key, value in _STATE_STORE_CONF.items()
        }
        if partitions:
            state_conf["spark.sql.shuffle.partitions"] = str(partitions)
        with settings(spark, {**state_conf, **(conf or {})}):
            yield


def supervise_queries(
    queries: Sequence[StreamingQuery],
    stop: threading.Event,
    every: timedelta = timedelta(seconds=1),
    on_poll: Callable[[], None] | None = None,
) -> None:
    """Keep queries running until `stop` is set or one fails, calling `on_poll` periodically."""
    try:
        while all(query.isActive for query in queries) and not stop.wait(
            every.total_seconds()
        ):
            if on_poll:
                on_poll()
        for query in queries:
            if error := query.exception():
                raise error
    finally:
        for query in queries:
            query.stop()


def unseen_messages(
    deliveries: DataFrame,
    journal: StepJournal,
    commit: PendingCommit,
    max_rewind: timedelta = MAX_REWIND,
) -> DataFrame:
    """Remove redelivered messages from a micro-batch, regardless of offset order.

    Each batch stores the message keys it received. A redelivery has the same appended_at as its
    original, so only batches with an overlapping time range are checked: none while the topic
    advances normally, and all those in the rewound range after a rewind.

    Keys may expire once they are `max_rewind` behind the latest message. After that, a message
    that old is counted as `beyond_rewind` and passes through unless its key is still retained.
    """
    observation = Observation()
    appended_us = F.unix_micros("appended_at")
    is_beyond_rewind = appended_us < F.lit(journal.horizon).cast("bigint")
    observed_df = deliveries.observe(
        observation,
        F.min(appended_us),
        F.max(appended_us),
        F.count_if(is_beyond_rewind),
    )
    commit.keep("seen", observed_df.select(*MESSAGE_KEY))
    min_us, max_us, n_beyond_rewind = observation.get.values()
    if min_us is None:
        return deliveries
    if n_beyond_rewind:
        commit.counts["beyond_rewind"] = n_beyond_rewind

    overlapping_paths, newest_us = [], max_us
    for entry in reversed(journal.entries):
        if time_range := entry.notes.get("appended"):
            newest_us = max(newest_us, time_range["newest"])
            if time_range["newest"] < min_us:
                break
            if time_range["first"] <= max_us and min_us <= time_range["last"]:
                overlapping_paths.append(entry.path("seen"))
    commit.notes.update(
        appended={"first": min_us, "last": max_us, "newest": newest_us},
        needed_until=max_us,
    )
    commit.lasting["horizon"] = newest_us - to_micros(max_rewind)
    messages = _drop_duplicate_deliveries(deliveries, commit.table("seen"))
    if not overlapping_paths:
        return messages
    seen_keys = deliveries.sparkSession.read.schema(MESSAGE_ORIGIN_SCHEMA).parquet(
        *overlapping_paths
    )
    return messages.join(seen_keys, list(MESSAGE_KEY), "anti")


def _drop_duplicate_deliveries(deliveries: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate deliveries. If the duplicate `keys` fit a broadcast, shuffle only their rows."""
    key_hash = F.xxhash64(*MESSAGE_KEY)
    duplicate_keys, n_duplicate_keys = materialize_and_count(
        keys.groupBy(key_hash.alias("_key")).count().where(F.col("count") > 1),
        F.lit(True),
    )
    if not n_duplicate_keys:
        return deliveries
    if n_duplicate_keys > MAX_BROADCAST_ROWS:
        return deliveries.distinct()
    unique_df, duplicates_df = (
        deliveries.join(F.broadcast(duplicate_keys), key_hash == F.col("_key"), how)
        for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.distinct())


class Replay:
    """Replay `rows` through `stream` in roughly equal batches, in ascending `position` order.

    Use it to backfill a streaming job's output from a stored table, or test it on historical data.
    Each iteration releases one more batch to the stream and yields whether it is the last.
    Rows with the same position arrive together, and empty input yields one empty batch. The
    stream has the given `columns`.

    A job evicts state only between batches, so set `steps` high enough for one batch to fit
    the cluster. Spark cannot coalesce stateful partitions; `state_partitions`, which is
    passed to stateful jobs, defaults to one per core.
    """

    def __init__(
        self,
        rows: DataFrame,
        position: Column,
        root: str,
        steps: int = REPLAY_STEPS,
        state_partitions: int | None = None,
        columns: Sequence[str] = ("*",),
    ):
        spark = rows.sparkSession
        self._storage = Storage(spark, root)
        self._waiting = f"{root}/waiting"
        self._arrived = f"{root}/arrived"
        position = position.cast("double")
        probabilities = [batch_index / steps for batch_index in range(1, steps)]
        boundaries = rows.select(position.alias("at")).approxQuantile(
            "at", probabilities, 0.05 / steps
        )
        batch_index = F.format_string("%06d", _find_step_index(position, boundaries))
        batched_df = rows.select(*columns, batch_index.alias("step"))
        batched_df.write.partitionBy("step").parquet(self._waiting)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )
        self.stream = read_parquet_stream(
            spark, self._arrived, batched_df.drop("step").schema
        )

    def __iter__(self) -> Iterator[bool]:
        pending_batches = self._storage.names(self._waiting)
        for name in pending_batches:
            self._storage.rename(f"{self._waiting}/{name}", f"{self._arrived}/{name}")
            yield name == pending_batches[-1]
        if not pending_batches:
            yield True

    @classmethod
    def of_topic(
        cls, deliveries: DataFrame, root: str, steps: int = REPLAY_STEPS
    ) -> "Replay":
        """Replay all topic partitions in parallel, each from its own first offset to its last."""
        offset_ranges = deliveries.groupBy("partition_id").agg(
            F.min("message_offset").alias("low"), F.max("message_offset").alias("high")
        )
        progress = (F.col("message_offset") - F.col("low")) / (
            F.col("high") - F.col("low") + 1
        )
        joined_df = deliveries.join(broadcast_if_small(offset_ranges), "partition_id")
        return cls(joined_df, progress, root, steps, columns=deliveries.columns)


def _find_step_index(
    position: Column, boundaries: list[float], first: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted `boundaries` below `position`."""
    if not boundaries:
        return F.lit(first)
    middle = len(boundaries) // 2
    left = _find_step_index(position, boundaries[:middle], first)
    right = _find_step_index(position, boundaries[middle + 1 :], first + middle + 1)
    return F.when(position <= boundaries[middle], left).otherwise(right)
