"""Streaming ingestion jobs that write each output row in the micro-batch it arrives in."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.columns import (
    HOUR_MS,
    floor_div,
    to_micros,
    to_millis,
    partition_keys,
)
from clickmill.operators.messages import decode_json
from clickmill.plans.archive import archive_timed
from clickmill.plans.transform import process_events
from clickmill.publishing import PendingCommit, CommitJournal, Storage, publishing
from clickmill.schema import (
    ARCHIVED_EVENT_SCHEMA,
    HOURLY_PARTITION_SCHEMA,
    HOURLY_PARTITIONS,
    LANDED_LINE_SCHEMA,
    MAX_WAIT,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    MESSAGE_ORIGIN_SCHEMA,
    PROCESSED_SCHEMA,
    PROCESSED_FIELDS,
    PROCESSED_PARTITIONS,
    RUN_TIME,
)
from clickmill.session import ensure_checkpoint_dir, new_scratch_path
from clickmill.sources.folders import with_line_numbers, stream_options
from clickmill.sources.inbox import Inbox
from clickmill.streaming.runtime import (
    AVAILABLE_NOW,
    MAX_REWIND,
    Replay,
    Trigger,
    format_interval,
    open_source_journal,
    require_checkpoint,
    resume_journal,
    start_micro_batch_query,
    state_settings,
    unseen_messages,
)

MAX_ROWS_PER_BACKLOG_FILE = 1_000_000

RETRY_WINDOW = timedelta(hours=1)
MAX_PARTITION_LAG = timedelta(minutes=10)


def ingest_lines(
    inbox: Inbox, output_path: str, state: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Copy the raw lines of each new landing file to a Parquet table exactly once."""

    def copy_lines(lines: DataFrame, commit: PendingCommit) -> None:
        with_line_numbers(lines).write.parquet(commit.path("lines"))
        written_df = inbox.spark.read.schema(LANDED_LINE_SCHEMA).parquet(
            commit.path("lines")
        )
        commit.counts["lines"] = written_df.count()

    return start_micro_batch_query(
        inbox,
        open_source_journal(inbox, state, lines=output_path),
        state,
        copy_lines,
        trigger,
    )


def archive_new_lines(
    inbox: Inbox,
    archive_path: str,
    quarantine_path: str,
    state: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Archive the lines of each new landing file by event date and hour, or quarantine them.

    With a `DrainedInbox` this keeps the landing directory empty. A file is removed only after all
    its lines are committed, and an interruption in between neither loses nor duplicates lines.
    """
    journal = open_source_journal(
        inbox, state, archive=archive_path, quarantine=quarantine_path
    )
    return start_micro_batch_query(
        inbox,
        journal,
        state,
        lambda lines, commit: archive_timed(commit, with_line_numbers(lines)),
        trigger,
    )


def transform_incrementally(
    events: DataFrame,
    output_path: str,
    state: str,
    job_name: str,
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Transform the events that `job_name` has not yet committed; return counts across all runs.

    Call it from a scheduler, with a stream of the input table. Without a `run_time`, each
    micro-batch is stamped with its own start time.
    """
    spark = events.sparkSession
    job_state_dir = f"{state}/{job_name}"
    journal = resume_journal(spark, job_state_dir, processed=output_path)

    def transform_batch(batch_df: DataFrame, batch_id: int) -> None:
        if f"step-{batch_id}" in journal:
            return
        processed_df = process_events(batch_df, run_time or datetime.now(UTC))
        with journal.commit(f"step-{batch_id}") as commit:
            processed_df.write.partitionBy(*PROCESSED_PARTITIONS).parquet(
                commit.path("processed")
            )
            written_df = spark.read.schema(PROCESSED_SCHEMA).parquet(
                commit.path("processed")
            )
            commit.counts["processed"] = written_df.count()

    query = (
        events.writeStream.foreachBatch(transform_batch)
        .option("checkpointLocation", f"{job_state_dir}/checkpoint/steps")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return journal.totals


def transform_topic(
    deliveries: DataFrame,
    output_path: str,
    quarantine_path: str,
    state: str,
    run_time: datetime | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    max_rewind: timedelta = MAX_REWIND,
) -> StreamingQuery:
    """Validate JSON messages and append each event, with its offset, to the processed table."""
    spark = deliveries.sparkSession
    ensure_checkpoint_dir(spark)
    journal = resume_journal(
        spark, state, processed=output_path, quarantine=quarantine_path
    )

    def transform_batch(batch_df: DataFrame, batch_id: int) -> None:
        if f"step-{batch_id}" in journal:
            return
        is_event = F.col("status") == "event"
        processed_at = run_time or datetime.now(UTC)
        with journal.commit(f"step-{batch_id}") as commit:
            messages = (
                decode_json(unseen_messages(batch_df, journal, commit, max_rewind))
                .withColumn("payload", F.when(~is_event, F.col("payload")))
                .checkpoint()
            )
            (
                process_events(messages.where(is_event), processed_at, keep=MESSAGE_KEY)
                .write.partitionBy(*PROCESSED_PARTITIONS)
                .parquet(commit.path("processed"))
            )
            observation = Observation()
            (
                messages.observe(
                    observation, F.count_if(is_event), F.count_if(~is_event)
                )
                .where(~is_event)
                .select(*MESSAGE_KEY, "appended_at", "payload", "status")
                .write.parquet(commit.path("quarantine"))
            )
            commit.counts["processed"], commit.counts["quarantined"] = (
                observation.get.values()
            )

    return (
        deliveries.writeStream.foreachBatch(transform_batch)
        .option("checkpointLocation", f"{state}/checkpoint/steps")
        .trigger(**trigger)
        .start()
    )


def run_topic_to_processed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the JSON topic and return the processed table."""
    deliveries = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/json_messages.parquet"
    )
    root = new_scratch_path(spark, "topic-transform")
    output_path = f"{root}/processed"
    quarantine_path = f"{root}/quarantine"
    state = f"{root}/state"
    replay = Replay.of_topic(deliveries, f"{root}/input")
    for _ in replay:
        transform_topic(
            replay.stream, output_path, quarantine_path, state, RUN_TIME
        ).awaitTermination()
    processed_df = spark.read.schema(
        f"{MESSAGE_ORIGIN_SCHEMA}, {PROCESSED_SCHEMA}"
    ).parquet(output_path)
    return processed_df.select(*MESSAGE_KEY, *PROCESSED_FIELDS)


def append_hourly(
    events: DataFrame,
    output_path: str,
    rejected_path: str,
    state: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append typed events to a Parquet table partitioned by event date and hour.

    There is no watermark: however late an event is, it just adds a file to its partition. Rows
    with a null timestamp go to `rejected_path`. No other writer may add files to either path.
    """
    spark = events.sparkSession
    if Storage(spark, output_path).exists(f"{output_path}/_spark_metadata"):
        require_checkpoint(spark, state)
    valid_query = (
        events.where(F.col("event_timestamp").isNotNull())
        .withColumns(partition_keys("event_timestamp"))
        .hint("rebalance", *HOURLY_PARTITIONS)
        .writeStream.format("parquet")
        .partitionBy(*HOURLY_PARTITIONS)
        .option("checkpointLocation", f"{state}/checkpoint/events")
        .trigger(**trigger)
        .start(output_path)
    )
    rejected_query = (
        events.where(F.col("event_timestamp").isNull())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{state}/checkpoint/set_aside")
        .trigger(**trigger)
        .start(rejected_path)
    )
    return [valid_query, rejected_query]


def run_stream_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all events and return the total and late event counts per hourly partition."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    root = new_scratch_path(spark, "hourly-appender")
    replay = Replay(events, F.unix_micros("archived_at"), f"{root}/input")
    output_path = f"{root}/events"
    for _ in replay:
        for query in append_hourly(
            replay.stream, output_path, f"{root}/aside", f"{root}/state"
        ):
            query.awaitTermination()
    hour_end_ms = (floor_div("event_timestamp", HOUR_MS) + 1) * HOUR_MS
    is_late = F.col("archived_at") > F.timestamp_millis(
        hour_end_ms + to_millis(MAX_WAIT)
    )
    return (
        spark.read.schema(f"{ARCHIVED_EVENT_SCHEMA}, {HOURLY_PARTITION_SCHEMA}")
        .parquet(output_path)
        .groupBy(*HOURLY_PARTITIONS)
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_late).alias("n_late"),
            F.max("archived_at").alias("last_archived"),
        )
    )


def enqueue_backlog(df: DataFrame, queue_path: str, row_cap: int) -> int:
    """Append `df` to the queue and return a file limit that keeps a batch within `row_cap` rows.

    Spark rate-limits micro-batches by file count, so the backlog is written with a bounded number
    of rows per file.
    """
    if row_cap < 1:
        raise ValueError("row_cap must be positive.")
    files_per_batch = math.ceil(row_cap / MAX_ROWS_PER_BACKLOG_FILE)
    rows_per_file = row_cap // files_per_batch
    with publishing(df.sparkSession, queue=queue_path) as commit:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            commit.path("queue")
        )
    return files_per_batch


def drain_backlog(
    spark: SparkSession,
    schema: str,
    queue_path: str,
    output_path: str,
    state: str,
    files_per_batch: int,
) -> CommitJournal:
    """Append queued rows to `output_path` in bounded batches; return the journal of row counts."""
    journal = resume_journal(spark, state, rows=output_path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if f"step-{batch_id}" in journal:
            return
        with journal.commit(f"step-{batch_id}") as commit:
            batch_df.write.parquet(commit.path("rows"))
            commit.counts["handled"] = (
                spark.read.schema(schema).parquet(commit.path("rows")).count()
            )

    query = (
        spark.readStream.schema(schema)
        .options(**stream_options(files_per_batch))
        .parquet(queue_path)
        .writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{state}/checkpoint/steps")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return journal


def run_stream_rate_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the JSON topic as a backlog, at most a quarter per batch, and return run metrics."""
    root = new_scratch_path(spark, "backlog")
    backlog = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/json_messages.parquet"
    )
    row_cap = -(-backlog.count() // 4)
    queue_path = f"{root}/queue"
    output_path = f"{root}/output"
    files_per_batch = enqueue_backlog(backlog, queue_path, max(row_cap, 1))
    journal = drain_backlog(
        spark, MESSAGE_SCHEMA, queue_path, output_path, f"{root}/state", files_per_batch
    )
    batch_sizes = [
        entry.counts["handled"] for entry in journal.entries if entry.counts["handled"]
    ]
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(output_path)
        .select(
            F.lit(row_cap).cast("bigint").alias("row_cap"),
            F.count("*").alias("n_written"),
            F.lit(journal.totals["handled"]).cast("bigint").alias("n_reported"),
            F.coalesce(F.sum(F.length("payload")), F.lit(0)).alias("payload_bytes"),
            F.lit(len(batch_sizes)).cast("bigint").alias("n_steps"),
            F.lit(max(batch_sizes, default=0)).cast("bigint").alias("largest_step"),
        )
    )


def deduplicate_messages(
    deliveries: DataFrame,
    output_path: str,
    late_path: str,
    state: str,
    retry_window: timedelta = RETRY_WINDOW,
    max_lag: timedelta = MAX_PARTITION_LAG,
    trigger: Trigger = AVAILABLE_NOW,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append the non-empty messages whose payload was not seen in the preceding `retry_window`.

    Every occurrence, kept or not, restarts that period, which `dropDuplicatesWithinWatermark`
    cannot express. Instead, a sliding window of twice `retry_window` tracks, per payload, the last
    occurrence in its first half and the first occurrence in its second half. Only the latter can
    be new, and it is unless the former is within `retry_window` of it. It is emitted in the
    micro-batch it arrives in. A window's state is evicted as soon as the watermark passes it.

    Messages should arrive in appended_at order. One that is more than `max_lag` behind the latest
    message of an earlier batch cannot be deduplicated, so it is counted and written to `late_path`.
    """
    spark = deliveries.sparkSession
    journal = resume_journal(spark, state, kept=output_path, late=late_path)
    retry_window_us = to_micros(retry_window)
    appended_us = F.unix_micros("appended_at")
    in_second_half = appended_us >= F.unix_micros("window.start") + retry_window_us
    candidate = F.struct("appended_at", *MESSAGE_KEY, "step", "payload")
    gap_us = F.unix_micros("first.appended_at") - F.col("earlier_us")
    messages = deliveries.where(F.length("payload") > 0)
    deduped_df = (
        messages.withWatermark("appended_at", format_interval(max_lag))
        .withColumn(
            "window",
            F.window(
                "appended_at",
                format_interval(2 * retry_window),
                format_interval(retry_window),
            ),
        )
        .withColumn("step", F.current_timestamp())
        .groupBy(F.unhex(F.sha2("payload", 256)).alias("digest"), "window")
        .agg(
            F.min(F.when(in_second_half, candidate)).alias("first"),
            F.max(F.when(~in_second_half, appended_us)).alias("earlier_us"),
        )
        .where(F.col("first.step") == F.current_timestamp())
        .where(F.col("earlier_us").isNull() | (gap_us > retry_window_us))
        .select(*(f"first.{name}" for name in (*MESSAGE_KEY, "appended_at", "payload")))
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if f"step-{batch_id}" in journal:
            # A retried batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        newest_us = journal.latest.notes["newest_us"] if journal.latest else None
        is_late = F.coalesce(
            appended_us + to_micros(max_lag) < F.lit(newest_us), F.lit(False)
        )
        outcome = F.when(
            F.col("is_kept") != is_late, F.when(is_late, "late").otherwise("kept")
        )
        observation = Observation()
        metrics = (
            F.count_if(outcome == "kept").alias("kept"),
            F.count_if(outcome == "late").alias("set_aside"),
            F.greatest(F.max(appended_us), F.lit(newest_us)).alias("newest_us"),
        )
        with journal.commit(f"step-{batch_id}") as commit:
            (
                batch_df.observe(observation, *metrics)
                .select(*deduped_df.columns, outcome.alias("outcome"))
                .dropna(subset="outcome")
                .write.partitionBy("outcome")
                .parquet(commit.path("sorted"))
            )
            commit.split_off("sorted/outcome=kept", "kept")
            commit.split_off("sorted/outcome=late", "late")
            commit.counts.update(observation.get)
            commit.notes["newest_us"] = commit.counts.pop("newest_us")

    # Spark drops late rows inside the aggregation, so union in all messages to capture them.
    flagged_df = deduped_df.withColumn("is_kept", F.lit(True)).unionByName(
        messages.select(*deduped_df.columns, F.lit(False).alias("is_kept"))
    )

    # A no-data micro-batch would only evict state, which the next batch does anyway.
    conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with state_settings(spark, partitions, conf):
        return (
            flagged_df.writeStream.outputMode("update")
            .foreachBatch(append_batch)
            .option("checkpointLocation", f"{state}/checkpoint/steps")
            .trigger(**trigger)
            .start()
        )


def run_stream_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the JSON topic and return its messages with redeliveries and retries removed."""
    deliveries = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/json_messages.parquet"
    )
    root = new_scratch_path(spark, "retry-filter")
    replay = Replay(deliveries, F.unix_micros("appended_at"), f"{root}/input")
    output_path = f"{root}/kept"
    paths = output_path, f"{root}/late", f"{root}/state"
    for _ in replay:
        query = deduplicate_messages(
            replay.stream, *paths, partitions=replay.state_partitions
        )
        query.awaitTermination()
    deduped_df = spark.read.schema(MESSAGE_SCHEMA).parquet(output_path)
    return deduped_df.select(
        *MESSAGE_KEY, "appended_at", F.length("payload").alias("payload_bytes")
    )
