"""File, partition and offset audits that check data completeness across pipeline stages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import (
    HOUR_MS,
    floor_div,
    partition_keys_from_path,
    to_micros,
    partition_keys,
    extract_producer,
)
from clickmill.operators.ordering import with_running_max, number_rows
from clickmill.operators.parsing import (
    text_fields,
    filter_timestamped_lines,
    with_event_time,
)
from clickmill.schema import (
    ARCHIVED_LINE_SCHEMA,
    ARRIVAL_ORDER,
    AVRO_TOPIC,
    BATCH_SIZE,
    HOURLY_PARTITIONS,
    JSON_TOPIC,
    LANDED_LINE_SCHEMA,
    MAX_WAIT,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    SCALAR_FIELDS,
)
from clickmill.session import ensure_checkpoint_dir


def landing_totals(landing: DataFrame) -> DataFrame:
    """Return one row with n_files, n_lines and n_events (the lines eligible for archiving)."""
    return with_event_time(landing).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.count("event_timestamp").alias("n_events"),
    )


def run_count_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files, lines and events in the landing zone."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    return landing_totals(lines)


def archive_totals(archive: DataFrame) -> DataFrame:
    """Return one row with n_batches (the file count) and n_lines."""
    return archive.agg(
        F.count_distinct("file_path").alias("n_batches"), F.count("*").alias("n_lines")
    )


def run_count_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the batch files and lines in the archive."""
    lines = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    return archive_totals(lines)


def lines_per_hour(archive: DataFrame) -> DataFrame:
    """Count the lines in each date/hour partition."""
    return (
        archive.groupBy("file_path")
        .agg(F.count("*").alias("n_lines"))
        .withColumns(partition_keys_from_path("file_path"))
        .groupBy(*HOURLY_PARTITIONS)
        .agg(F.sum("n_lines").alias("n_lines"))
    )


def run_count_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines in each date/hour partition of the archive."""
    lines = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    return lines_per_hour(lines)


def tail_per_file(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return each file's last `count` lines, with from_end = 1 for the last line.

    Spark also applies the limit before the shuffle, so only a large file's candidate rows are
    shuffled.
    """
    tail_window = Window.partitionBy("file_path").orderBy(F.desc("line_no"))
    return lines.select(
        "file_path",
        "line_no",
        F.row_number().over(tail_window).alias("from_end"),
        "line",
    ).where(F.col("from_end") <= count)


def run_tail_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last ten lines of every landing and archive file."""
    landing = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    archive = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    landing_tail = tail_per_file(landing).select(F.lit("landing").alias("stage"), "*")
    archive_tail = tail_per_file(archive).select(F.lit("archive").alias("stage"), "*")
    return landing_tail.unionByName(archive_tail)


def audit_batch_sizes(archive: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Classify files as full, short or oversized. Short files are expected after batch timeouts."""
    n_lines = F.col("n_lines")
    size_class = (
        F.when(n_lines < size, "short")
        .when(n_lines > size, "oversized")
        .otherwise("full")
    )
    return (
        archive.groupBy("file_path")
        .agg(F.count("*").alias("n_lines"))
        .withColumns({"size_class": size_class, "passed": n_lines <= size})
    )


def run_audit_batch_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each archive file as full, short or oversized."""
    lines = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    return audit_batch_sizes(lines)


def audit_partitions(archive: DataFrame) -> DataFrame:
    """Count files, lines, missing timestamps and mispartitioned lines per date/hour partition."""
    expected = partition_keys(F.col("own_hour") * HOUR_MS)
    missing_timestamp = F.col("own_hour").isNull()
    wrong_partition = (expected["event_date"] != F.col("event_date")) | (
        expected["hour"] != F.col("hour")
    )
    return (
        with_event_time(archive)
        .groupBy("file_path", floor_div("event_timestamp", HOUR_MS).alias("own_hour"))
        .count()
        .withColumns(partition_keys_from_path("file_path"))
        .groupBy(*HOURLY_PARTITIONS)
        .agg(
            F.count_distinct("file_path").alias("n_files"),
            F.sum("count").alias("n_lines"),
            F.sum(F.when(missing_timestamp, F.col("count")).otherwise(0)).alias(
                "n_untimed"
            ),
            F.sum(F.when(wrong_partition, F.col("count")).otherwise(0)).alias(
                "n_misfiled"
            ),
        )
    )


def run_audit_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count files, lines, missing timestamps and mispartitioned lines per archive partition."""
    lines = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    return audit_partitions(lines)


def verify_archive(
    landing: DataFrame, archive: DataFrame, size: int = BATCH_SIZE
) -> DataFrame:
    """Compare stage totals per producer. Passes if line counts match and no file is oversized."""
    landing_counts = landing.groupBy("producer", "file_path").agg(
        F.count("*").alias("n_landed")
    )
    archive_counts = (
        archive.groupBy("file_path")
        .agg(F.count("*").alias("n_lines"))
        .withColumns(
            {
                "producer": extract_producer("file_path"),
                **partition_keys_from_path("file_path"),
            }
        )
    )
    partition_counts = (
        landing_counts.unionByName(archive_counts, allowMissingColumns=True)
        .groupBy("producer", *HOURLY_PARTITIONS)
        .agg(
            F.count("n_landed").alias("landing_files"),
            F.coalesce(F.sum("n_landed"), F.lit(0)).alias("landed_lines"),
            F.count("n_lines").alias("archive_files"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).alias("archived_lines"),
            F.count_if(F.col("n_lines") < size).alias("short_files"),
            F.count_if(F.col("n_lines") > size).alias("oversized_files"),
        )
    )
    passed = (F.col("archived_lines") == F.col("landed_lines")) & (
        F.col("oversized_files") == 0
    )
    count_cols = ("landing_files", "landed_lines", "archive_files", "archived_lines")
    return (
        partition_counts.groupBy("producer")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct("event_date").alias("n_dates"),
            F.count("hour").alias("n_hours"),
            F.sum("short_files").alias("short_files"),
            F.sum("oversized_files").alias("oversized_files"),
        )
        .withColumn("passed", passed)
    )


def run_verify_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check per producer that landing and archive line counts match and no batch is oversized."""
    landing = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    archive = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    return verify_archive(landing, archive)


def _union_stage_events(landing: DataFrame, archive: DataFrame) -> DataFrame:
    """Union landing and archive events so they can be compared by aggregation instead of a join."""
    landing_lines = landing.select("producer", "line", F.lit(True).alias("landed"))
    archive_lines = archive.select(extract_producer("file_path"), "line", F.lit(False))
    return filter_timestamped_lines(landing_lines.union(archive_lines))


def reconcile_counts(landing: DataFrame, archive: DataFrame) -> DataFrame:
    """Reconcile stage event counts per producer and event hour: balanced, missing or surplus."""
    events = _union_stage_events(landing, archive).withColumns(
        partition_keys("event_timestamp")
    )
    difference = F.col("n_archived") - F.col("n_landed")
    status = (
        F.when(difference < 0, "missing")
        .when(difference > 0, "surplus")
        .otherwise("balanced")
    )
    return (
        events.groupBy("producer", *HOURLY_PARTITIONS)
        .agg(
            F.count_if("landed").alias("n_landed"),
            F.count_if(~F.col("landed")).alias("n_archived"),
        )
        .withColumns({"difference": difference, "status": status})
    )


def run_reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile landing and archive event counts per producer and event hour."""
    landing = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    archive = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    return reconcile_counts(landing, archive)


def find_lost_events(landing: DataFrame, archive: DataFrame) -> DataFrame:
    """Return events with fewer (lost) or more (surplus) copies in the archive than in landing.

    Events are matched on their parsed scalar fields, since archiving may reserialize a line.
    """
    events = _union_stage_events(landing, archive).withColumns(text_fields())
    mismatch_type = F.when(F.col("n_archived") < F.col("n_landed"), "lost").otherwise(
        "surplus"
    )
    return (
        events.groupBy("producer", *SCALAR_FIELDS)
        .agg(
            F.count_if("landed").alias("n_landed"),
            F.count_if(~F.col("landed")).alias("n_archived"),
        )
        .where(F.col("n_landed") != F.col("n_archived"))
        .withColumn("problem", mismatch_type)
    )


def run_find_lost_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return events with missing or extra copies in the archive."""
    landing = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    archive = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    return find_lost_events(landing, archive)


def lines_to_replay(landing: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the landing lines to replay so that no event is missing from the archive.

    If an event has more copies in landing than in the archive, the latest copies are assumed
    lost. Only those events' copies are sorted, and a heavily duplicated event is spread across
    tasks to avoid skew.
    """
    ensure_checkpoint_dir(landing.sparkSession)
    join_keys = ["producer", *SCALAR_FIELDS]
    lost_events = (
        find_lost_events(landing, archive)
        .where(F.col("problem") == "lost")
        .checkpoint()
    )
    landing_events = (
        filter_timestamped_lines(landing).withColumns(text_fields()).drop("json")
    )
    join_condition = [
        F.col(f"landed.{key}").eqNullSafe(F.col(f"lost.{key}")) for key in join_keys
    ]
    replay_candidates = (
        landing_events.alias("landed")
        .join(lost_events.alias("lost"), join_condition)
        .select("landed.*", "n_archived")
        .checkpoint()
    )
    return (
        number_rows(replay_candidates, join_keys, ARRIVAL_ORDER, "copy_no")
        .where(F.col("copy_no") >= F.col("n_archived"))
        .select("file_path", "line_no", "producer", "arrived_at", "line")
    )


def run_lines_to_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landing lines needed to backfill events missing from the archive."""
    landing = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    archive = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
        f"{sf_dir}/archive_lines.parquet"
    )
    return lines_to_replay(landing, archive)


def audit_offsets(deliveries: DataFrame) -> DataFrame:
    """Report redeliveries and offset gaps per topic and partition.

    Offsets are bucketed into blocks of about a million. Gaps within a block are computed locally,
    so the window over each partition processes only one row per block.
    """
    keys = ["topic", "partition_id"]
    offsets = F.sort_array(F.collect_set("message_offset"))
    gap_sizes = F.transform(
        "offsets", lambda offset, i: offset - F.get("offsets", i - 1) - 1
    )
    prev_last_offset = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("block")
    )
    blocks = (
        deliveries.groupBy(*keys, F.shiftright("message_offset", 20).alias("block"))
        .agg(F.count("*").alias("n_deliveries"), offsets.alias("offsets"))
        .withColumn("gaps", F.filter(gap_sizes, lambda gap: gap > 0))
        .select(
            *keys,
            "block",
            "n_deliveries",
            F.size("offsets").alias("n_messages"),
            F.array_min("offsets").alias("first_offset"),
            F.array_max("offsets").alias("last_offset"),
            F.size("gaps").alias("n_gaps"),
            F.array_max("gaps").alias("longest_gap"),
        )
        .withColumn("gap_before", F.col("first_offset") - prev_last_offset - 1)
    )
    n_offsets = F.max("last_offset") - F.min("first_offset") + 1
    return blocks.groupBy(*keys).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.sum("n_messages").alias("n_messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("n_gaps") + F.count_if(F.col("gap_before") > 0)).alias("n_gaps"),
        (n_offsets - F.sum("n_messages")).alias("n_skipped"),
        F.max(F.greatest("longest_gap", "gap_before", F.lit(0))).alias("longest_gap"),
    )


def run_audit_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report skipped and redelivered messages per partition of the JSON and Avro topics."""
    json_topic = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/json_messages.parquet"
    )
    avro_topic = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/avro_messages.parquet"
    )
    deliveries = json_topic.withColumn("topic", F.lit(JSON_TOPIC)).unionByName(
        avro_topic.withColumn("topic", F.lit(AVRO_TOPIC))
    )
    return audit_offsets(deliveries)


def audit_event_order(deliveries: DataFrame) -> DataFrame:
    """Count events delivered out of order within their session, per JSON topic partition.

    Each session's running max timestamp is computed over blocks of offsets, so a large crawler
    session does not have to fit in one task. Redeliveries are deduplicated and non-event messages
    are ignored.
    """
    session_keys = ["partition_id", "session_id"]
    lines = deliveries.select(
        *MESSAGE_KEY, F.col("payload").cast("string").alias("line")
    )
    events = (
        filter_timestamped_lines(lines)
        .select(
            *MESSAGE_KEY,
            text_fields()["session_id"].alias("session_id"),
            "event_timestamp",
        )
        .dropna()
        .distinct()
    )
    lateness_ms = F.col("newest_ms") - F.col("event_timestamp")
    return (
        with_running_max(
            events,
            session_keys,
            ["message_offset"],
            "event_timestamp",
            "newest_ms",
            block_width=1 << 20,
        )
        .groupBy(*session_keys)
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(lateness_ms > 0).alias("n_behind"),
            F.max(lateness_ms).alias("max_behind_ms"),
        )
        .groupBy("partition_id")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count("*").alias("n_sessions"),
            F.sum("n_behind").alias("n_behind"),
            F.count_if(F.col("n_behind") > 0).alias("n_disordered_sessions"),
            F.max("max_behind_ms").alias("max_behind_ms"),
        )
    )


def run_audit_event_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit per-session event ordering in each partition of the JSON topic."""
    return audit_event_order(
        spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf_dir}/json_messages.parquet")
    )


def landing_silences(
    landing: DataFrame, longer_than: timedelta = MAX_WAIT
) -> DataFrame:
    """Find each producer's delivery gaps and the size of the backlog delivered after each gap.

    Arrivals are grouped into time buckets of width `longer_than`. A longer gap cannot fit in one
    bucket, so the window only needs each bucket's first and last arrival.
    """
    threshold_us = to_micros(longer_than)
    time_bucket = floor_div(F.unix_micros("arrived_at"), max(threshold_us, 1))
    gap_us = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    prev_arrival = F.lag("last").over(Window.partitionBy("producer").orderBy("period"))
    return (
        landing.groupBy("producer", "arrived_at")
        .count()
        .groupBy("producer", time_bucket.alias("period"))
        .agg(
            F.min("arrived_at").alias("silent_until"),
            F.min_by("count", "arrived_at").alias("n_backlog"),
            F.max("arrived_at").alias("last"),
        )
        .withColumn("silent_from", prev_arrival)
        .where(gap_us > threshold_us)
        .withColumn("silence_ms", floor_div(gap_us, 1000))
        .select("producer", "silent_from", "silent_until", "silence_ms", "n_backlog")
    )


def run_landing_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each producer's delivery gaps longer than five minutes."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    return landing_silences(lines)
