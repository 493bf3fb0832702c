"""Jobs that transform raw events into the processed Parquet table and a deduplicated table."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.columns import (
    DAY_MS,
    floor_div,
    format_epoch_millis,
    timestamp_literal,
    purchase_price,
    utc_date,
)
from clickmill.publishing import KeyedTable, Storage, publishing, require_equal_counts
from clickmill.schema import (
    ARCHIVED_EVENT_SCHEMA,
    PROCESSED_SCHEMA,
    PROCESSED_FIELDS,
    PROCESSED_PARTITIONS,
    RUN_TIME,
    SCALAR_FIELDS,
)
from clickmill.session import new_scratch_path
from clickmill.sources.folders import scratch_database, qualified_table_name

log = logging.getLogger(__name__)

# Start times of the second and third archive loads.
LOAD_STARTS = (datetime(2025, 3, 1, tzinfo=UTC), datetime(2025, 3, 10, tzinfo=UTC))

# Partition value for events with a null timestamp; no real event time maps to this day.
_NULL_DAY_SENTINEL = -1


def processing_time_columns(run_time: datetime | None = None) -> dict[str, Column]:
    """Return the processing timestamp and UTC date columns, defaulting to the query start time."""
    timestamp = timestamp_literal(run_time) if run_time else F.current_timestamp()
    return {
        "processing_timestamp": timestamp,
        "processing_date": utc_date(F.unix_millis(timestamp)),
    }


def run_stamp_processing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the archived events with a fixed processing timestamp and date."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return events.select(*SCALAR_FIELDS).withColumns(processing_time_columns(RUN_TIME))


def process_events(
    events: DataFrame,
    run_time: datetime | None = None,
    keep: Sequence[str] = (),
    processing_date: Column | None = None,
) -> DataFrame:
    """Format each event's timestamp, extract its purchase price and add processing time columns.

    session_id and event_properties are dropped unless listed in `keep`. A backfill passes the
    `processing_date` of the run it replaces.
    """
    time_columns = processing_time_columns(run_time)
    run_date = (
        time_columns["processing_date"] if processing_date is None else processing_date
    )
    return events.select(
        *keep,
        "user_id",
        format_epoch_millis("event_timestamp").alias("event_timestamp"),
        "event_type",
        "product_id",
        time_columns["processing_timestamp"].alias("processing_timestamp"),
        purchase_price().alias("price"),
        run_date.alias("processing_date"),
    )


def transform_table(
    spark: SparkSession,
    job_name: str,
    database: str,
    table: str,
    output_path: str,
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Process a full catalog table and append it to `output_path`. `run_time` defaults to now.

    The input is read once. A projection cannot drop rows, so only the output is counted.
    There is no shuffle: a run has few output partitions, and repartitioning by them would move
    the whole table while skewing most rows (the page views) onto the same tasks.
    """
    try:
        events = spark.table(qualified_table_name(database, table))
        processed = process_events(events, run_time or datetime.now(UTC))
        with publishing(spark, processed=output_path) as commit:
            commit.notes["job_name"] = job_name
            processed.write.partitionBy(*PROCESSED_PARTITIONS).parquet(
                commit.path("processed")
            )
            written = spark.read.schema(PROCESSED_SCHEMA).parquet(
                commit.path("processed")
            )
            commit.counts["processed"] = written.count()
    except Exception:
        log.exception("%s failed", job_name)
        raise
    log.info("%s succeeded: %d rows", job_name, commit.counts["processed"])
    return commit.counts


def run_process_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the transform once over the catalog table and return the processed table."""
    output_path = new_scratch_path(spark, "processed")
    database = scratch_database(spark)
    spark.catalog.createTable(
        f"{database}.raw_events",
        path=Storage(spark, sf_dir).uri(f"{sf_dir}/raw_events.parquet"),
        source="parquet",
        schema=StructType.fromDDL(ARCHIVED_EVENT_SCHEMA),
    )
    transform_table(
        spark, "process_events", database, "raw_events", output_path, RUN_TIME
    )
    return (
        spark.read.schema(PROCESSED_SCHEMA)
        .parquet(output_path)
        .select(*PROCESSED_FIELDS)
    )


def backfill(
    events: DataFrame,
    output_path: str,
    start_date: date | None = None,
    end_date: date | None = None,
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Reprocess an inclusive date range (all dates by default) and replace its partitions.

    Each daily run is assumed to cover the rows archived that day. The new partitions are written
    and counted first. Every existing partition in the range, including those of event types that
    no longer occur, is then moved into the journal entry, from which it can be restored. Files
    for other dates are not touched.
    """
    spark = events.sparkSession
    if start_date:
        events = events.where(
            F.col("archived_at")
            >= timestamp_literal(datetime.combine(start_date, time.min))
        )
    if end_date:
        end_exclusive = datetime.combine(end_date + timedelta(days=1), time.min)
        events = events.where(F.col("archived_at") < timestamp_literal(end_exclusive))
    archive_date = utc_date(F.unix_millis("archived_at"))
    processed = process_events(
        events, run_time or datetime.now(UTC), processing_date=archive_date
    )
    with publishing(spark, processed=output_path) as commit:
        (
            processed.hint("rebalance", *PROCESSED_PARTITIONS)
            .write.partitionBy(*PROCESSED_PARTITIONS)
            .parquet(commit.path("processed"))
        )
        written = spark.read.schema(PROCESSED_SCHEMA).parquet(commit.path("processed"))
        commit.counts["processed"] = written.count()
        require_equal_counts(read=events.count(), written=commit.counts["processed"])
        stale_partitions = [
            f"{type_dir}/{date_dir}"
            for type_dir in commit.storage.names(output_path)
            for date_dir in commit.storage.names(f"{output_path}/{type_dir}")
            if (start_date or date.min)
            <= date.fromisoformat(date_dir[-10:])
            <= (end_date or date.max)
        ]
        commit.replace("processed", stale_partitions)
    return commit.counts


def run_backfill_processed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all dates, backfill 8 to 10 March 2025 a day later, and return the table."""
    output_path = new_scratch_path(spark, "backfilled")
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    backfill(events, output_path, run_time=RUN_TIME)
    backfill(
        events,
        output_path,
        date(2025, 3, 8),
        date(2025, 3, 10),
        RUN_TIME + timedelta(days=1),
    )
    return (
        spark.read.schema(PROCESSED_SCHEMA)
        .parquet(output_path)
        .select(*PROCESSED_FIELDS)
    )


def event_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Open the deduplicated event table: price, its archived_at, n_copies, first_load, last_load."""
    return KeyedTable(spark, table_path, SCALAR_FIELDS, _event_day(), fold_every=4)


def _event_day() -> Column:
    return F.coalesce(floor_div("event_timestamp", DAY_MS), F.lit(_NULL_DAY_SENTINEL))


def upsert_events(events: DataFrame, load_no: int, table_path: str) -> bool:
    """Insert new events, however late they arrive, and update redelivered ones.

    The price comes from the most recently archived duplicate. Only the event dates present in the
    load are read, and only its events are written. Skip the load and return False if already merged.
    """
    table = event_table(events.sparkSession, table_path)
    load_id = f"load-{load_no}"
    if load_id in table:
        return False
    records = events.select(
        *SCALAR_FIELDS,
        "archived_at",
        F.col("event_properties")["price"].alias("price"),
        F.lit(1).cast("bigint").alias("n_copies"),
        F.lit(load_no).alias("first_load"),
        F.lit(load_no).alias("last_load"),
    )
    if table.exists:
        # The set of distinct days is small enough to collect to the driver.
        existing = table.read(set(records.agg(F.collect_set(_event_day())).first()[0]))
        incoming_keys = records.select(*SCALAR_FIELDS).distinct()
        join_condition = [
            F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))
            for field in SCALAR_FIELDS
        ]
        matched = existing.alias("old").join(
            incoming_keys.alias("new"), join_condition, "semi"
        )
        records = records.unionByName(matched)
    merged = (
        records.groupBy(*SCALAR_FIELDS)
        .agg(
            F.max(F.struct("archived_at", "price")).alias("latest"),
            F.sum("n_copies").alias("n_copies"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .select(*SCALAR_FIELDS, "latest.*", "n_copies", "first_load", "last_load")
    )
    table.upsert(load_id, merged)
    return True


def run_merge_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated events after three loads and a replay of the second."""
    table_path = new_scratch_path(spark, "merged")
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    after_load_1, after_load_2 = (
        F.col("archived_at") >= timestamp_literal(start) for start in LOAD_STARTS
    )
    load_filters = {1: ~after_load_1, 2: after_load_1 & ~after_load_2, 3: after_load_2}
    for load_no in (1, 2, 3, 2):
        upsert_events(events.where(load_filters[load_no]), load_no, table_path)
    merged = event_table(spark, table_path).read()
    return merged.select(*SCALAR_FIELDS, "price", "n_copies", "first_load", "last_load")
