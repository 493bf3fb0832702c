"""Subcommands for batch jobs."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.cli.arguments import add_run_time_argument, command, read_events
from clickmill.operators.checks import EventRules
from clickmill.plans import archive as archiving
from clickmill.plans import avro_archive, landing
from clickmill.plans import end_to_end as stages
from clickmill.plans import transform as transforming
from clickmill.plans.avro_catalog import AvroCatalog
from clickmill.plans.price_history import load_prices
from clickmill.schema import MAX_LINES_PER_FILE
from clickmill.sources.folders import (
    read_lines,
    register_archive,
    stream_options,
    qualified_table_name,
)
from clickmill.streaming.ingest import transform_incrementally


def produce(spark: SparkSession, args: Namespace) -> dict:
    """Convert application actions to events and write them to a landing directory."""
    return landing.produce_landing_files(
        spark.read.parquet(args.actions),
        args.producer_folder,
        args.set_aside,
        args.user_prefix,
        args.product_prefix,
    )


def publish_json(spark: SparkSession, args: Namespace) -> dict:
    """Publish events as JSON messages."""
    return landing.publish_json(
        read_events(spark, args.events), args.topic, args.outbox
    )


def publish_avro(spark: SparkSession, args: Namespace) -> dict:
    """Publish events as Avro messages."""
    events = read_events(spark, args.events)
    return landing.publish_avro(events, args.topic, args.outbox, args.rejected)


def validate(spark: SparkSession, args: Namespace) -> dict:
    """Validate landing lines and split them into accepted and rejected outputs."""
    rules = EventRules(args.types, tuple(args.price_range))
    lines = read_lines(spark, args.landing)
    return landing.split_landing(lines, args.accepted, args.rejected, rules)


def salvage(spark: SparkSession, args: Namespace) -> dict:
    """Recover complete events from lines that are not exactly one JSON object."""
    return landing.salvage_lines(
        read_lines(spark, args.landing), args.target, args.quarantine
    )


def archive(spark: SparkSession, args: Namespace) -> dict:
    """Archive all landed events, partitioned by event date and hour."""
    lines = read_lines(spark, args.landing)
    return archiving.archive_by_event_hour(
        lines, args.archive, args.quarantine, args.max_lines, args.run_id
    )


def archive_batches(spark: SparkSession, args: Namespace) -> dict:
    """Archive all landed events in fixed-size batches."""
    lines = read_lines(spark, args.landing)
    return archiving.archive_in_batches(
        lines, args.archive, args.quarantine, args.batch_size
    )


def erase(spark: SparkSession, args: Namespace) -> dict:
    """Delete all archived events for users who have been inactive since the cutoff."""
    return archiving.erase_lapsed_users(spark, args.archive, args.cut_off)


def compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact an archive into fewer, larger files, partitioned by event hour."""
    return archiving.compact_archive(
        read_lines(spark, args.archive), args.compacted, args.max_lines
    )


def export_avro(spark: SparkSession, args: Namespace) -> dict:
    """Convert events to Avro files."""
    return archiving.export_avro(
        read_events(spark, args.events), args.files, args.rejected
    )


def transform(spark: SparkSession, args: Namespace) -> dict:
    """Transform raw events from a catalog table and append them to the processed table."""
    if args.archive:
        register_archive(spark, args.database, args.table, args.archive)
    if not args.state:
        return transforming.transform_table(
            spark,
            args.job_name,
            args.database,
            args.table,
            args.processed,
            args.run_time,
        )
    event_stream = spark.readStream.options(**stream_options()).table(
        qualified_table_name(args.database, args.table)
    )
    return transform_incrementally(
        event_stream, args.processed, args.state, args.job_name, args.run_time
    )


def transform_avro(spark: SparkSession, args: Namespace) -> dict:
    """Transform raw events from Avro files and append them to the processed table."""
    paths = args.files, args.processed, args.report
    return avro_archive.transform_avro_files(spark, *paths, args.run_time)


def transform_new_avro(spark: SparkSession, args: Namespace) -> dict:
    """Register an Avro archive and transform the files not committed by a previous run."""
    names = args.job_name, args.database, args.table
    paths = args.files, args.processed, args.report, args.state
    return avro_archive.transform_new_files(spark, *names, *paths, args.run_time)


def catalog_avro(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally refresh an Avro archive's catalog table, partitioned by date and hour."""
    catalog = AvroCatalog(spark, args.files, args.database, args.table, args.state)
    counts = catalog.refresh()
    if args.report:
        report_dir = f"{args.report}/refresh={counts['refresh']}"
        refresh_id = counts["refresh"]
        new_partitions = catalog.partitions().where(F.col("added_in") == refresh_id)
        new_partitions.write.parquet(f"{report_dir}/partitions")
        catalog.problems().where(F.col("refresh") == refresh_id).write.parquet(
            f"{report_dir}/problems"
        )
    return counts


def verify_avro(spark: SparkSession, args: Namespace) -> dict:
    """Validate the integrity, size, schema and partitioning of every file in an Avro archive."""
    return avro_archive.verify_avro_archive(
        spark, args.files, args.report, args.batch_size
    )


def reconcile_avro(spark: SparkSession, args: Namespace) -> dict:
    """Reconcile a topic with its Avro archive and report missing and extra events."""
    reader = spark.read.schema(schema.MESSAGE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return avro_archive.reconcile_delivery(
        reader.parquet(args.topic), args.files, args.report
    )


def backfill(spark: SparkSession, args: Namespace) -> dict:
    """Rerun the transform for a date range, overwriting only those partitions."""
    events = read_events(spark, args.events)
    return transforming.backfill(
        events, args.processed, args.first, args.last, args.run_time
    )


def merge(spark: SparkSession, args: Namespace) -> dict:
    """Upsert a batch of events into the deduplicated events table."""
    events = read_events(spark, args.events)
    return {"merged": transforming.upsert_events(events, args.load_no, args.target)}


def price_history(spark: SparkSession, args: Namespace) -> dict:
    """Apply a batch of events to the product price history table."""
    return {
        "applied": load_prices(read_events(spark, args.events), args.load, args.target)
    }


def end_to_end(spark: SparkSession, args: Namespace) -> dict:
    """Archive and catalog new landing files, then load them into the processed table."""
    lake_paths = stages.LakePaths(args.lake)
    return stages.landing_to_processed(
        spark, args.landing, lake_paths, args.database, args.table, args.run_time
    )


def add_commands(subparsers) -> None:
    parser = command(subparsers, produce, "actions", "producer_folder", "set_aside")
    parser.add_argument("--user-prefix", default=schema.USER_PREFIX)
    parser.add_argument("--product-prefix", default=schema.PRODUCT_PREFIX)

    for parser in (
        command(subparsers, publish_json, "events", "outbox"),
        command(subparsers, publish_avro, "events", "outbox", "rejected"),
    ):
        parser.add_argument("--topic", required=True)

    parser = command(subparsers, validate, "landing", "accepted", "rejected")
    parser.add_argument(
        "--types", nargs="+", default=schema.EVENT_TYPES, help="allowed event types"
    )
    parser.add_argument(
        "--price-range", nargs=2, type=float, default=schema.PRICE_RANGE
    )

    command(subparsers, salvage, "landing", "target", "quarantine")

    archive_parser = command(subparsers, archive, "landing", "archive", "quarantine")
    archive_parser.add_argument(
        "--run-id", help="a run of this name is archived only once"
    )
    for parser in (
        archive_parser,
        command(subparsers, compact, "archive", "compacted"),
    ):
        parser.add_argument(
            "--max-lines", type=int, default=MAX_LINES_PER_FILE, help="per file"
        )

    parser = command(subparsers, archive_batches, "landing", "archive", "quarantine")
    parser.add_argument("--batch-size", type=int, default=schema.BATCH_SIZE)

    parser = command(subparsers, erase, "archive")
    parser.add_argument(
        "--cut-off", type=datetime.fromisoformat, required=True, help="ISO time"
    )

    command(subparsers, export_avro, "events", "files", "rejected")

    parser = command(
        subparsers, transform, "job_name", "database", "table", "processed"
    )
    parser.add_argument(
        "--archive", help="first register this archive folder as the table"
    )
    parser.add_argument(
        "--state", help="keep progress here, and transform only new files"
    )
    add_run_time_argument(parser)

    add_run_time_argument(
        command(subparsers, transform_avro, "files", "processed", "report")
    )
    positionals = (
        "job_name",
        "database",
        "table",
        "files",
        "processed",
        "report",
        "state",
    )
    add_run_time_argument(command(subparsers, transform_new_avro, *positionals))
    parser = command(subparsers, catalog_avro, "files", "database", "table", "state")
    parser.add_argument(
        "--report", help="write the new partitions and problem files here"
    )
    parser = command(subparsers, verify_avro, "files", "report")
    parser.add_argument("--batch-size", type=int, default=schema.BATCH_SIZE)
    command(subparsers, reconcile_avro, "topic", "files", "report")

    parser = command(subparsers, backfill, "events", "processed")
    parser.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first day to redo"
    )
    parser.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last day to redo"
    )
    add_run_time_argument(parser)

    parser = command(subparsers, merge, "events", "target")
    parser.add_argument(
        "--load-no", type=int, required=True, help="a load is merged only once"
    )

    parser = command(subparsers, price_history, "events", "target")
    parser.add_argument(
        "--load", required=True, help="a load of this name is applied only once"
    )

    add_run_time_argument(
        command(subparsers, end_to_end, "landing", "lake", "database", "table")
    )
