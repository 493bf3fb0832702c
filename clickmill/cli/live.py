"""Subcommands for streaming jobs, which run until Ctrl-C or SIGTERM unless --once is set."""

import signal
import threading
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill import schema
from clickmill.cli.arguments import add_run_time_argument, command, seconds
from clickmill.publishing import CommitJournal, KeyedTable
from clickmill.sources.folders import (
    stream_options,
    read_outbox_stream,
    read_parquet_stream,
)
from clickmill.sources.growing import TailingInbox
from clickmill.sources.inbox import (
    DrainedInbox,
    Inbox,
    watch_flat_folder,
    watch_landing,
)
from clickmill.streaming import aggregates, batchers, ingest
from clickmill.streaming.runtime import (
    AVAILABLE_NOW,
    MAX_REWIND,
    Trigger,
    format_interval,
    supervise_queries,
)

_LIVE_TABLES = {
    "hourly-counts": (aggregates.hourly_counts, aggregates.HOURLY_COUNTS_KEY),
    "user-profiles": (aggregates.user_profiles, aggregates.USER_PROFILES_KEY),
}

_WINDOWS = {
    "sliding-revenue": aggregates.sliding_revenue,
    "visits": aggregates.visits,
    "cart-conversions": aggregates.cart_conversions,
}

# Spark retains progress for the last 100 micro-batches, so checking every 30 misses none.
_STEPS_PER_INSPECTION = 30


def _build_trigger(args: Namespace) -> Trigger:
    return (
        AVAILABLE_NOW if args.once else {"processingTime": format_interval(args.every)}
    )


def _await_queries(
    queries: Sequence[StreamingQuery],
    args: Namespace,
    on_tick: Callable[[], None] | None = None,
    triggers_per_tick: int = 1,
) -> None:
    """Block until the queries process all available input (--once) or a signal stops them."""
    if args.once:
        for query in queries:
            query.awaitTermination()
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    supervise_queries(queries, stop_event, args.every * triggers_per_tick, on_tick)


def _run_batcher(batcher: batchers.Batcher, args: Namespace) -> dict:
    _await_queries([batcher.start(_build_trigger(args))], args, batcher.tick)
    if args.drain:
        batcher.drain()
    return batcher.journal.totals


def _inbox(spark: SparkSession, args: Namespace) -> Inbox:
    if args.follow:
        options = {
            "files_per_step": args.max_files,
            "settles_after": args.settles_after,
        }
        return TailingInbox(spark, args.landing, 1 if args.flat else 2, **options)
    return (watch_flat_folder if args.flat else watch_landing)(
        spark, args.landing, args.max_files
    )


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if "/" in args.events:
        return read_parquet_stream(
            spark, args.events, schema.ARCHIVED_EVENT_SCHEMA, args.max_files
        )
    return spark.readStream.options(**stream_options(args.max_files)).table(args.events)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.outbox_topic:
        return read_outbox_stream(spark, args.topic, args.outbox_topic, args.max_files)
    return read_parquet_stream(spark, args.topic, schema.MESSAGE_SCHEMA, args.max_files)


def watch(spark: SparkSession, args: Namespace) -> dict:
    """Watch a landing directory and archive its events in size- or time-based batches."""
    inbox = _inbox(spark, args)
    archiver = batchers.LandingArchiver(
        inbox, args.archive, args.quarantine, args.state, args.batch_size, args.max_wait
    )
    return _run_batcher(archiver, args)


def ingest_lines(spark: SparkSession, args: Namespace) -> dict:
    """Ingest the lines of each new landing file into a table exactly once."""
    query = ingest.ingest_lines(
        _inbox(spark, args), args.target, args.state, _build_trigger(args)
    )
    _await_queries([query], args)
    return CommitJournal(spark, f"{args.state}/journal").totals


def drain_landing(spark: SparkSession, args: Namespace) -> dict:
    """Archive each *.json file by event hour, then move it out of the landing directory."""
    options = {
        "depth": 1 if args.flat else 2,
        "suffix": ".json",
        "files_per_step": args.max_files,
    }
    inbox = DrainedInbox(spark, args.landing, args.taken, **options)
    paths = args.archive, args.quarantine, args.state
    _await_queries(
        [ingest.archive_new_lines(inbox, *paths, _build_trigger(args))], args
    )
    return CommitJournal(spark, f"{args.state}/journal").totals


def _batching_options(args: Namespace) -> dict:
    limits = {
        "size": args.batch_size,
        "max_wait": args.max_wait,
        "max_rewind": args.max_rewind,
    }
    return {**limits, "whole_keys": bool(args.outbox_topic)}


def archive_topic(spark: SparkSession, args: Namespace) -> dict:
    """Archive a topic's Avro messages in batches, as Avro files."""
    messages = _read_message_stream(spark, args)
    paths = args.archive, args.quarantine, args.state
    archiver = batchers.AvroArchiver(messages, *paths, **_batching_options(args))
    return _run_batcher(archiver, args)


def batch_topic(spark: SparkSession, args: Namespace) -> dict:
    """Batch a topic's messages by size or time, regardless of payload."""
    messages = _read_message_stream(spark, args)
    paths = args.target, args.state
    batcher = batchers.TopicBatcher(messages, *paths, **_batching_options(args))
    return _run_batcher(batcher, args)


def transform_topic(spark: SparkSession, args: Namespace) -> dict:
    """Transform a topic's JSON events and append them to a processed table."""
    messages = _read_message_stream(spark, args)
    paths = args.processed, args.quarantine, args.state
    query = ingest.transform_topic(
        messages, *paths, args.run_time, _build_trigger(args), args.max_rewind
    )
    _await_queries([query], args)
    return CommitJournal(spark, f"{args.state}/journal").totals


def drop_retries(spark: SparkSession, args: Namespace) -> dict:
    """Deduplicate a topic's messages, dropping redeliveries and retries within the retry window."""
    messages = _read_message_stream(spark, args)
    paths = args.target, args.set_aside, args.state
    query = ingest.deduplicate_messages(
        messages, *paths, args.within, args.max_lag, _build_trigger(args)
    )
    _await_queries([query], args)
    return CommitJournal(spark, f"{args.state}/journal").totals


def append_hourly(spark: SparkSession, args: Namespace) -> dict:
    """Append events to a Parquet table partitioned by event hour, regardless of lateness."""
    events = _read_event_stream(spark, args)
    queries = ingest.append_hourly(
        events, args.target, args.set_aside, args.state, _build_trigger(args)
    )
    _await_queries(queries, args)
    return {}


def live_table(spark: SparkSession, args: Namespace) -> dict:
    """Upsert running totals from an event stream into a table."""
    aggregate, key = _LIVE_TABLES[args.kind]
    totals = aggregate(_read_event_stream(spark, args))
    table = KeyedTable(spark, args.target, key)
    _await_queries(
        [aggregates.upsert_totals(totals, table, args.state, _build_trigger(args))],
        args,
    )
    return {}


def live_windows(spark: SparkSession, args: Namespace) -> dict:
    """Write event-time windows as they are finalized."""
    windows, out_of_range_events = _WINDOWS[args.kind](
        _read_event_stream(spark, args), args.state, args.max_skew
    )
    paths = args.target, args.set_aside, args.state

    def process_backlog() -> None:
        for query in aggregates.write_windows(windows, out_of_range_events, *paths):
            query.awaitTermination()
            aggregates.require_no_late_rows(query)

    if not args.once:
        queries = aggregates.write_windows(
            windows, out_of_range_events, *paths, _build_trigger(args)
        )
        check_late_rows = partial(aggregates.require_no_late_rows, queries[0])
        _await_queries(queries, args, check_late_rows, _STEPS_PER_INSPECTION)
        check_late_rows()
    # Process the backlog before draining; once the windows close, it would count as late data.
    if args.once or args.drain:
        process_backlog()
    if args.drain:
        aggregates.signal_end_of_input(spark, args.state)
        process_backlog()
    return {}


def _add_live_command(
    subparsers, run, *positionals: str, drains: bool = False
) -> ArgumentParser:
    parser = command(subparsers, run, *positionals, "state")
    parser.add_argument(
        "--once", action="store_true", help="handle what is there, then stop"
    )
    parser.add_argument(
        "--every", type=seconds, default="1", help="seconds between looks for input"
    )
    parser.add_argument("--max-files", type=int, help="most input files per step")
    if "topic" in positionals:
        parser.add_argument(
            "--outbox-topic", help="the folder is an outbox; read this topic of it"
        )
    if run in (archive_topic, batch_topic, transform_topic):
        parser.add_argument(
            "--max-rewind",
            type=seconds,
            default=MAX_REWIND,
            help="seconds to remember messages",
        )
    if "landing" in positionals:
        parser.add_argument(
            "--flat", action="store_true", help="files lie directly in the folder"
        )
    if run in (watch, ingest_lines):
        parser.add_argument(
            "--follow", action="store_true", help="also take lines appended later"
        )
        parser.add_argument(
            "--settles-after",
            type=seconds,
            default=schema.MAX_WAIT,
            help="with --follow, seconds after which a last line needs no line feed",
        )
    parser.add_argument(
        "--drain",
        action=BooleanOptionalAction,
        default=drains,
        help="on stopping, write open batches, or close all windows for good",
    )
    return parser


def add_commands(subparsers) -> None:
    for parser in (
        _add_live_command(
            subparsers, watch, "landing", "archive", "quarantine", drains=True
        ),
        _add_live_command(
            subparsers, archive_topic, "topic", "archive", "quarantine", drains=True
        ),
        _add_live_command(subparsers, batch_topic, "topic", "target", drains=True),
    ):
        parser.add_argument("--batch-size", type=int, default=schema.BATCH_SIZE)
        parser.add_argument(
            "--max-wait", type=seconds, default=schema.MAX_WAIT, help="in seconds"
        )

    _add_live_command(subparsers, ingest_lines, "landing", "target")
    _add_live_command(
        subparsers, drain_landing, "landing", "archive", "quarantine", "taken"
    )
    add_run_time_argument(
        _add_live_command(
            subparsers, transform_topic, "topic", "processed", "quarantine"
        )
    )

    parser = _add_live_command(subparsers, drop_retries, "topic", "target", "set_aside")
    parser.add_argument(
        "--within", type=seconds, default=ingest.RETRY_WINDOW, help="in seconds"
    )
    parser.add_argument(
        "--max-lag", type=seconds, default=ingest.MAX_PARTITION_LAG, help="in seconds"
    )

    _add_live_command(subparsers, append_hourly, "events", "target", "set_aside")

    parser = _add_live_command(subparsers, live_table, "events", "target")
    parser.add_argument("--kind", choices=_LIVE_TABLES, required=True)

    parser = _add_live_command(
        subparsers, live_windows, "events", "target", "set_aside"
    )
    parser.add_argument("--kind", choices=_WINDOWS, required=True)
    parser.add_argument(
        "--max-skew", type=seconds, default=aggregates.MAX_SKEW, help="in seconds"
    )
