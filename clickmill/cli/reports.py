"""Subcommands for audits, reports and models."""

from argparse import ArgumentParser, Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.analytics import audience, journeys, sales
from clickmill.cli.arguments import command, read_events
from clickmill.functions.columns import to_millis
from clickmill.models import shoppers, traffic
from clickmill.operators import audits, batching, checks, conform, messages
from clickmill.schema import MESSAGE_SCHEMA
from clickmill.sources.folders import (
    read_batch_files,
    read_hour,
    read_lines,
    scan_lines,
)
from clickmill.sources.inbox import watch_flat_folder, watch_landing
from clickmill.streaming.runtime import read_manifest


def _index_by_name(*functions) -> dict:
    return {function.__name__.replace("_", "-"): function for function in functions}


_LANDING_AUDITS = _index_by_name(
    audits.landing_totals,
    audits.landing_silences,
    audits.tail_per_file,
    batching.batch_manifest,
    checks.file_readability,
    checks.malformed_lines,
    checks.missing_keys,
    checks.type_violations,
    checks.schema_drift,
)

_ARCHIVE_AUDITS = _index_by_name(
    audits.archive_totals,
    audits.lines_per_hour,
    audits.audit_batch_sizes,
    audits.audit_partitions,
)

_TOPIC_AUDITS = _index_by_name(
    messages.first_messages,
    messages.decode_json,
    messages.decode_avro,
    audits.audit_offsets,
    audits.audit_event_order,
)

_COMPARISONS = _index_by_name(
    audits.verify_archive,
    audits.reconcile_counts,
    audits.find_lost_events,
    audits.lines_to_replay,
)

_REPORTS = _index_by_name(
    checks.unknown_event_types,
    checks.bad_purchases,
    conform.drop_redelivered,
    checks.clock_problems,
    checks.lateness_profile,
    checks.property_profile,
    sales.daily_revenue,
    sales.top_products,
    sales.referrer_attribution,
    sales.abandoned_carts,
    sales.cart_to_purchase,
    sales.bought_together,
    journeys.session_summary,
    journeys.sessionize_by_gap,
    journeys.conversion_funnel,
    audience.activity_cube,
    audience.active_users,
    audience.retention_cohorts,
    audience.link_user_ids,
    journeys.page_transitions,
    journeys.page_rank,
    sales.price_quantiles,
    audience.hot_keys,
    shoppers.recommend_products,
    shoppers.segment_users,
    traffic.detect_crawlers,
)


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return (read_batch_files if args.streamed else scan_lines)(spark, args.archive)


def audit_landing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate or profile the files in a landing directory."""
    return _LANDING_AUDITS[args.kind](read_lines(spark, args.landing))


def audit_inbox(spark: SparkSession, args: Namespace) -> DataFrame:
    """List files in a watched landing directory that have not been fully ingested."""
    inbox = (watch_flat_folder if args.flat else watch_landing)(spark, args.landing)
    return inbox.audit(read_manifest(inbox, args.state)).where(
        F.col("state") != "taken"
    )


def audit_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit an archive's batch and line counts, batch sizes or partitions."""
    return _ARCHIVE_AUDITS[args.kind](_read_archive(spark, args))


def fetch_hour(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the lines of one hourly archive partition without scanning the others."""
    return read_hour(spark, args.archive, args.date, args.hour)


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile landing data with the archive."""
    read_landing = (
        read_lines if _COMPARISONS[args.kind] is audits.lines_to_replay else scan_lines
    )
    return _COMPARISONS[args.kind](
        read_landing(spark, args.landing), _read_archive(spark, args)
    )


def audit_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview or decode a topic's messages, or audit its offsets or event order."""
    topic_messages = (
        spark.read.schema(MESSAGE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(args.topic)
    )
    return _TOPIC_AUDITS[args.kind](
        topic_messages.withColumn("topic", F.lit(args.topic))
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report or model on archived events."""
    return _REPORTS[args.kind](read_events(spark, args.events))


def distinct_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the stored daily sketches and estimate daily and cumulative distinct users."""
    audience.write_user_sketches(read_events(spark, args.events), args.target)
    return audience.estimate_distinct_users(spark, args.target)


def forecast_volume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast a week of hourly event volume."""
    forecast = traffic.forecast_hourly_volume(
        read_events(spark, args.events), args.start, args.weeks
    )
    return traffic.detect_volume_anomalies(forecast) if args.alerts else forecast


def train_purchase_model(spark: SparkSession, args: Namespace) -> dict:
    """Train and save a purchase prediction model, then evaluate it on later, held-out sessions."""
    events = read_events(spark, args.events)
    model = shoppers.PurchaseModel.fit(events, args.before)
    model.save(args.model)
    test_sessions = shoppers.build_session_features(events).where(
        F.col("start_ms") >= to_millis(args.before)
    )
    return shoppers.evaluate_predictions(model.score(test_sessions))


def score_sessions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score sessions with a saved purchase model."""
    model = shoppers.PurchaseModel.load(spark, args.model)
    return model.score(shoppers.build_session_features(read_events(spark, args.events)))


def _add_table_command(
    subparsers, run, *positionals: str, kinds: dict | None = None
) -> ArgumentParser:
    parser = command(subparsers, run, *positionals)
    if kinds:
        parser.add_argument("--kind", choices=kinds, required=True)
    parser.add_argument(
        "--output", help="write the table to this new folder, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )
    return parser


def add_commands(subparsers) -> None:
    _add_table_command(subparsers, audit_landing, "landing", kinds=_LANDING_AUDITS)
    parser = _add_table_command(subparsers, audit_inbox, "landing", "state")
    parser.add_argument(
        "--flat", action="store_true", help="files lie directly in the folder"
    )
    for parser in (
        _add_table_command(subparsers, audit_archive, "archive", kinds=_ARCHIVE_AUDITS),
        _add_table_command(
            subparsers, compare, "landing", "archive", kinds=_COMPARISONS
        ),
    ):
        parser.add_argument(
            "--streamed",
            action="store_true",
            help="`watch` or `archive-batches` wrote the archive",
        )
    parser = _add_table_command(subparsers, fetch_hour, "archive")
    parser.add_argument("--date", type=date.fromisoformat, required=True)
    parser.add_argument("--hour", type=int, required=True)

    _add_table_command(subparsers, audit_topic, "topic", kinds=_TOPIC_AUDITS)
    _add_table_command(subparsers, report, "events", kinds=_REPORTS)
    _add_table_command(subparsers, distinct_users, "events", "target")

    parser = _add_table_command(subparsers, forecast_volume, "events")
    parser.add_argument(
        "--start", type=datetime.fromisoformat, required=True, help="of the week"
    )
    parser.add_argument(
        "--weeks", type=int, default=3, help="how many weeks to learn from"
    )
    parser.add_argument(
        "--alerts", action="store_true", help="list only hours that were unusual"
    )

    parser = command(subparsers, train_purchase_model, "events", "model")
    parser.add_argument(
        "--before", type=datetime.fromisoformat, required=True, help="end of training"
    )
    _add_table_command(subparsers, score_sessions, "events", "model")
