"""Argument helpers shared by the CLI subcommands."""

import argparse
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.publishing import Storage
from clickmill.schema import EVENT_SCHEMA, HOURLY_PARTITION_SCHEMA
from clickmill.sources.folders import read_avro_events

CommandHandler = Callable[[SparkSession, argparse.Namespace], object]

# Help text for positional arguments, shared across subcommands.
_ARGUMENT_HELP = {
    "accepted": "folder for the lines that pass",
    "actions": "Parquet table of application actions",
    "archive": "folder of the archive",
    "compacted": "new folder for the compacted archive",
    "database": "catalog database",
    "events": "catalog table, or path of a Parquet table or of a JSON or Avro archive",
    "files": "folder of Avro files",
    "job_name": "name under which the job reports and keeps its progress",
    "lake": "root folder for archive, quarantine, processed table and progress",
    "landing": "landing folder, with one subfolder per producer",
    "model": "folder of the model",
    "outbox": "folder to which messages are delivered",
    "processed": "folder of the processed table",
    "producer_folder": "one producer's folder inside the landing folder",
    "quarantine": "folder for input that is turned away",
    "rejected": "folder for rows that fail, with the reason",
    "report": "folder for the job's findings",
    "set_aside": "folder for rows that cannot be used",
    "state": "folder for the job's progress, on the same file system as its outputs",
    "table": "catalog table",
    "taken": "folder to which files move once their lines are stored",
    "target": "folder of the job's output",
    "topic": "folder in which a topic's deliveries arrive as Parquet files",
}


def command(
    subparsers, handler: CommandHandler, *positionals: str
) -> argparse.ArgumentParser:
    """Register `handler` as a subcommand named after it, using its docstring as help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for positional in positionals:
        parser.add_argument(positional, help=_ARGUMENT_HELP[positional])
    return parser


def add_run_time_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless stated; default: now",
    )


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """Read typed events from a path if `source` contains a slash, or else from a catalog table."""
    if "/" not in source:
        return spark.table(source)
    file_name = _first_file_name(Storage(spark, source), source)
    if file_name.endswith(".avro"):
        return read_avro_events(spark, source)
    if file_name.endswith((".json", ".txt")):
        events = spark.read.schema(f"{EVENT_SCHEMA}, {HOURLY_PARTITION_SCHEMA}").json(
            source
        )
        return events.withColumn(
            "archived_at", F.col("_metadata.file_modification_time")
        )
    return spark.read.parquet(source)


def _first_file_name(storage: Storage, directory: str) -> str:
    name = next(iter(storage.names(directory)), "")
    return _first_file_name(storage, f"{directory}/{name}") if "=" in name else name
