"""Command-line interface with one subcommand per job, audit, report and model."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill.cli import batch, live, reports
from clickmill.session import RECOMMENDED_CONF


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickmill",
        description="Produce, archive, transform, audit and analyse click events on Spark.",
        epilog="@FILE reads further arguments from FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit set"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, live, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand. Print job metrics as JSON; show a DataFrame or write it to --output."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    if spark is None:
        builder = (
            SparkSession.builder.appName(f"clickmill {args.command}")
            .config(map=RECOMMENDED_CONF)
            .config(map=dict(setting.split("=", 1) for setting in args.conf))
        )
        spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    result = args.run(spark, args)
    if not isinstance(result, DataFrame):
        print(json.dumps(result, sort_keys=True))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=100)
    return 0
