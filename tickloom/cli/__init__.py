"""Command-line interface with one subcommand per scheduled or long-running job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.cli import files, models, reports, ticks
from tickloom.cli.arguments import Commands
from tickloom.session import build_session


def build_command_parser(
    program: str, description: str, *groups: Commands
) -> argparse.ArgumentParser:
    """Build a parser from command groups. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for group in groups:
        for handler, arguments in group.declared:
            subparser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
            )
            subparser.set_defaults(run=handler)
            for name, options in arguments:
                subparser.add_argument(name, **options)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the market data jobs."""
    groups = (module.command for module in (ticks, files, models, reports))
    return build_command_parser("tickloom", "Market quote analytics on Spark.", *groups)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a market data job and return its exit status."""
    return run_command(build_parser().parse_args(argv), spark)


def run_command(args: argparse.Namespace, spark: SparkSession | None = None) -> int:
    """Run a parsed subcommand and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    return args.run(spark or build_session(args.master), args) or 0
