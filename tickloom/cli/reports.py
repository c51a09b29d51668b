"""Subcommands for queries, the dashboard and the daily bar history."""

import inspect
import textwrap
from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from tickloom.cli.arguments import DATA_DIR, OUTPUT, Commands, argument
from tickloom.jobs.bar_history import BarFeatures, BarHistory
from tickloom.operators.quality import OVERALL, build_bar_quality_report
from tickloom.plans import catalog
from tickloom.plans.dashboard import dashboard_refresh, symbol_history
from tickloom.session import cached
from tickloom.sources.datasets import read_dataset

command = Commands()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


@command(
    DATA_DIR,
    argument("name", "one of: %(choices)s", choices=sorted(catalog()), metavar="name"),
    argument("--output", "new folder for the result as Parquet"),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and show the result or write it to Parquet."""
    result = catalog()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


@command(argument("names", "the queries to describe; all if none is given", nargs="*"))
def describe(spark: SparkSession, args: Namespace) -> None:
    """Print descriptions of the predefined queries."""
    for name, query_fn in catalog().items():
        if not args.names or name in args.names:
            print(f"{name}\n{textwrap.indent(inspect.getdoc(query_fn), '    ')}\n")


@command(DATA_DIR, argument("symbol", "in any case"))
def history(spark: SparkSession, args: Namespace) -> None:
    """Show one symbol's price history, newest first."""
    symbol_history(spark, args.data_dir, args.symbol).orderBy(desc("position")).show(
        truncate=False
    )


@command(
    DATA_DIR,
    OUTPUT,
    argument(
        "--as-of",
        "ISO time, UTC unless it has an offset (default: the newest tick)",
        type=_parse_timestamp,
    ),
)
def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the dashboard's header table."""
    dashboard_refresh(spark, args.data_dir, args.as_of, args.output).show()


@command(DATA_DIR, OUTPUT)
def merge_bars(spark: SparkSession, args: Namespace) -> None:
    """Upsert bar updates into the history and feature tables, initializing missing tables from the daily bars."""
    for job in (
        BarHistory(spark, f"{args.output}/history"),
        BarFeatures(spark, f"{args.output}/features"),
    ):
        if not job.table.exists():
            job.upsert(read_dataset(spark, args.data_dir, "daily_bars"))
        job.upsert(read_dataset(spark, args.data_dir, "bar_updates"))


@command(DATA_DIR)
def check_bars(spark: SparkSession, args: Namespace) -> int:
    """Show a data quality report for the daily bars; exit with status 1 if any check fails."""
    with cached(
        build_bar_quality_report(read_dataset(spark, args.data_dir, "daily_bars"))
    ) as report:
        report.show()
        return 0 if report.where(col("category") == OVERALL).first().ok else 1
