"""Subcommands for ingesting and managing a data folder of CSV price files."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tickloom.cli.arguments import (
    DATA_DIR,
    OUTPUT,
    STREAMING_ARGS,
    Commands,
    argument,
    flag,
    run_stream,
    source_options,
)
from tickloom.jobs.file_import import as_bars, as_ticks, build_price_history
from tickloom.jobs.file_loading import NewFileIngest, PriceFileLoader
from tickloom.jobs.tick_files import HeaderPolicy, append_ticks
from tickloom.operators.files import check_tick_file_headers, inventory
from tickloom.sources.data_folder import read_folder, read_folder_chunked, watch_folder
from tickloom.sources.datasets import read_dataset
from tickloom.streaming.intake import FileIngestionJob

command = Commands()

_DATA_FOLDER = argument("data_folder", "folder whose raw/ area holds the price files")
_IMPORT_CONVERTERS = {"daily_bars": as_bars, "ticks": as_ticks}


@command(
    _DATA_FOLDER,
    DATA_DIR,
    argument("dataset", "what the files' lines are", choices=_IMPORT_CONVERTERS),
)
def import_files(spark: SparkSession, args: Namespace) -> None:
    """Merge the price files into a new dataset that all other commands can use as input."""
    history = build_price_history(read_folder_chunked(spark, args.data_folder))
    _IMPORT_CONVERTERS[args.dataset](history).write.parquet(
        f"{args.data_dir}/{args.dataset}.parquet"
    )


@command(
    _DATA_FOLDER,
    OUTPUT,
    flag("--fill-missing", "give columns that a header lacks 0.0, not null"),
)
def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load all price files into one typed table."""
    loader = PriceFileLoader(spark, args.output)
    prices = loader.load(
        read_folder_chunked(spark, args.data_folder), 0.0 if args.fill_missing else None
    )
    counts = (
        df.count()
        for df in (prices, loader.quarantine.read(), loader.unreadable.read())
    )
    print("{} rows loaded, {} lines quarantined, {} files unreadable".format(*counts))


@command(_DATA_FOLDER, OUTPUT)
def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest price files that are not yet recorded as processed."""
    NewFileIngest(spark, args.output).ingest(
        read_folder(spark, args.data_folder)
    ).groupBy("status").count().show()


@command(_DATA_FOLDER, OUTPUT, *STREAMING_ARGS)
def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Watch for new price files and ingest their lines."""
    run_stream(
        FileIngestionJob(spark, args.output),
        args,
        watch_folder(spark, args.data_folder, **source_options(args)),
    )


@command(_DATA_FOLDER, flag("--strict", "stop at a file that lacks columns"))
def validate_files(spark: SparkSession, args: Namespace) -> None:
    """Check the headers of the main tick files."""
    check_tick_file_headers(read_folder(spark, args.data_folder), args.strict).groupBy(
        "status", "missing"
    ).count().show()


@command(_DATA_FOLDER)
def list_files(spark: SparkSession, args: Namespace) -> None:
    """Show the file count, total bytes and latest file per area and symbol, largest first."""
    inventory(read_folder(spark, args.data_folder)).orderBy(
        "total_bytes", ascending=False
    ).show(truncate=False)


@command(
    DATA_DIR,
    _DATA_FOLDER,
    argument("new_folder", "new data folder for the result"),
    argument(
        "--on-header-change",
        "how to treat another header",
        choices=HeaderPolicy,
        default=HeaderPolicy.MERGE,
    ),
)
def append_to_files(spark: SparkSession, args: Namespace) -> None:
    """Write a new copy of the data folder with ticks appended to each symbol's file."""
    ticks = read_dataset(spark, args.data_dir, "ticks")
    files = read_folder(spark, args.data_folder)
    append_ticks(ticks, files, args.new_folder, args.on_header_change).groupBy(
        "action"
    ).count().show()
