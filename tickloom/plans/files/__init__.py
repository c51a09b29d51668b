"""Queries that load, validate and append to the price files in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.file_import import build_price_history
from tickloom.jobs.file_loading import NewFileIngest, PriceFileLoader
from tickloom.jobs.tick_files import HeaderPolicy, append_ticks
from tickloom.operators.files import (
    check_tick_file_headers,
    inventory,
    find_resume_points,
)
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset, read_datasets, stream_dataset
from tickloom.sources.price_files import (
    parse_lines,
    filter_price_files,
    filter_rejected_lines,
)
from tickloom.sources.table import Table
from tickloom.streaming.intake import FileIngestionJob


def load_price_files(
    spark: SparkSession, data_dir: str, fill_missing: float | None = None
) -> DataFrame:
    """Load all price files into one typed table, normalising their different headers.

    Returns one row per line with the expected field count and a valid timestamp. The symbol is parsed from the file
    name, and non-numeric values become null. Other lines are quarantined, and unreadable files are reported.
    """
    return PriceFileLoader(spark, new_workspace_path(spark)).load(
        read_dataset(spark, data_dir, "data_files"), fill_missing
    )


def merge_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each symbol's main and update files into a deduplicated history, with later files taking precedence.

    Returns one row per symbol and timestamp, with its source ``path`` and the row count before deduplication in
    ``copies``. This converts a directory of CSV files into a dataset for downstream jobs.
    """
    return build_price_history(read_dataset(spark, data_dir, "data_files"))


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price files that are not yet in the ledger, and report which were processed and which were deferred.

    A symbol's new files stay unprocessed until they contain the five lines required for a model update. A file is
    recorded in the ledger only after its lines have been written.
    """
    job = NewFileIngest(spark, new_workspace_path(spark))
    job.ledger.append(read_dataset(spark, data_dir, "processed_files"))
    return job.ingest(read_dataset(spark, data_dir, "data_files"))


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files and store the data lines of each price file that is not yet in the ledger.

    Returns one row per non-empty line, as raw text with its file's header so that it can be parsed later. Each file
    is ingested only once, even across restarts.
    """
    job = FileIngestionJob(
        spark,
        new_workspace_path(spark),
        ledger=read_dataset(spark, data_dir, "processed_files"),
    )
    return job.catch_up(stream_dataset(spark, data_dir, "data_files")).lines.read()


def validate_tick_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the header of each symbol's main tick file before loading.

    The status is ok, missing_columns, empty or unreadable. With ``strict``, a file with missing columns raises an
    error that lists them.
    """
    return check_tick_file_headers(read_dataset(spark, data_dir, "data_files"), strict)


def quarantine_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected price file lines to a quarantine table, with the rejection reason.

    The reason is no_timestamp_column, field_count or bad_timestamp. Every non-empty data line is either loaded or
    quarantined.
    """
    quarantine = Table(spark, new_workspace_path(spark))
    quarantine.replace(
        filter_rejected_lines(
            parse_lines(filter_price_files(read_dataset(spark, data_dir, "data_files")))
        )
    )
    return quarantine.read()


def append_tick_files(
    spark: SparkSession, data_dir: str, policy: HeaderPolicy = HeaderPolicy.MERGE
) -> DataFrame:
    """Write a copy of the data directory with ticks appended to their symbols' files, and report on those files.

    Each file is created, appended to, replaced if it was empty or unreadable, or migrated to the union of the old and
    new columns to preserve its history.
    """
    return append_ticks(
        *read_datasets(spark, data_dir, "ticks", "data_files"),
        new_workspace_path(spark),
        policy
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total bytes and latest file for each area of the data directory and symbol.

    The area is the top-level directory, such as raw or models, and the symbol is the file name prefix. File contents
    are not read.
    """
    return inventory(read_dataset(spark, data_dir, "data_files"))


def resume_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's resume point: its latest price file and that file's last timestamp and price.

    A restarted feed resumes from here. Files are ordered by modification time, because update 10 sorts before
    update 9 by name.
    """
    return find_resume_points(read_dataset(spark, data_dir, "data_files"))
