"""Inspect files in the data folder without ingesting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    size,
    struct,
    substring_index,
    upper,
    when,
)

from tickloom.functions.text import data_line_count, field_names, header_line
from tickloom.operators.cleaning import MissingColumnsError
from tickloom.operators.latest import get_latest_per_key
from tickloom.schemas import COLLECTOR_HEADER
from tickloom.sources.price_files import (
    filter_valid_rows,
    filter_main_tick_files,
    parse_lines,
    filter_price_files,
)


def inventory(files: DataFrame) -> DataFrame:
    """Return file counts, total size and the latest file per top-level directory (``area``) and symbol.

    Either key is an empty string if the path does not contain it.
    """
    top_level_dir = regexp_extract("path", r"\A([^/]*)/", 1)
    symbol = upper(regexp_extract(substring_index("path", "/", -1), r"\A([^_]*)_", 1))
    latest_file = F.max(struct("modified_at", "path"))
    return files.groupBy(top_level_dir.alias("area"), symbol.alias("symbol")).agg(
        count("*").alias("files"),
        count_if(col("path").endswith(".csv")).alias("csv_files"),
        F.sum("size_bytes").alias("total_bytes"),
        latest_file["modified_at"].alias("newest_at"),
        latest_file["path"].alias("newest_path"),
    )


def check_tick_file_headers(files: DataFrame, strict: bool = False) -> DataFrame:
    """Check that the header of each symbol's main tick file contains the collector's columns.

    If ``strict`` is set, raise :class:`MissingColumnsError` when a header is missing columns.
    """
    content = col("content")
    missing_columns = array_except(
        lit(list(COLLECTOR_HEADER)), field_names(header_line(content))
    )
    status = (
        when(content.isNull(), "unreadable")
        .when(content == "", "empty")
        .when(size(missing_columns) > 0, "missing_columns")
        .otherwise("ok")
    )
    results = filter_main_tick_files(files).withColumn("status", status)
    results = results.select(
        "path",
        "symbol",
        "status",
        when(
            col("status") == "missing_columns", array_join(missing_columns, ",")
        ).alias("missing"),
        when(col("status") == "ok", data_line_count(content))
        .otherwise(0)
        .alias("data_lines"),
    )
    if strict and (invalid_file := results.where(col("missing").isNotNull()).first()):
        raise MissingColumnsError(
            f"Missing required columns in {invalid_file.path}: {invalid_file.missing}"
        )
    return results


def find_resume_points(files: DataFrame) -> DataFrame:
    """Return each symbol's latest price file with its last timestamp and price. Older files are not parsed."""
    latest_files = get_latest_per_key(
        filter_price_files(files).select("symbol", "modified_at", "path"),
        ["modified_at", "path"],
    )
    valid_rows = filter_valid_rows(
        parse_lines(latest_files.join(files.select("path", "content"), "path"))
    )
    latest_rows = get_latest_per_key(
        valid_rows.select("symbol", "ts", "line_no", "current_price"),
        ["ts", "line_no"],
        usable_lines=count("*"),
    )
    return latest_files.join(latest_rows, "symbol", "left").select(
        "symbol",
        "path",
        coalesce("usable_lines", lit(0)).alias("usable_lines"),
        col("ts").alias("last_ts"),
        col("current_price").alias("last_price"),
    )
