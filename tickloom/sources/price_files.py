"""Find the price files in a data folder, split them into lines and parse the lines into typed columns.

Files are rows of ``path`` (relative to the data folder), ``modified_at``, ``size_bytes`` and ``content``. Each
file has its own header, so columns are resolved by name per file. Spark's CSV reader cannot do this because
it applies a single schema by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from tickloom.functions.clock import parse_utc
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.numeric import parse_number
from tickloom.functions.text import field_names, header_line, text_lines
from tickloom.schemas import BAR_VALUES, SHORT_COLUMN_NAMES

_PRICE_FILE_PATTERN = r"\Araw/([^/_]+)_[^/]*\.csv\z"
_MAIN_TICK_FILE_PATTERN = r"\Araw/[^/_]+_stock_data\.csv\z"
_LINES_PER_BLOCK = 2_000


def main_tick_path(symbol: Column | str) -> Column:
    """Return the path of the file that the collector appends a symbol's ticks to."""
    return concat(lit("raw/"), lower(symbol), lit("_stock_data.csv"))


def filter_price_files(files: DataFrame) -> DataFrame:
    """Keep the files matching ``raw/<symbol>_<anything>.csv`` and add their uppercase ``symbol``."""
    symbol = upper(regexp_extract("path", _PRICE_FILE_PATTERN, 1))
    return files.where(col("path").rlike(_PRICE_FILE_PATTERN)).withColumn(
        "symbol", symbol
    )


def filter_main_tick_files(files: DataFrame) -> DataFrame:
    """Keep the price files that the collector appends to."""
    return filter_price_files(files.where(col("path").rlike(_MAIN_TICK_FILE_PATTERN)))


def split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split ``content`` into a ``header`` and blocks of lines, repartitioned to process large files in parallel."""
    lines = col("_all_lines")
    skipped_lines = col("skipped_lines") if "skipped_lines" in files.columns else 0

    def build_block(start: Column) -> Column:
        return struct(
            (start + skipped_lines).alias("_first_line"),
            F.slice(lines, start, _LINES_PER_BLOCK).alias("_lines"),
        )

    blocks = transform(
        sequence(lit(2), size(lines), lit(_LINES_PER_BLOCK)), build_block
    )
    return (
        files.where(col("content").contains("\n"))
        .withColumns(
            {"header": header_line("content"), "_all_lines": text_lines("content")}
        )
        .select("*", inline(blocks))
        .drop("content", "_all_lines")
        .repartition("path", "_first_line")
    )


def explode_line_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-empty ``line``, with its ``line_no`` in the source file."""
    return (
        blocks.select("*", posexplode("_lines").alias("_offset", "line"))
        .where(col("line") != "")
        .withColumn("line_no", (col("_first_line") + col("_offset")).cast("bigint"))
        .drop("_first_line", "_lines", "_offset")
    )


def data_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty lines after each price file's header as raw text."""
    lines = explode_line_blocks(split_into_line_blocks(files))
    return lines.select("path", "line_no", "symbol", "header", "line")


def parse_lines(
    files: DataFrame, fill_missing: float | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse price file data lines into typed columns and a rejection ``reason``, which is null for valid lines.

    Values that are not finite decimal numbers become null without rejecting the line. Columns absent from the header
    under both their full and short names are set to ``fill_missing``. ``keep`` lists extra columns to pass through.
    """

    def find_position(column: str) -> Column:
        aliases = [name for name in (column, SHORT_COLUMN_NAMES.get(column)) if name]
        positions = (nullif(array_position("_names", name), lit(0)) for name in aliases)
        return coalesce(*positions).cast("int").alias(column)

    def get_field(column: str) -> Column:
        return trim(try_element_at("_fields", col("_places")[column]))

    def parse_value(column: str) -> Column:
        return when(col("_places")[column].isNull(), fill_missing).otherwise(
            parse_number(get_field(column))
        )

    blocks = split_into_line_blocks(files).withColumn("_names", field_names("header"))
    blocks = blocks.withColumns(
        {
            "_width": size("_names"),
            "_places": struct(*map(find_position, ("timestamp", *BAR_VALUES))),
        }
    )
    reason = (
        when(col("_places.timestamp").isNull(), "no_timestamp_column")
        .when(size("_fields") != col("_width"), "field_count")
        .when(col("ts").isNull(), "bad_timestamp")
    )
    return (
        explode_line_blocks(blocks)
        .withColumn("_fields", split("line", ","))
        .withColumn(
            "ts",
            with_pushdown_barrier(parse_utc(get_field("timestamp"), separators="T ")),
        )
        .select(
            "path",
            "line_no",
            "symbol",
            "ts",
            *(parse_value(column).alias(column) for column in BAR_VALUES),
            *keep,
            reason.alias("reason"),
            "line",
        )
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed_df.where(col("reason").isNull()).drop("reason", "line")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed_df.where(col("reason").isNotNull()).select(
        "path", "line_no", "reason", "line"
    )
