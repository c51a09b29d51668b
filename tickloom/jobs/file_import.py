"""Convert the price files in a data folder into the input datasets for all other jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tickloom.operators.latest import get_latest_per_key
from tickloom.operators.splits import assign_sequential_ids
from tickloom.schemas import BAR_VALUES, TICK_VALUES
from tickloom.session import materialize
from tickloom.sources.price_files import (
    filter_valid_rows,
    parse_lines,
    filter_price_files,
)


def build_price_history(files: DataFrame) -> DataFrame:
    """Parse the price files into one row per symbol and timestamp, with ``row_id`` assigned in timestamp order.

    Files overlap where an update repeats or corrects earlier lines. Deduplication keeps the row from the most
    recently modified file, breaking ties by greatest path and then highest line number.
    """
    valid_rows = filter_valid_rows(
        parse_lines(filter_price_files(files), keep=["modified_at"])
    )
    deduplicated = get_latest_per_key(
        valid_rows,
        ["modified_at", "path", "line_no"],
        key=["symbol", "ts"],
        copies=count("*"),
    )
    prices = materialize(
        deduplicated.select("symbol", "ts", *BAR_VALUES, "path", "copies")
    )
    return assign_sequential_ids(prices, ["ts", "symbol"], "row_id").select(
        "row_id", *prices.columns
    )


def as_ticks(history: DataFrame) -> DataFrame:
    """Project a price history to the ``ticks`` schema."""
    return history.select(col("row_id").alias("tick_id"), "symbol", "ts", *TICK_VALUES)


def as_bars(history: DataFrame) -> DataFrame:
    """Project a price history to the ``daily_bars`` schema."""
    return history.select(col("row_id").alias("bar_id"), "symbol", "ts", *BAR_VALUES)
