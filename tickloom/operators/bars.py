"""Aggregate ticks into OHLC bars and deduplicate bars by symbol and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lag, lit, max_by, min_by, struct

from tickloom.functions.clock import utc_day
from tickloom.functions.numeric import finite_or_null, volume_or_zero
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.latest import get_latest_per_key
from tickloom.schemas import BAR_VALUES, TICK_ORDER

COMBINED_BAR_ORDER = ("ts", "is_update", "bar_id")


def ohlc_aggregates() -> list[Column]:
    """Return aggregate expressions for the open, high, low and close of a group of ticks."""
    sort_key = struct(*TICK_ORDER)
    return [
        min_by("current_price", sort_key).alias("open_price"),
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        max_by("current_price", sort_key).alias("close_price"),
    ]


def aggregate_daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one bar per symbol and UTC day, including the previous bar's close."""
    bars = (
        filter_valid_prices(ticks)
        .groupBy("symbol", utc_day().alias("day"))
        .agg(
            *ohlc_aggregates(),
            F.sum(volume_or_zero()).alias("volume"),
            count("*").alias("ticks"),
        )
    )
    # With one row per day, window partitions stay small regardless of a symbol's tick count.
    window = Window.partitionBy("symbol").orderBy("day")
    return bars.withColumn("prev_close_price", lag("close_price").over(window))


def align_bar_schema(bars: DataFrame) -> DataFrame:
    """Project historical bars or updates onto a common schema, with ``is_update`` identifying the source."""
    is_update = "update_id" in bars.columns
    return bars.select(
        col("update_id" if is_update else "bar_id").alias("bar_id"),
        "symbol",
        "ts",
        *BAR_VALUES,
        lit(is_update).alias("is_update"),
        (col("delivered_at") if is_update else lit(None).cast("timestamp")).alias(
            "delivered_at"
        ),
    )


def union_bars(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Union historical bars and updates. ``COMBINED_BAR_ORDER`` sorts history first when timestamps tie."""
    return align_bar_schema(history).unionByName(align_bar_schema(updates))


def deduplicate_daily_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate historical bars or updates to one bar per symbol and UTC day.

    The selected bar retains its ``precedence`` so that it can be merged with later deliveries. Updates take
    precedence over history, with ties broken by the latest delivery time and then the highest ID.
    """
    candidates = align_bar_schema(bars).select(
        "symbol",
        utc_day().alias("day"),
        "ts",
        *(finite_or_null(name).alias(name) for name in BAR_VALUES),
        struct("is_update", "delivered_at", "bar_id").alias("precedence"),
        (~col("is_update")).alias("in_history"),
    )
    return merge_winners(candidates)


def merge_winners(winners: DataFrame) -> DataFrame:
    """Keep the highest-precedence bar per symbol and day, regardless of how deliveries are ordered or batched."""
    return get_latest_per_key(
        winners, ["precedence"], key=["symbol", "day"], in_history=bool_or("in_history")
    )
