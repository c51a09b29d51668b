"""Technical indicators computed over ticks with a valid price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from tickloom.defaults import MOVE_THRESHOLD_PCT, WINDOW_MINUTES
from tickloom.functions.clock import utc_day
from tickloom.functions.numeric import percent_change, volume_or_zero
from tickloom.functions.prices import RSI_PERIODS, relative_strength_index
from tickloom.functions.quantiles import tail_quantiles
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.measures import Lead, Lag, RecentValues, RunningSum
from tickloom.operators.rolling import compute_trailing_stats
from tickloom.operators.series import Series
from tickloom.operators.smoothing import InitialEmas, with_macd
from tickloom.schemas import TICK_ORDER

# Feature columns of the indicator training table, which precede the target column.
INDICATORS = (
    "price_change",
    "volume_weighted_price",
    "rolling_mean_5min",
    "rolling_std_5min",
    "rsi_14",
    "macd",
)


def price_series(ticks: DataFrame) -> Series:
    """Return each symbol's ticks with a valid price as a time-ordered series."""
    return Series.of(filter_valid_prices(ticks), TICK_ORDER)


def compute_rolling_stats(ticks: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Compute the per-symbol price count, mean and sample standard deviation over each tick's trailing ``minutes``."""
    stats = compute_trailing_stats(filter_valid_prices(ticks), minutes)
    return stats.withColumnsRenamed(
        {"mean": f"mean_{minutes}min", "std": f"std_{minutes}min"}
    )


def compute_rsi(ticks: DataFrame, periods: int = RSI_PERIODS) -> DataFrame:
    """Compute each tick's relative strength index, which is null until the symbol has ``periods`` earlier ticks."""
    series = price_series(ticks).measure(
        prices=RecentValues("current_price", periods + 1)
    )
    return series.rows.select(
        "tick_id",
        "symbol",
        "ts",
        relative_strength_index(col("prices"), periods).alias(f"rsi_{periods}"),
    )


def macd(ticks: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line, signal line and histogram for each tick."""
    tick_columns = ("tick_id", "symbol", "ts")
    indicators = with_macd(
        price_series(ticks).measure(start=InitialEmas()), tick_columns
    )
    return indicators.select(
        *tick_columns, "ema12", "ema26", "macd", "signal", "histogram"
    )


def compute_daily_vwap(ticks: DataFrame) -> DataFrame:
    """Compute volume, turnover and volume-weighted average price (VWAP) per symbol and UTC day."""
    grouped = filter_valid_prices(ticks).groupBy("symbol", utc_day().alias("day"))
    return grouped.agg(
        count("*").alias("ticks"),
        F.sum(volume_or_zero()).alias("volume"),
        F.sum(col("current_price") * volume_or_zero()).alias("turnover"),
    ).withColumn("vwap", try_divide("turnover", "volume"))


def _with_running_vwap(series: Series) -> Series:
    intraday = series.assign(day=utc_day()).keyed_by(*series.key, "day")
    intraday = intraday.measure(
        day_volume=RunningSum(volume_or_zero()),
        day_turnover=RunningSum(col("current_price") * volume_or_zero()),
    )
    return intraday.assign(vwap=try_divide("day_turnover", "day_volume")).keyed_by(
        *series.key
    )


def compute_running_vwap(ticks: DataFrame) -> DataFrame:
    """Compute the running VWAP within each UTC day and each tick's percent deviation from it."""
    return _with_running_vwap(price_series(ticks)).rows.select(
        "tick_id",
        "symbol",
        "ts",
        "day_volume",
        "vwap",
        percent_change("current_price", "vwap").alias("gap_pct"),
    )


def indicator_rows(ticks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the six indicators, the ``next_price`` target and the ``keep`` columns, dropping rows with any null."""
    prices = col("prices")
    tick_columns = ["tick_id", "symbol", *keep]
    series = price_series(ticks).measure(
        prices=RecentValues("current_price", RSI_PERIODS + 1),
        next_price=Lead("current_price"),
        start=InitialEmas(),
    )
    series = _with_running_vwap(
        series.assign(
            price_change=prices[0] - prices[1], rsi_14=relative_strength_index(prices)
        )
    )
    indicators = with_macd(
        series, [*tick_columns, "price_change", "vwap", "rsi_14", "next_price"]
    )
    rolling_stats = compute_trailing_stats(
        filter_valid_prices(ticks), WINDOW_MINUTES
    ).select(
        "tick_id",
        col("mean").alias("rolling_mean_5min"),
        col("std").alias("rolling_std_5min"),
    )
    # Force a sort-merge join: both sides have one row per tick, but Spark estimates their size from the compressed
    # files and might broadcast one.
    joined = indicators.withColumnRenamed("vwap", "volume_weighted_price").join(
        rolling_stats.hint("merge"), "tick_id"
    )
    return joined.select(*tick_columns, *INDICATORS, "next_price").dropna()


def compute_price_moves(ticks: DataFrame) -> DataFrame:
    """Compute ``previous_price`` and ``change_pct`` for each tick, dropping each symbol's first tick."""
    moves = price_series(ticks).measure(previous_price=Lag("current_price")).rows
    return moves.where(col("previous_price").isNotNull()).select(
        "tick_id",
        "symbol",
        "ts",
        "previous_price",
        "current_price",
        percent_change("current_price", "previous_price").alias("change_pct"),
    )


def find_significant_moves(
    ticks: DataFrame, threshold_pct: float = MOVE_THRESHOLD_PCT
) -> DataFrame:
    """Return ticks whose absolute percent change strictly exceeds ``threshold_pct``, labelled UP or DOWN."""
    moves = compute_price_moves(ticks).where(F.abs("change_pct") > threshold_pct)
    return moves.withColumn(
        "direction", when(col("change_pct") > 0, "UP").otherwise("DOWN")
    )


def move_quantiles(
    ticks: DataFrame, threshold_pct: float = MOVE_THRESHOLD_PCT
) -> DataFrame:
    """Compute per-symbol quantiles of absolute percent change and count the moves above the alert threshold."""
    abs_change_pct = F.abs("change_pct")
    return (
        compute_price_moves(ticks)
        .groupBy("symbol")
        .agg(
            count("*").alias("moves"),
            count_if(abs_change_pct > threshold_pct).alias("over_threshold"),
            *tail_quantiles(abs_change_pct),
        )
    )
