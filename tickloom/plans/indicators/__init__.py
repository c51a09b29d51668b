"""Queries for technical indicators and OHLCV bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import MOVE_THRESHOLD_PCT
from tickloom.operators import indicators
from tickloom.operators.bars import aggregate_daily_bars
from tickloom.operators.reports import compute_current_volatility
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset
from tickloom.sources.layouts import partition_by_symbol
from tickloom.sources.table import Table


def rolling_5min_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each symbol's price over a trailing five-minute window.

    Returns one row per tick with a valid price. The window frame is a time range rather than a row count and includes
    both bounds, so ticks with the same timestamp get the same result.
    """
    return indicators.compute_rolling_stats(read_dataset(spark, data_dir, "ticks"))


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) for each tick.

    RSI is gains as a percentage of total absolute movement over the last 14 price changes: 100 if all are gains, 0 if
    all are losses and 50 if the price is flat. Ticks without a valid price are excluded.
    """
    return indicators.compute_rsi(read_dataset(spark, data_dir, "ticks"))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moving average convergence divergence of every tick, with its signal line and histogram.

    It is the 12-tick less the 26-tick exponential average of the usable prices, and its signal line a 9-tick average
    of that. The averages start at a symbol's first price and never restart.
    """
    return indicators.macd(read_dataset(spark, data_dir, "ticks"))


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume-weighted average price (VWAP).

    Returns one row per symbol and UTC day with valid prices. VWAP is null for days with no traded volume.
    """
    return indicators.compute_daily_vwap(read_dataset(spark, data_dir, "ticks"))


def vwap_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tick's price with the running intraday VWAP.

    The cumulative sums reset at UTC midnight. ``gap_pct`` is the percentage by which the price exceeds the VWAP.
    """
    return indicators.compute_running_vwap(read_dataset(spark, data_dir, "ticks"))


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into daily OHLCV bars and write them to a table.

    Returns one bar per symbol and UTC day, computed from valid tick prices rather than the range reported by the
    quote service. The previous close comes from the symbol's most recent prior day with ticks.
    """
    bars_table = Table(spark, new_workspace_path(spark))
    bars_table.replace(aggregate_daily_bars(read_dataset(spark, data_dir, "ticks")))
    return bars_table.read()


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training table with six indicators as features and the next price as the target.

    The indicators are price change, the day's VWAP, five-minute mean and standard deviation, RSI and MACD. Ticks
    missing any indicator or the next price are dropped.
    """
    table = Table(spark, new_workspace_path(spark), partition_by_symbol("tick_id"))
    table.replace(indicators.indicator_rows(read_dataset(spark, data_dir, "ticks")))
    return table.read()


def recent_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's current volatility from its last ten daily closes.

    Volatility is the damped standard deviation of the nine returns, clamped between 0.5% and 3%. Symbols with fewer
    than ten valid closes are excluded.
    """
    return compute_current_volatility(read_dataset(spark, data_dir, "daily_bars"))


def significant_moves(
    spark: SparkSession, data_dir: str, threshold_pct: float = MOVE_THRESHOLD_PCT
) -> DataFrame:
    """Return ticks whose price change exceeds the threshold.

    Each valid price is compared with the symbol's previous valid price, so an empty quote neither counts as a move
    nor masks one.
    """
    return indicators.find_significant_moves(
        read_dataset(spark, data_dir, "ticks"), threshold_pct
    )


def move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each symbol's tick-to-tick move sizes, for calibrating the alert threshold.

    Counts are exact. Percentiles are approximated with a sketch: each is an observed move, with a rank error of at
    most about 0.05%.
    """
    return indicators.move_quantiles(read_dataset(spark, data_dir, "ticks"))
