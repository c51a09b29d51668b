"""Column expressions for price features and indicators, shared by the batch and streaming jobs.

``prices`` is always an array of a symbol's latest prices, newest first, padded with nulls if the series is too
short. An expression is null if any of its input prices is null.
"""

import math
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, sqrt

from tickloom.functions.columns import total
from tickloom.functions.numeric import percent_change, squared

FEATURE_LOOKBACK = 10
RSI_PERIODS = 14


def trend_features(prices: Column) -> dict[str, Column]:
    """Return the six lag and rolling-window features, which use at most ``FEATURE_LOOKBACK`` prices."""
    lagged_prices = [get(prices, lag) for lag in range(FEATURE_LOOKBACK)]
    ma5 = total(lagged_prices[:5]) / 5
    return {
        "price_change": lagged_prices[0] - lagged_prices[1],
        "price_change_pct": percent_change(lagged_prices[0], lagged_prices[1]),
        "ma5": ma5,
        "ma10": total(lagged_prices) / 10,
        "volatility5": sqrt(
            total(squared(price - ma5) for price in lagged_prices[:5]) / 4
        ),
        "momentum": lagged_prices[0] - lagged_prices[5],
    }


def range_features() -> dict[str, Column]:
    """Return the high-low and close-open differences for each row."""
    return {
        "high_low_diff": col("high_price") - col("low_price"),
        "close_open_diff": col("current_price") - col("open_price"),
    }


def relative_strength_index(prices: Column, periods: int = RSI_PERIODS) -> Column:
    """Return the RSI (0 to 100): gains as a percentage of total absolute change over ``periods``; 50 for flat prices."""
    lagged_prices = [get(prices, lag) for lag in range(periods + 1)]
    changes = [newer - older for newer, older in pairwise(lagged_prices)]
    # Floor at the smallest positive double to avoid division by zero. Flat prices have a zero numerator too.
    total_abs_change = greatest(total(map(F.abs, changes)), lit(math.ulp(0)))
    return 50 + 50 * (total(changes) / total_abs_change)
