"""Feature engineering for the price models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, weekday

from tickloom.functions.clock import utc_day
from tickloom.functions.columns import all_of, with_pushdown_barrier
from tickloom.functions.prices import FEATURE_LOOKBACK, range_features, trend_features
from tickloom.operators.cleaning import nullify_non_finite
from tickloom.operators.measures import RowCount, RecentValues
from tickloom.operators.series import Measure, Series
from tickloom.schemas import BAR_INPUTS, BAR_ORDER, BAR_VALUES, TICK_ORDER

# The derived features and all twelve model inputs, in the order that saved models expect.
DERIVED_FEATURES = (
    "price_change",
    "price_change_pct",
    "high_low_diff",
    "close_open_diff",
    "ma5",
    "ma10",
    "volatility5",
    "momentum",
)
MODEL_FEATURES = (*BAR_INPUTS, *DERIVED_FEATURES)


def with_features(series: Series, **measures: Measure) -> Series:
    """Add the derived features and any additional ``measures`` in the same pass.

    A feature is null if any of its inputs is null; values are not forward-filled.
    """
    series = series.measure(
        prices=RecentValues("current_price", FEATURE_LOOKBACK), **measures
    )
    return series.assign(**trend_features(col("prices")), **range_features())


def tick_features(ticks: DataFrame) -> DataFrame:
    """Compute the derived features and UTC weekday (Monday is 0) for each tick."""
    features = with_features(Series.of(nullify_non_finite(ticks), TICK_ORDER))
    return features.rows.select(
        "tick_id",
        "symbol",
        "ts",
        *DERIVED_FEATURES,
        weekday(utc_day()).alias("day_of_week")
    )


def build_bar_samples(bars: DataFrame, order: Sequence[str] = BAR_ORDER) -> Series:
    """Return bars with no null values or features, adding the symbol's total bar count as ``bars``.

    Incomplete bars are dropped after feature computation, so they still contribute to other bars' features.
    """
    features = with_features(
        Series.of(nullify_non_finite(bars), order), bars=RowCount()
    )
    # If a bar's own values are non-null, only these two features can be null independently of the others.
    is_complete = all_of(
        col(name).isNotNull() for name in (*BAR_VALUES, "ma10", "price_change_pct")
    )
    return features.assign(is_complete=with_pushdown_barrier(is_complete)).where(
        col("is_complete")
    )


def build_feature_matrix(bars: DataFrame) -> DataFrame:
    """Build the training table with the twelve features and closing price of each complete bar."""
    return build_bar_samples(bars).rows.select(
        "bar_id", "symbol", "ts", *MODEL_FEATURES, "current_price"
    )
