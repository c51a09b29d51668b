"""Derive buy, sell or hold recommendations from forecasts and model metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    format_string,
    lit,
    replace,
    when,
)

from tickloom.functions.numeric import clamp, finite_or_null

# Percentage points by which the threshold widens as confidence falls from 100 to 0.
_UNCERTAINTY_MARGIN_PCT = 1.5


def confidence_score(
    r2: Column | str, accuracy: Column | str, scale: float = 100.0
) -> Column:
    """Return the mean of r2 and directional accuracy, scaled and clamped to ``0..scale``; null unless both are finite."""
    return clamp(
        finite_or_null(r2) * (scale / 2) + finite_or_null(accuracy) * (scale / 2),
        0.0,
        scale,
    )


def confidence(
    r2: Column | str, accuracy: Column | str, scale: float = 100.0
) -> Column:
    """Return :func:`confidence_score`, defaulting to zero if either metric is null or non-finite."""
    return coalesce(confidence_score(r2, accuracy, scale), lit(0.0))


def signal_threshold(confidence_pct: Column, base_pct: float) -> Column:
    """Return the percent change that a forecast must exceed to trigger a trade."""
    return base_pct + _UNCERTAINTY_MARGIN_PCT * (1 - confidence_pct / 100)


def action(move_pct: Column, threshold: Column) -> Column:
    """Return BUY or SELL if the move strictly exceeds the threshold; HOLD otherwise, including for a null forecast."""
    return (
        when(move_pct > threshold, "BUY")
        .when(move_pct < -threshold, "SELL")
        .otherwise("HOLD")
    )


def signal_strength(move_pct: Column, threshold: Column) -> Column:
    """Classify the absolute move as STRONG above twice the threshold, MODERATE above the threshold, else null."""
    magnitude = F.abs(move_pct)
    return when(magnitude > threshold * 2, "STRONG").when(
        magnitude > threshold, "MODERATE"
    )


def format_recommendation(
    side: Column, strength: Column, move_pct: Column, confidence_pct: Column
) -> Column:
    """Format a recommendation as a user-facing message."""
    outlook = when(side == "BUY", "upside").otherwise("downside")
    confidence_text = _format_decimal(confidence_pct, 1)
    trade_message = format_string(
        "%s - %s (%s%% %s predicted, %s%% confidence)",
        side,
        strength,
        _format_decimal(F.abs(move_pct), 2),
        outlook,
        confidence_text,
    )
    hold_message = format_string(
        "HOLD - Price expected to remain stable (%s%%, %s%% confidence)",
        _format_decimal(move_pct, 2),
        confidence_text,
    )
    return (
        when(move_pct.isNull(), "HOLD - Insufficient data")
        .when(side == "HOLD", hold_message)
        .otherwise(trade_message)
    )


def _format_decimal(value: Column, decimal_places: int) -> Column:
    """Format a double by rounding its exact value, as C and Python do. Java's ``%f`` rounds its shortest decimal form."""
    return replace(format_number(value, decimal_places), lit(","))


def recommendation_colour(recommendation: Column) -> Column:
    """Return the display colour for an action or recommendation message."""
    return (
        when(recommendation.contains("BUY"), "green")
        .when(recommendation.contains("SELL"), "red")
        .otherwise("orange")
    )
