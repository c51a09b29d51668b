"""Derive model confidence, trading recommendations and risk from logged forecasts and model metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    stddev_samp,
    when,
)

from tickloom.defaults import SIGNAL_THRESHOLD_PCT
from tickloom.functions import advice
from tickloom.functions.clock import utc_day
from tickloom.functions.numeric import (
    clamp,
    finite_or_null,
    is_finite,
    is_positive,
    percent_change,
    percent_of,
)
from tickloom.operators.cleaning import filter_valid_prices, filter_valid_forecasts
from tickloom.operators.joins import as_of, forward_as_of_join, lookup_join
from tickloom.operators.latest import get_last_n_per_key, get_latest_per_key
from tickloom.schemas import FORECAST_ORDER, METRIC_ORDER, RUN_ORDER, TICK_ORDER
from tickloom.session import materialize

# Risk uses the last five prices. The volatility score is capped at a standard deviation of 3% of the price.
_RISK_TICKS = 5
_MAX_RISK_VOLATILITY_PCT = 3


def with_current_confidence(
    df: DataFrame, metrics: DataFrame, scale: float = 100.0
) -> DataFrame:
    """Add ``confidence`` from each symbol's latest metrics record, defaulting to zero if there is none."""
    confidence = advice.confidence("r2", "prediction_accuracy", scale).alias(
        "confidence"
    )
    latest = get_latest_per_key(
        metrics.select("symbol", *METRIC_ORDER, confidence), METRIC_ORDER
    ).drop(*METRIC_ORDER)
    return lookup_join(df, latest).withColumn(
        "confidence", coalesce("confidence", lit(0.0))
    )


def with_confidence_as_of(
    forecasts: DataFrame, metrics: DataFrame, scale: float = 100.0
) -> DataFrame:
    """Join metrics as of each forecast's time, adding ``confidence`` and ``rated`` (whether a score was available)."""
    score = advice.confidence_score("r2", "prediction_accuracy", scale)
    joined = as_of(
        forecasts,
        "prediction_id",
        metrics,
        "metric_id",
        metric_id=col("metric_id"),
        metric_ts=col("ts"),
        confidence=score,
    )
    return joined.withColumns(
        {
            "rated": col("confidence").isNotNull(),
            "confidence": coalesce("confidence", lit(0.0)),
        }
    )


def with_outcome(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``outcome``, the symbol's first valid price after each forecast, or null if there is none yet."""
    return forward_as_of_join(
        forecasts,
        "prediction_id",
        filter_valid_prices(ticks),
        "tick_id",
        outcome=col("current_price"),
    )


def with_recommendation(
    forecasts: DataFrame, base_threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Add ``threshold``, ``pct_change``, ``action`` and ``strength`` to forecasts that have a ``confidence`` column."""
    pct_change = col("pct_change")
    threshold = col("threshold")
    predicted_change = when(
        is_positive("actual_price"),
        percent_change(finite_or_null("predicted_price"), "actual_price"),
    )
    return forecasts.withColumns(
        {
            "threshold": advice.signal_threshold(col("confidence"), base_threshold_pct),
            "pct_change": predicted_change,
        }
    ).withColumns(
        {
            "action": advice.action(pct_change, threshold),
            "strength": advice.signal_strength(pct_change, threshold),
        }
    )


def build_recommendations(
    forecasts: DataFrame,
    metrics: DataFrame,
    base_threshold_pct: float = SIGNAL_THRESHOLD_PCT,
) -> DataFrame:
    """Return every forecast with its signal and ``recommendation`` text, using the model's current confidence."""
    signals = with_recommendation(
        with_current_confidence(forecasts, metrics), base_threshold_pct
    )
    text = advice.format_recommendation(
        *map(col, ("action", "strength", "pct_change", "confidence"))
    )
    forecast_cols = ("prediction_id", "symbol", "ts", "actual_price", "predicted_price")
    return signals.select(
        *forecast_cols,
        "confidence",
        "threshold",
        "pct_change",
        "action",
        "strength",
        text.alias("recommendation")
    )


def get_current_recommendations(
    forecasts: DataFrame, metrics: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the recommendation for each symbol's latest valid forecast."""
    latest = get_latest_per_key(
        filter_valid_forecasts(forecasts).drop("made_at"), FORECAST_ORDER
    )
    return lookup_join(
        with_recommendation(with_current_confidence(latest, metrics)), listings
    ).select(
        "symbol",
        "company_name",
        "ts",
        "actual_price",
        "predicted_price",
        "confidence",
        "pct_change",
        "action",
        "strength",
        advice.recommendation_colour(col("action")).alias("colour"),
    )


def build_next_close_recommendations(
    forecasts: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build recommendations relative to ``last_price``, using the confidence of each symbol's latest training run."""
    confidence = advice.confidence("test_r2", "test_direction_accuracy").alias(
        "confidence"
    )
    latest_runs = get_latest_per_key(
        runs.select("symbol", *RUN_ORDER, confidence), RUN_ORDER
    ).drop(*RUN_ORDER)
    joined = forecasts.join(latest_runs, "symbol", "left").fillna({"confidence": 0.0})
    return with_recommendation(
        joined.withColumn("actual_price", col("last_price"))
    ).drop("actual_price")


def compute_daily_confidence(forecasts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the mean forecast confidence, from 0 to 1, per symbol and UTC day."""
    joined = with_confidence_as_of(
        forecasts.where(is_finite("predicted_price")), metrics, scale=1.0
    )
    return joined.groupBy("symbol", utc_day().alias("day")).agg(
        count("*").alias("predictions"),
        count_if("rated").alias("rated"),
        avg("confidence").alias("avg_confidence"),
    )


def summarize_recommendation_outcomes(
    forecasts: DataFrame, metrics: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Summarize the next price move after each point-in-time recommendation, per symbol and action."""
    signals = with_recommendation(
        with_confidence_as_of(filter_valid_forecasts(forecasts), metrics)
    )
    # The second join reads its input more than once, so materialize it to avoid recomputing the first join.
    signals = materialize(
        signals.select("prediction_id", "symbol", "ts", "actual_price", "action")
    )
    outcome = col("outcome")
    price = col("actual_price")
    return (
        with_outcome(signals, ticks)
        .where(outcome.isNotNull())
        .groupBy("symbol", "action")
        .agg(
            count("*").alias("signals"),
            count_if(outcome > price).alias("rose"),
            count_if(outcome < price).alias("fell"),
            count_if(outcome == price).alias("flat"),
            avg(percent_change(outcome, price)).alias("avg_move_pct"),
        )
    )


def compute_risk_ratings(ticks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Score each symbol's risk from 0 to 1, weighting recent volatility and model uncertainty equally."""
    recent_stats = (
        get_last_n_per_key(filter_valid_prices(ticks), _RISK_TICKS, TICK_ORDER)
        .groupBy("symbol")
        .agg(
            count("*").alias("ticks"),
            min_by("current_price", "recency").alias("current_price"),
            stddev_samp("current_price").alias("volatility5"),
        )
        .where(col("ticks") == _RISK_TICKS)
        .drop("ticks")
    )
    volatility_score = clamp(
        percent_of("volatility5", "current_price") / _MAX_RISK_VOLATILITY_PCT, 0.0, 1.0
    )
    risk = col("risk")
    return (
        with_current_confidence(recent_stats, metrics)
        .withColumn(
            "risk", 0.5 * volatility_score + 0.5 * (1 - col("confidence") / 100)
        )
        .withColumn(
            "band",
            when(risk < 1 / 3, "LOW").when(risk < 2 / 3, "MEDIUM").otherwise("HIGH"),
        )
    )
