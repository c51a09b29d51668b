"""Queries for trading recommendations, model confidence and risk."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import SIGNAL_THRESHOLD_PCT
from tickloom.jobs.forest_advice import ForestAdviser
from tickloom.models.forest import ForestTrainer
from tickloom.operators import signals
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset, read_datasets, stream_dataset
from tickloom.sources.table import Table
from tickloom.streaming.signals import SignalPipeline


def quotes_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's trend on the stored ticks, then generate trading signals from the quote poll stream.

    Returns one row per poll with a valid price: BUY or SELL if the forecast differs from the price by more than 0.5%,
    and HOLD otherwise or if there is no model. Raw polls, ticks and signals are all stored.
    """
    pipeline = SignalPipeline(spark, new_workspace_path(spark)).fit(
        read_dataset(spark, data_dir, "ticks")
    )
    return pipeline.catch_up(
        stream_dataset(spark, data_dir, "quote_polls")
    ).signals.read()


def forest_to_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the random forest, then score every valid tick and generate recommendations.

    Confidence is derived from the model's test metrics. A symbol's ``is_latest`` row holds its current
    recommendation. Metrics and forecasts are written as a ``metrics_log`` and a ``prediction_log``, which the
    recommendation and accuracy reports can use as input.
    """
    return ForestAdviser(ForestTrainer(spark, new_workspace_path(spark))).advise(
        read_dataset(spark, data_dir, "ticks")
    )


def trade_recommendations(
    spark: SparkSession, data_dir: str, base_threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Store a buy, sell or hold recommendation for each logged forecast, using a confidence-adjusted threshold.

    The threshold ranges from its base value at full confidence to 1.5 percentage points higher at zero confidence. A
    recommendation is strong beyond twice the threshold. ``recommendation`` holds a one-sentence summary.
    """
    forecasts_df, metrics_df = read_datasets(
        spark, data_dir, "prediction_log", "metrics_log"
    )
    history_table = Table(spark, new_workspace_path(spark))
    history_table.append_missing(
        signals.build_recommendations(forecasts_df, metrics_df, base_threshold_pct),
        ["prediction_id"],
    )
    return history_table.read().drop("actual_price", "predicted_price")


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current recommendation for each symbol.

    Each is based on the symbol's latest valid forecast and latest metrics, and includes the company name and a
    display colour.
    """
    return signals.get_current_recommendations(
        *read_datasets(spark, data_dir, "prediction_log", "metrics_log", "listings")
    )


def confidence_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast with the model confidence, from 0 to 1, as of its timestamp.

    Later metrics never change a row, so past recommendations can be evaluated without look-ahead bias.
    """
    confidence_df = signals.with_confidence_as_of(
        *read_datasets(spark, data_dir, "prediction_log", "metrics_log"), scale=1.0
    )
    return confidence_df.select(
        "prediction_id", "symbol", "ts", "metric_id", "metric_ts", "confidence"
    )


def average_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean forecast confidence per symbol and day.

    Forecasts without known model metrics count as zero confidence; ``rated`` counts the forecasts that have them.
    """
    return signals.compute_daily_confidence(
        *read_datasets(spark, data_dir, "prediction_log", "metrics_log")
    )


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest past recommendations against the next price move.

    Returns one row per symbol and action, with how often the next valid price rose, fell or was unchanged. Each
    recommendation is recomputed from the confidence as of its timestamp.
    """
    return signals.summarize_recommendation_outcomes(
        *read_datasets(spark, data_dir, "prediction_log", "metrics_log", "ticks")
    )


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's current risk score from its recent volatility and model confidence.

    The two are weighted equally. The score ranges from 0 to 1 and is split into three equal buckets: LOW, MEDIUM and
    HIGH. A symbol needs at least five valid prices.
    """
    return signals.compute_risk_ratings(
        *read_datasets(spark, data_dir, "ticks", "metrics_log")
    )
