"""Queries for production model monitoring and retraining triggers."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.logs import log_runs, register_runs
from tickloom.operators import monitoring, retraining
from tickloom.schemas import RUN_METRICS
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset, read_datasets
from tickloom.sources.table import Table


def unified_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the scoring and training logs into one metrics table.

    Test metrics from training are renamed to the columns used by charts and confidence scores. ``source`` identifies
    the log that each entry came from.
    """
    metrics_df = monitoring.unify_metrics(
        *read_datasets(spark, data_dir, "metrics_log", "training_log")
    )
    log_table = Table(spark, new_workspace_path(spark))
    log_table.append_missing(metrics_df, ["source", "entry_id"])
    return log_table.read()


def daily_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error, r2 and direction accuracy of logged forecasts per symbol and day.

    Direction accuracy is the proportion of a day's consecutive forecasts that moved in the same direction as the
    price. Days with a single forecast report only the error.
    """
    return monitoring.compute_daily_metrics(
        read_dataset(spark, data_dir, "prediction_log")
    )


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each symbol's train and test metrics, computed from its logged forecasts.

    The last 20% of a symbol's valid forecasts form the test split. Symbols with fewer than 30 are excluded.
    """
    log_table = Table(spark, new_workspace_path(spark))
    log_runs(
        log_table,
        monitoring.evaluate_logged_forecasts(
            read_dataset(spark, data_dir, "prediction_log")
        ),
        "logged_forecasts",
    )
    return log_table.read().select("symbol", "samples", *RUN_METRICS)


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% prediction interval for each forecast and flag whether it covers the actual price.

    The width is derived from the test error of the model that was live at the forecast's timestamp. Coverage well
    below 95% means that the test error is too optimistic.
    """
    return monitoring.compute_forecast_intervals(
        *read_datasets(spark, data_dir, "prediction_log", "training_log")
    )


def forecast_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's next-price forecasts with a naive no-change baseline.

    Prices move so little that any model achieves a high r2, so the meaningful check is an ``mse_ratio`` below 1.
    """
    return monitoring.compare_to_baseline(
        *read_datasets(spark, data_dir, "prediction_log", "ticks")
    )


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register training runs as model versions with validity periods, and flag the current and best versions.

    Returns one row per run. A version is live until its symbol's next run, and the best version is the one with the
    lowest test error.
    """
    return register_runs(
        Table(spark, new_workspace_path(spark)),
        read_dataset(spark, data_dir, "training_log"),
    )


def version_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's test error with its production error.

    Returns one row per training run. A ``degradation`` well above 1 means that the model performed worse in
    production than on its test split.
    """
    return monitoring.compare_live_errors(
        *read_datasets(spark, data_dir, "training_log", "prediction_log")
    )


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of tick-to-forecast latency.

    ``within_target`` counts the forecasts made in under 500 ms. Counts and the maximum are exact; percentiles are
    approximated with a sketch.
    """
    return monitoring.compute_hourly_latency(
        read_dataset(spark, data_dir, "prediction_log")
    )


def retrain_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify symbols that are due for retraining because of new data, low accuracy or model age.

    A symbol is due after 30 new ticks, when direction accuracy is below 95%, or two hours after its last run. The
    latest tick's timestamp is used as the current time.
    """
    return retraining.evaluate_triggers(
        *read_datasets(spark, data_dir, "ticks", "training_log")
    )


def retrain_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the new-data and model-age triggers over each symbol's history and list the resulting training runs.

    A run is triggered by 30 new valid prices, or by five once the model is two hours old. This shows the training
    load that these rules generate.
    """
    return retraining.replay_triggers(read_dataset(spark, data_dir, "ticks"))
