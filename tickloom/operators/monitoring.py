"""Production model monitoring based on the forecast, metric and training run logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickloom.defaults import MIN_TRAINING_ROWS
from tickloom.functions.clock import micros_between, time_bucket_start, utc_day
from tickloom.functions.numeric import finite_or_null, squared
from tickloom.functions.quantiles import tail_quantiles
from tickloom.operators.cleaning import nullify_non_finite, filter_valid_forecasts
from tickloom.operators.evaluation import evaluate_forecasts, evaluate_train_test
from tickloom.operators.joins import as_of, lookup_join
from tickloom.operators.measures import Lead, RowNumber, Lag
from tickloom.operators.series import Series
from tickloom.operators.signals import with_outcome
from tickloom.operators.splits import split_by_time
from tickloom.schemas import FORECAST_ORDER, RUN_ORDER

LATENCY_TARGET_MS = 500
_Z_SCORE_95 = 1.96


def unify_metrics(service_log: DataFrame, training_log: DataFrame) -> DataFrame:
    """Union the service and training logs, renaming the trainer's test metrics to match the service schema."""
    service_metrics = service_log.select(
        lit("service").alias("source"),
        col("metric_id").alias("entry_id"),
        "symbol",
        "ts",
        "samples",
        "mse",
        "r2",
        "prediction_accuracy",
    )
    training_metrics = training_log.withColumn(
        "source", lit("trainer")
    ).withColumnsRenamed(
        {
            "run_id": "entry_id",
            "test_mse": "mse",
            "test_r2": "r2",
            "test_direction_accuracy": "prediction_accuracy",
        }
    )
    return nullify_non_finite(
        service_metrics.unionByName(training_metrics, allowMissingColumns=True)
    )


def compute_daily_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute evaluation metrics for valid forecasts per symbol and UTC day."""
    dated_forecasts = filter_valid_forecasts(forecasts).withColumn("day", utc_day())
    return evaluate_forecasts(
        Series.of(dated_forecasts, FORECAST_ORDER, key=["symbol", "day"])
    )


def evaluate_logged_forecasts(forecasts: DataFrame) -> DataFrame:
    """Evaluate both sides of a chronological 80/20 split for each symbol with enough valid forecasts."""
    series = split_by_time(Series.of(filter_valid_forecasts(forecasts), FORECAST_ORDER))
    return evaluate_train_test(series.where(col("length") >= MIN_TRAINING_ROWS))


def _with_live_run(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    run_columns = {"run_id": col("run_id"), "test_mse": finite_or_null("test_mse")}
    return as_of(
        filter_valid_forecasts(forecasts),
        "prediction_id",
        runs,
        "run_id",
        **run_columns,
    )


def compute_forecast_intervals(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute a 95% prediction interval for each valid forecast from the test MSE of the model live at the time."""
    margin = when(col("test_mse") >= 0, _Z_SCORE_95 * sqrt("test_mse"))
    lower = col("predicted_price") - margin
    upper = col("predicted_price") + margin
    return _with_live_run(forecasts, runs).select(
        "prediction_id",
        "symbol",
        "run_id",
        "predicted_price",
        lower.alias("lower_price"),
        upper.alias("upper_price"),
        col("actual_price").between(lower, upper).alias("covered"),
    )


def compare_live_errors(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare each training run's test MSE with the MSE of the forecasts made while its model was live."""
    error = col("actual_price") - col("predicted_price")
    live_metrics = (
        _with_live_run(forecasts, runs)
        .groupBy("run_id")
        .agg(count("*").alias("predictions"), avg(squared(error)).alias("live_mse"))
    )
    test_mse = finite_or_null("test_mse")
    return runs.join(live_metrics, "run_id", "left").select(
        "run_id",
        "symbol",
        test_mse.alias("test_mse"),
        coalesce("predictions", lit(0)).alias("predictions"),
        "live_mse",
        when(test_mse > 0, col("live_mse") / test_mse).alias("degradation"),
    )


def compare_to_baseline(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare the model's next-price MSE with that of a naive no-change baseline, per symbol."""
    outcome = col("outcome")
    return (
        with_outcome(filter_valid_forecasts(forecasts), ticks)
        .groupBy("symbol")
        .agg(
            count("*").alias("predictions"),
            count(outcome).alias("resolved"),
            avg(squared(outcome - col("predicted_price"))).alias("model_mse"),
            avg(squared(outcome - col("actual_price"))).alias("baseline_mse"),
        )
        .withColumn("mse_ratio", try_divide("model_mse", "baseline_mse"))
    )


def assign_model_versions(runs: DataFrame) -> DataFrame:
    """Assign version numbers and validity intervals to each symbol's training runs, and flag the lowest test MSE."""
    runs = runs.select(
        "symbol", *RUN_ORDER, "model_type", finite_or_null("test_mse").alias("test_mse")
    )
    versions = Series.of(runs, RUN_ORDER).measure(
        version=RowNumber(), valid_to=Lead("ts"), previous_mse=Lag("test_mse")
    )
    best_runs = (
        runs.where(col("test_mse").isNotNull())
        .groupBy("symbol")
        .agg(max_by("run_id", struct(-col("test_mse"), *RUN_ORDER)).alias("best_run"))
    )
    return lookup_join(versions.rows, best_runs).select(
        "symbol",
        "version",
        "run_id",
        "model_type",
        col("ts").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "test_mse",
        (col("test_mse") - col("previous_mse")).alias("mse_change"),
        col("run_id").eqNullSafe(col("best_run")).alias("is_best"),
    )


def compute_hourly_latency(
    forecasts: DataFrame, target_ms: float = LATENCY_TARGET_MS
) -> DataFrame:
    """Aggregate tick-to-forecast latency per UTC hour: count within target, maximum and percentiles."""
    latency_ms = micros_between("ts", "made_at") / 1000
    return forecasts.groupBy(time_bucket_start("ts", 60).alias("hour_start")).agg(
        count("*").alias("predictions"),
        count_if(latency_ms < target_ms).alias("within_target"),
        F.max(latency_ms).alias("max_ms"),
        *tail_quantiles(latency_ms, suffix="_ms"),
    )
