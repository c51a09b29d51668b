"""Forecast evaluation metrics: mean squared error, R-squared and directional accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, signum, var_pop, when

from tickloom.functions.numeric import squared
from tickloom.operators.measures import Lag
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST
from tickloom.schemas import RUN_METRICS


def r_squared(mse: Column, variance: Column, tolerance: float = 0.0) -> Column:
    """Compute the coefficient of determination. For a constant target, return 1 for a perfect fit and 0 otherwise."""
    is_perfect_fit = (mse == 0) | (mse < tolerance)
    return when(variance == 0, is_perfect_fit.cast("double")).otherwise(
        1 - mse / variance
    )


def error_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return the ``mse`` and ``r2`` aggregate expressions. ``r2`` is null for a single row."""
    mse = avg(squared(actual - predicted))
    variance = when(F.min(actual) == F.max(actual), 0.0).otherwise(var_pop(actual))
    return {"mse": mse, "r2": when(count(actual) > 1, r_squared(mse, variance))}


def evaluate_forecasts(forecasts: Series, *extra_aggs: Column) -> DataFrame:
    """Compare ``predicted_price`` with ``actual_price``, returning the prediction count and metrics per series.

    Directional accuracy is the fraction of consecutive row pairs in which both prices change with the same sign.
    """
    actual = col("actual_price")
    predicted = col("predicted_price")
    lagged = forecasts.measure(_actual=Lag(actual), _predicted=Lag(predicted))
    same_direction = signum(actual - col("_actual")) == signum(
        predicted - col("_predicted")
    )
    return lagged.rows.groupBy(*forecasts.key).agg(
        count("*").alias("predictions"),
        *(
            metric.alias(name)
            for name, metric in error_metrics(actual, predicted).items()
        ),
        avg(same_direction.cast("double")).alias("direction_accuracy"),
        *extra_aggs,
    )


def evaluate_next_price(test_forecasts: Series) -> DataFrame:
    """Evaluate ``predicted_price`` against ``next_price`` on held-out ticks, using the metrics log's column names."""
    metrics = evaluate_forecasts(
        test_forecasts.assign(actual_price=col("next_price")), F.max("ts").alias("ts")
    )
    return metrics.withColumnsRenamed(
        {"predictions": "samples", "direction_accuracy": "prediction_accuracy"}
    )


def evaluate_train_test(forecasts: Series) -> DataFrame:
    """Return one row per symbol with its sample count and separate metrics for test and non-test rows."""
    splits = forecasts.assign(is_test=col("part") == TEST).keyed_by("symbol", "is_test")

    def pivot_metric(column: str) -> Column:
        split, _, metric = column.partition("_")
        return F.max(when(col("is_test") == (split == TEST), col(metric))).alias(column)

    split_metrics = evaluate_forecasts(splits)
    return split_metrics.groupBy("symbol").agg(
        F.sum("predictions").alias("samples"), *map(pivot_metric, RUN_METRICS)
    )
