"""Dashboard tables of the latest price, forecast and model metrics per symbol, each with its own refresh interval."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.numeric import is_finite
from tickloom.operators.cleaning import nullify_non_finite, filter_valid_prices
from tickloom.operators.latest import get_latest_per_key
from tickloom.schemas import FORECAST_ORDER, METRIC_ORDER, TICK_ORDER
from tickloom.session import concurrently
from tickloom.streaming.windows import IncrementalAggregate


class LatestPerSymbol(IncrementalAggregate):
    """Maintains each symbol's latest row by ``order``. A late-arriving row does not replace a newer one."""

    order: Sequence[str]

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.order)

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return get_latest_per_key(aggregates, self.order)


class LatestPrices(LatestPerSymbol):
    """The latest valid price per symbol, refreshed every minute."""

    order = TICK_ORDER
    interval_seconds = 60

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return filter_valid_prices(ticks).select("symbol", *self.order, "current_price")


class LatestForecasts(LatestPerSymbol):
    """The latest finite forecast per symbol, refreshed every five minutes."""

    order = FORECAST_ORDER
    interval_seconds = 5 * 60

    def prepare(self, forecasts: DataFrame) -> DataFrame:
        return forecasts.where(is_finite("predicted_price")).select(
            "symbol", *self.order, "predicted_price"
        )


class LatestMetrics(LatestPerSymbol):
    """The latest model metrics per symbol, refreshed every 30 minutes."""

    order = METRIC_ORDER
    interval_seconds = 30 * 60

    def prepare(self, metrics: DataFrame) -> DataFrame:
        return nullify_non_finite(
            metrics.select("symbol", *self.order, "mse", "r2", "prediction_accuracy")
        )


class LiveDashboard:
    """Runs the independent ``prices``, ``forecasts`` and ``metrics`` jobs and joins their tables into one view."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.prices = LatestPrices(spark, f"{folder}/prices")
        self.forecasts = LatestForecasts(spark, f"{folder}/forecasts")
        self.metrics = LatestMetrics(spark, f"{folder}/metrics")

    def catch_up(
        self, ticks: DataFrame, forecasts: DataFrame, metrics: DataFrame
    ) -> Self:
        """Process all available input for the three tables concurrently."""
        concurrently(
            self.spark,
            lambda: self.prices.catch_up(ticks),
            lambda: self.forecasts.catch_up(forecasts),
            lambda: self.metrics.catch_up(metrics),
        )
        return self

    def read(self) -> DataFrame:
        """Return the full outer join of the three tables, with one row per symbol."""
        prices = self.prices.read().drop("tick_id").withColumnRenamed("ts", "price_ts")
        forecasts = (
            self.forecasts.read()
            .drop("prediction_id")
            .withColumnRenamed("ts", "prediction_ts")
        )
        metrics = (
            self.metrics.read().drop("metric_id").withColumnRenamed("ts", "metrics_ts")
        )
        return prices.join(forecasts, "symbol", "full").join(metrics, "symbol", "full")
