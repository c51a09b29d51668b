"""Join the forecast stream with the tick stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.defaults import LATENESS_MINUTES
from tickloom.functions.clock import MICROS_PER_MINUTE, micros_between
from tickloom.functions.numeric import is_finite, percent_change
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.joins import tiled_join
from tickloom.session import cached, concurrently
from tickloom.sources.table import Batch, Table
from tickloom.sources.tick_store import TimeSeriesTable
from tickloom.streaming.job import MicroBatchJob


class ForecastMatcher(MicroBatchJob):
    """Joins ticks and forecasts on symbol and timestamp, and appends each match and its forecast error to ``pairs``.

    Either side can arrive first, with any delay, so a stream-stream join would need unbounded state. Both sides
    are stored in tables instead, and each batch reads only the symbol buckets and hours that it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay_minutes: int = LATENESS_MINUTES,
    ):
        super().__init__(spark, folder)
        self.max_delay_minutes = max_delay_minutes
        self.pairs = Table(spark, f"{folder}/pairs")
        self.seen_ticks = TimeSeriesTable(spark, f"{folder}/seen_ticks")
        self.seen_forecasts = TimeSeriesTable(spark, f"{folder}/seen_forecasts")

    def prepare(self, ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
        is_on_time = micros_between("ts", "made_at").between(
            0, self.max_delay_minutes * MICROS_PER_MINUTE
        )
        forecasts = forecasts.where(is_finite("predicted_price") & is_on_time)
        return _select_tick_columns(filter_valid_prices(ticks)).unionByName(
            _select_forecast_columns(forecasts), allowMissingColumns=True
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            self._match(rows, batch)

    def _match(self, rows: DataFrame, batch: Batch) -> None:
        ticks = _select_tick_columns(rows.where(col("tick_id").isNotNull()))
        forecasts = _select_forecast_columns(
            rows.where(col("prediction_id").isNotNull())
        )
        pairs = _join_ticks_with_forecasts(
            ticks,
            forecasts.unionByName(
                _read_match_candidates(ticks, self.seen_forecasts, forecasts)
            ),
        )
        pairs = pairs.unionByName(
            _join_ticks_with_forecasts(
                _read_match_candidates(forecasts, self.seen_ticks, ticks), forecasts
            )
        )
        # Write the pairs first: the joins must run before this batch is appended to either ``seen_*`` table.
        self.pairs.append(pairs, batch)
        concurrently(
            self.spark,
            lambda: self.seen_ticks.append(ticks, batch),
            lambda: self.seen_forecasts.append(forecasts, batch),
        )


def _select_tick_columns(df: DataFrame) -> DataFrame:
    return df.select("tick_id", "symbol", "ts", "current_price")


def _select_forecast_columns(df: DataFrame) -> DataFrame:
    return df.select("prediction_id", "symbol", "ts", "predicted_price")


def _read_match_candidates(
    new_rows: DataFrame, seen_table: TimeSeriesTable, schema_template: DataFrame
) -> DataFrame:
    return (
        seen_table.around(new_rows) if seen_table.exists() else schema_template.limit(0)
    )


def _join_ticks_with_forecasts(ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    return tiled_join(
        ticks, "tick_id", forecasts, "prediction_id", ["symbol", "ts"]
    ).select(
        "tick_id",
        "prediction_id",
        "symbol",
        "ts",
        "current_price",
        "predicted_price",
        (col("predicted_price") - col("current_price")).alias("error"),
        percent_change("predicted_price", "current_price").alias("error_pct"),
    )
