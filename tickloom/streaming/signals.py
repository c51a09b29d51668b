"""End-to-end streaming pipeline from raw quote responses to trading signals."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tickloom.defaults import SIGNAL_THRESHOLD_PCT
from tickloom.functions.advice import action
from tickloom.functions.numeric import is_positive, percent_change
from tickloom.models.trend import fit_trends, predict_trend
from tickloom.operators.indicators import price_series
from tickloom.operators.joins import lookup_join
from tickloom.session import cached, concurrently
from tickloom.sources.layouts import partition_by_symbol
from tickloom.sources.quotes import (
    QUOTE_KEYS,
    decode_polls,
    extract_failed_polls,
    extract_ticks,
)
from tickloom.sources.table import Batch, Table
from tickloom.streaming.job import MicroBatchJob


class SignalPipeline(MicroBatchJob):
    """Writes three layers: ``raw`` polls, ``cleaned`` ticks and ``signals``. Invalid polls go to ``rejected``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_pct: float = SIGNAL_THRESHOLD_PCT,
    ):
        super().__init__(spark, folder)
        self.threshold_pct = threshold_pct
        self.models = Table(spark, f"{folder}/models")
        self.raw = Table(spark, f"{folder}/raw", partition_by_symbol("polled_at"))
        self.cleaned = Table(spark, f"{folder}/cleaned", partition_by_symbol("ts"))
        self.signals = Table(spark, f"{folder}/signals", partition_by_symbol("ts"))
        self.rejected = Table(spark, f"{folder}/rejected")

    def fit(self, ticks: DataFrame, force: bool = False) -> Self:
        """Fit and save a linear trend per symbol, skipping flat prices. Set ``force`` to overwrite existing models."""
        if force or not self.models.exists():
            trends = fit_trends(price_series(ticks)).where(~col("is_flat"))
            self.models.replace(trends.select("symbol", "slope", "intercept"))
        return self

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        no_price_reason = when(is_positive("current_price"), None).otherwise("no_price")
        decoded = decode_polls(batch_df.repartition("poll_id")).withColumn(
            "reason", coalesce("reason", no_price_reason)
        )
        with cached(decoded) as polls:
            ticks = extract_ticks(polls)
            concurrently(
                self.spark,
                lambda: self.raw.append(polls.drop("reason", *QUOTE_KEYS), batch),
                lambda: self.rejected.append(extract_failed_polls(polls), batch),
                lambda: self.cleaned.append(ticks, batch),
                lambda: self.signals.append(self._signals_for(ticks), batch),
            )

    def _signals_for(self, ticks: DataFrame) -> DataFrame:
        predicted_price = predict_trend("current_price")
        return lookup_join(ticks, self.models.read()).select(
            "poll_id",
            "symbol",
            "ts",
            "current_price",
            predicted_price.alias("predicted_price"),
            action(
                percent_change(predicted_price, "current_price"),
                lit(self.threshold_pct),
            ).alias("action"),
        )
