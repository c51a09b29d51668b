"""Score ticks as they arrive and generate a trading recommendation for each."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import SIGNAL_THRESHOLD_PCT
from tickloom.models.scoring import TickScorer, score_with_models
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.signals import with_recommendation, with_current_confidence
from tickloom.session import cached
from tickloom.sources.layouts import partition_by_symbol
from tickloom.sources.table import Batch, Table
from tickloom.streaming.job import MicroBatchJob


class LiveScorer(MicroBatchJob):
    """Appends a forecast, confidence and action to ``advice`` for each tick that has a valid price and a model.

    Every batch reloads the ``scorer``'s saved models, so retraining takes effect without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: TickScorer,
        metrics: DataFrame,
        base_threshold_pct: float = SIGNAL_THRESHOLD_PCT,
    ):
        super().__init__(spark, folder)
        self.scorer = scorer
        self.metrics = metrics
        self.base_threshold_pct = base_threshold_pct
        self.advice = Table(spark, f"{folder}/advice", partition_by_symbol("ts"))

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return filter_valid_prices(ticks)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        with cached(
            with_current_confidence(self.scorer.usable_models(), self.metrics)
        ) as models:
            # Populate the cache so Spark knows the models' size and can broadcast them without shuffling the ticks.
            models.count()
            scored = score_with_models(self.scorer.model, models, rows)
            self.advice.append(
                with_recommendation(scored, self.base_threshold_pct), batch
            )
