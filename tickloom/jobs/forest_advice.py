"""Model service: score ticks with the saved forest and produce recommendations, with confidence from test metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.defaults import SIGNAL_THRESHOLD_PCT
from tickloom.jobs.logs import ServiceLogs
from tickloom.models.forest import ForestTrainer
from tickloom.operators.evaluation import evaluate_next_price
from tickloom.operators.indicators import price_series
from tickloom.operators.joins import lookup_join
from tickloom.operators.latest import get_latest_per_key
from tickloom.operators.measures import Lead
from tickloom.operators.series import Series
from tickloom.operators.signals import with_recommendation, with_current_confidence
from tickloom.schemas import METRIC_ORDER, TICK_ORDER
from tickloom.session import concurrently, materialize
from tickloom.sources.table import Table

_QUALITY_METRICS = ("mse", "r2", "prediction_accuracy")


class ForestAdviser:
    """Stores each symbol's current ``advice`` and the service ``logs`` in the trainer's folder for reports to read."""

    def __init__(
        self, trainer: ForestTrainer, base_threshold_pct: float = SIGNAL_THRESHOLD_PCT
    ):
        self.trainer = trainer
        self.base_threshold_pct = base_threshold_pct
        self.logs = ServiceLogs(trainer.spark, trainer.folder)
        self.advice = Table(trainer.spark, f"{trainer.folder}/advice")

    def advise(self, ticks: DataFrame, force: bool = False) -> DataFrame:
        """Score trained symbols' ticks and add recommendations. Train first if no forest is saved or ``force`` is set.

        A rerun with the same forest only logs forecasts for ticks that arrived since the previous run.
        """
        held_out = (
            self.trainer.train(ticks, force)
            .where("is_test")
            .select("tick_id", "is_test")
        )
        forecasts = self.trainer.predict(
            price_series(ticks).measure(next_price=Lead("current_price")).rows
        )
        scored = materialize(
            forecasts.join(held_out.hint("merge"), "tick_id", "left").select(
                "tick_id",
                "symbol",
                "ts",
                col("next_price").isNull().alias("is_latest"),
                col("is_test").isNotNull().alias("is_test"),
                col("current_price").alias("actual_price"),
                "next_price",
                "predicted_price",
            )
        )
        model_id = self.trainer.saved_forest() or "no forest"
        test_series = Series.of(scored.where("is_test"), TICK_ORDER)
        concurrently(
            self.trainer.spark,
            lambda: self.logs.add_metrics(
                materialize(evaluate_next_price(test_series)), model_id
            ),
            lambda: self.logs.add_forecasts(scored, model_id),
        )

        metrics = self.logs.metrics.read()
        symbol_confidence = with_current_confidence(
            get_latest_per_key(metrics, METRIC_ORDER).select(
                "symbol", *_QUALITY_METRICS
            ),
            metrics,
        )
        recommendations = with_recommendation(
            lookup_join(scored, materialize(symbol_confidence)), self.base_threshold_pct
        ).drop("threshold")
        self.advice.replace(
            recommendations.where("is_latest").drop(
                "is_latest", "is_test", "next_price"
            )
        )
        return recommendations
