"""Indicator model that predicts each symbol's next price from six technical indicators and is retrained when due."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tickloom.defaults import MIN_TRAINING_ROWS, MOVE_LIMIT_PCT
from tickloom.functions.numeric import finite_or_null, percent_change, percent_of
from tickloom.jobs.logs import log_runs
from tickloom.models.next_move import MoveModel
from tickloom.models.store import ModelStore
from tickloom.operators.evaluation import evaluate_train_test
from tickloom.operators.indicators import INDICATORS, indicator_rows
from tickloom.operators.joins import lookup_join
from tickloom.operators.latest import get_max_timestamp
from tickloom.operators.retraining import RetrainingTriggers, evaluate_triggers
from tickloom.operators.series import Series
from tickloom.operators.splits import TRAIN, split_by_time
from tickloom.schemas import RUN_METRICS, TICK_ORDER
from tickloom.session import concurrently, materialize


class IndicatorTrainer(ModelStore):
    """Trains, evaluates and saves an indicator model for each symbol with enough complete indicator rows."""

    def __init__(
        self, spark: SparkSession, path: str, move_limit_pct: float = MOVE_LIMIT_PCT
    ):
        super().__init__(spark, path)
        self.model = MoveModel("indicator", INDICATORS, move_limit_pct)

    def train(self, ticks: DataFrame, force: bool = False) -> DataFrame:
        """Train symbols without a saved model, or all symbols if ``force`` is set, and return their metrics."""
        return self._train(self.to_train(ticks, force), ticks)

    def retrain_due(
        self,
        ticks: DataFrame,
        other_runs: DataFrame,
        triggers: RetrainingTriggers = RetrainingTriggers(),
    ) -> DataFrame:
        """Retrain symbols that are due based on this trainer's log and ``other_runs``; return triggers and metrics.

        Symbols with no new ticks since this trainer's last run are skipped, as retraining would give the same model.
        """
        runs = (
            other_runs.unionByName(self.log.read()) if self.log.exists() else other_runs
        )
        due_df = evaluate_triggers(ticks, runs, triggers).where("due").drop("due")
        if self.log.exists():
            due_df = due_df.join(
                evaluate_triggers(ticks, self.log.read()).where("new_points > 0"),
                "symbol",
                "left_semi",
            )
        due_df = materialize(due_df)
        due_ticks = lookup_join(
            self.to_train(ticks, force=True), due_df.select("symbol"), how="left_semi"
        )
        return due_df.join(self._train(due_ticks, ticks), "symbol")

    def _train(self, ticks: DataFrame, all_ticks: DataFrame) -> DataFrame:
        features = indicator_rows(ticks, keep=["ts", "current_price"])
        features = materialize(
            features.withColumns(
                {**_relative_indicators(self.model), "move": self.model.target()}
            )
        )
        examples = split_by_time(Series.of(features, TICK_ORDER)).where(
            col("length") >= MIN_TRAINING_ROWS
        )
        examples = examples.transform(materialize)
        saved_models = self.save(
            examples.rows.where(col("part") == TRAIN)
            .groupBy("symbol")
            .agg(self.model.example_moments())
            .withColumn("model", self.model.learn("moments"))
            .select("symbol", "model.scaling", "model.weights")
        )

        forecasts = examples.transform(
            lambda df: lookup_join(df, saved_models, how="inner")
        )
        forecasts = forecasts.assign(
            actual_price=col("next_price"), predicted_price=self.model.forecast()
        )
        metrics = materialize(evaluate_train_test(forecasts))
        # Triggers measure new ticks and model age from the run's timestamp, so use the latest input tick's timestamp.
        runs = metrics.withColumn("ts", get_max_timestamp(all_ticks))
        concurrently(
            self.spark,
            lambda: log_runs(self.log, runs, self.model.name, INDICATORS),
            lambda: self.report(all_ticks),
        )
        return metrics.select("symbol", "samples", *RUN_METRICS)


def _relative_indicators(model: MoveModel) -> dict[str, Column]:
    """Convert price-denominated indicators to percentages of the tick's price."""
    ratios = {
        name: percent_of(name, "current_price")
        for name in ("price_change", "rolling_std_5min", "macd")
    }
    gaps = {
        name: percent_change(name, "current_price")
        for name in ("volume_weighted_price", "rolling_mean_5min")
    }
    return {
        name: model.limited(coalesce(finite_or_null(value), lit(0.0)))
        for name, value in (ratios | gaps).items()
    }
