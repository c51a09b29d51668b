"""Scoring service that forecasts the next price for each tick using its symbol's saved model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp

from tickloom.defaults import MIN_TRAINING_ROWS, MOVE_LIMIT_PCT
from tickloom.jobs.logs import ServiceLogs
from tickloom.models.next_move import (
    QUOTE_MODEL,
    SCALING_TYPE,
    MoveModel,
    quote_features,
)
from tickloom.models.store import ModelStore, try_read_models
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.evaluation import evaluate_next_price
from tickloom.operators.indicators import price_series
from tickloom.operators.joins import lookup_join
from tickloom.operators.measures import RowCount, Lead, RowNumber
from tickloom.operators.series import Series
from tickloom.operators.signals import with_current_confidence
from tickloom.operators.splits import train_split_size
from tickloom.session import concurrently, materialize, create_empty_df
from tickloom.sources.table import Table

_MODEL_SCHEMA = f"symbol string, scaling {SCALING_TYPE}, weights array<double>"


class TickScorer(ModelStore):
    """Maintains a next-move model per symbol, a table of ``untrained`` symbols, and ``logs`` for reporting."""

    def __init__(
        self, spark: SparkSession, path: str, move_limit_pct: float = MOVE_LIMIT_PCT
    ):
        super().__init__(spark, path)
        self.model = replace(QUOTE_MODEL, limit_pct=move_limit_pct)
        self.logs = ServiceLogs(spark, path)
        self.untrained = Table(spark, f"{path}/untrained")
        self._no_models = create_empty_df(spark, _MODEL_SCHEMA)

    def train(self, ticks: DataFrame, force: bool = False) -> None:
        """Fit and save a model on the first 80% of ticks for each symbol that has enough ticks and no model yet."""
        series = _build_labeled_series(self.to_train(ticks, force))
        length = col("length")
        examples = series.where(
            (length >= MIN_TRAINING_ROWS) & (col("position") < train_split_size(length))
        )
        self.models.upsert(
            examples.assign(**quote_features(self.model), move=self.model.target())
            .rows.groupBy("symbol")
            .agg(self.model.example_moments())
            .withColumn("model", self.model.learn("moments"))
            .select("symbol", "model.scaling", "model.weights")
        )

    def evaluate(self, ticks: DataFrame) -> DataFrame:
        """Log metrics for the latest run's models on the last 20% of the same ``ticks``, and return the metrics log."""
        models = self.models.last_upserted().drop("version")
        is_test = (col("position") > train_split_size(col("length"))) & col(
            "next_price"
        ).isNotNull()
        test_set = (
            _build_labeled_series(ticks)
            .where(is_test)
            .transform(lambda df: lookup_join(df, models, how="inner"))
        )
        test_set = test_set.assign(**quote_features(self.model)).assign(
            predicted_price=self.model.forecast()
        )
        self.logs.add_metrics(
            materialize(evaluate_next_price(test_set)), f"version {self.models.version}"
        )
        return self.logs.metrics.read()

    def load(self) -> DataFrame | None:
        saved_models = try_read_models(self.models, self._no_models.columns)
        if saved_models is None or saved_models.dtypes != self._no_models.dtypes:
            return None
        return saved_models.where(self.model.is_well_formed())

    def usable_models(self) -> DataFrame:
        """Return the valid saved models, or an empty DataFrame if the table is missing or corrupt."""
        return self.load() or self._no_models

    def score(self, ticks: DataFrame, metrics: DataFrame) -> DataFrame:
        """Append a forecast for each unscored tick that has a valid price and a model, and return all forecasts."""
        ticks = filter_valid_prices(ticks)
        models = self.usable_models()
        # Materialize the models so Spark knows their size and can broadcast them without first shuffling the ticks.
        models_with_confidence = materialize(
            with_current_confidence(models, metrics, scale=1.0)
        )
        log, unscored = self.logs.forecasts, ticks
        if log.exists():
            unscored = ticks.join(
                log.around(ticks).selectExpr("prediction_id AS tick_id"),
                "tick_id",
                "left_anti",
            )
        scored = score_with_models(
            self.model, models_with_confidence, unscored
        ).withColumnRenamed("tick_id", "prediction_id")
        untrained = (
            ticks.groupBy("symbol")
            .agg(count("*").alias("ticks"))
            .join(models, "symbol", "left_anti")
        )
        concurrently(
            self.spark,
            lambda: log.append(scored.withColumn("made_at", current_timestamp())),
            lambda: self.untrained.replace(untrained),
        )
        return log.read().withColumnRenamed("prediction_id", "tick_id").drop("made_at")


def _build_labeled_series(ticks: DataFrame) -> Series:
    return price_series(ticks).measure(
        position=RowNumber(), length=RowCount(), next_price=Lead("current_price")
    )


def score_with_models(
    model: MoveModel, models_with_confidence: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return a forecast and the model's ``confidence`` for each priced tick whose symbol has a model."""
    return lookup_join(
        ticks.withColumns(quote_features(model)), models_with_confidence, how="inner"
    ).select(
        "tick_id",
        "symbol",
        "ts",
        col("current_price").alias("actual_price"),
        model.forecast().alias("predicted_price"),
        "confidence",
    )
