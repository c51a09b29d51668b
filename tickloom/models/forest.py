"""Random forest model that predicts a tick's next price from its four prices and volume.

A single MLlib forest is shared by all symbols, with one row per example and features standardised per symbol. The
label is the change to the next price, in units of the symbol's price standard deviation, because shallow trees could
only approximate the price itself coarsely.
"""

import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, try_divide, when

from tickloom.defaults import MIN_TRAINING_ROWS, SEED
from tickloom.functions.numeric import finite_or_null
from tickloom.jobs.logs import log_runs
from tickloom.models.store import ModelStore
from tickloom.models.trees import predict_forest
from tickloom.operators.cleaning import require_columns
from tickloom.operators.evaluation import evaluate_train_test
from tickloom.operators.indicators import price_series
from tickloom.operators.joins import lookup_join
from tickloom.operators.measures import RowCount, Lead
from tickloom.operators.scaling import fit_scalers, clipped_z_score
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST, TRAIN, split_at_random
from tickloom.schemas import TICK_COLUMNS, TICK_ORDER, TICK_VALUES
from tickloom.session import cached, materialize
from tickloom.sources.table import Table

MODEL_TYPE = "random_forest"
NUM_TREES = 100

_FORECAST_COLUMNS = (
    "tick_id",
    "symbol",
    "ts",
    "next_price",
    "is_test",
    "predicted_price",
)


class ForestTrainer(ModelStore):
    """Trains and saves the random forest. Each symbol's saved model holds its scaler and the matching forest's name.

    Current and next prices are clipped to ``deviation_limit`` standard deviations from the symbol's mean, so that a
    spike neither skews the shared trees nor is predicted to persist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        trees: int = NUM_TREES,
        max_depth: int = 5,
        seed: int = SEED,
        deviation_limit: float = 4.0,
    ):
        super().__init__(spark, path)
        self.trees = trees
        self.max_depth = max_depth
        self.seed = seed
        self.deviation_limit = deviation_limit
        self.forecasts = Table(spark, f"{path}/forecasts")

    def train(self, ticks: DataFrame, force: bool = False) -> DataFrame:
        """Fit on a random 80% of each symbol's examples, save the model, and return forecasts for all examples.

        An existing forest and its forecasts are reused unless ``force`` is set.
        """
        require_columns(ticks.columns, TICK_COLUMNS)
        if force or not self.saved_forest():
            self._train(ticks)
        return self.forecasts.read().drop("ts")

    def predict(self, ticks: DataFrame) -> DataFrame:
        """Load the saved model and add ``predicted_price`` to the ticks of the symbols it was trained on."""
        require_columns(ticks.columns, ("symbol", *TICK_VALUES))
        ticks_with_scaler = _with_scaler(ticks, self.models.last_upserted())
        return self._predict(ticks_with_scaler, self.saved_forest()).select(
            *ticks.columns, "predicted_price"
        )

    def saved_forest(self) -> str | None:
        """Return the active forest's name, or None if training has not run or no symbol had enough ticks."""
        model_row = (
            self.models.exists()
            and self.models.last_upserted().select("forest").first()
        )
        return model_row.forest if model_row else None

    def _train(self, ticks: DataFrame) -> None:
        examples = materialize(_build_examples(ticks, self.seed))
        scalers = materialize(fit_scalers(examples.where("NOT is_test"), TICK_VALUES))
        examples = _with_scaler(examples, scalers)
        generated_name = f"forest-{uuid.uuid4().hex}"
        forest_name = None if scalers.isEmpty() else generated_name
        if forest_name:
            self._fit(examples.where("NOT is_test")).save(
                f"{self.folder}/{forest_name}"
            )

        self.forecasts.replace(
            self._predict(examples, forest_name).select(*_FORECAST_COLUMNS)
        )
        split = when(col("is_test"), TEST).otherwise(TRAIN)
        forecasts = Series.of(self.forecasts.read(), TICK_ORDER).assign(
            part=split, actual_price=col("next_price")
        )
        log_runs(self.log, evaluate_train_test(forecasts), MODEL_TYPE, TICK_VALUES)
        self.models.upsert(scalers.withColumn("forest", lit(generated_name)))
        self.report(ticks)

    def _level(self, price_col: str) -> Column:
        return clipped_z_score(
            price_col, self.deviation_limit, scaled_like="current_price"
        )

    def _fit(self, train_df: DataFrame) -> RandomForestRegressionModel:
        label = (self._level("next_price") - self._level("current_price")).alias(
            "label"
        )
        # Bootstrap sampling depends on row position, so partitioning and order must be deterministic on task retries.
        sorted_df = (
            train_df.select("tick_id", *_scores(), label)
            .repartition("tick_id")
            .sortWithinPartitions("tick_id")
        )
        with cached(
            sorted_df.select(
                array_to_vector(array(*TICK_VALUES)).alias("features"), "label"
            )
        ) as labeled_df:
            return RandomForestRegressor(
                numTrees=self.trees, maxDepth=self.max_depth, seed=self.seed
            ).fit(labeled_df)

    def _predict(self, df: DataFrame, forest_name: str | None) -> DataFrame:
        delta = (
            predict_forest(self.spark, f"{self.folder}/{forest_name}", _scores())
            if forest_name
            else lit(0.0)
        )
        z_score = self._level("current_price") + col("_step")
        scaler = col("scaler.current_price")
        scored_df = df.withColumn("_step", delta)
        price = finite_or_null(scaler["mean"] + z_score * scaler["scale"])
        return scored_df.withColumn(
            "predicted_price",
            coalesce(price, finite_or_null("current_price"), lit(0.0)),
        )


def _finite_or_zero(value: Column | str) -> Column:
    return coalesce(finite_or_null(value), lit(0.0))


def _build_examples(ticks: DataFrame, seed: int) -> DataFrame:
    series = price_series(ticks).measure(
        length=RowCount(), next_price=Lead("current_price")
    )
    examples = series.where(
        (col("length") >= MIN_TRAINING_ROWS) & col("next_price").isNotNull()
    ).rows
    examples = examples.withColumns(
        {name: _finite_or_zero(name) for name in TICK_VALUES}
    ).select(*TICK_COLUMNS, "next_price")
    return split_at_random(examples, "tick_id", seed, like=ticks).drop("length")


def _with_scaler(df: DataFrame, scalers: DataFrame) -> DataFrame:
    return lookup_join(df, scalers.select("symbol", "scaler"), how="inner")


def _scores() -> list[Column]:
    """Return the z-scores of the five features, computed with the row's ``scaler``."""
    return [
        _finite_or_zero(
            try_divide(
                _finite_or_zero(name) - col(f"scaler.{name}.mean"),
                f"scaler.{name}.scale",
            )
        ).alias(name)
        for name in TICK_VALUES
    ]
