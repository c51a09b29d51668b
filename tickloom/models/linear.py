"""Linear regression model that predicts a bar's close from its previous close, open, high and low."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, first

from tickloom.defaults import MIN_TRAINING_ROWS
from tickloom.jobs.logs import log_runs
from tickloom.models.regression import Moments, aggregate_moments
from tickloom.models.store import ModelStore
from tickloom.operators.cleaning import filter_finite_bars
from tickloom.operators.evaluation import r_squared
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST, TRAIN, split_by_time
from tickloom.schemas import BAR_INPUTS, BAR_ORDER, BAR_PRICES, double_columns_ddl
from tickloom.session import concurrently

MODEL_TYPE = "linear"
COEFFICIENTS = ("intercept", "w_prev_close", "w_open", "w_high", "w_low")

_MSE_TOLERANCE = 1e-12
_FIT_FIELDS = (*COEFFICIENTS, "train_mse", "test_mse", "test_variance")


def weights_to_coefficients(weights: np.ndarray) -> list[np.ndarray]:
    """Split fitted weights into columns, in ``COEFFICIENTS`` order."""
    return list(np.roll(weights, 1, axis=1).T)


def fit_linear_models(bars: DataFrame) -> DataFrame:
    """Fit a model for each symbol with enough complete bars, holding out the last 20% for testing."""
    examples = split_by_time(Series.of(filter_finite_bars(bars), BAR_ORDER)).where(
        col("length") >= MIN_TRAINING_ROWS
    )
    split_moments = examples.rows.groupBy("symbol", "part").agg(
        aggregate_moments(BAR_PRICES).alias("moments")
    )
    symbol_moments = (
        split_moments.groupBy("symbol")
        .pivot("part", [TRAIN, TEST])
        .agg(first("moments"))
    )
    fit = arrow_udf(_fit_and_test, double_columns_ddl(_FIT_FIELDS))(TRAIN, TEST)
    return (
        symbol_moments.select(
            "symbol",
            (col(TRAIN)["n"] + col(TEST)["n"]).alias("samples"),
            fit.alias("fit"),
        )
        .select("symbol", "samples", "fit.*")
        .withColumn(
            "test_r2", r_squared(col("test_mse"), col("test_variance"), _MSE_TOLERANCE)
        )
        .drop("test_variance")
    )


def _fit_and_test(train_moments: pa.Array, test_moments: pa.Array) -> pa.Array:
    train, test = (
        Moments.from_arrow(column, len(BAR_PRICES))
        for column in (train_moments, test_moments)
    )
    weights = train.fit()
    metrics = train.mse(weights), test.mse(weights), test.variances()[:, -1]
    return pa.StructArray.from_arrays(
        [*weights_to_coefficients(weights), *metrics], _FIT_FIELDS
    )


class LinearTrainer(ModelStore):
    """Trains, evaluates and saves a linear model for each symbol."""

    def train(self, bars: DataFrame, force: bool = False) -> DataFrame:
        """Train symbols without a saved model, or all symbols if ``force`` is set, and return all current models."""
        new_models = self.save(fit_linear_models(self.to_train(bars, force)))
        concurrently(
            self.spark,
            lambda: log_runs(self.log, new_models, MODEL_TYPE, BAR_INPUTS),
            lambda: self.report(bars),
        )
        return self.models.read().drop("version")
