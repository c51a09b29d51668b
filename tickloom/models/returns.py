"""Linear autoregressive model of daily returns, shared by all symbols.

Spark aggregates the moments of the train, validation and test splits in one pass. Every fit and loss is computed
exactly from those three small matrices, so additional candidates and epochs do not rescan the table.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, covar_pop, get, posexplode
from pyspark.sql.types import StructType

from tickloom.defaults import EPOCHS, EARLY_STOPPING_PATIENCE, SEQUENCE_LENGTH
from tickloom.functions.numeric import percent_change
from tickloom.models.regression import Moments
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.measures import RecentValues
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST, TRAIN, VALIDATION, split_by_time
from tickloom.schemas import BAR_ORDER
from tickloom.session import create_empty_df
from tickloom.sources.filesystem import FileSystem

MAX_SEQUENCE_LENGTH = 10

_SEARCH_SCHEMA = "sequence_length int, train_mse double, validation_mse double, is_best boolean, test_mse double"
_HISTORY_SCHEMA = "epoch int, train_rows bigint, validation_rows bigint, train_loss double, validation_loss double, is_best boolean"


@dataclass(frozen=True)
class ReturnModel:
    """A fitted model with one weight per lagged return, most recent first, followed by the intercept."""

    sequence_length: int
    weights: list[float]
    validation_mse: float


class ReturnModelStore:
    """Stores return models as versioned JSON files. The latest version is the active model."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = FileSystem(spark, path)

    def save(self, model: ReturnModel) -> None:
        """Save the model as a new version."""
        self._files.create_text(
            self._name(self._files.count("models") + 1), json.dumps(asdict(model))
        )

    def load(self) -> ReturnModel:
        """Load the latest model version."""
        return ReturnModel(
            **json.loads(self._files.read_text(self._name(self._files.count("models"))))
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"models/{version:06}.json"


@dataclass(frozen=True)
class _SplitMoments:
    """Moments of one split. Columns are the lagged returns, most recent first, followed by the target."""

    rows: int
    mean: np.ndarray
    cov: np.ndarray

    def _narrowed(self, num_lags: int) -> Moments:
        indices = [*range(num_lags), -1]
        return Moments(
            np.array([self.rows]),
            self.mean[None, indices],
            self.cov[np.ix_(indices, indices)][None],
        )

    def least_squares(self, num_lags: int) -> np.ndarray:
        """Fit least-squares weights on the most recent ``num_lags`` returns."""
        return self._narrowed(num_lags).fit()[0]

    def descend(self) -> Iterator[np.ndarray]:
        """Yield the weights after each conjugate gradient step, starting from zero. They stay fixed once converged."""
        hessian = self.cov[:-1, :-1]
        weights = np.zeros(len(self.mean) - 1)
        residual = direction = self.cov[:-1, -1]
        tolerance = 1e-24 * (residual @ residual)
        while True:
            residual_norm_sq = residual @ residual
            curvature = direction @ hessian @ direction
            if residual_norm_sq > tolerance and curvature > 0:
                weights = weights + residual_norm_sq / curvature * direction
                residual = residual - residual_norm_sq / curvature * (
                    hessian @ direction
                )
                direction = (
                    residual + (residual @ residual) / residual_norm_sq * direction
                )
            yield np.append(weights, self.mean[-1] - weights @ self.mean[:-1])

    def mse(self, weights: np.ndarray) -> float:
        """Return the mean squared error of the given weights on this split."""
        return self._narrowed(len(weights) - 1).mse(weights[None]).item()


def _compute_split_moments(bars: DataFrame, num_lags: int) -> dict[str, _SplitMoments]:
    """Build examples with ``num_lags`` lagged returns, split each symbol by time, and compute each split's moments."""
    prices = [get("prices", lag) for lag in range(num_lags + 2)]
    series = Series.of(filter_valid_prices(bars), BAR_ORDER).measure(
        prices=RecentValues("current_price", len(prices))
    )
    returns = {
        f"return_{lag}": percent_change(prices[lag], prices[lag + 1])
        for lag in (*range(1, num_lags + 1), 0)
    }
    examples = split_by_time(
        series.where(prices[-1].isNotNull()), validation=True
    ).assign(**returns)
    # Group by covariance matrix row to keep the aggregation narrow enough for Spark's code generation.
    matrix_rows = (
        examples.rows.select(
            "part", *returns, posexplode(array(*returns)).alias("line", "value")
        )
        .groupBy("part", "line")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            array(*(covar_pop("value", name) for name in returns)).alias("cov"),
        )
    )
    splits = matrix_rows.toArrow().sort_by("line").to_pandas().groupby("part")
    return {
        split: _SplitMoments(
            int(pdf["n"].max()), pdf["mean"].to_numpy(), np.stack(pdf["cov"])
        )
        for split, pdf in splits
    }


def search_sequence_length(
    bars: DataFrame,
    model_store: ReturnModelStore,
    max_length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Fit each sequence length up to ``max_length`` on the same examples and save the best by validation MSE.

    Only the best model is evaluated on the test split.
    """
    split_moments = _compute_split_moments(bars, max_length)
    if TRAIN not in split_moments:
        return create_empty_df(bars.sparkSession, _SEARCH_SCHEMA)
    candidates = {
        length: split_moments[TRAIN].least_squares(length)
        for length in range(1, max_length + 1)
    }
    val_losses = {
        length: split_moments[VALIDATION].mse(weights)
        for length, weights in candidates.items()
    }
    best_length = min(val_losses, key=val_losses.get)
    model_store.save(
        ReturnModel(
            best_length, candidates[best_length].tolist(), val_losses[best_length]
        )
    )
    test_losses = {best_length: split_moments[TEST].mse(candidates[best_length])}
    rows = [
        (
            length,
            split_moments[TRAIN].mse(weights),
            val_losses[length],
            length == best_length,
            test_losses.get(length),
        )
        for length, weights in candidates.items()
    ]
    return _create_small_df(bars.sparkSession, rows, _SEARCH_SCHEMA)


def train_with_early_stopping(
    bars: DataFrame,
    model_store: ReturnModelStore,
    sequence_length: int = SEQUENCE_LENGTH,
    epochs: int = EPOCHS,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Train with one conjugate gradient step per epoch and return one history row per epoch.

    The model is saved whenever validation loss improves. Conjugate gradient reaches the minimum training error within
    as many epochs as there are weights, so the best validation loss is about that of a least-squares fit or lower.
    """
    split_moments = _compute_split_moments(bars, sequence_length)
    if TRAIN not in split_moments:
        return create_empty_df(bars.sparkSession, _HISTORY_SCHEMA)
    train = split_moments[TRAIN]
    validation = split_moments[VALIDATION]
    steps, history, best_loss, best_epoch = train.descend(), [], np.inf, 0
    while (epoch := len(history) + 1) <= min(epochs, best_epoch + patience):
        weights = next(steps)
        val_loss = validation.mse(weights)
        history.append(
            (epoch, train.rows, validation.rows, train.mse(weights), val_loss)
        )
        if val_loss < best_loss:
            best_loss, best_epoch = val_loss, epoch
            model_store.save(ReturnModel(sequence_length, weights.tolist(), val_loss))
    return _create_small_df(
        bars.sparkSession,
        [(*row, row[0] == best_epoch) for row in history],
        _HISTORY_SCHEMA,
    )


def _create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid launching Python tasks."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows]), schema
    )
