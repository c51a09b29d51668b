"""Gradient descent for per-symbol linear models, using sufficient statistics aggregated by Spark.

The ``products`` column holds the Gram matrix of the examples' features, a constant intercept term and the target. It
gives the exact gradient and loss for any weights, and is additive across tasks and incremental loads. A long series
therefore never has to be collected, and the model does not depend on how the data was partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, lit, zip_with
from pyspark.sql.types import StructType

from tickloom.defaults import BATCH_SIZE, EPOCHS, EARLY_STOPPING_PATIENCE
from tickloom.models.regression import lists_to_matrix
from tickloom.operators.splits import TEST, TRAIN, VALIDATION

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_FIT_ARROW_TYPE = pa.struct(
    {
        "trial_weights": _DOUBLE_LIST_TYPE,
        "epochs": pa.int32(),
        "weights": _DOUBLE_LIST_TYPE,
        "products": _DOUBLE_LIST_TYPE,
    }
)
_FIT_SCHEMA = "trial_weights array<double>, epochs int, weights array<double>, products array<double>"
_SPLITS = (TRAIN, VALIDATION, TEST)


def products_by_part(examples: DataFrame, num_features: int) -> DataFrame:
    """Compute ``products``, the upper triangle of the Gram matrix of ``inputs`` and ``move``, per symbol and split."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(num_features + 2)
        for batch in filter(len, batches):
            rows = _build_augmented_matrix(batch["inputs"], batch["move"], num_features)
            groups = (
                batch.select(["symbol", "part"])
                .to_pandas()
                .groupby(["symbol", "part"])
                .indices
            )
            sums = pa.array(
                [_gram_matrix(rows[indices])[upper] for indices in groups.values()],
                _DOUBLE_LIST_TYPE,
            )
            yield pa.record_batch(
                [*map(pa.array, zip(*groups)), sums], ["symbol", "part", "products"]
            )

    projected_df = examples.select("symbol", "part", "inputs", "move")
    partial_sums = projected_df.mapInArrow(
        compute_partial_sums, "symbol string, part string, products array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("products"))).alias(
        "products"
    )
    return partial_sums.groupBy("symbol", "part").agg(total)


def predict_linear(features_col: str, weights_col: str) -> Column:
    """Compute the linear model's prediction. The last weight is the intercept."""
    terms = zip_with(
        features_col,
        weights_col,
        lambda value, weight: coalesce(value, lit(1.0)) * weight,
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


@dataclass(frozen=True)
class GradientDescent:
    """Gradient descent on squared error, stopping early after ``patience`` epochs without a lower validation loss.

    An epoch takes one step per ``batch_size`` examples. Each step uses the full-batch gradient, which equals the
    expected gradient of a random mini-batch. ``learning_rate`` is normalized by the sum of the features' mean squares,
    and training is stable for values below 2.
    """

    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    patience: int = EARLY_STOPPING_PATIENCE
    learning_rate: float = 0.5

    def fit(
        self,
        examples: DataFrame,
        initial_states: DataFrame,
        num_features: int,
        train_on_holdout: bool,
    ) -> DataFrame:
        """Fit each symbol on its three splits, warm-starting from any ``weights`` and ``products`` in ``initial_states``.

        A symbol's ``examples`` are processed in one task, so pre-aggregate large inputs with :func:`products_by_part`.
        ``trial_weights`` come from the best epoch and are not trained on the test split. With ``train_on_holdout``,
        training continues from them on all splits for the same number of epochs to produce the new ``weights``.

        All fit columns are null if training diverged. Symbols with neither weights nor a training split are omitted,
        and additional columns of ``initial_states`` are passed through.
        """
        upper = np.triu_indices(num_features + 2)
        passthrough = initial_states.drop("weights", "products").schema

        def fit_from_products(
            initial_weights: np.ndarray, *triangles: np.ndarray
        ) -> dict:
            matrices = np.zeros((len(triangles), num_features + 2, num_features + 2))
            matrices[:, *upper] = matrices.mT[:, *upper] = triangles
            saved, train, validation, test = matrices
            trial_weights, best_epoch, epochs = self._stopped_early(
                initial_weights, saved + train, validation
            )
            if trial_weights is None:
                return {}
            weights = trial_weights
            products = saved + train + validation + (test if train_on_holdout else 0)
            if train_on_holdout:
                weights = (
                    np.linalg.matrix_power(self._epoch(products), best_epoch)
                    @ np.append(trial_weights, -1)
                )[:-1]
            return {
                "trial_weights": trial_weights,
                "epochs": epochs,
                "weights": weights,
                "products": products[upper],
            }

        def fit_symbol(group: pa.Table, state: pa.Table) -> pa.Table:
            splits, results = group["part"].to_numpy(), []
            if (
                len(group)
                and len(state)
                and (TRAIN in splits or not state["weights"].null_count)
            ):
                saved = (
                    _column_to_matrix(state, "weights", num_features + 1)[0],
                    _column_to_matrix(state, "products", len(upper[0]))[0],
                )
                if "products" in group.column_names:
                    sums = _column_to_matrix(group, "products", len(upper[0]))
                    triangles = [sums[splits == split].sum(axis=0) for split in _SPLITS]
                else:
                    rows = _build_augmented_matrix(
                        group["inputs"].combine_chunks(), group["move"], num_features
                    )
                    triangles = [
                        _gram_matrix(rows[splits == split])[upper] for split in _SPLITS
                    ]
                with np.errstate(over="ignore", invalid="ignore"):
                    results.append(fit_from_products(*saved, *triangles))
            columns = (
                state.select(passthrough.names)[: len(results)].columns
                + pa.array(results, _FIT_ARROW_TYPE).flatten()
            )
            return pa.table(columns, passthrough.names + _FIT_ARROW_TYPE.names)

        cogrouped = examples.groupBy("symbol").cogroup(
            initial_states.where("symbol IS NOT NULL").groupBy("symbol")
        )
        return cogrouped.applyInArrow(
            fit_symbol,
            StructType(passthrough.fields + StructType.fromDDL(_FIT_SCHEMA).fields),
        )

    def _epoch(self, products: np.ndarray) -> np.ndarray:
        """Build the update matrix for one epoch, applied to the weight vector with -1 appended for the target."""
        step = np.eye(len(products))
        step[:-1] -= self.learning_rate * products[:-1] / np.trace(products[:-1, :-1])
        return np.linalg.matrix_power(
            step, math.ceil(products[-2, -2] / self.batch_size)
        )

    def _stopped_early(
        self, weights: np.ndarray, train: np.ndarray, validation: np.ndarray
    ) -> tuple[np.ndarray | None, int, int]:
        """Train with early stopping. Return the best weights (None if no loss was finite), best epoch and epochs run."""
        update_matrix = self._epoch(train)
        state = np.append(weights, -1)
        best_weights = None
        best_loss = math.inf
        best_epoch = 0
        epoch = 0
        while epoch < min(self.epochs, best_epoch + self.patience):
            epoch, state = epoch + 1, update_matrix @ state
            if -math.inf < (loss := state @ validation @ state) < best_loss:
                best_weights = state[:-1]
                best_loss = loss
                best_epoch = epoch
        return best_weights, best_epoch, epoch


def _column_to_matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    return lists_to_matrix(table[column].combine_chunks(), width)


def _build_augmented_matrix(
    features: pa.Array, targets: pa.Array | pa.ChunkedArray, num_features: int
) -> np.ndarray:
    return np.column_stack(
        [lists_to_matrix(features, num_features), np.ones(len(features)), targets]
    )


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.T @ matrix
