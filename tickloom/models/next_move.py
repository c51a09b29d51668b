"""Next-move models: ridge regressions that predict the next percent price change from a few features of one row.

They are small enough to store per symbol and to update incrementally from moments. Features and target are clipped,
so outliers such as a 10x spike or an empty quote cannot skew the fit.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    expr,
    first,
    forall,
    least,
    lit,
    log1p,
    when,
)

from tickloom.defaults import MOVE_LIMIT_PCT
from tickloom.functions.numeric import (
    clamp,
    is_finite,
    is_positive,
    percent_change,
    volume_or_zero,
)
from tickloom.models.regression import (
    MOMENTS_TYPE,
    Moments,
    matrix_to_lists,
    lists_to_matrix,
    aggregate_moments,
)
from tickloom.operators.evaluation import evaluate_train_test
from tickloom.operators.joins import lookup_join
from tickloom.operators.measures import RowCount, Lead, RowNumber
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST, TRAIN, train_split_size

SCALING_TYPE = "struct<center: array<double>, scale: array<double>>"

# Minimum number of test examples needed to compute R-squared and directional accuracy.
_MIN_TEST_EXAMPLES = 2
_RIDGE_ROWS = 50.0
_MIN_STDDEV = 1e-6
_FITTED_MODEL_SCHEMA = f"moments {MOMENTS_TYPE}, scaling {SCALING_TYPE}, weights array<double>, trial_weights array<double>"


@dataclass(frozen=True)
class MoveModel:
    """Specification of a next-move model: its ``name`` in the training log and its feature columns, ``inputs``.

    Price moves are clipped to plus or minus ``limit_pct`` percent.
    """

    name: str
    inputs: tuple[str, ...]
    limit_pct: float = MOVE_LIMIT_PCT

    def limited(self, move_pct: Column) -> Column:
        """Clip a percent change to the model's limit."""
        return clamp(move_pct, -self.limit_pct, self.limit_pct)

    def target(self) -> Column:
        """Return the clipped percent change from ``current_price`` to ``next_price``."""
        return self.limited(percent_change("next_price", "current_price"))

    def trial_examples(self, series: Series) -> Series:
        """Number the rows and give all but the last a ``next_price``, ``move`` and train/test split (``part``)."""
        series = series.measure(
            position=RowNumber(), length=RowCount(), next_price=Lead("current_price")
        )
        position = col("position")
        count = col("length") - 1
        train_size = least(train_split_size(count), count - _MIN_TEST_EXAMPLES)
        return series.assign(
            part=when(position <= train_size, TRAIN).when(position <= count, TEST),
            move=self.target(),
        )

    def part_moments(self, examples: DataFrame) -> DataFrame:
        """Aggregate the moments of the train and test splits for each symbol."""
        split_moments = (
            examples.where("part IS NOT NULL")
            .groupBy("symbol", "part")
            .agg(self.example_moments())
        )
        return (
            split_moments.groupBy("symbol")
            .pivot("part", [TRAIN, TEST])
            .agg(first("moments"))
        )

    def trial_quality(self, examples: Series, models: DataFrame) -> DataFrame:
        """Compute train and test metrics for the symbols that have ``trial_weights`` in ``models``."""
        models = models.where("trial_weights IS NOT NULL").select(
            "symbol", "scaling", "trial_weights"
        )
        eval_set = examples.where(col("part").isNotNull()).transform(
            lambda df: lookup_join(df, models, how="inner")
        )
        eval_set = eval_set.assign(
            actual_price=col("next_price"),
            predicted_price=self.forecast("trial_weights"),
        )
        return evaluate_train_test(eval_set)

    def example_moments(self) -> Column:
        """Aggregate the ``moments`` of the feature columns and the ``move`` target."""
        return aggregate_moments([*self.inputs, "move"]).alias("moments")

    def learn(
        self,
        train: str,
        test: str | None = None,
        saved: str | None = None,
        scaling: str | None = None,
    ) -> Column:
        """Fit a model from moment columns: ``train`` and ``test`` for new examples, ``saved`` for earlier ones.

        Returns a struct of the merged ``moments``, ``scaling``, ``weights``, and ``trial_weights`` fitted without
        ``test``. An existing ``scaling`` is reused; otherwise it is computed from ``saved`` and ``train``.
        """
        optional_cols = (
            (test, MOMENTS_TYPE),
            (saved, MOMENTS_TYPE),
            (scaling, SCALING_TYPE),
        )
        optional_args = (
            name or lit(None).cast(data_type) for name, data_type in optional_cols
        )
        num_columns = len(self.inputs) + 1

        @arrow_udf(_FITTED_MODEL_SCHEMA)
        def fit_batch(
            train: pa.Array, test: pa.Array, saved: pa.Array, scaling: pa.Array
        ) -> pa.Array:
            moments = (
                Moments.from_arrow(column, num_columns)
                for column in (train, test, saved)
            )
            return _learn(*moments, scaling)

        return fit_batch(train, *optional_args)

    def forecast(self, weights_col: str = "weights") -> Column:
        """Predict the next price from the row's ``current_price``, features, ``scaling`` and weights."""
        z_scores = (
            f"({name} - scaling.center[{i}]) / scaling.scale[{i}]"
            for i, name in enumerate(self.inputs)
        )
        move_pct = expr(
            " + ".join(
                f"{weights_col}[{i}] * {term}"
                for i, term in enumerate([*z_scores, "1"])
            )
        )
        return col("current_price") * (1 + self.limited(move_pct) / 100)

    def is_well_formed(self) -> Column:
        """Check that ``scaling`` and ``weights`` have the expected lengths, finite values and positive scales."""

        def is_valid_array(
            array_col: str, expected_size: int, predicate: Callable[[Column], Column]
        ) -> Column:
            return (array_size(array_col) == expected_size) & forall(
                array_col, predicate
            )

        is_valid = (
            is_valid_array("scaling.center", len(self.inputs), is_finite)
            & is_valid_array("scaling.scale", len(self.inputs), is_positive)
            & is_valid_array("weights", len(self.inputs) + 1, is_finite)
        )
        return coalesce(is_valid, lit(False))


QUOTE_MODEL = MoveModel(
    "next_move", ("open_gap_pct", "high_gap_pct", "low_gap_pct", "log_volume")
)


def quote_features(model: MoveModel) -> dict[str, Column]:
    """Build a quote model's features from a single tick or bar. Missing or non-finite values default to zero."""
    gaps = [
        when(
            is_positive(name), model.limited(percent_change(name, "current_price"))
        ).otherwise(0.0)
        for name in ("open_price", "high_price", "low_price")
    ]
    return dict(zip(model.inputs, [*gaps, log1p(volume_or_zero())]))


def _learn(
    train: Moments, test: Moments, saved: Moments, scaling: pa.Array
) -> pa.Array:
    merged_train = saved.merged(train)
    merged_all = merged_train.merged(test)

    stddev = np.sqrt(merged_train.variances()[:, :-1])
    center, scale = (
        lists_to_matrix(list_array, stddev.shape[1]) for list_array in scaling.flatten()
    )
    missing_scaling = np.asarray(scaling.is_null())
    center[missing_scaling] = merged_train.mean[missing_scaling, :-1]
    scale[missing_scaling] = np.where(stddev > _MIN_STDDEV, stddev, 1.0)[
        missing_scaling
    ]

    scaling = pa.StructArray.from_arrays(
        [matrix_to_lists(center), matrix_to_lists(scale)], ["center", "scale"]
    )
    weights = (
        matrix_to_lists(moments.standardised(center, scale).fit(_RIDGE_ROWS))
        for moments in (merged_all, merged_train)
    )
    field_names = ["moments", "scaling", "weights", "trial_weights"]
    return pa.StructArray.from_arrays(
        [merged_all.to_arrow(), scaling, *weights], field_names
    )
