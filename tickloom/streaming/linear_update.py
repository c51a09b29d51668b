"""Incrementally update each symbol's linear price model as new bars arrive."""

from dataclasses import replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from tickloom.defaults import MIN_NEW_ROWS, MIN_TRAINING_ROWS
from tickloom.jobs.logs import log_runs
from tickloom.models.linear import COEFFICIENTS, MODEL_TYPE, weights_to_coefficients
from tickloom.models.regression import MOMENTS_TYPE, Moments, aggregate_moments
from tickloom.operators.cleaning import filter_finite_bars
from tickloom.schemas import BAR_INPUTS, BAR_PRICES, double_columns_ddl
from tickloom.sources.table import Batch, KeyedTable, Table
from tickloom.streaming.job import MicroBatchJob

_MODEL_COLUMNS = ("history_rows", "new_rows", *COEFFICIENTS, "mse")
_REFIT_TYPE = f"delivered {MOMENTS_TYPE}, history_rows bigint, new_rows bigint, {double_columns_ddl(COEFFICIENTS)}, mse double"


class LinearUpdater(MicroBatchJob):
    """Updates each model by merging a batch's moments into its stored moments, which is equivalent to a full refit.

    A symbol's streamed bars are included in the fit once there are at least ``min_new_rows`` of them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_new_rows: int = MIN_NEW_ROWS
    ):
        super().__init__(spark, folder)
        self.min_new_rows = min_new_rows
        self.models = KeyedTable(spark, f"{folder}/models")
        self.log = Table(spark, f"{folder}/training_log")

    def start_from(self, history: DataFrame) -> Self:
        """Fit initial models on ``history``, unless saved models exist."""
        if not self.models.exists():
            null_moments = dict.fromkeys(
                ("delivered", "arrived"), lit(None).cast(MOMENTS_TYPE)
            )
            moments = _compute_moments_per_symbol(
                filter_finite_bars(history), "history"
            ).withColumns(null_moments)
            self.models.upsert(_refit_models(moments, self.min_new_rows))
        return self

    def prepare(self, updates: DataFrame) -> DataFrame:
        return filter_finite_bars(updates).select("symbol", *BAR_PRICES)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        moments = _compute_moments_per_symbol(rows, "arrived").join(
            self.models.read(), "symbol", "left"
        )
        self.models.upsert(_refit_models(moments, self.min_new_rows), batch)

        updated_models = _trained(self.models.last_upserted()).where("new_rows > 0")
        runs = updated_models.selectExpr(
            "symbol", "history_rows + new_rows AS samples", "mse AS train_mse"
        )
        log_runs(self.log, runs, MODEL_TYPE, BAR_INPUTS, batch)

    def read(self) -> DataFrame:
        """Return the current model for each symbol that has enough training rows."""
        return _trained(self.models.read()).select("symbol", *_MODEL_COLUMNS)


def _compute_moments_per_symbol(bars: DataFrame, output_column: str) -> DataFrame:
    return bars.groupBy("symbol").agg(
        aggregate_moments(BAR_PRICES).alias(output_column)
    )


def _trained(models: DataFrame) -> DataFrame:
    return models.where(col("history_rows") + col("new_rows") >= MIN_TRAINING_ROWS)


def _refit_models(moments: DataFrame, min_new_rows: int) -> DataFrame:
    """Merge the batch moments (``arrived``) into the running total (``delivered``) and refit with ``history``."""

    @arrow_udf(_REFIT_TYPE)
    def refit(history: pa.Array, delivered: pa.Array, arrived: pa.Array) -> pa.Array:
        historical, previous, incoming = (
            Moments.from_arrow(column, len(BAR_PRICES))
            for column in (history, delivered, arrived)
        )
        streamed = previous.merged(incoming)
        eligible = replace(
            streamed, n=np.where(streamed.n >= min_new_rows, streamed.n, 0)
        )
        combined = historical.merged(eligible)
        weights = combined.fit()
        model_arrays = [
            historical.n,
            eligible.n,
            *weights_to_coefficients(weights),
            combined.mse(weights),
        ]
        return pa.StructArray.from_arrays(
            [streamed.to_arrow(), *model_arrays], ["delivered", *_MODEL_COLUMNS]
        )

    return moments.withColumn("refit", refit("history", "delivered", "arrived")).select(
        "symbol", "history", "refit.*"
    )
