"""Standardize columns per symbol. Fitted scalers are DataFrames, so they can be saved and applied to new data."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, try_divide

from tickloom.functions.numeric import finite_or_null
from tickloom.operators.cleaning import nullify_non_finite
from tickloom.operators.joins import lookup_join


def _aggregate_scaler(columns: Collection[str]) -> Column:
    """Aggregate the ``mean`` and population standard deviation (``scale``) of each column's non-null values.

    Constant columns get a scale of 1. They are detected by comparing min and max, which avoids rounding error.
    """

    def fit_column(name: str) -> Column:
        is_constant = f"min({name}) = max({name})"
        mean = f"if({is_constant}, min({name}), avg({name}))"
        scale = f"if({is_constant}, 1, stddev_pop({name}))"
        return expr(f"struct({mean} AS mean, {scale} AS scale) AS {name}")

    return struct(*map(fit_column, columns)).alias("scaler")


def fit_scalers(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Fit a ``scaler`` to each symbol's finite values, returning one row per symbol."""
    return (
        nullify_non_finite(df.select("symbol", *columns))
        .groupBy("symbol")
        .agg(_aggregate_scaler(columns))
    )


def z_score(name: str, scaled_like: str | None = None) -> Column:
    """Return a column's z-score from the row's ``scaler``, using the statistics of ``scaled_like`` if given."""
    scaler_field = f"scaler.{scaled_like or name}"
    return try_divide(
        finite_or_null(name) - col(f"{scaler_field}.mean"), f"{scaler_field}.scale"
    )


def clipped_z_score(name: str, limit: float, scaled_like: str | None = None) -> Column:
    """Clip :func:`z_score` to ``[-limit, limit]`` so outliers cannot dominate a model. The result is never null."""
    return greatest(least(z_score(name, scaled_like), lit(limit)), lit(-limit))


def standardize(
    df: DataFrame, scalers: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add z-score columns and a ``has_scaler`` flag. ``output_cols`` maps input to output column names."""
    z_scores = {
        output_col: z_score(input_col) for input_col, output_col in output_cols.items()
    }
    df = lookup_join(df, scalers.select("symbol", "scaler"))
    return df.withColumns({"has_scaler": col("scaler").isNotNull(), **z_scores}).drop(
        "scaler"
    )
