"""Least-squares linear regression of each price on the previous price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    greatest,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.defaults import MIN_TRAINING_ROWS
from tickloom.operators.indicators import price_series
from tickloom.operators.measures import First, LastNonNull, RowNumber, Lag, RunningSum
from tickloom.operators.series import Series


def predict_trend(price_col: str) -> Column:
    """Predict the next price from ``price_col`` using the row's ``slope`` and ``intercept``."""
    return col("intercept") + col("slope") * col(price_col)


def fit_trends(prices: Series, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Fit a regression for each symbol with at least ``min_rows`` rows, including its MSE and next-price forecast.

    If the lagged prices are constant (``is_flat``), the model predicts the mean of the target prices.
    """
    x = col("previous_price")
    y = col("current_price")
    pairs = prices.measure(previous_price=Lag(y)).where(x.isNotNull())
    is_flat = F.min(x) == F.max(x)
    slope = when(is_flat, 0.0).otherwise(try_divide(covar_pop(x, y), var_pop(x)))
    models = pairs.rows.groupBy("symbol").agg(
        count("*").alias("pairs"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        greatest(var_pop(y) - slope * covar_pop(x, y), lit(0.0)).alias("mse"),
        is_flat.alias("is_flat"),
        pairs.last(y).alias("last_price"),
    )
    models = models.where(col("pairs") >= min_rows - 1)
    return models.withColumn("next_price", predict_trend("last_price")).drop(
        "last_price"
    )


def walk_forward(ticks: DataFrame, retrain_every: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Refit each symbol's regression every ``retrain_every`` ticks and forecast each tick without lookahead.

    All fits are computed in a single pass using running sums. Prices are offset by the symbol's first price, which
    keeps the sums small, and exactly zero until the price first changes.
    """
    position = col("position")
    first_price = col("origin")
    series = price_series(ticks).measure(
        position=RowNumber(),
        origin=First("current_price"),
        previous_price=Lag("current_price"),
    )
    x = col("previous_price") - first_price
    y = col("current_price") - first_price
    series = series.measure(
        sum_x=RunningSum(x),
        sum_y=RunningSum(y),
        sum_xx=RunningSum(x * x),
        sum_xy=RunningSum(x * y),
    )

    mean_x = col("sum_x") / (position - 1)
    mean_y = col("sum_y") / (position - 1)
    slope = try_divide(
        col("sum_xy") - col("sum_x") * mean_y, col("sum_xx") - col("sum_x") * mean_x
    )
    fitted = struct(
        coalesce(slope, lit(0.0)).alias("slope"), mean_x.alias("x"), mean_y.alias("y")
    )
    series = series.measure(
        line=LastNonNull(when(position % retrain_every == 0, fitted))
    )

    model = col("line")
    return series.rows.where(position > retrain_every).select(
        "tick_id",
        "symbol",
        floor((position - 1) / retrain_every).alias("model_version"),
        col("current_price").alias("actual_price"),
        (first_price + model["y"] + model["slope"] * (x - model["x"])).alias(
            "predicted_price"
        ),
    )
