"""Mergeable variance state: a struct of the count, mean and sum of squared deviations (M2) of a set of prices.

Merging uses the parallel variance algorithm of Chan, Golub and LeVeque (1979). Unlike the naive sum-of-squares
formula, it avoids catastrophic cancellation on large prices with low variance.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.numeric import squared


def _variance_state(count: Column, mean: Column, m2: Column) -> Column:
    return struct(count.alias("n"), mean.alias("mean"), m2.alias("squares"))


def aggregate_variance_state(
    value: Column | str, window: WindowSpec | None = None
) -> Column:
    """Aggregate non-null values into a variance state, per group or over ``window`` if given."""
    aggregates = (agg_fn(value) for agg_fn in (F.count, avg, var_pop, F.min))
    count, mean, variance, min_value = (
        agg.over(window) if window else agg for agg in aggregates
    )
    # Use the minimum for identical prices: rounding error in their average would add spurious variance on merge.
    return _variance_state(
        count, when(variance == 0, min_value).otherwise(mean), variance * count
    )


def merge_spreads(left: Column, right: Column) -> Column:
    """Merge the variance states of two disjoint sets. Either may be empty or null."""
    count = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = right["n"] / count
    merged = _variance_state(
        count,
        left["mean"] + delta * right_weight,
        left["squares"] + right["squares"] + squared(delta) * right_weight * left["n"],
    )
    return (
        when((left["n"] > 0) & (right["n"] > 0), merged)
        .when(left["n"] > 0, left)
        .otherwise(right)
    )


def merge_variance_states(states: Column) -> Column:
    """Merge an array of variance states."""
    return aggregate(
        states,
        lit(None).cast("struct<n: bigint, mean: double, squares: double>"),
        merge_spreads,
    )


def sample_stddev(state: Column) -> Column:
    """Return the sample standard deviation from a variance state, or null for a single observation."""
    return sqrt(try_divide(state["squares"], state["n"] - 1))
