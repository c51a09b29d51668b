"""Trailing time window statistics whose cost is independent of the number of ticks in the window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.clock import MICROS_PER_MINUTE, time_bucket
from tickloom.functions.spread import merge_spreads, sample_stddev
from tickloom.operators.measures import RunningMoments
from tickloom.operators.series import Series

_ENTERS, _ASKS, _LEAVES = range(3)


def compute_trailing_stats(ticks: DataFrame, minutes: int) -> DataFrame:
    """Compute per-symbol price count, mean and sample standard deviation over the ``minutes`` up to each tick.

    Both window bounds are inclusive, and all ticks with the same timestamp are included.

    A range frame would re-aggregate the whole window for each tick, which is quadratic on a dense feed. Instead,
    time is bucketed by the window length, so each window is a suffix of the previous bucket plus a prefix of the
    current one. Each tick is exploded into three events: an entry and a query in its own bucket, and an exit at
    the same offset in the next bucket. Each query merges the entries before it with the exits after it. Both
    are running aggregates, so no subtraction is needed.
    """
    bucket = time_bucket("ts", minutes)
    window_micros = minutes * MICROS_PER_MINUTE
    kind = col("kind")

    def build_event(event_kind: int, event_bucket: Column) -> Column:
        return struct(lit(event_kind).alias("kind"), event_bucket.alias("slot"))

    def build_running_moments(event_kind: int) -> RunningMoments:
        return RunningMoments(when(kind == event_kind, col("current_price")))

    events = ticks.select(
        "symbol",
        "tick_id",
        "current_price",
        pmod(unix_micros("ts"), lit(window_micros)).alias("offset"),
        inline(
            array(
                build_event(_ENTERS, bucket),
                build_event(_ASKS, bucket),
                build_event(_LEAVES, bucket + 1),
            )
        ),
    )
    window_stats = (
        Series.of(events, ["offset", "kind", "tick_id"], key=["symbol", "slot"])
        .reversed()
        .measure(staying=build_running_moments(_LEAVES))
        .where(kind != _LEAVES)
        .reversed()
        .measure(entered=build_running_moments(_ENTERS))
        .where(kind == _ASKS)
        .assign(spread=merge_spreads(col("staying"), col("entered")))
    )
    return window_stats.rows.select(
        "tick_id",
        "symbol",
        timestamp_micros(col("slot") * window_micros + col("offset")).alias("ts"),
        col("spread.n").alias("window_ticks"),
        col("spread.mean").alias("mean"),
        sample_stddev(col("spread")).alias("std"),
    )
