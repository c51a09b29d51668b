"""Gap-based sessionization of each symbol's ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tickloom.functions.clock import MICROS_PER_MINUTE, micros_between, time_bucket


def sessionize_ticks(
    ticks: DataFrame, gap_minutes: int, key: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Group each symbol's ticks into sessions separated by more than ``gap_minutes`` of inactivity."""
    # Ticks in the same gap-sized time bucket always share a session, so pre-aggregate to one row per symbol and bucket.
    buckets = ticks.groupBy(*key, time_bucket("ts", gap_minutes)).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        count("*").alias("ticks"),
    )
    return merge_sessions(buckets, gap_minutes, key)


def merge_sessions(
    sessions: DataFrame, gap_minutes: int, key: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Merge a symbol's sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        micros_between(max_previous_end, "session_start")
        > gap_minutes * MICROS_PER_MINUTE
    )
    return (
        sessions.withColumn("after_silence", exceeds_gap)
        .withColumn("silences", count_if("after_silence").over(window))
        .groupBy(*key, "silences")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("ticks").alias("ticks"),
        )
        .drop("silences")
    )
