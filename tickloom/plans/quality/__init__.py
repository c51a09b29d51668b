"""Queries that maintain the daily bar history and run data quality checks on it and on the feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.bar_history import BarHistory, quarantine_bars
from tickloom.operators import quality
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset
from tickloom.sources.table import Table


def merge_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily history, upsert the bar updates into it, and return one bar per symbol and day.

    The most recently delivered bar takes precedence, so upserts are idempotent and order-independent. ``change``
    indicates whether a bar was kept, updated or inserted.
    """
    history = BarHistory(spark, new_workspace_path(spark))
    history.upsert(read_dataset(spark, data_dir, "daily_bars"))
    history.upsert(read_dataset(spark, data_dir, "bar_updates"))
    return history.read()


def bar_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bars that fail validation, and list every rule that each one violates.

    The rules cover missing values, the daily range, price and volume bounds, the previous close, weekends and
    duplicate dates. Valid bars are written to a clean table.
    """
    bars_df = read_dataset(spark, data_dir, "daily_bars")
    return quarantine_bars(
        bars_df,
        clean=Table(spark, new_workspace_path(spark)),
        quarantine=Table(spark, new_workspace_path(spark)),
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data quality checks on the daily history by category, with an overall status.

    A previous-close mismatch is only a warning. Any other failed check fails its category.
    """
    return quality.build_bar_quality_report(read_dataset(spark, data_dir, "daily_bars"))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading days missing from each symbol's daily history.

    Returns one row per missing weekday between a symbol's first and last bar. ``market_wide`` gaps affect all symbols
    and are most likely holidays.
    """
    return quality.find_missing_days(read_dataset(spark, data_dir, "daily_bars"))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag of out-of-order ticks and count how many a one-hour watermark would drop.

    Returns one row per symbol. As with a watermark, lag is measured against the maximum event time seen across all
    symbols when the tick arrived.
    """
    return quality.audit_late_ticks(read_dataset(spark, data_dir, "ticks"))


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise successful, throttled and timed-out quote polls per symbol and day.

    ``longest_failure_run`` distinguishes an outage from intermittent failures with the same failure rate.
    """
    return quality.summarize_poll_health(read_dataset(spark, data_dir, "quote_polls"))
