"""Queries that build the dashboard tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import reports
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset, read_datasets
from tickloom.sources.table import Table

DEFAULT_SYMBOL = "xuqzev"


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the header table with each listed symbol's price, volume, daily change and model confidence.

    Listed symbols without valid ticks are still included. The previous close is the last price before the current
    UTC day, falling back to the symbol's first price.
    """
    header = Table(spark, output or new_workspace_path(spark))
    header.replace(
        reports.build_dashboard_header(
            *read_datasets(spark, data_dir, "listings", "ticks", "metrics_log"), as_of
        )
    )
    return header.read()


def symbol_history(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return the full price history of the selected symbol, with its company name.

    The symbol match is case-insensitive. All its ticks are returned and numbered chronologically; an unknown symbol
    returns no rows.
    """
    ticks, listings = (
        read_dataset(spark, data_dir, name, symbol) for name in ("ticks", "listings")
    )
    return reports.get_symbol_history(symbol, ticks, listings)


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's collected ticks: row count, time span, price range and mean volume.

    Returns one row per quoted symbol, listed or not. The difference between ``data_points`` and ``priced_points`` is
    the number of empty quotes.
    """
    return reports.summarize_collection(
        *read_datasets(spark, data_dir, "ticks", "listings")
    )


def price_chart_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ticks for each symbol's price chart: the last 24 hours, or the last 30 ticks if it was inactive.

    The 24-hour window ends at the latest tick across all symbols. The fallback, flagged by ``is_fallback``, prevents
    empty charts.
    """
    return reports.select_chart_ticks(read_dataset(spark, data_dir, "ticks"))


def key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily change, day range and distance from the high and low, using its latest bar.

    Returns one row per symbol. ``not_changing`` flags symbols whose closes are all equal, suggesting a stale source.
    """
    return reports.build_statistics_panel(read_dataset(spark, data_dir, "daily_bars"))


def last_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each symbol's price last changed, and which feeds have a constant price.

    Returns one row per symbol with valid prices. The age of the change is relative to the symbol's own latest tick,
    and ``display_unit`` specifies whether to show it in minutes or hours.
    """
    return reports.compute_price_freshness(read_dataset(spark, data_dir, "ticks"))


def market_hours_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each tick falls within market hours, and assign its trading day.

    Market hours are weekdays from 09:30 to 16:00 New York time, accounting for daylight saving time but not holidays.
    Weekend ticks are assigned to the following Monday.
    """
    return reports.flag_market_hours(read_dataset(spark, data_dir, "ticks"))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's ten most recent prices joined to their logged forecasts.

    A tick that was scored twice takes up two of the ten rows, and an unscored tick is returned with a null
    forecast. ``recency`` is 1 for the latest row.
    """
    return reports.get_recent_forecasts(
        *read_datasets(spark, data_dir, "ticks", "prediction_log")
    )


def latest_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest logged model metrics and the confidence derived from them.

    Missing metrics are never forward-filled from older records: a model of unknown quality has zero confidence.
    """
    return reports.build_model_panel(read_dataset(spark, data_dir, "metrics_log"))
