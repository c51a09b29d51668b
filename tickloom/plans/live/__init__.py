"""Streaming queries for tick features, alerts and aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import MOVE_THRESHOLD_PCT, INACTIVITY_MINUTES
from tickloom.models.scoring import TickScorer
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.streaming.chain import FeaturePipeline
from tickloom.streaming.dashboard import LiveDashboard
from tickloom.streaming.intake import QuoteCollector
from tickloom.streaming.live_series import (
    FeedStatus,
    LiveFeatures,
    LiveIndicators,
    MoveAlerts,
    StatisticsPanel,
)
from tickloom.streaming.matching import ForecastMatcher
from tickloom.streaming.scoring import LiveScorer
from tickloom.streaming.windows import (
    ActiveSymbols,
    ClosedBars,
    FeedSessions,
    WindowStats,
)


def stream_tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend features for each incoming tick.

    A tick older than its symbol's latest tick cannot change rows already emitted, so it is routed to a late-tick
    table. Recent prices are persisted across restarts.
    """
    return (
        LiveFeatures(spark, new_workspace_path(spark))
        .catch_up(stream_dataset(spark, data_dir, "ticks"))
        .output.read()
    )


def polls_to_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quote polls through the collector, topic and cleaned tick store, and return the live features.

    Returns one row per on-time tick with a valid price, deduplicated by symbol and timestamp, keeping the first.
    Failed polls, invalid messages and late ticks are quarantined by the stage that detects them.
    """
    pipeline = FeaturePipeline(spark, new_workspace_path(spark)).catch_up(
        stream_dataset(spark, data_dir, "quote_polls")
    )
    return pipeline.features.output.read()


def stream_statistics_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's full statistics panel from the tick stream.

    The previous close is the last price before the latest tick's UTC day, falling back to the first price. Late ticks
    count only towards ``data_points``. Market status is evaluated as of the latest tick across all symbols.
    """
    return (
        StatisticsPanel(spark, new_workspace_path(spark))
        .catch_up(stream_dataset(spark, data_dir, "ticks"))
        .output.read()
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD, signal line and RSI for each incoming tick.

    Ticks are processed in arrival order, and late ticks are excluded. The moving averages are persisted across
    restarts, so results do not depend on micro-batch boundaries.
    """
    return (
        LiveIndicators(spark, new_workspace_path(spark))
        .catch_up(stream_dataset(spark, data_dir, "ticks"))
        .output.read()
    )


def stream_move_alerts(
    spark: SparkSession, data_dir: str, threshold_pct: float = MOVE_THRESHOLD_PCT
) -> DataFrame:
    """Emit an alert for each incoming tick whose price change exceeds the threshold.

    Alerts include the company name if the symbol is listed. They are never retracted or duplicated, and late ticks do
    not trigger them.
    """
    alerts = MoveAlerts(
        spark,
        new_workspace_path(spark),
        read_dataset(spark, data_dir, "listings"),
        threshold_pct,
    )
    return alerts.catch_up(stream_dataset(spark, data_dir, "ticks")).output.read()


def stream_stale_feeds(
    spark: SparkSession, data_dir: str, silence_minutes: int = INACTIVITY_MINUTES
) -> DataFrame:
    """Classify each symbol's feed as updating, not changing or silent.

    Inactivity is measured against the latest tick across all symbols, so a feed can be marked silent without
    receiving a new tick.
    """
    status = FeedStatus(spark, new_workspace_path(spark), silence_minutes)
    return status.catch_up(stream_dataset(spark, data_dir, "ticks")).output.read()


def stream_tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per symbol over five-minute tumbling windows.

    Returns one current row per symbol and window, with the mean, standard deviation and VWAP of its valid prices.
    Late ticks always update their window, with no lateness limit.
    """
    return (
        WindowStats(spark, new_workspace_path(spark))
        .catch_up(stream_dataset(spark, data_dir, "ticks"))
        .read()
    )


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price mean and standard deviation over five-minute windows that slide every minute.

    Each valid price belongs to five overlapping windows and updates them regardless of how late it arrives.
    """
    stats = WindowStats(spark, new_workspace_path(spark), slide_minutes=1)
    return stats.catch_up(stream_dataset(spark, data_dir, "ticks")).read().drop("vwap")


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each five-minute bar once, after a one-hour watermark delay.

    This suits consumers that need append-only output. The trade-off is that the last hour's bars are still open, and
    ticks that arrive after their bar is finalised are dropped.
    """
    return (
        ClosedBars(spark, new_workspace_path(spark))
        .catch_up(stream_dataset(spark, data_dir, "ticks"))
        .read()
    )


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = INACTIVITY_MINUTES
) -> DataFrame:
    """Group each symbol's ticks into sessions separated by inactivity gaps.

    Ticks up to ``gap_minutes`` apart share a session, regardless of their values. A late tick can merge two
    sessions.
    """
    return (
        FeedSessions(spark, new_workspace_path(spark), gap_minutes)
        .catch_up(stream_dataset(spark, data_dir, "ticks"))
        .read()
    )


def stream_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly tick count and approximate distinct symbol count.

    A drop indicates that the collector is falling behind. The distinct count uses a fixed-size sketch with a standard
    error of 0.4%.
    """
    return (
        ActiveSymbols(spark, new_workspace_path(spark))
        .catch_up(stream_dataset(spark, data_dir, "ticks"))
        .read()
    )


def stream_tick_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming tick with its symbol's saved model and recommend buy, sell or hold.

    The models are trained on the stored ticks and score the later ticks that the collector parses from quote polls.
    Symbols with too few stored ticks get no recommendations.
    """
    scorer = TickScorer(spark, new_workspace_path(spark))
    scorer.train(read_dataset(spark, data_dir, "ticks"))
    job = LiveScorer(
        spark,
        new_workspace_path(spark),
        scorer,
        read_dataset(spark, data_dir, "metrics_log"),
    )
    collector = QuoteCollector(spark, new_workspace_path(spark)).catch_up(
        stream_dataset(spark, data_dir, "quote_polls")
    )
    return job.catch_up(collector.ticks.stream()).advice.read()


def stream_prediction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tick and forecast streams to compute forecast errors.

    Returns one row per tick and forecast matched on symbol and timestamp, regardless of arrival order. Forecasts made
    more than an hour after their tick are not considered live and are excluded.
    """
    streams = (
        stream_dataset(spark, data_dir, name) for name in ("ticks", "prediction_log")
    )
    return (
        ForecastMatcher(spark, new_workspace_path(spark))
        .catch_up(*streams)
        .pairs.read()
    )


def stream_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest price, forecast and model metrics from three streams.

    Each stream updates its own table independently, and a late row never overwrites a newer one.
    """
    streams = (
        stream_dataset(spark, data_dir, name)
        for name in ("ticks", "prediction_log", "metrics_log")
    )
    return LiveDashboard(spark, new_workspace_path(spark)).catch_up(*streams).read()
