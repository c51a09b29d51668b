"""Subcommands for tick ingestion, stream processing and tick store maintenance."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from tickloom import defaults
from tickloom.cli.arguments import (
    DATA_DIR,
    OUTPUT,
    STREAMING_ARGS,
    TRIGGER_ARGS,
    Commands,
    argument,
    stream_datasets,
    run_stream,
    source_options,
)
from tickloom.jobs.tick_store import TickBackup, expire_ticks, recover_ticks
from tickloom.sources.datasets import read_dataset, stream_folder
from tickloom.sources.messages import encode_ticks
from tickloom.sources.table import Table
from tickloom.sources.tick_store import TickStore
from tickloom.sources.topic import open_topic
from tickloom.streaming.dashboard import LatestForecasts, LatestMetrics, LatestPrices
from tickloom.streaming.intake import QuoteCollector, TopicConsumer
from tickloom.streaming.live_series import (
    FeedStatus,
    LiveFeatures,
    LiveIndicators,
    LiveModelFeatures,
    MoveAlerts,
    StatisticsPanel,
)
from tickloom.streaming.matching import ForecastMatcher
from tickloom.streaming.windows import (
    ActiveSymbols,
    ClosedBars,
    FeedSessions,
    WindowStats,
)

command = Commands()

_TOPIC_HELP = "kafka://<servers>/<topic>, or a folder that stands in for the topic"
_TOPIC = argument("topic", _TOPIC_HELP)
_STORE = argument("store", "folder of a stored tick table")
_BACKUP = argument("backup", "folder of the CSV backup")

# Streaming jobs that need no extra configuration, with their input datasets.
_STREAMING_JOBS = {
    "features": (LiveFeatures, ["ticks"]),
    "model-features": (LiveModelFeatures, ["ticks"]),
    "statistics-panel": (StatisticsPanel, ["ticks"]),
    "indicators": (LiveIndicators, ["ticks"]),
    "feed-status": (FeedStatus, ["ticks"]),
    "window-stats": (WindowStats, ["ticks"]),
    "sliding-stats": (partial(WindowStats, slide_minutes=1), ["ticks"]),
    "closed-bars": (ClosedBars, ["ticks"]),
    "sessions": (FeedSessions, ["ticks"]),
    "active-symbols": (ActiveSymbols, ["ticks"]),
    "forecast-errors": (ForecastMatcher, ["ticks", "prediction_log"]),
    "latest-prices": (LatestPrices, ["ticks"]),
    "latest-forecasts": (LatestForecasts, ["prediction_log"]),
    "latest-metrics": (LatestMetrics, ["metrics_log"]),
}


@command(
    argument("polls", "folder into which Parquet files of polls arrive"),
    OUTPUT,
    argument("--topic", _TOPIC_HELP),
    *STREAMING_ARGS,
)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Convert incoming quote polls to ticks, store them and optionally publish them to a topic."""
    topic = open_topic(spark, args.topic) if args.topic else None
    polls = stream_folder(spark, args.polls, "quote_polls", **source_options(args))
    run_stream(QuoteCollector(spark, args.output, topic), args, polls)


@command(_TOPIC, OUTPUT, *TRIGGER_ARGS)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the tick topic and write the cleaned ticks to a tick store."""
    run_stream(
        TopicConsumer(spark, args.output),
        args,
        open_topic(spark, args.topic).subscribe(),
    )


@command(DATA_DIR, _TOPIC)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored ticks to a topic."""
    open_topic(spark, args.topic).publish(
        encode_ticks(read_dataset(spark, args.data_dir, "ticks"))
    )


@command(
    DATA_DIR,
    OUTPUT,
    argument("job", "the table to keep", choices=_STREAMING_JOBS),
    *STREAMING_ARGS,
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that maintains a table of features, indicators, aggregates or latest values."""
    job_factory, datasets = _STREAMING_JOBS[args.job]
    stream_datasets(job_factory(spark, args.output), args, *datasets)


@command(
    DATA_DIR,
    OUTPUT,
    argument("--threshold", "move in percent", default=defaults.MOVE_THRESHOLD_PCT),
    *STREAMING_ARGS,
)
def alert(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for each incoming tick whose price change exceeds the threshold."""
    job = MoveAlerts(
        spark,
        args.output,
        read_dataset(spark, args.data_dir, "listings"),
        args.threshold,
    )
    stream_datasets(job, args, "ticks")


@command(DATA_DIR, _BACKUP)
def back_up(spark: SparkSession, args: Namespace) -> None:
    """Back up the ticks to CSV, overwriting the previous backup."""
    TickBackup(spark, args.backup).back_up(read_dataset(spark, args.data_dir, "ticks"))


@command(_BACKUP, _STORE)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a tick store from the backup, replacing its contents."""
    TickStore(spark, args.store).start_with(TickBackup(spark, args.backup).restore())


@command(
    DATA_DIR,
    _STORE,
    argument("dead_letters", "folder of the table of invalid messages"),
)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Backfill a tick store's missing ticks from the topic messages."""
    messages = read_dataset(spark, args.data_dir, "tick_messages")
    report = recover_ticks(
        TickStore(spark, args.store), messages, Table(spark, args.dead_letters)
    )
    print(f"{report.groupBy().sum('recovered').first()[0] or 0} ticks recovered")


@command(
    _STORE, argument("--hours", "retention period", default=defaults.RETENTION_HOURS)
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove ticks older than the retention period from a store and list the folders that are safe to delete."""
    store = TickStore(spark, args.store)
    print(
        f"{expire_ticks(store, args.hours)} ticks expired",
        *store.obsolete_folders(),
        sep="\n",
    )
