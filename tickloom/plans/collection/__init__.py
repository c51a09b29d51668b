"""Queries for ingesting quotes, publishing and consuming tick messages, and maintaining the tick store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.jobs.tick_store import TickBackup, expire_ticks, recover_ticks
from tickloom.operators.cleaning import deduplicate_ticks, nullify_non_finite
from tickloom.schemas import TICK_COLUMNS, TICK_VALUES
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.messages import encode_ticks, extract_payload_timestamp
from tickloom.sources.quotes import decode_polls, extract_failed_polls
from tickloom.sources.table import Table
from tickloom.sources.tick_store import CONSUMED, POLLED, TickStore
from tickloom.sources.topic import FolderTopic
from tickloom.streaming.intake import QuoteCollector, TopicConsumer

_log = logging.getLogger(__name__)


def collect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls through the collector, and return the ticks that it stored and published.

    Returns one row per poll whose response is a JSON object, timestamped with the poll time. Failed polls are
    recorded and do not block the others.
    """
    collector = QuoteCollector(spark, new_workspace_path(spark)).catch_up(
        stream_dataset(spark, data_dir, "quote_polls")
    )
    return collector.ticks.from_source(POLLED, "poll_id")


def failed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write polls that produced no tick to a dead-letter table, with the failure reason, for inspection and retry.

    The reason is no_response, http_error, empty_body or not_json_object. The full body is retained for debugging.
    """
    dead_letters = Table(spark, new_workspace_path(spark))
    dead_letters.append_missing(
        extract_failed_polls(
            decode_polls(read_dataset(spark, data_dir, "quote_polls"))
        ),
        ["poll_id"],
    )
    return dead_letters.read()


def publish_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored ticks to a topic, and return the messages read back from it.

    Each tick becomes one JSON message, keyed by symbol so that a symbol stays in one partition. Missing numeric values
    are serialized as null, so consumers always see the same fields.
    """
    topic = FolderTopic(spark, new_workspace_path(spark))
    topic.publish(encode_ticks(read_dataset(spark, data_dir, "ticks")))
    return topic.read().select(
        col("message_id").alias("tick_id"),
        "message_key",
        extract_payload_timestamp("payload").alias("timestamp_text"),
        "payload",
    )


def consume_tick_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's messages into a cleaned tick table, deduplicated by symbol and timestamp.

    Delivery is at-least-once, so the earliest valid message is kept and duplicates are dropped, however late they
    arrive. Messages missing a symbol, a valid timestamp or a positive price go to a dead-letter table.
    """
    consumer = TopicConsumer(spark, new_workspace_path(spark)).catch_up(
        stream_dataset(spark, data_dir, "tick_messages")
    )
    return consumer.ticks.from_source(CONSUMED, "message_id").select(
        "symbol", "ts", "message_id", *TICK_VALUES
    )


def _tick_store(spark: SparkSession, data_dir: str) -> TickStore:
    store = TickStore(spark, new_workspace_path(spark))
    store.start_with(read_dataset(spark, data_dir, "ticks"))
    return store


def recover_ticks_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the tick store with missing ticks from the topic, and return a per-symbol summary.

    This fills the gap left by a store outage. Existing ticks are never modified, and the backfill is
    idempotent.
    """
    messages = read_dataset(spark, data_dir, "tick_messages")
    return recover_ticks(
        _tick_store(spark, data_dir),
        messages,
        dead_letters=Table(spark, new_workspace_path(spark)),
    )


def expire_old_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven-day retention policy to a copy of the tick store, and return the remaining ticks.

    Retention is measured from the latest tick across all symbols, not from wall-clock time, so a stalled feed does
    not empty the store.
    """
    store = _tick_store(spark, data_dir)
    expired_count = expire_ticks(store)
    _log.info("%d ticks expired from %s", expired_count, store.path)
    return nullify_non_finite(store.read().select(*TICK_COLUMNS))


def maintain_tick_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, recovery from the topic and seven-day retention on one store, and return its contents.

    Returns one row per tick, with its ``source`` (stored, polled or recovered) and original ID. ``tick_id`` is
    unique across sources, so every batch and streaming tick job can read the store.
    """
    collector = QuoteCollector(spark, new_workspace_path(spark))
    store = collector.ticks
    dead_letters = Table(spark, f"{collector.folder}/dead_letters")
    store.start_with(read_dataset(spark, data_dir, "ticks"))
    collector.catch_up(stream_dataset(spark, data_dir, "quote_polls"))
    recover_ticks(store, read_dataset(spark, data_dir, "tick_messages"), dead_letters)
    counts_by_source = store.count_by_source()
    expired_count = expire_ticks(store)
    _log.info(
        "Ticks in %s by source: %s; %d of them expired",
        store.path,
        counts_by_source,
        expired_count,
    )
    return nullify_non_finite(store.read())


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by symbol and timestamp, flag conflicting prices, and store the result.

    The first tick to arrive is kept unchanged, and ``copies`` is the row count for its key before deduplication.
    """
    deduplicated = Table(spark, new_workspace_path(spark))
    deduplicated.replace(deduplicate_ticks(read_dataset(spark, data_dir, "ticks")))
    return deduplicated.read()


def backup_and_restore_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the ticks as CSV, and return the ticks restored from that backup.

    The round trip is lossless for microsecond timestamps, symbols and prices, except that NaN and infinity become null.
    """
    backup = TickBackup(spark, new_workspace_path(spark))
    backup.back_up(read_dataset(spark, data_dir, "ticks"))
    return backup.restore()
