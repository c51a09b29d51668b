"""Ingestion jobs for quote service responses, tick topic messages and price files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickloom.functions.clock import utc_day
from tickloom.session import cached, concurrently
from tickloom.sources.layouts import partition_by_day, partition_by_symbol
from tickloom.sources.messages import (
    decode_messages,
    extract_valid_ticks,
    encode_ticks,
    filter_invalid_messages,
)
from tickloom.sources.price_files import data_lines, filter_price_files
from tickloom.sources.quotes import decode_polls, extract_failed_polls, extract_ticks
from tickloom.sources.table import Batch, MergingTable, Table
from tickloom.sources.tick_store import CONSUMED, POLLED, TickStore
from tickloom.sources.topic import FolderTopic, Topic
from tickloom.streaming.job import MicroBatchJob


class QuoteCollector(MicroBatchJob):
    """Stores the tick from each successful poll in ``ticks`` and publishes it. Failed polls go to ``failures``."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic | None = None):
        super().__init__(spark, folder)
        self.ticks = TickStore(spark, f"{folder}/ticks")
        self.failures = Table(spark, f"{folder}/failures")
        self.topic = topic or FolderTopic(spark, f"{folder}/topic")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        # Repartition first: a batch may be a single file, and decoding costs far more than the shuffle.
        with cached(decode_polls(rows.repartition("poll_id"))) as polls:
            # This small write populates the cache. Otherwise each concurrent write would decode the polls itself.
            self.failures.append(extract_failed_polls(polls), batch)
            ticks = extract_ticks(polls)
            concurrently(
                self.spark,
                lambda: self.ticks.add(ticks, POLLED, "poll_id", batch),
                lambda: self.topic.publish(encode_ticks(ticks, "poll_id"), batch),
            )


class TopicConsumer(MicroBatchJob):
    """Writes ticks to ``ticks``, deduplicated by symbol and timestamp, and invalid messages to ``dead_letters``.

    Deduplication uses the tables rather than streaming state, so no watermark limits how late a duplicate can arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ticks = TickStore(spark, f"{folder}/ticks")
        self.dead_letters = MergingTable(
            spark,
            f"{folder}/dead_letters",
            lambda rows: rows.distinct(),
            partition_by_day(utc_day("appended_at")),
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        with cached(decode_messages(rows)) as messages, cached(
            extract_valid_ticks(messages)
        ) as ticks:
            concurrently(
                self.spark,
                lambda: self._store(ticks, batch),
                lambda: self.dead_letters.upsert(
                    filter_invalid_messages(messages), batch
                ),
            )

    def _store(self, ticks: DataFrame, batch: Batch) -> None:
        """Append new ticks. Overwrite an existing tick only if the incoming duplicate has a lower message ID."""
        if not self.ticks.exists():
            self.ticks.add(ticks, CONSUMED, "message_id", batch)
        elif not self.ticks.has(batch):
            min_message_id = F.min(
                when(col("source") == CONSUMED, col("source_id"))
            ).alias("stored_message_id")
            existing = (
                self.ticks.around(ticks)
                .groupBy("symbol", "ts")
                .agg(min_message_id, count("*").alias("stored"))
            )
            with cached(ticks.join(existing, ["symbol", "ts"], "left")) as joined:
                self.ticks.correct(
                    joined.where("message_id < stored_message_id"),
                    CONSUMED,
                    "message_id",
                )
                self.ticks.add(
                    joined.where("stored IS NULL"), CONSUMED, "message_id", batch
                )


class FileIngestionJob(MicroBatchJob):
    """Appends the data lines of each new price file to ``lines``, then records its path in ``taken``.

    ``ledger`` lists paths that were ingested before this job was introduced; those files are skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ledger: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.ledger = ledger
        self.lines = Table(
            spark, f"{folder}/lines", partition_by_symbol("path", "line_no")
        )
        self.taken = Table(spark, f"{folder}/taken")

    def prepare(self, files: DataFrame) -> DataFrame:
        readable = filter_price_files(files.dropna(subset=["content"]))
        return (
            readable
            if self.ledger is None
            else readable.join(self.ledger.distinct(), "path", "left_anti")
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        new_files = self.taken.absent(rows, ["path"])
        self.lines.append(data_lines(new_files), batch)
        self.taken.append(new_files.select("path"), batch)
