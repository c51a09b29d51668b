"""Tick topic implementations backed by Kafka or by the file system."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tickloom.sources.layouts import SYMBOL_BUCKETS, Layout, symbol_bucket
from tickloom.sources.table import Batch, Table

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 1 << 16


class Topic(Protocol):
    """Interface for publishing and consuming tick messages. Messages with the same key go to the same partition."""

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Write rows of ``message_id``, ``message_key`` and ``payload`` as UTF-8 records."""

    def subscribe(self) -> DataFrame:
        """Stream the records as ``message_id``, ``appended_at`` and ``payload``, with at-least-once delivery."""


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a Kafka topic for a ``kafka://<servers>/<topic>`` address, otherwise a file-based topic at that path."""
    if address.startswith(_KAFKA_SCHEME):
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, address)


def _to_topic_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        "message_id",
        current_timestamp().alias("appended_at"),
        col("message_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
    )


class FolderTopic:
    """A topic stored as a table with one directory per partition. Republishing a replayed batch is idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = SYMBOL_BUCKETS
    ):
        partition = symbol_bucket(col("key").cast("string"), partitions)
        self.records = Table(
            spark,
            path,
            Layout({f"partition_of_{partitions}": partition}, ("message_id",)),
        )

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        self.records.append(_to_topic_records(messages), batch)

    def subscribe(self) -> DataFrame:
        return self.records.stream().select(
            "message_id", "appended_at", col("value").cast("string").alias("payload")
        )

    def read(self) -> DataFrame:
        """Return all published messages in the schema that :meth:`publish` accepts."""
        return self.records.read().select(
            "message_id",
            col("key").cast("string").alias("message_key"),
            col("value").cast("string").alias("payload"),
        )


class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Replayed batches are resent, and consumers deduplicate them."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        starting_offsets: str = "latest",
    ):
        self.spark = spark
        connection_options = {"kafka.bootstrap.servers": servers}
        self.producer_options = {
            **connection_options,
            "topic": name,
            "kafka.acks": "all",
        }
        self.consumer_options = {
            **connection_options,
            "subscribe": name,
            "startingOffsets": starting_offsets,
            # A high-volume symbol skews one topic partition, so split its reads across several tasks.
            "maxRecordsPerPartition": "250000",
        }

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        _to_topic_records(messages).select("key", "value").write.format(
            "kafka"
        ).options(**self.producer_options).save()

    def subscribe(self) -> DataFrame:
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.consumer_options)
            .load()
        )
        return records.select(
            (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias(
                "message_id"
            ),
            col("timestamp").alias("appended_at"),
            col("value").cast("string").alias("payload"),
        )
