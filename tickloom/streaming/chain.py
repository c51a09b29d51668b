"""Streaming pipeline that chains the quote collector, topic consumer and live feature jobs."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.topic import Topic
from tickloom.streaming.intake import QuoteCollector, TopicConsumer
from tickloom.streaming.live_series import LiveModelFeatures


class FeaturePipeline:
    """Runs three jobs in sequence. Each streams the upstream output and resumes from its own checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic | None = None):
        self.collector = QuoteCollector(spark, f"{folder}/collector", topic)
        self.consumer = TopicConsumer(spark, f"{folder}/consumer")
        self.features = LiveModelFeatures(spark, f"{folder}/features")

    def catch_up(self, polls: DataFrame) -> Self:
        """Process all available polls through the topic and the cleaned tick store into the feature table."""
        self.collector.catch_up(polls)
        self.consumer.catch_up(self.collector.topic.subscribe())
        self.features.catch_up(self.consumer.ticks.stream(self.features.folder))
        return self
