"""Base classes for checkpointed streaming jobs that run with a processing-time or available-now trigger."""

from abc import ABC, abstractmethod
from concurrent.futures import Future
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import POLL_SECONDS
from tickloom.session import create_empty_df, releasing
from tickloom.sources.table import Batch


class StreamJob(ABC):
    """A streaming query that resumes from the checkpoint in its ``folder``."""

    interval_seconds: float = POLL_SECONDS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def start(
        self, *streams: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        seconds = (
            self.interval_seconds if interval_seconds is None else interval_seconds
        )
        return self.launch(
            self.prepare(*streams),
            processingTime=f"{round(seconds * 1000)} milliseconds",
        )

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all input that has arrived since the last run, then stop."""
        self.launch(self.prepare(*streams), availableNow=True).awaitTermination()
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""
        return stream

    @abstractmethod
    def launch(self, prepared: DataFrame, **trigger: object) -> StreamingQuery:
        """Start writing the prepared stream."""


class MicroBatchJob(StreamJob):
    """A job that writes each micro-batch to tables using ``foreachBatch``.

    Spark replays an interrupted batch on restart. Each table records its committed batches, so every row is
    written exactly once.
    """

    @abstractmethod
    def process(self, rows: DataFrame, batch: Batch) -> None:
        """Write one micro-batch, passing ``batch`` to each table."""

    def catch_up(self, *streams: DataFrame) -> Self:
        prepared = self.prepare(*streams)
        query = self.launch(prepared, availableNow=True)
        query.awaitTermination()
        if not any(
            "addBatch" in progress.durationMs for progress in query.recentProgress
        ):
            # Spark runs no batch without input. Process an empty one so that the tables exist for readers.
            self.process(
                create_empty_df(self.spark, prepared.schema), Batch("no input", 0)
            )
        return self

    def launch(self, prepared: DataFrame, **trigger: object) -> StreamingQuery:
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Let AQE coalesce cached batches; otherwise even a small batch writes one file per shuffle partition.
            # The stream uses a cloned session, so the caller's configuration is not affected.
            batch_df.sparkSession.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            with releasing(self.spark):
                self.process(batch_df, Batch(query_id.result(), batch_id))

        writer = prepared.writeStream.foreachBatch(process_batch)
        query = writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
        query_id.set_result(query.id)
        return query
