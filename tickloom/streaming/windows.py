"""Time-windowed aggregations over the tick stream.

Closed bars are final, so a watermark determines when to emit them. The other aggregates must include arbitrarily
late ticks, which would require unbounded streaming state. Instead, each micro-batch is aggregated separately and
upserted into a table, where old windows stay on disk and need no processing until a late tick updates them.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import LATENESS_MINUTES, INACTIVITY_MINUTES, WINDOW_MINUTES
from tickloom.functions.clock import time_bucket_start, utc_day
from tickloom.functions.numeric import volume_or_zero
from tickloom.functions.spread import (
    merge_variance_states,
    sample_stddev,
    aggregate_variance_state,
)
from tickloom.operators.bars import ohlc_aggregates
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.sessions import sessionize_ticks, merge_sessions
from tickloom.sources.layouts import Layout, partition_by_day, partition_by_hour
from tickloom.sources.table import Batch, MergingTable
from tickloom.streaming.job import MicroBatchJob, StreamJob

# With 2^16 HyperLogLog registers, distinct counts have a 0.4% standard error and small counts are nearly exact.
_SKETCH_BITS = 16


class ClosedBars(StreamJob):
    """Appends one OHLC bar per symbol and window once event time is ``lateness_minutes`` past the window end."""

    _SCHEMA = (
        "symbol string, window_start timestamp, ticks bigint, "
        "open_price double, high_price double, low_price double, close_price double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minutes: int = WINDOW_MINUTES,
        lateness_minutes: int = LATENESS_MINUTES,
    ):
        super().__init__(spark, folder)
        self.minutes = minutes
        self.lateness_minutes = lateness_minutes
        self.path = f"{folder}/bars"

    def prepare(self, ticks: DataFrame) -> DataFrame:
        bars = (
            filter_valid_prices(ticks)
            .select("tick_id", "symbol", "ts", "current_price")
            .withWatermark("ts", f"{self.lateness_minutes} minutes")
            .groupBy("symbol", window("ts", f"{self.minutes} minutes"))
            .agg(count("*").alias("ticks"), *ohlc_aggregates())
        )
        return bars.select(
            "symbol", col("window.start").alias("window_start"), *bars.columns[2:]
        )

    def launch(
        self, prepared_df: DataFrame, **trigger_options: object
    ) -> StreamingQuery:
        return prepared_df.writeStream.trigger(**trigger_options).start(
            self.path, "parquet", "append", checkpointLocation=self.checkpoint
        )

    def read(self) -> DataFrame:
        """Return the bars finalized so far."""
        return self.spark.read.schema(self._SCHEMA).parquet(self.path)


class IncrementalAggregate(MicroBatchJob):
    """Maintains one row per group in ``table`` by upserting each micro-batch's partial aggregates."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout | None = None):
        super().__init__(spark, folder)
        self.table = MergingTable(spark, f"{folder}/table", self.merge, layout)

    @abstractmethod
    def aggregate(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into one row per group."""

    @abstractmethod
    def merge(self, aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates from multiple micro-batches into one row per group."""

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.upsert(self.aggregate(batch_df), batch)

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self.table.read()


class WindowStats(IncrementalAggregate):
    """Computes per-symbol price statistics over tumbling windows, or sliding windows if ``slide_minutes`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minutes: int = WINDOW_MINUTES,
        slide_minutes: int | None = None,
    ):
        super().__init__(spark, folder, partition_by_hour("window_start"))
        self.window = window(
            "ts", f"{minutes} minutes", f"{slide_minutes or minutes} minutes"
        )

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return filter_valid_prices(ticks).select(
            "symbol", "ts", "current_price", volume_or_zero().alias("volume")
        )

    def aggregate(self, ticks: DataFrame) -> DataFrame:
        return ticks.groupBy("symbol", self.window["start"].alias("window_start")).agg(
            aggregate_variance_state("current_price").alias("spread"),
            F.sum("volume").alias("volume"),
            F.sum(col("current_price") * col("volume")).alias("turnover"),
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("symbol", "window_start").agg(
            merge_variance_states(collect_list("spread")).alias("spread"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "symbol",
            "window_start",
            col("spread.n").alias("ticks"),
            col("spread.mean").alias("mean_price"),
            sample_stddev(col("spread")).alias("std_price"),
            try_divide("turnover", "volume").alias("vwap"),
        )


class FeedSessions(IncrementalAggregate):
    """Sessionizes each symbol's ticks. A late tick may merge two sessions.

    Sessions are stored split by UTC day, so a batch only merges the partitions it affects. Sessions that span
    multiple days are merged on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = INACTIVITY_MINUTES
    ):
        super().__init__(spark, folder, partition_by_day("day"))
        self.gap_minutes = gap_minutes

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return ticks.select("symbol", "ts", utc_day().alias("day"))

    def aggregate(self, ticks: DataFrame) -> DataFrame:
        return sessionize_ticks(ticks, self.gap_minutes, ["symbol", "day"])

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return merge_sessions(aggregates, self.gap_minutes, ["symbol", "day"])

    def read(self) -> DataFrame:
        return merge_sessions(self.table.read(), self.gap_minutes)


class ActiveSymbols(IncrementalAggregate):
    """Computes the tick count and approximate distinct symbol count per UTC hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, partition_by_day(utc_day("hour_start")))

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return ticks.select(
            time_bucket_start("ts", 60).alias("hour_start"),
            xxhash64("symbol").alias("symbol_hash"),
        )

    def aggregate(self, ticks: DataFrame) -> DataFrame:
        return ticks.groupBy("hour_start").agg(
            count("*").alias("ticks"),
            hll_sketch_agg("symbol_hash", _SKETCH_BITS).alias("symbols"),
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("hour_start").agg(
            F.sum("ticks").alias("ticks"), hll_union_agg("symbols").alias("symbols")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "hour_start",
            "ticks",
            hll_sketch_estimate("symbols").alias("active_symbols"),
        )
