"""Time series tables, including the tick store shared by the collector, consumer, recovery, retention and live jobs."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_micros

from tickloom.functions.clock import time_bucket, utc_day
from tickloom.operators.splits import assign_sequential_ids
from tickloom.schemas import TICK_COLUMNS, TICK_VALUES
from tickloom.sources.layouts import Layout, partition_by_day, partition_by_symbol
from tickloom.sources.table import Batch, Table

BUCKETS_PER_DAY = "spark.tickloom.symbolBucketsPerDay"

# Values of the source column, which records where a tick came from.
STORED = "stored"
POLLED = "polled"
CONSUMED = "consumed"
RECOVERED = "recovered"

_COLUMNS = ("source", "source_id", *TICK_COLUMNS)
_TICK_ID_SEQUENCE = "tick ids"
_MAX_TIME_FILTERS = 100


class TimeSeriesTable(Table):
    """A table with ``symbol`` and ``ts`` columns, partitioned by day and then by symbol bucket."""

    def __init__(self, spark: SparkSession, path: str):
        buckets = int(spark.conf.get(BUCKETS_PER_DAY, "4"))
        super().__init__(
            spark,
            path,
            partition_by_day(utc_day()) / partition_by_symbol("ts", buckets=buckets),
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could match a row of ``df`` on symbol and timestamp.

        Only the matching day and bucket partitions are read, and within them the scan skips hours absent from ``df``.
        """
        micros = unix_micros("ts")
        hourly_df = df.groupBy(time_bucket("ts", 60)).agg(
            F.min(micros), F.max(micros), collect_set(self.layout.partition())
        )
        time_ranges = hourly_df.collect()
        existing_df = self.read(
            {partition for *_, partitions in time_ranges for partition in partitions}
        )
        predicates = [
            f"ts BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for _, start, end, _ in time_ranges
        ]
        return (
            existing_df.where(" OR ".join(predicates))
            if 0 < len(predicates) <= _MAX_TIME_FILTERS
            else existing_df
        )


class TickStore(TimeSeriesTable):
    """A table of ticks with their ``source``, original ``source_id`` and a unique, increasing ``tick_id``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._inventory_at: dict[int, DataFrame] = {}

    def start_with(self, ticks: DataFrame) -> None:
        """Overwrite the store with ``ticks``, preserving their IDs."""
        max_id = ticks.agg(F.max("tick_id")).first()[0]
        id_batch = (
            None
            if max_id is None or self.has(Batch(_TICK_ID_SEQUENCE, max_id))
            else Batch(_TICK_ID_SEQUENCE, max_id)
        )
        self.replace(
            _add_source_columns(ticks, STORED, "tick_id").select(*_COLUMNS), id_batch
        )

    def add(
        self, ticks: DataFrame, source: str, id_column: str, batch: Batch | None = None
    ) -> None:
        """Append ticks. Keep their IDs if all exceed the high-water mark; otherwise assign the next sequential IDs."""
        if self.has(batch):
            return
        df = _add_source_columns(ticks, source, id_column)
        high_water_mark = self.reached(_TICK_ID_SEQUENCE)
        count, min_id, max_id = df.agg(
            F.count("*"), F.min("tick_id"), F.max("tick_id")
        ).first()
        if count and high_water_mark is not None and min_id <= high_water_mark:
            df = assign_sequential_ids(df, ["source_id"], "tick_id", high_water_mark)
            max_id = high_water_mark + count
        self.append(
            df.select(*_COLUMNS),
            batch,
            Batch(_TICK_ID_SEQUENCE, max_id) if count else None,
        )

    def correct(self, ticks: DataFrame, source: str, id_column: str) -> None:
        """Update the values and source IDs of stored ticks from ``source`` that match ``ticks`` on symbol and timestamp."""
        if partitions := self.layout.partitions_of(ticks):
            join_keys = ["source", "symbol", "ts"]
            existing_df = self.read(partitions)
            updates_df = _add_source_columns(ticks, source, id_column).drop("tick_id")
            corrected_df = (
                existing_df.select(*join_keys, "tick_id")
                .join(updates_df, join_keys)
                .select(*_COLUMNS)
            )
            self.replace(
                corrected_df.unionByName(
                    existing_df.join(updates_df, join_keys, "left_anti")
                ),
                partitions=partitions,
            )

    def from_source(self, source: str, id_column: str) -> DataFrame:
        """Read the ticks from one source, with their original ID as ``id_column``."""
        source_ticks = self.read().where(col("source") == source)
        return source_ticks.select(
            col("source_id").alias(id_column), "symbol", "ts", *TICK_VALUES
        )

    def inventory(self) -> DataFrame:
        """Return the ``ticks`` count, ``first_ts`` and ``last_ts`` per ``partition`` and ``source``.

        The result is cached until the next write. The time range and bucket count bound its size.
        """
        version = self.version
        partition_exprs = dict(self.layout.folders)
        if version not in self._inventory_at:
            groups = (
                self.read()
                .withColumns(partition_exprs)
                .groupBy(*partition_exprs, "source")
            )
            stats_df = groups.agg(
                F.count("*").alias("ticks"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
            # Build the partition path after aggregating, so it is computed once per group rather than per tick.
            inventory_df = stats_df.withColumn(
                "partition",
                Layout({name: col(name) for name in partition_exprs}).partition(),
            )
            self._inventory_at = {
                version: self.spark.createDataFrame(
                    inventory_df.drop(*partition_exprs).toArrow()
                )
            }
        return self._inventory_at[version]

    def count_by_source(self) -> dict[str, int]:
        """Return the number of stored ticks per source."""
        counts = Counter()
        for source, tick_count in self.inventory().select("source", "ticks").collect():
            counts[source] += tick_count
        return dict(counts)


def _add_source_columns(ticks: DataFrame, source: str, id_column: str) -> DataFrame:
    return ticks.withColumns(
        {"source": lit(source), "source_id": col(id_column), "tick_id": col(id_column)}
    )
