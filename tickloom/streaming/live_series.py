"""Stateful streaming jobs over each symbol's tick-level price series.

Keyed streaming state would route all of a symbol's ticks through one task. These jobs store each symbol's most
recent prices in a state table instead. Each micro-batch is ordered after those prices and processed with the same
series operators as the batch jobs, which distribute a skewed symbol across many tasks.
"""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, struct, when

from tickloom.defaults import MOVE_THRESHOLD_PCT, INACTIVITY_MINUTES
from tickloom.functions.clock import (
    MARKET_ZONE,
    MICROS_PER_MINUTE,
    is_market_open,
    micros_between,
    minutes_before,
    utc_day,
    to_local_timestamp,
)
from tickloom.functions.numeric import percent_change
from tickloom.functions.prices import (
    FEATURE_LOOKBACK,
    RSI_PERIODS,
    range_features,
    relative_strength_index,
    trend_features,
)
from tickloom.operators.cleaning import nullify_non_finite, filter_valid_prices
from tickloom.operators.features import DERIVED_FEATURES
from tickloom.operators.joins import lookup_join
from tickloom.operators.latest import get_latest_per_key, get_max_timestamp
from tickloom.operators.measures import LastNonNull, Lag, RecentValues, RunningMax
from tickloom.operators.reports import price_change_time, daily_stat_columns
from tickloom.operators.series import Measure, Series
from tickloom.operators.smoothing import EMA_COLUMNS, InitialEmas, with_macd
from tickloom.session import cached, concurrently
from tickloom.sources.table import Batch, KeyedTable, MergingTable, Table
from tickloom.streaming.job import MicroBatchJob

_TICK_COLUMNS = ("tick_id", "symbol", "ts", "current_price")
_DAY_PRICE_COLUMNS = ("open_price", "high_price", "low_price")
_INTERNAL_COLUMNS = ("is_new", "is_late", "last_prices")


class LiveSeriesJob(MicroBatchJob):
    """Processes ticks with valid prices in arrival order. Ticks older than their symbol's latest go to ``late``."""

    depth: int
    """Size of each tick's ``prices`` lookback window, which starts with the current price."""

    reads: tuple[str, ...] = ()
    """Input columns that the job requires in addition to the price."""

    columns: tuple[str, ...] = ()
    """Derived output columns, written after the tick ID, symbol and timestamp."""

    remembers: Mapping[str, str] = {}
    """Names and types of extra state columns from a symbol's latest tick, read by the next batch under ``memory``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = Table(spark, f"{folder}/output")
        self.late = Table(spark, f"{folder}/late")
        self.state = KeyedTable(spark, f"{folder}/state")

    def measures(self) -> dict[str, Measure]:
        """Return additional measures to compute in the same pass as ``prices``."""
        return {}

    @abstractmethod
    def derive(self, series: Series) -> DataFrame:
        """Add the columns listed in ``columns`` and ``remembers``, and an ``emits`` flag that marks output rows."""

    def emit(self, results: DataFrame, batch: Batch) -> None:
        """Write the batch's output rows."""
        self.output.append(results, batch)

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return nullify_non_finite(
            filter_valid_prices(ticks).select(*_TICK_COLUMNS, *self.reads)
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        if self.state.has(batch):
            return
        with cached(rows), cached(self._follow(rows)) as ticks:
            # Populate the cache first. Otherwise each concurrent write would recompute the window functions.
            ticks.select().write.format("noop").mode("append").save()
            on_time = ticks.where("NOT is_late")
            results = on_time.where("emits").select(
                "tick_id", "symbol", "ts", *self.columns
            )
            concurrently(
                self.spark,
                lambda: self.emit(results, batch),
                lambda: self.late.append(
                    ticks.where("is_late").select(*_TICK_COLUMNS), batch
                ),
            )
            # Commit the state last, so that a replay of an interrupted batch starts from the same state.
            state_struct = struct(
                "ts", col("last_prices").alias("prices"), *self.remembers
            ).alias("memory")
            segment_ends = on_time.where("last_prices IS NOT NULL").select(
                "symbol", "tick_id", state_struct
            )
            self.state.upsert(
                get_latest_per_key(segment_ends, ["tick_id"]).drop("tick_id"), batch
            )

    def _follow(self, ticks: DataFrame) -> DataFrame:
        """Compute derived columns and return late ticks, output ticks and segment ends (with ``last_prices``)."""
        new_ticks = ticks.withColumn("is_new", lit(True))
        # Without saved state ``is_new`` is a constant, and a constant sort key makes Spark add an extra sort.
        sort_keys = ["is_new", "tick_id"] if self.state.exists() else ["tick_id"]
        series = Series.of(self._after_recalled(new_ticks), sort_keys, like=new_ticks)
        series = series.measure(newest_ts=RunningMax("ts"))
        series = series.assign(is_late=col("ts") < col("newest_ts")).keyed_by(
            "symbol", "is_late"
        )
        # Flag segment ends before adding the measures, so that both are computed in the same window.
        series = series.assign(ends_segment=series.ends_segment())
        series = series.measure(
            prices=RecentValues("current_price", self.depth), **self.measures()
        )
        derived = self.derive(
            series.assign(last_prices=when(col("ends_segment"), col("prices")))
        )
        filtered = derived.where(
            "is_new AND (is_late OR emits OR last_prices IS NOT NULL)"
        )
        return filtered.select(
            *dict.fromkeys(
                [
                    *_TICK_COLUMNS,
                    *self.columns,
                    *self.remembers,
                    *_INTERNAL_COLUMNS,
                    "emits",
                ]
            )
        )

    def _after_recalled(self, new_ticks: DataFrame) -> DataFrame:
        """Union new ticks with ticks restored from state. Each symbol's latest restored tick holds ``memory``."""
        if not self.state.exists():
            fields = ", ".join(
                f"{name}: {data_type}" for name, data_type in self.remembers.items()
            )
            return new_ticks.withColumn("memory", lit(None).cast(f"struct<{fields}>"))
        state = self.state.read().join(
            new_ticks.select("symbol").distinct(), "symbol", "left_semi"
        )
        prices = state.select(
            "symbol",
            "memory",
            posexplode("memory.prices").alias("age", "current_price"),
        )
        restored_ticks = prices.where(col("current_price").isNotNull()).select(
            (-col("age")).alias("tick_id"),
            "symbol",
            "memory.ts",
            "current_price",
            lit(False).alias("is_new"),
            when(col("age") == 0, col("memory")).alias("memory"),
        )
        return new_ticks.unionByName(restored_ticks, allowMissingColumns=True)


class LiveFeatures(LiveSeriesJob):
    """Appends the trend features of each tick to ``output``."""

    depth = FEATURE_LOOKBACK
    columns = (
        "price_change",
        "price_change_pct",
        "ma5",
        "ma10",
        "volatility5",
        "momentum",
    )

    def derive(self, series: Series) -> DataFrame:
        return series.assign(**trend_features(col("prices")), emits=lit(True)).rows


class LiveModelFeatures(LiveFeatures):
    """Appends each tick's price and all eight model input features to ``output``."""

    reads = _DAY_PRICE_COLUMNS
    columns = ("current_price", *DERIVED_FEATURES)

    def derive(self, series: Series) -> DataFrame:
        return super().derive(series.assign(**range_features()))


class LiveIndicators(LiveSeriesJob):
    """Appends the MACD, its signal line and the relative strength index of each tick to ``output``."""

    depth = RSI_PERIODS + 1
    columns = ("macd", "signal", "rsi_14")
    remembers = dict.fromkeys(EMA_COLUMNS, "double")

    def measures(self) -> dict[str, Measure]:
        saved_emas = struct(*(f"memory.{name}" for name in EMA_COLUMNS))
        return {
            "start": InitialEmas(
                when(col("memory").isNotNull(), saved_emas), is_new=col("is_new")
            )
        }

    def derive(self, series: Series) -> DataFrame:
        series = series.assign(
            rsi_14=relative_strength_index(col("prices")), emits=lit(True)
        )
        return with_macd(
            series, [*_TICK_COLUMNS, *_INTERNAL_COLUMNS, "rsi_14", "emits"]
        )


class MoveAlerts(LiveSeriesJob):
    """Appends an alert to ``output`` for each tick whose absolute percent change strictly exceeds the threshold."""

    depth = 2
    columns = ("previous_price", "current_price", "change_pct")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame,
        threshold_pct: float = MOVE_THRESHOLD_PCT,
    ):
        super().__init__(spark, folder)
        self.listings = listings
        self.threshold_pct = threshold_pct

    def derive(self, series: Series) -> DataFrame:
        previous = col("prices")[1]
        change = percent_change("current_price", previous)
        return series.assign(
            previous_price=previous,
            change_pct=change,
            emits=F.abs(change) > self.threshold_pct,
        ).rows

    def emit(self, results: DataFrame, batch: Batch) -> None:
        alerts = lookup_join(results, self.listings).select(
            "tick_id", "symbol", "company_name", *results.columns[2:]
        )
        self.output.append(alerts, batch)


class FeedStatus(LiveSeriesJob):
    """Maintains each symbol's feed status (``updating``, ``not_changing`` or ``silent``) in ``output``."""

    depth = 2
    remembers = {"last_change_ts": "timestamp"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        silence_minutes: int = INACTIVITY_MINUTES,
    ):
        super().__init__(spark, folder)
        self.silence_minutes = silence_minutes

    def derive(self, series: Series) -> DataFrame:
        change_ts = coalesce(
            "memory.last_change_ts", price_change_time(col("prices")[1])
        )
        return (
            series.measure(last_change_ts=RunningMax(change_ts))
            .assign(emits=lit(False))
            .rows
        )

    def emit(self, results: DataFrame, batch: Batch) -> None:
        """Skip per-tick output; statuses are derived from the state table."""

    def process(self, rows: DataFrame, batch: Batch) -> None:
        super().process(rows, batch)
        # Any symbol's ticks can advance the maximum event time, so recompute all statuses, not only this batch's.
        feeds = self.state.read().select("symbol", "memory.*")
        status = (
            when(
                col("ts")
                < minutes_before(get_max_timestamp(feeds), self.silence_minutes),
                "silent",
            )
            .when(
                col("prices")[1].isNotNull() & col("last_change_ts").isNull(),
                "not_changing",
            )
            .otherwise("updating")
        )
        self.output.replace(
            feeds.select(
                "symbol",
                col("ts").alias("last_ts"),
                "last_change_ts",
                status.alias("status"),
            ),
            batch,
        )


class StatisticsPanel(LiveSeriesJob):
    """Maintains each symbol's latest quote, daily change, day range, freshness and market status in ``output``."""

    depth = 2
    reads = _DAY_PRICE_COLUMNS
    remembers = {
        **dict.fromkeys([*_DAY_PRICE_COLUMNS, "prev_close_price"], "double"),
        "last_change_ts": "timestamp",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = MergingTable(spark, f"{folder}/counts", _sum_data_points)

    def measures(self) -> dict[str, Measure]:
        return {"previous_day": Lag(utc_day())}

    def derive(self, series: Series) -> DataFrame:
        previous = col("prices")[1]
        is_new_day = ~utc_day().eqNullSafe(col("previous_day"))
        prev_close = coalesce(
            "memory.prev_close_price",
            when(is_new_day, coalesce(previous, "current_price")),
        )
        change_ts = coalesce("memory.last_change_ts", price_change_time(previous))
        series = series.measure(
            earlier_close=LastNonNull(prev_close), earlier_change=LastNonNull(change_ts)
        )
        return series.assign(
            prev_close_price=coalesce(prev_close, "earlier_close"),
            last_change_ts=coalesce(change_ts, "earlier_change"),
            emits=lit(False),
        ).rows

    def emit(self, results: DataFrame, batch: Batch) -> None:
        """Skip per-tick output; statistics are derived from the state table."""

    def process(self, rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            self.counts.upsert(
                _sum_data_points(rows.withColumn("data_points", lit(1))), batch
            )
            super().process(rows, batch)
        feeds = self.state.read().select("symbol", "memory.*")
        self.output.replace(
            feeds.join(self.counts.read(), "symbol")
            .withColumn("current_price", col("prices")[0])
            .select(
                "symbol",
                "data_points",
                col("ts").alias("last_ts"),
                "current_price",
                *_DAY_PRICE_COLUMNS,
                "prev_close_price",
                *daily_stat_columns(),
                (micros_between("last_change_ts", "ts") / MICROS_PER_MINUTE).alias(
                    "minutes_since_change"
                ),
                (col("prices")[1].isNotNull() & col("last_change_ts").isNull()).alias(
                    "not_changing"
                ),
                is_market_open(
                    to_local_timestamp(get_max_timestamp(feeds), MARKET_ZONE)
                ).alias("is_market_open"),
            ),
            batch,
        )


def _sum_data_points(rows: DataFrame) -> DataFrame:
    return rows.groupBy("symbol").agg(F.sum("data_points").alias("data_points"))
