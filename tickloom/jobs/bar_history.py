"""Incrementally maintain the daily bar history and its derived features as new and corrected bars arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, explode, lit, size, when

from tickloom.functions.prices import FEATURE_LOOKBACK, trend_features
from tickloom.operators.bars import deduplicate_daily_bars, merge_winners
from tickloom.operators.latest import get_latest_per_key
from tickloom.operators.quality import validate_bars
from tickloom.session import cached, concurrently
from tickloom.sources.layouts import partition_by_month
from tickloom.sources.table import KeyedTable, MergingTable, Table

_STORED_FEATURES = ("price_change", "momentum", "ma5", "ma10", "volatility5")


class BarHistory:
    """Maintains one bar per symbol and day. Upserts are idempotent and independent of arrival order and batching."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergingTable(
            spark, path, merge_winners, partition_by_month("day", "symbol", "day")
        )

    def upsert(self, bars: DataFrame) -> None:
        """Upsert historical bars or bar updates, rewriting only the affected month partitions."""
        self.table.upsert(deduplicate_daily_bars(bars))

    def read(self) -> DataFrame:
        """Return the bars with a ``change`` column marking each as kept, updated or inserted relative to the history."""
        change_type = when(~col("precedence.is_update"), "kept").when(
            col("in_history"), "updated"
        )
        return (
            self.table.read()
            .withColumn("change", change_type.otherwise("inserted"))
            .drop("precedence", "in_history")
        )


class BarFeatures:
    """Maintains trend features for the deduplicated daily bars. Incremental results always match a full recompute."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, ["symbol", "day"], partition_by_month("day", "symbol", "day")
        )

    def upsert(self, bars: DataFrame) -> None:
        """Upsert historical bars or bar updates, recomputing the changed days and those whose lookback includes them."""
        close_cols = ["symbol", "day", "precedence", "current_price"]
        daily_closes = deduplicate_daily_bars(bars).select(
            *close_cols, lit(False).alias("is_stored")
        )
        if self.table.exists():
            existing = self.table.read().join(
                bars.select("symbol").distinct(), "symbol", "left_semi"
            )
            candidates = daily_closes.unionByName(
                existing.select(*close_cols, lit(True).alias("is_stored"))
            )
            daily_closes = get_latest_per_key(
                candidates.repartition("symbol"),
                ["precedence", "is_stored"],
                key=["symbol", "day"],
            )

        # With one row per day, the window partition size is bounded however often a symbol's bars are restated.
        symbol_window = Window.partitionBy("symbol").orderBy("day")
        features = trend_features(col("prices"))
        affected_rows = daily_closes.withColumns(
            {
                "prices": array(
                    *(
                        F.lag("current_price", lag).over(symbol_window)
                        for lag in range(FEATURE_LOOKBACK)
                    )
                ),
                "is_unchanged": bool_and("is_stored").over(
                    symbol_window.rowsBetween(1 - FEATURE_LOOKBACK, 0)
                ),
            }
        ).where(~col("is_unchanged"))
        self.table.upsert(
            affected_rows.select(
                *close_cols, *(features[name].alias(name) for name in _STORED_FEATURES)
            )
        )

    def read(self) -> DataFrame:
        """Return the current features."""
        return self.table.read().drop("precedence", "version")


def quarantine_bars(bars: DataFrame, clean: Table, quarantine: Table) -> DataFrame:
    """Write valid bars to ``clean`` and invalid bars to ``quarantine``; return one row per bar and violated rule."""
    with cached(validate_bars(bars)) as validated:
        is_valid = size("broken_rules") == 0
        concurrently(
            bars.sparkSession,
            lambda: clean.replace(validated.where(is_valid).drop("broken_rules")),
            lambda: quarantine.replace(validated.where(~is_valid)),
        )
    return quarantine.read().select(
        "bar_id", explode("broken_rules").alias("rule"), "symbol", "ts"
    )
