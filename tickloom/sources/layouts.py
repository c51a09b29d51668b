"""Partition layouts for stored tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    pmod,
    trunc,
    xxhash64,
)

from tickloom.functions.clock import time_bucket
from tickloom.functions.columns import all_of, as_column

SYMBOL_BUCKETS = 16

_SYMBOL_PARTITION_PREFIX = "symbol_bucket_of_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's nested partition columns, each defined by an expression, and the sort order within its files."""

    folders: Mapping[str, Column] = field(default_factory=dict)
    order: tuple[str, ...] = ()

    def __truediv__(self, inner: "Layout") -> "Layout":
        return Layout({**self.folders, **inner.folders}, inner.order)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition columns, then rebalance and sort to produce a small number of large, sorted files.

        Spark still splits skewed partitions across several tasks.
        """
        if not self.folders:
            return df
        rebalanced_df = df.withColumns(dict(self.folders)).hint(
            "rebalance", *map(col, self.folders)
        )
        return rebalanced_df.sortWithinPartitions(*self.folders, *self.order)

    def partition(self) -> Column:
        """Return an expression for the directory path that identifies each row's partition."""
        values = {
            name: coalesce(value.cast("string"), lit(_NULL_PARTITION))
            for name, value in self.folders.items()
        }
        return concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition paths of ``df``. The time range and bucket count bound the result size."""
        return {name for (name,) in df.select(self.partition()).distinct().collect()}


def symbol_bucket(symbol: Column | str, buckets: int = SYMBOL_BUCKETS) -> Column:
    """Return a symbol's hash bucket. Case is ignored so that case-insensitive lookups also read a single bucket."""
    return pmod(xxhash64(lower(symbol)), lit(buckets))


def partition_by_symbol(*sort_columns: str, buckets: int = SYMBOL_BUCKETS) -> Layout:
    """Partition by symbol hash bucket, with files sorted by symbol and then ``sort_columns``.

    Reading one symbol scans one partition and skips most of its row groups, while the partition count stays
    fixed regardless of the number of symbols.
    """
    return Layout(
        {f"{_SYMBOL_PARTITION_PREFIX}{buckets}": symbol_bucket("symbol", buckets)},
        ("symbol", *sort_columns),
    )


def symbol_partition_filter(partition_columns: Iterable[str], symbol: str) -> Column:
    """Build a predicate on ``partition_columns`` that prunes the buckets that cannot contain ``symbol``."""
    bucket_counts = {
        column: int(column.removeprefix(_SYMBOL_PARTITION_PREFIX))
        for column in partition_columns
        if column.startswith(_SYMBOL_PARTITION_PREFIX)
    }
    predicates = [
        col(column) == symbol_bucket(lit(symbol), count).cast("string")
        for column, count in bucket_counts.items()
    ]
    return all_of([lit(True), *predicates])


def partition_by_hour(ts: Column | str, *sort_columns: str) -> Layout:
    """Partition by hour, for tables whose recent rows are merged on every micro-batch."""
    return Layout({"stored_hour": time_bucket(ts, 60)}, sort_columns)


def partition_by_day(day: Column | str, *sort_columns: str) -> Layout:
    """Partition by date, so that updates to recent rows do not rewrite older partitions."""
    return Layout({"stored_day": as_column(day)}, sort_columns)


def partition_by_month(day: Column | str, *sort_columns: str) -> Layout:
    """Partition by month, for tables with about one row per symbol and day."""
    return Layout({"stored_month": trunc(day, "month")}, sort_columns)
