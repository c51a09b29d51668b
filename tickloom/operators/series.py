"""Per-symbol window calculations that stay parallel under data skew.

A regular window processes all rows of a symbol in one task. A :class:`Series` uses a regular window if no series is
long. Otherwise it splits the long ones into segments and runs three steps, shown here for a running sum:

1. Each segment is aggregated to a *summary*: its total.
2. A window over the summaries gives each segment its *carry*: the total of the preceding segments.
3. The window runs within each segment, and its *local* result is combined with the carry: the two are added.

Both paths produce the same results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tickloom.operators.segments import (
    SEGMENT_COL,
    SegmentBoundaries,
    find_segment_boundaries,
)
from tickloom.session import materialize

# A row's position in its segment. The first column is available to Measure.summary, the others to Measure.combine.
ROW_FROM_END_COL = "_row_from_end"
ROW_NUMBER_COL = "_row"
ENDS_SEGMENT_COL = "_ends_segment"

# Measure.reach value for a summary that needs a row number on every row.
ALL_ROWS = 2**31 - 1


class Measure(ABC):
    """A per-row calculation that depends on other rows in the same series."""

    reach: int | None = None
    """Trailing rows per segment that the summary reads, numbered by ``ROW_FROM_END_COL``; None for all, unnumbered."""

    @abstractmethod
    def local(self, window: WindowSpec) -> Column:
        """Compute the row's value using only its own segment."""

    @abstractmethod
    def summary(self, series: Series) -> Column:
        """Aggregate one segment into the partial result that other segments need."""

    @abstractmethod
    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        """Compute the state carried into a segment from the ordered summaries of its series."""

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Compute the row's value over the whole series. ``carry`` is null for an unsegmented series."""


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``key`` and totally ordered by ``order`` within each group.

    The first measure repartitions the rows by ``shuffle_key``; later measures reuse that partitioning.
    """

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SegmentBoundaries | None
    shuffle_key: tuple[str, ...]
    is_shuffled: bool = False
    backward: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str],
        key: Sequence[str] = ("symbol",),
        like: DataFrame | None = None,
    ) -> Series:
        """Find long series in ``df`` and segment them. Triggers a Spark job that scans the key and order columns.

        If ``df`` is expensive to compute, pass an upstream DataFrame with similar rows as ``like`` to scan instead.
        """
        boundaries = find_segment_boundaries(df if like is None else like, key, order)
        if boundaries is None:
            return cls(df, tuple(key), tuple(order), None, tuple(key))
        return cls(
            boundaries.number(df),
            tuple(key),
            tuple(order),
            boundaries,
            (*key, SEGMENT_COL),
        )

    @property
    def segment_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a segment."""
        return (*self.key, SEGMENT_COL) if self.cuts else self.key

    def window(self) -> WindowSpec:
        """Return the ordered window partitioned by segment."""
        return Window.partitionBy(*self.segment_key).orderBy(
            *self._sorted_by(self.order)
        )

    def ends_segment(self) -> Column:
        """Flag the last row of each segment, which always includes the last row of each series."""
        return lead(lit(False), 1, True).over(self.window())

    def first(self, value: Column) -> Column:
        """Return an aggregate that takes ``value`` from the first row of a group."""
        return self.reversed().last(value)

    def last(self, value: Column, among: Column | None = None) -> Column:
        """Return an aggregate that takes ``value`` from the last row of a group, optionally filtered by ``among``."""
        sort_key = struct(*self.order)
        agg_func = min_by if self.backward else max_by
        return agg_func(value, sort_key if among is None else when(among, sort_key))

    def reversed(self) -> Series:
        """Return the series with its sort order reversed."""
        return replace(self, backward=not self.backward)

    def keyed_by(self, *key: str) -> Series:
        """Regroup without another shuffle. ``key`` must include the original key columns."""
        return replace(self, key=key)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply ``func``, such as a join or materialization. It must preserve the key, order and segment columns."""
        return replace(self, rows=func(self.rows), is_shuffled=False)

    def where(self, condition: Column) -> Series:
        """Filter rows by ``condition``; later measures see only the remaining rows."""
        return replace(self, rows=self.rows.where(condition))

    def assign(self, **columns: Column) -> Series:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def measure(self, **measures: Measure) -> Series:
        """Add one column per measure. All measures are evaluated against the rows as they were before this call."""
        window = self.window()
        local_cols = {name: measure.local(window) for name, measure in measures.items()}
        if not self.cuts:
            return replace(
                self, rows=self._shuffled().withColumns(local_cols), is_shuffled=True
            )

        position_cols = {
            ROW_NUMBER_COL: row_number().over(window),
            ENDS_SEGMENT_COL: self.ends_segment(),
        }
        df = self._shuffled().withColumns(local_cols | position_cols)
        carry_measures = {
            f"_carry_{name}": measure for name, measure in measures.items()
        }
        full_segment_measures = {
            name: measure
            for name, measure in carry_measures.items()
            if measure.reach is None
        }
        tail_measures = {
            name: measure
            for name, measure in carry_measures.items()
            if measure.reach is not None
        }
        for group in filter(None, (full_segment_measures, tail_measures)):
            df = self.with_carries(df, self._carries(group))
        values = {
            name: measure.combine(col(name), col(f"_carry_{name}"))
            for name, measure in measures.items()
        }
        return replace(
            self,
            rows=df.withColumns(values).drop(*position_cols, *carry_measures),
            is_shuffled=True,
        )

    def sorted_rows(self) -> DataFrame:
        """Return the rows with each segment sorted within a single partition, for sequential processing."""
        return self._shuffled().sortWithinPartitions(
            *self.segment_key, *self._sorted_by(self.order)
        )

    def with_carries(self, df: DataFrame, carries: DataFrame) -> DataFrame:
        """Broadcast join ``carries``, which has one row per segment, to the rows of multi-segment series.

        A multi-segment series has at most two segments per boundary, and there are at most ``MAX_CUTS``
        boundaries, so the broadcast size is bounded for any input. The carries are materialized so that later
        measures do not recompute them.
        """
        segment_count = count("*").over(Window.partitionBy(*self.key))
        required_carries = (
            carries.withColumn("_segments", segment_count)
            .where("_segments > 1")
            .drop("_segments")
        )
        return df.join(
            broadcast(materialize(required_carries)), list(self.segment_key), "left"
        )

    def _shuffled(self) -> DataFrame:
        # Repartition explicitly, or Spark would reuse an upstream join's partitioning by symbol and skip this shuffle.
        return (
            self.rows if self.is_shuffled else self.rows.repartition(*self.shuffle_key)
        )

    def _carries(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Compute one carry row per segment. Rows are aggregated, or limited to segment tails, before the shuffle."""
        df = self.rows.where(self.cuts.affects)
        tail_size = max(measure.reach or 0 for measure in measures.values())
        if tail_size:
            df = df.withColumn(
                ROW_FROM_END_COL, row_number().over(self.reversed().window())
            )
            df = df.where(col(ROW_FROM_END_COL) <= tail_size)
        summaries = df.groupBy(*self.segment_key).agg(
            *(measure.summary(self).alias(name) for name, measure in measures.items())
        )
        window = Window.partitionBy(*self.key).orderBy(*self._sorted_by([SEGMENT_COL]))
        return summaries.withColumns(
            {
                name: measure.carry(col(name), window)
                for name, measure in measures.items()
            }
        )

    def _sorted_by(self, names: Sequence[str]) -> list[Column | str]:
        return [desc(name) if self.backward else name for name in names]
