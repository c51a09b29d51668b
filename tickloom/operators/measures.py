"""Window measures for a :class:`~tickloom.operators.series.Series`. Running aggregates include the current row."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    flatten,
    greatest,
    lag,
    last,
    lead,
    lit,
    reverse,
    sort_array,
    struct,
    when,
)

from tickloom.functions.columns import as_column
from tickloom.functions.spread import (
    merge_variance_states,
    merge_spreads,
    aggregate_variance_state,
)
from tickloom.operators.series import (
    ENDS_SEGMENT_COL,
    ROW_NUMBER_COL,
    ROW_FROM_END_COL,
    Measure,
    Series,
)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class RowNumber(Measure):
    """The 1-based row number within the series."""

    def local(self, window: WindowSpec) -> Column:
        return F.row_number().over(window).cast("bigint")

    def summary(self, series: Series) -> Column:
        return F.count("*")

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_window(segments))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(carry + local, local)


class RowCount(Measure):
    """The total number of rows in the series."""

    def local(self, window: WindowSpec) -> Column:
        return F.count("*").over(_unbounded_window(window))

    def summary(self, series: Series) -> Column:
        return F.count("*")

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_window(segments))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(carry, local)


class _ColumnMeasure(Measure):
    def __init__(self, column: Column | str):
        self.column = as_column(column)


class First(_ColumnMeasure):
    """The value in the first row of the series."""

    def local(self, window: WindowSpec) -> Column:
        return first(self.column).over(_cumulative_window(window))

    def summary(self, series: Series) -> Column:
        # Wrap in an array to distinguish a null first value from a missing carry.
        return series.first(array(self.column))

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return first(summary).over(_cumulative_window(segments))

    def combine(self, local: Column, carry: Column) -> Column:
        return when(carry.isNull(), local).otherwise(carry[0])


class Lag(_ColumnMeasure):
    """The value in the previous row, or null for the first row."""

    def local(self, window: WindowSpec) -> Column:
        return lag(self.column).over(window)

    def summary(self, series: Series) -> Column:
        return series.last(self.column)

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return lag(summary).over(segments)

    def combine(self, local: Column, carry: Column) -> Column:
        return when(col(ROW_NUMBER_COL) == 1, carry).otherwise(local)


class Lead(_ColumnMeasure):
    """The value in the next row, or null for the last row."""

    def local(self, window: WindowSpec) -> Column:
        return lead(self.column).over(window)

    def summary(self, series: Series) -> Column:
        return series.first(self.column)

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return lead(summary).over(segments)

    def combine(self, local: Column, carry: Column) -> Column:
        return when(col(ENDS_SEGMENT_COL), carry).otherwise(local)


class LastNonNull(_ColumnMeasure):
    """The last non-null value before the current row."""

    def local(self, window: WindowSpec) -> Column:
        return last(self.column, ignorenulls=True).over(_preceding_window(window))

    def summary(self, series: Series) -> Column:
        return series.last(self.column, among=self.column.isNotNull())

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_preceding_window(segments))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


class RunningSum(_ColumnMeasure):
    """The cumulative sum of non-null values."""

    def local(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(_cumulative_window(window))

    def summary(self, series: Series) -> Column:
        return F.sum(self.column)

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_window(segments))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(carry + local, carry, local)


class RunningMax(_ColumnMeasure):
    """The cumulative maximum."""

    def local(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(_cumulative_window(window))

    def summary(self, series: Series) -> Column:
        return F.max(self.column)

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return F.max(summary).over(_preceding_window(segments))

    def combine(self, local: Column, carry: Column) -> Column:
        return greatest(carry, local)


class RunningMoments(_ColumnMeasure):
    """The cumulative count, mean and sum of squared deviations of non-null values."""

    def local(self, window: WindowSpec) -> Column:
        return aggregate_variance_state(self.column, _cumulative_window(window))

    def summary(self, series: Series) -> Column:
        return aggregate_variance_state(self.column)

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        return merge_variance_states(
            collect_list(summary).over(_preceding_window(segments))
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return merge_spreads(carry, local)


class RecentValues(_ColumnMeasure):
    """The values of the last ``count`` rows as an array, newest first, padded with nulls."""

    def __init__(self, column: Column | str, count: int):
        super().__init__(column)
        self.reach = count

    def local(self, window: WindowSpec) -> Column:
        return array(
            self.column,
            *(lag(self.column, offset).over(window) for offset in range(1, self.reach))
        )

    def summary(self, series: Series) -> Column:
        tail_row = when(
            col(ROW_FROM_END_COL) <= self.reach,
            struct(ROW_FROM_END_COL, self.column.alias("value")),
        )
        return sort_array(collect_list(tail_row))["value"]

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        preceding_values = flatten(
            reverse(collect_list(summary).over(segments.rowsBetween(-self.reach, -1)))
        )
        return F.slice(
            concat(preceding_values, array_repeat(lit(None), self.reach)), 1, self.reach
        )

    def combine(self, local: Column, carry: Column) -> Column:
        row_number = col(ROW_NUMBER_COL)
        merged_values = concat(
            F.slice(local, 1, row_number), F.slice(carry, 1, self.reach - row_number)
        )
        return coalesce(when(row_number < self.reach, merged_values), local)
