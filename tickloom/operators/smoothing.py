"""Exponential moving averages (EMAs) for the MACD.

Each EMA depends on its own previous value, which no window function can express. Spark therefore sorts the
segments and attaches the initial EMAs to the starting row of each, and NumPy evaluates the recurrence over the
sorted rows, one Arrow batch at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.operators.series import (
    ALL_ROWS,
    ROW_NUMBER_COL,
    ROW_FROM_END_COL,
    Measure,
    Series,
)

# An EMA of span s has the smoothing factor alpha = 2 / (s + 1). The signal line is the span-9 EMA of the MACD.
EMA_COLUMNS = ("ema12", "ema26", "signal")
_FAST, _SLOW, _SIGNAL = (2 / (span + 1) for span in (12, 26, 9))


def with_macd(series: Series, columns: Sequence[Column | str]) -> DataFrame:
    """Select ``columns`` and add the ``EMA_COLUMNS``, ``macd`` and ``histogram`` computed from ``current_price``.

    The series must already have a ``start`` column computed by :class:`InitialEmas`.
    """
    df = series.sorted_rows().select(
        col("current_price").alias("_price"), "start", *columns
    )
    schema = StructType(
        [*df.schema[2:], *(StructField(name, DoubleType()) for name in EMA_COLUMNS)]
    )
    macd = col("ema12") - col("ema26")
    return df.mapInArrow(_smooth_batches, schema).withColumns(
        {"macd": macd, "histogram": macd - col("signal")}
    )


class InitialEmas(Measure):
    """The EMA values for the first row of each segment; null for other rows.

    The recurrence is linear, so the EMAs at the end of a segment equal the incoming EMAs decayed over its length, plus
    each price's contribution decayed over the remaining rows. This propagates them exactly across segment boundaries.

    To resume an earlier series, provide its final EMAs as ``saved`` in one row, and set ``is_new`` to true in the
    rows that follow it.
    """

    reach = ALL_ROWS

    def __init__(self, saved: Column | None = None, is_new: Column | None = None):
        self.unknown = lit(None).cast(
            StructType([StructField(name, DoubleType()) for name in EMA_COLUMNS])
        )
        self.saved = self.unknown if saved is None else saved
        self.is_new = lit(True) if is_new is None else is_new
        self.price = col("current_price")

    def local(self, window: WindowSpec) -> Column:
        return coalesce(
            self.saved, when(row_number().over(window) == 1, _seed_emas(self.price))
        )

    def summary(self, series: Series) -> Column:
        contribution = _ema_struct(
            _FAST * self.price,
            _SLOW * self.price,
            _SIGNAL * (_FAST - _SLOW) * self.price,
        )
        decayed = _decay_emas(
            coalesce(self.saved, when(self.is_new, contribution)),
            col(ROW_FROM_END_COL) - 1,
        )
        return struct(
            count("*").alias("rows"),
            max_by(self.price, ROW_FROM_END_COL).alias("first_price"),
            bool_or(self.saved.isNotNull()).alias("starts_anew"),
            _ema_struct(*map(F.sum, decayed)).alias("added"),
        )

    def carry(self, summary: Column, segments: WindowSpec) -> Column:
        def merge_segment(before: Column, segment: Column) -> Column:
            decayed = _decay_emas(
                coalesce(before, _seed_emas(segment["first_price"])), segment["rows"]
            )
            updated = _ema_struct(
                *(
                    value + segment["added"][name]
                    for value, name in zip(decayed, EMA_COLUMNS)
                )
            )
            return when(segment["starts_anew"], segment["added"]).otherwise(updated)

        preceding_summaries = collect_list(summary).over(
            segments.rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregate(preceding_summaries, self.unknown, merge_segment)

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(
            self.saved,
            when(col(ROW_NUMBER_COL) == 1, _update_emas(carry, self.price)),
            local,
        )


def _decay_emas(emas: Column, steps: Column) -> list[Column]:
    """Decay the EMAs as if they had been updated with a price of zero ``steps`` times."""
    fast, slow, signal = (emas[name] for name in EMA_COLUMNS)
    decay = {alpha: F.pow(1 - alpha, steps) for alpha in (_FAST, _SLOW, _SIGNAL)}

    def signal_coefficient(alpha: float) -> Column:
        return (decay[alpha] - decay[_SIGNAL]) * (
            _SIGNAL * (1 - alpha) / (_SIGNAL - alpha)
        )

    macd_contribution = fast * signal_coefficient(_FAST) - slow * signal_coefficient(
        _SLOW
    )
    return [
        fast * decay[_FAST],
        slow * decay[_SLOW],
        signal * decay[_SIGNAL] + macd_contribution,
    ]


def _ema_struct(*values: Column) -> Column:
    return struct(*(value.alias(name) for value, name in zip(values, EMA_COLUMNS)))


def _seed_emas(price: Column) -> Column:
    return _ema_struct(price, price, lit(0.0))


def _update_emas(before: Column, price: Column) -> Column:
    fast, slow, signal = (before[name] for name in EMA_COLUMNS)
    fast = fast + _FAST * (price - fast)
    slow = slow + _SLOW * (price - slow)
    return when(
        before.isNotNull(),
        _ema_struct(fast, slow, signal + _SIGNAL * (fast - slow - signal)),
    )


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_emas = dict.fromkeys(EMA_COLUMNS, 0.0)

    def compute_ema(
        batch: pa.RecordBatch, name: str, values: np.ndarray, alpha: float
    ) -> np.ndarray:
        reset_values = (
            batch["start"]
            .flatten()[EMA_COLUMNS.index(name)]
            .to_numpy(zero_copy_only=False)
        )
        ema = exponential_moving_average(
            values, alpha, reset_values, before=last_emas[name]
        )
        last_emas[name] = ema[-1]
        return ema

    for batch in filter(len, batches):
        prices = batch["_price"].to_numpy()
        fast = compute_ema(batch, "ema12", prices, _FAST)
        slow = compute_ema(batch, "ema26", prices, _SLOW)
        signal = compute_ema(batch, "signal", fast - slow, _SIGNAL)
        yield pa.record_batch(
            [*batch.columns[2:], fast, slow, signal],
            [*batch.column_names[2:], *EMA_COLUMNS],
        )


def exponential_moving_average(
    values: np.ndarray, alpha: float, reset_values: np.ndarray, before: float
) -> np.ndarray:
    """Continue the EMA from its previous value ``before``, resetting it wherever ``reset_values`` is not NaN.

    This is a prefix scan: each pass doubles the number of preceding values included in each average.
    """
    no_reset = np.isnan(reset_values)
    decay = np.append(0.0, np.where(no_reset, 1 - alpha, 0.0))
    ema = np.append(before, np.where(no_reset, alpha * values, reset_values))
    for offset in (2**power for power in range(len(values).bit_length())):
        ema[offset:] += decay[offset:] * ema[:-offset]
        decay[offset:] *= decay[:-offset]
    return ema[1:]
