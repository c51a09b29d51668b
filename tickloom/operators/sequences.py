"""Build input sequences for a sequence model from feature rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, reverse, when

from tickloom.defaults import MIN_NEW_ROWS, MIN_TRAINING_ROWS, SEQUENCE_LENGTH
from tickloom.operators.bars import COMBINED_BAR_ORDER, union_bars
from tickloom.operators.features import MODEL_FEATURES, build_bar_samples
from tickloom.operators.measures import RecentValues
from tickloom.operators.series import Measure, Series
from tickloom.operators.splits import (
    TEST,
    train_split_size,
    with_position_and_length,
    split_by_time,
    two_way_part,
)
from tickloom.operators.tally import count_rows_per_symbol


def with_sequence_inputs(
    samples: Series,
    length: int,
    features: Sequence[Column | str] = MODEL_FEATURES,
    **measures: Measure
) -> Series:
    """Add ``inputs``, the features of the previous ``length`` samples (oldest first), and any extra ``measures``."""
    samples = samples.assign(step=array(*features)).measure(
        inputs=RecentValues("step", length + 1), **measures
    )
    return samples.assign(inputs=reverse(F.slice("inputs", 2, length)))


def position_in_split() -> Column:
    """Return a sample's 1-based position within the test split, or within all rows before the test split."""
    offset = when(col("part") == TEST, train_split_size(col("length"))).otherwise(0)
    return col("position") - offset


def training_sequences(bars: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Split each symbol's samples chronologically, then build sequences that never cross the train/test boundary."""
    sequences = with_sequence_inputs(
        split_by_time(build_bar_samples(bars)), length
    ).where(position_in_split() > length)
    return sequences.rows.select(
        "bar_id", "symbol", "part", "inputs", col("current_price").alias("target")
    )


def build_update_sequences(
    history: DataFrame,
    updates: DataFrame,
    length: int = SEQUENCE_LENGTH,
    min_sequences: int = MIN_NEW_ROWS,
) -> DataFrame:
    """Build sequences over history and updates, then split them, so no rows are lost at the train/test boundary."""
    sequence_no = col("position") - length
    sequence_count = col("length") - length
    sequences = with_sequence_inputs(
        with_position_and_length(
            build_bar_samples(union_bars(history, updates), COMBINED_BAR_ORDER)
        ),
        length,
    )
    return sequences.where(
        (sequence_no > 0) & (sequence_count >= min_sequences)
    ).rows.select(
        "symbol",
        sequence_no.alias("sequence_no"),
        "ts",
        two_way_part(sequence_no, sequence_count).alias("part"),
        "inputs",
        col("current_price").alias("target"),
    )


def check_eligibility(
    history: DataFrame, updates: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Check whether each symbol has enough bars to train, evaluate and update a model."""
    counts = count_rows_per_symbol(
        bars=history, new_rows=updates, samples=build_bar_samples(history).rows
    )
    train_size = train_split_size(col("samples"))
    test_sequences = greatest(col("samples") - train_size - length, lit(0))
    can_train = col("bars") >= MIN_TRAINING_ROWS
    return counts.withColumns(
        {
            "train_sequences": greatest(train_size - length, lit(0)),
            "test_sequences": test_sequences,
            "can_train": can_train,
            "can_evaluate": can_train & (test_sequences >= 1),
            "can_update": can_train & (col("new_rows") >= MIN_NEW_ROWS),
        }
    )
