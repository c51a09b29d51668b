"""Split each symbol's rows into train, validation and test sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from tickloom.defaults import SEED
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.operators.measures import RowCount, RowNumber
from tickloom.operators.series import Series

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def train_split_size(row_count: Column) -> Column:
    """Return the number of rows left after holding out 20% of ``row_count``, with the holdout rounded up."""
    return floor(row_count * 4 / 5)


def with_position_and_length(series: Series) -> Series:
    """Add each row's ``position`` and the ``length`` of its series."""
    return series.measure(position=RowNumber(), length=RowCount())


def assign_sequential_ids(
    df: DataFrame, order: Sequence[str], id_column: str, last: int = 0
) -> DataFrame:
    """Set ``id_column`` to consecutive IDs starting at ``last + 1``, ordered globally by ``order``."""
    # Spark optimizes a plain literal out of the window key but not the repartition key, causing a second shuffle.
    keyed = df.withColumn("_all", with_pushdown_barrier(lit(0)))
    series = Series.of(keyed, order, key=["_all"]).measure(_position=RowNumber())
    return series.rows.withColumn(id_column, col("_position") + last).select(
        *dict.fromkeys([*df.columns, id_column])
    )


def two_way_part(position: Column, length: Column) -> Column:
    """Label the last 20% of a series as test and the rest as train."""
    return when(position > train_split_size(length), TEST).otherwise(TRAIN)


def three_way_part(position: Column, length: Column) -> Column:
    """Label the last 20% of a series as test, the last 20% of the remainder as validation and the rest as train."""
    train_val_size = train_split_size(length)
    return (
        when(position > train_val_size, TEST)
        .when(position > train_split_size(train_val_size), VALIDATION)
        .otherwise(TRAIN)
    )


def split_by_time(series: Series, validation: bool = False) -> Series:
    """Number the rows and add the split label ``part``, so that evaluation rows always follow training rows."""
    label_split = three_way_part if validation else two_way_part
    return with_position_and_length(series).assign(
        part=label_split(col("position"), col("length"))
    )


def split_at_random(
    df: DataFrame, id_column: str, seed: int = SEED, like: DataFrame | None = None
) -> DataFrame:
    """Flag exactly 20% of each symbol's rows, rounded up, as ``is_test``, and add the symbol's row count as ``length``.

    Rows are ranked by a hash of their ID and the seed, so the split is deterministic across clusters and task
    retries. See :meth:`Series.of` for ``like``.
    """
    hash_col = {"_draw": xxhash64(lit(seed), id_column)}
    randomized = Series.of(
        df.withColumns(hash_col),
        ["_draw", id_column],
        like=(like or df).withColumns(hash_col),
    )
    return split_by_time(randomized).rows.select(
        *df.columns, "length", (col("part") == TEST).alias("is_test")
    )
