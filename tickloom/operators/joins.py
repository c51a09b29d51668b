"""Equi-joins and as-of joins that tolerate data skew across symbols."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickloom.operators.measures import LastNonNull
from tickloom.operators.series import Series
from tickloom.session import materialize

MAX_TILE_ROWS = "spark.tickloom.maxJoinTileRows"


def lookup_join(
    rows: DataFrame,
    entries: DataFrame,
    key: Sequence[str] = ("symbol",),
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to the lookup table ``entries`` on ``key``.

    The lookup table grows with the number of symbols, so Spark broadcasts it only if it is small enough. Otherwise
    adaptive query execution (AQE) splits skewed partitions, but only if the join does not share its partitioning with
    an upstream or downstream aggregate or window. Null-safe equality gives the join its own partitioning.
    """
    key_aliases = {name: f"_entry_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(entries.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str, key: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting join keys that are skewed on either or both sides.

    Rows of a skewed key are hashed by ID into buckets of about ``MAX_TILE_ROWS`` rows, and each left/right bucket pair
    is joined as a separate tile. AQE is not enough: it detects skew by input size, and here it is the output that grows.
    """
    max_tile_rows = int(left.sparkSession.conf.get(MAX_TILE_ROWS, "4096"))
    tagged_keys = left.select(*key, lit("left").alias("_side")).union(
        right.select(*key, lit("right"))
    )

    def count_buckets(side: str) -> Column:
        return greatest(
            ceil(count_if(col("_side") == side) / max_tile_rows), lit(1)
        ).alias(f"_{side}")

    skewed_keys = (
        tagged_keys.groupBy(*key)
        .agg(count_buckets("left"), count_buckets("right"))
        .where("_left > 1 OR _right > 1")
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(key))
    skewed_keys = materialize(skewed_keys)

    def salt_and_replicate(
        df: DataFrame, row_id: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(name, lit(1)) for name in (salt_col, other_salt_col)
        )
        salted = lookup_join(df, skewed_keys, key).withColumn(
            salt_col, pmod(xxhash64(row_id), num_buckets)
        )
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), num_other_buckets - 1))
        )

    # An explicit partition count stops AQE from coalescing tiles, however small their input.
    salted_key = [*key, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = salt_and_replicate(left, left_id, "_left", "_right").repartition(
        num_partitions, *salted_key
    )
    right = salt_and_replicate(right, right_id, "_right", "_left").repartition(
        num_partitions, *salted_key
    )
    return left.join(right.hint("merge"), salted_key).drop("_left", "_right")


def as_of(
    rows: DataFrame, row_id: str, entries: DataFrame, entry_id: str, **values: Column
) -> DataFrame:
    """Add ``values`` from the symbol's latest entry at or before each row's ``ts``, or nulls if there is no match.

    Timestamp ties are broken by the highest entry ID.
    """
    return _attach_nearest_entry(
        _interleave(rows, row_id, entries, entry_id, values), rows.columns
    )


def forward_as_of_join(
    rows: DataFrame, row_id: str, entries: DataFrame, entry_id: str, **values: Column
) -> DataFrame:
    """Add ``values`` from the symbol's first entry strictly after each row's ``ts``, or nulls if there is no match.

    Timestamp ties are broken by the lowest entry ID.
    """
    return _attach_nearest_entry(
        _interleave(rows, row_id, entries, entry_id, values).reversed(), rows.columns
    )


def _interleave(
    rows: DataFrame,
    row_id: str,
    entries: DataFrame,
    entry_id: str,
    values: dict[str, Column],
) -> Series:
    """Union both sides into one ordered series to avoid a range join. Entries sort first when timestamps tie."""
    payload = struct(*(value.alias(name) for name, value in values.items()))
    entries = entries.select(
        "symbol",
        "ts",
        lit(False).alias("_is_row"),
        col(entry_id).alias("_id"),
        payload.alias("_entry"),
    )
    rows = rows.withColumns({"_is_row": lit(True), "_id": col(row_id)})
    return Series.of(
        rows.unionByName(entries, allowMissingColumns=True), ["ts", "_is_row", "_id"]
    )


def _attach_nearest_entry(series: Series, columns: Sequence[str]) -> DataFrame:
    return (
        series.measure(_nearest=LastNonNull("_entry"))
        .rows.where("_is_row")
        .select(*columns, "_nearest.*")
    )
