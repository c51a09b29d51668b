"""Skew-tolerant joins against lookup tables with one row per key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickloom.functions.columns import as_column
from tickloom.llm.frames import ColumnsBuilder, long_array, temp_column_name

# Compressed size in storage. The in-memory hash table is many times larger.
_BROADCAST_BYTES = 1 << 18
_MAX_TASKS = 4096
_HASH_BUCKETS_PER_TASK = 16
_SALTS_PER_TASK = 2


def salted_join(
    df: DataFrame,
    key: Column | str,
    lookup: DataFrame,
    how: str = "inner",
    *,
    spread: Column | str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` on ``key`` to the first column of ``lookup``, which must have the same type and is dropped.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup table known to be small is broadcast.
    Otherwise, keys are counted first to detect skew; pass ``counted_in`` to count a cheaper DataFrame with the same
    keys. Rows with a hot key are salted by hashing ``spread``, which should vary among them, and the matching lookup
    row is replicated for each salt. Salts depend only on row values, so partitioning is stable across task retries.
    """
    key = as_column(key)
    lookup_key = temp_column_name()
    salt = temp_column_name()
    lookup = lookup.toDF(lookup_key, *lookup.columns[1:])
    condition = key == col(lookup_key)
    if _is_broadcastable(lookup):
        return df.join(broadcast(lookup), condition, how).drop(lookup_key)
    if salt_count := _estimate_salt_counts(
        df if counted_in is None else counted_in, key
    ):
        lookup = lookup.withColumn(
            salt, explode(sequence(lit(0), salt_count(col(lookup_key)) - 1))
        )
        condition &= pmod(xxhash64(spread), salt_count(key)) == col(salt)
    # Semi and anti joins only need the lookup keys, so use a shuffle hash join to avoid sorting the left side.
    lookup = (
        lookup.hint("shuffle_hash") if how in ("left_semi", "left_anti") else lookup
    )
    return df.join(lookup, condition, how).drop(lookup_key, salt)


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: ColumnsBuilder,
    *,
    spread: Column | str | None = None,
) -> DataFrame:
    """Add columns built from the ``lookup`` row whose first column equals ``key``, or from null if none matches.

    The join is null-safe. If the keys may be skewed, pass ``spread`` as for :func:`salted_join`.
    """
    name = temp_column_name()
    lookup_row = col(name)
    packed = lookup.select(struct("*").alias(name))
    lookup_key = lookup_row[lookup.columns[0]]
    if spread is None:
        joined = df.join(packed, key.eqNullSafe(lookup_key), "left")
    else:
        # Wrapping the keys in arrays makes the comparison null-safe.
        joined = salted_join(
            df,
            array(key),
            packed.select(array(lookup_key), name),
            "left",
            spread=spread,
        )
    return joined.withColumns(dict(build_columns(lookup_row))).drop(name)


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= min(
        threshold, _BROADCAST_BYTES
    )


def _estimate_salt_counts(
    df: DataFrame, key: Column
) -> Callable[[Column], Column] | None:
    """Return a function mapping a key to its number of salts, or None if no key needs salting.

    Keys are counted in a bounded number of hash buckets, so only counts are shuffled and collected. Keys that share a
    bucket with a hot key are also salted, which grows the lookup side by at most a quarter.
    """
    num_tasks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS
    )
    salt_counts = [1] * (num_tasks * _HASH_BUCKETS_PER_TASK)

    def hash_to_bucket(column: Column) -> Column:
        return pmod(xxhash64(column), lit(len(salt_counts))).cast("int")

    bucket_counts = dict(df.groupBy(hash_to_bucket(key)).count().collect())
    rows_per_salt = sum(bucket_counts.values()) // (num_tasks * _SALTS_PER_TASK) + 1
    for bucket, count in bucket_counts.items():
        salt_counts[bucket] = (count - 1) // rows_per_salt + 1
    return (
        (lambda column: long_array(salt_counts)[hash_to_bucket(column)])
        if max(salt_counts) > 1
        else None
    )
