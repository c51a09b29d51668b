"""Select the earliest or latest rows per key. Rows are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType


def get_latest_per_key(
    df: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = ("symbol",),
    **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``. ``aggregates`` run over the whole group and add or replace columns."""
    return _select_row_per_key(max_by, df, order, key, aggregates)


def get_earliest_per_key(
    df: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = ("symbol",),
    **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``. ``aggregates`` run over the whole group and add or replace columns."""
    return _select_row_per_key(min_by, df, order, key, aggregates)


def _select_row_per_key(
    agg_fn: Callable[[Column | str, Column | str], Column],
    df: DataFrame,
    order: Sequence[str],
    key: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in key and name not in aggregates
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if len(order) == 1 and not isinstance(df.schema[order[0]].dataType, StructType):
        # With no structs in the aggregation buffer, Spark can use hash aggregation and avoid a sort.
        return df.groupBy(*key).agg(
            *(agg_fn(name, order[0]).alias(name) for name in value_columns), *extra_aggs
        )
    aggregated = df.groupBy(*key).agg(
        agg_fn(struct(*value_columns), struct(*order)).alias("_picked"), *extra_aggs
    )
    return aggregated.select(*key, "_picked.*", *aggregates)


def get_last_n_per_key(
    df: DataFrame, n: int, order: Sequence[str], key: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the last ``n`` rows per key by ``order``, with a ``recency`` rank where 1 is the latest."""
    newest_first = Window.partitionBy(*key).orderBy(*map(desc, order))
    return df.withColumn("recency", row_number().over(newest_first)).where(
        col("recency") <= n
    )


def get_max_timestamp(df: DataFrame, column: str = "ts") -> Column:
    """Eagerly compute the maximum timestamp as a literal for predicate pushdown. It is null if ``df`` is empty."""
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))
