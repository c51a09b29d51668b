"""DataFrame helpers that handle null or duplicate ids and avoid column name collisions."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.columns import as_column, with_pushdown_barrier

IDENTITY_KEY_TYPE = "struct<id: long, mark: long>"

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]

_NULL_ID_SENTINEL = 2**63 - 1


def identity_key(row_id: Column | str, content: Column | str) -> Column:
    """Build a non-null join key that sorts by id (nulls last) and disambiguates duplicate ids by content hash."""
    non_null_id = coalesce(as_column(row_id).cast("long"), lit(_NULL_ID_SENTINEL))
    return struct(non_null_id.alias("id"), xxhash64(content).alias("mark"))


def document_identity_key() -> Column:
    """Return the :func:`identity_key` of a document."""
    return identity_key("doc_id", "text")


def component_columns(leader: Column, row_id: Column) -> list[Column]:
    """Build ``component_id`` and ``kept`` from ``leader``, the component's smallest key (null for a singleton)."""
    component = when(leader["id"] < _NULL_ID_SENTINEL, leader["id"]).otherwise(
        row_id.cast("long")
    )
    return [component.alias("component_id"), component.eqNullSafe(row_id).alias("kept")]


def uniform(seed: int, *values: Column | str) -> Column:
    """Hash ``seed`` and ``values`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def derive(df: DataFrame, value: Column, build_columns: ColumnsBuilder) -> DataFrame:
    """Add the columns that ``build_columns`` derives from an expensive ``value``, evaluating it once per row."""
    name = temp_column_name()
    return (
        df.withColumn(name, with_pushdown_barrier(value))
        .withColumns(dict(build_columns(col(name))))
        .drop(name)
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array from a single string literal, so long arrays do not bloat the query plan."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def total(df: DataFrame, value: Column | str) -> int:
    """Return the sum of an integer column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(value)).first()[0] or 0
