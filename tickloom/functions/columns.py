"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any value is null."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown, which would re-evaluate it in every filter."""
    return explode(array(expr))
