"""Predefined queries. Each takes a SparkSession and a directory of input datasets, and returns a DataFrame.

Queries that write tables use a new directory under the cluster's checkpoint directory, and streaming queries run
until all available input is processed. To persist tables across runs, call the underlying jobs with your own
directory. Each query with exact results has a DuckDB SQL file of the same name, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    collection,
    dashboard,
    features,
    files,
    indicators,
    live,
    monitoring,
    quality,
    signals,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    collection,
    files,
    quality,
    features,
    indicators,
    training,
    signals,
    monitoring,
    dashboard,
    live,
)


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions defined in the subpackages), keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
