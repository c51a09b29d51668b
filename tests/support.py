"""Helpers for building small test inputs and comparing results."""

import itertools
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.joins import MAX_TILE_ROWS
from tickloom.operators.segments import MAX_SERIES_ROWS
from tickloom.schemas import DATASETS
from tickloom.sources.filesystem import FileSystem

START = datetime(2025, 3, 3, 15, tzinfo=UTC)

# Force the large-scale code paths: split series into segments, tile duplicate join keys and disable auto-broadcast.
LARGE_SCALE_CONF = {
    MAX_SERIES_ROWS: 7,
    MAX_TILE_ROWS: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``, a Monday morning in New York."""
    return START + timedelta(**offset)


def make_arrow_table(dataset: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a dataset's schema. IDs default to the row number; other missing values are null."""
    fields = [field.split() for field in DATASETS[dataset].split(", ")]
    schema = pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in fields})
    first_col = schema.names[0]
    rows_with_ids = [
        {first_col: row_id, **row} if first_col.endswith("_id") else row
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_df(spark: SparkSession, dataset: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a Spark DataFrame with the same schema and defaults as :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def price_rows(
    symbol: str, prices: Iterable[float | None], step: timedelta = timedelta(minutes=1)
) -> list[dict]:
    """Build price rows for one symbol at a fixed time interval."""
    return [
        {"symbol": symbol, "ts": START + i * step, "current_price": price}
        for i, price in enumerate(prices)
    ]


def bar_rows(
    symbol: str, closes: Sequence[float], seed: int = 0, first_day: int = 0
) -> list[dict]:
    """Generate internally consistent daily OHLCV bars from the given closing prices."""
    rng = np.random.default_rng(seed)
    bars = []
    for day, (prev_close, close) in enumerate(
        zip([closes[0], *closes], closes), first_day
    ):
        open_price = prev_close + rng.normal(0, 0.2)
        bars.append(
            {
                "symbol": symbol,
                "ts": timestamp_at(days=day),
                "delivered_at": timestamp_at(days=day, hours=8),
                "prev_close_price": prev_close,
                "open_price": open_price,
                "high_price": max(open_price, close) + rng.uniform(0.01, 0.5),
                "low_price": min(open_price, close) - rng.uniform(0.01, 0.5),
                "current_price": close,
                "volume": float(rng.integers(1_000, 9_000)),
            }
        )
    return bars


def random_walk(
    count: int, seed: int = 0, start: float = 100.0, deviation: float = 0.01
) -> list[float]:
    """Generate prices from a geometric random walk, rounded to cents."""
    return np.round(
        start
        * np.exp(np.random.default_rng(seed).normal(0, deviation, count).cumsum()),
        2,
    ).tolist()


def read_pandas(data_dir: str, dataset: str) -> pd.DataFrame:
    """Read a dataset into pandas without using Spark."""
    return pq.read_table(f"{data_dir}/{dataset}.parquet").to_pandas()


def read_priced_rows(data_dir: str, dataset: str) -> pd.DataFrame:
    """Read the rows with a finite, positive price, sorted by timestamp and then ID."""
    pdf = read_pandas(data_dir, dataset)
    return pdf[np.isfinite(pdf.current_price) & (pdf.current_price > 0)].sort_values(
        ["ts", pdf.columns[0]]
    )


def least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit least squares directly on the rows and return the minimum-norm weights followed by the intercept."""
    shifted = features - features[0]
    weights = np.linalg.lstsq(
        shifted - shifted.mean(0), target - target[0], rcond=1e-10
    )[0]
    return np.append(weights, target.mean() - features.mean(0) @ weights)


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas, sorted by ``sort_cols``."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns with nulls last."""
    table = (
        df.select(*columns).toArrow().sort_by([(name, "ascending") for name in columns])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


class SimulatedCrash(Exception):
    """Raised by :func:`stop_before_commit`."""


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Simulate a crash just before the ``number``-th commit, after its data is written. Assert that the job fails."""
    create_text = FileSystem.create_text
    commit_counter = itertools.count(1)

    def create_or_crash(fs: FileSystem, path: str, text: str) -> None:
        if next(commit_counter) >= number:
            raise SimulatedCrash("simulated stop")
        create_text(fs, path, text)

    with (
        mock.patch.object(FileSystem, "create_text", create_or_crash),
        pytest.raises(Exception, match="simulated stop"),
    ):
        yield


@contextmanager
def filled_when_shared(module: ModuleType) -> Iterator[list[bool]]:
    """Each time ``module`` runs concurrent actions, record whether its last cached DataFrame is fully materialized."""
    concurrently = module.concurrently
    materialized_flags = []

    def record_and_run(spark: SparkSession, *actions) -> None:
        cached_df = cached_spy.call_args.args[0]
        cache_entry = (
            spark._jsparkSession.sharedState()
            .cacheManager()
            .lookupCachedData(cached_df._jdf)
            .get()
        )
        materialized_flags.append(
            cache_entry.cachedRepresentation()
            .cacheBuilder()
            .isCachedColumnBuffersLoaded()
        )
        concurrently(spark, *actions)

    with (
        mock.patch.object(module, "cached", wraps=module.cached) as cached_spy,
        mock.patch.object(module, "concurrently", record_and_run),
    ):
        yield materialized_flags


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the datasets in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a relative and absolute ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    approx_cols = [
        field.name
        for field in actual.schema
        if field.type == pa.float64() or pa.types.is_list(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in approx_cols
    ]
    for name, left, right in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        while pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left, right = pc.list_flatten(left), pc.list_flatten(right)
        if pa.types.is_timestamp(left.type):
            right = right.cast(left.type)
        assert left.type == right.type, name
        if name in approx_cols:
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif not left.equals(right):
            mismatch = next(
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(f"{name}: {mismatch[0]!r} is not {mismatch[1]!r}")


def assert_same_rows(
    actual: DataFrame, expected: DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that two DataFrames match, using :func:`assert_same_table`."""
    assert_same_table(actual.toArrow(), expected.toArrow(), tolerance)
