"""Tests for series measures against plain Python reference implementations, with and without segmentation."""

import random
import statistics
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import to_pandas
from tickloom.operators import measures, segments
from tickloom.operators.segments import MAX_SERIES_ROWS, SEGMENT_COL
from tickloom.operators.series import Series
from tickloom.operators.smoothing import EMA_COLUMNS, InitialEmas, with_macd
from tickloom.session import configured


@pytest.fixture(scope="module")
def values() -> dict[str, list[float | None]]:
    rng = random.Random(1)
    lengths = {"long": 300, "longer": 400, "short": 3, "single": 1}
    values = {
        key: [rng.choice([None, *[rng.uniform(-9, 9)] * 4]) for _ in range(n)]
        for key, n in lengths.items()
    }
    values["long"][:60] = values["long"][100:160] = [None] * 60
    return values


def make_series(spark, values) -> Series:
    rows = [
        {"symbol": key, "step": i, "x": x}
        for key, xs in values.items()
        for i, x in enumerate(xs)
    ]
    random.Random(2).shuffle(rows)
    return Series.of(spark.createDataFrame(pa.Table.from_pylist(rows)), ["step"])


def expected_window_values(xs: list[float | None], index: int) -> dict:
    non_null = [x for x in xs[: index + 1] if x is not None]
    preceding_non_null = [x for x in xs[:index] if x is not None]
    return {
        "position": index + 1,
        "length": len(xs),
        "first": xs[0],
        "previous": xs[index - 1] if index else None,
        "next": xs[index + 1] if index + 1 < len(xs) else None,
        "last_known": preceding_non_null[-1] if preceding_non_null else None,
        "sum": pytest.approx(sum(non_null)) if non_null else None,
        "max": max(non_null, default=None),
        "recent": (xs[index::-1] + [None] * 12)[:12],
        "count": len(non_null),
        "squares": (
            pytest.approx(statistics.pvariance(non_null) * len(non_null))
            if non_null
            else None
        ),
    }


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("segment_rows, partitions", [(10_000, 8), (50, 8), (1, 100)])
def test_measures_match_python_reference(
    spark, values, segment_rows, partitions, backward
):
    with configured(
        spark,
        {MAX_SERIES_ROWS: segment_rows, "spark.sql.shuffle.partitions": partitions},
    ):
        series = make_series(spark, values)
    assert (series.cuts is None) == (segment_rows == 10_000)

    measured = (series.reversed() if backward else series).measure(
        position=measures.RowNumber(),
        length=measures.RowCount(),
        first=measures.First("x"),
        previous=measures.Lag("x"),
        next=measures.Lead("x"),
        last_known=measures.LastNonNull("x"),
        sum=measures.RunningSum("x"),
        max=measures.RunningMax("x"),
        recent=measures.RecentValues("x", 12),
        spread=measures.RunningMoments("x"),
    )
    rows = (
        measured.assign(count=col("spread.n"), squares=col("spread.squares"))
        .rows.toArrow()
        .to_pylist()
    )

    assert len(rows) == sum(map(len, values.values()))
    for row in rows:
        xs, index = values[row["symbol"]], row["step"]
        expected = (
            expected_window_values(xs[::-1], len(xs) - 1 - index)
            if backward
            else expected_window_values(xs, index)
        )
        assert {name: row[name] for name in expected} == expected


@pytest.mark.usefixtures("as_at_scale")
def test_measures_skip_segments_emptied_by_filter(spark, values):
    non_null_series = make_series(spark, values).where(col("x").isNotNull())
    measured = non_null_series.measure(
        position=measures.RowNumber(), previous=measures.Lag("x")
    )
    result = to_pandas(measured.rows, "symbol", "step")

    assert (
        result.position.tolist() == (result.groupby("symbol").cumcount() + 1).tolist()
    )
    pd.testing.assert_series_equal(
        result.previous, result.groupby("symbol").x.shift(), check_names=False
    )


@pytest.mark.parametrize(
    "length, max_rows, batch_rows",
    [
        (50_000, 100_000, 10_000),
        (50_000, 32_000, 10_000),
        (9_000, 2_500, 64),
        (1_500, 60, 777),
    ],
)
def test_emas_match_recursive_formula(spark, length, max_rows, batch_rows):
    prices = {
        "a": np.random.default_rng(0).normal(0, 100, length).tolist(),
        "b": [1.0, 5.0],
        "c": [2.0],
    }
    with configured(
        spark,
        {
            MAX_SERIES_ROWS: max_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        },
    ):
        series = make_series(spark, prices).assign(current_price=col("x"))
        result = to_pandas(
            with_macd(series.measure(start=InitialEmas()), ["symbol", "step"]),
            "symbol",
            "step",
        )

    def ema(values, span: int) -> np.ndarray:
        return np.array(
            list(
                accumulate(
                    values, lambda acc, value: acc + 2 / (span + 1) * (value - acc)
                )
            )
        )

    assert (series.cuts is None) == (max_rows == 100_000)
    for symbol, group in result.groupby("symbol"):
        fast = ema(prices[symbol], 12)
        slow = ema(prices[symbol], 26)
        np.testing.assert_allclose(
            group[list(EMA_COLUMNS)].T, [fast, slow, ema(fast - slow, 9)], atol=1e-9
        )


def test_splits_only_series_larger_than_average_partition(spark):
    def get_boundaries(hot_key_fraction: float):
        symbol_expr = f"if(id % 100 < {100 * hot_key_fraction}, 'BUSY', string(id % 1000)) AS symbol"
        return Series.of(
            spark.range(3_000_000).selectExpr("id", symbol_expr), ["id"]
        ).cuts

    assert get_boundaries(0.08) is None
    assert all("BUSY" in start for start in get_boundaries(0.2).starts)


def test_sample_size_and_boundary_count_are_capped(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PROBES", 400)
    monkeypatch.setattr(segments, "MAX_CUTS", 10)
    with configured(spark, {MAX_SERIES_ROWS: 1}):
        series = Series.of(
            spark.range(5_000).selectExpr("id", "string(id % 2) AS symbol"), ["id"]
        )

    assert 0 < len(series.cuts.starts) <= 10
    assert (
        series.measure(position=measures.RowNumber())
        .rows.where("position = id DIV 2 + 1")
        .count()
        == 5_000
    )


@pytest.mark.parametrize(
    "ts",
    ["timestamp_seconds(id)", "timestamp_seconds(0)"],
    ids=["over time", "at one instant"],
)
def test_skewed_symbol_is_split_evenly(spark, ts):
    ticks = spark.range(300_000).selectExpr(
        "id AS tick_id",
        "if(id % 3 = 0, 'BUSY', string(id % 1000)) AS symbol",
        f"{ts} AS ts",
    )
    with configured(spark, {MAX_SERIES_ROWS: 5_000}):
        series = Series.of(ticks, ["ts", "tick_id"])

    sizes = to_pandas(series.rows.groupBy("symbol", SEGMENT_COL).count(), "symbol")

    assert sizes["count"].max() < 10_000
    assert not sizes[sizes.symbol != "BUSY"].symbol.duplicated().any()
