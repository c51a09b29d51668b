"""Tests for the batch operators, using small series with known results."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    price_rows,
    read_priced_rows,
    random_walk,
    read_pandas,
    to_pandas,
    collect_sorted_tuples,
)
from tickloom.operators import (
    features,
    indicators,
    reports,
    retraining,
    sequences,
    signals,
)
from tickloom.operators.segments import MAX_SERIES_ROWS
from tickloom.operators.splits import split_at_random
from tickloom.plans import catalog
from tickloom.session import configured
from tickloom.sources.datasets import read_dataset


@pytest.fixture
def steady_rise(spark):
    bars = [
        {
            "symbol": "UP",
            "ts": timestamp_at(days=i),
            "prev_close_price": 101 + 0.5 * max(i - 1, 0),
            "open_price": 101 + 0.4 * i,
            "high_price": 102 + 0.6 * i,
            "low_price": 99 + 0.3 * i,
            "current_price": 101 + 0.5 * i,
            "volume": 1e6,
        }
        for i in range(50)
    ]
    return make_df(spark, "daily_bars", bars)


def test_feature_matrix_for_linear_uptrend(steady_rise):
    matrix = to_pandas(features.build_feature_matrix(steady_rise), "bar_id")

    assert matrix.bar_id.tolist() == list(range(10, 51))
    np.testing.assert_allclose(matrix.price_change, 0.5)
    np.testing.assert_allclose(matrix.ma5, matrix.current_price - 1)
    np.testing.assert_allclose(matrix.ma10, matrix.current_price - 2.25)
    np.testing.assert_allclose(matrix.volatility5, math.sqrt(0.625))
    np.testing.assert_allclose(matrix.momentum, 2.5)
    np.testing.assert_allclose(matrix.close_open_diff, 0.1 * (matrix.bar_id - 1))


@pytest.mark.parametrize("length, train, test", [(5, 27, 4), (1, 31, 8), (9, 23, 0)])
def test_sequences_do_not_cross_train_test_boundary(steady_rise, length, train, test):
    result = to_pandas(sequences.training_sequences(steady_rise, length), "bar_id")

    assert result.part.tolist() == ["train"] * train + ["test"] * test
    open_prices = [step[1] for step in result.inputs[0]]
    np.testing.assert_allclose(
        open_prices, [101 + 0.4 * i for i in range(9, 9 + length)]
    )


def test_macd_of_long_series_matches_pandas(spark):
    prices = pd.Series(random_walk(5_000))
    with configured(spark, {MAX_SERIES_ROWS: 1_500}):
        result = to_pandas(
            indicators.macd(make_df(spark, "ticks", price_rows("A", prices))), "tick_id"
        )

    macd_line = (
        prices.ewm(span=12, adjust=False).mean()
        - prices.ewm(span=26, adjust=False).mean()
    )
    np.testing.assert_allclose(result.macd, macd_line, atol=1e-10)
    np.testing.assert_allclose(
        result.signal, macd_line.ewm(span=9, adjust=False).mean(), atol=1e-10
    )


def test_macd_propagates_extreme_spike_across_segments(spark):
    prices = random_walk(4_000)
    ticks = make_df(
        spark, "ticks", price_rows("A", [*prices[:100], 1e60, *prices[100:]])
    )
    with configured(spark, {MAX_SERIES_ROWS: 500}):
        segmented_macd = indicators.macd(ticks)

    assert_same_rows(segmented_macd, indicators.macd(ticks))


def test_rsi_for_falling_flat_and_rising_prices(spark):
    series = {
        "down": range(30, 15, -1),
        "flat": [0.1] * 15,
        "up": [0.1 * n for n in range(1, 16)],
    }
    ticks = make_df(
        spark,
        "ticks",
        [
            row
            for symbol, prices in series.items()
            for row in price_rows(symbol, prices)
        ],
    )

    assert collect_sorted_tuples(
        indicators.compute_rsi(ticks).dropna(), "symbol", "rsi_14"
    ) == [("down", 0), ("flat", 50), ("up", 100)]


def test_rolling_stddev_is_exactly_zero_after_spike_leaves_window(spark):
    ticks = make_df(spark, "ticks", price_rows("A", [3333.33, 1e9] + [3333.33] * 12))

    result = to_pandas(indicators.compute_rolling_stats(ticks), "tick_id")

    assert result.window_ticks.tolist() == [1, 2, 3, 4, 5] + [6] * 9
    assert result.std_5min[7:].tolist() == [0.0] * 7


def test_move_equal_to_threshold_is_not_significant(spark):
    ticks = make_df(spark, "ticks", price_rows("A", [200, 201, 0, None, 400, 300]))

    assert collect_sorted_tuples(
        indicators.find_significant_moves(ticks), "tick_id", "direction"
    ) == [(5, "UP"), (6, "DOWN")]
    assert collect_sorted_tuples(
        indicators.find_significant_moves(ticks, threshold_pct=25), "tick_id"
    ) == [(5,)]


def test_recommendation_text_and_thresholds(spark):
    cases = {
        ("NEW", 105.0): "BUY - STRONG (5.00% upside predicted, 0.0% confidence)",
        ("NEW", 104.0): "BUY - MODERATE (4.00% upside predicted, 0.0% confidence)",
        (
            "NEW",
            98.0,
        ): "HOLD - Price expected to remain stable (-2.00%, 0.0% confidence)",
        ("NEW", 97.0): "SELL - MODERATE (3.00% downside predicted, 0.0% confidence)",
        ("NEW", 2000.0): "BUY - STRONG (1900.00% upside predicted, 0.0% confidence)",
        ("SURE", 101.0): "BUY - MODERATE (1.00% upside predicted, 100.0% confidence)",
        ("SURE", 98.5): "SELL - STRONG (1.50% downside predicted, 100.0% confidence)",
        ("SURE", math.nan): "HOLD - Insufficient data",
    }
    rows = [
        {
            "symbol": s,
            "ts": timestamp_at(),
            "actual_price": 100.0,
            "predicted_price": price,
        }
        for s, price in cases
    ]
    forecasts = make_df(spark, "prediction_log", rows)
    metrics = make_df(
        spark,
        "metrics_log",
        [
            {
                "symbol": "SURE",
                "ts": timestamp_at(),
                "r2": 1.0,
                "prediction_accuracy": 1.0,
            }
        ],
    )

    default_result = to_pandas(
        signals.build_recommendations(forecasts, metrics), "prediction_id"
    )
    high_threshold_result = to_pandas(
        signals.build_recommendations(forecasts, metrics, base_threshold_pct=10),
        "prediction_id",
    )

    assert default_result.recommendation.tolist() == list(cases.values())
    assert high_threshold_result.threshold.tolist() == [11.5] * 5 + [10.0] * 3


def test_dashboard_header_ignores_rows_after_as_of_time(spark):
    listings = make_df(spark, "listings", [{"symbol": "A", "company_name": "Acme"}])
    ticks = make_df(
        spark, "ticks", price_rows("A", [100, 110, 55], step=timedelta(days=1))
    )
    metrics = make_df(
        spark,
        "metrics_log",
        [
            {
                "symbol": "A",
                "ts": timestamp_at(days=2),
                "r2": 1.0,
                "prediction_accuracy": 0.5,
            }
        ],
    )
    columns = ("label", "current_price", "prev_close", "change_pct", "confidence")

    latest_header, earlier_header = (
        reports.build_dashboard_header(listings, ticks, metrics, as_of)
        for as_of in (None, timestamp_at(days=1))
    )

    assert collect_sorted_tuples(latest_header, *columns) == [
        ("A - Acme", 55, 110, -50, 75)
    ]
    assert collect_sorted_tuples(earlier_header, *columns) == [
        ("A - Acme", 110, 100, 10, 0)
    ]


def test_unknown_symbol_has_empty_history(spark, odd):
    assert catalog()["symbol_history"](spark, odd, "no' such").isEmpty()


@pytest.mark.parametrize("segment_rows, partitions", [(10_000, 8), (40, 8), (2, 50)])
def test_retraining_schedule_with_custom_triggers_matches_sequential_replay(
    spark, segment_rows, partitions
):
    triggers = retraining.RetrainingTriggers(
        new_points=9, max_age_minutes=10, min_new_points=2
    )
    minutes = (
        np.random.default_rng(5).choice([0, 0, 1, 1, 2, 10], 600).cumsum().tolist()
    )
    ticks = make_df(
        spark,
        "ticks",
        [
            {"symbol": "A", "ts": timestamp_at(minutes=m), "current_price": 1.0}
            for m in minutes
        ],
    )
    expected = [(1, 9, "initial")]
    for tick_id in range(10, 601):
        training_no, last_id, _ = expected[-1]
        if tick_id - last_id == 9:
            expected.append((training_no + 1, tick_id, "new_data"))
        elif (
            tick_id - last_id >= 2 and minutes[tick_id - 1] - minutes[last_id - 1] >= 10
        ):
            expected.append((training_no + 1, tick_id, "age"))

    with configured(
        spark,
        {MAX_SERIES_ROWS: segment_rows, "spark.sql.shuffle.partitions": partitions},
    ):
        schedule = retraining.replay_triggers(ticks, triggers)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert (
            collect_sorted_tuples(schedule, "training_no", "tick_id", "reason")
            == expected
        )


def test_random_holdout_samples_20_percent_per_symbol_without_time_bias(
    spark, data_dir
):
    ticks = read_priced_rows(data_dir, "ticks")[["tick_id"]].merge(
        to_pandas(catalog()["random_holdout"](spark, data_dir), "tick_id"),
        how="left",
        validate="1:1",
    )

    by_symbol = ticks.groupby("symbol", dropna=False)
    assert (ticks.symbol_ticks == by_symbol.tick_id.transform("size")).all()
    assert (by_symbol.is_test.sum() == np.ceil(by_symbol.size() / 5)).all()
    pooled = ticks.assign(early=by_symbol.cumcount() < ticks.symbol_ticks // 2).query(
        "symbol_ticks >= 30"
    )
    assert np.ptp(pooled.groupby("early").is_test.mean()) < 4 / math.sqrt(len(pooled))


def test_random_holdout_depends_only_on_seed(spark, odd):
    ticks = read_dataset(spark, odd, "ticks")

    def collect_holdout_ids(df, seed):
        return collect_sorted_tuples(
            split_at_random(df, "tick_id", seed).where("is_test"), "tick_id"
        )

    baseline_ids = collect_holdout_ids(ticks, 42)
    with configured(spark, {MAX_SERIES_ROWS: 20}):
        assert collect_holdout_ids(ticks.repartition(5), 42) == baseline_ids
    assert collect_holdout_ids(ticks, 43) != baseline_ids


def assert_quantiles(values: pd.Series, estimates: list[float]) -> None:
    assert estimates == sorted(estimates)
    for probability, estimate in zip((0.5, 0.95, 0.99), estimates):
        assert estimate in values.to_numpy()
        assert (values < estimate).mean() <= probability + 0.01
        assert (values <= estimate).mean() >= probability - 0.01


@pytest.mark.usefixtures("as_at_scale")
def test_move_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    ticks = read_priced_rows(data_dir, "ticks")
    prev_price = ticks.groupby("symbol").current_price.shift()
    moves_by_symbol = (
        ((ticks.current_price - prev_price) / prev_price * 100)
        .abs()
        .dropna()
        .groupby(ticks.symbol)
    )

    result = to_pandas(catalog()["move_quantiles"](spark, data_dir), "symbol")

    for row, (symbol, abs_moves) in zip(
        result.itertuples(), moves_by_symbol, strict=True
    ):
        assert (row.symbol, row.moves, row.over_threshold) == (
            symbol,
            len(abs_moves),
            (abs_moves > 0.5).sum(),
        )
        assert_quantiles(abs_moves, [row.p50, row.p95, row.p99])


def test_latency_percentiles_have_rank_error_within_one_percent(spark, data_dir):
    log = read_pandas(data_dir, "prediction_log")
    latency_by_hour = (
        (log.made_at - log.ts) // pd.Timedelta(microseconds=1) / 1000
    ).groupby(log.ts.dt.floor("h"))

    result = to_pandas(catalog()["scoring_latency"](spark, data_dir), "hour_start")

    for row, (hour, latency) in zip(result.itertuples(), latency_by_hour, strict=True):
        assert (row.hour_start, row.predictions) == (hour, len(latency))
        assert (row.within_target, row.max_ms) == ((latency < 500).sum(), latency.max())
        assert_quantiles(latency, [row.p50_ms, row.p95_ms, row.p99_ms])
