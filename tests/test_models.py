"""Tests for the trainers: exact fits are compared with direct least squares, others are evaluated on holdout data."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import array, col, lit

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    timestamp_at,
    bar_rows,
    make_df,
    least_squares,
    price_rows,
    read_priced_rows,
    random_walk,
    read_pandas,
    run_sql,
    stop_before_commit,
    to_pandas,
    collect_sorted_tuples,
)
from tickloom.models import returns
from tickloom.models.descent import GradientDescent
from tickloom.models.forest import ForestTrainer
from tickloom.models.indicator import IndicatorTrainer
from tickloom.models.linear import COEFFICIENTS, LinearTrainer
from tickloom.models.scoring import TickScorer
from tickloom.models.sequence import SequenceTrainer
from tickloom.operators.bars import union_bars
from tickloom.operators.cleaning import MissingColumnsError
from tickloom.operators.monitoring import assign_model_versions
from tickloom.operators.signals import build_next_close_recommendations
from tickloom.plans import catalog
from tickloom.plans.sql import load_statements
from tickloom.schemas import BAR_INPUTS, BAR_PRICES, RUN_METRICS
from tickloom.session import configured
from tickloom.sources.datasets import read_dataset, read_datasets
from tickloom.streaming.sequence_update import SequenceUpdater


def fraction_beating_mean_baseline(
    forecasts: pd.DataFrame, target_col: str, is_train: pd.Series, is_test: pd.Series
) -> float:
    """Return the fraction of symbols with non-constant prices whose test MSE beats the training-mean baseline."""
    actual = forecasts[target_col]
    symbol = forecasts.symbol
    train_mean = actual.where(is_train).groupby(symbol).transform("mean")
    errors = (
        pd.DataFrame(
            {"model": actual - forecasts.predicted_price, "mean": actual - train_mean}
        )
        ** 2
    )
    errors = (
        errors[is_test & (actual.groupby(symbol).transform("nunique") > 1)]
        .groupby(symbol)
        .mean()
    )
    return (errors["model"] < errors["mean"]).mean()


@pytest.mark.usefixtures("as_at_scale")
def test_linear_models_match_direct_least_squares(spark, data_dir):
    bars = read_pandas(data_dir, "daily_bars").sort_values(["ts", "bar_id"])
    bars = (
        bars[np.isfinite(bars[list(BAR_PRICES)]).all(axis=1)]
        .groupby("symbol")
        .filter(lambda group: len(group) >= 30)
    )

    models = to_pandas(catalog()["train_linear_model"](spark, data_dir), "symbol")

    for (_, model), (symbol, group) in zip(
        models.iterrows(), bars.groupby("symbol"), strict=True
    ):
        inputs = group[list(BAR_INPUTS)].to_numpy()
        close = group.current_price.to_numpy()
        split = -math.ceil(len(group) / 5)
        *weights, intercept = least_squares(inputs[:split], close[:split])
        errors = (inputs @ weights + intercept - close) ** 2
        r2 = (
            1 - errors[split:].mean() / close[split:].var()
            if np.ptp(close[split:])
            else float(errors[split:].mean() < 1e-12)
        )
        expected = [
            intercept,
            *weights,
            errors[:split].mean(),
            errors[split:].mean(),
            r2,
        ]
        assert (model.symbol, model.samples) == (symbol, len(group))
        assert model[
            [*COEFFICIENTS, "train_mse", "test_mse", "test_r2"]
        ].tolist() == pytest.approx(expected, abs=1e-7)


def test_linear_trainer_skips_existing_models_unless_forced(spark, folder):
    old, new, short = (
        bar_rows(symbol, random_walk(n, n))
        for symbol, n in {"OLD": 30, "NEW": 40, "SHORT": 29}.items()
    )
    bars = make_df(spark, "daily_bars", old + new + short)
    trainer = LinearTrainer(spark, folder)
    trainer.train(make_df(spark, "daily_bars", old))

    trainer.train(bars)
    assert collect_sorted_tuples(trainer.models.read(), "symbol", "version") == [
        ("NEW", 2),
        ("OLD", 1),
    ]
    assert dict(collect_sorted_tuples(trainer.statuses.read(), "symbol", "status")) == {
        "NEW": "success",
        "OLD": "skipped",
        "SHORT": "insufficient_data",
    }

    trainer.train(bars, force=True)
    assert collect_sorted_tuples(trainer.models.read(), "symbol", "version") == [
        ("NEW", 3),
        ("OLD", 3),
    ]
    current_versions = assign_model_versions(trainer.log.read()).where("is_current")
    assert collect_sorted_tuples(current_versions, "symbol", "version") == [
        ("NEW", 2),
        ("OLD", 2),
    ]


def test_sequence_models_forecast_every_sequence_and_beat_mean_baseline(
    spark, data_dir
):
    bars = (
        read_pandas(data_dir, "daily_bars")
        .groupby("symbol")
        .filter(lambda group: len(group) >= 30)
    )
    sequences = run_sql(load_statements()["training_sequences"], data_dir).to_pandas()
    expected = bars.sort_values(["ts", "bar_id"])[["bar_id"]].merge(sequences)
    train_ids = expected[expected.part == "train"].groupby("symbol").bar_id
    is_validation = train_ids.cumcount() >= train_ids.transform("size") * 4 // 5
    expected.loc[is_validation[is_validation].index, "part"] = "validation"

    result = to_pandas(catalog()["train_sequence_model"](spark, data_dir), "bar_id")

    expected = expected.sort_values("bar_id")[["bar_id", "symbol", "part", "target"]]
    assert (
        result.drop(columns="predicted_price").values.tolist()
        == expected.values.tolist()
    )
    has_model = (result.part == "train").groupby(result.symbol).transform("any")
    assert (np.isfinite(result.predicted_price) == has_model).all()
    long_series = result.groupby("symbol").filter(lambda group: len(group) > 90)
    assert (
        fraction_beating_mean_baseline(
            long_series,
            "actual_price",
            long_series.part == "train",
            long_series.part == "test",
        )
        > 0.7
    )


def cyclic_bar_rows(count: int, symbol: str = "WAVE", first_day: int = 0) -> list[dict]:
    """Generate bars with sinusoidal prices, so each move is predictable from the previous few."""
    days = np.arange(first_day, first_day + count)
    return bar_rows(
        symbol, (100 + 3 * np.sin(days * 0.9)).tolist(), first_day=first_day
    )


def test_long_series_model_is_partition_invariant_and_beats_naive_baseline(
    spark, folder
):
    bars = make_df(spark, "daily_bars", cyclic_bar_rows(2_200))
    forecasts = SequenceTrainer(spark, f"{folder}/whole").train(bars)
    with configured(
        spark, LARGE_SCALE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    ):
        assert_same_rows(
            SequenceTrainer(spark, f"{folder}/divided").train(bars),
            forecasts,
            tolerance=1e-7,
        )

    test = to_pandas(forecasts.where("part = 'test'"), "bar_id")
    assert ((test.actual_price - test.predicted_price) ** 2).mean() < 0.05 * (
        test.actual_price.diff() ** 2
    ).mean()


def test_holdout_bars_do_not_leak_into_scaler_or_weights(spark, folder):
    bars = cyclic_bar_rows(109)
    modified_bars = bars[:-20] + [
        bar | {"current_price": 500.0, "high_price": 900.0} for bar in bars[-20:]
    ]
    first_trainer, second_trainer = (
        SequenceTrainer(spark, f"{folder}/{name}") for name in ("first", "second")
    )

    first_trainer.train(make_df(spark, "daily_bars", bars))
    second_trainer.train(make_df(spark, "daily_bars", modified_bars))

    assert (
        first_trainer.models.read().collect() == second_trainer.models.read().collect()
    )


def test_sequence_trainer_reports_status_per_symbol_and_logs_each_run(spark, folder):
    trainer = SequenceTrainer(
        spark, folder, GradientDescent(epochs=3, batch_size=8), length=4
    )
    overflow_bars = [
        bar | {"open_price": 1.7e308 - 1e306 * day}
        for day, bar in enumerate(cyclic_bar_rows(60, "HUGE"))
    ]
    bars = make_df(
        spark,
        "daily_bars",
        cyclic_bar_rows(60, "OLD")
        + cyclic_bar_rows(70, "NEW")
        + cyclic_bar_rows(29, "SHORT")
        + overflow_bars,
    )
    trainer.train(make_df(spark, "daily_bars", cyclic_bar_rows(60, "OLD")))

    trainer.train(bars)

    assert dict(collect_sorted_tuples(trainer.statuses.read(), "symbol", "status")) == {
        "HUGE": "success",
        "NEW": "success",
        "OLD": "skipped",
        "SHORT": "insufficient_data",
    }
    log = trainer.log.read().where("symbol != 'HUGE'")
    assert collect_sorted_tuples(
        log, "symbol", "samples", "sequence_length", "epochs"
    ) == [("NEW", 61, 4, 3), ("OLD", 51, 4, 3)]
    assert log.dropna(subset=RUN_METRICS).count() == 2
    retrained_forecasts = to_pandas(trainer.train(bars, force=True), "symbol")
    assert retrained_forecasts.symbol.unique().tolist() == ["HUGE", "NEW", "OLD"]
    assert np.isfinite(retrained_forecasts.predicted_price).all()


def test_diverged_training_reports_error_and_saves_no_model(spark, folder):
    trainer = SequenceTrainer(spark, folder, GradientDescent(learning_rate=1e200))

    trainer.train(make_df(spark, "daily_bars", cyclic_bar_rows(60)))

    assert collect_sorted_tuples(trainer.statuses.read(), "symbol", "status") == [
        ("WAVE", "error")
    ]
    assert trainer.models.read().isEmpty()


def test_incremental_update_learns_pattern_present_only_in_new_bars(spark, folder):
    history = (
        bar_rows("WAVE", random_walk(60, deviation=0.002))
        + cyclic_bar_rows(60, "QUIET")
        + cyclic_bar_rows(20, "YOUNG")
    )
    update_rows = (
        cyclic_bar_rows(150, first_day=60)
        + cyclic_bar_rows(4, "QUIET", first_day=60)
        + cyclic_bar_rows(10, "YOUNG", first_day=20)
    )
    trainer = SequenceTrainer(spark, folder)
    updates = make_df(spark, "bar_updates", update_rows)
    updater = SequenceUpdater(trainer).start_from(make_df(spark, "daily_bars", history))
    initial_model = trainer.models.read().where("symbol = 'WAVE'").first()
    *context_bars, next_bar = cyclic_bar_rows(29, first_day=210)

    def compute_forecast_error() -> float:
        forecast = trainer.forecast_next(
            make_df(spark, "daily_bars", context_bars)
        ).first()
        return abs(forecast.predicted_price - next_bar["current_price"])

    initial_error = compute_forecast_error()
    forecasts = updater.update(updates)

    updated_model, new_model = (
        trainer.models.last_upserted().orderBy("symbol").collect()
    )
    assert (updated_model.symbol, updated_model.scaler, new_model.symbol) == (
        "WAVE",
        initial_model.scaler,
        "YOUNG",
    )
    assert dict(forecasts.groupBy("symbol").count().collect()) == {
        "WAVE": 150,
        "YOUNG": 30 - 9 - 5,
    }
    # products[-3] is the number of examples the model has been trained on.
    assert updated_model.products[-3] - initial_model.products[-3] == 150
    assert compute_forecast_error() < 0.25 * initial_error
    assert dict(updater.recent.read().groupBy("symbol").count().collect()) == {
        "WAVE": 100,
        "QUIET": 64,
        "YOUNG": 30,
    }
    assert updater.update(updates).isEmpty()


def test_incremental_update_uses_correct_preceding_bars_regardless_of_age(
    spark, folder
):
    update_ranges = {
        "LATE": (30, 5),
        "BACKFILL": (20, 25),
        "EDGE": (72, 6),
        "GAP": (160, 5),
        "CURRENT": (160, 5),
    }
    history_rows = [
        bar for symbol in update_ranges for bar in bar_rows(symbol, random_walk(160))
    ]
    history_rows = [
        (
            bar | {"volume": None}
            if bar["symbol"] == "GAP" and bar["ts"] > timestamp_at(days=50)
            else bar
        )
        for bar in history_rows
    ]
    update_rows = [
        bar
        for symbol, (day, n) in update_ranges.items()
        for bar in bar_rows(symbol, random_walk(n, 1), first_day=day)
    ]
    history = make_df(spark, "daily_bars", history_rows)
    updates = make_df(spark, "bar_updates", update_rows)
    trainer, reference_trainer = (
        SequenceTrainer(spark, f"{folder}/{name}", GradientDescent(epochs=1))
        for name in ("updated", "direct")
    )

    forecasts = SequenceUpdater(trainer).start_from(history).update(updates)

    assert dict(forecasts.groupBy("symbol").count().collect()) == {
        symbol: n for symbol, (_, n) in update_ranges.items()
    }
    reference_trainer.train(history)
    reference_trainer.update(
        union_bars(history, updates).withColumn("is_waiting", col("is_update"))
    )
    assert_same_rows(
        forecasts, reference_trainer.forecasts.read().select(*forecasts.columns), 1e-6
    )
    assert_same_rows(
        *(
            t.models.read().select("symbol", "weights", "products")
            for t in (trainer, reference_trainer)
        ),
        1e-6,
    )


def test_update_interrupted_before_last_commit_applies_each_bar_exactly_once(
    spark, folder
):
    bars = bar_rows("A", random_walk(66))
    trainer = SequenceTrainer(spark, folder, GradientDescent(epochs=1))
    updater = SequenceUpdater(trainer, context_bars=3).start_from(
        make_df(spark, "daily_bars", bars[:60])
    )
    initial_example_count = trainer.models.read().first().products[-3]
    updates = make_df(spark, "bar_updates", bars[60:] + bars[20:25])

    with stop_before_commit(6):
        updater.update(updates.where("update_id <= 6"))
    updater.update(updates)

    assert trainer.models.read().first().products[-3] == initial_example_count + 11
    assert updater.learned.read().count() == 60 + 11
    assert collect_sorted_tuples(updater.recent.read(), "ts") == [
        (bar["ts"],) for bar in bars[-3:]
    ]


def test_next_close_forecast_matches_training_time_forecast(spark, folder):
    bars = cyclic_bar_rows(120)
    trainer = SequenceTrainer(spark, folder)
    last_forecast = to_pandas(
        trainer.train(make_df(spark, "daily_bars", bars)), "bar_id"
    ).iloc[-1]

    forecasts = trainer.forecast_next(
        make_df(spark, "daily_bars", bars[:-1] + cyclic_bar_rows(40, "UNTRAINED"))
    )

    (recommendation,) = build_next_close_recommendations(
        forecasts, trainer.log.read()
    ).collect()
    run = trainer.log.read().first()
    assert (recommendation.symbol, recommendation.last_price) == (
        "WAVE",
        bars[-2]["current_price"],
    )
    assert recommendation.predicted_price == pytest.approx(
        last_forecast.predicted_price, rel=1e-7
    )
    assert recommendation.confidence == pytest.approx(
        50 * run.test_r2 + 50 * run.test_direction_accuracy
    )
    assert recommendation.action == (
        "BUY" if last_forecast.actual_price > recommendation.last_price else "SELL"
    )


def test_forest_beats_mean_baseline_on_holdout_and_predicts_identically_after_reload(
    spark, folder, data_dir
):
    ticks = (
        read_priced_rows(data_dir, "ticks")
        .groupby("symbol")
        .filter(lambda group: len(group) >= 30)
    )
    examples = ticks.assign(
        target=ticks.groupby("symbol").current_price.shift(-1)
    ).dropna(subset="target")
    examples = examples.sort_values("tick_id", ignore_index=True)
    ticks_df = read_dataset(spark, data_dir, "ticks")
    trainer = ForestTrainer(spark, folder)

    result = to_pandas(trainer.train(ticks_df), "tick_id")

    assert (
        result[["tick_id", "next_price"]].values.tolist()
        == examples[["tick_id", "target"]].values.tolist()
    )
    by_symbol = result.groupby("symbol")
    assert (by_symbol.is_test.sum() == np.ceil(by_symbol.size() / 5)).all()
    assert np.isfinite(result.predicted_price).all()
    assert (result.predicted_price != examples.current_price).mean() > 0.9
    assert (
        fraction_beating_mean_baseline(
            result, "next_price", ~result.is_test, result.is_test
        )
        > 0.5
    )
    logged_runs = trainer.log.read().dropna(subset=["train_r2", "test_r2"])
    assert collect_sorted_tuples(logged_runs, "symbol", "samples") == list(
        by_symbol.size().items()
    )
    assert not trainer.statuses.read().where("status = 'insufficient_data'").isEmpty()
    reloaded = to_pandas(
        ForestTrainer(spark, folder).predict(ticks_df), "tick_id"
    ).set_index("tick_id")
    assert (
        reloaded.predicted_price[result.tick_id].tolist()
        == result.predicted_price.tolist()
    )


def test_forest_fits_on_one_row_per_training_example(spark, odd, folder, monkeypatch):
    original_fit = RandomForestRegressor.fit
    row_counts = []
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda self, df: row_counts.append(df.count()) or original_fit(self, df),
    )

    forecasts = ForestTrainer(spark, folder, trees=2).train(
        read_dataset(spark, odd, "ticks")
    )

    assert row_counts == [forecasts.where("NOT is_test").count()]


def test_forest_raises_on_missing_columns_or_missing_model(spark, odd, folder):
    ticks = read_dataset(spark, odd, "ticks")
    with pytest.raises(MissingColumnsError, match="low_price"):
        ForestTrainer(spark, folder).train(ticks.drop("low_price"))
    with pytest.raises(FileNotFoundError):
        ForestTrainer(spark, folder).predict(ticks)


def test_tick_predictions_are_close_to_next_price(spark, data_dir):
    ticks = (
        read_priced_rows(data_dir, "ticks")
        .groupby("symbol")
        .filter(lambda group: len(group) >= 30)
    )
    ticks["next_price"] = ticks.groupby("symbol").current_price.shift(-1)
    ticks = ticks.sort_values("tick_id", ignore_index=True)
    confidence_by_symbol = (
        run_sql(load_statements()["latest_model_metrics"], data_dir)
        .to_pandas()
        .set_index("symbol")
        .confidence
    )

    result = to_pandas(catalog()["score_ticks"](spark, data_dir), "tick_id")

    assert (
        result[["tick_id", "actual_price"]].values.tolist()
        == ticks[["tick_id", "current_price"]].values.tolist()
    )
    np.testing.assert_allclose(
        result.confidence, ticks.symbol.map(confidence_by_symbol).fillna(0) / 100
    )
    assert np.isfinite(result.predicted_price).all()
    assert (result.predicted_price != result.actual_price).mean() > 0.8
    assert ((result.predicted_price / ticks.next_price - 1).abs() < 0.02).mean() > 0.95
    inputs = ticks.drop(columns=["tick_id", "ts", "next_price"]).replace(
        [np.inf, -np.inf, np.nan], 0.0
    )
    assert (
        result.predicted_price.groupby([inputs[name] for name in inputs])
        .nunique()
        .max()
        == 1
    )


def test_rescoring_adds_only_new_ticks(spark, odd, folder):
    ticks, metrics = read_datasets(spark, odd, "ticks", "metrics_log")
    scorer = TickScorer(spark, folder)
    scorer.train(ticks)
    scorer.score(ticks.where("tick_id < 200"), metrics)

    assert_same_rows(scorer.score(ticks, metrics), catalog()["score_ticks"](spark, odd))


def test_missing_and_malformed_models_are_treated_as_untrained(spark, folder):
    ticks = make_df(
        spark,
        "ticks",
        price_rows("A", random_walk(30)) + price_rows("B", random_walk(30)),
    )
    metrics = make_df(spark, "metrics_log", [])
    scorer = TickScorer(spark, folder)

    def score_and_get_untrained_symbols() -> str:
        scorer.score(ticks, metrics)
        return "".join(
            symbol
            for (symbol,) in collect_sorted_tuples(scorer.untrained.read(), "symbol")
        )

    assert score_and_get_untrained_symbols() == "AB"
    scorer.train(ticks)
    scorer.models.upsert(
        scorer.load().where("symbol = 'B'").withColumn("weights", array(lit(math.nan)))
    )
    assert score_and_get_untrained_symbols() == "B"
    for file in Path(scorer.models.path).rglob("*.parquet"):
        file.write_text("deliberately corrupted for the test")
    assert score_and_get_untrained_symbols() == "AB"
    assert scorer.logs.forecasts.read().count() == 30
    scorer.train(ticks)
    assert score_and_get_untrained_symbols() == ""


def bouncing_ticks(symbol: str, count: int) -> list[dict]:
    """Generate ticks with bid-ask bounce, so each price change predicts the next."""
    prices = (
        100
        + 0.5 * (np.arange(count) % 2)
        + np.random.default_rng(count).normal(0, 0.01, count)
    )
    return [tick | {"volume": 10.0} for tick in price_rows(symbol, prices)]


@pytest.mark.usefixtures("as_at_scale")
def test_indicator_model_beats_naive_baseline_on_chronological_holdout(spark, folder):
    invalid_ticks = price_rows("BOUNCE", [None, math.nan, 0.0]) + price_rows(
        "NO VOLUME", random_walk(90)
    )
    trainer = IndicatorTrainer(spark, folder)

    (run,) = trainer.train(
        make_df(spark, "ticks", bouncing_ticks("BOUNCE", 400) + invalid_ticks)
    ).collect()

    assert (run.symbol, run.samples, run.test_direction_accuracy) == (
        "BOUNCE",
        400 - 14 - 1,
        1.0,
    )
    assert run.test_mse < 0.01 * 0.5**2


def test_retraining_selects_only_due_symbols_and_is_idempotent(spark, folder):
    accuracies = {"GOOD": 0.99, "POOR": 0.5}
    ticks = make_df(
        spark,
        "ticks",
        [
            tick
            for symbol in ("GOOD", "POOR", "NEW")
            for tick in bouncing_ticks(symbol, 99)
        ],
    )
    runs = [
        {
            "symbol": symbol,
            "ts": timestamp_at(minutes=90),
            "test_direction_accuracy": accuracy,
        }
        for symbol, accuracy in accuracies.items()
    ]
    trainer = IndicatorTrainer(spark, folder)

    first_result, second_result = (
        trainer.retrain_due(ticks, make_df(spark, "training_log", runs))
        for _ in range(2)
    )

    assert collect_sorted_tuples(
        first_result, "symbol", "enough_new", "low_accuracy"
    ) == [("NEW", True, False), ("POOR", False, True)]
    assert second_result.isEmpty()


def test_low_accuracy_model_is_not_retrained_without_new_ticks(spark, folder):
    ticks = make_df(
        spark,
        "ticks",
        [tick | {"volume": 10.0} for tick in price_rows("A", random_walk(200))],
    )
    trainer = IndicatorTrainer(spark, folder)
    runs = make_df(spark, "training_log", [])

    first_result, second_result = (
        trainer.retrain_due(ticks, runs).collect() for _ in range(2)
    )

    assert first_result[0].test_direction_accuracy < 0.95 and second_result == []


def build_return_examples(
    data_dir: str, length: int
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Build the lagged-return inputs (most recent first) and targets for each split."""
    splits = {"train": [], "validation": [], "test": []}
    for _, closes in (
        read_priced_rows(data_dir, "daily_bars").groupby("symbol").current_price
    ):
        pct_returns = closes.pct_change().to_numpy()[1:] * 100
        rows = [
            pct_returns[end - length : end + 1][::-1]
            for end in range(length, len(pct_returns))
        ]
        test_start = len(rows) - math.ceil(len(rows) / 5)
        splits["train"] += rows[: test_start * 4 // 5]
        splits["validation"] += rows[test_start * 4 // 5 : test_start]
        splits["test"] += rows[test_start:]
    return {
        split: (np.array(rows)[:, 1:], np.array(rows)[:, 0])
        for split, rows in splits.items()
    }


def compute_mse(weights, inputs: np.ndarray, targets: np.ndarray) -> float:
    return np.mean(
        (inputs[:, : len(weights) - 1] @ weights[:-1] + weights[-1] - targets) ** 2
    )


@pytest.mark.usefixtures("as_at_scale")
def test_sequence_length_search_matches_direct_least_squares(spark, folder, data_dir):
    splits = build_return_examples(data_dir, 10)
    model_store = returns.ReturnModelStore(spark, folder)
    fits = [
        least_squares(splits["train"][0][:, :length], splits["train"][1])
        for length in range(1, 11)
    ]
    errors = {
        split: np.array([compute_mse(fit, *examples) for fit in fits])
        for split, examples in splits.items()
    }
    is_best = np.arange(10) == errors["validation"].argmin()

    bars = read_dataset(spark, data_dir, "daily_bars")
    result = to_pandas(
        returns.search_sequence_length(bars, model_store), "sequence_length"
    )

    np.testing.assert_allclose(result.train_mse, errors["train"], rtol=1e-10)
    np.testing.assert_allclose(result.validation_mse, errors["validation"], rtol=1e-10)
    np.testing.assert_allclose(
        result.test_mse, np.where(is_best, errors["test"], np.nan), rtol=1e-10
    )
    assert result.is_best.tolist() == is_best.tolist()
    np.testing.assert_allclose(model_store.load().weights, fits[is_best.argmax()])


def test_early_stopping_saves_best_epoch_weights(spark, folder, data_dir):
    splits = build_return_examples(data_dir, 5)
    model_store = returns.ReturnModelStore(spark, folder)

    bars = read_dataset(spark, data_dir, "daily_bars")
    history = to_pandas(returns.train_with_early_stopping(bars, model_store), "epoch")

    best = history.loc[history.validation_loss.idxmin()]
    assert history.epoch.tolist() == list(range(1, min(best.epoch + 15, 100) + 1))
    assert history.epoch[history.is_best].tolist() == [best.epoch]
    assert (best.train_rows, best.validation_rows) == (
        len(splits["train"][1]),
        len(splits["validation"][1]),
    )
    assert best.validation_loss <= 1.02 * compute_mse(
        least_squares(*splits["train"]), *splits["validation"]
    )
    assert compute_mse(
        model_store.load().weights, *splits["validation"]
    ) == pytest.approx(best.validation_loss, rel=1e-10)
    assert compute_mse(model_store.load().weights, *splits["train"]) == pytest.approx(
        best.train_loss, rel=1e-10
    )
