"""Tests that short series are fitted within their partition and long series from sums aggregated across tasks."""

from tests.support import (
    assert_same_rows,
    bar_rows,
    make_df,
    random_walk,
    collect_sorted_tuples,
)
from tickloom.models import sequence
from tickloom.models.descent import GradientDescent, products_by_part
from tickloom.models.sequence import SequenceTrainer
from tickloom.streaming.sequence_update import SequenceUpdater


def test_products_are_shuffled_only_for_long_series(spark, folder, monkeypatch):
    aggregated_symbols = []

    def spy_products_by_part(examples, inputs):
        aggregated_symbols.extend(
            collect_sorted_tuples(examples.select("symbol").distinct(), "symbol")
        )
        return products_by_part(examples, inputs)

    monkeypatch.setattr(sequence, "products_by_part", spy_products_by_part)
    bars = make_df(
        spark,
        "daily_bars",
        bar_rows("SHORT", random_walk(80)) + bar_rows("LONG", random_walk(2_100)),
    )
    trainer = SequenceTrainer(spark, folder, GradientDescent(epochs=1))

    forecasts = trainer.train(bars).where("predicted_price IS NOT NULL")

    assert aggregated_symbols == [("LONG",)]
    assert dict(forecasts.groupBy("symbol").count().collect()) == {
        "SHORT": 80 - 9 - 10,
        "LONG": 2_100 - 9 - 10,
    }


def test_incremental_update_is_independent_of_short_series_threshold(spark, folder):
    bar_counts = {"BIG": (90, 20), "SMALL": (35, 6), "NEW": (0, 70), "YOUNG": (20, 15)}
    bars = {
        symbol: bar_rows(symbol, random_walk(n_history + n_updates, n_updates))
        for symbol, (n_history, n_updates) in bar_counts.items()
    }
    history = make_df(
        spark,
        "daily_bars",
        [bar for symbol in bar_counts for bar in bars[symbol][: bar_counts[symbol][0]]],
    )
    updates = make_df(
        spark,
        "bar_updates",
        [bar for symbol in bar_counts for bar in bars[symbol][bar_counts[symbol][0] :]],
    )
    trainers = [
        SequenceTrainer(spark, f"{folder}/{threshold}", short_samples=threshold)
        for threshold in (40, 1_000)
    ]

    forecasts = [
        SequenceUpdater(trainer).start_from(history).update(updates)
        for trainer in trainers
    ]

    assert forecasts[0].where("predicted_price IS NOT NULL").count() == 20 + 6 + (
        70 - 14
    ) + (35 - 14)
    assert_same_rows(*forecasts)
    assert_same_rows(
        *(
            trainer.models.read().select("symbol", "epochs", "weights", "products")
            for trainer in trainers
        )
    )
