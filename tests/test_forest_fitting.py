"""Tests for caching during random forest training."""

from pyspark.ml.regression import RandomForestRegressor

from tests.support import make_df, price_rows, random_walk
from tickloom.models.forest import ForestTrainer


def test_training_caches_only_features_and_labels(spark, folder, monkeypatch):
    original_fit = RandomForestRegressor.fit
    fit_calls = []

    def spy_on_fit(self, df):
        fit_calls.append((df.columns, df.is_cached, df.count()))
        return original_fit(self, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_on_fit)

    ForestTrainer(spark, folder, trees=2).train(
        make_df(spark, "ticks", price_rows("A", random_walk(51)))
    )

    assert fit_calls == [(["features", "label"], True, 40)]
