"""Tests for vectorized batch scoring with a saved random forest."""

import cProfile
import pstats

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from tests.support import make_df, price_rows, random_walk
from tickloom.jobs.forest_advice import ForestAdviser
from tickloom.models.forest import ForestTrainer
from tickloom.models.trees import predict_forest


@pytest.mark.parametrize("depth", [0, 3, 5, 8])
def test_saved_forest_predictions_match_mllib_exactly(spark, folder, depth):
    def make_features_df(values: np.ndarray):
        df = spark.createDataFrame(
            pd.DataFrame(values.astype(float), columns=list("abc"))
        )
        return df.withColumn("features", array_to_vector(array(*"abc")))

    rng = np.random.default_rng(0)
    # Training on even values yields integer split thresholds, so scored rows can fall exactly on a threshold.
    training_df = make_features_df(2 * rng.integers(0, 6, (300, 3))).withColumn(
        "label", expr("if(a < 4, 0, a * b - c)")
    )
    model = RandomForestRegressor(numTrees=7, maxDepth=depth, seed=1).fit(training_df)
    model.save(folder)

    scored_df = model.transform(make_features_df(rng.integers(-1, 12, (500, 3))))
    predictions = scored_df.select(
        "prediction",
        predict_forest(spark, folder, list(map(col, "abc"))).alias("value"),
    ).toPandas()

    assert predictions.value.tolist() == predictions.prediction.tolist()


def test_adviser_avoids_row_by_row_scoring(spark, folder, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressionModel,
        "transform",
        lambda *_: pytest.fail("scored row by row"),
    )
    ticks_df = make_df(spark, "ticks", price_rows("A", random_walk(60)))

    advice_df = ForestAdviser(ForestTrainer(spark, folder, trees=3)).advise(ticks_df)

    assert advice_df.where("predicted_price != actual_price").count() == 60


def test_scoring_pass_count_is_equal_at_depths_one_and_five(spark, folder, monkeypatch):
    features = np.random.default_rng(0).normal(size=(300, 2))
    df = spark.createDataFrame(pd.DataFrame(features, columns=list("ab")))
    training_df = df.select(
        array_to_vector(array(*"ab")).alias("features"), expr("a * b AS label")
    )
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: lambda *_: func)

    def count_passes(depth: int) -> int:
        RandomForestRegressor(numTrees=4, maxDepth=depth, seed=1).fit(training_df).save(
            f"{folder}/{depth}"
        )
        score_batch = predict_forest(spark, f"{folder}/{depth}", list(map(col, "ab")))
        profiler = cProfile.Profile()
        profiler.runcall(score_batch, *map(pa.array, features.T))
        return sum(
            calls
            for (_, _, name), (calls, *_) in pstats.Stats(profiler).stats.items()
            if "'take'" in name
        )

    assert count_passes(5) == count_passes(1) > 0
