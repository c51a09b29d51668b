"""Tests for memory usage during random forest batch scoring."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from tickloom.models.trees import predict_forest


def test_scoring_peak_memory_stays_below_full_batch_mask_size(
    spark, folder, monkeypatch
):
    features = np.random.default_rng(0).normal(size=(10_000, 2))
    num_trees = 100
    df = spark.createDataFrame(pd.DataFrame(features[:100], columns=list("ab")))
    training_df = df.select(
        array_to_vector(array(*"ab")).alias("features"), expr("a * b AS label")
    )
    RandomForestRegressor(numTrees=num_trees, maxDepth=2, seed=1).fit(training_df).save(
        folder
    )
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: lambda *_: func)
    score_batch = predict_forest(spark, folder, list(map(col, "ab")))
    columns = list(map(pa.array, features.T))

    tracemalloc.start()
    score_batch(*columns)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < len(features) * num_trees * np.uint32().nbytes
