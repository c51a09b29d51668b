"""Tests for the physical plan properties that let queries scale to large, skewed input."""

import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from tests.support import collect_sorted_tuples
from tickloom.models.trend import walk_forward
from tickloom.operators.indicators import indicator_rows
from tickloom.operators.joins import MAX_TILE_ROWS, lookup_join, tiled_join
from tickloom.operators.measures import RowNumber
from tickloom.operators.segments import MAX_SERIES_ROWS
from tickloom.operators.series import Series
from tickloom.operators.splits import assign_sequential_ids
from tickloom.plans import catalog
from tickloom.session import (
    CHECKPOINT_DIR,
    concurrently,
    configured,
    materialize,
    releasing,
    new_workspace_path,
)
from tickloom.sources.data_folder import write_folder
from tickloom.sources.datasets import read_dataset
from tickloom.sources.layouts import SYMBOL_BUCKETS
from tickloom.sources.table import Table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark) -> DataFrame:
    return spark.range(0, 300_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "if(id % 2 = 0, 'BUSY', string(id % 1000)) AS symbol"
    )


@pytest.mark.parametrize(
    "name",
    [
        "tick_features",
        "macd",
        "vwap_running",
        "rolling_5min_stats",
        "walk_forward_forecasts",
        "retrain_schedule",
    ],
)
def test_series_queries_shuffle_ticks_once(spark, sample, plan_of, name):
    assert len(re.findall(r"\bExchange ", plan_of(catalog()[name](spark, sample)))) == 1


@pytest.mark.parametrize(
    "operator, most_scans", [(walk_forward, 1), (indicator_rows, 2)]
)
def test_chained_measures_avoid_redundant_scans_of_segmented_series(
    spark, sample, plan_of, operator, most_scans
):
    with configured(
        spark, {MAX_SERIES_ROWS: 1_000, "spark.sql.maxMetadataStringLength": 1_000}
    ):
        plan = plan_of(operator(read_dataset(spark, sample, "ticks")))

    assert "_segment" in plan
    assert 0 < len(re.findall(r"FileScan parquet .*ticks\.parquet", plan)) <= most_scans


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, plan_of):
    plan = plan_of(catalog()["rsi_14"](spark, sample))

    assert "GreaterThan(current_price,0.0)" in plan
    assert (
        "ReadSchema: struct<tick_id:bigint,symbol:string,ts:timestamp,current_price:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    ["risk_scores", "price_chart_window", "actual_vs_predicted", "recent_volatility"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(catalog()[name](spark, sample))
    )


def test_lookup_join_splits_skewed_partitions_between_aggregations(
    spark, skewed, plan_of
):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, NO_BROADCAST | small_partition_conf):
        joined = lookup_join(
            skewed, skewed.groupBy("symbol").agg(F.max("id").alias("top"))
        )
        assert "skew=true" in plan_of(
            joined.groupBy("symbol").agg(count_if(col("id") < col("top")))
        )


@pytest.mark.parametrize("busy_left, busy_right", [(300, 300), (5_000, 2), (2, 5_000)])
def test_tiled_join_matches_inner_join_and_distributes_hot_key_across_tasks(
    spark, busy_left, busy_right
):
    def make_join_input(name: str, hot_key_rows: int) -> DataFrame:
        symbol_expr = f"CASE WHEN id < {hot_key_rows} THEN 'BUSY' WHEN id % 2 = 0 THEN '{name}' ELSE string(id % 50) END AS symbol"
        return spark.range(0, hot_key_rows + 200, 1, 1).selectExpr(
            symbol_expr, f"id AS {name}"
        )

    left = make_join_input("one", busy_left)
    right = make_join_input("other", busy_right)
    with configured(spark, {MAX_TILE_ROWS: 30}):
        pairs = (
            tiled_join(left, "one", right, "other", ["symbol"])
            .withColumn("task", spark_partition_id())
            .collect()
        )

    assert sorted(pair[:-1] for pair in pairs) == sorted(
        map(tuple, left.join(right, "symbol").collect())
    )
    assert max(Counter(pair.task for pair in pairs).values()) < len(pairs) / 4


def test_segments_are_distributed_even_when_input_is_partitioned_by_symbol(
    spark, skewed
):
    with configured(
        spark,
        {
            MAX_SERIES_ROWS: 1_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        numbered = (
            Series.of(skewed.repartition("symbol"), ["id"])
            .measure(position=RowNumber())
            .rows
        )
        partition_counts = (
            numbered.groupBy(spark_partition_id())
            .agg(count("position").alias("rows"))
            .collect()
        )

    assert max(partition.rows for partition in partition_counts) < 75_000


def test_assign_sequential_ids_shuffles_large_input_once(spark, plan_of):
    with configured(spark, {MAX_SERIES_ROWS: 1_000}):
        numbered = assign_sequential_ids(
            spark.range(0, 5_000, 1, 4), ["id"], "number", last=7
        )

        assert len(re.findall(r"\bExchange ", plan_of(numbered))) == 1
        assert numbered.where("number = id + 8").count() == 5_000


def test_indicator_rows_does_not_broadcast_ticks(spark, sample, plan_of):
    assert "Broadcast" not in plan_of(
        indicator_rows(read_dataset(spark, sample, "ticks"))
    )


@pytest.mark.parametrize(
    "name, most_files",
    [("collect_quotes", SYMBOL_BUCKETS), ("stream_tick_features", 1)],
)
def test_small_micro_batch_writes_few_files_with_many_shuffle_partitions(
    spark, odd, name, most_files
):
    with configured(spark, {"spark.sql.shuffle.partitions": 500}):
        assert len(catalog()[name](spark, odd).inputFiles()) <= most_files


def test_task_retry_does_not_duplicate_rows(spark, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    files = spark.range(0, 50_000, 1, 2).selectExpr(
        "concat('raw/', id DIV 25000) AS path", "'line\\n' AS content"
    )
    flaky_df = files.mapInArrow(fail_on_first_attempt, files.schema)
    table = Table(spark, f"{folder}/table")

    table.append(flaky_df)
    written_files = write_folder(flaky_df, f"{folder}/files")

    assert table.read().count() == 50_000
    assert collect_sorted_tuples(written_files, "path", "data_lines") == [
        ("raw/0", 24_999),
        ("raw/1", 24_999),
    ]
    assert Path(folder, "files/raw/1").read_text() == "line\n" * 25_000


def test_cluster_requires_shared_checkpoint_dir():
    spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_workspace_path(spark)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_releasing_deletes_intermediate_results_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    initial_paths = set(checkpoint_dir.iterdir())

    with releasing(spark):
        assert materialize(spark.range(3)).count() == 3
        concurrently(spark, lambda: materialize(spark.range(3)))

    assert set(checkpoint_dir.iterdir()) == initial_paths
