"""Test joins on skewed keys for parity with plain joins and for partition balance."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64

from tickloom.llm.components import connected_components
from tickloom.llm.joins import salted_join, lookup_join
from tickloom.llm.scratch import materialize_result, scratch
from tickloom.session import configured

ROWS, TASKS = 30_000, 32


@pytest.fixture
def unaided(spark, as_at_scale):
    """Use many shuffle partitions and disable broadcast joins and AQE, which could mask skew."""
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": TASKS},
    ):
        yield


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the keys are 0, a third are null and the rest are unique."""
    return spark.range(ROWS).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )


def make_even_keys_df(spark):
    return spark.range(0, ROWS, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def max_partition_rows(df):
    return max(
        Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_at_scale, how):
    actual_df = salted_join(
        make_skewed_df(spark), "key", make_even_keys_df(spark), how, spread="id"
    )
    expected_df = make_skewed_df(spark).join(make_even_keys_df(spark), "key", how)
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert Counter(actual_df.collect()) == Counter(
        expected_df.select(*actual_df.columns).collect()
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, unaided):
    skewed_df = make_skewed_df(spark)
    lookup_df = make_even_keys_df(spark)
    assert max_partition_rows(skewed_df.join(lookup_df, "key", "left")) >= ROWS / 3
    assert (
        max_partition_rows(
            salted_join(skewed_df, "key", lookup_df, "left", spread="id")
        )
        < 3.5 * ROWS / TASKS
    )


def test_lookup_join_matches_hot_null_key_without_skew(spark, unaided):
    lookup_df = spark.createDataFrame(
        [(None, "none"), (0, "zero")], "key long, name string"
    )
    actual_df = lookup_join(
        make_skewed_df(spark),
        col("key"),
        lookup_df,
        lambda row: {"name": row["name"]},
        spread="id",
    )
    assert Counter(row["name"] for row in actual_df.collect()) == dict.fromkeys(
        ["none", "zero", None], ROWS // 3
    )
    assert max_partition_rows(actual_df) < 3.5 * ROWS / TASKS


def test_array_join_keys_treat_signed_zeros_as_equal(spark, as_at_scale):
    df = spark.createDataFrame(
        [(i, [1.0, -0.0]) for i in range(50)], "id long, key array<float>"
    )
    lookup_df = spark.createDataFrame([([1.0, 0.0],)], "key array<float>")
    assert salted_join(df, "key", lookup_df, "left_semi", spread="id").count() == 50


def test_broadcasts_only_small_tables(spark):
    small_df, large_df = (
        materialize_result(spark.range(size).select(xxhash64("id").alias("key")))
        for size in (100, 100_000)
    )
    assert "Broadcast" in get_physical_plan(
        salted_join(make_skewed_df(spark), "key", small_df, "left_semi", spread="id")
    )
    assert "Broadcast" not in get_physical_plan(
        salted_join(make_skewed_df(spark), "key", large_df, "left_semi", spread="id")
    )


def test_empty_input_returns_no_rows(spark, as_at_scale):
    assert (
        salted_join(
            make_skewed_df(spark).where("id < 0"),
            "key",
            make_even_keys_df(spark),
            "left",
            spread="id",
        ).collect()
        == []
    )


@pytest.mark.parametrize("centre", [0, 999])
def test_star_graph_is_one_component_with_min_or_max_centre_id(
    spark, as_at_scale, centre
):
    edges_df = spark.range(1000).select("id", lit(centre).cast("long").alias("centre"))
    with scratch(edges_df) as checkpoint:
        assert dict(
            connected_components(edges_df, checkpoint).collect()
        ) == dict.fromkeys(range(1, 1000), 0)
