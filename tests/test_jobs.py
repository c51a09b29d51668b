"""Tests for jobs that maintain tables: round trips, idempotency and failure recovery."""

import json
import math
import sys
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    assert_same_table,
    timestamp_at,
    bar_rows,
    make_df,
    price_rows,
    random_walk,
    run_sql,
    stop_before_commit,
    collect_sorted_tuples,
)
from tickloom.jobs.bar_history import BarFeatures, BarHistory, quarantine_bars
from tickloom.jobs.logs import register_runs
from tickloom.jobs.tick_store import TickBackup, expire_ticks, recover_ticks
from tickloom.operators.cleaning import (
    MissingColumnsError,
    deduplicate_ticks,
    nullify_non_finite,
)
from tickloom.plans import catalog
from tickloom.plans.sql import load_statements
from tickloom.schemas import COLLECTOR_COLUMN_NAMES, TICK_COLUMNS
from tickloom.sources.datasets import read_dataset, read_datasets
from tickloom.sources.messages import encode_ticks
from tickloom.sources.table import Table
from tickloom.sources.tick_store import TickStore
from tickloom.sources.topic import FolderTopic, KafkaTopic, open_topic

# Synthetic symbols covering strings that a CSV or JSON writer might corrupt.
EDGE_CASE_SYMBOLS = [
    *("A", "a", " A ", "", "null", "#A", "É€😀"),
    *("A,B", '"', 'A"B"', '""', "\\", "\t", "A\nB", "A\r\nB", "A\r"),
]
EDGE_CASE_NUMBERS = [
    0.1 + 0.2,
    1e-320,
    sys.float_info.max,
    -0.0,
    2e23,
    math.nan,
    -math.inf,
    None,
]


@pytest.fixture
def awkward_ticks(spark):
    rows = [
        {
            "symbol": symbol,
            "ts": timestamp_at(days=5.5, microseconds=index),
            "current_price": price,
            "volume": 1.0,
        }
        for symbol in EDGE_CASE_SYMBOLS
        for index, price in enumerate(EDGE_CASE_NUMBERS)
    ]
    return make_df(spark, "ticks", rows)


def test_backup_round_trip_is_exact_and_idempotent(spark, folder, awkward_ticks):
    backup = TickBackup(spark, folder)
    backup.back_up(awkward_ticks)
    backup.back_up(backup.restore())

    assert_same_rows(backup.restore(), nullify_non_finite(awkward_ticks), tolerance=0)
    assert all(file.endswith(".csv") for file in backup.restore().inputFiles())
    with pytest.raises(MissingColumnsError, match="volume"):
        backup.back_up(awkward_ticks.drop("volume"))


def expected_payload(tick: dict) -> dict:
    values = {key: tick[column] for column, key in COLLECTOR_COLUMN_NAMES.items()}
    return {
        "timestamp": tick["ts"].replace(tzinfo=None).isoformat(),
        "symbol": tick["symbol"],
        **values,
    }


def test_published_messages_round_trip_exactly(spark, folder, awkward_ticks):
    topic = FolderTopic(spark, folder)
    topic.publish(encode_ticks(awkward_ticks))

    ticks = nullify_non_finite(awkward_ticks).toArrow().sort_by("tick_id").to_pylist()
    messages = collect_sorted_tuples(
        topic.read(), "message_id", "message_key", "payload"
    )
    for tick, (_, key, payload) in zip(ticks, messages, strict=True):
        assert (key, json.loads(payload)) == (tick["symbol"], expected_payload(tick))


def test_every_stored_tick_is_published(spark, odd):
    ticks = (
        nullify_non_finite(read_dataset(spark, odd, "ticks"))
        .toArrow()
        .sort_by("tick_id")
        .to_pylist()
    )
    messages_df = catalog()["publish_tick_messages"](spark, odd)

    for tick, (tick_id, key, timestamp, payload) in zip(
        ticks, collect_sorted_tuples(messages_df, *messages_df.columns), strict=True
    ):
        assert json.loads(payload) == expected_payload(tick)
        assert (tick_id, key, timestamp) == (
            tick["tick_id"],
            tick["symbol"],
            expected_payload(tick)["timestamp"],
        )


def test_open_topic_resolves_kafka_and_folder_addresses(spark, folder):
    topic = open_topic(spark, "kafka://first:9092,second:9092/ticks")

    assert isinstance(open_topic(spark, folder), FolderTopic)
    assert isinstance(topic, KafkaTopic)
    assert (
        topic.producer_options["topic"]
        == topic.consumer_options["subscribe"]
        == "ticks"
    )
    assert topic.producer_options["kafka.bootstrap.servers"] == "first:9092,second:9092"


def test_recovery_is_idempotent_and_preserves_existing_ticks(spark, odd, folder):
    ticks_df, messages_df = read_datasets(spark, odd, "ticks", "tick_messages")
    store = TickStore(spark, f"{folder}/store")
    dead_letters = Table(spark, f"{folder}/dead")
    store.start_with(ticks_df)
    with stop_before_commit(2):
        recover_ticks(store, messages_df, dead_letters)
    recover_ticks(store, messages_df, dead_letters)
    dead_letter_count = dead_letters.read().count()

    rerun_report_df = recover_ticks(store, messages_df, dead_letters)

    expected = run_sql(load_statements()["recover_ticks_from_topic"], odd)
    assert rerun_report_df.where("recovered > 0").isEmpty()
    assert store.read().select("tick_id").distinct().count() == sum(
        expected["stored_after"].to_pylist()
    )
    stored_df = store.read().select(*TICK_COLUMNS)
    assert ticks_df.exceptAll(stored_df).isEmpty()
    assert (
        stored_df.exceptAll(ticks_df)
        .where("NOT (current_price > 0 AND low_price <=> 1)")
        .isEmpty()
    )
    assert dead_letters.read().count() == dead_letter_count > 0


def test_expiry_keeps_tick_exactly_at_retention_cutoff(spark, folder):
    store = TickStore(spark, folder)
    rows = [
        {"symbol": "OLD", "ts": timestamp_at(microseconds=-1)},
        *price_rows("A", [1, 2, 3], step=timedelta(hours=84)),
    ]
    store.start_with(make_df(spark, "ticks", rows))

    assert [
        expire_ticks(store),
        expire_ticks(store),
        expire_ticks(store, retention_hours=83),
    ] == [1, 0, 2]
    assert collect_sorted_tuples(store.read(), "current_price") == [(3.0,)]
    assert spark.read.parquet(folder, recursiveFileLookup=True).count() == 1


def test_deduplication_is_idempotent(spark, odd):
    deduplicated_df = deduplicate_ticks(read_dataset(spark, odd, "ticks")).select(
        *TICK_COLUMNS
    )
    assert_same_rows(
        deduplicate_ticks(deduplicated_df).select(*TICK_COLUMNS), deduplicated_df
    )


@pytest.mark.parametrize(
    "job, query",
    [(BarHistory, "merge_bar_updates"), (BarFeatures, "refresh_bar_features")],
)
def test_upsert_handles_out_of_order_and_replayed_batches_after_failure(
    spark, odd, folder, job, query
):
    history_df, updates_df = read_datasets(spark, odd, "daily_bars", "bar_updates")
    table = job(spark, folder)
    table.upsert(history_df)
    initial_snapshot = table.read().toArrow()
    with stop_before_commit(1):
        table.upsert(updates_df)
    assert_same_table(table.read().toArrow(), initial_snapshot)

    for batch_index in (2, 0, 1, 0):
        table.upsert(updates_df.where(col("update_id") % 3 == batch_index))

    assert_same_table(table.read().toArrow(), run_sql(load_statements()[query], odd))


def test_bar_correction_refreshes_only_days_whose_lookback_includes_it(spark, folder):
    bars = bar_rows("A", random_walk(40))
    correction_df = make_df(spark, "bar_updates", [bars[20] | {"current_price": 1.0}])
    features = BarFeatures(spark, folder)
    features.upsert(make_df(spark, "daily_bars", bars + bar_rows("B", random_walk(40))))

    features.upsert(correction_df)
    assert collect_sorted_tuples(features.table.last_upserted(), "symbol", "day") == [
        ("A", bar["ts"].date()) for bar in bars[20:30]
    ]

    features.upsert(correction_df)
    assert features.table.last_upserted().isEmpty()


def test_every_bar_is_either_clean_or_quarantined(spark, odd, folder):
    bars_df = read_dataset(spark, odd, "daily_bars")
    clean_table = Table(spark, f"{folder}/clean")
    quarantine_table = Table(spark, f"{folder}/quarantine")

    violations_df = quarantine_bars(bars_df, clean_table, quarantine_table)

    assert collect_sorted_tuples(
        quarantine_table.read(), "bar_id"
    ) == collect_sorted_tuples(violations_df.select("bar_id").distinct(), "bar_id")
    assert_same_rows(
        clean_table.read().union(quarantine_table.read().drop("broken_rules")),
        nullify_non_finite(bars_df),
    )


def test_late_and_duplicate_runs_produce_same_model_versions(spark, odd, folder):
    runs_df = read_dataset(spark, odd, "training_log")
    registry = Table(spark, folder)
    for batch_df in (
        runs_df.where("run_id > 40"),
        runs_df.where("run_id < 60"),
        runs_df,
    ):
        versions_df = register_runs(registry, batch_df)

    assert_same_table(
        versions_df.toArrow(), run_sql(load_statements()["model_registry"], odd)
    )
