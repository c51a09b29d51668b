"""Tests for the scan cost of tick store maintenance and the correctness of its optimizations on edge cases."""

import logging

import pyarrow.parquet as pq
import pytest

from tests.support import (
    timestamp_at,
    filled_when_shared,
    make_df,
    collect_sorted_tuples,
)
from tickloom.jobs.tick_store import expire_ticks
from tickloom.plans import collection
from tickloom.sources.table import Batch
from tickloom.sources.tick_store import POLLED, RECOVERED, STORED, TickStore
from tickloom.streaming import intake


@pytest.fixture
def store(spark, folder) -> TickStore:
    return TickStore(spark, folder)


def ticks_at(spark, *hours: float):
    return make_df(
        spark,
        "ticks",
        [{"symbol": "A", "ts": timestamp_at(hours=hour)} for hour in hours],
    )


def test_count_and_expiry_share_one_scan_and_reread_only_cutoff_day(
    spark, store, monkeypatch
):
    store.start_with(
        ticks_at(spark, *(24 * day + hour for day in range(12) for hour in (0, 1)))
    )
    original_read, rows_scanned = TickStore.read, []

    def counting_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        rows_scanned.append(
            sum(
                pq.read_metadata(file.removeprefix("file://")).num_rows
                for file in df.inputFiles()
            )
        )
        return df

    monkeypatch.setattr(TickStore, "read", counting_read)

    assert store.count_by_source() == {STORED: 24}
    assert expire_ticks(store) == 9
    assert rows_scanned == [24, 2, 1]


def test_expiry_counts_duplicates_and_null_symbols_and_keeps_null_timestamps(
    spark, store
):
    timestamps = [
        timestamp_at(days=-3),
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(days=7),
        None,
    ]
    rows = [
        {"tick_id": n, "symbol": symbol, "ts": ts}
        for n, ts in enumerate(timestamps)
        for symbol in ("A", None)
    ]
    store.start_with(make_df(spark, "ticks", rows * 2))

    assert [expire_ticks(store), expire_ticks(store)] == [8, 0]
    assert (
        collect_sorted_tuples(store.read(), "tick_id")
        == [(2,)] * 4 + [(3,)] * 4 + [(4,)] * 4
    )


@pytest.mark.parametrize("rows", [[], [{"symbol": "A"}]])
def test_expiry_is_noop_without_timestamps(spark, store, rows):
    store.start_with(make_df(spark, "ticks", rows))

    assert expire_ticks(store) == 0
    assert (store.version, store.read().count()) == (1, len(rows))


def test_expiry_sees_rows_added_to_cutoff_day_by_another_writer(spark, store):
    store.start_with(ticks_at(spark, 0))
    assert expire_ticks(store) == 0

    TickStore(spark, store.path).add(ticks_at(spark, 1, 169), POLLED, "tick_id")

    assert expire_ticks(store) == 1
    assert collect_sorted_tuples(store.read(), "source", "ts") == [
        (POLLED, timestamp_at(hours=1)),
        (POLLED, timestamp_at(hours=169)),
    ]


def test_maintenance_logs_counts_by_source_and_expired_count(
    spark, sample, monkeypatch, caplog
):
    counts_before = {}

    def count_and_expire(store: TickStore) -> int:
        counts_before.update(store.read().groupBy("source").count().collect())
        return expire_ticks(store)

    monkeypatch.setattr(collection, "expire_ticks", count_and_expire)
    with caplog.at_level(logging.INFO, collection.__name__):
        remaining_count = collection.maintain_tick_store(spark, sample).count()

    _, logged_counts, expired_count = caplog.records[-1].args
    assert logged_counts == counts_before and set(counts_before) == {
        STORED,
        POLLED,
        RECOVERED,
    }
    assert expired_count == sum(counts_before.values()) - remaining_count > 0


def test_polls_are_decoded_before_concurrent_store_and_topic_writes(spark, folder):
    # Synthetic quote service responses.
    responses = [
        ("A", 200, '{"c": 1.5}'),
        (None, 200, "{}"),
        ("A", 200, None),
        ("A", None, None),
    ]
    polls = [
        {
            "poll_id": poll_id,
            "symbol": symbol,
            "polled_at": timestamp_at(),
            "http_status": status,
            "body": body,
        }
        for poll_id, (symbol, status, body) in enumerate(responses)
    ]
    collector = intake.QuoteCollector(spark, folder)

    with filled_when_shared(intake) as materialized:
        collector.process(
            make_df(spark, "quote_polls", [polls[0], *polls]), Batch("feed", 0)
        )

    assert materialized == [True]
    assert collect_sorted_tuples(collector.ticks.read(), "symbol", "current_price") == [
        ("A", 1.5),
        ("A", 1.5),
        (None, 0.0),
    ]
    assert collect_sorted_tuples(collector.topic.read(), "message_id") == [
        (0,),
        (0,),
        (1,),
    ]
    assert collect_sorted_tuples(collector.failures.read(), "poll_id", "reason") == [
        (2, "empty_body"),
        (3, "no_response"),
    ]
