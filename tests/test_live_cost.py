"""Tests for the live series jobs: passes per micro-batch and consistent edge-case handling across query plans."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    filled_when_shared,
    make_df,
    price_rows,
    random_walk,
    collect_sorted_tuples,
)
from tickloom.operators.segments import MAX_SERIES_ROWS
from tickloom.session import configured
from tickloom.sources.table import Batch
from tickloom.streaming import live_series
from tickloom.streaming.live_series import LiveFeatures, LiveIndicators, LiveSeriesJob

UNCUT, CUT = {}, {MAX_SERIES_ROWS: 7}


def take(job: LiveSeriesJob, *batches: list[dict]) -> LiveSeriesJob:
    for batch_id, rows in enumerate(batches):
        job.process(
            job.prepare(make_df(job.spark, "ticks", rows)), Batch("feed", batch_id)
        )
    return job


@pytest.mark.parametrize("settings", [UNCUT, CUT], ids=["uncut", "cut"])
@pytest.mark.parametrize(
    "earlier", [[], [price_rows("A", [1, 2])]], ids=["first", "later"]
)
def test_late_tick_detection_and_indicators_each_use_one_sort_and_one_window(
    spark, folder, capsys, settings, earlier
):
    job = take(LiveIndicators(spark, folder), *earlier)
    # Force a shuffle so Spark cannot fold constants into the local relation, which it could not do for a real batch.
    ticks_df = make_df(spark, "ticks", price_rows("A", random_walk(30))).repartition(2)

    with configured(spark, settings):
        job._follow(job.prepare(ticks_df)).explain()

    plan_operators = re.findall(
        r"- (Window|Sort) \[.*tick_id#\d+L ASC", capsys.readouterr().out
    )
    assert plan_operators == ["Window", "Sort", "Window", "Sort"]


@pytest.mark.parametrize("new_job", [LiveFeatures, LiveIndicators])
def test_batch_is_materialized_before_concurrent_output_and_late_tick_writes(
    spark, folder, new_job
):
    with filled_when_shared(live_series) as materialized_flags:
        job = take(
            new_job(spark, folder), price_rows("A", [1, 2]) + price_rows("A", [3])
        )

    assert materialized_flags == [True]
    assert (
        collect_sorted_tuples(job.output.read(), "tick_id"),
        collect_sorted_tuples(job.late.read(), "tick_id"),
    ) == ([(1,), (2,)], [(3,)])


@pytest.mark.parametrize("new_job", [LiveFeatures, LiveIndicators])
def test_edge_case_results_match_between_single_batch_and_segmented_batches(
    spark, folder, new_job
):
    ticks = [
        {"tick_id": tick_id, **row}
        for tick_id, row in enumerate(price_rows("A", random_walk(20)))
    ]
    edge_case_ticks = [
        ticks[-1],
        {"tick_id": 20, "symbol": "A", "ts": timestamp_at(), "current_price": 5.0},
        {"tick_id": 21, "symbol": "A", "ts": None, "current_price": 5.0},
        {
            "tick_id": 22,
            "symbol": "A",
            "ts": timestamp_at(hours=1),
            "current_price": None,
        },
        {"tick_id": 23, "symbol": None, "ts": timestamp_at(), "current_price": 5.0},
        {"tick_id": 24, "symbol": "", "ts": timestamp_at(), "current_price": 6.0},
    ]

    single_batch_job = take(new_job(spark, f"{folder}/whole"), ticks + edge_case_ticks)
    with configured(spark, CUT):
        segmented_job = take(
            new_job(spark, f"{folder}/parts"),
            ticks[:10],
            [],
            ticks[10:] + edge_case_ticks,
        )

    assert collect_sorted_tuples(single_batch_job.output.read(), "tick_id") == [
        (tick_id,) for tick_id in (*range(20), 19, 23, 24)
    ]
    assert (
        collect_sorted_tuples(single_batch_job.late.read(), "tick_id")
        == collect_sorted_tuples(segmented_job.late.read(), "tick_id")
        == [(20,)]
    )
    assert_same_rows(segmented_job.output.read(), single_batch_job.output.read())
    assert_same_rows(
        *(
            job.state.read().select("symbol", "memory.*")
            for job in (segmented_job, single_batch_job)
        )
    )
