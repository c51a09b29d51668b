"""Tests for streaming jobs with incremental input, a restart per batch, and failures injected between commits."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    timestamp_at,
    bar_rows,
    make_df,
    least_squares,
    read_priced_rows,
    random_walk,
    read_pandas,
    run_sql,
    stop_before_commit,
    to_pandas,
    collect_sorted_tuples,
)
from tickloom.models.descent import GradientDescent
from tickloom.models.linear import COEFFICIENTS
from tickloom.models.scoring import TickScorer
from tickloom.models.sequence import SequenceTrainer
from tickloom.operators.signals import build_recommendations
from tickloom.plans import catalog
from tickloom.plans.sql import load_statements
from tickloom.schemas import BAR_INPUTS, BAR_PRICES, RUN_METRICS, TICK_VALUES
from tickloom.sources.datasets import read_dataset, read_datasets, stream_dataset
from tickloom.sources.messages import (
    decode_messages,
    encode_ticks,
    filter_invalid_messages,
)
from tickloom.sources.tick_store import CONSUMED, POLLED
from tickloom.streaming.chain import FeaturePipeline
from tickloom.streaming.continuous import ContinuousTrainer
from tickloom.streaming.dashboard import LiveDashboard
from tickloom.streaming.intake import QuoteCollector, FileIngestionJob, TopicConsumer
from tickloom.streaming.linear_update import LinearUpdater
from tickloom.streaming.live_series import (
    FeedStatus,
    LiveFeatures,
    LiveIndicators,
    MoveAlerts,
    StatisticsPanel,
)
from tickloom.streaming.matching import ForecastMatcher
from tickloom.streaming.scoring import LiveScorer
from tickloom.streaming.sequence_update import SequenceUpdater
from tickloom.streaming.signals import SignalPipeline
from tickloom.streaming.windows import (
    ActiveSymbols,
    ClosedBars,
    FeedSessions,
    WindowStats,
)

SPLIT_FRACTIONS = (0, 0.35, 0.37, 1)


class IncrementalFileFeed:
    """Writes datasets in chunks to the source directories of a streaming job."""

    def __init__(self, spark, source: str, input_dir: Path):
        self.spark = spark
        self.source = source
        self.inbox = input_dir

    def deliver(self, name: str, table) -> None:
        dataset_dir = self.inbox / f"{name}.parquet"
        dataset_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, dataset_dir / f"{len(list(dataset_dir.iterdir()))}.parquet"
        )

    def stream(self, name: str):
        return stream_dataset(self.spark, str(self.inbox), name)

    def replay[Job](
        self, job_factory: Callable[[], Job], *names: str, stop_at_commit: int = 1
    ) -> Job:
        """Run a new job instance after each chunk, simulating a failed attempt for every chunk but the first."""
        for start, end in zip(SPLIT_FRACTIONS, SPLIT_FRACTIONS[1:]):
            for name in names:
                table = pq.read_table(f"{self.source}/{name}.parquet")
                self.deliver(
                    name, table[int(start * len(table)) : int(end * len(table))]
                )
            if start:
                with stop_before_commit(stop_at_commit):
                    job_factory().catch_up(*map(self.stream, names))
            job = job_factory().catch_up(*map(self.stream, names))
        return job

    def assert_gives(self, query_name: str, actual_df) -> None:
        assert_same_table(
            actual_df.toArrow(), run_sql(load_statements()[query_name], self.source)
        )


@pytest.fixture
def feed(spark, odd, tmp_path) -> IncrementalFileFeed:
    return IncrementalFileFeed(spark, odd, tmp_path / "inbox")


def test_collector_processes_each_poll_exactly_once(spark, feed, folder):
    collector = feed.replay(
        lambda: QuoteCollector(spark, folder), "quote_polls", stop_at_commit=2
    )

    feed.assert_gives("collect_quotes", collector.ticks.from_source(POLLED, "poll_id"))
    feed.assert_gives("failed_polls", collector.failures.read())
    assert_same_rows(collector.topic.read(), encode_ticks(collector.ticks.read()))
    batch_counts = []
    subscriber = collector.topic.subscribe().writeStream.foreachBatch(
        lambda df, _: batch_counts.append(df.count())
    )
    subscriber.trigger(availableNow=True).start(
        checkpointLocation=f"{folder}-subscriber"
    ).awaitTermination()
    assert sum(batch_counts) == collector.ticks.read().count()

    consumer = TopicConsumer(spark, f"{folder}-consumer").catch_up(
        collector.topic.subscribe()
    )
    expected_df = (
        collector.ticks.read()
        .where("current_price > 0")
        .select("symbol", "ts")
        .distinct()
    )
    assert_same_rows(consumer.ticks.read().select("symbol", "ts"), expected_df)


def read_consumed_ticks(consumer: TopicConsumer):
    return consumer.ticks.from_source(CONSUMED, "message_id").select(
        "symbol", "ts", "message_id", *TICK_VALUES
    )


def test_consumer_keeps_earliest_message_when_delivered_out_of_order(
    spark, feed, odd, folder
):
    messages = pq.read_table(f"{odd}/tick_messages.parquet").sort_by("message_id")
    for chunk in (messages[70:], messages[:70]):
        feed.deliver("tick_messages", chunk)
        consumer = TopicConsumer(spark, folder).catch_up(feed.stream("tick_messages"))

    feed.assert_gives("consume_tick_topic", read_consumed_ticks(consumer))
    assert consumer.ticks.read().groupBy("tick_id").count().where("count > 1").isEmpty()


def test_feature_pipeline_recovers_from_stage_failure(spark, feed, folder):
    pipeline = feed.replay(
        lambda: FeaturePipeline(spark, folder), "quote_polls", stop_at_commit=5
    )
    feed.assert_gives("polls_to_live_features", pipeline.features.output.read())


def test_missing_input_raises(spark, folder):
    pipeline = FeaturePipeline(spark, folder)
    stream_factories = [
        lambda: stream_dataset(spark, folder, "ticks"),
        pipeline.collector.topic.subscribe,
    ]
    for open_stream in (*stream_factories, pipeline.consumer.ticks.stream):
        with pytest.raises(FileNotFoundError):
            open_stream()


def test_statistics_panel_survives_restarts(spark, feed, folder):
    job = feed.replay(lambda: StatisticsPanel(spark, folder), "ticks", stop_at_commit=3)
    feed.assert_gives("stream_statistics_panel", job.output.read())


def test_live_recommendations_cover_only_ticks_after_training_data(spark, odd):
    recommendations = catalog()["stream_tick_advice"](spark, odd)
    assert min(collect_sorted_tuples(recommendations, "ts")) > max(
        collect_sorted_tuples(read_dataset(spark, odd, "ticks"), "ts")
    )


def test_consumer_deduplicates_across_batches(spark, feed, odd, folder):
    consumer = feed.replay(
        lambda: TopicConsumer(spark, folder), "tick_messages", stop_at_commit=2
    )

    feed.assert_gives("consume_tick_topic", read_consumed_ticks(consumer))
    messages = read_dataset(spark, odd, "tick_messages")
    assert_same_rows(
        consumer.dead_letters.read(), filter_invalid_messages(decode_messages(messages))
    )
    assert consumer.dead_letters.read().drop("reason").exceptAll(messages).isEmpty()


def test_file_ingestion_skips_already_processed_paths(spark, feed, odd, folder):
    processed_files = read_dataset(spark, odd, "processed_files")
    job = feed.replay(
        lambda: FileIngestionJob(spark, folder, processed_files),
        "data_files",
        stop_at_commit=2,
    )
    feed.deliver("data_files", pq.read_table(f"{odd}/data_files.parquet"))

    feed.assert_gives(
        "stream_file_intake", job.catch_up(feed.stream("data_files")).lines.read()
    )


def test_signal_pipeline_writes_each_poll_once_per_layer(spark, feed, odd, folder):
    ticks = read_dataset(spark, odd, "ticks")
    pipeline = feed.replay(
        lambda: SignalPipeline(spark, folder).fit(ticks),
        "quote_polls",
        stop_at_commit=3,
    )

    feed.assert_gives("quotes_to_signals", pipeline.signals.read())
    assert_same_rows(pipeline.raw.read(), read_dataset(spark, odd, "quote_polls"))
    cleaned_ids = collect_sorted_tuples(pipeline.cleaned.read(), "poll_id")
    rejected_ids = collect_sorted_tuples(pipeline.rejected.read(), "poll_id")
    assert cleaned_ids == collect_sorted_tuples(pipeline.signals.read(), "poll_id")
    assert sorted(cleaned_ids + rejected_ids) == collect_sorted_tuples(
        pipeline.raw.read(), "poll_id"
    )


@pytest.mark.usefixtures("as_at_scale")
def test_live_features_keep_price_state_across_batches_and_quarantine_late_ticks(
    spark, feed, odd, folder
):
    job = feed.replay(lambda: LiveFeatures(spark, folder), "ticks", stop_at_commit=3)

    feed.assert_gives("stream_tick_features", job.output.read())
    assert (
        job.late.read().count()
        == len(read_priced_rows(odd, "ticks")) - job.output.read().count()
        > 0
    )


@pytest.mark.usefixtures("as_at_scale")
def test_live_indicators_keep_moving_average_state_across_batches(spark, feed, folder):
    job = feed.replay(lambda: LiveIndicators(spark, folder), "ticks", stop_at_commit=3)
    feed.assert_gives("stream_indicators", job.output.read())


def test_alerts_are_emitted_exactly_once(spark, feed, odd, folder):
    listings = read_dataset(spark, odd, "listings")
    job = feed.replay(
        lambda: MoveAlerts(spark, folder, listings), "ticks", stop_at_commit=3
    )
    feed.assert_gives("stream_move_alerts", job.output.read())


def test_feed_status_is_refreshed_when_only_state_was_committed(spark, feed, folder):
    job = feed.replay(lambda: FeedStatus(spark, folder), "ticks", stop_at_commit=3)
    feed.assert_gives("stream_stale_feeds", job.output.read())


def deliver_ticks(feed: IncrementalFileFeed, *ticks: tuple[str, float, float]) -> None:
    rows = [
        {"symbol": symbol, "ts": timestamp_at(minutes=minute), "current_price": price}
        for symbol, minute, price in ticks
    ]
    feed.deliver("ticks", make_arrow_table("ticks", rows))


def test_feed_is_marked_silent_when_other_symbols_advance_event_time(
    spark, feed, folder
):
    job = FeedStatus(spark, folder, silence_minutes=3)

    def get_statuses_after(*ticks) -> list[str]:
        deliver_ticks(feed, *ticks)
        return to_pandas(
            job.catch_up(feed.stream("ticks")).output.read(), "symbol"
        ).status.tolist()

    assert get_statuses_after(("A", 0, 1), ("B", 3, 5)) == ["updating", "updating"]
    assert get_statuses_after(("B", 3.1, 5)) == ["silent", "not_changing"]


def test_late_ticks_update_tumbling_windows(spark, feed, folder):
    feed.assert_gives(
        "stream_tumbling_stats",
        feed.replay(lambda: WindowStats(spark, folder), "ticks").read(),
    )


def test_sliding_windows_span_batches(spark, feed, folder):
    job = feed.replay(lambda: WindowStats(spark, folder, slide_minutes=1), "ticks")
    feed.assert_gives("stream_sliding_stats", job.read().drop("vwap"))


def test_sessions_span_batches(spark, feed, folder):
    feed.assert_gives(
        "stream_feed_sessions",
        feed.replay(lambda: FeedSessions(spark, folder), "ticks").read(),
    )


def test_late_tick_merges_two_sessions(spark, feed, folder):
    job = FeedSessions(spark, folder, gap_minutes=2)
    deliver_ticks(feed, ("A", 0, 1), ("A", 4, 1))
    assert job.catch_up(feed.stream("ticks")).read().count() == 2

    deliver_ticks(feed, ("A", 2, 1))
    sessions = job.catch_up(feed.stream("ticks")).read()
    assert collect_sorted_tuples(sessions, "session_start", "session_end", "ticks") == [
        (timestamp_at(), timestamp_at(minutes=4), 3)
    ]


def test_bar_stays_open_across_restarts_and_is_immutable_once_closed(
    spark, feed, folder
):
    def get_bars_after(*ticks) -> list[tuple]:
        deliver_ticks(feed, *ticks)
        bars = ClosedBars(spark, folder).catch_up(feed.stream("ticks")).read()
        return collect_sorted_tuples(bars, *bars.columns)

    assert get_bars_after(("A", 2, 10), ("B", 61, 1)) == []
    assert get_bars_after(("A", 1, 12), ("A", 4, 9), ("B", 65, 1)) == [
        ("A", timestamp_at(), 3, 12, 12, 9, 9)
    ]
    assert get_bars_after(("A", 3, 99), ("B", 66, 1)) == [
        ("A", timestamp_at(), 3, 12, 12, 9, 9)
    ]


def test_active_symbols_are_estimated_within_five_percent(
    spark, sample, tmp_path, folder
):
    ticks = read_pandas(sample, "ticks")
    symbols_by_hour = ticks.groupby(ticks.ts.dt.floor("h")).symbol
    job = IncrementalFileFeed(spark, sample, tmp_path / "inbox").replay(
        lambda: ActiveSymbols(spark, folder), "ticks"
    )

    result = to_pandas(job.read(), "hour_start")

    assert list(zip(result.hour_start, result.ticks)) == list(
        symbols_by_hour.size().items()
    )
    np.testing.assert_allclose(
        result.active_symbols, symbols_by_hour.nunique(), rtol=0.05
    )


@pytest.mark.parametrize("stop_at_commit", [2, 3])
def test_ticks_and_forecasts_are_matched_regardless_of_arrival_order(
    spark, feed, folder, stop_at_commit
):
    job = feed.replay(
        lambda: ForecastMatcher(spark, folder),
        "ticks",
        "prediction_log",
        stop_at_commit=stop_at_commit,
    )
    feed.assert_gives("stream_prediction_match", job.pairs.read())


def test_dashboard_keeps_latest_rows_by_event_time(spark, feed, folder):
    datasets = ("ticks", "prediction_log", "metrics_log")
    dashboard = feed.replay(
        lambda: LiveDashboard(spark, folder), *datasets, stop_at_commit=2
    )

    feed.assert_gives("stream_dashboard_tables", dashboard.read())
    jobs = (dashboard.prices, dashboard.forecasts, dashboard.metrics)
    assert [job.interval_seconds for job in jobs] == [60, 300, 1800]


def test_running_job_processes_new_input(spark, feed, folder):
    job = FeedSessions(spark, folder)
    deliver_ticks(feed, ("A", 0, 1))
    query = job.start(feed.stream("ticks"), interval_seconds=0.1)
    try:
        query.processAllAvailable()
        deliver_ticks(feed, ("A", 1, 1))
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_tuples(job.read(), "symbol", "ticks") == [("A", 2)]


def test_incremental_linear_models_match_full_refit(spark, feed, odd, folder):
    history = read_dataset(spark, odd, "daily_bars")
    bars = pd.concat(
        [
            read_pandas(odd, "daily_bars").assign(new=0),
            read_pandas(odd, "bar_updates").assign(new=1),
        ]
    )
    bars = bars[np.isfinite(bars[list(BAR_PRICES)]).all(axis=1)]
    bars = bars[(bars.new == 0) | (bars.groupby("symbol").new.transform("sum") >= 5)]
    bars_by_symbol = (
        bars.groupby("symbol").filter(lambda group: len(group) >= 30).groupby("symbol")
    )

    updater = feed.replay(
        lambda: LinearUpdater(spark, folder).start_from(history),
        "bar_updates",
        stop_at_commit=2,
    )

    for (_, model), (symbol, group) in zip(
        to_pandas(updater.read(), "symbol").iterrows(), bars_by_symbol, strict=True
    ):
        features = group[list(BAR_INPUTS)].to_numpy()
        close = group.current_price.to_numpy()
        *weights, intercept = least_squares(features, close)
        expected = [
            intercept,
            *weights,
            np.mean((features @ weights + intercept - close) ** 2),
        ]
        assert (model.symbol, model.history_rows, model.new_rows) == (
            symbol,
            (group.new == 0).sum(),
            group.new.sum(),
        )
        assert model[[*COEFFICIENTS, "mse"]].tolist() == pytest.approx(
            expected, abs=1e-7
        )
    log_entries = collect_sorted_tuples(updater.log.read(), "symbol", "samples")
    assert len(log_entries) == len(set(log_entries)) > 0


def test_live_recommendations_match_batch_scoring(spark, feed, odd, folder):
    ticks, metrics = read_datasets(spark, odd, "ticks", "metrics_log")
    scorer = TickScorer(spark, f"{folder}-models")
    scorer.train(ticks)

    job = feed.replay(lambda: LiveScorer(spark, folder, scorer, metrics), "ticks")

    predictions = (
        scorer.score(ticks, metrics)
        .drop("confidence")
        .withColumnRenamed("tick_id", "prediction_id")
    )
    expected_df = (
        build_recommendations(predictions, metrics)
        .drop("recommendation")
        .withColumnRenamed("prediction_id", "tick_id")
    )
    assert_same_rows(job.advice.read(), expected_df)


@pytest.mark.parametrize(
    "stop_at_commit", [3, 4], ids=["logged but not saved", "saved"]
)
def test_sequence_model_updates_exactly_once_when_enough_bars_are_pending(
    spark, feed, folder, stop_at_commit
):
    bars = bar_rows("A", random_walk(66))
    trainer = SequenceTrainer(spark, folder, GradientDescent(epochs=1))
    updater = SequenceUpdater(trainer).start_from(
        make_df(spark, "daily_bars", bars[:60])
    )
    initial_sample_count = trainer.models.read().first().products[-3]

    feed.deliver("bar_updates", make_arrow_table("bar_updates", bars[60:64]))
    updater.catch_up(feed.stream("bar_updates"))
    feed.deliver("bar_updates", make_arrow_table("bar_updates", bars[64:]))
    with stop_before_commit(stop_at_commit):
        updater.catch_up(feed.stream("bar_updates"))
    updater.catch_up(feed.stream("bar_updates"))

    assert trainer.models.read().first().products[-3] == initial_sample_count + 6
    assert collect_sorted_tuples(trainer.log.read(), "samples") == [(6,), (60 - 9,)]
    assert updater.recent.read().where("is_waiting").isEmpty()


def assert_trainer_state_matches_data(data_dir: str, state: pd.DataFrame) -> None:
    history = read_priced_rows(data_dir, "daily_bars")
    updates = read_priced_rows(data_dir, "bar_updates")
    bars = (
        pd.concat([history.assign(new=0), updates.assign(new=1)])
        .sort_values("ts", kind="stable")
        .groupby("symbol")
    )
    state = state.set_index("symbol")
    total_rows = state.history_rows + state.new_rows
    trained = state[state.has_model]

    assert total_rows.to_dict() == bars.size().to_dict()
    assert state.new_rows.to_dict() == bars.new.sum().to_dict()
    assert state.last_price.to_dict() == bars.current_price.last().to_dict()
    assert (state.has_model == (total_rows >= 30)).all()
    assert (state.has_model == np.isfinite(state.next_price)).all()
    must_update = (state.history_rows >= 30) & (state.new_rows >= 5)
    assert state.updates.between(must_update, state.new_rows / 5).all()
    assert np.where(
        state.has_model, state.waiting_rows < 5, state.waiting_rows == total_rows
    ).all()
    assert (trained.next_price / trained.last_price - 1).abs().between(
        0, 0.1, inclusive="neither"
    ).mean() > 0.5


def test_continuous_training_on_sample_data(spark, sample):
    assert_trainer_state_matches_data(
        sample, to_pandas(catalog()["continuous_training"](spark, sample), "symbol")
    )


@pytest.mark.usefixtures("as_at_scale")
def test_continuous_training_does_not_repeat_updates_after_restart(
    spark, feed, odd, folder
):
    history = read_dataset(spark, odd, "daily_bars")
    trainer = feed.replay(
        lambda: ContinuousTrainer(spark, folder).start_from(history),
        "bar_updates",
        stop_at_commit=2,
    )

    state = to_pandas(trainer.read(), "symbol")
    assert_trainer_state_matches_data(odd, state)
    assert (
        trainer.log.read().dropna(subset=RUN_METRICS).count()
        == state.updates.sum() + state.has_model.sum()
    )


def test_bars_are_buffered_until_update_threshold_and_scaling_is_unchanged(
    spark, feed, folder
):
    bars = bar_rows("A", random_walk(37))
    trainer = ContinuousTrainer(spark, folder).start_from(
        make_df(spark, "daily_bars", bars[:30])
    )
    initial_model = trainer.models.read().first()

    def get_state_after(new_bars: list[dict]) -> list[tuple]:
        feed.deliver("bar_updates", make_arrow_table("bar_updates", new_bars))
        return collect_sorted_tuples(
            trainer.catch_up(feed.stream("bar_updates")).read(),
            "updates",
            "waiting_rows",
        )

    assert get_state_after(bars[30:34]) == [(0, 4)]
    assert trainer.models.read().first().weights == initial_model.weights
    assert get_state_after(bars[34:]) == [(1, 0)]
    updated_model = trainer.models.read().first()
    assert (updated_model.scaling, updated_model.moments.n) == (
        initial_model.scaling,
        36,
    )
    assert updated_model.weights != initial_model.weights


def test_corrupt_models_are_retrained_and_input_is_replayed(spark, feed, folder):
    bars = bar_rows("A", random_walk(35))
    history = make_df(spark, "daily_bars", bars[:30])
    feed.deliver("bar_updates", make_arrow_table("bar_updates", bars[30:]))

    def run_trainer() -> ContinuousTrainer:
        return (
            ContinuousTrainer(spark, folder)
            .start_from(history)
            .catch_up(feed.stream("bar_updates"))
        )

    trainer = run_trainer()
    expected = trainer.read().toArrow()
    for file in Path(trainer.models.path).rglob("*.parquet"):
        file.write_text("deliberately corrupted for the test")

    assert_same_table(run_trainer().read().toArrow(), expected)
