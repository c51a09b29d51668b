"""End-to-end tests for jobs that consume the output of upstream jobs."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    timestamp_at,
    make_df,
    read_priced_rows,
    run_sql,
    stop_before_commit,
    to_pandas,
    collect_sorted_tuples,
)
from tickloom.jobs.file_training import FileTrainer
from tickloom.jobs.forest_advice import ForestAdviser
from tickloom.jobs.tick_store import expire_ticks, recover_ticks
from tickloom.models.forest import ForestTrainer
from tickloom.plans import catalog
from tickloom.plans.sql import load_statements
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.table import Table
from tickloom.streaming.intake import QuoteCollector
from tickloom.streaming.windows import FeedSessions


def run_reference_query(query_name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_statements()[query_name], data_dir).to_pandas()


def test_store_ingests_collected_and_recovered_ticks_and_purges_expired_ticks(
    spark, sample, folder
):
    collector = QuoteCollector(spark, folder)
    store = collector.ticks
    store.start_with(read_dataset(spark, sample, "ticks"))

    def run_pipeline() -> None:
        collector.catch_up(stream_dataset(spark, sample, "quote_polls"))
        recover_ticks(
            store,
            read_dataset(spark, sample, "tick_messages"),
            Table(spark, f"{folder}/dead_letters"),
        )
        expire_ticks(store)

    with stop_before_commit(6):
        run_pipeline()
    run_pipeline()

    stored = (
        pq.read_table(f"{sample}/ticks.parquet")
        .to_pandas()
        .rename(columns={"tick_id": "source_id"})
    )
    polled = run_reference_query("collect_quotes", sample).rename(
        columns={"poll_id": "source_id"}
    )
    existing = pd.concat(
        [stored.assign(source="stored"), polled.assign(source="polled")]
    )
    replayed = run_reference_query("consume_tick_topic", sample).assign(
        source="recovered", source_id=lambda pdf: pdf.message_id
    )
    is_duplicate = replayed.set_index(["symbol", "ts"]).index.isin(
        existing.set_index(["symbol", "ts"]).index
    )
    ticks = pd.concat([existing, replayed[~is_duplicate]])
    ticks = ticks[ticks.ts >= ticks.ts.max() - pd.Timedelta(hours=168)]
    expected = sorted(zip(ticks.source, ticks.source_id, ticks.symbol))
    assert (
        collect_sorted_tuples(store.read(), "source", "source_id", "symbol") == expected
    )
    assert store.read().where("source = 'stored' AND tick_id != source_id").isEmpty()
    assert read_dataset(spark, folder, "ticks").select(
        "tick_id"
    ).distinct().count() == len(ticks)
    assert sum(
        pq.read_metadata(file).num_rows
        for file in Path(store.path).glob("write=*/**/*.parquet")
    ) == len(ticks)
    sessions_df = (
        FeedSessions(spark, f"{folder}-live")
        .catch_up(stream_dataset(spark, folder, "ticks"))
        .read()
    )
    assert sessions_df.groupBy().sum("ticks").first()[0] == len(ticks)


def test_forest_adviser_derives_confidence_from_metrics_and_writes_logs_for_reports(
    spark, sample, folder
):
    ticks = (
        read_priced_rows(sample, "ticks")
        .groupby("symbol")
        .filter(lambda group: len(group) >= 30)
    )
    adviser = ForestAdviser(ForestTrainer(spark, folder))

    result = to_pandas(
        adviser.advise(read_dataset(spark, sample, "ticks")), "ts", "tick_id"
    )
    adviser.advise(read_dataset(spark, sample, "ticks"))

    assert result.tick_id.tolist() == ticks.tick_id.tolist()
    latest_tick_ids = sorted(ticks.groupby("symbol").tick_id.last())
    assert sorted(result.tick_id[result.is_latest & ~result.is_test]) == latest_tick_ids
    assert (
        to_pandas(adviser.advice.read(), "tick_id").tick_id.tolist() == latest_tick_ids
    )
    assert result["pct_change"].abs().between(0, 2, inclusive="neither").mean() > 0.9
    for _, group in result[result.is_test].groupby("symbol"):
        direction_matches = np.sign(group.next_price.diff()) == np.sign(
            group.predicted_price.diff()
        )
        assert group.mse.to_numpy() == pytest.approx(
            ((group.next_price - group.predicted_price) ** 2).mean()
        )
        assert group.prediction_accuracy.to_numpy() == pytest.approx(
            direction_matches[1:].mean()
        )
    np.testing.assert_allclose(
        result.confidence,
        (50 * result.r2 + 50 * result.prediction_accuracy).clip(0, 100),
    )
    assert (
        result.groupby("symbol")
        .filter(lambda group: len(group) > 100)
        .groupby("symbol")
        .r2.first()
        > 0
    ).mean() > 0.5
    assert read_dataset(spark, folder, "metrics_log").count() == len(latest_tick_ids)
    recommendations = to_pandas(
        catalog()["trade_recommendations"](spark, folder), "prediction_id"
    )
    assert (
        recommendations.action.tolist() == result.sort_values("tick_id").action.tolist()
    )
    assert catalog()["daily_model_performance"](spark, folder).groupBy().sum(
        "predictions"
    ).first()[0] == len(result)


def test_new_files_update_models_for_symbols_with_enough_rows(spark, sample):
    files = pq.read_table(f"{sample}/data_files.parquet").to_pandas()
    files["symbol"] = files.path.str.extract(r"^raw/([^/_]+)_[^/]*\.csv$")[
        0
    ].str.upper()
    files["is_new"] = ~files.path.isin(
        pq.read_table(f"{sample}/processed_files.parquet")["path"].to_pylist()
    )
    prices = (
        run_reference_query("load_price_files", sample)
        .query("current_price > 0")
        .merge(files[["path", "is_new"]])
    )
    prices = prices.sort_values(["ts", "path", "line_no"]).groupby("symbol")
    new_files = files.groupby("symbol").is_new.sum()
    new_rows, total_rows = (
        counts.reindex(new_files.index, fill_value=0)
        for counts in (prices.is_new.sum(), prices.size())
    )
    had_model = total_rows - new_rows >= 30
    status = np.select(
        [had_model & (new_rows >= 5), ~had_model & (total_rows >= 30)],
        ["updated", "trained"],
        "skipped",
    )

    result = to_pandas(
        catalog()["update_models_from_files"](spark, sample), "symbol"
    ).set_index("symbol")

    expected = zip(
        new_files,
        new_rows,
        total_rows - new_rows,
        status,
        new_files * (status != "skipped"),
    )
    assert result.iloc[:, :5].values.tolist() == list(map(list, expected))
    assert result.last_price.dropna().to_dict() == prices.current_price.last().to_dict()
    assert (np.isfinite(result.before_price) == (total_rows - new_rows >= 30)).all()
    assert (np.isfinite(result.after_price) == (total_rows >= 30)).all()
    assert ((result.after_price / result.last_price - 1).abs().dropna() < 0.1).all()
    assert (result.before_price != result.after_price)[status == "updated"].mean() > 0.9


@pytest.mark.parametrize(
    "stop_at_commit", [7, 8], ids=["before the model", "before the ledger"]
)
def test_files_are_trained_on_exactly_once_and_marked_processed_after_model_commit(
    spark, folder, stop_at_commit
):
    def make_price_file(path: str, days: range) -> dict:
        lines = (
            f"{timestamp_at(days=day):%Y-%m-%d %H:%M:%S},{100 + day % 7}\n"
            for day in days
        )
        return {
            "path": path,
            "content": f"timestamp,close\n{''.join(lines)}made-up broken line",
        }

    initial_files = [make_price_file("raw/a_1.csv", range(40))]
    all_files_df = make_df(
        spark,
        "data_files",
        [
            *initial_files,
            make_price_file("raw/a_2.csv", range(40, 46)),
            {"path": "raw/a_3.csv"},
        ],
    )
    trainer = FileTrainer(spark, folder)
    trainer.update(make_df(spark, "data_files", initial_files))
    initial_model = trainer.models.read().first()

    with stop_before_commit(stop_at_commit):
        trainer.update(all_files_df)
    assert trainer.ledger.read().count() == 1
    assert (trainer.models.read().first() == initial_model) == (stop_at_commit == 7)
    trainer.update(all_files_df)

    updated_model = trainer.models.read().first()
    assert (
        updated_model.learned_rows,
        updated_model.moments.n,
        updated_model.scaling,
    ) == (46, 45, initial_model.scaling)
    tables = (trainer.ledger, trainer.log, trainer.quarantine, trainer.unreadable)
    assert [table.read().count() for table in tables] == [3, 2, 2, 1]
