"""Tests for the CLI, run against the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    bar_rows,
    price_rows,
    random_walk,
    read_pandas,
    collect_sorted_tuples,
)
from tickloom.cli import build_parser, main
from tickloom.jobs.bar_history import BarFeatures, BarHistory
from tickloom.operators.cleaning import MissingColumnsError
from tickloom.plans import catalog
from tickloom.sources.table import Table
from tickloom.streaming.windows import FeedSessions


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv: object, status: int = 0) -> str:
        assert main([str(arg) for arg in argv], spark) == status
        return capsys.readouterr().out

    return run_command


def test_training_defaults():
    args = build_parser().parse_args(["train", "data", "models"])
    assert (args.force, args.epochs, args.batch_size, args.sequence_length) == (
        False,
        100,
        16,
        5,
    )


def test_describe_prints_query_description(run):
    assert run("describe", "macd").startswith(
        "macd\n    The moving average convergence divergence"
    )


def test_query_prints_or_writes_results(spark, run, odd, folder):
    assert "avg_volume" in run("query", odd, "price_summary")
    assert "AA.B" in run("history", odd, "aa.b")
    run("query", odd, "bar_quality_report", "--output", folder)
    assert spark.read.parquet(folder).count() == 5


def test_check_bars_exit_code_reflects_validation_result(run, odd, tmp_path):
    bars = bar_rows("A", random_walk(5))
    bars[2]["prev_close_price"] += 1
    pq.write_table(
        make_arrow_table("daily_bars", bars), tmp_path / "daily_bars.parquet"
    )

    run("check-bars", tmp_path, status=0)
    run("check-bars", odd, status=1)


def test_collect_then_consume_then_expire(spark, run, odd, folder):
    run(
        "collect",
        f"{odd}/quote_polls.*",
        f"{folder}/collector",
        "--topic",
        f"{folder}/topic",
        "--once",
    )
    run("consume", f"{folder}/topic", f"{folder}/consumer", "--once")
    store = Table(spark, f"{folder}/collector/ticks")
    collected_count = store.read().count()
    assert (
        catalog()["tick_features"](spark, f"{folder}/collector").count()
        == collected_count
    )

    output = run("expire", store.path, "--hours", 1)

    assert not Table(spark, f"{folder}/consumer/ticks").read().isEmpty()
    assert (
        output
        == f"{collected_count - store.read().count()} ticks expired\n"
        != "0 ticks expired\n"
    )
    run("follow", f"{folder}/collector", f"{folder}/sessions", "sessions", "--once")
    assert (
        FeedSessions(spark, f"{folder}/sessions")
        .read()
        .groupBy()
        .sum("ticks")
        .first()[0]
        == store.read().count()
    )


def test_backlog_is_processed_in_batches(spark, run, odd, tmp_path, folder):
    ticks = pq.read_table(f"{odd}/ticks.parquet")
    (tmp_path / "ticks.parquet").mkdir()
    for index, chunk in enumerate((ticks[:200], ticks[200:])):
        pq.write_table(chunk, tmp_path / f"ticks.parquet/{index}.parquet")

    run("follow", tmp_path, folder, "sessions", "--once", "--max-batch-bytes", 1)

    job = FeedSessions(spark, folder)
    assert job.table.version == 2
    assert_same_rows(job.read(), catalog()["stream_feed_sessions"](spark, odd))


def test_back_up_then_restore_then_recover(spark, run, odd, folder):
    run("back-up", odd, f"{folder}/backup")
    run("restore", f"{folder}/backup", f"{folder}/ticks")

    outputs = [
        run("recover", odd, f"{folder}/ticks", f"{folder}/dead") for _ in range(2)
    ]

    recovered_count = Table(spark, f"{folder}/ticks").read().count() - len(
        read_pandas(odd, "ticks")
    )
    assert recovered_count > 0
    assert outputs == [f"{recovered_count} ticks recovered\n", "0 ticks recovered\n"]


def test_ticks_appended_to_files_can_be_reimported(spark, run, tmp_path):
    old_dir, new_dir, import_dir = (
        tmp_path / name for name in ("old", "new", "imported")
    )
    (old_dir / "raw").mkdir(parents=True)
    (old_dir / "raw/aa_stock_data.csv").write_text(
        "timestamp,close\n2025-03-01 16:00:00,1\n"
    )
    pq.write_table(
        make_arrow_table("ticks", price_rows("AA", [2, 3])), tmp_path / "ticks.parquet"
    )

    assert "migrated" in run("append-to-files", tmp_path, old_dir, new_dir)
    assert "raw/aa_stock_data.csv" in run("list-files", new_dir)
    run("import-files", new_dir, import_dir, "ticks")

    features_df = catalog()["tick_features"](spark, str(import_dir))
    assert collect_sorted_tuples(features_df, "tick_id", "price_change") == [
        (1, None),
        (2, 1.0),
        (3, 1.0),
    ]


def test_file_commands(spark, run, tmp_path, folder):
    data_dir = tmp_path / "data"
    (data_dir / "raw").mkdir(parents=True)
    (data_dir / "raw/aa_stock_data.csv").write_text(
        "timestamp,close\n2025-03-03 16:00:00,1\n2025-03\n"
    )

    assert (
        run("load-files", data_dir, f"{folder}/load")
        == "1 rows loaded, 1 lines quarantined, 0 files unreadable\n"
    )
    assert "waiting" in run("ingest-files", data_dir, f"{folder}/ingest")
    assert "missing_columns" in run("validate-files", data_dir)
    with pytest.raises(MissingColumnsError):
        run("validate-files", data_dir, "--strict")
    assert "skipped" in run("train-on-files", data_dir, f"{folder}/models", "--once")
    run("watch-files", data_dir, f"{folder}/watch", "--once")
    assert Table(spark, f"{folder}/watch/lines").read().count() == 2


def test_training_options_are_logged(spark, run, odd, folder):
    assert "success" in run(
        "train", odd, folder, "--epochs", 2, "--batch-size", 4, "--sequence-length", 3
    )

    log_df = Table(spark, f"{folder}/sequence_of_3/training_log").read()
    assert set(
        collect_sorted_tuples(log_df, "model_type", "epochs", "sequence_length")
    ) == {("sequence", 2, 3)}
    run("forecast", odd, folder, f"{folder}-advice", "--sequence-length", 3)
    assert collect_sorted_tuples(
        Table(spark, f"{folder}-advice").read(), "symbol"
    ) == collect_sorted_tuples(log_df, "symbol")


def test_advise_uses_models_saved_by_score(spark, run, odd, folder):
    output = run("score", odd, f"{folder}/models")
    run("advise", odd, f"{folder}/models", folder, "--once")

    assert output.startswith(
        f"{Table(spark, f'{folder}/advice').read().count()} forecasts"
    )


def test_merge_bars_persists_history_and_features(spark, run, odd, folder):
    run("merge-bars", odd, folder)

    assert_same_rows(
        BarHistory(spark, f"{folder}/history").read(),
        catalog()["merge_bar_updates"](spark, odd),
    )
    assert_same_rows(
        BarFeatures(spark, f"{folder}/features").read(),
        catalog()["refresh_bar_features"](spark, odd),
    )


def test_refresh_dashboard_overwrites_header(spark, run, odd, folder):
    run("refresh-dashboard", odd, folder)
    run("refresh-dashboard", odd, folder, "--as-of", "2020-01-01T00:00")

    assert (
        collect_sorted_tuples(Table(spark, folder).read(), "data_points") == [(0,)] * 4
    )


@pytest.mark.parametrize(
    "command, options, table",
    [
        ("signal", ["--once"], "signals"),
        ("alert", ["--once", "--threshold", 50], "output"),
        ("follow", ["forecast-errors", "--once"], "pairs"),
        ("train-continuously", ["--once", "--min-new-samples", 3], "training_log"),
        ("train", ["--model", "linear"], "models"),
        ("train-continuously", ["--once", "--model", "linear"], "training_log"),
        ("score", [], "prediction_log"),
        ("score", [], "metrics_log"),
        ("replay", [], ""),
    ],
)
def test_commands_populate_output_tables(
    spark, run, odd, folder, command, options, table
):
    run(command, odd, folder, *options)
    assert not Table(spark, f"{folder}/{table}").read().isEmpty()
