"""Tests for the number of shuffles the sequence updater needs to write a micro-batch's results."""

import re

from tests.support import bar_rows, make_df, random_walk, collect_sorted_tuples
from tickloom.models.descent import GradientDescent
from tickloom.models.sequence import SequenceTrainer
from tickloom.sources.table import Batch, Table
from tickloom.streaming.sequence_update import SequenceUpdater


def test_update_writes_models_without_shuffle_and_shuffles_bars_once(
    spark, folder, monkeypatch, capsys
):
    bars = bar_rows("A", random_walk(66))
    trainer = SequenceTrainer(spark, folder, GradientDescent(epochs=1))
    history = make_df(
        spark, "daily_bars", bars[:60] + bar_rows("QUIET", random_walk(40))
    )
    updater = SequenceUpdater(trainer).start_from(history)
    original_write = Table._write
    shuffle_counts = {}

    def count_shuffles_and_write(table, df, *args):
        table.layout.arrange(df).explain()
        # Strip cached subplans: explain() prints them even though they are not re-executed.
        plan = re.sub(
            r"(?m)^([ :]*)\+- InMemoryRelation.*\n(\1 .*\n)*",
            "",
            capsys.readouterr().out,
        )
        shuffle_counts[table.path] = len(re.findall(r"\bExchange ", plan))
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", count_shuffles_and_write)

    updater.process(make_df(spark, "bar_updates", bars[60:]), Batch("feed", 0))

    assert [
        shuffle_counts[table.path]
        for table in (trainer.models, updater.learned, updater.recent)
    ] == [0, 1, 1]
    assert collect_sorted_tuples(trainer.models.read(), "symbol", "version") == [
        ("A", 2),
        ("QUIET", 1),
    ]
