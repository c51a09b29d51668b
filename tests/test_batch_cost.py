"""Tests that micro-batch I/O depends on batch size and does not grow with the job's history."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import timestamp_at, make_df
from tickloom.sources.messages import encode_ticks
from tickloom.sources.table import Batch, Table
from tickloom.streaming.intake import TopicConsumer
from tickloom.streaming.live_series import LiveFeatures
from tickloom.streaming.matching import ForecastMatcher
from tickloom.streaming.windows import FeedSessions

BATCHES, BATCHES_PER_DAY = 40, 4


def as_messages(ticks):
    return [
        encode_ticks(ticks).select(
            "message_id", lit(timestamp_at()).alias("appended_at"), "payload"
        )
    ]


def with_forecasts(ticks):
    forecast_exprs = [
        "tick_id AS prediction_id",
        "symbol",
        "ts",
        "1D AS predicted_price",
        "ts AS made_at",
    ]
    return [ticks, ticks.selectExpr(*forecast_exprs)]


@pytest.mark.parametrize(
    "new_job, inputs",
    [
        (TopicConsumer, as_messages),
        (ForecastMatcher, with_forecasts),
        (FeedSessions, None),
        (LiveFeatures, None),
    ],
)
def test_rows_read_and_written_do_not_grow_with_history(
    spark, folder, monkeypatch, new_job, inputs
):
    job = new_job(spark, folder)
    original_read = Table.read
    rows_read = []
    rows_written = []
    seen_files = set()

    def count_rows(files) -> int:
        return sum(
            pq.read_metadata(str(file).removeprefix("file://")).num_rows
            for file in files
        )

    def read_and_count(*args, **kwargs):
        df = original_read(*args, **kwargs)
        rows_read[-1] += count_rows(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", read_and_count)
    for batch_id in range(BATCHES):
        ts = timestamp_at(hours=batch_id * 24 / BATCHES_PER_DAY)
        rows = [
            {
                "tick_id": 10 * batch_id + n,
                "symbol": f"S{n}",
                "ts": ts,
                "current_price": 1.0,
            }
            for n in range(10)
        ]
        ticks = make_df(spark, "ticks", rows)
        rows_read.append(0)
        job.process(
            job.prepare(*(inputs(ticks) if inputs else [ticks])),
            Batch("test", batch_id),
        )
        new_files = set(Path(folder).rglob("*.parquet")) - seen_files
        rows_written.append(count_rows(new_files))
        seen_files |= new_files

    early_batches = slice(2 * BATCHES_PER_DAY)
    assert max(rows_read) == max(rows_read[early_batches]) > 0
    assert max(rows_written) == max(rows_written[early_batches]) > 0
