"""Evaluate retraining triggers on the latest data, or replay them over the full history."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.defaults import MIN_NEW_ROWS
from tickloom.functions.clock import MICROS_PER_MINUTE, micros_between
from tickloom.functions.numeric import finite_or_null
from tickloom.operators.indicators import price_series
from tickloom.operators.joins import lookup_join
from tickloom.operators.latest import get_latest_per_key, get_max_timestamp
from tickloom.operators.segments import SEGMENT_COL
from tickloom.operators.series import Series
from tickloom.schemas import RUN_ORDER


@dataclass(frozen=True)
class RetrainingTriggers:
    """Retraining thresholds: new tick count, model age (given a minimum of new ticks) and minimum accuracy."""

    new_points: int = 30
    max_age_minutes: int = 120
    min_new_points: int = MIN_NEW_ROWS
    min_accuracy: float = 0.95

    @property
    def max_age_micros(self) -> int:
        return self.max_age_minutes * MICROS_PER_MINUTE


def evaluate_triggers(
    ticks: DataFrame,
    runs: DataFrame,
    triggers: RetrainingTriggers = RetrainingTriggers(),
) -> DataFrame:
    """Flag the triggers that have fired since each quoted symbol's last training run, as of the latest tick."""
    accuracy = finite_or_null("test_direction_accuracy").alias("accuracy")
    last_runs = get_latest_per_key(
        runs.select("symbol", *RUN_ORDER, accuracy), RUN_ORDER
    )
    last_trained = col("last_trained")
    symbol_stats = (
        lookup_join(ticks, last_runs.withColumnRenamed("ts", "last_trained"))
        .groupBy("symbol")
        .agg(
            F.max(last_trained).alias("last_trained"),
            count_if(last_trained.isNull() | (col("ts") > last_trained)).alias(
                "new_points"
            ),
            F.max("accuracy").alias("accuracy"),
        )
    )
    flags = {
        "enough_new": col("new_points") >= triggers.new_points,
        "low_accuracy": coalesce(col("accuracy") < triggers.min_accuracy, lit(False)),
        "too_old": coalesce(
            micros_between(last_trained, get_max_timestamp(ticks))
            >= triggers.max_age_micros,
            lit(False),
        ),
    }
    return (
        symbol_stats.withColumns(flags)
        .withColumn("due", greatest(*flags))
        .drop("accuracy")
    )


class _TriggerState(NamedTuple):
    """Per-symbol trigger state: training run count, ticks since the last run, and model expiry time."""

    trainings: int = 0
    waiting: int = 0
    too_old_at: int = 2**63 - 1


def replay_triggers(
    ticks: DataFrame, triggers: RetrainingTriggers = RetrainingTriggers()
) -> DataFrame:
    """Replay the new-data and age triggers over each symbol's ticks, returning one row per triggered training run.

    Each run resets the tick count and model age, so it depends on the previous run. However, a segment's first
    run always falls on one of its first few ticks. The segments of a long series are replayed in parallel from
    each candidate tick, then the results are chained to determine each segment's start state.
    """
    series = price_series(ticks).assign(micros=unix_micros("ts"))
    df = series.rows.withColumns(
        {name: lit(None).cast("bigint") for name in _TriggerState._fields}
    )
    if series.cuts:
        df = series.with_carries(
            series.rows, _compute_segment_start_states(series, triggers)
        )
    df = df.select(
        "symbol",
        "tick_id",
        "micros",
        (row_number().over(series.window()) == 1).alias("opens_segment"),
        *(
            coalesce(name, lit(initial)).alias(name)
            for name, initial in _TriggerState()._asdict().items()
        ),
    ).sortWithinPartitions(*series.segment_key, *series.order)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _TriggerState()
        for batch in batches:
            start_indices = np.flatnonzero(batch["opens_segment"])
            start_states = zip(
                *(
                    batch[name].to_numpy()[start_indices].tolist()
                    for name in _TriggerState._fields
                )
            )
            resets = dict(zip(start_indices.tolist(), start_states))
            fired, state = _scan_triggers(
                state, batch["micros"].to_numpy().tolist(), triggers, resets
            )
            indices, run_numbers, new_points = (
                np.array(fired, np.int64).reshape(-1, 3).T
            )
            trigger_ticks = batch.select(["symbol", "tick_id", "micros"]).take(indices)
            yield trigger_ticks.append_column(
                "training_no", pa.array(run_numbers)
            ).append_column("new_points", pa.array(new_points))

    reason = (
        when(col("training_no") == 1, "initial")
        .when(col("new_points") == triggers.new_points, "new_data")
        .otherwise("age")
    )
    runs = df.mapInArrow(
        replay_partition,
        "symbol string, tick_id long, micros long, training_no long, new_points long",
    )
    ts = timestamp_micros("micros").alias("ts")
    return runs.select(
        "symbol", "training_no", "tick_id", ts, "new_points", reason.alias("reason")
    )


def _scan_triggers(
    state: _TriggerState,
    timestamps: Iterable[int],
    triggers: RetrainingTriggers,
    resets: Mapping[int, tuple] | None = None,
) -> tuple[list[tuple[int, int, int]], _TriggerState]:
    """Scan ``timestamps`` and return each triggered run's (index, run number, new points), plus the final state."""
    run_count, new_points, expires_at = state
    fired = []
    for index, ts in enumerate(timestamps):
        if resets and index in resets:
            run_count, new_points, expires_at = resets[index]
        new_points += 1
        if new_points == triggers.new_points or (
            ts >= expires_at and new_points >= triggers.min_new_points
        ):
            fired.append((index, run_count + 1, new_points))
            run_count = run_count + 1
            new_points = 0
            expires_at = ts + triggers.max_age_micros
    return fired, _TriggerState(run_count, new_points, expires_at)


def _compute_segment_start_states(
    series: Series, triggers: RetrainingTriggers
) -> DataFrame:
    """Compute the trigger state at the start of each segment of the split series."""

    def compute_end_states(key: tuple[pa.Scalar, ...], ticks: pa.Table) -> pa.Table:
        """Compute the segment's end state for each tick that could trigger its first training run."""
        timestamps = np.sort(ticks["micros"].to_numpy())
        last_run_idx = np.arange(min(triggers.new_points, len(timestamps)))
        candidate_ts = timestamps[last_run_idx]
        run_counts = np.ones_like(last_run_idx)
        indices = np.arange(len(timestamps))
        expiry_idx = np.searchsorted(timestamps, timestamps + triggers.max_age_micros)
        next_run_idx = np.clip(
            expiry_idx,
            indices + max(triggers.min_new_points, 1),
            indices + triggers.new_points,
        )
        while (has_next := next_run_idx[last_run_idx] < len(timestamps)).any():
            last_run_idx = np.where(has_next, next_run_idx[last_run_idx], last_run_idx)
            run_counts = run_counts + has_next
        end_states = np.column_stack(
            [
                run_counts,
                len(timestamps) - 1 - last_run_idx,
                timestamps[last_run_idx] + triggers.max_age_micros,
            ]
        )
        return pa.table(
            {
                "symbol": [key[0]],
                SEGMENT_COL: [key[1]],
                "head": [candidate_ts],
                "ends": [end_states.tolist()],
            }
        )

    def propagate_states(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by(SEGMENT_COL)
        states = [_TriggerState()]
        for segment in segments.to_pylist()[:-1]:
            fired, state = _scan_triggers(states[-1], segment["head"], triggers)
            if fired:
                run_count, new_points, expires_at = segment["ends"][fired[0][0]]
                state = _TriggerState(
                    states[-1].trainings + run_count, new_points, expires_at
                )
            states.append(state)
        state_columns = dict(zip(_TriggerState._fields, zip(*states)))
        return pa.table(
            {
                "symbol": segments["symbol"],
                SEGMENT_COL: segments[SEGMENT_COL],
                **state_columns,
            }
        )

    key_schema = f"symbol string, {SEGMENT_COL} int"
    return (
        series.rows.where(series.cuts.affects)
        .select(*series.segment_key, "micros")
        .groupBy(*series.segment_key)
        .applyInArrow(
            compute_end_states,
            f"{key_schema}, head array<long>, ends array<array<long>>",
        )
        .groupBy("symbol")
        .applyInArrow(
            propagate_states,
            f"{key_schema}, trainings long, waiting long, too_old_at long",
        )
    )
