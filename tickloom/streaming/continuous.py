"""Continuous training: bootstrap each symbol's next-close model from history, then update it as new bars arrive."""

from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.defaults import MIN_NEW_ROWS, MIN_TRAINING_ROWS, MOVE_LIMIT_PCT
from tickloom.jobs.logs import log_runs
from tickloom.models.next_move import QUOTE_MODEL, SCALING_TYPE, quote_features
from tickloom.models.regression import MOMENTS_TYPE
from tickloom.models.store import try_read_models
from tickloom.operators.bars import COMBINED_BAR_ORDER, align_bar_schema
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST, TRAIN
from tickloom.session import materialize, create_empty_df
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.table import Batch, KeyedTable, Table
from tickloom.streaming.job import MicroBatchJob

_BAR_COLUMNS = (*COMBINED_BAR_ORDER, "current_price", *QUOTE_MODEL.inputs)
_BAR_TYPE = f"struct<ts: timestamp, is_update: boolean, bar_id: bigint, {', '.join(f'{n}: double' for n in _BAR_COLUMNS[3:])}>"

# One row per symbol. ``waiting`` buffers the bars not yet trained on (fewer than an initial model requires).
# ``anchor`` is the latest processed bar, retained because its label (the move to the next bar) is still pending.
_STATE_SCHEMA = f"""
    symbol string, history_rows bigint, new_rows bigint, updates bigint,
    newest {_BAR_TYPE}, anchor {_BAR_TYPE}, waiting array<{_BAR_TYPE}>,
    moments {MOMENTS_TYPE}, scaling {SCALING_TYPE}, weights array<double>
"""


class ContinuousTrainer(MicroBatchJob):
    """Trains a symbol's model once it has enough bars, and updates it whenever ``min_new_rows`` more are buffered.

    Each update first holds out its latest examples to compute test metrics for ``log``, then trains on those too.
    Feature scaling is fixed by the initial model. A model and its buffered bars are stored in the same row, so
    saving the model and marking its bars as processed is atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_new_rows: int = MIN_NEW_ROWS,
        move_limit_pct: float = MOVE_LIMIT_PCT,
    ):
        super().__init__(spark, folder)
        self.model = replace(QUOTE_MODEL, limit_pct=move_limit_pct)
        self.min_new_rows = min_new_rows
        self.log = Table(spark, f"{folder}/training_log")
        self._no_state = create_empty_df(spark, _STATE_SCHEMA)
        self._use_generation(max(FileSystem(spark, folder).count("generations"), 1))

    def _use_generation(self, generation: int) -> None:
        """Switch the model table and checkpoint together, since resetting one requires resetting the other."""
        self._generation = generation
        self.models = KeyedTable(
            self.spark, f"{self.folder}/generations/{generation}/models"
        )
        self.checkpoint = f"{self.folder}/generations/{generation}/checkpoint"

    def start_from(self, history: DataFrame) -> Self:
        """Load the saved models, or train initial models on ``history`` if they are missing or unreadable."""
        if try_read_models(self.models, self._no_state.columns) is None:
            if self.models.version:
                self._use_generation(self._generation + 1)
            self._learn(self.prepare(history), self._no_state)
        return self

    def prepare(self, bars: DataFrame) -> DataFrame:
        return (
            align_bar_schema(filter_valid_prices(bars))
            .withColumns(quote_features(self.model))
            .select("symbol", *_BAR_COLUMNS)
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        if not self.models.has(batch):
            self._learn(
                rows,
                self.models.read().join(
                    rows.select("symbol").distinct(), "symbol", "left_semi"
                ),
                batch,
            )

    def read(self) -> DataFrame:
        """Return each symbol's training status and the forecast from its latest bar."""
        return (
            self.models.read()
            .select("*", "newest.*")
            .select(
                "symbol",
                "history_rows",
                "new_rows",
                col("weights").isNotNull().alias("has_model"),
                col("current_price").alias("last_price"),
                "updates",
                size("waiting").cast("bigint").alias("waiting_rows"),
                self.model.forecast().alias("next_price"),
            )
        )

    def _learn(
        self, bars: DataFrame, state: DataFrame, batch: Batch | None = None
    ) -> None:
        examples = self.model.trial_examples(
            _merge_bars_with_state(bars, state)
        ).transform(materialize)
        new_state = materialize(
            self._advance(self._summarise(examples.rows).join(state, "symbol", "left"))
        )
        log_runs(
            self.log,
            self.model.trial_quality(examples, new_state),
            self.model.name,
            self.model.inputs,
            batch,
        )
        self.models.upsert(new_state.drop("trial_weights"), batch)

    def _summarise(self, examples: DataFrame) -> DataFrame:
        """Aggregate each symbol's pending bars into counts and moments. Collect them only if few enough to buffer."""
        bar = struct(*_BAR_COLUMNS)
        is_pending = ~col("is_anchor")
        fits_in_buffer = col("length") <= max(MIN_TRAINING_ROWS, self.min_new_rows)
        counts = examples.groupBy("symbol").agg(
            count_if(col("is_new") & ~col("is_update")).alias("arrived_history"),
            count_if(col("is_new") & col("is_update")).alias("arrived_updates"),
            count_if(is_pending).alias("pending_count"),
            sort_array(collect_list(when(is_pending & fits_in_buffer, bar))).alias(
                "pending"
            ),
            F.max(when(col("position") == col("length"), bar)).alias("last_bar"),
        )
        return counts.join(self.model.part_moments(examples), "symbol", "left")

    def _advance(self, summary_with_state: DataFrame) -> DataFrame:
        """Compute each symbol's new state from its previous state and summary, with ``trial_weights`` if trained."""
        had_model = col("weights").isNotNull()
        should_train = col("pending_count") >= when(
            had_model, self.min_new_rows
        ).otherwise(MIN_TRAINING_ROWS)

        def increment(counter: str, amount: Column) -> Column:
            return (coalesce(counter, lit(0)) + amount).alias(counter)

        def update_if_trained(target_column: str, source_column: str) -> Column:
            return (
                when(should_train, col(source_column))
                .otherwise(col(target_column))
                .alias(target_column)
            )

        fitted_model = self.model.learn(TRAIN, TEST, saved="moments", scaling="scaling")
        return summary_with_state.withColumn("learned", fitted_model).select(
            "symbol",
            increment("history_rows", col("arrived_history")),
            increment("new_rows", col("arrived_updates")),
            increment("updates", (should_train & had_model).cast("int")),
            col("last_bar").alias("newest"),
            update_if_trained("anchor", "last_bar"),
            when(should_train, array()).otherwise(col("pending")).alias("waiting"),
            *(
                update_if_trained(name, f"learned.{name}")
                for name in ("moments", "scaling", "weights")
            ),
            when(should_train, col("learned.trial_weights")).alias("trial_weights"),
        )


def _merge_bars_with_state(bars: DataFrame, state: DataFrame) -> Series:
    """Union the new, buffered and anchor bars into a time-ordered series."""

    def with_flags(
        df: DataFrame, is_new: bool = False, is_anchor: bool = False
    ) -> DataFrame:
        return df.withColumns({"is_new": lit(is_new), "is_anchor": lit(is_anchor)})

    buffered = state.select("symbol", inline("waiting"))
    anchors = state.where(col("anchor").isNotNull()).select("symbol", "anchor.*")
    combined = (
        with_flags(bars, is_new=True)
        .unionByName(with_flags(buffered))
        .unionByName(with_flags(anchors, is_anchor=True))
    )
    return Series.of(combined, COMBINED_BAR_ORDER)
