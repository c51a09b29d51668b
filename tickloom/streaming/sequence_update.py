"""Incrementally update each symbol's sequence model as new bars arrive."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tickloom.defaults import MIN_NEW_ROWS, MIN_TRAINING_ROWS
from tickloom.models.sequence import SequenceTrainer
from tickloom.operators.bars import COMBINED_BAR_ORDER, align_bar_schema
from tickloom.operators.features import build_bar_samples
from tickloom.operators.joins import lookup_join
from tickloom.operators.latest import get_last_n_per_key
from tickloom.schemas import BAR_VALUES
from tickloom.session import cached, materialize
from tickloom.sources.layouts import partition_by_symbol
from tickloom.sources.table import Batch, Table
from tickloom.streaming.job import MicroBatchJob

_UPDATE_ID_SEQUENCE = "update ids"


class SequenceUpdater(MicroBatchJob):
    """Updates a symbol's model once ``min_new_rows`` bars are pending, or trains a new one when there is enough data.

    The history is read once. After that, ``learned`` stores all bars used in training, and ``recent`` stores pending
    bars plus the last ``context_bars`` trained bars as context. If a pending bar's lookback exceeds that context, as
    it can for late-arriving data, the symbol's bars are read from ``learned``. ``context_bars`` therefore has no effect
    on models or forecasts.
    """

    def __init__(
        self,
        trainer: SequenceTrainer,
        min_new_rows: int = MIN_NEW_ROWS,
        context_bars: int = 100,
    ):
        super().__init__(trainer.spark, trainer.folder)
        self.trainer = trainer
        self.min_new_rows = min_new_rows
        self.context_bars = context_bars
        self.recent = Table(self.spark, f"{self.folder}/recent_bars")
        self.learned = Table(
            self.spark,
            f"{self.folder}/learned_bars",
            partition_by_symbol(*COMBINED_BAR_ORDER),
        )

    def start_from(self, history: DataFrame) -> Self:
        """Bootstrap from ``history``, training the symbols whose saved model is missing or unreadable."""
        self.trainer.train(history)
        if not self.recent.exists():
            bars = _to_pending_bars(history)
            trained_symbols = self._trained(bars)
            self.learned.replace(self._just_learned(bars, trained_symbols))
            self.recent.replace(self._still_needed(bars, trained_symbols))
        elif not self.learned.exists():
            raise FileNotFoundError(
                f"No table at {self.learned.path}, which late bars need; start in a new folder"
            )
        return self

    def update(self, updates: DataFrame) -> DataFrame:
        """Process updates after the last committed ``update_id`` and return the evaluation forecasts."""
        if (
            last_saved_id := self.trainer.models.reached(_UPDATE_ID_SEQUENCE)
        ) is not None:
            # First complete any update interrupted after saving its models, to avoid writing duplicate bars.
            self.process(
                self._fresh(updates).where(col("update_id") <= last_saved_id),
                Batch(_UPDATE_ID_SEQUENCE, last_saved_id),
            )
        new_updates = self._fresh(updates)
        max_update_id = new_updates.agg(F.max("update_id")).first()[0]
        self.process(
            new_updates,
            (
                None
                if max_update_id is None
                else Batch(_UPDATE_ID_SEQUENCE, max_update_id)
            ),
        )
        forecasts = self.trainer.forecasts.read()
        return forecasts.select(
            "is_update", "bar_id", "symbol", "part", "actual_price", "predicted_price"
        )

    def process(self, batch_df: DataFrame, batch: Batch | None) -> None:
        if self.recent.has(batch):
            return
        with cached(
            _to_pending_bars(batch_df).unionByName(self.recent.read())
        ) as buffered_bars:
            bars = self._with_predecessors(buffered_bars)
            if not self.trainer.models.has(batch):
                self.trainer.update(
                    lookup_join(
                        bars,
                        _materialize_symbols(self._due(buffered_bars)),
                        how="left_semi",
                    ),
                    batch,
                )
            trained_symbols = self._trained(buffered_bars)
            self.learned.append(
                self._just_learned(buffered_bars, trained_symbols), batch
            )
            self.recent.replace(self._still_needed(bars, trained_symbols), batch)

    def _fresh(self, updates: DataFrame) -> DataFrame:
        last_committed_id = self.recent.reached(_UPDATE_ID_SEQUENCE)
        return (
            updates
            if last_committed_id is None
            else updates.where(col("update_id") > last_committed_id)
        )

    def _due(self, bars: DataFrame) -> DataFrame:
        """Return the symbols with enough pending bars for training, with a ``has_model`` flag."""
        symbols_with_model = self.trainer.models.read().select(
            "symbol", lit(True).alias("has_model")
        )
        pending_counts = (
            bars.where("is_waiting")
            .groupBy("symbol")
            .count()
            .join(symbols_with_model, "symbol", "left")
        )
        min_rows = when(col("has_model"), self.min_new_rows).otherwise(
            MIN_TRAINING_ROWS
        )
        return pending_counts.where(col("count") >= min_rows)

    def _short_of_context(self, bars: DataFrame) -> DataFrame:
        """Return previously trained symbols that are due for training and need their full history.

        These lack either a model or a full sequence of samples before their first pending bar. The check counts
        samples rather than bars because a sequence can skip any number of incomplete bars.
        """
        sort_key = struct(*COMBINED_BAR_ORDER)
        symbol_stats = bars.groupBy("symbol").agg(
            F.min(when(col("is_waiting"), sort_key)).alias("first_waiting"),
            bool_or(~col("is_waiting")).alias("has_context"),
        )
        due_symbols = (
            self._due(bars)
            .join(symbol_stats, "symbol")
            .where("has_model OR has_context")
        )
        context_samples = build_bar_samples(
            bars.where("NOT is_waiting"), COMBINED_BAR_ORDER
        ).rows
        preceding_samples = lookup_join(
            context_samples, due_symbols.where("has_model"), how="inner"
        ).where(sort_key < col("first_waiting"))
        symbols_with_full_context = (
            preceding_samples.groupBy("symbol")
            .count()
            .where(col("count") >= self.trainer.length)
        )
        return due_symbols.select("symbol").join(
            symbols_with_full_context, "symbol", "left_anti"
        )

    def _with_predecessors(self, bars: DataFrame) -> DataFrame:
        """For symbols with insufficient context, replace the context with all their bars from ``learned``."""
        backfill_symbols = materialize(self._short_of_context(bars))
        partitions = self.learned.layout.partitions_of(backfill_symbols)
        if not partitions:
            return bars
        # Exclude bars that a replayed batch has already written but that are still pending in ``bars``.
        stored_bars = (
            self.learned.read(partitions)
            .where(col("recent_version") < self.recent.version)
            .drop("recent_version")
        )
        backfill_bars = lookup_join(
            stored_bars, backfill_symbols, how="left_semi"
        ).withColumn("is_waiting", lit(False))
        context = lookup_join(
            bars.where("NOT is_waiting"), backfill_symbols, how="left_anti"
        )
        return materialize(
            bars.where("is_waiting").unionByName(context).unionByName(backfill_bars)
        )

    def _trained(self, bars: DataFrame) -> DataFrame:
        """Return the symbols whose models were trained on their pending bars. Call after training."""
        return _materialize_symbols(self._due(bars).where("has_model"))

    def _just_learned(self, bars: DataFrame, trained_symbols: DataFrame) -> DataFrame:
        """Return the pending bars just used in training, tagged with the pre-training version of ``recent``."""
        trained_bars = lookup_join(
            bars.where("is_waiting"), trained_symbols, how="left_semi"
        )
        return trained_bars.drop("is_waiting").withColumn(
            "recent_version", lit(self.recent.version).cast("bigint")
        )

    def _still_needed(self, bars: DataFrame, trained_symbols: DataFrame) -> DataFrame:
        """Return the bars to retain after training: context for trained symbols and all bars for the rest."""
        context = get_last_n_per_key(
            lookup_join(bars, trained_symbols, how="left_semi"),
            self.context_bars,
            COMBINED_BAR_ORDER,
        ).drop("recency")
        return context.withColumn("is_waiting", lit(False)).unionByName(
            lookup_join(bars, trained_symbols, how="left_anti")
        )


def _materialize_symbols(df: DataFrame) -> DataFrame:
    """Materialize the symbols so Spark knows their size and avoids an unnecessary shuffle of the bars in joins."""
    return materialize(df.select("symbol"))


def _to_pending_bars(bars: DataFrame) -> DataFrame:
    return align_bar_schema(bars).select(
        "symbol", *COMBINED_BAR_ORDER, *BAR_VALUES, lit(True).alias("is_waiting")
    )
