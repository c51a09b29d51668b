"""File-based incremental training: new price files update each symbol's saved model before entering the ledger."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from tickloom.defaults import MIN_NEW_ROWS, MIN_TRAINING_ROWS, MOVE_LIMIT_PCT
from tickloom.jobs.logs import log_runs
from tickloom.models.next_move import QUOTE_MODEL, SCALING_TYPE, quote_features
from tickloom.models.regression import MOMENTS_TYPE
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.joins import lookup_join
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST, TRAIN
from tickloom.operators.tally import count_rows_per_symbol
from tickloom.schemas import double_columns_ddl
from tickloom.session import concurrently, materialize, create_empty_df
from tickloom.sources.ledger import IngestionLedger
from tickloom.sources.price_files import (
    filter_valid_rows,
    parse_lines,
    filter_price_files,
    filter_rejected_lines,
)
from tickloom.sources.table import Batch, KeyedTable, Table

_SORT_COLUMNS = ("ts", "path", "line_no")
_VALUE_COLUMNS = ("current_price", *QUOTE_MODEL.inputs)

# ``newest`` is the last row the model has seen. It is stored because its label, the next move, is not known yet.
_MODEL_SCHEMA = f"""
    symbol string, learned_rows bigint, newest struct<ts timestamp, path string, line_no bigint, {double_columns_ddl(_VALUE_COLUMNS)}>,
    moments {MOMENTS_TYPE}, scaling {SCALING_TYPE}, weights array<double>
"""


class FileTrainer:
    """Maintains a next-move model per symbol, a training ``log`` and a ``ledger`` of processed files.

    Each model stores the moments of its training rows, so files are parsed only once for symbols that have a model.
    Rejected lines go to ``quarantine``, and unreadable files are recorded in ``unreadable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_new_rows: int = MIN_NEW_ROWS,
        move_limit_pct: float = MOVE_LIMIT_PCT,
    ):
        self.spark = spark
        self.min_new_rows = min_new_rows
        self.model = replace(QUOTE_MODEL, limit_pct=move_limit_pct)
        self.models = KeyedTable(spark, f"{folder}/models")
        self.log = Table(spark, f"{folder}/training_log")
        self.ledger = IngestionLedger(spark, f"{folder}/processed_files", self.models)
        self.quarantine = Table(spark, f"{folder}/quarantine")
        self.unreadable = Table(spark, f"{folder}/unreadable")

    def update(self, files: DataFrame) -> DataFrame:
        """Train on files not yet in the ledger and return a report row for each symbol that has price files.

        A symbol without a model is first bootstrapped from its files in the ledger, if they have enough rows. Its
        status is then ``updated`` (scaling unchanged) if it has at least ``min_new_rows`` new rows, ``trained`` if it
        had no model and now has enough rows, or otherwise ``skipped``, leaving its files for a later run.
        """
        files = filter_price_files(files)
        new_files = materialize(self.ledger.new_files(files.select("path", "symbol")))
        new_file_flags = new_files.select("path", lit(True).alias("is_new"))
        flagged_files = files.join(new_file_flags, "path", "left").fillna(
            {"is_new": False}
        )
        files_to_parse = lookup_join(
            flagged_files, self._saved().select("symbol", "learned_rows")
        ).where("is_new OR learned_rows IS NULL")
        parsed_lines = materialize(parse_lines(files_to_parse, keep=["is_new"]))
        rows = filter_valid_prices(filter_valid_rows(parsed_lines)).withColumns(
            quote_features(self.model)
        )
        known_rows = rows.where("NOT is_new")
        new_rows = rows.where("is_new")
        counts = materialize(
            count_rows_per_symbol(
                files=files,
                new_files=new_files,
                new_rows=new_rows,
                known_rows=known_rows,
            )
        )
        concurrently(
            self.spark,
            lambda: self.quarantine.append_missing(
                filter_rejected_lines(parsed_lines), ["path", "line_no"]
            ),
            lambda: self.unreadable.append_missing(
                files_to_parse.where("content IS NULL").select("path"), ["path"]
            ),
            lambda: self._learn(
                known_rows, counts.where(col("known_rows") >= MIN_TRAINING_ROWS)
            ),
        )

        had_model = col("learned_rows").isNotNull()
        status = (
            when(had_model & (col("new_rows") >= self.min_new_rows), "updated")
            .when(
                ~had_model & (col("known_rows") + col("new_rows") >= MIN_TRAINING_ROWS),
                "trained",
            )
            .otherwise("skipped")
        )
        prior_state = materialize(
            counts.join(self._saved(), "symbol", "left").withColumn("status", status)
        )
        symbols_to_train = prior_state.where("status != 'skipped'").select(
            "symbol", "status"
        )
        with self.ledger.taking(
            lookup_join(new_files, symbols_to_train, how="left_semi")
        ) as batch:
            self._learn(
                lookup_join(rows, symbols_to_train, how="inner").where(
                    "is_new OR status = 'trained'"
                ),
                symbols_to_train,
                batch,
            )
        return self._report(prior_state, rows)

    def _saved(self) -> DataFrame:
        return (
            self.models.read().drop("version")
            if self.models.exists()
            else create_empty_df(self.spark, _MODEL_SCHEMA)
        )

    def _learn(
        self, rows: DataFrame, symbols: DataFrame, batch: Batch | None = None
    ) -> None:
        """Log metrics for ``symbols`` with their latest ``rows`` held out, then upsert models fitted on all rows."""
        saved_models = self._saved().join(symbols, "symbol", "left_semi")
        symbol_rows = lookup_join(
            rows, symbols.select("symbol"), how="left_semi"
        ).select("symbol", *_SORT_COLUMNS, *_VALUE_COLUMNS)
        series = Series.of(
            symbol_rows.unionByName(saved_models.select("symbol", "newest.*")),
            _SORT_COLUMNS,
        )
        examples = self.model.trial_examples(series).transform(materialize)
        row_struct = struct(*_SORT_COLUMNS, *_VALUE_COLUMNS).alias("last")
        latest_rows = examples.rows.where("position = length").select(
            "symbol", "length", row_struct
        )
        fitted_model = self.model.learn(
            TRAIN, TEST, saved="moments", scaling="scaling"
        ).alias("learned")
        row_count = (coalesce("learned_rows", lit(1)) + col("length") - 1).alias(
            "learned_rows"
        )
        merged = latest_rows.join(
            self.model.part_moments(examples.rows), "symbol"
        ).join(saved_models, "symbol", "left")
        models = merged.select(
            "symbol", row_count, col("last").alias("newest"), fitted_model
        )
        models = materialize(
            models.select("symbol", "learned_rows", "newest", "learned.*")
        )
        log_runs(
            self.log,
            self.model.trial_quality(examples, models),
            self.model.name,
            self.model.inputs,
            batch,
        )
        self.models.upsert(models.drop("trial_weights"), batch)

    def _report(self, prior_state: DataFrame, rows: DataFrame) -> DataFrame:
        latest_rows = rows.groupBy("symbol").agg(
            F.max(struct(*_SORT_COLUMNS, *_VALUE_COLUMNS)).alias("last")
        )
        baseline = prior_state.join(latest_rows, "symbol", "left").withColumn(
            "last", greatest("last", "newest")
        )
        baseline = baseline.select("*", "last.*").withColumn(
            "before_price", self.model.forecast()
        )
        updated_models = self._saved().select("symbol", "scaling", "weights")
        return (
            baseline.drop("scaling", "weights")
            .join(updated_models, "symbol", "left")
            .select(
                "symbol",
                "new_files",
                "new_rows",
                coalesce("learned_rows", "known_rows").alias("known_rows"),
                "status",
                when(col("status") == "skipped", 0)
                .otherwise(col("new_files"))
                .alias("marked_files"),
                col("current_price").alias("last_price"),
                "before_price",
                self.model.forecast().alias("after_price"),
            )
        )
