"""Load price files from the raw folder into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tickloom.defaults import MIN_NEW_ROWS
from tickloom.functions.text import data_line_count
from tickloom.operators.joins import lookup_join
from tickloom.schemas import BAR_VALUES, double_columns_ddl
from tickloom.session import cached, concurrently, materialize
from tickloom.sources.layouts import partition_by_symbol
from tickloom.sources.ledger import IngestionLedger
from tickloom.sources.price_files import (
    data_lines,
    filter_valid_rows,
    parse_lines,
    filter_price_files,
    filter_rejected_lines,
)
from tickloom.sources.table import Table

PRICES_SCHEMA = f"path string, line_no bigint, symbol string, ts timestamp, {double_columns_ddl(BAR_VALUES)}"


class PriceFileLoader:
    """Loads all price files into ``prices``, routing rejected lines to ``quarantine`` and unreadable files to ``unreadable``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.prices = Table(spark, f"{output_dir}/prices", partition_by_symbol("ts"))
        self.quarantine = Table(spark, f"{output_dir}/quarantine")
        self.unreadable = Table(spark, f"{output_dir}/unreadable")

    def load(self, files: DataFrame, fill_missing: float | None = None) -> DataFrame:
        """Overwrite all three tables and return the prices. Columns missing from a header default to ``fill_missing``."""
        files = filter_price_files(files)
        with cached(parse_lines(files, fill_missing)) as parsed:
            concurrently(
                self.spark,
                lambda: self.prices.replace(
                    filter_valid_rows(parsed).to(StructType.fromDDL(PRICES_SCHEMA))
                ),
                lambda: self.quarantine.replace(filter_rejected_lines(parsed)),
                lambda: self.unreadable.replace(
                    files.where(col("content").isNull()).drop("content")
                ),
            )
        return self.prices.read()


class NewFileIngest:
    """Ingests each price file once by appending its data to ``lines`` and then recording its path in ``ledger``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.lines = Table(
            spark, f"{output_dir}/lines", partition_by_symbol("path", "line_no")
        )
        self.ledger = IngestionLedger(spark, f"{output_dir}/ledger", self.lines)

    def ingest(self, files: DataFrame, min_lines: int = MIN_NEW_ROWS) -> DataFrame:
        """Ingest files not yet in the ledger and return the status of each: processed or waiting.

        A symbol's new files are deferred until they total ``min_lines`` data lines, the minimum for a model update.
        """
        new_files = self.ledger.new_files(filter_price_files(files))
        line_counts = new_files.select(
            "path", "symbol", data_line_count("content").alias("data_lines")
        )
        symbol_totals = line_counts.groupBy("symbol").agg(
            F.sum("data_lines").alias("symbol_lines")
        )
        is_ready = col("symbol_lines") >= min_lines
        report = materialize(
            lookup_join(line_counts, symbol_totals).select(
                *line_counts.columns,
                "symbol_lines",
                when(is_ready, "processed").otherwise("waiting").alias("status"),
            )
        )
        ready_files = report.where(is_ready)
        with self.ledger.taking(ready_files) as batch:
            self.lines.append(
                data_lines(ready_files.join(files.select("path", "content"), "path")),
                batch,
            )
        return report
