"""Storage common to all trainers: saved models, a training log and per-symbol statuses."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tickloom.operators.joins import lookup_join
from tickloom.operators.tally import count_rows_per_symbol
from tickloom.sources.table import KeyedTable, Table

_log = logging.getLogger(__name__)


class ModelStore:
    """A trainer's tables. ``models`` holds each symbol's current model and the table ``version`` that wrote it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.models = KeyedTable(spark, f"{folder}/models")
        self.log = Table(spark, f"{folder}/training_log")
        self.statuses = Table(spark, f"{folder}/statuses")

    def to_train(self, df: DataFrame, force: bool) -> DataFrame:
        """Return the rows for symbols without a usable saved model, or all rows if ``force`` is set.

        A corrupt model table is reset so that training can rebuild it.
        """
        saved_models = self.load()
        if saved_models is None and self.models.version:
            self.models.reset()
        return (
            df
            if force or saved_models is None
            else lookup_join(df, saved_models.select("symbol"), how="left_anti")
        )

    def load(self) -> DataFrame | None:
        """Return the usable saved models, or None if the table is missing or corrupt."""
        return try_read_models(self.models, ["*"])

    def save(self, models: DataFrame) -> DataFrame:
        """Upsert one model per symbol as a new table version and return the upserted rows."""
        self.models.upsert(models)
        return self.models.last_upserted()

    def report(self, df: DataFrame, failed: DataFrame | None = None) -> None:
        """Write the training status of each symbol in ``df``: success, error, skipped or insufficient_data."""
        outcomes = {
            "success": self.models.last_upserted(),
            "error": df.limit(0) if failed is None else failed,
            "skipped": self.models.read(),
        }
        status = coalesce(
            *(when(col(name) > 0, name) for name in outcomes), lit("insufficient_data")
        )
        counts = count_rows_per_symbol(rows=df, **outcomes).where(col("rows") > 0)
        self.statuses.replace(counts.select("symbol", "rows", status.alias("status")))


def try_read_models(table: Table, columns: Sequence[str]) -> DataFrame | None:
    """Read ``columns`` from a model table, or return None if it is missing, corrupt or has an incompatible schema.

    Other errors, such as a cluster failure, are re-raised because they do not indicate a problem with the models.
    """
    try:
        if not table.exists():
            return None
        models = table.read().select(*columns)
        models.write.save(format="noop", mode="append")
        return models
    except (ValueError, PySparkException, Py4JJavaError) as error:
        if not isinstance(
            error, ValueError | AnalysisException
        ) and "FAILED_READ_FILE" not in str(error):
            raise
        _log.warning("The saved models at %s cannot be read: %s", table.path, error)
        return None
