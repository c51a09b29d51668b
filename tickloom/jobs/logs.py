"""Log tables for training runs, model metrics and forecasts, plus the model version registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest, lit, xxhash64
from pyspark.sql.types import StructType

from tickloom.operators.monitoring import assign_model_versions
from tickloom.operators.splits import assign_sequential_ids
from tickloom.schemas import DATASETS
from tickloom.sources.table import Batch, Table
from tickloom.sources.tick_store import TimeSeriesTable

_ENTRY_ID_SOURCE = "entry ids"


def log_runs(
    log: Table,
    runs: DataFrame,
    model_type: str,
    features: Sequence[str] = (),
    batch: Batch | None = None,
) -> None:
    """Append one entry per symbol in ``runs``. Missing metrics default to null, and ``ts`` to the current time.

    All trainers use the ``training_log`` schema so that the monitoring jobs can read their logs.
    """
    now = current_timestamp()
    enriched_runs = runs.withColumns(
        {
            "run_id": xxhash64("symbol", now, lit(model_type)),
            "ts": col("ts") if "ts" in runs.columns else now,
            "model_type": lit(model_type),
            "features": lit(",".join(features)),
        }
    )
    entries = enriched_runs.select(
        *(
            (col(field.name) if field.name in enriched_runs.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(DATASETS["training_log"])
        )
    )
    log.append(entries, batch)


def register_runs(registry: Table, runs: DataFrame) -> DataFrame:
    """Register new training runs as model versions and return the updated registry.

    Versions are ordered by timestamp, so a late-arriving run renumbers the versions after it.
    """
    runs = registry.absent(
        runs.select("symbol", "run_id", "ts", "model_type", "test_mse"), ["run_id"]
    )
    if registry.exists():
        runs = runs.unionByName(
            registry.read().withColumnRenamed("valid_from", "ts").select(*runs.columns)
        )
    registry.replace(assign_model_versions(runs))
    return registry.read()


class ServiceLogs:
    """A model service's ``metrics`` and ``forecasts``, stored as ``metrics_log`` and ``prediction_log`` datasets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.metrics = Table(spark, f"{folder}/metrics_log")
        self.forecasts = TimeSeriesTable(spark, f"{folder}/prediction_log")

    def add_metrics(self, metrics: DataFrame, model_id: str) -> None:
        """Log per-symbol metrics once per model. An entry's timestamp never precedes the symbol's previous entry."""
        if self.metrics.exists():
            last_timestamps = (
                self.metrics.read().groupBy("symbol").agg(F.max("ts").alias("last_ts"))
            )
            metrics = metrics.join(last_timestamps, "symbol", "left").withColumn(
                "ts", greatest("ts", "last_ts")
            )
        _append_with_sequential_ids(
            self.metrics, "metrics_log", metrics, "symbol", Batch(model_id, 0)
        )

    def add_forecasts(self, scored: DataFrame, model_id: str) -> None:
        """Log a model's forecasts for ticks above its ``tick_id`` high-water mark."""
        high_water_mark = self.forecasts.reached(model_id)
        new_forecasts = (
            scored
            if high_water_mark is None
            else scored.where(col("tick_id") > high_water_mark)
        )
        max_tick_id = new_forecasts.agg(F.max("tick_id")).first()[0]
        entries = new_forecasts.withColumn("made_at", current_timestamp())
        batch = None if max_tick_id is None else Batch(model_id, max_tick_id)
        _append_with_sequential_ids(
            self.forecasts, "prediction_log", entries, "tick_id", batch
        )


def _append_with_sequential_ids(
    log: Table, dataset: str, entries: DataFrame, order_by: str, batch: Batch | None
) -> None:
    if not log.has(batch):
        columns = StructType.fromDDL(DATASETS[dataset]).names
        last_id = log.reached(_ENTRY_ID_SOURCE) or 0
        count = entries.count()
        id_batch = Batch(_ENTRY_ID_SOURCE, last_id + count) if count else None
        log.append(
            assign_sequential_ids(entries, [order_by], columns[0], last_id).select(
                *columns
            ),
            batch,
            id_batch,
        )
