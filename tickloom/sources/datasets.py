"""Readers for the input datasets. Each is a Parquet file or directory, read with its declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.operators.cleaning import filter_by_symbol
from tickloom.schemas import DATASETS
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.table import Table


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, symbol: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally filtered by ``symbol`` (case-insensitive).

    If a job has written a table at ``<data_dir>/<name>``, that table is read instead. This lets collector and consumer
    output directories supply the ``ticks`` dataset, and a trainer's output directory supply its logs.
    """
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.read(symbol=symbol).select(
            *StructType.fromDDL(DATASETS[name]).names
        )
    df = spark.read.schema(DATASETS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df if symbol is None else filter_by_symbol(df, symbol)


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several datasets, in the order given."""
    return [read_dataset(spark, data_dir, name) for name in names]


def stream_folder(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of dataset ``name``.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    return spark.readStream.schema(DATASETS[name]).options(**options).parquet(folder)


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    state_dir: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream the same data as :func:`read_dataset`, raising if it is missing. See ``Table.stream`` for ``state_dir``."""
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.stream(state_dir, **options).select(
            *StructType.fromDDL(DATASETS[name]).names
        )
    if not FileSystem(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"No dataset {name} in {data_dir}")
    # Use a glob pattern so that the path can be a single file as well as a directory.
    return stream_folder(spark, f"{data_dir}/{{{name}.parquet}}", name, **options)
