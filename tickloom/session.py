"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RELEASED_FOLDER = "tickloom.releasedFolder"
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # RocksDB keeps state on executor disks, so the number of open windows is not limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A micro-batch can exceed the default codegen cache size of 100 classes, forcing them all to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing call sites makes building column expressions six times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    The checkpoint directory must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tickloom-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a directory at a :func:`new_workspace_path` and delete it recursively on exit."""
    temp_dir = new_workspace_path(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so that it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so that it is computed once and survives executor loss."""
    temp_dir = rows.sparkSession.sparkContext.getLocalProperty(_RELEASED_FOLDER)
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_workspace_path(rows.sparkSession)
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised inside the block on exit, to keep storage bounded in long-running jobs."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_RELEASED_FOLDER)
    with temporary_folder(spark) as temp_dir:
        sc.setLocalProperty(_RELEASED_FOLDER, temp_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_RELEASED_FOLDER, previous_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory or on disk for reuse across writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [pool.submit(inherit_job_group(action)) for action in actions]:
            future.result()
