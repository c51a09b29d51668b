"""Materialize intermediate tables in the shared checkpoint directory to truncate lineage between operator steps."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tickloom.session import configured, temporary_folder, new_workspace_path

Materializer = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # A step's shuffle files are not read once its table is written, so keep only one step's files on disk at a time.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
_ROW_GROUP_BYTES = 16 << 20


def _write(df: DataFrame, path: str) -> DataFrame:
    with configured(df.sparkSession, _STEP_SETTINGS):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that outlives the operator, because the returned DataFrame reads from it."""
    return _write(rows, new_workspace_path(rows.sparkSession))


@contextmanager
def scratch(rows: DataFrame) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames derived from ``rows`` to temporary tables, deleted on exit."""
    with temporary_folder(rows.sparkSession) as temp_dir:
        counter = itertools.count()
        yield lambda df: _write(df, f"{temp_dir}/{next(counter)}")
