"""Track which files a job has ingested."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.table import Batch, Table


class IngestionLedger(Table):
    """A table recording the ``path`` of each file ingested into ``target``. A missing ledger is treated as empty."""

    def __init__(self, spark: SparkSession, path: str, target: Table):
        super().__init__(spark, path)
        self.target = target
        self._in_progress = Table(spark, f"{path}_in_progress")

    def new_files(self, files: DataFrame) -> DataFrame:
        """Return the files not yet ingested, first recording any that an interrupted run loaded but did not record."""
        if self.target.has(self._next_batch()):
            self.append(self._in_progress.read())
        return self.absent(files, ["path"])

    @contextmanager
    def taking(self, files: DataFrame) -> Iterator[Batch]:
        """Record ``files`` as ingested if the block succeeds. The block must write to the target with the yielded batch."""
        self._in_progress.replace(files.select("path"))
        yield self._next_batch()
        self.append(self._in_progress.read())

    def _next_batch(self) -> Batch:
        return Batch("ledger", self.version + 1)
