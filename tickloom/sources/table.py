"""File-based Spark tables with atomic commits and idempotent writes for replayed batches.

Each change is written to a hidden staging directory and committed by a single rename to ``write=<number>``. Its metadata
file records the partitions it replaces, if any, and the last micro-batch committed for each query. A table supports one
writer at a time; a concurrent writer fails without modifying the table.

Only directories written by the current process are ever deleted. :meth:`Table.obsolete_folders` lists the directories
left by earlier runs that need cleanup.
"""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StringType, StructType

from tickloom.operators.cleaning import filter_by_symbol
from tickloom.operators.joins import lookup_join
from tickloom.operators.latest import get_latest_per_key
from tickloom.session import cached, materialize, create_empty_df
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.layouts import Layout, symbol_partition_filter

_NOTE, _DRAFT = "_note.json", "_draft-"
_ADDED, _REWRITTEN = "added", "rewritten"


class Batch(NamedTuple):
    """An identifier for a streaming query's micro-batch, or for a step in any other increasing sequence."""

    query_id: str
    number: int


class _PartitionDir(NamedTuple):
    write: int
    kind: str
    partition: str

    def __str__(self) -> str:
        return f"write={self.write}/kind={self.kind}/{self.partition}".rstrip("/")


@dataclass(frozen=True)
class _WriteMetadata:
    """Commit metadata for one write. If ``replaces`` is None, the write overwrites the whole table."""

    draft: str = ""
    schema: dict | None = None
    levels: list[str] = field(default_factory=list)
    kind: str = _REWRITTEN
    partitions: list[str] = field(default_factory=list)
    replaces: list[str] | None = None
    reached: dict[str, int] = field(default_factory=dict)


_dirs_written_in_run: defaultdict[str, set[_PartitionDir]] = defaultdict(set)


class Table:
    """A table stored at ``path``. Readers do not need to know its ``layout``."""

    file_format = "parquet"
    options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout or Layout()
        self._files = FileSystem(spark, self.path)
        self._notes = {0: _WriteMetadata()}
        self._last_seen = 0

    @property
    def version(self) -> int:
        """The number of commits so far. Versions are contiguous, so finding the latest needs no directory listing."""
        version, step = self._last_seen, 1
        while step:
            found = self._files.exists(f"write={version + step}")
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        self._last_seen = version
        return version

    def exists(self) -> bool:
        """Return whether the table exists. A table committed with zero rows counts as existing."""
        return self._note(self.version).schema is not None

    def reached(self, query_id: str) -> int | None:
        """Return the last committed batch number for a query, or None if there is none."""
        return self._note(self.version).reached.get(query_id)

    def has(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch is not None
            and (last_committed := self.reached(batch.query_id)) is not None
            and last_committed >= batch.number
        )

    def read(
        self, partitions: Collection[str] | None = None, symbol: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by ``partitions`` or ``symbol``."""
        version = self.version
        schema = self._schema(version)
        partition_columns = ["write", "kind", *self._note(version).levels]
        live_dirs = [
            directory
            for directory in self._live(version)
            if partitions is None or directory.partition in partitions
        ]
        if not live_dirs:
            return create_empty_df(self.spark, schema)
        for column in partition_columns:
            schema.add(column, StringType())
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **self.options
        )
        rows = reader.load(
            [f"{self.path}/{directory}" for directory in live_dirs], self.file_format
        )
        if symbol is not None:
            rows = filter_by_symbol(
                rows.where(symbol_partition_filter(partition_columns, symbol)), symbol
            )
        return rows.drop(*partition_columns)

    def stream(self, state_dir: str | None = None, **options: str) -> DataFrame:
        """Stream the current snapshot, followed by appended rows. Rewritten rows are not emitted again.

        A restartable job passes its own directory as ``state_dir``, where the initial starting version is persisted.
        ``options`` are passed to Spark's file source.
        """
        start_version = self.version
        schema = self._schema(start_version)
        if state_dir:
            state_fs = FileSystem(self.spark, state_dir)
            table_id = hashlib.sha256(self._files.address.encode()).hexdigest()
            if not state_fs.exists(f"starts/{table_id}"):
                state_fs.create_text(f"starts/{table_id}", str(start_version))
            start_version = int(state_fs.read_text(f"starts/{table_id}"))
        stream_reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, **self.options, **options
        )
        directory, write_version, kind = (
            regexp_extract(
                "_metadata.file_path", r".*/(write=(\d+)/kind=(\w+).*)/", group
            )
            for group in (1, 2, 3)
        )
        in_initial_snapshot = ~directory.isin(
            list(map(str, self._superseded(start_version)))
        )
        should_emit = when(
            write_version.cast("bigint") <= start_version, in_initial_snapshot
        ).otherwise(kind == _ADDED)
        return (
            stream_reader.load(self.path, self.file_format)
            .where(should_emit)
            .select(*schema.names)
        )

    def append(self, rows: DataFrame, *batches: Batch | None) -> None:
        """Append rows, creating the table if needed. Skip the write if any of ``batches`` is already committed."""
        self._write(rows, _ADDED, [], batches)

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table."""
        self.append(self.absent(rows, key))

    def absent(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table, or all rows if the table does not exist."""
        if not self.exists():
            return rows
        return lookup_join(rows, self.read().select(*key).distinct(), key, "left_anti")

    def replace(
        self,
        rows: DataFrame,
        *batches: Batch | None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given ``partitions``, or the whole table, with ``rows``. A full overwrite may change the schema.

        Superseded files are retained until the next overwrite so that in-flight reads can finish.
        """
        self._release(lambda directory: directory.kind == _REWRITTEN)
        self._write(
            rows,
            _REWRITTEN,
            None if partitions is None else sorted(partitions),
            batches,
        )

    def reset(self) -> None:
        """Logically drop the table, even if its data files or latest metadata are corrupt."""
        self._publish(self.version + 1, _WriteMetadata(f"{_DRAFT}{uuid.uuid4().hex}"))

    def release(self, partitions: Collection[str]) -> None:
        """Immediately delete the superseded directories that this run wrote for the given partitions."""
        self._release(lambda directory: directory.partition in partitions)

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned staging directories still on disk. They can be deleted once no job uses them."""
        staging_dirs = [
            name for name in self._files.names(".") if name.startswith(_DRAFT)
        ]
        return [
            f"{self.path}/{directory}"
            for directory in [*self._superseded(self.version), *staging_dirs]
        ]

    def _note(self, version: int) -> _WriteMetadata:
        if version not in self._notes:
            self._notes[version] = _WriteMetadata(
                **json.loads(self._files.read_text(f"write={version}/{_NOTE}"))
            )
        return self._notes[version]

    def _schema(self, version: int) -> StructType:
        if self._note(version).schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return StructType.fromJson(self._note(version).schema)

    def _folders(self, version: int) -> list[_PartitionDir]:
        return [
            _PartitionDir(version, self._note(version).kind, partition)
            for partition in self._note(version).partitions
        ]

    def _live(self, version: int) -> list[_PartitionDir]:
        live_dirs, replaced_partitions = [], set()
        for write_version in range(version, 0, -1):
            live_dirs += [
                directory
                for directory in self._folders(write_version)
                if directory.partition not in replaced_partitions
            ]
            if self._note(write_version).replaces is None:
                break
            replaced_partitions.update(self._note(write_version).replaces)
        return live_dirs

    def _superseded(self, version: int) -> list[_PartitionDir]:
        written_dirs = {
            directory
            for write_version in range(version)
            for directory in self._folders(write_version)
        }
        return [
            directory
            for directory in sorted(written_dirs.difference(self._live(version)))
            if self._files.exists(str(directory))
        ]

    def _release(self, predicate: Callable[[_PartitionDir], bool]) -> None:
        owned_dirs = _dirs_written_in_run[self._files.address]
        for directory in filter(
            predicate, owned_dirs.difference(self._live(self.version))
        ):
            self._files.remove(str(directory))
            owned_dirs.discard(directory)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        replaced_partitions: list[str] | None,
        batches: Sequence[Batch | None],
    ) -> None:
        version = self.version
        partition_columns = list(self.layout.folders)
        schema = rows.schema.toNullable()
        last_commit = self._note(version)
        if any(map(self.has, batches)):
            return
        if replaced_partitions is not None and last_commit.schema:
            existing_schema = self._schema(version).simpleString()
            incoming_schema = schema.simpleString()
            if (existing_schema, last_commit.levels) != (
                incoming_schema,
                partition_columns,
            ):
                raise ValueError(
                    f"{self.path} holds {existing_schema} by {last_commit.levels}, not {incoming_schema} by {partition_columns}"
                )
        staging_dir = f"{_DRAFT}{uuid.uuid4().hex}"
        data_dir, partitions = f"{staging_dir}/kind={kind}", [""]
        writer = self.layout.arrange(rows).write.options(**self.options)
        writer.save(
            f"{self.path}/{data_dir}", self.file_format, partitionBy=partition_columns
        )
        for column in partition_columns:
            children = (
                (parent, name)
                for parent in partitions
                for name in self._files.names(f"{data_dir}/{parent}")
            )
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent, name in children
                if name.startswith(f"{column}=")
            ]
        committed_batches = last_commit.reached | dict(filter(None, batches))
        self._publish(
            version + 1,
            _WriteMetadata(
                staging_dir,
                schema.jsonValue(),
                partition_columns,
                kind,
                partitions,
                replaced_partitions,
                committed_batches,
            ),
        )

    def _publish(self, version: int, metadata: _WriteMetadata) -> None:
        self._files.create_text(
            f"{metadata.draft}/{_NOTE}", json.dumps(asdict(metadata))
        )
        self._files.rename(metadata.draft, f"write={version}")
        # If a concurrent writer won the race for this version, the rename moved our hidden staging directory into theirs.
        if self._note(version).draft != metadata.draft:
            raise FileExistsError(f"Another job has written to {self.path}")
        _dirs_written_in_run[self._files.address].update(self._folders(version))


class MergingTable(Table):
    """A table with one row per key. An upsert merges changes into the affected partitions.

    ``merge`` reduces rows to one per key. All rows with the same key must belong to the same partition of the layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        layout: Layout | None = None,
    ):
        super().__init__(spark, path, layout)
        self.merge = merge

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``changes``, which must already have one row per key, into the table."""
        if not self.exists():
            self.replace(changes, batch)
        elif not self.has(batch):
            with cached(changes):
                affected_partitions = (
                    self.layout.partitions_of(changes) if self.layout.folders else None
                )
                merged_df = self._merged(
                    changes, self.read(affected_partitions)
                ).select(*changes.columns)
                self.replace(merged_df, batch, partitions=affected_partitions)

    def _merged(self, changes: DataFrame, existing_df: DataFrame) -> DataFrame:
        return self.merge(changes.unionByName(existing_df))


class KeyedTable(MergingTable):
    """A table whose upserts replace rows by key. The ``version`` column records which commit last upserted each row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("symbol",),
        layout: Layout | None = None,
    ):
        super().__init__(
            spark, path, lambda rows: get_latest_per_key(rows, ["version"], key), layout
        )

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None:
        super().upsert(
            changes.withColumn("version", lit(self.version + 1).cast("bigint")), batch
        )

    def last_upserted(self) -> DataFrame:
        """Return the rows upserted by the latest commit."""
        return self.read().where(col("version") == self.version)


class WideTable(KeyedTable):
    """A table with one large row per symbol. Upserts use an anti join on symbol to avoid shuffling the new rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)

    def _merged(self, changes: DataFrame, existing_df: DataFrame) -> DataFrame:
        # Materialize the symbols so Spark knows their size. If it can broadcast them, existing rows avoid a shuffle too.
        return changes.unionByName(
            lookup_join(
                existing_df, materialize(changes.select("symbol")), how="left_anti"
            )
        )
