"""Read and write a data folder as rows of ``path``, ``modified_at``, ``size_bytes`` and ``content``."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    substr,
    timestamp_millis,
    try_validate_utf8,
    url_decode,
)

from tickloom.operators.measures import First, RowNumber
from tickloom.operators.series import Series
from tickloom.session import materialize, create_empty_df
from tickloom.sources.filesystem import FileSystem

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DATA_LINE_START = re.compile(rb"\n(?!\r?\n|\Z)")
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_(/|$)")
_MAX_NAME_BYTES = 255
_LINES_PER_CHUNK = 10_000


def read_folder(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Read the files in a data folder, including empty and hidden files.

    Unreadable and non-UTF-8 files have null content, although non-UTF-8 files keep their ``bytes``.
    If ``max_bytes`` is set, larger files are excluded unless they are hidden.
    """
    options = {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
        "ignoreMissingFiles": True,
    }
    files = spark.read.load(folder, "binaryFile", **options).where("length > 0")
    if max_bytes is not None:
        files = files.where(col("length") <= max_bytes)
    # Reading content skips corrupt files. The metadata-only scan opens no files, so the left join retains them.
    files_df = _normalize_binary_files(
        files.drop("content").join(files.select("path", "content"), "path", "left"),
        folder,
    )
    return files_df.where(~col("path").rlike(_HIDDEN_PATH_PATTERN.pattern)).unionByName(
        _read_empty_and_hidden_files(spark, folder)
    )


def read_folder_chunked(
    spark: SparkSession, folder: str, max_bytes: int = 64 << 20
) -> DataFrame:
    """Like :func:`read_folder`, but supports price files of any size. Intended for jobs that only parse price lines.

    Price files larger than ``max_bytes`` are read in parallel and returned as one row per chunk. Each chunk starts with
    the header, and ``skipped_lines`` is the number of lines between the header and the chunk's first data line.
    """
    whole_files = (
        read_folder(spark, folder, max_bytes)
        .drop("bytes")
        .withColumn("skipped_lines", lit(0))
    )
    if not FileSystem(spark, folder).exists("raw"):
        return whole_files
    text_df = spark.read.text(f"{folder}/raw", lineSep="\n", pathGlobFilter="*.csv")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines = text_df.where(col("_metadata.file_size") > max_bytes).select(
        concat(lit("raw/"), file_name).alias("path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_size").alias("size_bytes"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place_in_split"),
        "value",
    )
    ordered_lines = Series.of(
        materialize(lines), ["split", "place_in_split"], key=["path"]
    )
    numbered_lines = ordered_lines.measure(
        number=RowNumber(), header=First("value")
    ).rows.where("number > 1")
    skipped_lines = (
        floor((col("number") - 2) / _LINES_PER_CHUNK) * _LINES_PER_CHUNK
    ).alias("skipped_lines")
    content = concat_ws(
        "\n",
        "header",
        sort_array(collect_list(struct("number", "value")))["value"],
        lit(""),
    )
    chunks = numbered_lines.groupBy(
        "path", "modified_at", "size_bytes", "header", skipped_lines
    )
    return whole_files.unionByName(
        chunks.agg(try_validate_utf8(content).alias("content")).drop("header")
    )


def _read_empty_and_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the empty and hidden files that Spark's reader skips. Executors read the hidden files through Arrow."""
    filesystem = FileSystem(spark, folder)
    entries = [
        entry
        for entry in filesystem.walk()
        if not entry[1] or _HIDDEN_PATH_PATTERN.search(entry[0])
    ]
    schema = "name string, length bigint, millis bigint"
    uri = _to_arrow_uri(filesystem)

    @arrow_udf("binary")
    def read_contents(names: pa.Array, lengths: pa.Array) -> pa.Array:
        def read_file(name: str) -> bytes | None:
            arrow_fs, root = fs.FileSystem.from_uri(uri)
            try:
                with arrow_fs.open_input_file(f"{root}/{name}") as file:
                    return file.read()
            except OSError:
                return None

        names_and_sizes = zip(names.to_pylist(), lengths.to_pylist())
        return pa.array(
            [read_file(name) if size else b"" for name, size in names_and_sizes],
            pa.binary(),
        )

    binary_files = (
        spark.createDataFrame(entries, schema)
        if entries
        else create_empty_df(spark, schema)
    ).select(
        concat(lit(f"{filesystem.address.rstrip('/')}/"), "name").alias("path"),
        timestamp_millis("millis").alias("modificationTime"),
        "length",
        read_contents("name", "length").alias("content"),
    )
    return _normalize_binary_files(binary_files, folder)


def _to_arrow_uri(filesystem: FileSystem) -> str:
    return quote(filesystem.address.replace("s3a://", "s3://"), safe="/:@")


def watch_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the CSV files that arrive in a data folder's ``raw`` directory, regardless of modification time.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    options = {"maxFileAge": "36500d", "ignoreCorruptFiles": "true", **options}
    return _normalize_binary_files(
        spark.readStream.load(
            f"{folder}/raw/*.csv", "binaryFile", _BINARY_FILE_SCHEMA, **options
        ),
        folder,
    )


def _normalize_binary_files(binary_files: DataFrame, folder: str) -> DataFrame:
    root = f"{FileSystem(binary_files.sparkSession, folder).address.rstrip('/')}/"
    return binary_files.select(
        substr("path", length(lit(root)) + 1).alias("path"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size_bytes"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
        col("content").alias("bytes"),
    )


def select_file_bytes(files: DataFrame) -> DataFrame:
    """Select each file's ``path`` and ``bytes``, casting ``content`` to binary if there is no ``bytes`` column."""
    return files.select(
        "path",
        (
            "bytes"
            if "bytes" in files.columns
            else col("content").cast("binary").alias("bytes")
        ),
    )


def write_folder(files: DataFrame, folder: str) -> DataFrame:
    """Write the readable files to a new data folder from the executors, and count each file's ``data_lines``.

    Consecutive rows with the same ``path`` are chunks of one file, each ending on a line boundary. Spark's writers
    generate their own file names, so this uses Arrow's file systems: ``folder`` must be a local path or a ``file``,
    ``hdfs``, ``s3a`` or ``gs`` URI. Each file is written atomically, and a retried task overwrites it.
    """
    target_fs = FileSystem(files.sparkSession, folder)
    if target_fs.count("."):
        raise FileExistsError(f"{folder} is not empty")
    uri = _to_arrow_uri(target_fs)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        line_counts = (
            {
                "path": path,
                "data_lines": _write_file(
                    arrow_fs,
                    f"{root}/{_validate_path(path)}",
                    map(itemgetter(1), chunks),
                ),
            }
            for path, chunks in groupby(_iter_file_contents(batches), itemgetter(0))
        )
        return (
            pa.RecordBatch.from_pylist(rows) for rows in batched(line_counts, 10_000)
        )

    return materialize(
        select_file_bytes(files)
        .dropna()
        .mapInArrow(write_partition, "path string, data_lines bigint")
    )


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield (path, content) pairs, concatenating consecutive chunks of the same file within each batch."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        content = batch["bytes"]
        chunks = pa.ListArray.from_arrays([0, *path_runs.run_ends.to_pylist()], content)
        yield from zip(
            path_runs.values.to_pylist(),
            pc.binary_join(chunks, pa.scalar(b"", content.type)).to_pylist(),
        )


def _write_file(arrow_fs: fs.FileSystem, path: str, chunks: Iterable[bytes]) -> int:
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    line_count = 0
    line_end = b""
    arrow_fs.create_dir(posixpath.dirname(path))
    with arrow_fs.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
            line_count, line_end = (
                line_count + len(_DATA_LINE_START.findall(line_end + chunk)),
                b"\n",
            )
    arrow_fs.move(temp_path, path)
    return line_count


def _validate_path(path: str) -> str:
    """Sanitize a path taken from the data to prevent directory traversal and invalid file names."""

    def sanitize_name(name: str) -> str:
        if name in ("", ".") or "\0" in name or len(name.encode()) > _MAX_NAME_BYTES:
            return hashlib.sha256(name.encode()).hexdigest()
        return "%2E%2E" if name == ".." else name

    return "/".join(map(sanitize_name, path.split("/")))
