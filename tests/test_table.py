"""Tests for table storage: atomic commits, idempotent batch writes, upserts and partition layouts."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    input_file_name,
    lit,
    regexp_extract,
    upper,
)

from tests.support import stop_before_commit, collect_sorted_tuples
from tickloom.sources import table as tables
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.layouts import Layout, partition_by_symbol
from tickloom.sources.table import Batch, KeyedTable, Table


def collect_sorted_ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_tuples(df, "id")]


@pytest.fixture
def by_tens(spark) -> Layout:
    return Layout({"tens": floor(col("id") / 10)})


def test_missing_table_raises_on_read_and_reports_all_keys_absent(spark, folder):
    table = Table(spark, folder)

    assert not table.exists()
    assert collect_sorted_ids(table.absent(spark.range(2), ["id"])) == [0, 1]
    with pytest.raises(FileNotFoundError):
        table.read()


def test_snapshot_survives_one_replace_and_older_files_are_deleted(spark, folder):
    table = Table(spark, folder)
    table.replace(spark.range(2))
    table.append_missing(spark.range(1, 3), ["id"])
    snapshot_df = table.read()
    table.replace(spark.range(7, 8))
    assert (collect_sorted_ids(snapshot_df), collect_sorted_ids(table.read())) == (
        [0, 1, 2],
        [7],
    )

    table.replace(spark.range(8, 9))
    assert not Path(folder, "write=1/kind=rewritten").exists()


def test_batch_append_is_idempotent_per_query(spark, folder):
    table = Table(spark, folder)
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("b", 0),
        Batch("a", 0),
    ):
        table.append(spark.range(1), batch)

    assert table.read().count() == 3


def test_interrupted_write_leaves_table_unchanged(spark, folder):
    table = Table(spark, folder)
    table.append(spark.range(2))
    with stop_before_commit(1):
        table.replace(spark.range(5, 9))

    assert collect_sorted_ids(table.read()) == [0, 1]
    assert collect_sorted_ids(
        spark.read.parquet(
            *(
                f"{staging_dir}/kind=rewritten"
                for staging_dir in table.obsolete_folders()
            )
        )
    ) == [5, 6, 7, 8]


def test_schema_or_layout_change_is_allowed_on_replace_but_not_append(
    spark, folder, by_tens
):
    Table(spark, folder).append(spark.range(2))
    with pytest.raises(ValueError, match="holds"):
        Table(spark, folder).append(spark.range(2).withColumn("more", lit(1)))
    with pytest.raises(ValueError, match="holds"):
        Table(spark, folder, by_tens).append(spark.range(2))

    Table(spark, folder, by_tens).replace(spark.range(2).withColumn("more", lit(1)))
    assert Table(spark, folder).read().columns == ["id", "more"]


def test_commit_file_is_never_overwritten(spark, folder):
    fs = FileSystem(spark, folder)
    fs.create_text("commits/1", "fïrst")
    with pytest.raises(FileExistsError):
        fs.create_text("commits/1", "second")

    assert fs.read_text("commits/1") == "fïrst"


def test_one_of_two_concurrent_writers_fails(spark, folder):
    original_rename = FileSystem.rename

    def rename_with_conflict(fs: FileSystem, src: str, dst: str) -> None:
        if dst != "write=1":
            return original_rename(fs, src, dst)
        with mock.patch.object(FileSystem, "rename", original_rename):
            Table(spark, folder).append(spark.range(1))
        original_rename(fs, src, f"{dst}/{src}")

    with mock.patch.object(FileSystem, "rename", rename_with_conflict), pytest.raises(
        FileExistsError
    ):
        Table(spark, folder).append(spark.range(5, 6))
    assert collect_sorted_ids(Table(spark, folder).read()) == [0]


def test_cleanup_deletes_only_directories_written_in_current_run(
    spark, folder, by_tens
):
    table = Table(spark, folder, by_tens)
    with mock.patch.dict(tables._dirs_written_in_run):
        table.append(spark.range(5))
    table.append(spark.range(5, 20))

    table.replace(spark.range(0), partitions=["tens=0"])
    table.release(["tens=0"])

    assert collect_sorted_ids(table.read()) == list(range(10, 20))
    assert collect_sorted_ids(spark.read.parquet(*table.obsolete_folders())) == list(
        range(5)
    )


def test_upsert_rewrites_only_affected_partitions(spark, folder, by_tens):
    table = KeyedTable(spark, folder, ["id"], by_tens)
    table.upsert(spark.range(8, 12).withColumn("value", lit(0)))
    unaffected_files = table.read(["tens=1"]).inputFiles()
    for value in range(1, 4):
        table.upsert(spark.range(9, 10).withColumn("value", lit(value)))
        assert collect_sorted_tuples(Table(spark, folder).read(), "id", "value") == [
            (8, 0),
            (9, value),
            (10, 0),
            (11, 0),
        ]

    assert table.read(["tens=1"]).inputFiles() == unaffected_files
    assert collect_sorted_tuples(table.last_upserted(), "id", "value") == [(9, 3)]
    assert len(table.obsolete_folders()) == 1


def test_stream_reads_each_committed_row_once_across_rewrites(spark, folder, by_tens):
    table = Table(spark, f"{folder}/table", by_tens)
    seen_ids = []

    def consume_stream() -> None:
        writer = table.stream(f"{folder}/reader").writeStream.foreachBatch(
            lambda df, _: seen_ids.extend(collect_sorted_ids(df))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{folder}/reader/checkpoint"
        ).awaitTermination()

    table.append(spark.range(12))
    table.replace(spark.range(7, 10), partitions=["tens=0"])
    consume_stream()
    table.replace(spark.range(9, 10), partitions=["tens=0"])
    with stop_before_commit(1):
        table.append(spark.range(12, 14))
    table.append(spark.range(12, 14))
    consume_stream()

    assert seen_ids == list(range(7, 14))


def test_symbol_maps_to_one_partition_regardless_of_case(spark, folder):
    table = Table(spark, folder, partition_by_symbol("id"))
    table.append(
        spark.range(400).selectExpr(
            "id", "concat(if(id % 3 = 0, 's', 'S'), id % 20) AS symbol"
        )
    )

    bucket = regexp_extract(input_file_name(), r"symbol_bucket_of_\d+=(\d+)", 1)
    symbol_buckets = collect_sorted_tuples(
        table.read().select(upper("symbol").alias("s"), bucket.alias("b")).distinct(),
        "s",
        "b",
    )

    assert len(symbol_buckets) == 20
    assert len({bucket for _, bucket in symbol_buckets}) > 5


def test_read_by_symbol_prunes_other_partitions(spark, folder):
    Table(spark, folder, partition_by_symbol("id")).append(
        spark.range(40).selectExpr("id", "concat('S', id % 20) AS symbol")
    )
    symbol_file = (
        Table(spark, folder)
        .read()
        .where("symbol = 'S7'")
        .select(input_file_name())
        .first()[0]
    )
    for file in Path(folder).rglob("*.parquet"):
        if file.parent.name != Path(symbol_file).parent.name:
            file.write_text("deliberately corrupted for the test")

    assert collect_sorted_ids(Table(spark, folder).read(symbol="s7")) == [7, 27]
