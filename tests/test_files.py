"""Tests for the data folder jobs, using real files. All file contents are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_table,
    timestamp_at,
    make_df,
    price_rows,
    stop_before_commit,
    collect_sorted_tuples,
)
from tickloom.jobs.file_loading import NewFileIngest, PriceFileLoader
from tickloom.jobs.tick_files import HeaderChangedError, HeaderPolicy, append_ticks
from tickloom.operators.cleaning import MissingColumnsError
from tickloom.operators.files import check_tick_file_headers
from tickloom.session import configured
from tickloom.sources.data_folder import (
    read_folder,
    read_folder_chunked,
    watch_folder,
    write_folder,
)
from tickloom.sources.price_files import parse_lines, filter_price_files
from tickloom.streaming.intake import FileIngestionJob

HEADER = "timestamp,symbol,current_price,open,high,low,volume"


def make_closes_csv(*prices: object) -> str:
    return "timestamp,close\n" + "".join(
        f"2025-03-0{day} 16:00:00,{price}\n" for day, price in enumerate(prices, 1)
    )


def make_files_df(spark, contents: dict[str, str | None]):
    rows = [
        {"path": path, "modified_at": timestamp_at(), "size_bytes": 1, "content": text}
        for path, text in contents.items()
    ]
    return make_df(spark, "data_files", rows)


def read_text_files(folder: Path) -> dict[str, str]:
    return {
        str(path.relative_to(folder)): path.read_bytes().decode()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def raw(tmp_path) -> Path:
    (tmp_path / "data/raw").mkdir(parents=True)
    return tmp_path / "data/raw"


def test_load_records_malformed_lines_and_unreadable_files(spark, raw, folder):
    (raw / "aa_stock data.csv").write_text(make_closes_csv(1.5, "n/a") + "cut off\n")
    (raw / "bb_update_1.csv").write_bytes(b"timestamp\n\xff\xfe")
    (raw / "aa_notes.txt").write_text(make_closes_csv(9))
    loader = PriceFileLoader(spark, folder)

    for _ in range(2):
        prices_df = loader.load(read_folder(spark, str(raw.parent)), fill_missing=0.0)

    assert collect_sorted_tuples(
        prices_df, "line_no", "symbol", "current_price", "volume"
    ) == [(2, "AA", 1.5, 0), (3, "AA", None, 0)]
    assert collect_sorted_tuples(loader.quarantine.read(), "path", "line") == [
        ("raw/aa_stock data.csv", "cut off")
    ]
    assert collect_sorted_tuples(loader.unreadable.read(), "path") == [
        ("raw/bb_update_1.csv",)
    ]


def test_chunked_read_of_oversized_file_matches_whole_file_read(spark, raw):
    lines = (
        f"2025-03-03 16:00:00,{index}" if index % 9 else "cut off\r\n"
        for index in range(25_000)
    )
    (raw / "ü+ 1%_big.csv").write_bytes(
        "\r\n".join(["timestamp,close", *lines]).encode()
    )
    (raw / "aa_small.csv").write_text(make_closes_csv(1, 2))
    expected = parse_lines(
        filter_price_files(read_folder(spark, str(raw.parent)))
    ).toArrow()

    with configured(
        spark,
        {
            "spark.sql.sources.binaryFile.maxLength": 999,
            "spark.sql.files.maxPartitionBytes": "99k",
        },
    ):
        chunks_df = read_folder_chunked(spark, str(raw.parent), max_bytes=999)
        assert_same_table(
            parse_lines(filter_price_files(chunks_df)).toArrow(), expected
        )


def test_ingest_defers_files_until_symbol_has_enough_new_lines(spark, folder):
    contents = {
        "raw/aa_1.csv": make_closes_csv(1, 2, 3, 4, 5),
        "raw/bb_1.csv": make_closes_csv(1, 2),
    }
    job = NewFileIngest(spark, folder)

    def ingest() -> list[tuple]:
        return collect_sorted_tuples(
            job.ingest(make_files_df(spark, contents)), "path", "status"
        )

    assert ingest() == [("raw/aa_1.csv", "processed"), ("raw/bb_1.csv", "waiting")]
    assert ingest() == [("raw/bb_1.csv", "waiting")]
    contents["raw/BB_2.csv"] = make_closes_csv(3, 4, 5)
    assert ingest() == [("raw/BB_2.csv", "processed"), ("raw/bb_1.csv", "processed")]
    assert (job.lines.read().count(), job.ledger.read().count()) == (10, 3)


def test_retry_after_failure_before_ledger_commit_loads_no_duplicates(spark, folder):
    files_df = make_files_df(spark, {"raw/aa_1.csv": make_closes_csv(1, 2, 3, 4, 5)})
    job = NewFileIngest(spark, folder)
    with stop_before_commit(3):
        job.ingest(files_df)
    assert not job.ledger.exists()

    job.ingest(files_df)

    assert (job.lines.read().count(), job.ledger.read().count()) == (5, 1)


def test_streaming_ingestion_processes_each_file_exactly_once(spark, raw, folder):
    for name in ("v_1.csv", "aa_v.csv"):
        (raw / name).write_text(make_closes_csv(1))
        (raw / f"{name}.tmp").write_text(make_closes_csv(2))
        job = FileIngestionJob(spark, folder).catch_up(
            watch_folder(spark, str(raw.parent))
        )

    assert collect_sorted_tuples(job.lines.read(), "symbol", "path") == [
        ("AA", "raw/aa_v.csv"),
        ("V", "raw/v_1.csv"),
    ]


def test_strict_header_validation_raises_with_missing_column_names(spark):
    assert (
        check_tick_file_headers(
            make_files_df(spark, {"raw/aa_stock_data.csv": HEADER}), strict=True
        ).count()
        == 1
    )
    with pytest.raises(
        MissingColumnsError,
        match="aa_stock_data.csv: symbol,current_price,open,high,low,volume",
    ):
        check_tick_file_headers(
            make_files_df(spark, {"raw/aa_stock_data.csv": make_closes_csv(1)}),
            strict=True,
        )


def test_append_writes_one_header_per_file_and_preserves_other_files(spark, tmp_path):
    existing_files = {
        "raw/same_stock_data.csv": f"{HEADER}\r\nold",
        "raw/other_stock_data.csv": make_closes_csv(7),
        "raw/lost_stock_data.csv": None,
        "raw/untouched_1.csv": "as\r\nit was",
    }
    symbols = ("SAME", "same", "OTHER", "LOST", "N,EW")
    ticks_df = make_df(
        spark, "ticks", [row for symbol in symbols for row in price_rows(symbol, [2.5])]
    )

    append_ticks(ticks_df, make_files_df(spark, existing_files), str(tmp_path / "out"))

    def make_csv_line(symbol: str) -> str:
        return f"2025-03-03T15:00:00,{symbol},2.5,,,,\n"

    assert read_text_files(tmp_path / "out") == {
        "raw/same_stock_data.csv": f"{HEADER}\r\nold\n{make_csv_line('SAME')}{make_csv_line('same')}",
        "raw/other_stock_data.csv": (
            "timestamp,close,symbol,current_price,open,high,low,volume\n"
            "2025-03-01 16:00:00,7,,7,,,,\n"
            "2025-03-03T15:00:00,2.5,OTHER,2.5,,,,\n"
        ),
        "raw/lost_stock_data.csv": f"{HEADER}\n{make_csv_line('LOST')}",
        "raw/n,ew_stock_data.csv": f"{HEADER}\n{make_csv_line('N EW')}",
        "raw/untouched_1.csv": "as\r\nit was",
    }


def test_append_copies_unmodified_files_of_any_type_and_depth(spark, tmp_path):
    contents = {
        "notes": b"top",
        "models/aa.bin": b"\xff\x00",
        "raw/old/aa_1.csv": b"a\r\nb",
    }
    contents |= {
        "raw/empty_stock_data.csv": b"",
        ".hidden": b"dot",
        "_drafts/a b.csv": b"under",
    }
    source_dir = tmp_path / "ôld 100%"
    target_dir = tmp_path / "nêw 100%"
    for path, content in contents.items():
        (source_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / path).write_bytes(content)

    append_ticks(
        make_df(spark, "ticks", []),
        read_folder(spark, f"{source_dir}/"),
        str(target_dir),
    )

    assert {path: (target_dir / path).read_bytes() for path in contents} == contents
    assert collect_sorted_tuples(
        check_tick_file_headers(read_folder(spark, str(source_dir))), "symbol", "status"
    ) == [("EMPTY", "empty")]


def test_header_change_raises_or_overwrites_depending_on_policy(spark, folder):
    ticks_df = make_df(spark, "ticks", price_rows("AA", [1]))
    files_df = make_files_df(spark, {"raw/aa_stock_data.csv": make_closes_csv(7)})

    with pytest.raises(HeaderChangedError, match="aa_stock_data"):
        append_ticks(ticks_df, files_df, folder, HeaderPolicy.ERROR)
    assert not Path(folder).exists()
    report_df = append_ticks(ticks_df, files_df, folder, HeaderPolicy.OVERWRITE)
    assert collect_sorted_tuples(report_df, "action", "old_lines", "total_lines") == [
        ("replaced", 0, 1)
    ]


def test_large_append_writes_one_file_with_one_header(spark, folder):
    column_overrides = {"tick_id": col("id"), "current_price": col("id").cast("double")}
    ticks_df = (
        spark.range(1, 260_001)
        .join(make_df(spark, "ticks", price_rows("AA", [0])))
        .withColumns(column_overrides)
    )

    report_df = append_ticks(
        ticks_df,
        make_files_df(spark, {"raw/aa_stock_data.csv": make_closes_csv(0)}),
        folder,
    )

    assert collect_sorted_tuples(report_df, *report_df.columns) == [
        ("raw/aa_stock_data.csv", "migrated", 1, 260_000, 260_001)
    ]
    (text,) = read_text_files(Path(folder)).values()
    assert [float(line.split(",")[1]) for line in text.splitlines()[1:]] == list(
        range(260_001)
    )


def test_write_folder_prevents_path_traversal_and_rejects_existing_target(
    spark, tmp_path
):
    files_df = make_files_df(spark, {"raw/../../escape.csv": "x"})

    write_folder(files_df, str(tmp_path / "out"))

    assert list(read_text_files(tmp_path)) == ["out/raw/%2E%2E/%2E%2E/escape.csv"]
    with pytest.raises(FileExistsError):
        write_folder(files_df, str(tmp_path / "out"))
