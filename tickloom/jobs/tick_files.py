"""Append ticks to each symbol's CSV file.

Output files are never assembled in memory. Headers, existing lines and new lines are represented as rows (*chunks*)
that are formatted, sorted and concatenated into blocks in parallel. The task that writes a file only copies its blocks.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    floor,
    get,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickloom.functions.clock import format_iso_timestamp
from tickloom.functions.numeric import finite_or_null
from tickloom.functions.text import data_line_count, field_names, header_line
from tickloom.operators.joins import lookup_join
from tickloom.operators.measures import RowNumber
from tickloom.operators.series import Series
from tickloom.schemas import (
    COLLECTOR_HEADER,
    COLLECTOR_COLUMN_NAMES,
    SHORT_COLUMN_NAMES,
)
from tickloom.session import materialize
from tickloom.sources.data_folder import select_file_bytes, write_folder
from tickloom.sources.price_files import (
    explode_line_blocks,
    split_into_line_blocks,
    main_tick_path,
)

_LINES_PER_BLOCK = 4_096
_HEADER = ",".join(COLLECTOR_HEADER)
_CANONICAL_NAMES = {
    **COLLECTOR_COLUMN_NAMES,
    **{
        short: COLLECTOR_COLUMN_NAMES[full]
        for full, short in SHORT_COLUMN_NAMES.items()
    },
}
_OPENING, _OLD_LINES, _NEW_LINES = range(3)


class HeaderPolicy(StrEnum):
    """How to handle a file whose header differs from the collector's."""

    MERGE = "merge"
    ERROR = "error"
    OVERWRITE = "overwrite"


class HeaderChangedError(ValueError):
    """Raised when a tick file's header differs from the collector's."""


def append_ticks(
    ticks: DataFrame,
    files: DataFrame,
    output_folder: str,
    policy: HeaderPolicy = HeaderPolicy.MERGE,
) -> DataFrame:
    """Write ``files`` to ``output_folder`` with ``ticks`` appended and return a report row per changed file."""
    ticks = ticks.withColumn("path", main_tick_path("symbol"))
    changes = materialize(_plan_file_changes(ticks, files, HeaderPolicy(policy)))
    if policy == HeaderPolicy.ERROR and (
        mismatch := changes.where("action = 'migrated'").first()
    ):
        raise HeaderChangedError(f"The header of {mismatch.path} is not {_HEADER}")

    existing = files.select("path", "content").join(changes, "path")
    lines = _migrated_line_chunks(existing).union(_new_line_chunks(ticks, changes))
    blocks = (
        _header_chunks(changes)
        .union(_existing_content_chunks(existing))
        .union(_group_into_blocks(lines))
    )
    sorted_blocks = blocks.repartition("path").sortWithinPartitions(
        "path", "section", "number"
    )
    unchanged_files = select_file_bytes(files).join(changes, "path", "left_anti")
    written_files = write_folder(
        select_file_bytes(sorted_blocks).union(unchanged_files), output_folder
    )
    totals = written_files.withColumnRenamed("data_lines", "total_lines")
    return changes.select("path", "action", "old_lines", "new_lines").join(
        totals, "path"
    )


def _plan_file_changes(
    ticks: DataFrame, files: DataFrame, policy: HeaderPolicy
) -> DataFrame:
    """Return one row per target file with the ``action`` to take, its line counts and its column mapping."""
    content = col("content")
    action = col("action")
    existing = files.select(
        "path",
        when(content.isNull() | (content == ""), "replaced")
        .when(header_line(content) == _HEADER, "appended")
        .otherwise("replaced" if policy is HeaderPolicy.OVERWRITE else "migrated")
        .alias("action"),
        header_line(content).alias("old_header"),
        data_line_count(content).alias("old_lines"),
    )
    targets = (
        ticks.groupBy("path")
        .agg(count("*").alias("new_lines"))
        .join(existing, "path", "left")
    )
    keeps_lines = action.isin("appended", "migrated")
    return _with_merged_header(
        targets.withColumns(
            {
                "action": coalesce(action, lit("created")),
                "old_header": when(keeps_lines, col("old_header")).otherwise(_HEADER),
                "old_lines": when(keeps_lines, col("old_lines")).otherwise(0),
            }
        )
    )


def _with_merged_header(changes: DataFrame) -> DataFrame:
    """Add ``new_header`` and the field indices used to extend existing lines and build new ones.

    Column aliases, such as ``close`` and ``current_price``, are both populated in every line so that
    a loader finds the full history under either name.
    """
    canonical_name_map = create_map(
        *(lit(text) for pair in _CANONICAL_NAMES.items() for text in pair)
    )
    collector_columns = lit(list(COLLECTOR_HEADER))
    old_columns = field_names("old_header")

    def find_indices(names: Column, header: Column) -> Column:
        return transform(
            names, lambda name: array_position(header, name).cast("int") - 1
        )

    return changes.withColumns(
        {
            "added": array_except(collector_columns, old_columns),
            "meant": transform(
                old_columns,
                lambda name: coalesce(canonical_name_map[lower(name)], lower(name)),
            ),
        }
    ).withColumns(
        {
            "new_header": concat_ws(",", "old_header", "added"),
            "old_places": find_indices(col("added"), col("meant")),
            "new_places": find_indices(concat("meant", "added"), collector_columns),
        }
    )


def _to_file_chunks(
    rows: DataFrame, section: int, content: Column, number: str = ""
) -> DataFrame:
    """Convert each row to a text chunk with its target path, section and sequence number."""
    return rows.select(
        "path",
        lit(section).alias("section"),
        (col(number) if number else lit(0)).cast("bigint").alias("number"),
        content.alias("content"),
    )


def _group_into_blocks(lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("number", "content")))["content"]
    block = floor(col("number") / _LINES_PER_BLOCK).alias("block")
    return lines.groupBy("path", "section", block).agg(
        array_join(sorted_lines, "").alias("content")
    )


def _header_chunks(changes: DataFrame) -> DataFrame:
    return _to_file_chunks(
        changes.where("action != 'appended'"),
        _OPENING,
        _format_csv_line(array("new_header")),
    )


def _existing_content_chunks(existing: DataFrame) -> DataFrame:
    content = col("content")
    line_end = (
        when(content.endswith("\n"), "")
        .when(content.endswith("\r"), "\r\n")
        .otherwise("\n")
    )
    return _to_file_chunks(
        existing.where("action = 'appended'"), _OPENING, concat(content, line_end)
    )


def _migrated_line_chunks(existing: DataFrame) -> DataFrame:
    blocks = split_into_line_blocks(
        existing.where("action = 'migrated'").select("path", "content", "old_places")
    )
    lines = explode_line_blocks(blocks).withColumn("fields", split("line", ","))
    return _to_file_chunks(
        lines,
        _OLD_LINES,
        _format_csv_line(concat("fields", _fields_at("old_places"))),
        number="line_no",
    )


def _new_line_chunks(ticks: DataFrame, changes: DataFrame) -> DataFrame:
    fields = array(
        format_iso_timestamp("ts"),
        regexp_replace("symbol", r"[,\r\n]", " "),
        *(finite_or_null(name).cast("string") for name in COLLECTOR_COLUMN_NAMES),
    )
    numbered_ticks = (
        Series.of(ticks, ["tick_id"], key=["path"])
        .measure(position=RowNumber())
        .assign(fields=fields)
        .rows
    )
    lines = lookup_join(
        numbered_ticks,
        changes.where("action = 'migrated'").select("path", "new_places"),
        ["path"],
    )
    line = _format_csv_line(coalesce(_fields_at("new_places"), "fields"))
    return _to_file_chunks(lines, _NEW_LINES, line, "position")


def _fields_at(indices_col: str) -> Column:
    return transform(indices_col, lambda index: get("fields", index))


def _format_csv_line(fields: Column) -> Column:
    return concat(array_join(fields, ",", null_replacement=""), lit("\n"))
