"""Strict parsing of JSON objects and unquoted CSV text."""

import json
import math
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_count,
    regexp_extract,
    replace,
    split,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)

from tickloom.functions.columns import as_column, with_pushdown_barrier

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')


def with_json_object(
    df: DataFrame, output_col: str, text: Column | str, keys: Collection[str]
) -> DataFrame:
    """Parse the top-level ``keys`` into ``output_col`` as a struct of variants; null unless ``text`` is one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is wrapped in
    an array, followed by a sentinel holding the text's checksum: trailing content corrupts or displaces the sentinel.

    Spark also rejects some well-formed objects, such as deeply nested ones. The rare rejected inputs that are
    enclosed in braces fall back to Python's parser.
    """
    checksum = xxhash64(text)
    selected_keys = tuple(keys)
    wrapped_json = concat(
        lit('{"pair":['), text, lit(',{"_seal":'), checksum.cast("string"), lit("}]}")
    )
    fields_ddl = "".join(f"`{key}`: variant, " for key in keys)
    parsed = from_json(
        wrapped_json,
        f"pair array<struct<{fields_ddl}_seal: bigint>>, malformed string",
        _STRICT_JSON,
    )
    payload, sentinel = (get(f"{output_col}.pair", index) for index in range(2))
    is_valid = col(f"{output_col}.malformed").isNull() & (sentinel["_seal"] == checksum)

    @arrow_udf("string")
    def sanitize_json(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                raw_json and _sanitize_json_object(raw_json, selected_keys)
                for raw_json in batch.to_pylist()
            ],
            pa.string(),
        )

    has_outer_braces = as_column(text).rlike(r"(?s)\A\s*\{.*\}\s*\z")
    fallback_input = when(
        col(output_col).isNull() & has_outer_braces, as_column(text).cast("binary")
    )
    fallback_parsed = from_json(
        sanitize_json(fallback_input), f"struct<{fields_ddl}_seal: bigint>"
    )
    for expr in (
        parsed,
        when(is_valid, payload),
        coalesce(output_col, fallback_parsed),
    ):
        df = df.withColumn(output_col, with_pushdown_barrier(expr))
    return df


def _parse_strict_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_int=float, parse_constant=reject_constant)


def _parse_top_level(text: str) -> object:
    """Parse JSON of any depth without recursion, validating each nested array or object and replacing it with null."""
    stack, position = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1].append(text[position : token.start()])
            stack.append([])
            position = token.start()
        elif token[0] in ("]", "}") and len(stack) > 2:
            _parse_strict_json("".join(stack.pop()) + text[position : token.end()])
            stack[-1].append(" null ")
            position = token.end()
    if len(stack) > 2:
        raise ValueError("A nested array or object is never closed")
    return _parse_strict_json("".join(map("".join, stack)) + text[position:])


def _sanitize_json_object(raw_json: bytes, keys: Collection[str]) -> str | None:
    """Project a JSON object to ``keys``, nulling values other than strings and finite numbers; return None if malformed."""

    def sanitize_value(value: object) -> object:
        return (
            value
            if isinstance(value, str)
            or (isinstance(value, float) and math.isfinite(value))
            else None
        )

    try:
        fields = _parse_top_level(raw_json.decode())
    except ValueError:
        return None
    return json.dumps(
        {key: sanitize_value(fields[key]) for key in keys if key in fields}
    )


def json_number(value: Column) -> Column:
    """Extract a finite JSON number, or null for any other value. Serialized strings keep their quotes and fail the cast."""
    return to_json(value).try_cast("double")


def json_string(value: Column) -> Column:
    """Extract a JSON string, or null for any other value."""
    return when(to_json(value).startswith('"'), value.try_cast("string"))


def text_lines(content: Column | str) -> Column:
    """Split text into lines on LF or CRLF, dropping the line endings."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def header_line(content: Column | str) -> Column:
    """Return the first line without its line ending."""
    return regexp_extract(content, r"\A([^\n]*?)(?:\r?\n|\z)", 1)


def data_line_count(content: Column | str) -> Column:
    """Count the non-empty lines after the header; return zero for null content."""
    return coalesce(regexp_count(content, lit(r"\n(?!\r?\n|\z)")), lit(0)).cast(
        "bigint"
    )


def field_names(header: Column | str) -> Column:
    """Split a CSV header line into trimmed field names."""
    return transform(split(header, ","), lambda name: trim(name))
