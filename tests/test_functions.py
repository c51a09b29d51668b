"""Tests for the column functions against hand-computed values and standard library results."""

import json
import math
import random
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.support import least_squares
from tickloom.functions import advice, clock, numeric, text
from tickloom.models.regression import Moments, aggregate_moments


def evaluate(spark, values: list, expression) -> list:
    """Evaluate an expression for each value, exposed as column ``x`` and as parsed JSON in column ``json``."""
    df = spark.createDataFrame(pa.table({"x": values}))
    df = text.with_json_object(df, "json", col("x").cast("string"), ["c", "o"])
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, list(cases), expression))) == cases


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(f"{iso_timestamp}Z")


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12.0, "-1.5": -1.5, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01}
    invalid = dict.fromkeys(
        ["", "n/a", "NaN", "inf", "$12.50", "1e999", "0x10", "1d", "1 2", "1\n", "١"]
    )
    assert_evaluates_to(spark, numeric.parse_number(col("x")), valid | invalid)


def test_parse_utc_accepts_only_valid_iso_timestamps(spark):
    valid = {
        timestamp: utc(timestamp)
        for timestamp in ("2025-03-09T02:30:00", "2024-02-29T23:59:59.999999")
    }
    invalid = [
        "2025-02-29T10:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T10:00:60",
        "2025-03-09 10:00:00",
        "2025-03-09",
    ]
    assert_evaluates_to(
        spark, clock.parse_utc(col("x")), valid | dict.fromkeys(invalid)
    )


def test_iso_timestamp_has_six_fractional_digits_or_none(spark):
    timestamps = (
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00.100000",
        "1969-12-31T23:59:59.000001",
    )
    assert_evaluates_to(
        spark,
        clock.format_iso_timestamp("x"),
        {utc(timestamp): timestamp for timestamp in timestamps},
    )


def test_day_boundary_is_utc_midnight(spark):
    cases = {
        utc("2025-03-09T23:59:59.999999"): date(2025, 3, 9),
        utc("2025-03-10T00:00:00"): date(2025, 3, 10),
        utc("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    assert_evaluates_to(spark, clock.utc_day("x"), cases)


def test_market_hours_are_inclusive_and_follow_daylight_saving_time(spark):
    cases = {
        "2025-03-07T14:29:59.999999": False,
        "2025-03-07T14:30:00": True,
        "2025-03-07T21:00:00": True,
        "2025-03-07T21:00:00.000001": False,
        "2025-03-08T16:00:00": False,
        "2025-03-10T13:30:00": True,
        "2025-03-10T20:30:00": False,
    }
    is_open = clock.is_market_open(clock.to_local_timestamp("x", clock.MARKET_ZONE))
    assert_evaluates_to(
        spark,
        is_open,
        {utc(timestamp): expected for timestamp, expected in cases.items()},
    )


def is_json_object(candidate: str) -> bool:
    try:
        return isinstance(json.loads(candidate), dict)
    except ValueError:
        return False


def test_deeply_nested_json_is_fully_validated(spark):
    # Synthetic quotes with a very deeply nested extra field. All but the first two are deliberately malformed.
    innermost_values = ["1", '"]}\\""', "1,", "NaN", "1[2]", "{[]: 1}", "[", "[}"]
    quotes = [
        '{"x": ' + '[{"y": ' * 20_000 + value + "}]" * 20_000 + ', "c": 7}'
        for value in innermost_values
    ]
    assert (
        evaluate(spark, quotes, text.json_number(col("json.c")))
        == [7.0] * 2 + [None] * 6
    )


def test_json_object_validation_matches_strict_parser(spark):
    # Fuzz a synthetic quote with truncation, trailing content and random mutations.
    valid_json = '{"c": 1.5e1, "s": "a\\"b", "x": {"y": [1, null]}, "o": "7"}'
    rng = random.Random(0)
    candidates = [valid_json[:end] for end in range(len(valid_json) + 1)]
    candidates += [valid_json + suffix for suffix in (" ", "}", "]", ",{}", valid_json)]
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json))
        candidates.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[],:"\\ \n0-.ex'])
            + valid_json[pos + rng.randrange(3) :]
        )

    results = evaluate(spark, candidates, col("json").isNotNull())

    assert [
        candidate
        for candidate, is_valid in zip(candidates, results)
        if is_valid != is_json_object(candidate)
    ] == []


def test_parses_valid_json_objects_rejected_by_spark_reader(spark):
    extra_fields = [
        '"_seal": "x"',
        '"o": {"a": 1, "a": 2}',
        f'"deep": {"[" * 1_200}{"]" * 1_200}',
        f'"long": {"9" * 5_000}',
    ]
    valid = {f'{{"c": 1.5, {field}}}': 1.5 for field in extra_fields}
    assert_evaluates_to(
        spark,
        text.json_number(col("json.c")),
        valid | {'{"c": 1, "_seal": "x", "o": NaN}': None},
    )


def test_json_number_accepts_only_unquoted_top_level_numbers(spark):
    valid = {
        '{"c": 0.1}': 0.1,
        '{"c": -2E3}': -2000.0,
        '{"c": 12345678901234567890}': 1.2345678901234567e19,
    }
    invalid = [
        '{"c": "1"}',
        '{"c": true}',
        '{"c": null}',
        '{"c": [1]}',
        '{"C": 1}',
        '{"x": {"c": 1}}',
        '{"c": 1e999}',
    ]
    assert_evaluates_to(
        spark, text.json_number(col("json.c")), valid | dict.fromkeys(invalid)
    )


def test_data_line_count_excludes_header_and_empty_lines(spark):
    cases = {
        None: 0,
        "": 0,
        "h": 0,
        "h\n": 0,
        "h\r\n\r\n\n": 0,
        "h\na": 1,
        "\na\r\n \n": 2,
        "h\n\r\r\n": 1,
    }
    assert_evaluates_to(spark, text.data_line_count("x"), cases)


def test_confidence_is_clamped_and_zero_for_null_or_non_finite_r2(spark):
    r2 = [0.8, -3.0, 55.0, None, math.nan, math.inf]
    assert evaluate(spark, r2, advice.confidence("x", lit(0.6))) == [
        70.0,
        0.0,
        100.0,
        0.0,
        0.0,
        0.0,
    ]


@pytest.mark.parametrize(
    "shape", ["independent", "copied", "multiple", "constant", "spike"]
)
def test_fit_from_merged_moments_matches_minimum_norm_least_squares(spark, shape):
    rng = np.random.default_rng(3)
    features = 300 + rng.normal(size=(80, 1)).cumsum(0) + rng.normal(0, 0.05, (80, 3))
    third_feature_by_shape = {
        "copied": features[:, 0],
        "multiple": 4 * features[:, 1],
        "constant": 0.1,
    }
    features[:, 2] = third_feature_by_shape.get(shape, features[:, 2])
    features[7, 0] *= 10_000 if shape == "spike" else 1
    target = features[:, 1] * 0.7 + rng.normal(0, 0.1, 80)
    df = spark.createDataFrame(
        pa.table([np.arange(80), *features.T, target], ["id", *"abcy"])
    )
    partial_moments = (
        df.groupBy(col("id") < 30)
        .agg(aggregate_moments(list("abcy")).alias("moments"))
        .toArrow()["moments"]
    )

    left, right = (
        Moments.from_arrow(partial_moments.combine_chunks()[i : i + 1], size=4)
        for i in range(2)
    )
    moments = left.merged(right)
    (weights,), (mse,) = moments.fit(), moments.mse(moments.fit())

    expected = least_squares(features, target)
    np.testing.assert_allclose(weights, expected, atol=1e-7)
    assert mse == pytest.approx(
        np.mean((features @ expected[:-1] + expected[-1] - target) ** 2)
    )
