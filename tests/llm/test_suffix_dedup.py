"""Tests for suffix array construction and byte-level deduplication against a brute-force reference."""

import hashlib
import itertools
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tickloom.llm import queries, suffix_array
from tickloom.llm.suffix_dedup import (
    find_repeated_bytes,
    remaining_bytes,
    remove_repeated_bytes,
)
from tickloom.llm.units import Units
from tickloom.llm.windows import iter_segments

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"a" * 11, b"\0" * 9, b"\xff"]), max_size=40
).map(b"".join)


def expected_dedup_rows(rows, length):
    texts = [(row["text"] or "").encode() for row in rows]
    for text, mask in zip(texts, corpus.repeated_window_masks(texts, length)):
        n_spans = sum(removed for removed, _ in itertools.groupby(mask))
        yield sum(mask), n_spans, bytes(
            byte for byte, removed in zip(text, mask) if not removed
        )


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES.filter(len))
def test_suffix_array_is_sorted_lexicographically(text):
    with mock.patch.object(suffix_array, "_SUFFIXES_AT_ONCE", 5):
        actual = suffix_array.build_suffix_array(
            np.frombuffer(text, np.uint8), len(text) + 8
        )
    assert actual.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4), st.integers(1, 30))
def test_prefix_classes_map_one_to_one_to_distinct_substrings(texts, length):
    substrings = [
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    ]
    classes = suffix_array.prefix_classes(pa.array(texts), length).tolist()
    assert (
        len(set(substrings))
        == len(set(classes))
        == len(set(zip(substrings, classes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.integers(4, 30),
    st.integers(1, 4),
)
def test_segments_cover_each_window_once_and_bucket_equal_windows_together(
    texts, window, ngram_size
):
    positions, bucket_by_substring = [], {}
    for segments in iter_segments(Units.of(pa.array(texts)), window, ngram_size):
        for row, start, stop, bucket, recurs in zip(
            segments.rows,
            segments.starts,
            segments.stops,
            segments.buckets,
            segments.recurs,
        ):
            substrings = [
                texts[row][offset : offset + window] for offset in range(start, stop)
            ]
            assert len(substrings) <= window and (
                recurs or len(set(substrings)) == len(substrings)
            )
            assert all(
                bucket_by_substring.setdefault(substring, bucket) == bucket
                for substring in substrings
            )
            positions += [(row, offset) for offset in range(start, stop)]
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize("length, bucket_bytes", [(200, 1 << 20), (200, 600), (9, 300)])
def test_spans_match_brute_force_regardless_of_bucket_size(
    spark, as_at_scale, length, bucket_bytes
):
    base_text = corpus.random_text(80, "exact", "abcdefgh")
    boundary_texts = [
        f"<{base_text[:200]}>",
        f"[{base_text[:200]}]",
        f"<{base_text[200:399]}>",
        f"[{base_text[200:399]}]",
        "z" * 201,
        "y" * 200,
    ]
    rows = corpus.with_edge_case_rows(
        corpus.make_document_rows([*corpus.repetitive_texts(), *boundary_texts])
    )
    spans_df = find_repeated_bytes(
        corpus.make_documents_df(spark, rows), length, bucket_bytes=bucket_bytes
    )
    actual = corpus.collect_in_row_order(spans_df.withColumn("left", remaining_bytes()))
    assert [
        (row["n_removed"], len(row["spans"]), row["left"]) for row in actual
    ] == list(expected_dedup_rows(rows, length))
    assert {row["doc"] for row in actual} == {"other"}


def test_dedup_removes_split_multibyte_characters_and_preserves_other_texts(spark):
    texts = [
        "1é-repeated-é2",
        "3©-repeated-è4",
        "-repeated-",
        "untouched text",
        None,
        "",
    ]
    actual = corpus.collect_in_row_order(
        remove_repeated_bytes(
            corpus.make_documents_df(spark, corpus.make_document_rows(texts)), 10
        )
    )
    assert [row["text"] for row in actual] == [
        "12",
        "34",
        "",
        "untouched text",
        None,
        "",
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_bytes(corpus.make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample):
    rows = corpus.read_sorted_rows(sample, "documents")
    assert [
        tuple(row.values())
        for row in corpus.collect_sorted_by_id(queries.repeated_bytes(spark, sample))
    ] == [
        (
            row["doc_id"],
            n_removed + len(remaining),
            n_removed,
            n_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for row, (n_removed, n_spans, remaining) in zip(
            rows, expected_dedup_rows(rows, 200)
        )
    ]
