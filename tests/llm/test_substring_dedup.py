"""Tests for the count-min sketch prefilter and word-level deduplication against a brute-force reference."""

import hashlib

import numpy as np
import pytest

from tests.llm import corpus
from tickloom.llm import queries, substring_dedup
from tickloom.llm.substring_dedup import (
    count_min_estimates,
    find_candidate_repeats,
    remove_repeated_words,
)


def expected_deduplicated_words(rows, window):
    texts = [tuple(corpus.words(row["text"])) for row in rows]
    masks = corpus.repeated_window_masks(texts, window)
    return [
        (sum(mask), [word for word, removed in zip(text, mask) if not removed])
        for text, mask in zip(texts, masks)
    ]


def test_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(0, 1 << 19, 50_000).astype(
        np.uint32
    ) * np.uint32(2654435761)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    errors = count_min_estimates(hashes).astype(int) - counts[inverse]
    assert errors.min() == 0 and (errors > 0).mean() < 0.03


def test_prefilter_has_low_false_positive_rate(spark):
    docs_df = corpus.make_documents_df(
        spark,
        corpus.make_document_rows(corpus.random_text(534, seed) for seed in range(40)),
    )
    assert (
        sum(
            row.stop - row.start
            for row in find_candidate_repeats(docs_df, 35, 20_000).collect()
        )
        < 0.03 * 40 * 500
    )


def test_prefilter_reuses_text_shuffle_across_both_passes(spark, sample):
    candidates_df = find_candidate_repeats(
        queries.read_table(spark, sample, "documents"), 35, 200_000
    )
    candidates_df.collect()
    plan = (
        candidates_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("- Exchange "), plan.count("- ReusedExchange ")) == (3, 1)


@pytest.mark.parametrize(
    "window, sizes",
    [(35, {}), (35, {"block_bytes": 20_000, "bucket_bytes": 600}), (2, {})],
)
def test_dedup_matches_brute_force_regardless_of_partitioning(
    spark, as_at_scale, window, sizes
):
    boundary_texts = [
        f"{marker} {corpus.random_text(count, ('edge', count))} {marker}"
        for count in (34, 35)
        for marker in "<>"
    ]
    rows = corpus.with_edge_case_rows(
        corpus.make_document_rows(
            [*corpus.repetitive_texts(), *boundary_texts, "z " * 36, "y " * 35]
        )
    )
    actual = corpus.collect_in_row_order(
        remove_repeated_words(corpus.make_documents_df(spark, rows), window, **sizes)
    )
    assert [
        (row["n_removed"], corpus.words(row["text"])) for row in actual
    ] == expected_deduplicated_words(rows, window)
    assert all(
        after["text"] == before["text"]
        for before, after in zip(rows, actual)
        if not after["n_removed"]
    )


def test_saturated_sketch_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SKETCH_ROWS", 0)
    rows = corpus.make_document_rows(corpus.repetitive_texts()[:-1])
    actual = corpus.collect_in_row_order(
        remove_repeated_words(corpus.make_documents_df(spark, rows))
    )
    assert [
        (row["n_removed"], corpus.words(row["text"])) for row in actual
    ] == expected_deduplicated_words(rows, 35)


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_corpus_without_full_windows_is_unchanged(spark, texts):
    actual = corpus.collect_in_row_order(
        remove_repeated_words(
            corpus.make_documents_df(spark, corpus.make_document_rows(texts))
        )
    )
    assert [row["text"] for row in actual] == texts


def test_report_matches_brute_force(spark, sample):
    rows = corpus.read_sorted_rows(sample, "documents")
    assert [
        tuple(row.values())
        for row in corpus.collect_sorted_by_id(queries.repeated_words(spark, sample))
    ] == [
        (
            row["doc_id"],
            n_removed + len(remaining),
            n_removed,
            hashlib.sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for row, (n_removed, remaining) in zip(
            rows, expected_deduplicated_words(rows, 35)
        )
    ]
