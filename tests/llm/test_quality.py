"""Test text metrics against a brute-force reference, and calibrated cutoffs on held-out documents."""

import math

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import sample_data_dir
from tickloom.llm import queries
from tickloom.llm.quality import (
    RULES,
    SIGNAL_SCALE,
    QualityRules,
    binomial_rejection_limit,
    choose_cutoff,
    drop_low_quality,
)
from tickloom.llm.text_measures import measure

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_COLUMNS = "doc_id long, quality int"


def expected_counts(text):
    words = tuple(corpus.words(text))
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_repeated_words = sum(corpus.repeated_window_masks([words], 8)[0])
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    ]


def test_text_metrics_match_brute_force(spark):
    ngram = corpus.random_text(8, 0)
    texts = [
        "a\n\na\n \n \na\r\na",
        "<#> $%&|*",
        f"{ngram} x {ngram}",
        ngram,
        ngram,
        "z " * 9,
    ]
    texts += corpus.repetitive_texts()
    rows = corpus.with_edge_case_rows(
        corpus.make_document_rows(
            [*texts, " ".join(f"{'p' * 40}{i}" for i in range(20))]
        )
    )
    actual = corpus.collect_in_row_order(measure(corpus.make_documents_df(spark, rows)))
    assert [[row[name] for name in COUNTS] for row in actual] == [
        expected_counts(row["text"]) for row in rows
    ]


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 300, 1000])
def test_rejection_limit_matches_exact_binomial_bound(trials):
    def probability_below(count):
        return sum(
            math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(count)
        )

    rejection_limit = binomial_rejection_limit(trials, 0.05, 0.05)
    assert (
        probability_below(rejection_limit)
        <= 0.05
        < probability_below(rejection_limit + 1)
    )


def test_false_rejection_bound_holds_when_labels_favour_stricter_cutoffs():
    rng = np.random.default_rng(0)
    rejection_limit = binomial_rejection_limit(600, 0.05, 0.05) // len(RULES)
    violations = 0
    bad_histogram = np.where(np.arange(SIGNAL_SCALE + 1) > 500, 100, 0)
    for _ in range(400):
        good_histograms = (
            np.bincount(
                rng.integers(1, SIGNAL_SCALE + 1, 600), minlength=SIGNAL_SCALE + 1
            )
            for _ in RULES
        )
        pass_rate = math.prod(
            choose_cutoff(counts, bad_histogram, rejection_limit) / SIGNAL_SCALE
            for counts in good_histograms
        )
        assert pass_rate < 1
        violations += pass_rate < 0.95
    assert violations <= 0.05 * 400


def test_calibrates_cutoffs_per_stratum_and_pools_small_strata(spark, as_at_scale):
    # Simulate low-quality text by appending symbols to words. Such text is normal in the "code" stratum.
    def make_text(seed, add_symbols):
        return corpus.random_text(40, seed).replace(" ", "### " if add_symbols else " ")

    langs = (
        ["prose"] * 800
        + ["code"] * 600
        + ["rare", "rare", "other", "other", None, None] * 110
    )
    bad_mask = [i % 10 < 2 and lang != "code" for i, lang in enumerate(langs)]
    rows = [
        {"doc_id": i, "lang": lang, "text": make_text(i, bad_mask[i] or lang == "code")}
        for i, lang in enumerate(langs)
    ]
    labels = [(i, int(not bad_mask[i])) for i in range(0, len(rows), 2)] + [
        (0, 1),
        (3, None),
        (None, 1),
    ]
    metrics_df = measure(
        corpus.make_documents_df(spark, corpus.with_edge_case_rows(rows))
    )
    rules = QualityRules.calibrate(
        metrics_df, spark.createDataFrame(labels, LABEL_COLUMNS)
    )
    assert {row.stratum for row in rules.table.collect()} == {"prose", "code", None}
    actual = corpus.collect_in_row_order(rules.judge(metrics_df))
    assert not any(
        row["kept"] or "symbols" not in row["failed_rules"]
        for row, is_bad in zip(actual, bad_mask)
        if is_bad
    )
    assert (
        np.mean([row["kept"] for row, is_bad in zip(actual, bad_mask) if not is_bad])
        > 0.99
    )
    assert all(
        row["base_failed"] and not row["kept"]
        for row in actual[len(rows) :][: len(corpus.EDGE_CASE_TEXTS)]
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            corpus.random_text(19, 0),
            corpus.random_text(20, 0).replace(" ", "### "),
            None,
        ],
    ],
)
def test_only_base_rules_apply_without_labels(spark, texts):
    filtered_df = drop_low_quality(
        corpus.make_documents_df(spark, corpus.make_document_rows(texts)),
        spark.createDataFrame([], LABEL_COLUMNS),
    )
    assert [row.text for row in filtered_df.collect()] == texts[1:2]


def test_report_keeps_good_documents_and_rejects_bad_ones(spark):
    data_dir = sample_data_dir("sf0.1")
    report_by_id = {
        row["doc_id"]: row
        for row in corpus.collect_sorted_by_id(
            queries.quality_verdicts(spark, data_dir)
        )
    }
    for row in corpus.read_sorted_rows(data_dir, "documents")[::10]:
        counts = expected_counts(row["text"])
        assert [report_by_id[row["doc_id"]][name] for name in COUNTS] == counts
        assert report_by_id[row["doc_id"]]["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
    labelled_rows = [
        (label["quality"], report_by_id[label["doc_id"]])
        for label in corpus.read_sorted_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in labelled_rows
                if is_good and not row["base_failed"]
            ]
        )
        > 0.95
    )
    assert (
        np.mean([row["kept"] for is_good, row in labelled_rows if not is_good]) < 0.05
    )
