"""Test water-filling allocation across sources and seeded document resampling."""

import itertools
from collections import Counter

import pytest

from tests.llm import corpus
from tickloom.llm import queries
from tickloom.llm.mixing import cyclic_weights, plan_mix, explode_copies


def expected_target_sizes(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_valid_mix(rows, actual):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row, plan_row in zip(rows, actual, strict=True):
        source, size = row.get("source"), len(corpus.words(row["text"]))
        assert plan_row["size"] == size and 0 <= plan_row["copies"] <= 3
        source_sizes[source] += size
        sampled_sizes[source] += size * plan_row["copies"]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = expected_target_sizes(source_sizes)
    for row, plan_row in zip(rows, actual):
        assert plan_row["source_size"] == source_sizes[row.get("source")]
        assert plan_row["target"] == pytest.approx(targets[row.get("source")])
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in source_sizes
    )


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, as_at_scale):
    counts = {
        "": 2,
        "B": 12,
        "a": 300,
        "b": 40,
        "é": 150,
        "\N{FULLWIDTH TILDE}": 30,
        "🙂": 60,
    }
    rows = [
        {"text": corpus.random_text(5 + n % 50, (source, n)), "source": source}
        for source in counts
        for n in range(counts[source])
    ]
    rows += [
        {"text": None, "source": "🙂 wordless"},
        {"text": corpus.random_text(20_000, "long"), "source": "a"},
    ]
    rows = corpus.with_edge_case_rows(
        [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    )
    docs = corpus.make_documents_df(spark, rows)
    weights_df = cyclic_weights(docs, [5, 2, 1])
    plan_df = plan_mix(docs, weights_df)
    actual = corpus.collect_in_row_order(plan_df)
    assert_valid_mix(rows, actual)
    assert actual == corpus.collect_in_row_order(
        plan_mix(corpus.make_documents_df(spark, rows, 7), weights_df)
    )
    exploded = explode_copies(plan_df).select("row", "epoch").collect()
    assert sorted(map(tuple, exploded)) == [
        (row["row"], epoch) for row in actual for epoch in range(row["copies"])
    ]


def test_excess_budget_samples_positive_weight_sources_at_max_epochs(spark):
    docs = corpus.make_documents_df(
        spark,
        [
            {"doc_id": n, "text": "two words", "source": source}
            for n, source in enumerate("abcd")
        ],
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 7.0), ("c", 0.0), ("z", 1.0)], "source string, weight double"
    )
    assert [
        row["copies"]
        for row in corpus.collect_in_row_order(
            plan_mix(docs, weights_df, share=10, max_epochs=2)
        )
    ] == [2, 2, 0, 0]


def test_empty_input_returns_no_rows(spark):
    docs = corpus.make_documents_df(spark, [])
    assert plan_mix(docs, cyclic_weights(docs, [1])).collect() == []


def test_report_meets_target_sizes(spark, sample):
    actual = corpus.collect_sorted_by_id(queries.source_mix(spark, sample))
    assert_valid_mix(corpus.read_sorted_rows(sample, "documents"), actual)
    assert all(row["taken"] == row["size"] * row["copies"] for row in actual)
