"""Test the Chosen Path similarity join and connected components against a brute-force reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tickloom.llm import queries
from tickloom.llm.components import connected_components
from tickloom.llm.near_dedup import NearDuplicateDetector
from tickloom.llm.scratch import scratch
from tickloom.llm.shingles import ShingleSets


def expected_dedup_rows(rows):
    tokenized = [tuple((row["text"] or "").encode().lower().split()) for row in rows]
    shingle_sets = [
        {words[i : i + 5] for i in range(max(len(words) - 4, 1))} if words else set()
        for words in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= 75 * len(a | b)
    ]
    ids = [row["doc_id"] for row in rows]
    component_ids = corpus.expected_component_ids(ids, edges)
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, component_ids)
    ]


def threshold_pair(seed, shared_shingles=30):
    """Return a text with 40 shingles and a prefix containing ``shared_shingles`` of them."""
    text = corpus.random_text(44, seed)
    return [text, " ".join(text.split()[: shared_shingles + 4])]


def similar_texts():
    original = corpus.random_text(200, "original")
    chain_words = corpus.random_text(400, "chain").split()
    return [
        *(corpus.replace_random_words(original, 1 + i % 7, i) for i in range(70)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(text for i in range(20) for text in threshold_pair(i, 29 + i % 2)),
        *(
            f"{corpus.random_text(60, 'boilerplate')} {corpus.random_text(12, i)}"
            for i in range(30)
        ),
        *[
            "Same SHORT text",
            "same\nshort  text",
            "É",
            "é",
            corpus.random_text(60_000, "long"),
            corpus.random_text(59_000, "long"),
        ],
    ]


@pytest.mark.parametrize("limits", [{}, {"leaf_size": 3, "task_shingles": 3000}])
def test_clusters_match_brute_force_regardless_of_node_splitting(
    spark, as_at_scale, limits
):
    rows = corpus.with_edge_case_rows(corpus.make_document_rows(similar_texts()))
    actual = (
        NearDuplicateDetector(**limits)
        .classes(corpus.make_documents_df(spark, rows))
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(
        expected_dedup_rows(rows), key=str
    )


def test_detects_near_duplicates_exceeding_task_shingle_limit(spark):
    originals = [corpus.random_text(1204, i).split() for i in range(30)]
    # Each near duplicate has 900 to 958 of the original's 1,200 shingles, a Jaccard similarity of 0.75 to 0.8.
    near_duplicates = [words[: 904 + 2 * i] for i, words in enumerate(originals)]
    rows = corpus.make_document_rows(
        map(
            " ".join,
            [*originals, *near_duplicates, *(words[-904:] for words in originals[:10])],
        )
    )
    actual = (
        NearDuplicateDetector(task_shingles=800)
        .classes(corpus.make_documents_df(spark, rows))
        .collect()
    )
    assert sum(row.kept for row in actual) == 30
    assert sorted(map(tuple, actual)) == expected_dedup_rows(rows)


def test_forest_meets_target_recall_at_similarity_threshold():
    forest = NearDuplicateDetector(recall=0.9).forest
    shingle_sets = ShingleSets.of(
        pa.array(
            text.encode() for seed in range(1000) for text in threshold_pair(seed)
        ),
        5,
    )
    leaves = forest.descend(
        shingle_sets,
        dict.fromkeys(range(forest.trees), np.zeros(2000, np.uint64)),
        range(forest.depth),
    )
    assert (
        np.any([nodes[::2] == nodes[1::2] for nodes in leaves.values()], axis=0).mean()
        >= 0.89
    )


def test_drop_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = corpus.random_text(100, 0)
    rows = [
        (7, text),
        (3, corpus.replace_random_words(text, 1, 0)),
        (None, text),
        (4, "twice"),
        (4, "twice"),
        (5, None),
        (6, None),
    ]
    docs = corpus.make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    deduped_df = NearDuplicateDetector().drop(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in corpus.collect_sorted_by_id(deduped_df)] == [
        3,
        4,
        5,
        6,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        NearDuplicateDetector().classes(corpus.make_documents_df(spark, [])).collect()
        == []
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    edges_df = spark.createDataFrame(edges, "one long, other long")
    with scratch(edges_df) as checkpoint:
        actual = dict(connected_components(edges_df, checkpoint).collect())
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_report_matches_brute_force(spark, sample):
    actual = corpus.collect_sorted_by_id(queries.near_duplicate_classes(spark, sample))
    assert [tuple(row.values()) for row in actual] == expected_dedup_rows(
        corpus.read_sorted_rows(sample, "documents")
    )
