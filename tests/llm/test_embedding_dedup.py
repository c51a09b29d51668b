"""Test the metric range join for embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tickloom.llm import queries
from tickloom.llm.embedding_dedup import find_near_duplicate_vectors

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def expected_dedup_rows(rows, threshold):
    valid_vectors_by_dim = {}
    for i, row in enumerate(rows):
        vector = np.array(row["embedding"] or [], float)
        if np.isfinite(vector).all() and vector.any():
            valid_vectors_by_dim.setdefault(len(vector), {})[i] = vector
    edges = []
    for vectors in valid_vectors_by_dim.values():
        row_indices, matrix = list(vectors), np.array(list(vectors.values()))
        norms = np.linalg.norm(matrix, axis=1)
        similar_pairs = np.argwhere(
            matrix @ matrix.T / np.outer(norms, norms) >= threshold
        )
        edges += [
            (row_indices[src], row_indices[dst])
            for src, dst in similar_pairs
            if src != dst
        ]
    ids = [row["vec_id"] for row in rows]
    degrees = np.bincount([src for src, _ in edges], minlength=len(rows)).tolist()
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(
            ids, degrees, corpus.expected_component_ids(ids, edges)
        )
    ]


@pytest.mark.parametrize(
    "dimensions, threshold, tile_rows", [(5, 0.95, 2048), (5, 0.95, 24), (16, 0.7, 64)]
)
def test_near_duplicates_match_brute_force(
    spark, as_at_scale, dimensions, threshold, tile_rows
):
    rng = np.random.default_rng(dimensions)
    centre = rng.normal(size=dimensions)
    cluster = centre + rng.normal(size=(300, dimensions)) * rng.uniform(
        0.01, 0.5, (300, 1)
    )
    at_threshold = [[1, 0, 0, 0, 0, 0], [19, 5, 3, 2, 1, 0]]
    invalid = [
        None,
        [],
        [0.0] * dimensions,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    edge_cases = [
        [1e-40, 0.0],
        [3e38, -0.0],
        [*centre, 0.0],
        list(centre[:-1]),
        *[list(centre)] * 5,
        *at_threshold,
        *invalid,
    ]
    vectors = [
        *rng.normal(size=(600, dimensions)).tolist(),
        *cluster.tolist(),
        *edge_cases,
    ]
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    rows += [rows[0], {"vec_id": 2, "embedding": [1.0] * 9}]
    rows += [{"vec_id": None, "embedding": vectors[1]}, {"vec_id": None}]
    table = pa.Table.from_pylist(rows, SCHEMA)
    input_df = corpus.with_conflicting_columns(
        spark.createDataFrame(table).repartition(3)
    )
    actual = find_near_duplicate_vectors(
        input_df, threshold, tile_values=tile_rows * dimensions
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        expected_dedup_rows(table.to_pylist(), threshold), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame(SCHEMA.empty_table())
        ).collect()
        == []
    )


def test_report_matches_brute_force(spark, sample):
    actual = corpus.collect_sorted_by_id(queries.embedding_classes(spark, sample))
    assert [tuple(row.values()) for row in actual] == expected_dedup_rows(
        corpus.read_sorted_rows(sample, "embeddings"), 0.95
    )
