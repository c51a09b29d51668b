"""Test reports against their reference SQL on sample data plus edge cases. The added texts and hosts are synthetic."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support import assert_same_table
from tickloom.llm import queries

REPORTS = [
    queries.repeated_bytes,
    queries.repeated_words,
    queries.near_duplicate_classes,
    queries.embedding_classes,
    queries.url_verdicts,
]
INVALID_VECTORS = [None, [], [0.0, 0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "x://A.Example.ORG/en/12?q",
    "x://badexample.org/es/",
    "x://com/de/",
]
EXTRA_VALUES_BY_TABLE = {
    "documents": ("text", [*corpus.EDGE_CASE_TEXTS, *corpus.repetitive_texts()]),
    "embeddings": (
        "embedding",
        [
            *np.random.default_rng(0).normal(size=(150, 4)).tolist(),
            *INVALID_VECTORS * 2,
        ],
    ),
    "pages": ("url", EDGE_CASE_URLS),
}


@pytest.fixture(scope="module")
def tables(sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, (column, values) in EXTRA_VALUES_BY_TABLE.items():
        table = pq.read_table(f"{sample}/{name}.parquet")
        extra_rows = [
            {table.column_names[0]: -i, column: value}
            for i, value in enumerate(values, 1)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, tables, report):
    with duckdb.connect() as connection:
        for name in EXTRA_VALUES_BY_TABLE:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.get_report_sql(report)).to_arrow_table()
    assert_same_table(report(spark, tables).toArrow(), expected)
