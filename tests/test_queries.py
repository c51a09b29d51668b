"""Tests that every catalog query matches its reference SQL, if any, and handles edge-case input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import LARGE_SCALE_CONF, assert_same_table, run_sql
from tickloom.plans import catalog
from tickloom.plans.sql import load_statements
from tickloom.session import configured

QUERIES = catalog()
STATEMENTS = load_statements()


@pytest.fixture(scope="class")
def runs(request, spark) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run a test class's selected queries on its ``datasets`` concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.cls.datasets)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with configured(spark, request.cls.settings), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(result: pa.Table, name: str, data_dir: str) -> None:
    expected = run_sql(STATEMENTS[name], data_dir)
    assert len(expected) > 0
    assert_same_table(result, expected)


class TestSampleData:
    datasets, settings = "sample", {}

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches_reference_sql(self, runs, sample, name):
        assert_matches_sql(runs[name].result(), name, sample)


class TestOddRowsWithSeriesCut:
    datasets, settings = "odd", LARGE_SCALE_CONF

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches_reference_sql(self, runs, odd, name):
        assert_matches_sql(runs[name].result(), name, odd)


class TestEmptyDatasets:
    datasets, settings = "empty", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_handles_empty_input(self, runs, name):
        assert len(runs[name].result()) == (5 if name == "bar_quality_report" else 0)


class TestExtremeValues:
    datasets, settings = "extreme", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_handles_extreme_values(self, runs, name):
        assert len(runs[name].result()) > 0
