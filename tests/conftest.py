"""Shared Spark session and dataset fixtures."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.odd_data import write_extreme_data, write_edge_case_data
from tests.support import LARGE_SCALE_CONF, make_arrow_table, sample_data_dir
from tickloom.schemas import DATASETS
from tickloom.session import CHECKPOINT_DIR, build_session, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with task retries. Its time zone is neither UTC nor the market's and must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Evaluate larger test DataFrames in tasks, as in production, to avoid the optimiser's slow interpreter.
            "spark.sql.execution.arrow.localRelationThreshold": "16k",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample data directory."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small datasets with edge-case rows."""
    dataset_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_data(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def extreme(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small datasets with boundary values for their data types."""
    dataset_dir = tmp_path_factory.mktemp("extreme")
    write_extreme_data(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty datasets."""
    dataset_dir = tmp_path_factory.mktemp("empty")
    for name in DATASETS:
        pq.write_table(make_arrow_table(name, []), dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrise a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-scale code paths."""
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary path for a job's tables."""
    return str(tmp_path / "job")
