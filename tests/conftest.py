"""Shared fixtures for the Spark session, directories and extracts."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fareline.session import build_session
from fareline.sources.lake import Lake
from tests.odd_extract import write_edge_case_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving to expose zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the generated extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds the generated extracts"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_extract(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["generated_extract", "odd_extract"])
def extract_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the non-empty extracts."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return Lake.under(str(tmp_path))
