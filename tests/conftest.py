"""Shared fixtures: a local Spark session, sample datasets, and per-test lake and landing folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from airtime.session import create_local_session
from airtime.sources.lake import Lake
from tests.builders import Landing
from tests.odd_tables import land_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that holds the sample tables",
    )


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return sample_folder(request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a sample dataset large enough to measure model accuracy."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    landing = Landing(spark, str(tmp_path_factory.mktemp("odd")))
    land_edge_case_tables(landing)
    return landing.root


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return (
        Landing(spark, str(tmp_path_factory.mktemp("empty"))).with_empty_tables().root
    )


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing")).with_empty_tables()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans, original_write = [], DataFrame.write

    def capture_plan(df: DataFrame):
        plans.append(
            df._sc._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return original_write.fget(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    return plans
