"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feeledger.queries.context import QueryContext
from feeledger.session import build_session
from feeledger.sources.tables import Workspace
from tests.support import odd_rows, worked_example
from tests.support.tables import LARGE_TABLE_SETTINGS, session_settings, write_inputs


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest provided dataset."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a dataset large enough for training and estimation."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to an edge-case dataset with nulls, blanks, duplicates and unusual strings."""
    return write_inputs(tmp_path_factory.mktemp("odd"), odd_rows.tables())


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    """Path to the example dataset whose expected results were calculated by hand."""
    return write_inputs(tmp_path_factory.mktemp("example"), worked_example.tables())


@pytest.fixture
def example(spark, example_dir) -> QueryContext:
    return QueryContext(spark, example_dir)


@pytest.fixture
def odd(spark, odd_dir) -> QueryContext:
    return QueryContext(spark, odd_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small tables through the code paths used for large tables."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield
