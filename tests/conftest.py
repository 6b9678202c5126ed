import os
from itertools import count
from pathlib import Path

import pytest

from cohortkit import build_session
from cohortkit.session import session_settings
from tests.building import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables {name}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_sample_data() -> str:
    """Return the path to a realistic dataset with about 120 patients."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a realistic dataset with about 1,200 patients."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    """Return the path to a realistic dataset with about 12,000 patients."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture
def data(request) -> str:
    """Return the path to the dataset selected by indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def tables_of(tmp_path):
    """Return a factory that writes the given rows to a new folder of tables."""
    counter = count()
    return lambda *rows: write_tables(tmp_path / f"tables-{next(counter)}", list(rows))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate patient tables too large to broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
