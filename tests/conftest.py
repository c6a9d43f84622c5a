"""Fixtures for a local Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from tabletrend.operators.skew import SKEW_THRESHOLD_SETTING
from tabletrend.session import build_session, setting
from tests.awkward import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="draw other corner cases"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the session time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, pytestconfig) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), pytestconfig.getoption("awkward_seed", 1)
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def busy_sites(spark):
    """Lower the skew threshold so that small tables exercise the skew-handling plans."""
    with setting(spark, SKEW_THRESHOLD_SETTING, 12):
        yield
