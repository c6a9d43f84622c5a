"""Fixtures for corpus table directories."""

import pytest

from tabletrend.session import setting
from tests.llm.corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory, pytestconfig) -> str:
    return write_edge_case_corpus(
        tmp_path_factory.mktemp("corpus"), pytestconfig.getoption("awkward_seed", 1)
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the realistic sample tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def one_large_task(spark):
    """Shuffle all rows into one partition, read as several Arrow batches, so that the task must chunk its input."""
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 700):
            yield
