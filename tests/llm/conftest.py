"""Shared dataset and session fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    labels = [(0, 0), (1, 0), (1, 0), (2, None), (None, 1), (31, 0), (404, 1)]
    return write_corpus(tmp_path_factory.mktemp("odd"), make_edge_case_rows(), labels)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def choppy_spark(spark):
    """Return a session with automatic broadcast joins disabled and Arrow batches limited to three rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    return session
