import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from ratecast.session import build_session, with_settings
from tests import samples
from tests.large import treated_as_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    # Allow each task to fail once so that tests can exercise task retries.
    session = build_session("local[*, 2]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            with_settings(spark, {name: value})
        )


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


@pytest.fixture(scope="session")
def given_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_inputs(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_inputs(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in samples.make_edge_case_tables()}
    )
