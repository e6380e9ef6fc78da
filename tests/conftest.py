import os
from pathlib import Path

import pytest

from barloom.session import get_local_session
from tests.awkward_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=4, memory="3g")
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the time zone, so run the tests in one that observes daylight saving time.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_arrow_batches(spark):
    yield from _with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50)


@pytest.fixture
def no_automatic_broadcast(spark):
    yield from _with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1)


def _with_setting(spark, key, value):
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)
