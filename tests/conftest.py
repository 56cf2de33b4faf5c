import os
from itertools import count
from pathlib import Path

import pytest

from grantscope.operators.skew import ROWS_PER_TASK_SETTING
from grantscope.session import build_session
from tests.support.tables import write_tables
from tests.support.tangle import generate_edge_case_catalog

_SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", _SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with a low hot-key threshold, auto-broadcast disabled, and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    """Run a test on both the default and the skew-handling code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_catalog(sample_data):
    return sample_data / "sf0.001"


@pytest.fixture(scope="session")
def medium_catalog(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="session")
def tangle(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangle"), **generate_edge_case_catalog(seed=1)
    )


@pytest.fixture
def catalog(tmp_path):
    """Return a factory that writes the given rows to a directory of input tables. Omitted tables are empty."""
    counter = count()
    return lambda **tables: write_tables(
        tmp_path / f"catalog-{next(counter)}", **tables
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
