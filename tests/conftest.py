import os

import pytest
from roadloom.plans import stored
from roadloom.session import get_session
from roadloom.sources import parts
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import Dataset, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder below TEST_DATA_DIR to run the queries on",
    )
    parser.addoption("--seed", type=int, default=1, help="which awkward map to draw")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "3g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle as they would on large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, -1)
    yield
    spark.conf.set(conf_key, original_threshold)


@pytest.fixture(scope="session")
def given(request):
    return Dataset(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale"))
    )


@pytest.fixture(scope="session")
def larger():
    """Return a dataset large enough to evaluate model quality and partitioning."""
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(request, spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_tables(request.config.getoption("--seed")),
    )


@pytest.fixture(params=["given", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def outcomes(spark):
    """Cache completed query runs, keyed by dataset and query name."""
    return {}
