import os

import pytest

from tallyhouse import Warehouse
from tallyhouse.operators.lookup import MAX_BROADCAST_BYTES, ROWS_PER_TASK
from tallyhouse.session import create_local_session
from tests.hostile import write_snapshot
from tests.support import override_spark_conf


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which queries are compared with their SQL,"
        " or hostile:<seed> for a made-up one",
    )


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def snapshot(request, tmp_path_factory):
    name = request.config.getoption("--snapshot", "sf0.01")
    if name.startswith("hostile:"):
        return write_snapshot(
            tmp_path_factory.mktemp("snapshot"), int(name.partition(":")[2])
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def hostile_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: no broadcasts, many partitions, salted keys."""
    conf_overrides = {
        MAX_BROADCAST_BYTES: "0",
        ROWS_PER_TASK: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, conf_overrides):
        yield
