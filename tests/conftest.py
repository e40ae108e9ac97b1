import os
import tempfile

import pytest

from sparkrec.session import get_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparkrec-test-")
    session = get_session(
        master="local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
