import os
import tempfile

import pytest

from ordermart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        app_name="ordermart-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="ordermart-test-")
