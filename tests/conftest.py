import os
import tempfile

import pytest

from rentscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="rentscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster-provided shared folder, so they name their own.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
