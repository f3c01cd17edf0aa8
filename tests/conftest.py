import os
import tempfile

import pytest

from shoppulse.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="shoppulse-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
