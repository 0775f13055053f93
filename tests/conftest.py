import os
import tempfile

import pytest

from labelspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="labelspark-tests-")
    session = build_session("local[*]", "labelspark-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")
